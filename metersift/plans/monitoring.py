"""Monitoring job: keep a history of scored batches and raise alerts on drift."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from metersift.functions.dates import timestamp_literal
from metersift.operators.monitoring import (
    DEFAULT_DRIFT_RULE,
    DriftRule,
    drift_alerts,
    prediction_log,
)
from metersift.runtime import checkpoint
from metersift.sources.reports import append_new_entries

log = logging.getLogger(__name__)

MONITORING_LOG = "monitoring_log"
DRIFT_ALERTS = "drift_alerts"
CHANGED_BATCHES = "changed_batches"


@dataclass(frozen=True)
class MonitoringResult:
    """The full monitoring history and drift alert log after a run."""

    history: DataFrame
    alerts: DataFrame


def monitor_batches(
    predictions: DataFrame,
    output_dir: str,
    run_time: datetime,
    rule: DriftRule = DEFAULT_DRIFT_RULE,
) -> MonitoringResult:
    """Log each new batch in ``predictions`` and raise alerts for those that drift.

    Alerts are derived from the stored history, and both logs skip batches they already contain. Runs are
    therefore idempotent: the next run completes an interrupted one without writing duplicates.

    The logs are append-only. If a logged batch reappears with a different row count, e.g. because of
    late-arriving rows, the job logs a warning and appends the incoming rows' metrics to ``CHANGED_BATCHES``.
    """
    entries = checkpoint(
        prediction_log(predictions, rule=rule).selectExpr(
            "*", f"{timestamp_literal(run_time)} AS logged_at"
        )
    )
    history = append_new_entries(
        entries, f"{output_dir}/{MONITORING_LOG}", ["batch_id"]
    )
    alerts = append_new_entries(
        drift_alerts(history), f"{output_dir}/{DRIFT_ALERTS}", ["batch_id"]
    )
    if drift_count := history.filter(
        f"drift_alert AND logged_at = {timestamp_literal(run_time)}"
    ).count():
        log.warning(
            "%d batch(es) of this run drift; see %s/%s",
            drift_count,
            output_dir,
            DRIFT_ALERTS,
        )
    with_logged_counts = entries.join(
        history.selectExpr("batch_id", "total_predictions AS logged_predictions"),
        "batch_id",
    )
    changed_batches = with_logged_counts.filter(
        "total_predictions != logged_predictions"
    )
    if changed_count := changed_batches.count():
        append_new_entries(
            changed_batches,
            f"{output_dir}/{CHANGED_BATCHES}",
            ["batch_id", "total_predictions", "scored_at"],
        )
        log.warning(
            "%d logged batch(es) came again with other rows; see %s/%s",
            changed_count,
            output_dir,
            CHANGED_BATCHES,
        )
    return MonitoringResult(history, alerts)
