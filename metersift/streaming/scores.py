"""Streaming jobs for model scoring and drift monitoring."""

from pyspark.sql import DataFrame

from metersift.functions.risk import DECISION_THRESHOLD
from metersift.operators.monitoring import (
    DEFAULT_DRIFT_RULE,
    LOG_METRICS,
    DriftRule,
    prediction_log,
    with_predictions,
)
from metersift.plans.scoring import score_table
from metersift.streaming.job import StreamJob


def score_rows(
    rows: DataFrame,
    key: str | None,
    model_path: str,
    threshold: float = DECISION_THRESHOLD,
    fill_absent: bool = False,
) -> StreamJob:
    """Score incoming feature rows with a saved model and assign risk bands. The job is stateless."""
    return StreamJob.appending(
        score_table(rows, key, model_path, threshold, fill_absent)
    )


def daily_drift(scores: DataFrame, rule: DriftRule = DEFAULT_DRIFT_RULE) -> StreamJob:
    """Incrementally update each model's daily predicted fraud rate. A late score can raise or clear a day's alert."""
    keys = ["model", "score_date"]
    predictions_df = with_predictions(scores).selectExpr(
        "*", "date(scored_at) AS score_date"
    )
    return StreamJob.upserting(
        prediction_log(predictions_df, keys, rule).selectExpr(*keys, *LOG_METRICS), keys
    )
