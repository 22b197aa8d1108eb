"""Predictions, batch summaries and drift checks. All rows are counted, including those with a null score."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from metersift.functions.risk import (
    DECISION_THRESHOLD,
    PROBABILITY,
    RISK_LEVEL,
    RISK_LEVELS,
    prediction,
)
from metersift.functions.sql import aggregate, double, with_columns


@dataclass(frozen=True)
class DriftRule:
    """Flags drift when the predicted fraud rate differs from ``baseline`` by more than ``tolerance``."""

    baseline: float = 0.05
    tolerance: float = 0.02


DEFAULT_DRIFT_RULE = DriftRule()

LOG_METRICS = (
    "total_predictions",
    "fraud_rate",
    "avg_probability",
    "high_risk_count",
    "drift_alert",
)

_RATE_DIFFERENCE_SQL = "abs(fraud_rate - baseline_fraud_rate)"


def with_predictions(
    scores: DataFrame, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Add ``fraud_prediction`` and ``risk_level``, and replace NaN probabilities with null."""
    prediction_exprs = {
        "fraud_probability": PROBABILITY,
        "fraud_prediction": prediction(threshold),
        "risk_level": RISK_LEVEL,
    }
    return with_columns(scores, prediction_exprs)


def batch_summary(
    predictions: DataFrame, keys: Sequence[str] = ("batch_id",)
) -> DataFrame:
    """Aggregate :func:`with_predictions` output into risk level counts and probability statistics per batch."""
    risk_count_exprs = {
        f"{level.lower()}_risk_customers": f"count_if(risk_level = '{level}')"
        for level in RISK_LEVELS
    }
    agg_exprs = {
        "total_customers": "count(*)",
        **risk_count_exprs,
        "avg_fraud_probability": "avg(fraud_probability)",
        "max_fraud_probability": "max(fraud_probability)",
        "processing_time": "max(scored_at)",
    }
    return aggregate(predictions, keys, agg_exprs)


def prediction_log(
    predictions: DataFrame,
    keys: Sequence[str] = ("batch_id",),
    rule: DriftRule = DEFAULT_DRIFT_RULE,
) -> DataFrame:
    """Compute the predicted fraud rate and drift flag for each group of :func:`with_predictions` output."""
    agg_exprs = {
        "total_predictions": "count(*)",
        "fraud_rate": "sum(fraud_prediction) / count(*)",
        "avg_probability": "avg(fraud_probability)",
        "high_risk_count": "count_if(risk_level = 'HIGH')",
        "scored_at": "max(scored_at)",
        "baseline_fraud_rate": double(rule.baseline),
    }
    log = aggregate(predictions, keys, agg_exprs)
    return log.selectExpr(
        "*", f"{_RATE_DIFFERENCE_SQL} > {double(rule.tolerance)} AS drift_alert"
    )


def drift_alerts(log: DataFrame) -> DataFrame:
    """Return one alert for each batch flagged for drift in a :func:`prediction_log`."""
    return log.filter("drift_alert").selectExpr(
        "batch_id",
        "'DRIFT_ALERT' AS alert_type",
        "scored_at AS alerted_at",
        "fraud_rate AS current_fraud_rate",
        "baseline_fraud_rate",
        f"{_RATE_DIFFERENCE_SQL} AS difference",
    )
