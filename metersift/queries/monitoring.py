"""Queries that convert scores to predictions, publish them and monitor them for drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metersift.operators import monitoring
from metersift.plans.monitoring import MonitoringResult, monitor_batches
from metersift.queries.common import (
    SCORES_WITH_PREDICTIONS_SQL,
    RUN_TIME,
    score_history,
)
from metersift.queries.incremental import split_into_runs
from metersift.runtime import scratch_folder
from metersift.sources.predictions import read_predictions, write_predictions


def _load_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    scores_df = score_history(spark, data_dir).select(
        "client_id", "batch_id", "model", "scored_at", "fraud_probability"
    )
    return monitoring.with_predictions(scores_df)


def prediction_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all predictions, rewrite the latest batch to simulate a rerun, and read the table back."""
    predictions_df = _load_predictions(spark, data_dir)
    path = scratch_folder(spark, "predictions")
    write_predictions(predictions_df, path)
    latest_batch_id = predictions_df.selectExpr("max(batch_id)").first()[0]
    write_predictions(predictions_df.filter(F.col("batch_id") == latest_batch_id), path)
    return read_predictions(spark, path, predictions_df.schema.toDDL())


PREDICTIONS_SQL = f"""
SELECT client_id, batch_id, model, scored_at, fraud_probability, fraud_prediction, risk_level FROM {SCORES_WITH_PREDICTIONS_SQL}"""


def threshold_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each score with its binary prediction: 1 if strictly above the threshold."""
    return _load_predictions(spark, data_dir).drop("risk_level")


THRESHOLD_PREDICTION_SQL = f"SELECT * EXCLUDE (risk_level) FROM ({PREDICTIONS_SQL})"


def risk_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each score with its risk level."""
    return _load_predictions(spark, data_dir).drop("fraud_prediction")


RISK_LEVEL_SQL = f"SELECT * EXCLUDE (fraud_prediction) FROM ({PREDICTIONS_SQL})"


def batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute client counts by risk level and the mean and maximum fraud probability for each scoring batch."""
    return monitoring.batch_summary(_load_predictions(spark, data_dir))


BATCH_SUMMARY_SQL = f"""
SELECT batch_id, count(*) AS total_customers, count(*) FILTER (risk_level = 'HIGH') AS high_risk_customers,
       count(*) FILTER (risk_level = 'MEDIUM') AS medium_risk_customers,
       count(*) FILTER (risk_level = 'LOW') AS low_risk_customers, avg(fraud_probability) AS avg_fraud_probability,
       max(fraud_probability) AS max_fraud_probability, max(scored_at) AS processing_time
FROM {SCORES_WITH_PREDICTIONS_SQL} GROUP BY batch_id"""


def prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monitoring metrics for each scoring batch without writing them."""
    return monitoring.prediction_log(_load_predictions(spark, data_dir)).select(
        "batch_id", *monitoring.LOG_METRICS
    )


LOG_METRICS_SQL = """
    count(*) AS total_predictions, sum(fraud_prediction)::DOUBLE / count(*) AS fraud_rate,
    avg(fraud_probability) AS avg_probability, count(*) FILTER (risk_level = 'HIGH') AS high_risk_count,
    abs(fraud_rate - 0.05::DOUBLE) > 0.02::DOUBLE AS drift_alert"""

PREDICTION_LOG_SQL = f"SELECT batch_id, {LOG_METRICS_SQL} FROM {SCORES_WITH_PREDICTIONS_SQL} GROUP BY batch_id"


def drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for the scoring batches whose predicted fraud rate drifts from the baseline."""
    return monitoring.drift_alerts(
        monitoring.prediction_log(_load_predictions(spark, data_dir))
    )


DRIFT_ALERTS_SQL = f"""
SELECT batch_id, 'DRIFT_ALERT' AS alert_type, max(scored_at) AS alerted_at,
       sum(fraud_prediction)::DOUBLE / count(*) AS current_fraud_rate, 0.05::DOUBLE AS baseline_fraud_rate,
       abs(current_fraud_rate - baseline_fraud_rate) AS difference
FROM {SCORES_WITH_PREDICTIONS_SQL} GROUP BY batch_id HAVING difference > 0.02::DOUBLE"""


def _monitor_history(spark: SparkSession, data_dir: str) -> MonitoringResult:
    output_dir = scratch_folder(spark, "monitoring")
    for run_df in split_into_runs(_load_predictions(spark, data_dir), runs=2):
        result = monitor_batches(run_df, output_dir, RUN_TIME)
    return result


def monitor_scored_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the score history in two runs of the monitoring job and return the stored log."""
    return _monitor_history(spark, data_dir).history.select(
        "batch_id", *monitoring.LOG_METRICS
    )


def monitor_log_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the score history in two runs of the monitoring job and return the stored alerts."""
    return _monitor_history(spark, data_dir).alerts
