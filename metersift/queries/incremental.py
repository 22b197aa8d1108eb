"""Queries that process a table over several runs of an incremental job and return the final state."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from metersift.ml.model import FraudModel
from metersift.plans import incremental
from metersift.queries.common import (
    SCORES_WITH_PREDICTIONS_SQL,
    DELIVERED_SQL,
    score_history,
)
from metersift.queries.models import train_and_save_serving_model
from metersift.runtime import scratch_folder
from metersift.sources.tables import read_clients, read_deliveries


def split_into_runs(df: DataFrame, runs: int = 3) -> list[DataFrame]:
    """Split ``df`` into ``runs`` DataFrames, each containing consecutive batches."""
    batch_ids = incremental.list_batch_ids(df)
    bounds = [len(batch_ids) * run // runs for run in range(runs + 1)]
    return [
        incremental.filter_by_batches(df, batch_ids[start:stop])
        for start, stop in pairwise(bounds)
    ]


def refresh_features_by_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh a feature table as deliveries arrive, updating only the clients that changed."""
    output = scratch_folder(spark, "current_features")
    for new_invoices in split_into_runs(read_deliveries(spark, data_dir)):
        features = incremental.refresh_features(new_invoices, output)
    return features


CURRENT_FEATURES_SQL = f"""
SELECT client_id, count(*) AS invoice_count, avg(total_consumption) AS total_consumption_mean,
       coalesce(stddev_samp(total_consumption), 0) AS total_consumption_std,
       avg((total_consumption = 0)::INT) AS zero_consumption_rate,
       count(*) FILTER (new_index < old_index) AS meter_rollbacks,
       count(DISTINCT reading_remarque) AS reading_remarque_nunique,
       count(*) FILTER (months_number > 2 * usual) AS unusual_billing_gaps, max(batch_id) AS last_batch_id
FROM (SELECT *, median(months_number::DOUBLE) OVER (PARTITION BY client_id) AS usual
      FROM (SELECT DISTINCT ON (invoice_id) * FROM {DELIVERED_SQL}))
WHERE client_id IS NOT NULL GROUP BY client_id"""


def upsert_current_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the scoring runs into a table of the current risk per client and model."""
    output = scratch_folder(spark, "current_risk")
    for new_scores in split_into_runs(score_history(spark, data_dir)):
        risk = incremental.upsert_current_risk(new_scores, output)
    return risk


CURRENT_RISK_SQL = f"""
SELECT client_id, model, batch_id, scored_at, fraud_probability, fraud_prediction, risk_level,
       count(DISTINCT batch_id) OVER (PARTITION BY client_id, model) AS batch_count
FROM {SCORES_WITH_PREDICTIONS_SQL}
QUALIFY row_number() OVER (
    PARTITION BY client_id, model ORDER BY scored_at DESC, batch_id DESC, fraud_probability DESC NULLS LAST) = 1"""


def rescore_changed_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore only the clients with new invoices after each group of deliveries."""
    model = FraudModel.load(spark, train_and_save_serving_model(spark, data_dir))
    clients = read_clients(spark, data_dir, "client_data")
    output = scratch_folder(spark, "rescoring")
    for new_invoices in split_into_runs(read_deliveries(spark, data_dir)):
        risk = incremental.rescore_changed_clients(model, new_invoices, clients, output)
    return risk
