"""Queries that replay a table through a streaming job and return the job's final stored output."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from metersift.queries.common import (
    SCORES_WITH_PREDICTIONS_SQL,
    DELIVERED_CLIENTS_SQL,
    DELIVERED_SQL,
    PROFILE_KEY,
    usage_profiles,
)
from metersift.queries.features import sequence_sql
from metersift.queries.models import train_and_save_profile_model
from metersift.queries.monitoring import LOG_METRICS_SQL
from metersift.runtime import scratch_folder
from metersift.schemas import INVOICES
from metersift.sources.tables import conform_to_schema, find_table, read_clients
from metersift.streaming import invoices, scores
from metersift.streaming.feeds import DELIVERED_INVOICE_SCHEMA, SCORE_SCHEMA, backfill
from metersift.streaming.job import StreamJob

JobFactory = Callable[[DataFrame], StreamJob]


def _replay(
    spark: SparkSession, data_dir: str, table: str, schema: str, job_factory: JobFactory
) -> DataFrame:
    return backfill(
        spark,
        find_table(spark, data_dir, table),
        schema,
        job_factory,
        scratch_folder(spark, "stream"),
    )


def _replay_invoices(
    spark: SparkSession, data_dir: str, job_factory: JobFactory
) -> DataFrame:
    return _replay(
        spark,
        data_dir,
        "invoice_data",
        DELIVERED_INVOICE_SCHEMA,
        lambda df: job_factory(conform_to_schema(df, INVOICES)),
    )


def stream_merge_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest delivered invoices exactly once, enriched with client attributes and total consumption."""
    clients_df = read_clients(spark, data_dir, "client_data")
    return _replay_invoices(
        spark, data_dir, lambda df: invoices.land_invoices(df, clients_df)
    )


LANDED_INVOICES_SQL = f"""
SELECT DISTINCT invoice_id, batch_id, sent_at, client_id, district, client_catg, region, total_consumption
FROM {DELIVERED_SQL} LEFT JOIN {DELIVERED_CLIENTS_SQL} USING (client_id)"""


def stream_quality_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly data quality metrics for the invoice stream."""
    return _replay_invoices(spark, data_dir, invoices.quality_counters)


HOURLY_QUALITY_SQL = f"""
SELECT date_trunc('hour', sent_at) AS hour_start, count(*) AS invoice_count,
       count(*) FILTER (client_id IS NULL) AS missing_client_id,
       count(*) FILTER (consommation_level_1 < 0) AS negative_consumption,
       count(*) FILTER (total_consumption = 0) AS zero_consumption,
       count(*) FILTER (new_index < old_index) AS invalid_readings
FROM {DELIVERED_SQL} GROUP BY ALL"""


def stream_serving_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each client's serving statistics from the invoice stream."""
    return _replay_invoices(spark, data_dir, invoices.serving_statistics)


def stream_sequence_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track consumption drops, trend and zero streaks per client, handling late and duplicate invoices."""
    return _replay_invoices(spark, data_dir, invoices.sequence_signals)


DELIVERED_SEQUENCES_SQL = "SELECT * FROM " + sequence_sql(
    f"(SELECT DISTINCT ON (invoice_id) * FROM {DELIVERED_SQL})"
)


def stream_daily_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor a stream of scores for drift, per model and day."""
    return _replay(spark, data_dir, "score_history", SCORE_SCHEMA, scores.daily_drift)


DAILY_DRIFT_SQL = f"""
SELECT model, scored_at::DATE AS score_date, {LOG_METRICS_SQL} FROM {SCORES_WITH_PREDICTIONS_SQL} GROUP BY model, score_date"""


def stream_score_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a stream of unlabelled usage profiles with a saved model and assign risk levels."""
    schema = usage_profiles(spark, data_dir).drop("target").schema.toDDL()
    model_path = train_and_save_profile_model(spark, data_dir)
    return _replay(
        spark,
        data_dir,
        "usage_profiles",
        schema,
        lambda df: scores.score_rows(df, PROFILE_KEY, model_path),
    )
