"""Queries for analysts and inspectors."""

from pyspark.sql import DataFrame, SparkSession

from metersift.operators import insights
from metersift.plans.loading import read_training_tables
from metersift.queries.common import (
    CLIENTS_SQL,
    SCORES_WITH_PREDICTIONS_SQL,
    invoices_sql,
    score_history,
)
from metersift.queries.features import CONSUMPTION_FEATURES_SQL
from metersift.sources.tables import read_clients, read_invoices


def most_erratic_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 clients by consumption volatility, with their region and label."""
    return insights.most_volatile_clients(*read_training_tables(spark, data_dir))


MOST_VOLATILE_CLIENTS_SQL = f"""
SELECT client_id, (row_number() OVER (ORDER BY round(consumption_volatility, 6) DESC, client_id))::INT AS rank_no,
       total_consumption_count AS invoice_count, total_consumption_mean, consumption_volatility, region, target
FROM ({CONSUMPTION_FEATURES_SQL}) LEFT JOIN {CLIENTS_SQL} USING (client_id)
WHERE consumption_volatility IS NOT NULL QUALIFY rank_no <= 100"""


def fraud_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate and lift among labelled clients for each district, category and region."""
    return insights.fraud_rate_by_segment(
        read_clients(spark, data_dir, "client_train", ["client_id", "target"])
    )


SEGMENT_FRAUD_RATES_SQL = f"""
WITH known AS (SELECT * FROM {CLIENTS_SQL} WHERE target IN (0, 1))
SELECT attribute, code, count(*) AS client_count, count(*) FILTER (target = 1) AS fraud_count,
       avg(target) AS fraud_rate, avg(target) / nullif((SELECT avg(target) FROM known), 0) AS lift
FROM (SELECT target, unnest(['district', 'category', 'region']) AS attribute,
             unnest([disrict, client_catg, region]) AS code FROM known)
GROUP BY attribute, code"""


def _unpivoted_features_sql(table: str) -> str:
    return f"""(UNPIVOT (
    SELECT client_id, avg(total_consumption) AS total_consumption_mean,
           coalesce(stddev_samp(total_consumption) / nullif(avg(total_consumption) + 1, 0), 0)
               AS consumption_volatility,
           avg((total_consumption = 0)::INT) AS zero_consumption_rate,
           (count(*) FILTER (new_index < old_index))::DOUBLE AS meter_rollbacks
    FROM {invoices_sql(table)} WHERE client_id IS NOT NULL GROUP BY client_id)
    ON COLUMNS(* EXCLUDE (client_id)) INTO NAME feature VALUE signal)"""


def cohort_feature_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean and median of the main fraud features between fraud and non-fraud clients."""
    return insights.cohort_feature_contrast(*read_training_tables(spark, data_dir))


COHORT_COMPARISON_SQL = f"""
SELECT target, feature, count(*) AS client_count, avg(signal) AS mean_value, median(signal) AS median_value
FROM {_unpivoted_features_sql("invoice_train")} JOIN {CLIENTS_SQL} USING (client_id) WHERE target IN (0, 1) GROUP BY ALL"""


def held_out_feature_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the shift in the main features between training and held-out clients, as a pre-scoring check."""
    return insights.feature_shift(
        read_invoices(spark, data_dir, "invoice_train"),
        read_invoices(spark, data_dir, "invoice_test"),
    )


FEATURE_SHIFT_SQL = f"""
SELECT *, (test_mean - train_mean) / nullif(train_std, 0) AS shift
FROM (SELECT feature, avg(signal) AS train_mean, stddev_samp(signal) AS train_std
      FROM {_unpivoted_features_sql("invoice_train")} GROUP BY feature)
FULL JOIN (SELECT feature, avg(signal) AS test_mean FROM {_unpivoted_features_sql("invoice_test")} GROUP BY feature)
USING (feature)"""


def inspection_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 clients to inspect in each region, ranked by their latest fraud probability."""
    return insights.inspection_worklist(
        score_history(spark, data_dir), read_clients(spark, data_dir, "client_train")
    )


INSPECTION_WORKLIST_SQL = f"""
WITH latest AS (
    SELECT * FROM {SCORES_WITH_PREDICTIONS_SQL} WHERE fraud_probability IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY scored_at DESC, fraud_probability DESC) = 1)
SELECT client_id, region,
       (row_number() OVER (PARTITION BY region ORDER BY fraud_probability DESC, client_id))::INT AS rank_no,
       fraud_probability, scored_at, risk_level
FROM latest LEFT JOIN {CLIENTS_SQL} USING (client_id) WHERE fraud_probability > 0.5 QUALIFY rank_no <= 20"""
