"""Shared run timestamp, input readers and DuckDB SQL fragments for the predefined queries."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from metersift.ml.columns import sanitize
from metersift.operators.sampling import filter_labelled
from metersift.schemas import TIER_COLUMNS
from metersift.sources.tables import find_table, read_scores, read_table

# A fixed run timestamp keeps account ages and run names deterministic, so results are reproducible.
RUN_TIME = datetime(2025, 1, 1)

PROFILE_KEY = "customer_id"

# Behavioural measures recorded by the metering system, in table column order.
MEASURES = (
    "monthly_consumption",
    "peak_usage_ratio",
    "billing_anomaly_score",
    "payment_delays",
    "complaint_count",
    "meter_reading_gaps",
    "usage_volatility",
    "night_usage_ratio",
    "seasonal_deviation",
)


def usage_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw usage profiles exported by the metering system."""
    return read_table(spark, data_dir, "usage_profiles")


def read_clean_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each customer's key, label and measures, with the measures sanitized to finite values."""
    return sanitize(
        usage_profiles(spark, data_dir).selectExpr(PROFILE_KEY, "target", *MEASURES),
        MEASURES,
    )


def read_labelled_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return :func:`read_clean_measures` filtered to labelled (inspected) customers."""
    return filter_labelled(read_clean_measures(spark, data_dir))


def score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the scores of all models and runs, with ground-truth labels from later inspections."""
    return read_scores(spark, find_table(spark, data_dir, "score_history"))


def repeat_sql(template: str, names: Iterable[object], separator: str = ", ") -> str:
    """Format a SQL template once per name, substituting it for ``{0}``, and join the results with ``separator``."""
    return separator.join(template.format(name) for name in names)


def invoices_sql(table: str) -> str:
    """Build a DuckDB invoice subquery that replaces NaN and infinities with null and adds ``total_consumption``."""
    double_columns = ("counter_coefficient", *TIER_COLUMNS, "old_index", "new_index")
    return f"""(
    SELECT *, {repeat_sql("coalesce({0}, 0)", TIER_COLUMNS, " + ")} AS total_consumption
    FROM (SELECT * REPLACE ({repeat_sql("CASE WHEN isfinite({0}) THEN {0} END AS {0}", double_columns)}) FROM {table}))"""


def clients_sql(table: str, *attributes: str) -> str:
    """Build a DuckDB subquery that deduplicates clients, keeping the first non-null value of each attribute."""
    agg_exprs = repeat_sql(
        "first({0} ORDER BY row_id) FILTER ({0} IS NOT NULL) AS {0}", attributes
    )
    return f"(SELECT client_id, {agg_exprs} FROM {table} WHERE client_id IS NOT NULL GROUP BY client_id)"


INVOICES_SQL = invoices_sql("invoice_train")
DELIVERED_SQL = invoices_sql("invoice_data")
CLIENTS_SQL = clients_sql(
    "client_train", "disrict", "client_catg", "region", "creation_date", "target"
)
DELIVERED_CLIENTS_SQL = clients_sql("client_data", "district", "client_catg", "region")

MERGED_SQL = f"""(
    SELECT i.invoice_id, c.row_id AS client_row_id, i.* EXCLUDE (invoice_id, total_consumption),
           c.disrict AS district, c.client_catg, c.region, c.creation_date, c.target, i.total_consumption
    FROM {INVOICES_SQL} i LEFT JOIN client_train c ON i.client_id = c.client_id)"""

DAY_FIRST_DATE_SQL = r"""CASE WHEN regexp_full_match({0}, '\d\d?/\d\d?/\d\d\d\d')
    THEN try_strptime({0}, '%d/%m/%Y')::DATE END"""

DATE_SQL = rf"""CASE
    WHEN regexp_full_match({{0}}, '\d\d\d\d-\d\d-\d\d') THEN try_strptime({{0}}, '%Y-%m-%d')::DATE
    WHEN regexp_full_match({{0}}, '\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d')
        THEN try_strptime({{0}}, '%Y-%m-%d %H:%M:%S')::DATE
    ELSE {DAY_FIRST_DATE_SQL} END"""

CLEAN_NUMBER_SQL = "CASE WHEN isfinite({0}::DOUBLE) THEN {0}::DOUBLE ELSE 0 END"

MEASURES_SQL = f"(SELECT customer_id, target, {repeat_sql(CLEAN_NUMBER_SQL + ' AS {0}', MEASURES)} FROM usage_profiles)"

SCORES_WITH_PREDICTIONS_SQL = """(
    SELECT *, CASE WHEN fraud_probability > 0.5 THEN 1 ELSE 0 END AS fraud_prediction,
           CASE WHEN fraud_probability < 0.3 THEN 'LOW' WHEN fraud_probability < 0.7 THEN 'MEDIUM'
                ELSE 'HIGH' END AS risk_level
    FROM (SELECT * REPLACE (if(isnan(fraud_probability), NULL, fraud_probability) AS fraud_probability)
          FROM score_history))"""
