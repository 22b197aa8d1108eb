"""Queries that merge the training tables and report on their data quality."""

from pyspark.sql import DataFrame, SparkSession

from metersift.operators import invoices, profiling
from metersift.operators.merge import merge_invoices
from metersift.plans import loading
from metersift.plans.loading import read_training_tables
from metersift.queries.common import DATE_SQL, INVOICES_SQL, MERGED_SQL, repeat_sql
from metersift.runtime import scratch_folder
from metersift.sources.tables import read_invoices, read_merged, write_table


def _load_merged_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.aggregate_merged_stats(*read_training_tables(spark, data_dir))


def scan_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training and held-out tables with their declared schemas and count their rows."""
    return profiling.row_counts(loading.read_raw_tables(spark, data_dir))


ROW_COUNTS_SQL = repeat_sql(
    "SELECT '{0}' AS table_name, count(*) AS row_count FROM {0}",
    ("client_train", "invoice_train", "client_test", "invoice_test"),
    " UNION ALL ",
)


def merge_invoices_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the training invoices to their client rows and add total consumption."""
    return merge_invoices(*read_training_tables(spark, data_dir))


def prepare_training_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full loading job and return the merged table it wrote."""
    return loading.prepare_training_data(
        spark, data_dir, scratch_folder(spark, "loading")
    ).merged


MERGED_TABLE_SQL = f"SELECT * FROM {MERGED_SQL}"


def merged_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the merged table through CSV with a header. Lossless, except that empty strings become null."""
    path = f"{scratch_folder(spark, 'handover')}/train_merged.csv"
    write_table(merge_invoices_clients(spark, data_dir), path)
    return read_merged(spark, path)


MERGED_AFTER_CSV_SQL = f"""
SELECT * REPLACE ({repeat_sql("nullif({0}, '') AS {0}", ("client_id", "invoice_date", "counter_statue", "creation_date"))})
FROM {MERGED_SQL}"""


def basic_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row counts and class balance of the training tables before they are merged."""
    return profiling.basic_stats(*read_training_tables(spark, data_dir))


BASIC_STATS_SQL = """
SELECT *, fraud_count / nullif(fraud_count + normal_count, 0) AS fraud_rate,
       total_invoices / nullif(total_customers, 0) AS avg_invoices_per_customer
FROM (SELECT count(*) AS total_customers, (SELECT count(*) FROM invoice_train) AS total_invoices,
             count(*) FILTER (target = 1) AS fraud_count, count(*) FILTER (target = 0) AS normal_count
      FROM client_train)"""


def unlabelled_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unlabelled merged rows by cause: null join key, no matching client or null target."""
    return profiling.count_unlabelled_rows(_load_merged_stats(spark, data_dir))


UNLABELLED_INVOICES_SQL = f"""
SELECT count(*) AS merged_rows, count(*) FILTER (target IS NULL) AS unlabelled_rows,
       count(*) FILTER (client_id IS NULL) AS null_key_rows,
       count(*) FILTER (client_id IS NOT NULL AND client_row_id IS NULL) AS orphan_rows,
       count(*) FILTER (client_row_id IS NOT NULL AND target IS NULL) AS null_target_rows
FROM {MERGED_SQL}"""


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates, negative and zero consumption, and meter rollbacks in the merged table."""
    return profiling.quality_report(*read_training_tables(spark, data_dir))


DATA_QUALITY_SQL = f"""
WITH merged AS {MERGED_SQL}, different AS (SELECT DISTINCT * EXCLUDE (invoice_id, client_row_id) FROM merged)
SELECT count(*) AS merged_rows, count(*) - (SELECT count(*) FROM different) AS duplicates,
       count(*) FILTER (consommation_level_1 < 0) AS negative_consumption,
       count(*) FILTER (total_consumption = 0) AS zero_consumption,
       count(*) FILTER (new_index < old_index) AS invalid_readings
FROM merged"""


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows in the merged table, excluding the first occurrence of each."""
    return data_quality_report(spark, data_dir).select("merged_rows", "duplicates")


DUPLICATE_ROWS_SQL = f"SELECT merged_rows, duplicates FROM ({DATA_QUALITY_SQL})"


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rule violations in the raw training invoices in a single scan, without a join."""
    return profiling.quality_rules(read_invoices(spark, data_dir, "invoice_train"))


RULE_VIOLATIONS_SQL = f"""
SELECT count(*) FILTER (consommation_level_1 < 0) AS negative_consumption,
       count(*) FILTER (total_consumption = 0) AS zero_consumption,
       count(*) FILTER (new_index < old_index) AS invalid_readings
FROM {INVOICES_SQL}"""


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column of the merged table."""
    return profiling.null_counts(_load_merged_stats(spark, data_dir))


NULL_COUNTS_SQL = f"""
SELECT * FROM (
    UNPIVOT (SELECT count(*) - count(COLUMNS(* EXCLUDE (invoice_id, client_row_id))) FROM {MERGED_SQL})
    ON COLUMNS(*) INTO NAME column_name VALUE missing_count)"""


def cohort_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean consumption, zero-consumption rate, invoices per client and tier means for each label."""
    return profiling.cohort_stats(_load_merged_stats(spark, data_dir))


COHORT_STATS_SQL = f"""
SELECT target, count(*) AS invoice_count, count(DISTINCT client_id) AS client_count,
       count(*) / count(DISTINCT client_id) AS avg_invoices, avg(total_consumption) AS avg_consumption,
       avg((total_consumption = 0)::INT) AS zero_consumption_rate,
       {repeat_sql("avg(consommation_level_{0}) AS level_{0}_avg", (1, 2, 3, 4))}
FROM {MERGED_SQL} WHERE target IN (0, 1) GROUP BY target"""


def cohort_tier_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean consumption in each price tier, per label."""
    return cohort_insights(spark, data_dir).select(
        "target", *(f"level_{tier}_avg" for tier in (1, 2, 3, 4))
    )


COHORT_TIER_MEANS_SQL = f"SELECT target, COLUMNS('^level_') FROM ({COHORT_STATS_SQL})"


def approx_cohort_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct billed clients and invoices per client for each label and region."""
    return profiling.estimate_cohort_clients(
        *read_training_tables(spark, data_dir, ordered=False)
    )


def total_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum consumption across all tiers for each training invoice."""
    totals_df = invoices.with_total_consumption(
        read_invoices(spark, data_dir, "invoice_train")
    )
    return totals_df.select("invoice_id", "client_id", "total_consumption")


TOTAL_CONSUMPTION_SQL = (
    f"SELECT invoice_id, client_id, total_consumption FROM {INVOICES_SQL}"
)


def meter_row_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each training invoice's total, reading difference and coefficient-adjusted consumption."""
    return invoices.with_meter_values(
        read_invoices(spark, data_dir, "invoice_train")
    ).select(
        "invoice_id",
        "client_id",
        "total_consumption",
        "reading_difference",
        "coefficient_adjusted_consumption",
    )


METER_ROW_VALUES_SQL = f"""
SELECT invoice_id, client_id, total_consumption, new_index - old_index AS reading_difference,
       total_consumption * counter_coefficient AS coefficient_adjusted_consumption
FROM {INVOICES_SQL}"""


def parse_invoice_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed date, year, month and quarter of each training invoice with a valid date."""
    valid_df = invoices.filter_valid_dates(
        read_invoices(spark, data_dir, "invoice_train")
    )
    return valid_df.select(
        "invoice_id", "client_id", "invoice_date", "year", "month", "quarter"
    )


INVOICE_DATES_SQL = f"""
SELECT *, {repeat_sql("{0}(invoice_date)::INT AS {0}", ("year", "month", "quarter"))}
FROM (SELECT invoice_id, client_id, {DATE_SQL.format("invoice_date")} AS invoice_date FROM invoice_train)
WHERE invoice_date IS NOT NULL"""
