"""Queries that aggregate invoice histories and client records into per-client features."""

from pyspark.sql import DataFrame, SparkSession

from metersift.operators import features, profiles, sequences, statistics
from metersift.operators.merge import join_client_attributes, merge_invoices
from metersift.operators.sampling import filter_labelled
from metersift.plans import feature_table
from metersift.plans.loading import MERGED_TABLE, read_training_tables
from metersift.queries.common import (
    CLIENTS_SQL,
    DATE_SQL,
    DAY_FIRST_DATE_SQL,
    DELIVERED_CLIENTS_SQL,
    DELIVERED_SQL,
    INVOICES_SQL,
    MERGED_SQL,
    RUN_TIME,
    clients_sql,
    repeat_sql,
)
from metersift.queries.loading import INVOICE_DATES_SQL
from metersift.runtime import materialize, scratch_folder
from metersift.schemas import TIER_COLUMNS
from metersift.sources.documents import write_json
from metersift.sources.tables import read_clients, read_invoices, write_table


def _read_training_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_invoices(spark, data_dir, "invoice_train")


def _read_delivered_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    invoices = read_invoices(
        spark, data_dir, "invoice_data", features.SERVING_INVOICE_COLUMNS
    )
    return invoices, read_clients(spark, data_dir, "client_data")


def consumption_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-client total and tier consumption statistics, volatility, range and zero-consumption rate."""
    return statistics.consumption_features(_read_training_invoices(spark, data_dir))


CONSUMPTION_FEATURES_SQL = f"""
SELECT client_id, avg(t) AS total_consumption_mean, stddev_samp(t) AS total_consumption_std,
       min(t) AS total_consumption_min, max(t) AS total_consumption_max, count(t) AS total_consumption_count,
       sum(t) AS total_consumption_sum,
       {repeat_sql("avg({0}) AS {0}_mean, stddev_samp({0}) AS {0}_std, coalesce(sum({0}), 0) AS {0}_sum", TIER_COLUMNS)},
       stddev_samp(t) / nullif(avg(t) + 1, 0) AS consumption_volatility, max(t) - min(t) AS consumption_range,
       avg((t = 0)::INT) AS zero_consumption_rate
FROM (SELECT *, total_consumption AS t FROM {INVOICES_SQL}) WHERE client_id IS NOT NULL GROUP BY client_id"""


def billing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-client billing period statistics and distinct counts of remarks, meter statuses and meter codes."""
    return statistics.billing_features(_read_training_invoices(spark, data_dir))


BILLING_FEATURES_SQL = """
SELECT client_id, avg(months_number) AS months_number_mean, stddev_samp(months_number) AS months_number_std,
       min(months_number) AS months_number_min, max(months_number) AS months_number_max,
       count(DISTINCT reading_remarque) AS reading_remarque_nunique,
       count(reading_remarque) AS reading_remarque_count,
       count(DISTINCT counter_statue) AS counter_statue_nunique, count(DISTINCT counter_code) AS counter_code_nunique,
       months_number_std / nullif(months_number_mean + 1, 0) AS billing_irregularity,
       reading_remarque_nunique / nullif(reading_remarque_count, 0) AS remarks_frequency
FROM invoice_train WHERE client_id IS NOT NULL GROUP BY client_id"""


def meter_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-client meter reading and coefficient statistics, meter progression and rollback count."""
    return statistics.meter_features(_read_training_invoices(spark, data_dir))


METER_FEATURES_SQL = f"""
SELECT client_id, avg(d) AS reading_difference_mean, stddev_samp(d) AS reading_difference_std,
       min(d) AS reading_difference_min, max(d) AS reading_difference_max,
       avg(a) AS coefficient_adjusted_consumption_mean, stddev_samp(a) AS coefficient_adjusted_consumption_std,
       avg(c) AS counter_coefficient_mean, stddev_samp(c) AS counter_coefficient_std,
       count(DISTINCT c) AS counter_coefficient_nunique,
       {repeat_sql("min({0}) AS {0}_min, max({0}) AS {0}_max", ("old_index", "new_index"))},
       max(new_index) - min(old_index) AS meter_progression, count(*) FILTER (d < 0) AS meter_rollbacks
FROM (SELECT *, new_index - old_index AS d, counter_coefficient AS c, total_consumption * c AS a FROM {INVOICES_SQL})
WHERE client_id IS NOT NULL GROUP BY client_id"""


def temporal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each client's first and last invoice date, calendar coverage, tenure and mean days between invoices."""
    return statistics.temporal_features(_read_training_invoices(spark, data_dir))


TEMPORAL_FEATURES_SQL = f"""
SELECT client_id, min(invoice_date) AS invoice_date_min, max(invoice_date) AS invoice_date_max,
       count(*) AS invoice_date_count, {repeat_sql("count(DISTINCT {0}) AS {0}_nunique", ("year", "month", "quarter"))},
       max(invoice_date) - min(invoice_date) AS customer_tenure_days,
       customer_tenure_days / greatest(count(*) - 1, 1) AS avg_days_between_bills
FROM ({INVOICE_DATES_SQL}) WHERE client_id IS NOT NULL GROUP BY client_id"""


def profile_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each billed client's indicators, account age and label from deduplicated client records."""
    return profiles.billed_client_profiles(
        *read_training_tables(spark, data_dir), RUN_TIME.date()
    )


_ACCOUNT_AGE_SQL = f"coalesce((DATE '{RUN_TIME.date()}' - {DAY_FIRST_DATE_SQL.format('creation_date')}) / 365.25, 0)"

PROFILE_FEATURES_SQL = f"""
SELECT client_id, 'district_' || disrict AS district_indicator, 'category_' || client_catg AS category_indicator,
       'region_' || region AS region_indicator, {_ACCOUNT_AGE_SQL} AS account_age_years, target
FROM (SELECT DISTINCT client_id FROM invoice_train WHERE client_id IS NOT NULL)
LEFT JOIN {CLIENTS_SQL} USING (client_id)"""


def account_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each training client's account age in years, or 0 if the creation date cannot be parsed."""
    clients = read_clients(spark, data_dir, "client_train")
    return profiles.client_profiles(clients, RUN_TIME.date()).select(
        "client_id", "account_age_years"
    )


ACCOUNT_AGE_SQL = (
    f"SELECT client_id, {_ACCOUNT_AGE_SQL} AS account_age_years FROM {CLIENTS_SQL}"
)


def profile_dummies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the indicator list on the training clients, save it, and use it to one-hot encode the test clients."""
    train, test = (
        profiles.client_profiles(read_clients(spark, data_dir, name), RUN_TIME.date())
        for name in ("client_train", "client_test")
    )
    indicators = profiles.fit_indicators(train)
    write_json(
        spark, f"{scratch_folder(spark, 'profiles')}/indicators.json", indicators
    )
    return profiles.one_hot_encode_long(test, indicators)


_INDICATOR_NAMES_SQL = (
    "['district_' || disrict, 'category_' || client_catg, 'region_' || region]"
)

PROFILE_DUMMIES_SQL = f"""
WITH learned AS (SELECT DISTINCT unnest({_INDICATOR_NAMES_SQL}) AS name FROM {CLIENTS_SQL})
SELECT client_id, feature, coalesce(list_contains({_INDICATOR_NAMES_SQL}, feature), false)::INT AS is_set
FROM (SELECT *, unnest((SELECT list(name) FROM learned WHERE name IS NOT NULL)) AS feature
      FROM {clients_sql("client_test", "disrict", "client_catg", "region")})"""


def sequence_sql(invoices: str, order_by: str = "invoice_id") -> str:
    """Build a DuckDB subquery that computes sequence features from the ``invoices`` subquery."""
    return f"""(
    WITH placed AS (
        SELECT client_id, total_consumption AS total, row_number() OVER w AS place, lag(total) OVER w AS previous
        FROM {invoices} WHERE client_id IS NOT NULL WINDOW w AS (PARTITION BY client_id ORDER BY {order_by})),
    zeros AS (
        SELECT client_id, place - row_number() OVER (PARTITION BY client_id ORDER BY place) AS run
        FROM placed WHERE total = 0),
    streaks AS (
        SELECT client_id, max(n) AS streak FROM (SELECT client_id, count(*) AS n FROM zeros GROUP BY client_id, run)
        GROUP BY client_id)
    SELECT client_id, count(*) AS invoice_count,
           if(count(*) < 3, 0, coalesce(max((previous - total) / previous) FILTER (previous > 0), 0))
               AS max_consumption_drop,
           if(count(*) < 3, 0, (arg_max(total, place) - arg_min(total, place)) / count(*)) AS consumption_trend,
           coalesce(max(streak), 0) AS max_zero_consumption_streak
    FROM placed LEFT JOIN streaks USING (client_id) GROUP BY client_id)"""


def max_consumption_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each client's largest relative consumption drop between consecutive invoices, in file order."""
    return sequences.sequence_features(_read_training_invoices(spark, data_dir)).select(
        "client_id", "max_consumption_drop"
    )


MAX_CONSUMPTION_DROP_SQL = (
    f"SELECT client_id, max_consumption_drop FROM {sequence_sql(INVOICES_SQL)}"
)


def consumption_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each client's consumption change from first to last invoice in file order, divided by invoice count."""
    return sequences.consumption_trend(_read_training_invoices(spark, data_dir))


CONSUMPTION_TREND_SQL = (
    f"SELECT client_id, consumption_trend FROM {sequence_sql(INVOICES_SQL)}"
)


def max_zero_consumption_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each client's longest streak of zero-consumption invoices, in file order."""
    return sequences.sequence_features(_read_training_invoices(spark, data_dir)).select(
        "client_id", "max_zero_consumption_streak"
    )


ZERO_STREAK_SQL = (
    f"SELECT client_id, max_zero_consumption_streak FROM {sequence_sql(INVOICES_SQL)}"
)


def sequence_features_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute drop, trend and zero streak in invoice date order, so late-arriving invoices are sequenced correctly."""
    return sequences.sequence_features(
        _read_training_invoices(spark, data_dir), by_date=True
    )


SEQUENCE_BY_DATE_SQL = "SELECT * FROM " + sequence_sql(
    INVOICES_SQL, f"{DATE_SQL.format('invoice_date')} NULLS LAST, invoice_id"
)


def unusual_billing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each client's median billing period and count the periods longer than twice the median."""
    return sequences.billing_gaps(_read_training_invoices(spark, data_dir))


BILLING_GAPS_SQL = """
SELECT client_id, median_months, count(*) FILTER (months_number > 2 * median_months) AS unusual_billing_gaps
FROM (SELECT *, median(months_number::DOUBLE) OVER (PARTITION BY client_id) AS median_months FROM invoice_train)
WHERE client_id IS NOT NULL GROUP BY ALL"""


def attach_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delivered invoices per client and join the raw demographic codes, which are null if unknown."""
    invoices, clients = _read_delivered_tables(spark, data_dir)
    invoice_counts = statistics.aggregate_by_client(
        invoices, [statistics.Feature("billing_frequency", "count(*)")]
    )
    return join_client_attributes(invoice_counts, clients, features.SERVING_CODES)


DEMOGRAPHICS_SQL = f"""
SELECT client_id, count(*) AS billing_frequency, client_catg, region, district
FROM invoice_data LEFT JOIN {DELIVERED_CLIENTS_SQL} USING (client_id) WHERE client_id IS NOT NULL GROUP BY ALL"""


def serving_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 35 date-independent serving features for each client with delivered invoices."""
    return features.serving_features(*_read_delivered_tables(spark, data_dir))


_MOMENTS_SQL = (
    "coalesce(avg({0}), 0) AS {0}_mean, coalesce(stddev_samp({0}), 0) AS {0}_std"
)
_TIER_SQL = "coalesce(max({0}), 0) AS {0}_max, coalesce(min({0}), 0) AS {0}_min, coalesce(sum({0}), 0) AS {0}_sum"

SERVING_STATISTICS_SQL = f"""
SELECT client_id, {repeat_sql(_MOMENTS_SQL + ", " + _TIER_SQL, TIER_COLUMNS)}, count(new_index) AS new_index_count,
       {_MOMENTS_SQL.format("months_number")}, coalesce(min(months_number), 0) AS months_number_min,
       coalesce(max(months_number), 0) AS months_number_max, {_MOMENTS_SQL.format("counter_coefficient")},
       {repeat_sql("count(DISTINCT {0}) AS {0}_nunique", ("reading_remarque", "tarif_type"))},
       count(*) AS billing_frequency
FROM {DELIVERED_SQL} WHERE client_id IS NOT NULL GROUP BY client_id"""

SERVING_FEATURES_SQL = f"""
SELECT s.* EXCLUDE (billing_frequency), {repeat_sql("coalesce({0}, 0) AS {0}", ("client_catg", "region", "district"))},
       consommation_level_1_std AS consumption_volatility, consommation_level_1_mean AS avg_monthly_consumption,
       billing_frequency
FROM ({SERVING_STATISTICS_SQL}) s LEFT JOIN {DELIVERED_CLIENTS_SQL} USING (client_id)"""


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all features, including one-hot indicator columns, and the label for each billed training client."""
    merged = materialize(
        merge_invoices(*read_training_tables(spark, data_dir)), "merged"
    )
    return features.customer_features(merged, RUN_TIME.date())


def run_feature_job(
    spark: SparkSession, data_dir: str, output: str
) -> feature_table.FeatureTable:
    """Write the merged training table under ``output`` and run the feature job on it."""
    merged_path = f"{output}/{MERGED_TABLE}"
    write_table(merge_invoices(*read_training_tables(spark, data_dir)), merged_path)
    return feature_table.build_feature_table(
        spark, merged_path, output, RUN_TIME.date()
    )


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feature job end to end and return each client's key features from the output table."""
    return features.key_features(
        run_feature_job(spark, data_dir, scratch_folder(spark, "features")).features
    )


KEY_FEATURES_SQL = f"""
WITH described AS (
    SELECT client_id, avg(total_consumption) AS total_consumption_mean,
           coalesce(stddev_samp(total_consumption) / nullif(avg(total_consumption) + 1, 0), 0)
               AS consumption_volatility,
           avg((total_consumption = 0)::INT) AS zero_consumption_rate,
           coalesce(stddev_samp(months_number) / nullif(avg(months_number) + 1, 0), 0) AS billing_irregularity
    FROM {MERGED_SQL} GROUP BY client_id)
SELECT described.*, max_consumption_drop, max_zero_consumption_streak, target
FROM described JOIN {sequence_sql(MERGED_SQL)} USING (client_id) LEFT JOIN {CLIENTS_SQL} USING (client_id)"""


def key_feature_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key features of the first five clients, ordered by ``client_id``."""
    return features.preview(customer_features(spark, data_dir))


KEY_FEATURE_PREVIEW_SQL = (
    f"SELECT * FROM ({KEY_FEATURES_SQL}) ORDER BY client_id LIMIT 5"
)


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature table and count its clients, fraud cases and features per feature group."""
    return features.feature_summary(
        run_feature_job(spark, data_dir, scratch_folder(spark, "features")).features
    )


FEATURE_SUMMARY_SQL = f"""
SELECT total_customers, fraud_cases, 60 + indicators AS total_features, 14::BIGINT AS consumption_columns,
       15::BIGINT AS billing_columns, 5::BIGINT AS temporal_columns, indicators AS profile_columns,
       3::BIGINT AS fraud_specific_columns
FROM (SELECT count(*) AS total_customers, count(*) FILTER (target = 1) AS fraud_cases,
             {repeat_sql("count(DISTINCT {0}_indicator)", ("district", "category", "region"), " + ")} AS indicators
      FROM ({PROFILE_FEATURES_SQL}))"""


def feature_table_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature table and return its sidecar metadata, which marks each column as a feature or the target."""
    return run_feature_job(spark, data_dir, scratch_folder(spark, "features")).metadata


def feature_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature table and read back the training input: all features of the labelled clients."""
    output = scratch_folder(spark, "features")
    run_feature_job(spark, data_dir, output)
    return filter_labelled(
        feature_table.read_labelled_table(
            spark, f"{output}/{feature_table.FEATURE_TABLE}", "client_id"
        )
    )
