"""Queries that clean, select, encode and scale features."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metersift.ml import categories, columns, scaling, selection
from metersift.ml.preparation import fit_table_preprocessor, internal_column_name
from metersift.ml.stages import QuartileScaler
from metersift.operators.sampling import filter_labelled
from metersift.plans.training import feature_names
from metersift.queries.common import (
    CLEAN_NUMBER_SQL,
    DATE_SQL,
    MEASURES,
    MEASURES_SQL,
    PROFILE_KEY,
    read_clean_measures,
    repeat_sql,
    read_labelled_measures,
    usage_profiles,
)
from metersift.queries.features import customer_features
from metersift.runtime import checkpoint, collect_small, scratch_folder
from metersift.sources.documents import write_json
from metersift.sources.tables import read_table, write_table

_NUMERIC_COLUMNS = (*MEASURES, "supply_voltage", "feed_in_credit")
_PLAUSIBLE_NUMBER_SQL = (
    "if(isfinite({0}::DOUBLE) AND abs({0}::DOUBLE) <= 1e10, {0}::DOUBLE, 0)"
)


def sanitize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the usage profiles to numeric features: invalid values become 0 and visit dates become epoch days."""
    clean_df = columns.sanitize(
        usage_profiles(spark, data_dir), [*MEASURES, "last_visit_date"]
    )
    return clean_df.selectExpr(
        PROFILE_KEY, *MEASURES, "last_visit_date AS last_visit_days", "target"
    )


SANITIZED_FEATURES_SQL = rf"""
SELECT customer_id, {repeat_sql(CLEAN_NUMBER_SQL + " AS {0}", MEASURES)},
       coalesce({DATE_SQL.format("last_visit_date")} - DATE '1970-01-01',
                if(regexp_full_match(last_visit_date, '[+-]?[0-9.]+'), try_cast(last_visit_date AS DOUBLE), NULL),
                0) AS last_visit_days,
       target
FROM usage_profiles"""


def dates_to_epoch_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each customer's last visit date to days since the Unix epoch, handling mixed input formats."""
    return sanitize_features(spark, data_dir).select(PROFILE_KEY, "last_visit_days")


VISIT_DAYS_SQL = f"SELECT customer_id, last_visit_days FROM ({SANITIZED_FEATURES_SQL})"


def sanitize_magnitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numeric features with missing and out-of-range values set to 0, not clipped."""
    profiles_df = usage_profiles(spark, data_dir)
    numeric_cols = columns.numeric_features(profiles_df, [PROFILE_KEY])
    return columns.sanitize(profiles_df, numeric_cols, columns.MAX_MAGNITUDE).select(
        PROFILE_KEY, *numeric_cols
    )


PLAUSIBLE_FEATURES_SQL = f"SELECT customer_id, {repeat_sql(_PLAUSIBLE_NUMBER_SQL + ' AS {0}', _NUMERIC_COLUMNS)} FROM usage_profiles"


def align_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the usage profiles with an external model's stored list of input features."""
    model_inputs = collect_small(
        read_table(spark, data_dir, "model_inputs"), "model inputs"
    )
    feature_cols = [
        row.feature_name for row in sorted(model_inputs, key=lambda row: row.slot)
    ]
    return columns.align(usage_profiles(spark, data_dir), [PROFILE_KEY], feature_cols)


ALIGNED_FEATURES_SQL = f"""
SELECT customer_id,
       [CASE name {repeat_sql("WHEN '{0}' THEN " + CLEAN_NUMBER_SQL, _NUMERIC_COLUMNS, " ")} ELSE 0 END FOR name IN names] AS features
FROM (SELECT *, (SELECT list(feature_name ORDER BY slot) FROM model_inputs) AS names FROM usage_profiles)"""


def drop_constant_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which features are constant across the labelled rows, and write the table without them."""
    profiles_df = usage_profiles(spark, data_dir)
    numeric_cols = columns.numeric_features(profiles_df, [PROFILE_KEY])
    ranges_df = checkpoint(
        selection.feature_ranges(
            columns.sanitize(filter_labelled(profiles_df), numeric_cols), numeric_cols
        )
    )
    write_table(
        profiles_df.drop(*selection.constant_features(ranges_df)),
        scratch_folder(spark, "varying_features"),
    )
    return ranges_df


CONSTANT_FEATURES_SQL = repeat_sql(
    f"""SELECT '{{0}}' AS feature, min({CLEAN_NUMBER_SQL}) AS min_value, max({CLEAN_NUMBER_SQL}) AS max_value,
       count(*) >= 2 AND min_value = max_value AS dropped FROM usage_profiles WHERE target IN (0, 1)""",
    _NUMERIC_COLUMNS,
    " UNION ALL ",
)


def robust_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each customer's measures by the labelled rows' exact medians and IQRs, and save the scaler."""
    measures_df = read_clean_measures(spark, data_dir)
    scaler = QuartileScaler(inputCols=MEASURES).fit(filter_labelled(measures_df))
    scaler.save(scratch_folder(spark, "scaler"))
    return scaler.transform(measures_df).drop("target")


_ROBUST_SQL = """({0} - (SELECT median({0}) FROM known))
    / (SELECT coalesce(nullif(quantile_cont({0}, 0.75) - quantile_cont({0}, 0.25), 0), 1) FROM known) AS {0}"""

ROBUST_SCALED_SQL = f"""
WITH known AS (SELECT * FROM {MEASURES_SQL} WHERE target IN (0, 1))
SELECT customer_id, {repeat_sql(_ROBUST_SQL, MEASURES)} FROM {MEASURES_SQL}"""


def approx_scaling_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the medians and quartiles for robust scaling from sketches, without a shuffle."""
    return scaling.estimate_quartiles(read_labelled_measures(spark, data_dir), MEASURES)


def anova_select_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each client feature's ANOVA F-score, select the top 50 and save their names."""
    labelled_df = filter_labelled(customer_features(spark, data_dir))
    feature_cols = feature_names(labelled_df)
    scores_df = checkpoint(
        selection.anova_scores(
            columns.sanitize(labelled_df, feature_cols), feature_cols
        )
    )
    selected_cols = selection.best_features(scores_df, feature_cols)
    write_json(
        spark,
        f"{scratch_folder(spark, 'selection')}/selected_features.json",
        selected_cols,
    )
    return scores_df.select(
        "feature", "f_score", F.col("feature").isin(selected_cols).alias("selected")
    )


def string_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the values of each categorical feature by descending frequency among the labelled rows."""
    profiles_df = usage_profiles(spark, data_dir)
    return categories.category_index(
        filter_labelled(profiles_df),
        columns.categorical_features(profiles_df, [PROFILE_KEY]),
    )


_CATEGORICAL_COLUMNS = ("tariff_plan", "meter_type")

CATEGORY_INDEX_SQL = repeat_sql(
    """SELECT '{0}' AS column_name, {0} AS category,
       (row_number() OVER (ORDER BY count(*) DESC, {0}) - 1)::INT AS category_index, count(*) AS frequency
    FROM usage_profiles WHERE target IN (0, 1) AND {0} IS NOT NULL GROUP BY {0}""",
    _CATEGORICAL_COLUMNS,
    " UNION ALL ",
)


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index and one-hot encode the categorical features, reserving the last slot for null and unseen values."""
    profiles_df = usage_profiles(spark, data_dir)
    encoded_df = fit_table_preprocessor(
        filter_labelled(profiles_df), [PROFILE_KEY], standardize=False
    ).transform(profiles_df)
    output_cols = []
    for i, name in enumerate(columns.categorical_features(profiles_df, [PROFILE_KEY])):
        one_hot_col = vector_to_array(f"{internal_column_name(i)}_encoded").cast(
            "array<int>"
        )
        output_cols += [
            F.col(f"{internal_column_name(i)}_index").alias(f"{name}_index"),
            one_hot_col.alias(f"{name}_encoded"),
        ]
    return encoded_df.select(PROFILE_KEY, *output_cols)


_KNOWN_CATEGORIES_SQL = """(SELECT coalesce(list(category ORDER BY category_index), []) FROM categories
    WHERE column_name = '{0}') AS {0}_known"""
_ENCODING_SQL = """coalesce(list_position({0}_known, {0}) - 1, len({0}_known))::INT AS {0}_index,
    [(slot = {0}_index)::INT FOR slot IN range(len({0}_known) + 1)] AS {0}_encoded"""

ONE_HOT_SQL = f"""
WITH categories AS ({CATEGORY_INDEX_SQL})
SELECT customer_id, {repeat_sql(_ENCODING_SQL, _CATEGORICAL_COLUMNS)}
FROM (SELECT *, {repeat_sql(_KNOWN_CATEGORIES_SQL, _CATEGORICAL_COLUMNS)} FROM usage_profiles)"""


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble a cleaned feature vector for each row, with the ordered feature names in the column metadata."""
    profiles_df = usage_profiles(spark, data_dir)
    preprocessor = fit_table_preprocessor(
        filter_labelled(profiles_df), [PROFILE_KEY], standardize=False
    )
    features_col = vector_to_array("features").alias(
        "features", metadata={"positions": preprocessor.positions}
    )
    return preprocessor.transform(profiles_df).select(
        PROFILE_KEY, "target", features_col
    )


ASSEMBLED_FEATURES_SQL = f"""
SELECT customer_id, target,
       tariff_plan_encoded::DOUBLE[] || meter_type_encoded::DOUBLE[] || [{repeat_sql(_PLAUSIBLE_NUMBER_SQL, _NUMERIC_COLUMNS)}]
           AS features
FROM usage_profiles JOIN ({ONE_HOT_SQL}) USING (customer_id)"""


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize feature vectors by the labelled rows' means and standard deviations, and save those statistics."""
    profiles_df = usage_profiles(spark, data_dir)
    preprocessor = fit_table_preprocessor(filter_labelled(profiles_df), [PROFILE_KEY])
    scaler = preprocessor.stages[-1]
    scaler_stats = {
        "positions": preprocessor.positions,
        "means": list(scaler.mean),
        "deviations": list(scaler.std),
    }
    write_json(
        spark, f"{scratch_folder(spark, 'scaler')}/standardization.json", scaler_stats
    )
    return preprocessor.transform(profiles_df).select(
        PROFILE_KEY, vector_to_array("features").alias("features")
    )


STANDARDIZED_FEATURES_SQL = f"""
WITH cells AS (
    SELECT customer_id, target, unnest(features) AS x, generate_subscripts(features, 1) AS slot
    FROM ({ASSEMBLED_FEATURES_SQL})),
moments AS (SELECT slot, avg(x) AS mean, stddev_samp(x) AS deviation FROM cells WHERE target IN (0, 1) GROUP BY slot)
SELECT customer_id, list(coalesce((x - mean) / nullif(deviation, 0), 0) ORDER BY slot) AS features
FROM cells LEFT JOIN moments USING (slot) GROUP BY customer_id"""
