"""Queries that split, weight and resample the labelled usage profiles."""

from pyspark.sql import DataFrame, SparkSession

from metersift.operators import resampling, sampling
from metersift.operators.neighbours import APPROXIMATE, nearest_neighbours
from metersift.queries.common import (
    MEASURES,
    PROFILE_KEY,
    read_labelled_measures,
    usage_profiles,
)
from metersift.runtime import scratch_folder


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.filter_labelled(usage_profiles(spark, data_dir)).select(
        PROFILE_KEY, "target"
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled rows 80/20 with exact counts per label."""
    return sampling.stratified_split(_labels(spark, data_dir), [PROFILE_KEY])


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled rows approximately 80/20, without stratification."""
    return sampling.random_split(_labels(spark, data_dir), [PROFILE_KEY])


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the labelled rows to five folds, stratified by label."""
    return sampling.stratified_folds(_labels(spark, data_dir), [PROFILE_KEY])


def undersample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undersample the majority class to the size of the minority class."""
    return sampling.undersample(_labels(spark, data_dir), [PROFILE_KEY])


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report class balance overall, per split, and after oversampling or undersampling the training rows."""
    return sampling.label_distribution(_labels(spark, data_dir))


LABEL_DISTRIBUTION_SQL = """
WITH counted AS (
    SELECT count(*) FILTER (target = 0) AS a0, count(*) FILTER (target = 1) AS a1,
           round(a0 / 5)::BIGINT AS t0, round(a1 / 5)::BIGINT AS t1, a0 - t0 AS r0, a1 - t1 AS r1,
           least(r0, r1) AS low, greatest(r0, r1) AS high
    FROM usage_profiles)
SELECT *, fraud_count / nullif(row_count, 0) AS fraud_rate FROM (
    SELECT unnest(['all', 'test', 'train', 'oversampled', 'undersampled']) AS stage,
           unnest([a0 + a1, t0 + t1, r0 + r1, if(low = 0, high, 2 * high), if(low = 0, high, 2 * low)]) AS row_count,
           unnest([a1, t1, r1, if(low = 0, r1, high), if(low = 0, r1, low)]) AS fraud_count
    FROM counted)"""


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add weights to each labelled row to offset class imbalance in the random forest and boosted trees."""
    return sampling.with_class_weights(_labels(spark, data_dir))


CLASS_WEIGHTS_SQL = """
SELECT customer_id, target, count(*) OVER () / (2 * count(*) OVER (PARTITION BY target)) AS balanced_weight,
       if(target = 1, sum(1 - target) OVER () / sum(target) OVER (), 1) AS boosting_weight
FROM usage_profiles WHERE target IN (0, 1)"""


def minority_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each fraud row's three exact nearest neighbours within the fraud class."""
    fraud_df = read_labelled_measures(spark, data_dir).filter("target = 1")
    neighbours_df = nearest_neighbours(
        fraud_df, [PROFILE_KEY], MEASURES, resampling.SMOTE_NEIGHBOURS
    )
    return neighbours_df.selectExpr(
        PROFILE_KEY, "rank_no", f"neighbour.{PROFILE_KEY} AS neighbour_id", "distance"
    )


def approx_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find three approximate nearest neighbours per labelled row, probing fewer cells than the exact search."""
    labelled_df = read_labelled_measures(spark, data_dir)
    neighbours_df = nearest_neighbours(
        labelled_df,
        [PROFILE_KEY],
        MEASURES,
        resampling.EDITING_NEIGHBOURS,
        ["target"],
        APPROXIMATE,
    )
    return neighbours_df.selectExpr(
        PROFILE_KEY,
        "rank_no",
        f"neighbour.{PROFILE_KEY} AS neighbour_id",
        "distance",
        "neighbour.target = target AS same_label",
    )


def smote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance the classes by interpolating synthetic rows between minority rows and their nearest neighbours."""
    return resampling.smote(
        read_labelled_measures(spark, data_dir), PROFILE_KEY, MEASURES
    )


def smote_enn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oversample with SMOTE, then flag the rows whose nearest neighbours share their label.

    The output is partitioned by that flag, so the ``kept=true`` partition is the training set.
    """
    resampled_df = resampling.smote_enn(
        read_labelled_measures(spark, data_dir), PROFILE_KEY, MEASURES
    )
    path = scratch_folder(spark, "edited")
    resampled_df.write.parquet(path, partitionBy="kept")
    return spark.read.schema(resampled_df.schema).parquet(path)
