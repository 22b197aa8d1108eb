"""Test that range bucketing and salting distribute hot keys and match plain window and join results."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from metersift.operators.lookup import join_lookup, fits_broadcast
from metersift.operators.ordering import (
    RANGE_BUCKET,
    exact_quantiles,
    with_running_totals,
    with_range_bucket,
)
from metersift.runtime import configured, create_small_dataframe
from tests.support import assert_same_rows, get_physical_plan


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share one hot key and a sixth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 6 <> 1 THEN string(id % 1000) END AS key"
    return spark.range(60_000).selectExpr("id", key_expr)


@pytest.mark.usefixtures("as_if_large")
def test_range_buckets_follow_sort_order_and_split_hot_keys(skewed):
    buckets = (
        with_range_bucket(skewed, ["key", "id"])
        .orderBy("key", "id")
        .toPandas()[RANGE_BUCKET]
    )
    assert buckets.is_monotonic_increasing
    assert buckets.value_counts().max() < len(buckets) / 12


def test_small_input_uses_single_range_bucket(spark):
    assert {
        row[RANGE_BUCKET]
        for row in with_range_bucket(spark.range(100), ["id"]).collect()
    } == {0}


@pytest.mark.usefixtures("as_if_large")
def test_running_totals_match_unbucketed_window(skewed):
    df = skewed.where("id < 3000").selectExpr("*", "id % 7 AS x")
    expected_df = df.selectExpr(
        "*",
        "sum(x) OVER (PARTITION BY key ORDER BY id)",
        "sum(x) OVER (PARTITION BY key)",
    )
    totals_df = with_running_totals(
        with_range_bucket(df, ["key", "id"]), ["key"], ["id"], ["x"]
    )
    assert_same_rows(totals_df.collect(), expected_df.collect())


@pytest.mark.usefixtures("as_if_large")
@given(seed=st.integers())
def test_exact_quantiles_match_numpy(spark, seed):
    rng = random.Random(seed)
    groups = {
        size: [rng.choice([0.0, 1.0, rng.gauss(0, 1), 1e12]) for _ in range(size)]
        for size in (1, 2, 5, 6, 301)
    }
    quantiles = {"least": 0.0, "low": 0.25, "median": 0.5, "high": 0.9, "greatest": 1.0}
    df = create_small_dataframe(
        spark,
        [(size, value) for size in groups for value in groups[size]],
        "n int, value double",
    )
    expected = [
        (size, *np.quantile(values, list(quantiles.values())).tolist())
        for size, values in groups.items()
    ]
    assert_same_rows(exact_quantiles(df, ["n"], quantiles).collect(), expected)


@pytest.mark.usefixtures("as_if_large")
def test_salted_join_matches_plain_join_and_balances_partitions(spark, skewed):
    lookup_df = create_small_dataframe(
        spark,
        [("hot", 1), ("hot", 2), (None, 3), ("2", 4), ("unused", 5)],
        "key string, code int",
    )
    with configured(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"},
    ):
        joined_df = join_lookup(skewed, lookup_df, "key", spread_by="id")
        assert_same_rows(
            joined_df.collect(), skewed.join(lookup_df, "key", "left").collect()
        )
        partition_sizes = (
            joined_df.selectExpr("spark_partition_id() AS task")
            .toPandas()["task"]
            .value_counts()
        )
    assert "SortMergeJoin" in get_physical_plan(joined_df)
    assert partition_sizes.max() < partition_sizes.sum() / 5


@pytest.mark.usefixtures("as_if_large")
def test_salted_join_distributes_hot_lookup_keys(spark, skewed):
    facts_df = create_small_dataframe(
        spark,
        [("hot", 1), ("hot", 2), (None, 3), ("unmatched", 4)],
        "key string, number int",
    )
    with configured(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"},
    ):
        joined_df = join_lookup(facts_df, skewed, "key", spread_by="number")
        assert_same_rows(
            joined_df.collect(), facts_df.join(skewed, "key", "left").collect()
        )
        partition_sizes = (
            joined_df.selectExpr("spark_partition_id() AS task")
            .toPandas()["task"]
            .value_counts()
        )
    assert partition_sizes.max() < partition_sizes.sum() / 5


@pytest.mark.usefixtures("as_if_large")
def test_salted_join_preserves_duplicates_when_both_sides_are_skewed(skewed):
    facts_df = skewed.where("id < 300")
    lookup_df = skewed.where("id < 200").selectExpr("key", "1 AS code")
    joined_df = join_lookup(facts_df, lookup_df, "key", spread_by="id")
    assert_same_rows(
        joined_df.collect(), facts_df.join(lookup_df, "key", "left").collect()
    )


def test_fits_broadcast_compares_measured_size_to_threshold(spark):
    with configured(spark, {"spark.metersift.broadcastBytes": "10000"}):
        assert fits_broadcast(spark.range(10).selectExpr("id", "'short' AS note"))
        assert not fits_broadcast(
            spark.range(10).selectExpr("id", "repeat('long', 500) AS note")
        )
        assert not fits_broadcast(spark.range(10_000))
