"""Tests for vector search against a brute-force baseline."""

import math

import numpy as np
import pytest

from metersift.llm import queries
from metersift.llm.permutation_index import (
    InvertedFiles,
    build_index,
    nearest_pivots,
    recall,
)
from metersift.runtime import create_small_dataframe
from tests.llm import brute_force
from tests.support import assert_same_rows


def make_embeddings_df(spark, rows):
    return create_small_dataframe(
        spark, rows, "vec_id long, embedding array<double>"
    ).selectExpr("*", "'x' AS id", "0 AS score")


def test_inverted_files_compute_footrule_distance():
    rng = np.random.default_rng(0)
    pivot_orders = nearest_pivots(rng.normal(size=(50, 4)), rng.normal(size=(20, 4)), 6)
    ranks = np.array(
        [
            [list(order).index(p) if p in order else 6 for p in range(20)]
            for order in pivot_orders
        ]
    )
    assert list(InvertedFiles.of(pivot_orders, 20).footrule(pivot_orders[3])) == list(
        np.abs(ranks - ranks[3]).sum(axis=1)
    )


def test_query_finds_nearest_neighbours_with_exact_scores(spark, sample_dir):
    rows = spark.read.parquet(f"{sample_dir}/embeddings.parquet").collect()
    vectors = {row.vec_id: np.array(row.embedding) for row in rows}
    result_df = queries.nearest_vectors(spark, sample_dir)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    expected = {
        (q, n)
        for q in vectors
        if q % 20 == 0
        for n, _ in brute_force.nearest_by_inner_product(vectors, q, 20)
    }
    scores = {(row.query_id, row.vec_id): row.score for row in result_df.collect()}
    assert len(scores) == len(expected) and len(expected & scores.keys()) >= 0.95 * len(
        expected
    )
    assert scores == pytest.approx(
        {(q, n): vectors[q] @ vectors[n] for q, n in scores}, abs=1e-14
    )


@pytest.mark.parametrize(
    "shape", ["sphere", "uneven lengths", "off centre", "a third in one spot"]
)
def test_recall_on_difficult_distributions(spark, shape):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(6000, 48))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    if shape == "uneven lengths":
        points *= rng.lognormal(0, 0.7, (6000, 1))
    elif shape == "off centre":
        points += 0.2
    elif shape == "a third in one spot":
        points[::3] = points[0] + 0.01 * points[::3]
    embeddings_df = make_embeddings_df(spark, enumerate(points.tolist()))
    index = build_index(embeddings_df, shard_bytes=4 << 20)
    queries_df = embeddings_df.filter("vec_id % 50 = 0")
    assert index.n_shards == 2
    assert (
        recall(index.search(queries_df, 20), index.exact_search(queries_df, 20)) >= 0.9
    )


def test_ignores_invalid_rows_and_breaks_ties_by_smaller_id(spark):
    valid_rows = [
        (5, [1.0, 0.0]),
        (3, [1.0, 0.0]),
        (3, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [-2.0, 1.0]),
        (2, [-3.0, 1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    embeddings_df = make_embeddings_df(
        spark, [*valid_rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)]
    )
    actual = (
        build_index(embeddings_df)
        .search(embeddings_df.filter("vec_id NOT IN (1, 5)"), 20)
        .collect()
    )
    assert_same_rows(
        actual,
        [
            (3, 1, 1, 1.0),
            (3, 2, 5, 1.0),
            (3, 3, 2, -2.0),
            (2, 1, 1, -2.0),
            (2, 2, 3, -2.0),
            (2, 3, 5, -2.0),
        ],
    )
    assert (
        build_index(embeddings_df.filter("vec_id = 10"))
        .search(embeddings_df, 20)
        .collect()
        == []
    )
