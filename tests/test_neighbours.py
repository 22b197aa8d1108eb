"""Test the nearest-neighbour join and SMOTE resampling against brute-force pairwise distances."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from metersift.queries import sampling as queries
from metersift.queries.common import MEASURES, read_labelled_measures
from tests.support import pairwise_distances

RNG = np.random.default_rng(3)

POINT_CLOUDS = {
    "uniform": RNG.random((1500, 9)),
    "grid with ties": RNG.integers(0, 7, (1500, 3)).astype(float),
    "a third are copies": RNG.normal(size=(1500, 4)) * (RNG.random((1500, 1)) > 1 / 3),
    "outliers": RNG.normal(size=(1500, 5))
    + RNG.choice([0, 1e11, -4e12], (1500, 5), p=[0.998, 0.001, 0.001]),
    "all equal": np.ones((300, 2)),
    "three rows": np.array([[0.0], [1.0], [5.0]]),
    "one row": np.zeros((1, 2)),
    "no rows": np.zeros((0, 2)),
}


def make_points_df(spark, points):
    feature_cols = [f"x{axis}" for axis in range(points.shape[1])]
    table = pa.table(
        {
            "id": np.arange(len(points)),
            **dict(zip(feature_cols, points.T.copy(), strict=True)),
        }
    )
    return spark.createDataFrame(table), feature_cols


@pytest.mark.parametrize(
    ("query", "labels"),
    [(queries.minority_neighbours, "1"), (queries.approx_neighbours, "0, 1")],
)
def test_neighbour_queries_match_brute_force_on_edge_cases(
    spark, odd_dir, query, labels
):
    pdf = (
        read_labelled_measures(spark, odd_dir)
        .where(f"target IN ({labels})")
        .orderBy("customer_id")
        .toPandas()
    )
    distances = pd.DataFrame(
        pairwise_distances(pdf[list(MEASURES)]), pdf.customer_id, pdf.customer_id
    )
    pairs = query(spark, odd_dir).orderBy("customer_id", "rank_no").collect()
    assert [pair.distance for pair in pairs] == pytest.approx(
        np.sort(distances, axis=1)[:, :3].ravel()
    )
    assert all(
        pair.distance == pytest.approx(distances[pair.customer_id][pair.neighbour_id])
        for pair in pairs
    )


def check_oversampling(result, k):
    original = result[result.copy_no == 0].set_index("customer_id")
    synthetic = result[result.copy_no > 0]
    minority = original[original.target == 1][list(MEASURES)]
    assert result.target.value_counts().nunique() == 1
    assert (
        original.neighbour_id.isna().all()
        and original.fraction.isna().all()
        and (synthetic.target == 1).all()
    )

    distances = pd.DataFrame(
        pairwise_distances(minority), minority.index, minority.index
    )
    for source_id, samples in synthetic.groupby("customer_id"):
        assert sorted(samples.copy_no) == list(range(1, len(samples) + 1))
        assert samples.neighbour_id.nunique() == min(k, len(samples))
        assert (
            distances[source_id][samples.neighbour_id]
            <= np.sort(distances[source_id])[k - 1]
        ).all()
    assert (
        np.ptp(
            synthetic.customer_id.value_counts().reindex(minority.index, fill_value=0)
        )
        <= 1
    )

    sources = minority.loc[synthetic.customer_id].to_numpy()
    neighbours = minority.loc[synthetic.neighbour_id].to_numpy()
    fractions = synthetic[["fraction"]].to_numpy()
    assert synthetic[list(MEASURES)].to_numpy() == pytest.approx(
        sources + fractions * (neighbours - sources)
    )
    assert (
        0 <= fractions.min()
        and fractions.max() < 1
        and fractions.mean() == pytest.approx(0.5, abs=0.1)
    )


@pytest.mark.parametrize("tables", ["odd_dir", "learnable_dir"])
def test_smote_interpolates_between_nearest_neighbours(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    check_oversampling(queries.smote(spark, data_dir).toPandas(), k=3)


@pytest.mark.parametrize("tables", ["odd_dir", "learnable_dir"])
def test_smote_enn_keeps_rows_whose_neighbours_share_their_label(
    spark, request, tables
):
    result = (
        queries.smote_enn(spark, request.getfixturevalue(tables))
        .orderBy("customer_id", "copy_no")
        .toPandas()
    )
    check_oversampling(result, k=5)
    neighbour_indices = np.argsort(
        pairwise_distances(result[list(MEASURES)]), axis=1, kind="stable"
    )[:, :3]
    labels = result.target.to_numpy()
    assert (
        result.kept == (labels[neighbour_indices] == labels[:, None]).all(axis=1)
    ).all()
