"""Trained trees are independent of partitioning and are persisted as a table."""

import tracemalloc
from unittest.mock import patch

import numpy as np
import pytest
from pyspark import RDD
from pyspark.ml.classification import GBTClassifier

from metersift.ml import bagging, boosting, tree_growth
from metersift.ml.binning import row_sampling_hash
from metersift.ml.learners import Boosting, Forest, with_probability
from metersift.ml.model import FraudModel, ModelUnavailableError
from metersift.ml.preparation import build_numeric_preprocessor
from metersift.ml.tree_growth import (
    TreeBuilder,
    Rows,
    TreeParams,
    Tree,
    bin_features,
    best_splits,
    grow_subtree,
)

FEATURES = ["a", "b", "c", "d"]


@pytest.fixture(scope="module")
def rows(spark):
    features_df = spark.range(0, 1500, 1, 5).selectExpr(
        "id", *(f"pmod(hash(id, '{n}'), 20) / 20 AS {n}" for n in FEATURES)
    )
    return features_df.selectExpr(
        "*", "int(a * b + c / 4 + pmod(hash(id), 100) / 200 > 0.85) AS target"
    )


@pytest.fixture(scope="module")
def vectors(rows):
    return build_numeric_preprocessor(FEATURES).transform(rows)


def predict_probabilities(classifier, vectors_df):
    return dict(
        with_probability(classifier, vectors_df)
        .select("id", "fraud_probability")
        .collect()
    )


def test_multi_block_forest_matches_single_block(vectors, monkeypatch):
    forest = Forest(trees=3)
    single_block_model = forest.fit(vectors, ["id"])
    monkeypatch.setattr(bagging, "BLOCK_BYTES", 50_000)
    monkeypatch.setattr(bagging, "BRANCH_BYTES", 25_000)
    monkeypatch.setattr(bagging, "TREES_PER_SHUFFLE", 2)
    multi_block_model = forest.fit(vectors, ["id"])
    assert predict_probabilities(multi_block_model, vectors) == predict_probabilities(
        single_block_model, vectors
    )
    assert list(multi_block_model.featureImportances) == pytest.approx(
        list(single_block_model.featureImportances)
    )


def test_leaves_meet_min_size_and_predict_weighted_fraud_rate(vectors):
    model = Forest(trees=3, depth=6).fit(vectors, ["id"])
    table = (
        vectors.withColumn("draw", row_sampling_hash(["id"]))
        .selectExpr("array(a, b, c, d)", "target", "draw")
        .toArrow()
    )
    bin_indices = bin_features(table[0].combine_chunks(), model.getOrDefault("edges"))
    labels = table[1].to_numpy()
    params = TreeParams(**model.getOrDefault("rules"))
    binned = Rows(bin_indices, labels, table[2].to_numpy().astype(np.uint32))
    assert np.bincount(labels) * params.label_weights == pytest.approx([750, 750])
    for tree_id, *record in model.table().collect():
        tree = Tree.of_record(record)
        in_bag_indices = np.flatnonzero(params.in_bag(binned.draws, tree_id))
        leaves, leaf_sizes = np.unique(
            tree.leaves(bin_indices, in_bag_indices), return_counts=True
        )
        assert (
            tree.depth == 6
            and leaf_sizes.min() >= 5
            and 2 * len(leaves) - 1 == len(tree.child)
        )
        _, total_weight, fraud_weight = (
            params.bootstrap(binned, tree_id)
            .histograms(tree, leaves)[:, :, 0]
            .sum(axis=2)
        )
        assert tree.value[leaves] == pytest.approx(
            fraud_weight / total_weight, abs=1e-6
        )


def test_saved_forest_round_trips_and_fails_to_load_if_incomplete(
    spark, rows, tmp_path
):
    model = FraudModel.fit(
        rows, ["id"], build_numeric_preprocessor(FEATURES), Forest(trees=30)
    )
    model.save(spark, str(tmp_path))
    loaded = FraudModel.load(spark, str(tmp_path))
    assert sorted(row.number for row in loaded.classifier.table().collect()) == list(
        range(30)
    )
    assert sorted(loaded.score(rows, ["id"]).collect()) == sorted(
        model.score(rows, ["id"]).collect()
    )
    next(tmp_path.glob("**/trees/*.parquet")).unlink()
    with pytest.raises(ModelUnavailableError, match="incomplete"):
        FraudModel.load(spark, str(tmp_path))


def test_multi_block_boosting_matches_single_block(vectors, monkeypatch):
    learner = Boosting(rounds=5, depth=3)
    single_block_model = learner.fit(vectors, ["id"])
    monkeypatch.setattr(boosting, "BLOCK_BYTES", 25_000)
    monkeypatch.setattr(boosting, "MAX_BLOCK_BYTES", 25_000)
    monkeypatch.setattr(boosting, "ROUNDS_PER_SAVE", 2)
    assert predict_probabilities(
        learner.fit(vectors, ["id"]), vectors
    ) == predict_probabilities(single_block_model, vectors)


def test_boosting_without_subsampling_matches_mllib(vectors):
    model = Boosting(rounds=4, depth=3, row_share=1, feature_share=1).fit(
        vectors, ["id"]
    )
    weight = model.getOrDefault("rules")["label_weights"][1]
    weighted_df = vectors.selectExpr(
        "features",
        "double(target) AS label",
        f"IF(target = 1, {weight}D, 1D) AS weight",
    )
    mllib_gbt = GBTClassifier(
        maxIter=4, maxDepth=3, stepSize=0.05, minInstancesPerNode=12, weightCol="weight"
    )
    assert predict_probabilities(model, vectors) == pytest.approx(
        predict_probabilities(mllib_gbt.fit(weighted_df), vectors), abs=1e-4
    )


def generate_random_rows(num_rows, num_features):
    rng = np.random.default_rng(0)
    bin_indices = rng.integers(0, 32, (num_features, num_rows), np.uint8)
    labels = rng.integers(0, 2, num_rows, np.uint8)
    return Rows(bin_indices, labels, np.arange(num_rows, dtype=np.uint32))


@pytest.mark.parametrize(("count", "passes"), [(500, 5), (40_000, 3)])
def test_histograms_are_exact_and_take_at_most_one_pass_per_feature(count, passes):
    binned = generate_random_rows(count, 5)
    params = TreeParams(5, 4, 32, 8, 12, 1.0, [1.0, 2.5], 42)
    builder = TreeBuilder(params, params.root(0))
    sample = params.residuals(binned, np.zeros(count), 0)
    with patch.object(np, "bincount", wraps=np.bincount) as bincount_spy, patch.object(
        np, "add", wraps=np.add
    ) as add_spy:
        histograms = sample.histograms(builder.tree, builder.nodes)
    assert sum(len(call.args[0]) for call in bincount_spy.call_args_list) == 0
    assert (
        sum(len(call.args[1]) for call in add_spy.at.call_args_list) == passes * count
    )
    row_stats = (
        None,
        np.where(binned.labels, 2.5, 1),
        np.where(binned.labels, 2.5, -1),
    )
    assert np.array_equal(
        histograms[:, 0],
        [
            [np.bincount(bin_indices, stat, 32) for bin_indices in binned.codes]
            for stat in row_stats
        ],
    )


def test_rows_in_finalized_leaves_are_skipped_at_deeper_levels():
    binned = generate_random_rows(8000, 3)
    params = TreeParams(3, 3, 32, 20, 1, 1.0, [1.0, 1.0], 42)
    binned.labels[binned.codes[0] > 2] = 0
    with patch.object(
        Tree, "descend", autospec=True, side_effect=Tree.descend
    ) as descend_spy:
        tree = grow_subtree(params, params.root(0), binned)
    assert (
        tree.depth > 10
        and sum(len(call.args[2]) for call in descend_spy.call_args_list) < 3 * 8000
    )
    assert not tree.predict(binned.codes)[binned.codes[0] > 2].any()


def test_split_search_on_wide_level_uses_bounded_memory():
    rng = np.random.default_rng(0)
    histograms = rng.permuted(
        rng.integers(1, 9, (3, 2000, 1, 32)).repeat(11, axis=2), axis=3
    ).astype(float)
    candidate_features = np.tile(np.arange(11), (2000, 1))
    tracemalloc.start()
    try:
        splits, (_, peak_bytes) = (
            best_splits(histograms, candidate_features, 5),
            tracemalloc.get_traced_memory(),
        )
    finally:
        tracemalloc.stop()
    assert peak_bytes < histograms.nbytes / 10
    for node in (0, 999, 1999):
        feature, split_bin = splits[node, 2:4].astype(int)
        left_count, left_weight, left_sum = histograms[
            :, node, feature, : split_bin + 1
        ].sum(axis=1)
        assert (splits[node, 4], splits[node, 6]) == (
            left_count,
            left_sum / left_weight,
        )
        assert np.array_equal(
            splits[[node]],
            best_splits(histograms[:, [node]], candidate_features[[node]], 5),
        )


def test_split_search_skips_empty_bins():
    binned = generate_random_rows(8000, 9)
    params = TreeParams(9, 3, 32, 20, 1, 1.0, [1.0, 1.0], 42)
    with patch.object(np, "square", wraps=np.square) as square_spy:
        tree = grow_subtree(params, params.root(0), binned)
    num_splits = len(tree.child) // 2
    assert (
        num_splits
        < sum(call.args[0].size for call in square_spy.call_args_list)
        < num_splits * params.tried * params.bins / 2
    )


def grow_reference_tree(params, binned):
    """Build tree 0 by brute force, computing full histograms for every node."""
    poisson_pmf = np.exp(-1.0) / np.cumprod([1, *range(1, 13)])
    bootstrap_counts = poisson_pmf.cumsum().searchsorted(
        params.uniform(binned.draws, 0), "right"
    )
    builder = TreeBuilder(params, params.root(0))
    in_bag_indices = np.flatnonzero(bootstrap_counts)
    weights = bootstrap_counts * np.array(params.label_weights)[binned.labels]
    row_stats = np.array([np.ones(len(weights)), weights, weights * binned.labels])
    while builder.is_open():
        leaves = builder.tree.leaves(binned.codes, in_bag_indices)
        candidate_features = builder.tried()
        histograms = np.zeros((3, *candidate_features.shape, params.bins))
        for (node, candidate_idx), feature in np.ndenumerate(candidate_features):
            node_rows = in_bag_indices[leaves == builder.nodes[node]]
            histograms[:, node, candidate_idx] = [
                np.bincount(
                    binned.codes[feature, node_rows], stat[node_rows], params.bins
                )
                for stat in row_stats
            ]
        builder.split(best_splits(histograms, candidate_features, params.min_leaf_rows))
        builder.close_settled()
    return builder.tree


@pytest.mark.parametrize(
    ("count", "bins"), [(0, 32), (7, 32), (3000, 1), (3000, 2), (3000, 32), (3000, 256)]
)
@pytest.mark.parametrize(
    "fraud_weight", [2.5, 2.0**22], ids=["light", "too_heavy_to_share_an_integer"]
)
def test_tree_matches_brute_force_reference(monkeypatch, count, bins, fraud_weight):
    binned = generate_random_rows(count, 9)
    params = TreeParams(9, 3, bins, 20, 5, 1.0, [0.75, fraud_weight], 42)
    binned.codes = np.random.default_rng(1).integers(
        0, bins, binned.codes.shape, np.uint8
    )
    expected = grow_reference_tree(params, binned).record()
    assert grow_subtree(params, params.root(0), binned).record() == expected
    monkeypatch.setattr(tree_growth, "HISTOGRAM_CELLS", 5 * params.tried * bins)
    monkeypatch.setattr(tree_growth, "CACHED_VALUES", 200)
    assert grow_subtree(params, params.root(0), binned).record() == expected


def test_trees_grown_in_single_task_are_stored_without_shuffle(vectors):
    with patch.object(
        RDD, "groupByKey", autospec=True, side_effect=RDD.groupByKey
    ) as group_by_key_spy:
        model = Forest(trees=20, depth=3).fit(vectors, ["id"])
    assert (
        sorted(row.number for row in model.table().collect()) == list(range(20))
        and not group_by_key_spy.called
    )
