"""Training must not launch a Spark job per level of each tree, which would mean thousands at full settings."""

import uuid
from datetime import datetime
from unittest.mock import patch

import pytest

from metersift.ml import boosting, learners
from metersift.ml.learners import FOREST, Boosting, Forest
from metersift.ml.model import FraudModel
from metersift.ml.preparation import build_numeric_preprocessor
from metersift.plans import table_training, training, tuning

KEY = "client_id"
FEATURES = ["a", "b", "c"]
RUN_TIME = datetime(2025, 1, 1)
DEEP = Forest(trees=8, min_leaf_rows=1)
LONG = Boosting(rounds=60)


@pytest.fixture(scope="module")
def rows(spark):
    feature_exprs = [
        f"pmod(hash(id, '{name}'), 100) / 100 AS {name}" for name in FEATURES
    ]
    features_df = spark.range(0, 1000, 1, 2).selectExpr(
        f"string(id) AS {KEY}", *feature_exprs
    )
    return features_df.selectExpr(
        "*", f"int(a * b + pmod(hash({KEY}), 100) / 150 > 0.8) AS target"
    )


def run_and_count_jobs(spark, func, *args):
    """Call ``func`` and return its result and the number of Spark jobs it launched."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        return func(*args), len(sc.statusTracker().getJobIdsForGroup(job_group_id))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


def test_single_block_boosting_runs_fewer_jobs_than_rounds(spark, rows):
    model, num_jobs = run_and_count_jobs(
        spark, FraudModel.fit, rows, [KEY], build_numeric_preprocessor(FEATURES), LONG
    )
    assert num_jobs < 30 and model.classifier.table().count() == LONG.rounds


def test_tuning_deep_forests_bins_data_once_per_fold(spark, rows, tmp_path):
    rows.write.parquet(table_path := f"{tmp_path}/table.parquet")
    with patch.object(
        learners.BinnedSet, "of", wraps=learners.BinnedSet.of
    ) as binning_spy:
        results_df = tuning.tune_forest(
            spark, table_path, KEY, str(tmp_path), RUN_TIME, depths=[20], folds=2
        )
    assert results_df.count() == 4 and binning_spy.call_count == 2 + 1


def test_feature_ranking_runs_fewer_jobs_than_tree_levels_per_fit(
    spark, rows, tmp_path
):
    ranked_df, num_jobs = run_and_count_jobs(
        spark, table_training.rank_features, rows, KEY, str(tmp_path), [DEEP, LONG]
    )
    assert num_jobs < 100 and {
        row.feature for row in ranked_df.filter("rank_no = 3").collect()
    } == {"c"}


def test_training_and_saving_full_forest_runs_fewer_jobs_than_trees(
    spark, rows, tmp_path
):
    _, num_jobs = run_and_count_jobs(
        spark, training.train_model, rows, FOREST, str(tmp_path)
    )
    assert (
        num_jobs < 30
        and FraudModel.load(spark, str(tmp_path)).classifier.table().count()
        == FOREST.trees
    )


@pytest.mark.parametrize("batches", [1, 16])
def test_multi_block_boosting_runs_fewer_jobs_than_rounds_even_with_empty_blocks(
    spark, rows, monkeypatch, batches
):
    vectors_df = build_numeric_preprocessor(FEATURES).transform(
        rows.repartition(batches)
    )
    binned = learners.BinnedSet.of(vectors_df, [KEY], LONG.bins)
    single_block_model = LONG.grow(binned)
    monkeypatch.setattr(boosting, "BLOCK_BYTES", 15_000)
    monkeypatch.setattr(boosting, "RESIDENT_BLOCK_BYTES", 15_000)
    multi_block_model, num_jobs = run_and_count_jobs(spark, LONG.grow, binned)
    assert num_jobs < 10 and sorted(multi_block_model.table().collect()) == sorted(
        single_block_model.table().collect()
    )


def test_level_wise_boosting_builds_same_trees_when_blocks_exceed_cores(
    spark, rows, monkeypatch
):
    learner = Boosting(rounds=5, depth=2)
    binned = learners.BinnedSet.of(
        build_numeric_preprocessor(FEATURES).transform(rows), [KEY], learner.bins
    )
    single_block_model = learner.grow(binned)
    monkeypatch.setattr(boosting, "simultaneous_tasks", lambda spark: 1)
    monkeypatch.setattr(boosting, "BLOCK_BYTES", 60_000)
    monkeypatch.setattr(boosting, "MAX_BLOCK_BYTES", 60_000)
    monkeypatch.setattr(boosting, "ROUNDS_PER_SAVE", 2)
    multi_block_model, num_jobs = run_and_count_jobs(spark, learner.grow, binned)
    assert num_jobs > 10 and sorted(multi_block_model.table().collect()) == sorted(
        single_block_model.table().collect()
    )
