"""Tests for train/test splits, stratified folds, undersampling and class weights."""

import math
from collections import Counter

import numpy as np
import pytest

from metersift.operators import sampling
from metersift.queries import sampling as queries
from metersift.runtime import configured


def labels(spark, honest, fraud):
    return spark.range(honest + fraud).selectExpr("id", f"int(id < {fraud}) AS target")


@pytest.mark.parametrize(("honest", "fraud"), [(1003, 97), (3, 2), (8, 0), (0, 0)])
def test_sample_sizes_are_exact_per_class(spark, honest, fraud):
    df = labels(spark, honest, fraud)
    split_rows = sampling.stratified_split(df, ["id"]).collect()
    fold_counts = Counter(
        (row.target, row.fold)
        for row in sampling.stratified_folds(df, ["id"]).collect()
    )
    undersampled_rows = sampling.undersample(df, ["id"]).collect()
    assert sorted(row.id for row in split_rows) == list(range(honest + fraud))
    assert len(set(undersampled_rows)) == len(undersampled_rows)
    for label, count in enumerate((honest, fraud)):
        assert sum(
            row.target == label and row.split == "test" for row in split_rows
        ) == round(count / 5)
        sizes = [fold_counts[label, fold] for fold in range(5)]
        assert sum(sizes) == count and max(sizes) - min(sizes) <= 1
        assert sum(row.target == label for row in undersampled_rows) == min(
            honest, fraud
        )


@pytest.mark.parametrize(
    "operator",
    [
        sampling.stratified_split,
        sampling.random_split,
        sampling.stratified_folds,
        sampling.undersample,
    ],
)
def test_sampling_depends_on_seed_but_not_partitioning(spark, operator):
    df = labels(spark, 900, 100)
    baseline_rows = set(operator(df, ["id"]).collect())
    with configured(spark, {"spark.sql.shuffle.partitions": "37"}):
        assert (
            set(operator(df.orderBy(-df.id).repartition(3), ["id"]).collect())
            == baseline_rows
        )
    assert set(operator(df, ["id"], seed=1).collect()) != baseline_rows


@pytest.mark.parametrize("query", [queries.stratified_split, queries.random_split])
def test_splits_are_unbiased_across_ids_and_labels(spark, learnable_dir, query):
    split_pdf = query(spark, learnable_dir).orderBy("customer_id").toPandas()
    is_test = (split_pdf["split"] == "test").to_numpy()
    for subset in (
        *np.array_split(is_test, 4),
        is_test[split_pdf["target"] == 0],
        is_test[split_pdf["target"] == 1],
    ):
        assert abs(subset.sum() - 0.2 * len(subset)) <= 1.6 * math.sqrt(len(subset))


def test_class_weights_match_hand_computed_values(spark):
    weights_df = sampling.with_class_weights(labels(spark, 16, 4)).drop("id")
    assert set(weights_df.collect()) == {(0, 0.625, 1.0), (1, 2.5, 4.0)}
    assert set(
        sampling.with_class_weights(labels(spark, 4, 0)).drop("id").collect()
    ) == {(0, 0.5, 1.0)}
    assert sampling.with_class_weights(labels(spark, 0, 0)).collect() == []


def test_resampling_leaves_single_class_training_counts_unchanged(spark):
    stages = {
        row.stage: row[1:]
        for row in sampling.label_distribution(labels(spark, 2, 0)).collect()
    }
    assert stages["test"] == (0, 0, None)
    assert (
        stages["oversampled"]
        == stages["undersampled"]
        == stages["train"]
        == (2, 0, 0.0)
    )
