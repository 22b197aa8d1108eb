"""Model tests, with quality evaluated on held-out rows. Small ensembles cover the same code paths as full-size ones."""

import math
from pathlib import Path

import numpy as np
import pytest
from metersift.ml.learners import Boosting, Forest
from metersift.ml.model import FraudModel, ModelUnavailableError
from metersift.ml.preparation import build_numeric_preprocessor
from metersift.operators.sampling import stratified_split
from metersift.plans import table_training
from metersift.queries import models
from metersift.queries.common import (
    MEASURES,
    PROFILE_KEY,
    read_labelled_measures,
    usage_profiles,
)
from metersift.sources.documents import publish_version
from tests.support import collect_by_key, pairwise_auc

FOREST = Forest(trees=12, depth=5)
BOOSTING = Boosting(rounds=6, depth=3)


@pytest.fixture(scope="module")
def rows(spark, learnable_dir):
    return read_labelled_measures(spark, learnable_dir)


@pytest.mark.parametrize(
    "learner", [FOREST, BOOSTING], ids=lambda learner: learner.name
)
def test_model_generalises_and_is_independent_of_partitioning(rows, learner):
    split_df = stratified_split(rows, [PROFILE_KEY])
    train_df = split_df.where("split = 'train'")
    test_df = split_df.where("split = 'test'").orderBy(PROFILE_KEY)
    baseline_pdf, repartitioned_pdf = (
        FraudModel.fit(df, [PROFILE_KEY], build_numeric_preprocessor(MEASURES), learner)
        .score(test_df, ["target"])
        .toPandas()
        for df in (train_df, train_df.repartition(5))
    )
    assert pairwise_auc(baseline_pdf.target, baseline_pdf.fraud_probability) > 0.75
    assert baseline_pdf.fraud_probability.to_numpy() == pytest.approx(
        repartitioned_pdf.fraud_probability.to_numpy()
    )


def test_model_round_trip_preserves_scores_on_edge_cases(spark, odd_dir):
    scores = collect_by_key(models.model_roundtrip(spark, odd_dir), PROFILE_KEY)
    assert len(scores) == usage_profiles(spark, odd_dir).count()
    for row in scores.values():
        assert 0 <= row.probability_before <= 1
        assert row.probability_after == pytest.approx(row.probability_before, abs=1e-12)


def test_predict_batch_scores_all_unlabelled_rows(spark, odd_dir):
    unlabelled_ids = {
        row[PROFILE_KEY]
        for row in usage_profiles(spark, odd_dir).collect()
        if row.target not in (0, 1)
    }
    scores = collect_by_key(models.predict_batch(spark, odd_dir), PROFILE_KEY)
    assert scores.keys() == unlabelled_ids
    assert all(
        row.fraud_prediction == (row.fraud_probability > 0.5) for row in scores.values()
    )


def test_load_returns_latest_model_and_raises_if_missing_or_incomplete(
    spark, rows, tmp_path
):
    with pytest.raises(ModelUnavailableError, match="No fitted model"):
        FraudModel.load(spark, str(tmp_path))
    for features in (MEASURES, MEASURES[:2]):
        FraudModel.fit(
            rows, [PROFILE_KEY], build_numeric_preprocessor(features), Forest(2, 2)
        ).save(spark, str(tmp_path))
    manifest = FraudModel.load(spark, str(tmp_path)).manifest
    assert (
        manifest["features"] == list(MEASURES[:2])
        and manifest["parameters"]["trees"] == 2
    )

    publish_version(
        spark, f"{tmp_path}/manifests", 3, {**manifest, "pipeline": "never written"}
    )
    with pytest.raises(ModelUnavailableError, match="incomplete"):
        FraudModel.load(spark, str(tmp_path))


@pytest.mark.parametrize("label", [0, 1])
def test_forest_trained_on_single_class_predicts_that_class(rows, label):
    model = FraudModel.fit(
        rows.where(f"target = {label}"),
        [PROFILE_KEY],
        build_numeric_preprocessor(MEASURES),
        FOREST,
    )
    assert model.score(rows, []).distinct().collect() == [(label,)]


def test_fit_raises_without_labelled_rows(rows):
    with pytest.raises(ValueError, match="no labelled rows"):
        FraudModel.fit(
            rows.where("false"),
            [PROFILE_KEY],
            build_numeric_preprocessor(MEASURES),
            FOREST,
        )


def test_feature_importances_are_normalized_and_ranked(spark, learnable_dir, tmp_path):
    profiles_df = usage_profiles(spark, learnable_dir)
    ranked_pdf = table_training.rank_features(
        profiles_df, PROFILE_KEY, str(tmp_path), [FOREST, BOOSTING]
    ).toPandas()
    assert set(ranked_pdf.model) == {FOREST.name, BOOSTING.name}
    for model, importances in ranked_pdf.groupby("model"):
        sorted_pdf = importances.sort_values(
            ["importance", "feature"], ascending=[False, True]
        ).set_index("feature")
        assert list(sorted_pdf.rank_no) == list(
            range(1, 12)
        ) and sorted_pdf.importance.sum() == pytest.approx(1)
        assert sorted_pdf.importance["supply_voltage"] == 0
        assert (
            sorted_pdf.rank_no["billing_anomaly_score"]
            < sorted_pdf.rank_no["peak_usage_ratio"]
        )
        assert Path(tmp_path, "reports", f"{model}_feature_importance.csv").exists()
