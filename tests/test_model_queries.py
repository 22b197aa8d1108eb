"""End-to-end tests for built-in queries with no SQL equivalent. Only the ensemble sizes are reduced."""

from collections import Counter

import pytest

from metersift.ml.learners import Boosting, Forest
from metersift.operators.sampling import count_labels
from metersift.queries import features, incremental, models, sampling
from metersift.queries.common import RUN_TIME, read_labelled_measures
from tests.support import collect_by_key

# Maps each query to its key columns and a column whose values must be in [0, 1].
OUTPUT_COLUMNS = {
    models.random_forest: (["client_id"], "fraud_probability"),
    models.boosted_trees: (["client_id"], "fraud_probability"),
    models.train_all_models: (["model"], "roc_auc"),
    models.train_forest_on_labelled_table: (["customer_id"], "fraud_probability"),
    models.oob_score: (["customer_id"], "oob_accuracy"),
    models.cross_validated_f1: (["fold"], "f1"),
    models.boosted_cross_validated_f1: (["fold"], "f1"),
    models.compare_resampling_strategies: (["strategy"], "roc_auc"),
    models.boosting_loss_curve: (["round_no"], "train_logloss"),
    models.feature_importance: (["model", "feature"], "importance"),
    models.predict_fraud: (["client_id"], "fraud_probability"),
    models.batch_process: (["client_id"], "fraud_probability"),
    models.raw_tables_to_monitored_scores: (["client_id"], "fraud_probability"),
    incremental.rescore_changed_clients: (["client_id"], "fraud_probability"),
    features.feature_table_scan: (["client_id"], "target"),
}


@pytest.fixture(autouse=True)
def small_ensembles(monkeypatch):
    monkeypatch.setattr(models, "FOREST", Forest(trees=3, depth=3))
    monkeypatch.setattr(models, "BOOSTING", Boosting(rounds=2, depth=2))


@pytest.mark.parametrize("query", OUTPUT_COLUMNS, ids=lambda query: query.__name__)
def test_query_returns_unique_keys_and_values_in_unit_interval(
    spark, sample_dir, query
):
    (key_cols, value_col), result_pdf = (
        OUTPUT_COLUMNS[query],
        query(spark, sample_dir).toPandas(),
    )
    assert (
        len(result_pdf) >= 2
        and not result_pdf.duplicated(key_cols).any()
        and result_pdf[value_col].between(0, 1).all()
    )


def test_training_report_summarizes_run(spark, sample_dir):
    report = collect_by_key(models.training_report(spark, sample_dir), "model")
    negatives, positives = count_labels(features.customer_features(spark, sample_dir))
    assert (
        report.keys() == {"random_forest", "boosted_trees"}
        and sum(row.is_best for row in report.values()) == 1
    )
    for row in report.values():
        assert (row.train_rows + row.test_rows, row.feature_count, row.run_time) == (
            negatives + positives,
            50,
            RUN_TIME,
        )
        assert (
            row.train_rows * row.train_fraud_rate + row.test_rows * row.test_fraud_rate
            == pytest.approx(positives)
        )
        assert len(row.fold_f1) == 5 and row.mean_f1 == pytest.approx(
            sum(row.fold_f1) / 5
        )


def test_saved_run_covers_all_clients_and_scoring_uses_best_model(spark, sample_dir):
    results = (
        models.training_run_results(spark, sample_dir)
        .toPandas()
        .set_index(["model", "part"])
    )
    run = results.iloc[0]
    counts = results[["tp", "fp", "fn", "tn"]].sum(axis=1)
    f1 = results.f1.xs("holdout", level="part")
    assert len(results) == 12 and run.run_at == RUN_TIME
    assert run.resampled_rows == 2 * round(run.train_rows * (1 - run.train_fraud_rate))
    for model in f1.index:
        assert (counts[model]["holdout"], counts[model].drop("holdout").sum()) == (
            run.test_rows,
            run.train_rows,
        )
        folds = results.loc[model].drop("holdout")
        assert folds.mean_f1.iloc[0] == pytest.approx(folds.f1.mean())
        assert folds.f1_spread.iloc[0] == pytest.approx(2 * folds.f1.std(ddof=0))

    scores = collect_by_key(
        models.score_with_best_model(spark, sample_dir), "client_id"
    )
    best_model = (
        "random_forest" if f1.random_forest >= f1.boosted_trees else "boosted_trees"
    )
    assert {row[1:4] for row in scores.values()} == {
        (best_model, f1.random_forest, f1.boosted_trees)
    }
    assert (
        scores.keys()
        == collect_by_key(
            features.serving_features(spark, sample_dir), "client_id"
        ).keys()
    )
    assert all(
        0 <= row.fraud_probability <= 1 and row.meter_rollbacks >= 0
        for row in scores.values()
    )


def test_sidecar_lists_feature_table_columns(spark, sample_dir):
    feature_names = [
        row.feature_name
        for row in sorted(features.feature_table_sink(spark, sample_dir).collect())
    ]
    assert feature_names == features.customer_features(spark, sample_dir).columns[1:]


def test_sampling_queries_balance_labels_and_folds(spark, sample_dir):
    label_counts = count_labels(read_labelled_measures(spark, sample_dir))
    assert count_labels(sampling.undersample(spark, sample_dir)) == (
        min(label_counts),
        min(label_counts),
    )
    fold_sizes = Counter(
        (row.target, row.fold)
        for row in sampling.stratified_folds(spark, sample_dir).collect()
    )
    assert len(fold_sizes) == 10 and all(
        abs(size - label_counts[label] / 5) < 1
        for (label, _), size in fold_sizes.items()
    )
