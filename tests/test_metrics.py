"""Tests for evaluation metrics, drift rules and the accuracy of approximate aggregations."""

from datetime import datetime

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from metersift.operators import metrics, monitoring
from metersift.queries import evaluation, loading
from metersift.queries.common import MERGED_SQL, score_history
from metersift.runtime import create_small_dataframe
from tests.support import collect_by_key, connect_duckdb


def make_scores_df(spark, rows):
    return create_small_dataframe(
        spark, rows, "model string, fraud_probability double, target int"
    )


def test_metrics_match_hand_computed_values(spark):
    outcomes = [(0.9, 1), (0.9, 0), (0.5, 1), (0.1, 0), (None, 1), (0.9, None)]
    scores_df = make_scores_df(spark, [("m", *outcome) for outcome in outcomes])
    row = (
        metrics.evaluate(scores_df, [])
        .select(*metrics.CONFUSION_CELLS, *metrics.HEADLINE_METRICS)
        .first()
    )
    assert tuple(row) == pytest.approx((1, 1, 1, 1, 0.5, 0.5, 0.5, 0.5, 0.625, 2 / 3))
    curve_df = (
        metrics.pr_curve(scores_df, ["model"])
        .orderBy("flagged")
        .select("threshold", "recall", "precision")
    )
    assert curve_df.collect() == [
        (None, 0, 1),
        (0.9, 0.5, 0.5),
        (0.5, 1, 2 / 3),
        (0.1, 1, 0.5),
    ]


def test_ties_resolve_to_first_model_and_highest_threshold(spark):
    outcomes = [(0.9, 1), (0.4, 0), (0.3, 0), (0.2, 1)]
    scores_df = make_scores_df(
        spark, [(model, *outcome) for model in "ba" for outcome in outcomes]
    )
    assert [
        row.model for row in metrics.compare_models(scores_df).collect() if row.is_best
    ] == ["a"]
    assert {
        row.threshold
        for row in metrics.best_f1_threshold(scores_df, ["model"]).collect()
    } == {0.9}


@pytest.mark.usefixtures("as_if_large")
def test_roc_auc_matches_unbinned_mllib_evaluator(spark, learnable_dir):
    scores_df = metrics.filter_labelled_scores(score_history(spark, learnable_dir))
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="fraud_probability", labelCol="target", numBins=0
    )
    assert metrics.evaluate(scores_df, []).first().roc_auc == pytest.approx(
        evaluator.evaluate(scores_df)
    )


def test_approx_roc_auc_is_accurate_for_tied_clustered_and_inverted_scores(
    spark, monkeypatch
):
    monkeypatch.setattr(metrics, "PARTITIONS_PER_SKETCH", 3)
    score_exprs = {
        "smooth": "signal",
        "crowded": "0.5 + signal / 1e9",
        "tied": "round(signal, 1)",
        "constant": "0.5D",
        "inverted": "IF(id % 997 = 0, 1, 0.9 - 0.8 * target + noise / 100)",
    }
    ids_df = spark.range(0, 60_000, numPartitions=7)
    labelled_df = ids_df.selectExpr(
        "id", "int(id % 9 = 0) AS target", "pmod(hash(id), 99991) / 99991 AS noise"
    )
    stack_args = ", ".join(
        f"'{name}', double({expr})" for name, expr in score_exprs.items()
    )
    scores_df = labelled_df.selectExpr(
        "*", "noise * 0.8 + target * 0.2 AS signal"
    ).selectExpr(
        "target",
        f"stack({len(score_exprs)}, {stack_args}) AS (model, fraud_probability)",
    )
    exact = collect_by_key(metrics.evaluate(scores_df, ["model"]), "model")
    estimated = collect_by_key(metrics.estimate_roc_auc(scores_df, ["model"]), "model")
    assert estimated.keys() == exact.keys()
    for model, row in estimated.items():
        assert (row.positives, row.negatives) == (
            exact[model].positives,
            exact[model].negatives,
        )
        assert row.roc_auc == pytest.approx(exact[model].roc_auc, rel=0.005)


def test_approx_roc_auc_matches_exact_including_nulls(spark, odd_dir):
    exact = collect_by_key(evaluation.roc_auc(spark, odd_dir), "model")
    estimated = collect_by_key(evaluation.approx_roc_auc(spark, odd_dir), "model")
    assert estimated.keys() == exact.keys()
    for model, row in exact.items():
        assert estimated[model].roc_auc == (
            None if row.roc_auc is None else pytest.approx(row.roc_auc, rel=0.005)
        )


@pytest.mark.parametrize("tables", ["odd_dir", "learnable_dir"])
def test_approx_cohort_sizes_are_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    with connect_duckdb(data_dir) as db:
        cohort_counts = db.sql(
            f"SELECT target, region, count(*), count(DISTINCT client_id) FROM {MERGED_SQL} "
            "WHERE target IN (0, 1) GROUP BY ALL"
        )
        exact = {row[:2]: row[2:] for row in cohort_counts.fetchall()}
    estimates = loading.approx_cohort_clients(spark, data_dir).collect()
    assert len(estimates) == len(exact)
    for row in estimates:
        invoice_count, client_count = exact[row.target, row.region]
        assert row.client_estimate == pytest.approx(client_count, rel=0.05, abs=2)
        assert (row.invoice_count, row.avg_invoices) == (
            invoice_count,
            invoice_count / row.client_estimate,
        )


def test_drift_check_uses_double_precision(spark):
    rows = [
        (str(flagged), float(n < flagged), datetime(2025, 1, 1))
        for flagged in range(2, 9)
        for n in range(100)
    ]
    df = create_small_dataframe(
        spark,
        rows,
        "batch_id string, fraud_probability double, scored_at timestamp_ntz",
    )
    predictions_df = monitoring.with_predictions(df)

    def get_alerted_batch_ids(**rule_kwargs):
        log_df = monitoring.prediction_log(
            predictions_df, rule=monitoring.DriftRule(**rule_kwargs)
        )
        return sorted(collect_by_key(monitoring.drift_alerts(log_df), "batch_id"))

    assert get_alerted_batch_ids() == ["2", "3", "7", "8"]
    assert get_alerted_batch_ids(baseline=0.02, tolerance=0.055) == ["8"]
