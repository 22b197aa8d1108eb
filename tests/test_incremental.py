"""Tests that incremental jobs match a full recomputation despite failures, replays and late data."""

import pytest
from metersift.plans import incremental
from metersift.plans.loading import read_training_tables
from metersift.queries.common import score_history
from metersift.queries.incremental import (
    CURRENT_FEATURES_SQL,
    CURRENT_RISK_SQL,
    split_into_runs,
)
from metersift.sources.ledger import Ledger
from metersift.sources.tables import read_clients, read_invoices
from tests.support import assert_matches_sql, assert_same_rows, make_invoices_df


def fail(*args, **kwargs):
    raise InterruptedError


def test_feature_refresh_handles_failed_commit_and_replayed_batches(
    spark, odd_dir, tmp_path, monkeypatch
):
    invoices_df = read_invoices(spark, odd_dir, "invoice_data")
    output_dir = str(tmp_path)
    initial_df = invoices_df.filter("batch_id < '7'")
    initial_features = incremental.refresh_features(initial_df, output_dir).collect()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Ledger, "commit", fail)
        incremental.refresh_features(invoices_df, output_dir)

    assert_same_rows(
        incremental.refresh_features(initial_df, output_dir).collect(), initial_features
    )
    assert_matches_sql(
        incremental.refresh_features(invoices_df, output_dir),
        CURRENT_FEATURES_SQL,
        odd_dir,
    )
    applied_batches_df = incremental.get_applied_batches(Ledger(spark, output_dir))
    assert incremental.list_batch_ids(applied_batches_df) == incremental.list_batch_ids(
        invoices_df
    )


def test_late_invoices_for_applied_batch_are_counted_once(spark, odd_dir, tmp_path):
    invoices_df = read_invoices(spark, odd_dir, "invoice_data")
    is_late = "invoice_id % 7 = 0"
    for input_df in (
        invoices_df.filter(f"NOT ({is_late})"),
        invoices_df.filter(is_late),
        invoices_df,
    ):
        features_df = incremental.refresh_features(input_df, str(tmp_path))
    assert_matches_sql(features_df, CURRENT_FEATURES_SQL, odd_dir)
    commits = set((tmp_path / "commits").iterdir())
    incremental.refresh_features(invoices_df, str(tmp_path))
    assert set((tmp_path / "commits").iterdir()) == commits


def test_refresh_writes_only_changed_clients_and_preserves_stddev_precision(
    spark, tmp_path
):
    invoice_rows = [
        ("1", "idle", 5),
        ("1", "busy", 1e9),
        ("1", "busy", 1e9 + 1),
        ("2", "busy", 1e9 + 2),
        ("2", "new", 7),
    ]
    columns = ("batch_id", "client_id", "consommation_level_1")
    for input_df in split_into_runs(
        make_invoices_df(
            spark, [dict(zip(columns, values, strict=True)) for values in invoice_rows]
        ),
        runs=2,
    ):
        features_df = incremental.refresh_features(input_df, str(tmp_path))
    assert features_df.filter(
        "client_id = 'busy'"
    ).first().total_consumption_std == pytest.approx(1, rel=1e-12)
    latest_part = max((tmp_path / "clients").iterdir())
    assert {
        row.client_id for row in spark.read.parquet(str(latest_part)).collect()
    } == {"busy", "new"}


def test_risk_upsert_handles_failed_commit_and_late_duplicate_or_partial_batches(
    spark, odd_dir, tmp_path, monkeypatch
):
    scores_df = score_history(spark, odd_dir)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Ledger, "commit", fail)
        incremental.upsert_current_risk(scores_df, str(tmp_path))
    predicates_newest_first = [
        "day(scored_at) = 2",
        "day(scored_at) = 1",
        "day(scored_at) = 31",
        "batch_id = '7'",
    ]
    for predicate in predicates_newest_first:
        risk_df = incremental.upsert_current_risk(
            scores_df.filter(predicate), str(tmp_path)
        )
    assert_matches_sql(risk_df, CURRENT_RISK_SQL, odd_dir)
