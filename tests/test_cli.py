"""Every subcommand reaches its job and leaves its output where the documentation says."""

import inspect
import shutil
from pathlib import Path

import pytest

from metersift import cli
from metersift.plans.ingest import CLIENT_FILES, INVOICE_FILES, read_ingested
from metersift.sources.ledger import Ledger
from metersift.sources.tables import read_table
from metersift.streaming.job import read_result


def run_cli(*arguments):
    cli.main(list(map(str, arguments)))


def make_inbox(table, sample_dir, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    shutil.copy(Path(sample_dir, f"{table}.parquet"), inbox)
    return inbox


def test_a_missing_option_is_reported(capsys):
    with pytest.raises(SystemExit):
        run_cli("score", "in", "out")
    assert "--model" in capsys.readouterr().err


def test_from_raw_tables_to_scores(spark, sample_dir, tmp_path):
    dated = ["--run-time", "2025-03-04T05:06:07"]
    run_cli("run-all", sample_dir, tmp_path, *dated, "--trees", 2)
    features = tmp_path / "runs" / "20250304_050607" / "customer_features.parquet"
    run_cli(
        "train",
        features,
        tmp_path,
        "--trees",
        2,
        "--rounds",
        1,
        "--strategy",
        "undersampling",
    )
    run_cli(
        "score",
        sample_dir,
        tmp_path / "scores",
        "--model",
        tmp_path / "models" / "boosted_trees",
        "--threshold",
        0,
    )
    assert {
        row.fraud_prediction
        for row in spark.read.parquet(f"{tmp_path}/scores/predictions").collect()
    } == {1}

    run_cli(
        "score",
        sample_dir,
        tmp_path / "best",
        "--model",
        tmp_path,
        "--format",
        "csv",
        *dated,
    )
    by_best_model = spark.read.csv(
        f"{tmp_path}/best/predictions_20250304_050607.csv", header=True
    )
    assert by_best_model.columns == [
        "client_id",
        "fraud_probability",
        "fraud_prediction",
        "risk_level",
        "scored_at",
    ]
    assert (
        by_best_model.count()
        == spark.read.parquet(f"{tmp_path}/scores/predictions").count()
    )


def test_incremental_commands(spark, sample_dir, tmp_path):
    scores = Path(sample_dir, "score_history.parquet")
    run_cli("train-serving", sample_dir, tmp_path / "model")
    run_cli("rescore", sample_dir, tmp_path / "rescored", "--model", tmp_path / "model")
    run_cli("refresh-features", sample_dir, tmp_path / "features")
    run_cli("upsert-risk", scores, tmp_path / "current")
    run_cli("monitor", scores, tmp_path, "--baseline", 2)

    features = Ledger(spark, f"{tmp_path}/features")
    rescored = Ledger(spark, f"{tmp_path}/rescored")
    assert features.read("clients").count() == rescored.read("risk").count() > 0
    assert not Ledger(spark, f"{tmp_path}/current").read("risk").isEmpty()
    assert (
        spark.read.json(f"{tmp_path}/drift_alerts").count()
        == spark.read.json(f"{tmp_path}/monitoring_log").count()
    )


def test_table_commands(spark, sample_dir, tmp_path):
    inbox = make_inbox("usage_profiles", sample_dir, tmp_path)
    key = ["--key", "customer_id"]
    run_cli("train-table", inbox, tmp_path, *key)
    run_cli("score-table", inbox, tmp_path, *key, "--model", tmp_path / "model")
    run_cli(
        "stream-scores", inbox, tmp_path / "stream", *key, "--model", tmp_path / "model"
    )
    at_once = spark.read.parquet(f"{tmp_path}/predictions.parquet").collect()
    assert set(at_once) == set(read_result(spark, f"{tmp_path}/stream").collect())
    assert len(at_once) == read_table(spark, sample_dir, "usage_profiles").count()


@pytest.mark.parametrize(
    "job", ["invoices", "quality", "features", "sequences", "drift"]
)
def test_stream_commands(spark, sample_dir, tmp_path, job):
    inbox = make_inbox(
        "score_history" if job == "drift" else "invoice_data", sample_dir, tmp_path
    )
    run_cli(
        f"stream-{job}",
        inbox,
        tmp_path / "out",
        *(["--clients", sample_dir] if job == "invoices" else []),
    )
    assert not read_result(spark, f"{tmp_path}/out").isEmpty()


def test_ingest_command(spark, tmp_path):
    (tmp_path / "drop").mkdir()
    (tmp_path / "drop" / "invoice_data.csv").write_text(
        "months_number,client_id\n4,a\n", encoding="utf-8-sig"
    )
    run_cli("ingest-files", tmp_path / "drop", tmp_path)
    invoices = read_ingested(spark, INVOICE_FILES, f"{tmp_path}/invoices").rows
    assert invoices.select("client_id", "months_number").collect() == [("a", 4)]
    assert read_ingested(spark, CLIENT_FILES, f"{tmp_path}/clients").rows.isEmpty()


@pytest.mark.parametrize(
    ("job", "arguments", "expected"),
    [
        ("hand_over_as_csv", ["csv-features"], {"folder": "in"}),
        (
            "tune_forest",
            ["tune", "--depths", 3, 6, "--leaf-sizes", 2],
            {"depths": [3, 6], "leaf_sizes": [2]},
        ),
        (
            "score_dropped_files",
            ["score-files", "--model", "m"],
            {"model_path": "m", "source": "in"},
        ),
        (
            "backfill_yearly_risk",
            ["backfill", "--model", "m", "--population", "data"],
            {"population": "data"},
        ),
    ],
)
def test_options_reach_the_parameters_they_name(
    spark, monkeypatch, job, arguments, expected
):
    signature = inspect.signature(getattr(cli, job))
    received = {}
    monkeypatch.setattr(
        cli, job, lambda *values: received.update(signature.bind(*values).arguments)
    )
    run_cli(arguments[0], "in", "out", *arguments[1:])
    assert (
        received["output"] == "out"
        and {name: received[name] for name in expected} == expected
    )
