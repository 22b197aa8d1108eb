"""Tests for table and report I/O, the prediction sink, the ledger and the shared directory."""

import itertools
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from metersift import runtime
from metersift.runtime import configured, create_small_dataframe
from metersift.schemas import MissingColumnsError
from metersift.sources import documents, ledger, reports, tables
from metersift.sources.ledger import Ledger
from metersift.sources.predictions import read_predictions, write_predictions
from tests.support import assert_same_rows, get_physical_plan


def pairs(spark, rows):
    return create_small_dataframe(spark, rows, "batch_id string, value int")


def test_csv_reader_resolves_columns_by_name_and_numbers_rows_in_file_order(
    spark, tmp_path
):
    table_dir = tmp_path / "clients.csv"
    table_dir.mkdir()
    for filename, ids in (("a.csv", range(1, 40)), ("b.csv", range(40, 400))):
        (table_dir / filename).write_text(
            "\n".join(["extra,disrict,client_id", *(f"x,{n},00{n}" for n in ids)])
        )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        clients_df = tables.read_clients(spark, str(tmp_path), "clients")
        rows = clients_df.select(
            "row_id", "client_id", "district", "region", "extra"
        ).collect()
        last_row = clients_df.filter("district = 399").first()
    assert_same_rows(rows, [(n, f"00{n}", n, None, "x") for n in range(1, 400)])
    assert last_row.row_id == 399


def test_csv_reader_accepts_multiline_fields_and_decimal_formatted_integers(
    spark, tmp_path
):
    (tmp_path / "clients.csv").write_text(
        'client_id,region,target\n"two\nlines",100.0,1.0\nb,1.5,\n'
    )
    with configured(spark, {tables.CSV_MULTI_LINE_CONF: "true"}):
        clients_df = tables.read_clients(spark, str(tmp_path), "clients").select(
            "row_id", "client_id", "region", "target"
        )
    assert_same_rows(
        clients_df.collect(), [(1, "two\nlines", 100, 1), (2, "b", None, None)]
    )


@pytest.mark.parametrize(
    "broken", ['c10,"cut off', '"cut ""off""', '"a,b"x,"', '12" pipe,"cut off']
)
def test_unclosed_quote_error_reports_file_and_line(spark, tmp_path, broken):
    lines = ["client_id,note", *(f'c{n},"fine, really"' for n in range(1000))]
    lines[11] = broken
    (tmp_path / "clients.csv").write_text("\n".join(lines))
    with pytest.raises(tables.UnclosedQuoteError, match=r"Line 12 of \S*clients.csv"):
        tables.read_clients(spark, str(tmp_path), "clients")


def test_quote_in_unquoted_field_is_literal_and_file_stays_splittable(spark, tmp_path):
    (tmp_path / "t.csv").write_text(
        "\n".join(["key,note", '007,12" pipe', *(f"{n},plain" for n in range(999))])
    )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        df = tables.read_path(spark, f"{tmp_path}/t.csv", text_columns=["key"])
        rows = df.selectExpr("*", "spark_partition_id() AS task").collect()
    assert (
        len({row.key for row in rows}) == 1000 and len({row.task for row in rows}) >= 10
    )
    assert rows[0][:2] == ("007", '12" pipe')


def test_csv_score_keys_are_read_as_strings(spark, tmp_path):
    lines = [
        "client_id,batch_id,model,fraud_probability,scored_at",
        "007,01,m,0.9,2024-03-31 02:30:00",
        "7,1,m,,",
    ]
    (tmp_path / "scores.csv").write_text("\n".join(lines))
    assert tables.read_scores(spark, f"{tmp_path}/scores.csv").collect() == [
        ("007", "01", "m", 0.9, datetime(2024, 3, 31, 2, 30), None),
        ("7", "1", "m", None, None, None),
    ]


def test_errors_identify_missing_tables_and_columns(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="invoices.parquet"):
        tables.read_invoices(spark, str(tmp_path), "invoices")
    (tmp_path / "invoices.csv").write_text("client_id\na\n")
    with pytest.raises(MissingColumnsError, match="old_index, new_index"):
        tables.read_invoices(spark, str(tmp_path), "invoices")


def test_csv_round_trip_preserves_arbitrary_strings(spark, tmp_path):
    alphabet = ['"', ",", "\\", "\n", "\r", " ", "#", "é", "\t", "\0"]
    texts = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in itertools.product(alphabet, repeat=length)
    ]
    rows = [
        (text, number, text)
        for number, text in enumerate([*texts, None, "NULL", "first", "x" * 70_000])
    ]
    df = create_small_dataframe(spark, rows, "first string, number int, last string")
    assert_same_rows(tables.write_table(df, f"{tmp_path}/text.csv").collect(), rows)


@pytest.mark.parametrize("name", ["report.csv", "report.json"])
def test_write_report_overwrites_previous_report_and_preserves_values(
    spark, tmp_path, name
):
    schema = "model string, score double, best boolean, at timestamp_ntz"
    rows = [
        ("", 1 / 3, True, datetime(2024, 3, 31, 2, 30, 0, 1)),
        ('a,"b"', None, False, None),
    ]
    reports.write_report(
        create_small_dataframe(spark, [("old", 0.0, True, None)], schema),
        f"{tmp_path}/{name}",
        "model",
    )
    report_df = reports.write_report(
        create_small_dataframe(spark, rows, schema), f"{tmp_path}/{name}", "model"
    )
    assert sorted(report_df.collect()) == rows


def test_write_table_refuses_to_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            tables.write_table(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_rewriting_batch_overwrites_only_its_partition(spark, tmp_path):
    schema = "batch_id string, value int"
    path = str(tmp_path / "predictions")
    write_predictions(pairs(spark, [("007", 1), ("007", 1), ("7", 2), ("", 3)]), path)
    original_files = set(Path(path).glob("*=007/*"))
    write_predictions(pairs(spark, [("7", 4)]), path)
    assert original_files and original_files == set(Path(path).glob("*=007/*"))
    assert_same_rows(
        read_predictions(spark, path, schema).collect(),
        [("007", 1), ("007", 1), ("7", 4), ("", 3)],
    )
    assert read_predictions(spark, path, schema, "").collect() == [("", 3)]
    assert "PartitionFilters: []" not in get_physical_plan(
        read_predictions(spark, path, schema, "7")
    )


def test_uncommitted_writes_are_not_visible_after_restart(spark, tmp_path):
    first_run = Ledger(spark, str(tmp_path))
    first_run.upsert("t", pairs(spark, [("a", 1), ("b", 1)]), ["batch_id"])
    first_run.commit(step=1)
    Ledger(spark, str(tmp_path)).upsert("t", pairs(spark, [("a", 99)]), ["batch_id"])

    restarted_run = Ledger(spark, str(tmp_path))
    assert restarted_run.progress == {"step": 1}
    restarted_run.upsert("t", pairs(spark, [("b", 2), ("c", 2)]), ["batch_id"])
    restarted_run.commit(step=2)
    assert_same_rows(
        Ledger(spark, str(tmp_path)).read("t").collect(), [("a", 1), ("b", 2), ("c", 2)]
    )


def test_second_concurrent_commit_fails(spark, tmp_path):
    first_run = Ledger(spark, str(tmp_path))
    second_run = Ledger(spark, str(tmp_path))
    first_run.commit(by="first")
    with pytest.raises(FileExistsError):
        second_run.commit(by="second")
    assert Ledger(spark, str(tmp_path)).progress == {"by": "first"}


def test_ledger_compacts_parts_from_multiple_commits(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ledger, "PARTS_PER_FOLD", 2)
    store = Ledger(spark, str(tmp_path))
    for step in range(5):
        store.upsert(
            "t", pairs(spark, [("always", step), (f"at {step}", step)]), ["batch_id"]
        )
        store.append("log", pairs(spark, [("always", step)]))
        store.commit()
    assert_same_rows(
        store.read("log").collect(), [("always", step) for step in range(5)]
    )
    assert_same_rows(
        store.read("t").collect(),
        [("always", 4), *((f"at {step}", step) for step in range(5))],
    )
    assert len({Path(file).parent for file in store.read("t").inputFiles()}) == 2


def test_read_by_key_prunes_buckets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ledger, "PARTS_PER_FOLD", 2)
    store = Ledger(spark, str(tmp_path))
    for step, size in enumerate([200, 0, 100]):
        updates_df = pairs(spark, [(f"key {n}", step) for n in range(size)])
        store.upsert("t", updates_df, ["batch_id"], ledger.BucketSpec("batch_id"))
        store.commit()
    keys_df = pairs(spark, [("key 5", 0), ("key 150", 0)]).select("batch_id")
    assert_same_rows(
        store.read("t", among=keys_df).collect(), [("key 5", 2), ("key 150", 0)]
    )
    assert "PartitionFilters: [_bucket" in get_physical_plan(
        store.read("t", among=keys_df)
    )
    assert (
        2 <= store.read_buckets("t", keys_df).count() < 100
        and store.read("t").count() == 200
    )


def test_latest_version_is_found_after_old_versions_are_pruned(spark, tmp_path):
    for version in (3, 4, 2):
        documents.publish_version(spark, str(tmp_path), version, f"version {version}")
    assert documents.read_latest_version(spark, str(tmp_path)) == (4, "version 4")


def test_documents_round_trip(spark, tmp_path):
    path = f"{tmp_path}/deep/report.json"
    documents.write_json(spark, path, {"text": "é" * 100_000})
    documents.write_json(spark, path, {"at": datetime(2025, 1, 1), "text": "é"})
    assert documents.read_json(spark, path) == {
        "at": "2025-01-01T00:00:00",
        "text": "é",
    }


def test_collect_small_raises_instead_of_truncating(spark):
    with configured(spark, {runtime.MAX_COLLECTED_ROWS_CONF: 2}):
        assert len(runtime.collect_small(spark.range(2), "things")) == 2
        with pytest.raises(
            ValueError, match=f"more than 2 things.*{runtime.MAX_COLLECTED_ROWS_CONF}"
        ):
            runtime.collect_small(spark.range(3), "things")


def test_temporary_tables_are_deleted_on_context_exit(spark):
    with pytest.raises(InterruptedError), runtime.temporary_tables(
        spark, "test"
    ) as materialize:
        file = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert file.exists()
        raise InterruptedError
    assert not file.parent.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_shared_dir(master):
    def make_fake_session(conf):
        context = SimpleNamespace(
            master=master,
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda path: None,
        )
        return SimpleNamespace(sparkContext=context, conf=conf)

    assert (
        runtime.get_shared_dir(
            make_fake_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(make_fake_session({}))
