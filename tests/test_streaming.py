"""Streaming jobs process each record exactly once, regardless of where they are interrupted."""

from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException

from metersift.ml.model import FraudModel
from metersift.operators.monitoring import with_predictions
from metersift.queries import streams
from metersift.queries.common import PROFILE_KEY, usage_profiles
from metersift.queries.features import SERVING_STATISTICS_SQL
from metersift.queries.models import train_and_save_profile_model
from metersift.runtime import configured, get_shared_dir
from metersift.schemas import INVOICES
from metersift.sources.ledger import Ledger
from metersift.sources.tables import conform_to_schema, read_clients, read_table
from metersift.streaming import invoices, scores
from metersift.streaming.feeds import (
    DELIVERED_INVOICE_SCHEMA,
    SCORE_SCHEMA,
    backfill,
    read_parquet_stream,
)
from metersift.streaming.job import read_result
from tests.support import assert_matches_sql, assert_same_rows, make_invoices_df

JOBS = {
    "landing": (invoices.land_invoices, streams.LANDED_INVOICES_SQL),
    "quality": (
        lambda stream_df, _: invoices.quality_counters(stream_df),
        streams.HOURLY_QUALITY_SQL,
    ),
    "serving": (
        lambda stream_df, _: invoices.serving_statistics(stream_df),
        SERVING_STATISTICS_SQL,
    ),
    "sequences": (
        lambda stream_df, _: invoices.sequence_signals(stream_df),
        streams.DELIVERED_SEQUENCES_SQL,
    ),
}


def read_invoice_stream(spark, input_dir):
    return conform_to_schema(
        read_parquet_stream(spark, input_dir, DELIVERED_INVOICE_SCHEMA), INVOICES
    )


@pytest.mark.parametrize("name", JOBS)
def test_job_recovers_from_failures_before_and_after_commit(
    spark, odd_dir, tmp_path, monkeypatch, name
):
    build_job, expected_sql = JOBS[name]
    input_dir = f"{tmp_path}/inbox"
    output_dir = f"{tmp_path}/out"
    original_commit = Ledger.commit
    first_df, second_df = read_table(spark, odd_dir, "invoice_data").randomSplit(
        [1.0, 1.0], seed=1
    )

    def run_job():
        return build_job(
            read_invoice_stream(spark, input_dir),
            read_clients(spark, odd_dir, "client_data"),
        ).catch_up(output_dir)

    def run_with_failure(after_commit):
        def failing_commit(ledger, **progress):
            if after_commit:
                original_commit(ledger, **progress)
            raise InterruptedError

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="InterruptedError"
        ):
            patch.setattr(Ledger, "commit", failing_commit)
            run_job()
        return read_result(spark, output_dir).collect()

    first_df.write.parquet(input_dir)
    committed_rows = run_with_failure(after_commit=True)
    second_df.write.parquet(input_dir, mode="append")
    assert_same_rows(run_with_failure(after_commit=False), committed_rows)
    assert_matches_sql(run_job(), expected_sql, odd_dir)


@pytest.mark.parametrize("table", ["score_history", "usage_profiles"])
def test_score_jobs_resume_interrupted_backfill(
    spark, odd_dir, tmp_path, monkeypatch, table
):
    source_df = read_table(spark, odd_dir, table)
    original_commit = Ledger.commit
    build_job = scores.daily_drift
    if table == "usage_profiles":
        build_job = partial(
            scores.score_rows,
            key=PROFILE_KEY,
            model_path=train_and_save_profile_model(spark, odd_dir),
        )
    run_backfill = partial(
        backfill,
        spark,
        f"{odd_dir}/{table}.parquet",
        source_df.schema.toDDL(),
        build_job,
        str(tmp_path),
    )

    def fail_on_second_batch(ledger, instalment):
        if instalment == 1:
            raise InterruptedError
        original_commit(ledger, instalment=instalment)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(Ledger, "commit", fail_on_second_batch)
        run_backfill()
    assert_same_rows(run_backfill().collect(), build_job(source_df).changes.collect())


def test_state_store_uses_rocksdb_and_micro_batches_leave_no_temp_files(
    spark, odd_dir, tmp_path
):
    def list_temp_files():
        return {
            path
            for path in Path(urlparse(get_shared_dir(spark)).path).rglob("*")
            if path.is_file()
        }

    read_table(spark, odd_dir, "invoice_data").write.parquet(f"{tmp_path}/inbox")
    job = invoices.land_invoices(
        read_invoice_stream(spark, f"{tmp_path}/inbox"),
        read_clients(spark, odd_dir, "client_data"),
    )
    files_before = list_temp_files()
    job.catch_up(f"{tmp_path}/out", partitions=2)
    assert list_temp_files() <= files_before and list(
        (tmp_path / "out" / "checkpoint" / "state").rglob("*.changelog")
    )


def test_late_invoices_update_zero_streak_and_consumption_drop(spark, tmp_path):
    def process_invoices(*records):
        columns = ("client_id", "invoice_id", "consommation_level_1")
        invoices_df = make_invoices_df(
            spark, [dict(zip(columns, record, strict=True)) for record in records]
        )
        invoices_df.write.parquet(f"{tmp_path}/inbox", mode="append")
        result_df = invoices.sequence_signals(
            read_invoice_stream(spark, f"{tmp_path}/inbox")
        ).catch_up(f"{tmp_path}/out")
        return sorted(result_df.drop("consumption_trend").collect())

    large_invoice_id = 10**12
    on_time_invoices = [
        ("a", 1, 0),
        ("a", large_invoice_id, 0),
        ("b", 3, 100),
        ("b", 5, 25),
        ("b", 6, 25),
    ]
    assert process_invoices(*on_time_invoices) == [("a", 2, 0, 2), ("b", 3, 0.75, 0)]
    assert process_invoices(("a", 2, -1), ("a", large_invoice_id, 0), ("b", 4, 50)) == [
        ("a", 3, 0, 1),
        ("b", 4, 0.5, 0),
    ]


@pytest.mark.parametrize("files", [1, 6])
def test_backfill_runs_in_micro_batches_and_is_idempotent(
    spark, odd_dir, tmp_path, files
):
    read_table(spark, odd_dir, "score_history").repartition(files).write.parquet(
        f"{tmp_path}/table"
    )
    with configured(spark, {"spark.sql.shuffle.partitions": 200}):
        for _ in range(2):
            result_df = backfill(
                spark,
                f"{tmp_path}/table",
                SCORE_SCHEMA,
                scores.daily_drift,
                f"{tmp_path}/out",
            )
        assert spark.conf.get("spark.sql.shuffle.partitions") == "200"
    assert Ledger(spark, f"{tmp_path}/out/tables").progress == {"instalment": 2}
    assert_matches_sql(result_df, streams.DAILY_DRIFT_SQL, odd_dir)


def test_streaming_scores_match_batch_scores(spark, odd_dir):
    model = FraudModel.load(spark, train_and_save_profile_model(spark, odd_dir))
    batch_scores_df = with_predictions(
        model.score(usage_profiles(spark, odd_dir), [PROFILE_KEY])
    )
    assert_same_rows(
        streams.stream_score_profiles(spark, odd_dir).collect(),
        batch_scores_df.collect(),
    )
