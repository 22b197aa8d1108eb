"""Tests for drop folder scoring, yearly risk backfill, hyperparameter tuning and CSV export."""

import csv
from datetime import datetime

import numpy as np
import pytest

from metersift.ml.columns import sanitize
from metersift.ml.learners import Forest
from metersift.operators.features import complete_serving_features, serving_features
from metersift.operators.history import serving_statistics_by_year
from metersift.operators.invoices import filter_valid_dates
from metersift.plans import backfill, dropped_scoring, training, tuning
from metersift.plans.loading import read_training_tables
from metersift.queries import features, ingest, models
from metersift.queries.common import RUN_TIME
from metersift.sources.documents import read_json
from metersift.sources.tables import read_clients, read_invoices, read_path
from tests.support import (
    assert_same_rows,
    collect_by_key,
    make_clients_df,
    make_invoices_df,
)

SMALL_FOREST = Forest(trees=3, depth=3)


@pytest.fixture(scope="module")
def model_path(spark, sample_dir, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("serving_model"))
    training.train_serving_model(
        *read_training_tables(spark, sample_dir), path, SMALL_FOREST
    )
    return path


def _read_csv_rows(csv_dir):
    return [
        row
        for part in csv_dir.glob("part-*.csv")
        for row in csv.DictReader(part.read_text().splitlines())
    ]


def test_each_office_is_scored_using_only_its_own_files(spark, model_path, tmp_path):
    # Synthetic input files, with one intentionally truncated line.
    files = {
        "north a+b/invoice_data.csv": '\ufeffclient_id,consommation_level_1\r\n007,10\r\n"cut,1\r\n007,30\r\n7,5\r\n',
        "north a+b/client_data.csv": "\ufeffregion,client_id\r\n,007\r\n101,007\r\n102,007\r\n",
        "south/invoice_data.csv": "consommation_level_1,client_id\n2,007\n",
        "invoice_data.csv": "client_id\n 7\n",
        "unbilled/client_data.csv": "client_id,region\n007,303\n",
    }
    for name, text in files.items():
        (tmp_path / "drop" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "drop" / name).write_bytes(text.encode())
    for run_time in (datetime(2024, 1, 1), RUN_TIME, RUN_TIME):
        scores_df = dropped_scoring.score_dropped_files(
            spark, model_path, f"{tmp_path}/drop", f"{tmp_path}/out", run_time
        )

    north_rows = [("north a+b", "007", 2, 20.0, 101), ("north a+b", "7", 1, 5.0, 0)]
    assert sorted(row[:5] for row in scores_df.collect()) == [
        ("", " 7", 1, 0.0, 0),
        *north_rows,
        ("south", "007", 1, 2.0, 0),
    ]
    earlier_run_dir, run_dir = sorted((tmp_path / "out").iterdir())
    assert (earlier_run_dir.name, run_dir.name) == (
        "20240101_000000",
        "20250101_000000",
    )
    assert sorted(
        len(_read_csv_rows(office_dir))
        for office_dir in run_dir.glob("predictions.csv/office=*")
    ) == [1, 1, 2]
    (summary,) = _read_csv_rows(next(run_dir.glob("summaries.csv/office=north_a_b-*")))
    assert (
        summary["folder"] == "north a+b"
        and datetime.fromisoformat(summary["processing_time"]) == RUN_TIME
    )
    quarantined_rows = read_path(
        spark, f"{run_dir}/{dropped_scoring.QUARANTINE}"
    ).collect()
    assert list(map(tuple, quarantined_rows)) == [
        ("north a+b/invoice_data.csv", 3, '"cut,1', "bad_quotes")
    ]
    assert (
        sum(
            int(row["data_lines"])
            for row in _read_csv_rows(run_dir / dropped_scoring.LOAD_REPORT)
        )
        == 10
    )


def test_scores_include_every_ingested_invoice(spark, model_path, sample_dir, tmp_path):
    lines_path = f"{sample_dir}/csv_lines.parquet"
    scored_rows = dropped_scoring.score_dropped_files(
        spark, model_path, lines_path, str(tmp_path), RUN_TIME
    ).collect()
    ingested_rows = (
        ingest.ingest_invoice_files(spark, sample_dir)
        .where("client_id IS NOT NULL")
        .collect()
    )
    scored_keys = [
        (row.folder, row.client_id)
        for row in scored_rows
        for _ in range(row.billing_frequency)
    ]
    assert_same_rows(
        scored_keys,
        [(row.file_name.rpartition("/")[0], row.client_id) for row in ingested_rows],
    )


def test_yearly_features_match_point_in_time_recomputation(spark, odd_dir, as_if_large):
    invoices_df = read_invoices(spark, odd_dir, "invoice_train")
    clients_df = read_clients(spark, odd_dir, "client_train")
    valid_df = filter_valid_dates(invoices_df)
    cutoffs_df = valid_df.select("client_id", "year").distinct()
    as_of_df = (
        valid_df.withColumnRenamed("year", "billed_in")
        .join(cutoffs_df, "client_id")
        .where("billed_in <= year")
    )
    expected = serving_features(
        as_of_df, clients_df.join(cutoffs_df, "client_id"), within=["year"]
    )
    actual = complete_serving_features(
        serving_statistics_by_year(invoices_df), clients_df
    )
    assert actual.dtypes == expected.dtypes
    actual, expected = (
        df.toPandas().set_index(["client_id", "year"]).sort_index()
        for df in (actual, expected)
    )
    assert len(actual) > 10 and actual.index.equals(expected.index)
    np.testing.assert_allclose(
        actual.to_numpy(float), expected.to_numpy(float), rtol=1e-9, atol=1e-9
    )


def test_backfill_reports_first_flagged_year_and_excluded_counts(
    spark, model_path, tmp_path
):
    rows = [
        ("a", "2019-03-01"),
        ("a", "2/1/2021"),
        ("a", "2021-02-30"),
        (None, "2020-01-01"),
        (None, None),
    ]
    invoices_df = make_invoices_df(
        spark,
        [
            {"client_id": client_id, "invoice_date": date_str}
            for client_id, date_str in rows
        ],
    )
    invoices_df.write.parquet(f"{tmp_path}/invoice_test.parquet")
    make_clients_df(spark, [{"client_id": "a"}]).write.parquet(
        f"{tmp_path}/client_test.parquet"
    )
    for threshold, first_flagged_year in ((-1.0, 2019), (1.0, None)):
        risk_df = backfill.backfill_yearly_risk(
            spark, model_path, str(tmp_path), f"{tmp_path}/out", threshold=threshold
        )
        actual = sorted(
            (row.year, row.billing_frequency, row.first_flagged_year)
            for row in risk_df.collect()
        )
        assert actual == [(2019, 1, first_flagged_year), (2021, 2, first_flagged_year)]
    report = read_json(spark, f"{tmp_path}/out/{backfill.BACKFILL_REPORT}")
    assert report == {
        "invoices": 5,
        "without_client_id": 2,
        "without_valid_date": 2,
        "left_out": 3,
    }


def test_tuning_selects_simplest_forest_on_auc_tie():
    auc_by_candidate = {
        Forest(depth=depth, min_leaf_rows=leaf_size): 0.8
        for depth in (10, 20)
        for leaf_size in (1, 5)
    }
    assert tuning.select_best_candidate(
        {**auc_by_candidate, Forest(depth=2): None}
    ) == Forest(depth=10, min_leaf_rows=5)


def test_csv_round_trip_preserves_features(spark, sample_dir):
    exported = collect_by_key(models.csv_feature_export(spark, sample_dir), "client_id")
    features_df = features.customer_features(spark, sample_dir).where("client_id <> ''")
    feature_names = training.feature_names(features_df)
    empty_status_ids = {
        row.client_id
        for row in read_training_tables(spark, sample_dir)[0]
        .where("counter_statue = ''")
        .collect()
    }
    expected = collect_by_key(sanitize(features_df, feature_names), "client_id")
    assert exported.keys() == expected.keys()
    for client_id, row in expected.items():
        # An empty status becomes null after a CSV round trip.
        expected_values = [
            row[name]
            - (name == "counter_statue_nunique" and client_id in empty_status_ids)
            for name in feature_names
        ]
        assert (
            exported[client_id].features == pytest.approx(expected_values, abs=1e-9)
            and exported[client_id].target == row.target
        )
