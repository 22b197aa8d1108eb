"""Tests for hand-calculated feature values, the combined feature table and physical plans."""

from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st

from metersift.operators import features, profiles, sequences, statistics
from metersift.operators.merge import merge_invoices, resolve_clients
from metersift.queries import features as queries
from metersift.queries.common import MERGED_SQL
from metersift.queries.loading import approx_cohort_clients
from tests.support import (
    assert_same_rows,
    collect_by_key,
    make_clients_df,
    connect_duckdb,
    make_invoices_df,
    get_physical_plan,
)

AS_OF = date(2025, 1, 1)

# Each case: ordered consumption totals, billing periods, expected (max drop, trend, unusual gaps, zero streak).
HISTORIES = {
    "pairs from zero are skipped": (
        [100, 50, 0, 0, 200],
        [4, 4, 4, 4, 12],
        (1, 20, 1, 2),
    ),
    "rising": ([10, 20, 30], [2, 2, 4], (-0.5, 20 / 3, 0, 0)),
    "too short": ([100, 0], [1, 12], (0, 0, 0, 1)),
    "no pair qualifies": ([0, 0, 0], [4, 4, 4], (0, 0, 0, 3)),
    "single": ([7], [None], (0, 0, 0, 0)),
    "several runs": ([0, 5, 0, 0, 0, 5, 0], [4] * 7, (1, 0, 0, 3)),
    "turns negative": ([10, -10, 0, -1], [1, 2, 4, 8], (2, -2.75, 1, 1)),
}


def make_invoice_records(client_id, totals, **columns):
    return [
        {
            "client_id": client_id,
            "consommation_level_1": total,
            **{name: columns[name][i] for name in columns},
        }
        for i, total in enumerate(totals)
    ]


@pytest.mark.usefixtures("as_if_large")
def test_sequence_features_match_hand_calculated_values(spark):
    rows = [
        row
        for name, (totals, months, _) in HISTORIES.items()
        for row in make_invoice_records(name, totals, months_number=months)
    ]
    features_df = features.customer_features(
        merge_invoices(make_invoices_df(spark, rows), make_clients_df(spark, [])), AS_OF
    )
    for name, row in collect_by_key(features_df, "client_id").items():
        assert row[-4:] == pytest.approx(HISTORIES[name][2]), name


@given(
    histories=st.lists(
        st.lists(
            st.tuples(st.sampled_from([0, 0, 0, -2, 1, 5]), st.booleans()),
            min_size=1,
            max_size=20,
        ),
        min_size=25,
    )
)
def test_combined_summaries_are_independent_of_segment_boundaries(spark, histories):
    rows = []
    for client_id, history in enumerate(histories):
        segment_ids = [
            sum(is_boundary for _, is_boundary in history[:i])
            for i in range(len(history))
        ]
        rows += make_invoice_records(
            str(client_id), [total for total, _ in history], counter_code=segment_ids
        )
    totals_df = make_invoices_df(spark, rows).selectExpr(
        "*", "consommation_level_1 AS total_consumption"
    )
    partials_df = sequences.summarise_totals(
        totals_df, ["client_id", "counter_code"], ["invoice_id"]
    )
    bucketed_df = partials_df.selectExpr("*", "counter_code div 3 AS triple")
    combined_df = sequences.combine_summaries(
        bucketed_df, ["client_id", "triple"], ["counter_code"]
    )
    assert_same_rows(
        sequences.combine_summaries(combined_df, ["client_id"], ["triple"]).collect(),
        sequences.summarise_totals(totals_df, ["client_id"], ["invoice_id"]).collect(),
    )


def test_undefined_statistics_are_null_but_zero_filled_in_feature_table(spark):
    invoices_df = make_invoices_df(
        spark,
        make_invoice_records("single", [7])
        + make_invoice_records("mean of minus one", [-2, 0]),
    )
    assert {
        row.consumption_volatility
        for row in statistics.consumption_features(invoices_df).collect()
    } == {None}
    for row in features.customer_features(
        merge_invoices(invoices_df, make_clients_df(spark, [])), AS_OF
    ).collect():
        assert row.consumption_volatility == 0
        null_columns = {name for name, value in row.asDict().items() if value is None}
        assert null_columns == {"invoice_date_min", "invoice_date_max", "target"}


def test_temporal_features_skip_invalid_dates(spark):
    rows = make_invoice_records(
        "a", [1, 1, 1], invoice_date=["2020-01-01", "1/1/2021", "bad"]
    ) + make_invoice_records("undated", [1])
    (row,) = statistics.temporal_features(make_invoices_df(spark, rows)).collect()
    assert row == ("a", date(2020, 1, 1), date(2021, 1, 1), 2, 2, 1, 1, 366, 366.0)


def test_resolve_clients_takes_first_non_null_value_per_column(spark):
    rows = [
        {"client_id": "a", **attributes}
        for attributes in ({"region": 1}, {"region": 2, "target": 1}, {"target": 0})
    ]
    assert resolve_clients(
        make_clients_df(spark, rows).repartition(3), ["region", "target"]
    ).collect() == [("a", 1, 1)]


def test_one_hot_encoding_orders_by_code_and_ignores_unseen_codes(spark):
    rows = [
        {"client_id": "a", "region": 101, "district": -1},
        {"client_id": "b", "region": 9},
    ]
    indicators = profiles.fit_indicators(
        profiles.client_profiles(make_clients_df(spark, rows), AS_OF)
    )
    assert indicators == ["district_-1", "region_9", "region_101"]
    assert (
        profiles.filter_indicator_names(["region", *indicators, "year_nunique"])
        == indicators
    )
    unseen_df = profiles.client_profiles(
        make_clients_df(spark, [{"client_id": "c", "region": 7, "district": -1}]), AS_OF
    )
    assert profiles.one_hot_encode(unseen_df, indicators).collect() == [
        ("c", 1, 0, 0, 0.0, None)
    ]


@pytest.mark.usefixtures("as_if_large")
def test_feature_table_matches_feature_group_sql_over_merged_rows(spark, odd_dir):
    actual = collect_by_key(queries.customer_features(spark, odd_dir), "client_id")
    expected = {client_id: {} for client_id in actual}
    feature_group_queries = [
        queries.CONSUMPTION_FEATURES_SQL,
        queries.BILLING_FEATURES_SQL,
        queries.METER_FEATURES_SQL,
        queries.TEMPORAL_FEATURES_SQL,
        queries.BILLING_GAPS_SQL,
        queries.MAX_CONSUMPTION_DROP_SQL,
        queries.CONSUMPTION_TREND_SQL,
        queries.ZERO_STREAK_SQL,
    ]
    with connect_duckdb(odd_dir) as db:
        for row in db.sql(queries.PROFILE_FEATURES_SQL).to_arrow_table().to_pylist():
            expected[row["client_id"]] = row | {
                row[name]: 1 for name in row if name.endswith("_indicator")
            }
        db.sql(
            f"CREATE TABLE merged AS SELECT * EXCLUDE (total_consumption) FROM {MERGED_SQL}"
        )
        db.table("merged").create_view("invoice_train")
        for sql in feature_group_queries:
            for row in db.sql(sql).to_arrow_table().to_pylist():
                expected[row["client_id"]] |= row
    for client_id, row in actual.items():
        for name, value in row.asDict().items():
            expected_value = expected[client_id].get(name)
            if name in ("client_id", "invoice_date_min", "invoice_date_max", "target"):
                assert value == expected_value, (client_id, name)
            else:
                assert value == pytest.approx(
                    expected_value or 0, rel=1e-9, abs=1e-9
                ), (client_id, name)


def test_feature_group_prunes_columns_and_shuffles_once(spark, sample_dir):
    plan = get_physical_plan(queries.consumption_features(spark, sample_dir))
    assert plan.count("Exchange") == 1
    assert "IsNotNull(client_id)" in plan
    assert "counter_statue" not in plan


@pytest.mark.usefixtures("as_if_large")
def test_feature_table_plan_avoids_python_udfs_and_collect_aggregates(
    spark, sample_dir
):
    plan = get_physical_plan(queries.customer_features(spark, sample_dir))
    for forbidden in (
        "Python",
        "Arrow",
        "collect_",
        "SinglePartition",
        "Cartesian",
        "Broadcast",
    ):
        assert forbidden not in plan
    assert (plan.count("FileScan"), plan.count("Exchange")) == (3, 7)


def test_cohort_sketches_are_built_before_shuffle(spark, sample_dir):
    assert (
        get_physical_plan(approx_cohort_clients(spark, sample_dir)).count(
            "Exchange hashpartitioning"
        )
        == 1
    )
