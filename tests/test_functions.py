"""Tests for row-level SQL expressions. The malformed values are synthetic."""

import math
from datetime import date

import numpy as np
import pytest

from metersift.functions import dates, draws, numbers, risk
from metersift.functions.sql import double, quote
from metersift.runtime import create_small_dataframe


def assert_expr_results(spark, expr, cases, sql_type="string", column="x"):
    df = create_small_dataframe(spark, zip(cases), f"{column} {sql_type}")
    assert (
        dict(zip(cases, (row[0] for row in df.selectExpr(expr).collect()), strict=True))
        == cases
    )


def test_parse_date_requires_exact_format_and_valid_date(spark):
    supported_formats = dict.fromkeys(
        ["2019-03-05", "2019-03-05 23:59:59", "5/3/2019", "05/03/2019"],
        date(2019, 3, 5),
    )
    edge_cases = {
        "29/2/2020": date(2020, 2, 29),
        "1582-10-10": date(1582, 10, 10),
        "9999-12-31": date(9999, 12, 31),
    }
    out_of_range = [
        "2019-02-30",
        "12/25/2017",
        "29/2/1900",
        "0000-01-01",
        "2019-03-05 24:00:00",
        "2019-03-05 10:00:60",
    ]
    malformed = [
        None,
        "",
        "2019",
        "2019-3-5",
        " 2019-03-05",
        "2019-03-05\n",
        "2019-03-05T10:00:00",
        "5/3/19",
    ]
    malformed.append("٥/٣/٢٠١٩")
    assert_expr_results(
        spark,
        dates.parse_date("x"),
        supported_formats | edge_cases | dict.fromkeys(out_of_range + malformed),
    )


def test_parse_date_accepts_time_in_dst_gap(spark):
    assert_expr_results(
        spark, dates.parse_date("x"), {"2024-03-31 02:30:00": date(2024, 3, 31)}
    )


def test_epoch_days_falls_back_to_numeric_parsing(spark):
    valid_cases = {
        "1970-01-02": 1,
        "1969-12-31 23:00:00": -1,
        "3/1/1970": 2,
        "-3": -3,
        "+18007.5": 18007.5,
    }
    assert_expr_results(
        spark,
        dates.epoch_days("x"),
        valid_cases | dict.fromkeys(["1e3", " 5", "NaN", "2016.07.09", "5d", None]),
    )


def test_account_age_parses_only_day_first_dates(spark):
    ages = {
        "01/01/2000": 731 / 365.25,
        "2/1/2002": -1 / 365.25,
        "2000-01-01": 0,
        "unknown": 0,
        None: 0,
    }
    assert_expr_results(spark, dates.age_in_years("x", date(2002, 1, 1)), ages)


def test_parse_int_accepts_only_32_bit_integers(spark):
    valid_cases = {"7": 7, " +7  ": 7, "-2147483648": -(2**31), "000000000000012": 12}
    assert_expr_results(
        spark,
        numbers.parse_int("x"),
        valid_cases | dict.fromkeys(["2147483648", "7.0", "1e2", "\t7", "- 7", ""]),
    )


def test_parse_double_accepts_only_finite_decimals(spark):
    valid_cases = {"1.5": 1.5, " -1E2 ": -100, ".5": 0.5, "5.": 5}
    invalid_inputs = ["1e999", "NaN", "inf", "1d", "0x1p3", "1,5", "."]
    assert_expr_results(
        spark, numbers.parse_double("x"), valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_out_of_range_values_are_zeroed_not_clipped(spark):
    cases = {1e10: 1e10, -1e10: -1e10} | dict.fromkeys(
        [2e10, -math.inf, math.nan, None], 0
    )
    assert_expr_results(spark, numbers.sanitize_number("x", 1e10), cases, "double")


def test_predictions_and_risk_levels_at_thresholds(spark):
    cases = {
        0.29: (0, "LOW"),
        0.3: (0, "MEDIUM"),
        0.5: (0, "MEDIUM"),
        0.51: (1, "MEDIUM"),
        0.7: (1, "HIGH"),
    }
    missing = dict.fromkeys([math.nan, None], (0, "HIGH"))
    assert_expr_results(
        spark,
        f"struct({risk.prediction()}, {risk.RISK_LEVEL})",
        cases | missing,
        "double",
        "fraud_probability",
    )


def test_identifiers_and_double_literals_round_trip_through_sql(spark):
    name = "a.`b` c"
    values = [0.1 + 0.2, 5e-324, -math.inf, None]
    df = spark.range(1).selectExpr(
        f"array({', '.join(map(double, values))}) AS {quote(name)}"
    )
    assert df.first().asDict() == {name: values}


def test_random_draws_follow_expected_distributions_and_are_independent(spark):
    exprs = [
        draws.uniform(["id"], "a"),
        draws.uniform(["id"], "b"),
        draws.bootstrap_count(["id"], "c"),
    ]
    uniform_a, uniform_b, bootstrap_counts = (
        spark.range(50_000).selectExpr(*exprs).toPandas().to_numpy().T
    )
    assert 0 <= uniform_a.min() and uniform_a.max() < 1
    assert np.histogram(uniform_a, 10)[0] == pytest.approx(5_000, rel=0.06)
    assert abs(np.corrcoef(uniform_a, uniform_b)[0, 1]) < 0.02
    assert (bootstrap_counts.mean(), (bootstrap_counts == 0).mean()) == pytest.approx(
        (1, math.exp(-1)), abs=0.015
    )
