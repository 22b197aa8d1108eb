"""Tests for feature cleaning, selection, encoding and scaling."""

import json
import math
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from metersift.ml import columns
from metersift.ml.preparation import fit_table_preprocessor, build_numeric_preprocessor
from metersift.ml.stages import CategoryIndexer, QuartileScaler, QuartileScalerModel
from metersift.queries import features as feature_queries
from metersift.queries import preparation as queries
from metersift.queries.common import read_clean_measures, usage_profiles
from metersift.queries.features import customer_features
from metersift.runtime import create_small_dataframe
from tests.support import assert_same_rows, get_physical_plan


def test_reloaded_robust_scaler_matches_hand_computed_values(spark, tmp_path):
    df = create_small_dataframe(
        spark,
        zip([1, 2, 4, 8, 16, 32], [0, 0, 0, 0, 0, 9], strict=True),
        "wide double, rare double",
    )
    preprocessor = build_numeric_preprocessor(
        df.columns, scaler=QuartileScaler(inputCols=df.columns).fit(df)
    )
    preprocessor.pipeline().save(f"{tmp_path}/scaler")
    scaled_df = PipelineModel.load(f"{tmp_path}/scaler").transform(
        df.where("wide = 32")
    )
    assert list(scaled_df.first().features) == pytest.approx([26 / 11.5, 9])


def test_scaler_supports_approximate_quartiles(spark):
    df = spark.range(1, 10_002).selectExpr("double(id) AS x")
    scaled_df = QuartileScaler(inputCols=["x"], approximate=True).fit(df).transform(df)
    assert tuple(scaled_df.selectExpr("min(x)", "max(x)").first()) == pytest.approx(
        (-1, 1), abs=0.002
    )


def test_sanitize_casts_to_numeric_and_fills_missing_columns(spark):
    row = (date(1970, 1, 3), "1970-01-04", True, 7)
    df = create_small_dataframe(
        spark, [row], "day date, text string, flag boolean, n int"
    )
    sanitized_df = columns.sanitize(
        df, ["day", "text", "flag", "N", "absent"], single_precision=True
    )
    assert sanitized_df.first().asDict() == {
        "day": 2,
        "text": 3,
        "flag": 1,
        "N": 0,
        "absent": 0,
    }


def test_features_are_selected_by_type_and_name(spark):
    schema = "key bigint, plan string, meter_ID string, VisitDate string, smart boolean, kwh double, target int"
    rows = [
        (1, "b", "m", "d", True, 2e10, 0),
        (2, "", "m", "d", False, 1.0, 1),
        (3, "b", "m", "d", None, 2.0, 1),
    ]
    df = create_small_dataframe(spark, rows, schema)
    preprocessor = fit_table_preprocessor(df, ["key"], standardize=False)
    assert preprocessor.positions == ["plan=b", "plan=", "plan (other)", "smart", "kwh"]
    assert list(preprocessor.transform(df).first().features) == [1, 0, 0, 1, 0]
    assert list(preprocessor.transform(df.drop("plan", "smart")).first().features) == [
        0,
        0,
        1,
        0,
        0,
    ]
    with pytest.raises(ValueError, match="no numeric or categorical column"):
        fit_table_preprocessor(df.select("key", "meter_ID", "target"), ["key"])


def test_high_cardinality_categories_are_indexed_with_broadcast_hash_join(spark):
    df = spark.range(150_000).selectExpr("id", "format_string('%06d', id) AS plan")
    indexed_df = CategoryIndexer(inputCols=["plan"]).fit(df).transform(df)
    assert indexed_df.where(
        "plan_index = id"
    ).count() == 150_000 and "BroadcastHashJoin" in get_physical_plan(indexed_df)


def test_queries_save_fitted_artifacts(spark, sample_dir, tmp_path, monkeypatch):
    for module in (queries, feature_queries):
        monkeypatch.setattr(
            module, "scratch_folder", lambda spark, purpose: f"{tmp_path}/{purpose}"
        )

    def read_artifact(path):
        return json.loads((tmp_path / path).read_text())

    constant_cols = {
        row.feature
        for row in queries.drop_constant_features(spark, sample_dir)
        .where("dropped")
        .collect()
    }
    remaining_cols = spark.read.parquet(f"{tmp_path}/varying_features").columns
    assert (
        constant_cols
        and set(usage_profiles(spark, sample_dir).columns) - set(remaining_cols)
        == constant_cols
    )

    scaled_df = queries.robust_scale(spark, sample_dir)
    rescaled_df = QuartileScalerModel.load(f"{tmp_path}/scaler").transform(
        read_clean_measures(spark, sample_dir)
    )
    assert_same_rows(rescaled_df.drop("target").collect(), scaled_df.collect())

    num_features = len(queries.standard_scale(spark, sample_dir).first().features)
    assert {
        len(values) for values in read_artifact("scaler/standardization.json").values()
    } == {num_features}

    selected_features = {
        row.feature
        for row in queries.anova_select_k(spark, sample_dir).where("selected").collect()
    }
    assert set(read_artifact("selection/selected_features.json")) == selected_features

    indicators = {
        row.feature
        for row in feature_queries.profile_dummies(spark, sample_dir).collect()
    }
    assert set(read_artifact("profiles/indicators.json")) == indicators


def test_anova_f_scores_match_reference_formula(spark, sample_dir):
    pdf = (
        customer_features(spark, sample_dir)
        .where("target IN (0, 1)")
        .toPandas()
        .set_index("client_id")
    )
    for date_col in ("invoice_date_min", "invoice_date_max"):
        pdf[date_col] = [
            (day - date(1970, 1, 1)).days if day else 0 for day in pdf[date_col]
        ]
    labels = pdf.pop("target")
    class_means = pdf.groupby(labels).transform("mean")
    expected = ((class_means - pdf.mean()) ** 2).sum() / (
        ((pdf - class_means) ** 2).sum() / (len(pdf) - 2)
    )

    scores = queries.anova_select_k(spark, sample_dir).toPandas().set_index("feature")
    assert scores.f_score.to_dict() == pytest.approx(expected.to_dict(), nan_ok=True)
    assert set(scores.index[scores.selected]) == set(
        expected.round(9).sort_index().nlargest(50).index
    )
