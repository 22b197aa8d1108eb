"""Test that every query with a SQL equivalent returns the same columns, types and rows as DuckDB."""

import pytest

from metersift.queries import (
    evaluation,
    features,
    incremental,
    insights,
    loading,
    monitoring,
    preparation,
    sampling,
    streams,
)
from tests.support import assert_matches_sql

CASES = [
    (loading.scan_raw_tables, loading.ROW_COUNTS_SQL),
    (loading.merge_invoices_clients, loading.MERGED_TABLE_SQL),
    (loading.prepare_training_data, loading.MERGED_TABLE_SQL),
    (loading.merged_roundtrip, loading.MERGED_AFTER_CSV_SQL),
    (loading.basic_stats, loading.BASIC_STATS_SQL),
    (loading.unlabelled_invoices, loading.UNLABELLED_INVOICES_SQL),
    (loading.data_quality_report, loading.DATA_QUALITY_SQL),
    (loading.duplicate_rows, loading.DUPLICATE_ROWS_SQL),
    (loading.quality_rules, loading.RULE_VIOLATIONS_SQL),
    (loading.null_counts, loading.NULL_COUNTS_SQL),
    (loading.cohort_insights, loading.COHORT_STATS_SQL),
    (loading.cohort_tier_means, loading.COHORT_TIER_MEANS_SQL),
    (loading.total_consumption, loading.TOTAL_CONSUMPTION_SQL),
    (loading.meter_row_values, loading.METER_ROW_VALUES_SQL),
    (loading.parse_invoice_dates, loading.INVOICE_DATES_SQL),
    (features.consumption_features, features.CONSUMPTION_FEATURES_SQL),
    (features.billing_features, features.BILLING_FEATURES_SQL),
    (features.meter_features, features.METER_FEATURES_SQL),
    (features.temporal_features, features.TEMPORAL_FEATURES_SQL),
    (features.profile_features, features.PROFILE_FEATURES_SQL),
    (features.account_age, features.ACCOUNT_AGE_SQL),
    (features.profile_dummies, features.PROFILE_DUMMIES_SQL),
    (features.max_consumption_drop, features.MAX_CONSUMPTION_DROP_SQL),
    (features.consumption_trend, features.CONSUMPTION_TREND_SQL),
    (features.max_zero_consumption_streak, features.ZERO_STREAK_SQL),
    (features.sequence_features_by_date, features.SEQUENCE_BY_DATE_SQL),
    (features.unusual_billing_gaps, features.BILLING_GAPS_SQL),
    (features.attach_demographics, features.DEMOGRAPHICS_SQL),
    (features.serving_features, features.SERVING_FEATURES_SQL),
    (features.build_feature_table, features.KEY_FEATURES_SQL),
    (features.key_feature_preview, features.KEY_FEATURE_PREVIEW_SQL),
    (features.feature_summary, features.FEATURE_SUMMARY_SQL),
    (insights.most_erratic_clients, insights.MOST_VOLATILE_CLIENTS_SQL),
    (insights.fraud_rate_by_segment, insights.SEGMENT_FRAUD_RATES_SQL),
    (insights.cohort_feature_contrast, insights.COHORT_COMPARISON_SQL),
    (insights.held_out_feature_shift, insights.FEATURE_SHIFT_SQL),
    (insights.inspection_worklist, insights.INSPECTION_WORKLIST_SQL),
    (preparation.sanitize_features, preparation.SANITIZED_FEATURES_SQL),
    (preparation.dates_to_epoch_days, preparation.VISIT_DAYS_SQL),
    (preparation.sanitize_magnitude, preparation.PLAUSIBLE_FEATURES_SQL),
    (preparation.align_features, preparation.ALIGNED_FEATURES_SQL),
    (preparation.drop_constant_features, preparation.CONSTANT_FEATURES_SQL),
    (preparation.robust_scale, preparation.ROBUST_SCALED_SQL),
    (preparation.string_index, preparation.CATEGORY_INDEX_SQL),
    (preparation.one_hot_encode, preparation.ONE_HOT_SQL),
    (preparation.assemble_features, preparation.ASSEMBLED_FEATURES_SQL),
    (preparation.standard_scale, preparation.STANDARDIZED_FEATURES_SQL),
    (sampling.label_distribution, sampling.LABEL_DISTRIBUTION_SQL),
    (sampling.class_weights, sampling.CLASS_WEIGHTS_SQL),
    (evaluation.confusion_matrix, evaluation.CONFUSION_MATRIX_SQL),
    (evaluation.classification_report, evaluation.CLASSIFICATION_REPORT_SQL),
    (evaluation.report_sink, evaluation.CLASSIFICATION_REPORT_SQL),
    (evaluation.weighted_metrics, evaluation.WEIGHTED_METRICS_SQL),
    (evaluation.roc_auc, evaluation.ROC_AUC_SQL),
    (evaluation.pr_curve, evaluation.PR_CURVE_SQL),
    (evaluation.pr_auc, evaluation.PR_AUC_SQL),
    (evaluation.compare_models, evaluation.MODEL_COMPARISON_SQL),
    (evaluation.model_results_report, evaluation.RESULTS_REPORT_SQL),
    (evaluation.model_quality_by_batch, evaluation.METRICS_BY_BATCH_SQL),
    (evaluation.best_f1_threshold, evaluation.BEST_F1_THRESHOLD_SQL),
    (monitoring.prediction_sink, monitoring.PREDICTIONS_SQL),
    (monitoring.threshold_prediction, monitoring.THRESHOLD_PREDICTION_SQL),
    (monitoring.risk_level, monitoring.RISK_LEVEL_SQL),
    (monitoring.batch_summary, monitoring.BATCH_SUMMARY_SQL),
    (monitoring.prediction_log, monitoring.PREDICTION_LOG_SQL),
    (monitoring.drift_check, monitoring.DRIFT_ALERTS_SQL),
    (monitoring.monitor_scored_batches, monitoring.PREDICTION_LOG_SQL),
    (monitoring.monitor_log_append, monitoring.DRIFT_ALERTS_SQL),
    (incremental.refresh_features_by_delivery, incremental.CURRENT_FEATURES_SQL),
    (incremental.upsert_current_risk, incremental.CURRENT_RISK_SQL),
    (streams.stream_merge_invoices, streams.LANDED_INVOICES_SQL),
    (streams.stream_quality_counters, streams.HOURLY_QUALITY_SQL),
    (streams.stream_serving_features, features.SERVING_STATISTICS_SQL),
    (streams.stream_sequence_features, streams.DELIVERED_SEQUENCES_SQL),
    (streams.stream_daily_drift, streams.DAILY_DRIFT_SQL),
]

parametrize_queries = pytest.mark.parametrize(
    ("query", "sql"), CASES, ids=[query.__name__ for query, _ in CASES]
)


@parametrize_queries
def test_matches_sql_on_sample_tables(spark, sample_dir, query, sql):
    assert_matches_sql(query(spark, sample_dir), sql, sample_dir)


@parametrize_queries
@pytest.mark.usefixtures("as_if_large")
def test_matches_sql_on_edge_cases_with_large_data_plans(spark, odd_dir, query, sql):
    assert_matches_sql(query(spark, odd_dir), sql, odd_dir)
