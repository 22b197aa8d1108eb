"""Queries that evaluate the models in the score history against ground-truth labels from inspections."""

from pyspark.sql import DataFrame, SparkSession

from metersift.functions.dates import timestamp_literal
from metersift.operators import metrics
from metersift.queries.common import (
    SCORES_WITH_PREDICTIONS_SQL,
    RUN_TIME,
    repeat_sql,
    score_history,
)
from metersift.runtime import scratch_folder
from metersift.sources.reports import write_report

_MODEL_KEYS = ["model"]
_CLASS_METRICS = ("precision", "recall", "f1")
_LABELLED_SCORES_SQL = f"(SELECT * FROM {SCORES_WITH_PREDICTIONS_SQL} WHERE target IN (0, 1) AND fraud_probability IS NOT NULL)"


def _write_scratch_report(report: DataFrame, filename: str) -> DataFrame:
    return write_report(
        report,
        f"{scratch_folder(report.sparkSession, 'reports')}/{filename}",
        order_by="model",
    )


def _with_run_time(report: DataFrame) -> DataFrame:
    return report.selectExpr("*", f"{timestamp_literal(RUN_TIME)} AS run_time")


def _metrics_sql(keys: str) -> str:
    """Build a DuckDB subquery for class counts, classification metrics and ROC AUC (using the rank-sum formula)."""
    return f"""(
    SELECT {keys}, count(*) FILTER (target = 1) AS positives, count(*) FILTER (target = 0) AS negatives,
           avg((target = fraud_prediction)::INT) AS accuracy,
           coalesce(avg(target) FILTER (fraud_prediction = 1), 0) AS precision,
           coalesce(avg(fraud_prediction) FILTER (target = 1), 0) AS recall,
           coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1,
           (sum(mid_rank * target) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS roc_auc
    FROM (SELECT *, (rank() OVER w + count(*) OVER w) / 2 AS mid_rank FROM {_LABELLED_SCORES_SQL}
          WINDOW w AS (PARTITION BY {keys} ORDER BY fraud_probability))
    GROUP BY {keys})"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's labelled predictions by actual and predicted label."""
    return metrics.confusion_matrix(score_history(spark, data_dir), _MODEL_KEYS)


CONFUSION_MATRIX_SQL = f"""
SELECT model, target, fraud_prediction, count(client_id) AS row_count
FROM (SELECT model, unnest([0, 0, 1, 1]) AS target, unnest([0, 1, 0, 1]) AS fraud_prediction
      FROM (SELECT DISTINCT model FROM {_LABELLED_SCORES_SQL}))
LEFT JOIN {_LABELLED_SCORES_SQL} USING (model, target, fraud_prediction) GROUP BY ALL"""


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's per-class precision, recall, F1 and support, macro and weighted averages, and accuracy."""
    return metrics.classification_report(score_history(spark, data_dir), _MODEL_KEYS)


def report_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the classification report as JSON and read it back."""
    return _write_scratch_report(
        classification_report(spark, data_dir), "classification_report.json"
    )


CLASSIFICATION_REPORT_SQL = f"""
WITH classes AS (
    SELECT model, label, coalesce(avg(correct) FILTER (fraud_prediction = label), 0) AS precision,
           coalesce(avg(correct) FILTER (target = label), 0) AS recall,
           coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1,
           count(*) FILTER (target = label) AS support, avg(correct) AS accuracy
    FROM (SELECT *, (target = fraud_prediction)::INT AS correct, unnest([0, 1]) AS label FROM {_LABELLED_SCORES_SQL})
    GROUP BY model, label HAVING bool_or(label IN (target, fraud_prediction)))
SELECT * REPLACE (label::VARCHAR AS label) FROM classes
UNION ALL
SELECT model, 'macro_avg', {repeat_sql('avg("{0}")', _CLASS_METRICS)}, sum(support)::BIGINT, max(accuracy)
FROM classes GROUP BY model
UNION ALL
SELECT model, 'weighted_avg', {repeat_sql('sum("{0}" * support) / sum(support)', _CLASS_METRICS)}, sum(support)::BIGINT, max(accuracy)
FROM classes GROUP BY model"""


def weighted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each model's accuracy and support-weighted precision, recall and F1 with the run timestamp."""
    results = metrics.classification_metrics(
        score_history(spark, data_dir), _MODEL_KEYS
    )
    return _write_scratch_report(
        _with_run_time(results.select("model", *metrics.WEIGHTED_METRICS)),
        "metrics.json",
    ).drop("run_time")


WEIGHTED_METRICS_SQL = f"""
SELECT model, accuracy, {repeat_sql('"{0}" AS weighted_{0}', _CLASS_METRICS)}
FROM ({CLASSIFICATION_REPORT_SQL}) WHERE label = 'weighted_avg'"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC."""
    return metrics.evaluate(score_history(spark, data_dir), _MODEL_KEYS).select(
        "model", "positives", "negatives", "roc_auc"
    )


ROC_AUC_SQL = (
    f"SELECT model, positives, negatives, roc_auc FROM {_metrics_sql('model')}"
)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ROC AUC to within 0.5% from a fixed-size sketch of its scores."""
    return metrics.estimate_roc_auc(score_history(spark, data_dir), _MODEL_KEYS)


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full precision-recall curve, with one point per distinct score."""
    return metrics.pr_curve(score_history(spark, data_dir), _MODEL_KEYS)


PR_CURVE_SQL = f"""
WITH points AS (
    SELECT DISTINCT model, fraud_probability AS threshold, count(*) OVER w AS flagged,
           (sum(target) OVER w)::BIGINT AS true_positives, sum(target) OVER (PARTITION BY model) AS positives
    FROM {_LABELLED_SCORES_SQL} WINDOW w AS (PARTITION BY model ORDER BY fraud_probability DESC) QUALIFY positives > 0)
SELECT * EXCLUDE (positives), true_positives / flagged AS precision, true_positives / positives AS recall FROM points
UNION ALL SELECT DISTINCT model, NULL, 0, 0, 1, 0 FROM points"""


def pr_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact area under the precision-recall curve using the trapezoidal rule."""
    return metrics.evaluate(score_history(spark, data_dir), _MODEL_KEYS).select(
        "model", "pr_auc"
    )


PR_AUC_SQL = f"""
WITH strips AS (
    SELECT model, (recall - lag(recall) OVER w) * ("precision" + lag("precision") OVER w) / 2 AS area
    FROM ({PR_CURVE_SQL}) WINDOW w AS (PARTITION BY model ORDER BY flagged))
SELECT model, sum(area) AS pr_auc
FROM (SELECT DISTINCT model FROM {_LABELLED_SCORES_SQL}) LEFT JOIN strips USING (model) GROUP BY model"""


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a CSV comparing all models on six metrics, flagging the one with the highest fraud-class F1."""
    return _write_scratch_report(
        metrics.compare_models(score_history(spark, data_dir)), "model_comparison.csv"
    )


MODEL_COMPARISON_SQL = f"""
SELECT * EXCLUDE (positives, negatives), row_number() OVER (ORDER BY f1 DESC, model) = 1 AS is_best
FROM {_metrics_sql("model")} JOIN ({PR_AUC_SQL}) USING (model)"""


def model_results_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each external model's results: test set size and fraud rate, all metrics, and the run timestamp."""
    report = metrics.evaluate(score_history(spark, data_dir), _MODEL_KEYS).selectExpr(
        "model",
        "positives + negatives AS test_rows",
        "positives / (positives + negatives) AS test_fraud_rate",
        *metrics.HEADLINE_METRICS,
    )
    return _write_scratch_report(_with_run_time(report), "results.json")


RESULTS_REPORT_SQL = f"""
SELECT model, positives + negatives AS test_rows, positives / (positives + negatives) AS test_fraud_rate,
       * EXCLUDE (model, positives, negatives), TIMESTAMP '{RUN_TIME}' AS run_time
FROM {_metrics_sql("model")} JOIN ({PR_AUC_SQL}) USING (model)"""


def model_quality_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each model against the inspection labels, per scoring batch."""
    return metrics.evaluate(
        score_history(spark, data_dir), ["model", "batch_id"]
    ).selectExpr(
        "model",
        "batch_id",
        "positives + negatives AS inspected_count",
        "positives AS fraud_count",
        *_CLASS_METRICS,
        "roc_auc",
    )


METRICS_BY_BATCH_SQL = f"""
SELECT model, batch_id, positives + negatives AS inspected_count, positives AS fraud_count,
       "precision", recall, f1, roc_auc
FROM {_metrics_sql("model, batch_id")}"""


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's decision threshold that maximizes fraud-class F1, plus the F1 at the default threshold."""
    return metrics.best_f1_threshold(score_history(spark, data_dir), _MODEL_KEYS)


BEST_F1_THRESHOLD_SQL = f"""
SELECT * FROM (
    SELECT model, threshold, flagged, curve.precision, curve.recall,
           2 * true_positives / (flagged + positives) AS f1, usual.f1 AS default_f1
    FROM ({PR_CURVE_SQL}) curve JOIN {_metrics_sql("model")} usual USING (model))
QUALIFY row_number() OVER (PARTITION BY model ORDER BY f1 DESC, threshold DESC) = 1"""
