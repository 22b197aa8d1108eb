"""Exact evaluation of ``fraud_probability`` against ``target``, for any number of groups at once.

``keys`` lists the grouping columns, such as model, model and batch, or fold. Only rows with both a label
and a score are evaluated.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from metersift.functions.risk import DECISION_THRESHOLD, IS_LABELLED
from metersift.functions.sql import (
    aggregate,
    alias_expressions,
    double,
    partition_by_clause,
)
from metersift.operators.ordering import with_running_totals, with_range_bucket
from metersift.runtime import checkpoint

HEADLINE_METRICS = ("accuracy", "precision", "recall", "f1", "roc_auc", "pr_auc")
WEIGHTED_METRICS = ("accuracy", "weighted_precision", "weighted_recall", "weighted_f1")
CONFUSION_CELLS = ("tp", "fp", "fn", "tn")

# Score sketch settings: the number of evenly spaced quantiles per label and the rank error allowed for each.
SKETCH_POINTS = 2_000
SKETCH_RANK_ERROR = 1e-4
# Maximum number of input partitions whose partial sketches are merged in one task.
PARTITIONS_PER_SKETCH = 1_024

_RATES = ("precision", "recall", "f1")


def _safe_divide(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def _class_rates(tp: str, fp: str, fn: str) -> dict[str, str]:
    return {
        "precision": _safe_divide(tp, f"{tp} + {fp}"),
        "recall": _safe_divide(tp, f"{tp} + {fn}"),
        "f1": _safe_divide(f"2 * {tp}", f"2 * {tp} + {fp} + {fn}"),
    }


_TOTAL = "(tp + fp + fn + tn)"
_ACCURACY = _safe_divide("tp + tn", _TOTAL)
_FRAUD_RATES = _class_rates("tp", "fp", "fn")
_NON_FRAUD_RATES = _class_rates("tn", "fn", "fp")
_WEIGHTED_RATES = {
    rate: f"({_FRAUD_RATES[rate]} * (tp + fn) + {_NON_FRAUD_RATES[rate]} * (tn + fp)) / {_TOTAL}"
    for rate in _RATES
}
_CONFUSION_METRICS = {
    "accuracy": _ACCURACY,
    **_FRAUD_RATES,
    **{f"weighted_{rate}": _WEIGHTED_RATES[rate] for rate in _RATES},
}

# For each non-fraud row, count the fraud rows with a higher score. Ties count as half.
_ROC_AUC = "try_divide(sum(honest * (running_fraud - fraud / 2)), double(sum(fraud)) * sum(honest))"

_CURRENT_PRECISION = "running_fraud / (running_fraud + running_honest)"
_PREVIOUS_PRECISION = "coalesce(try_divide(running_fraud - fraud, running_fraud + running_honest - fraud - honest), 1D)"
_PR_AUC_SQL = f"try_divide(sum(fraud * ({_CURRENT_PRECISION} + {_PREVIOUS_PRECISION}) / 2), sum(fraud))"


def filter_labelled_scores(scores: DataFrame) -> DataFrame:
    """Return the rows that have both a label and a score."""
    return scores.filter(
        f"{IS_LABELLED} AND fraud_probability IS NOT NULL AND NOT isnan(fraud_probability)"
    )


def _select_outcomes(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    return filter_labelled_scores(scores).selectExpr(
        *keys, "fraud_probability AS score", "target AS fraud", "1 - target AS honest"
    )


def _confusion_count_exprs(threshold: float) -> dict[str, str]:
    is_flagged = f"score > {double(threshold)}"
    return {
        "tp": f"sum(IF({is_flagged}, fraud, 0))",
        "fp": f"sum(IF({is_flagged}, honest, 0))",
        "fn": f"sum(IF({is_flagged}, 0, fraud))",
        "tn": f"sum(IF({is_flagged}, 0, honest))",
    }


def classification_metrics(
    scores: DataFrame, keys: Sequence[str], threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Compute ``CONFUSION_CELLS``, accuracy, and fraud-class and support-weighted precision, recall and F1."""
    return aggregate(
        _select_outcomes(scores, keys), keys, _confusion_count_exprs(threshold)
    ).selectExpr("*", *alias_expressions(_CONFUSION_METRICS))


def confusion_matrix(
    scores: DataFrame, keys: Sequence[str], threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Count rows by ``target`` and ``fraud_prediction``, returning all four cells per group even if empty."""
    unpivot_expr = "stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) AS (target, fraud_prediction, row_count)"
    return classification_metrics(scores, keys, threshold).selectExpr(
        *keys, unpivot_expr
    )


def classification_report(
    scores: DataFrame, keys: Sequence[str], threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Report precision, recall, F1 and support per actual or predicted class, with macro and weighted averages."""
    has_non_fraud = "tn + fp + fn > 0"
    has_fraud = "tp + fp + fn > 0"
    macro_rates = {
        rate: f"({_FRAUD_RATES[rate]} + {_NON_FRAUD_RATES[rate]}) / (int({has_non_fraud}) + int({has_fraud}))"
        for rate in _RATES
    }
    report_rows = [
        {
            "label": "'0'",
            **_NON_FRAUD_RATES,
            "support": "tn + fp",
            "occurs": has_non_fraud,
        },
        {"label": "'1'", **_FRAUD_RATES, "support": "tp + fn", "occurs": has_fraud},
        {"label": "'macro_avg'", **macro_rates, "support": _TOTAL, "occurs": "true"},
        {
            "label": "'weighted_avg'",
            **_WEIGHTED_RATES,
            "support": _TOTAL,
            "occurs": "true",
        },
    ]
    structs = ", ".join(
        f"struct({', '.join(alias_expressions(row))})" for row in report_rows
    )
    report = classification_metrics(scores, keys, threshold).selectExpr(
        *keys, f"inline(array({structs}))", "accuracy"
    )
    return report.filter("occurs").drop("occurs")


def _cumulative_counts_by_score(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count ``fraud`` and ``honest`` rows per distinct ``score``, with running totals in descending score order."""
    outcomes = _select_outcomes(scores, keys).selectExpr("*", "-score AS descent")
    score_counts = aggregate(
        outcomes, [*keys, "descent"], {"fraud": "sum(fraud)", "honest": "sum(honest)"}
    )
    bucketed = with_range_bucket(score_counts, [*keys, "descent"], like=outcomes)
    return with_running_totals(
        bucketed, keys, ["descent"], ["fraud", "honest"]
    ).selectExpr("*", "0D - descent AS score")


def evaluate(
    scores: DataFrame, keys: Sequence[str], threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Compute :func:`classification_metrics` plus ``positives``, ``negatives``, ``roc_auc`` and ``pr_auc``.

    Scores are neither binned nor rounded. ``pr_auc`` uses the trapezoidal rule on a curve that starts at
    precision 1. An AUC is null when a missing class makes it undefined.
    """
    agg_exprs = {
        "positives": "sum(fraud)",
        "negatives": "sum(honest)",
        "roc_auc": _ROC_AUC,
        "pr_auc": _PR_AUC_SQL,
    }
    aggregated = aggregate(
        _cumulative_counts_by_score(scores, keys),
        keys,
        {**agg_exprs, **_confusion_count_exprs(threshold)},
    )
    return aggregated.selectExpr("*", *alias_expressions(_CONFUSION_METRICS))


def _operating_points(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute metrics using each distinct score as an inclusive threshold, skipping groups without fraud."""
    metric_exprs = {
        "threshold": "score",
        "flagged": "running_fraud + running_honest",
        "true_positives": "running_fraud",
        "precision": _CURRENT_PRECISION,
        "recall": "running_fraud / all_fraud",
        "f1": "2 * running_fraud / (running_fraud + running_honest + all_fraud)",
    }
    return (
        _cumulative_counts_by_score(scores, keys)
        .filter("all_fraud > 0")
        .selectExpr("*", *alias_expressions(metric_exprs))
    )


def pr_curve(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return precision and recall at every distinct score, plus a starting point with a null ``threshold``."""
    point = "struct(threshold, flagged, true_positives, precision, recall)"
    start_point = "struct(double(NULL) AS threshold, 0L AS flagged, 0L AS true_positives, 1D AS precision, 0D AS recall)"
    points = (
        f"IF(flagged = fraud + honest, array({start_point}, {point}), array({point}))"
    )
    return _operating_points(scores, keys).selectExpr(*keys, f"inline({points})")


def best_f1_threshold(
    scores: DataFrame, keys: Sequence[str], default: float = DECISION_THRESHOLD
) -> DataFrame:
    """Return the highest threshold with the best fraud F1, and the F1 of flagging scores strictly above ``default``."""
    agg_exprs = {
        "best": "max(struct(f1, threshold, flagged, precision, recall))",
        **_confusion_count_exprs(default),
    }
    return aggregate(_operating_points(scores, keys), keys, agg_exprs).selectExpr(
        *keys,
        *(f"best.{name}" for name in ("threshold", "flagged", *_RATES)),
        f"{_FRAUD_RATES['f1']} AS default_f1",
    )


def flag_best_model(metrics: DataFrame, tie_break: str = "model") -> DataFrame:
    """Add ``is_best`` to per-model metrics, marking the highest fraud F1. The lowest ``tie_break`` wins ties."""
    return metrics.selectExpr(
        "*", f"row_number() OVER (ORDER BY f1 DESC, {tie_break}) = 1 AS is_best"
    )


def compare_models(scores: DataFrame) -> DataFrame:
    """Compute ``HEADLINE_METRICS`` for each ``model`` and flag the best one."""
    return flag_best_model(
        evaluate(scores, ["model"]).selectExpr("model", *HEADLINE_METRICS)
    )


def estimate_roc_auc(
    scores: DataFrame, keys: Sequence[str], tolerance: float = 0.005
) -> DataFrame:
    """Count ``positives`` and ``negatives`` and estimate ``roc_auc`` within a relative ``tolerance`` in one scan.

    Each label's scores are reduced to quantiles, so the error depends only on ranks, not on the score
    distribution or ties. Falls back to exact computation when the AUC is too close to 0 to meet the tolerance.
    """
    midpoints = ", ".join(
        f"{(index + 0.5) / SKETCH_POINTS}D" for index in range(SKETCH_POINTS)
    )
    quantiles = f"percentile_approx(-fraud_probability, array({midpoints}), {round(1 / SKETCH_RANK_ERROR)})"
    shards = filter_labelled_scores(scores).selectExpr(
        "*", f"spark_partition_id() div {PARTITIONS_PER_SKETCH} AS shard"
    )
    sketches = aggregate(
        shards,
        [*keys, "target", "shard"],
        {"row_count": "count(*)", "points": quantiles},
    )
    # Weight each point by its sketch's full row count so that all sums remain integers.
    points = sketches.selectExpr(
        *keys, "target", "row_count", "explode(points) AS descent"
    )
    weight_exprs = {
        "fraud": "sum(row_count * target)",
        "honest": "sum(row_count * (1 - target))",
    }
    score_weights = aggregate(points, [*keys, "descent"], weight_exprs)
    curve = score_weights.selectExpr(
        "*",
        f"sum(fraud) OVER ({partition_by_clause(keys)} ORDER BY descent) AS running_fraud",
    )
    count_exprs = {
        "positives": f"sum(fraud) div {SKETCH_POINTS}",
        "negatives": f"sum(honest) div {SKETCH_POINTS}",
    }
    estimates = checkpoint(aggregate(curve, keys, {**count_exprs, "roc_auc": _ROC_AUC}))

    error_bound = 1 / SKETCH_POINTS + 2 * SKETCH_RANK_ERROR
    needs_exact = (
        f"coalesce(roc_auc < {double(error_bound / tolerance + error_bound)}, false)"
    )
    fallback_groups = estimates.filter(needs_exact).selectExpr(*keys)
    if fallback_groups.isEmpty():
        return estimates
    exact = (
        evaluate(scores, keys)
        .join(fallback_groups, list(keys), "left_semi")
        .selectExpr(*estimates.columns)
    )
    return estimates.filter(f"NOT {needs_exact}").unionByName(exact)
