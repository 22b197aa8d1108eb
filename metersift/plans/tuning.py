"""Hyperparameter tuning: cross-validate a forest's depth and leaf size, then refit and save the best model."""

import logging
from collections.abc import Sequence
from dataclasses import asdict, replace
from datetime import datetime
from functools import partial
from itertools import product
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from metersift.functions.sql import union_with_source
from metersift.ml.binning import BinnedSet
from metersift.ml.learners import COMPACT_FOREST, Forest, with_probability
from metersift.ml.preparation import fit_table_preprocessor
from metersift.operators import metrics
from metersift.operators.sampling import (
    NUM_FOLDS,
    count_labels,
    stratified_folds,
    stratified_split,
)
from metersift.plans.table_training import (
    ROW_KEY,
    TABLE_MODEL,
    fit_table_model,
    read_labelled_rows,
)
from metersift.runtime import (
    checkpoint,
    run_in_parallel,
    create_small_dataframe,
    temporary_tables,
)
from metersift.sources.reports import records
from metersift.sources.tables import write_table

log = logging.getLogger(__name__)

TUNING_RESULTS = "tuning_results.csv"

DEPTHS = (10, 20)
LEAF_SIZES = (1, 5)

_RESULTS_SCHEMA = (
    "max_depth int, min_leaf_rows int, fold int, train_rows bigint, test_rows bigint, fold_rows bigint, "
    "roc_auc double, mean_roc_auc double, is_best boolean, test_roc_auc double"
)


class FoldResult(NamedTuple):
    """A fold's row count and ROC AUC per candidate. ``areas`` is empty if the fold cannot be evaluated."""

    rows: int
    areas: dict[Forest, float]


def tune_forest(
    spark: SparkSession,
    table_path: str,
    key: str | None,
    output: str,
    run_time: datetime,
    depths: Sequence[int] = DEPTHS,
    leaf_sizes: Sequence[int] = LEAF_SIZES,
    forest: Forest = COMPACT_FOREST,
    folds: int = NUM_FOLDS,
) -> DataFrame:
    """Grid search ``depths`` and ``leaf_sizes`` for ``forest`` on any table that has a ``target`` column.

    A stratified 20% test set is held out from model selection. All candidates are cross-validated on the same folds
    of the remaining rows. The best is refit on all folds and saved as ``TABLE_MODEL`` under ``output``, along with
    ``TUNING_RESULTS``. Returns the saved results, one row per candidate and fold.
    """
    # Convert to the base Forest so candidates can be deep, whichever subclass supplies the other parameters.
    forest, param_grid = Forest(**asdict(forest)), sorted(
        set(product(depths, leaf_sizes))
    )
    candidates = [
        replace(forest, depth=depth, min_leaf_rows=leaf_size)
        for depth, leaf_size in param_grid
    ]
    if not candidates:
        raise ValueError("Tuning needs at least one depth and one leaf size")
    # Nest the input columns in a struct to avoid name collisions with the split and fold columns.
    nested = read_labelled_rows(spark, table_path, key).selectExpr(
        ROW_KEY, "target", "struct(*) AS row"
    )
    with temporary_tables(spark, "tuning") as materialize:
        split = materialize(stratified_split(nested, [ROW_KEY]))
        train_folds = materialize(
            stratified_folds(split.filter("split = 'train'"), [ROW_KEY], folds)
        )
        tasks = [
            partial(_evaluate_fold, train_folds, fold, candidates)
            for fold in range(folds)
        ]
        results = run_in_parallel(spark, tasks, Forest.concurrent_fits)
        mean_aucs = {
            candidate: _mean_roc_auc(results, candidate) for candidate in candidates
        }
        best = select_best_candidate(mean_aucs)

        metadata = {"trained_at": run_time.isoformat(), "mean_roc_auc": mean_aucs[best]}
        model = fit_table_model(train_folds.select("row.*"), ROW_KEY, best, **metadata)
        model.save(spark, f"{output}/{TABLE_MODEL}")
        test_scores = checkpoint(
            model.score(split.filter("split = 'test'").select("row.*"), ["target"])
        )
    sizes = (sum(result.rows for result in results), test_scores.count())
    test_aucs = _roc_auc_by_candidate({best: test_scores})
    log.info(
        "Best settings: %s, with a hold-out ROC area of %s", best, test_aucs.get(best)
    )
    rows = [
        (
            c.depth,
            c.min_leaf_rows,
            fold,
            *sizes,
            result.rows,
            result.areas.get(c),
            mean_aucs[c],
            c == best,
            test_aucs.get(c),
        )
        for c, (fold, result) in product(candidates, enumerate(results))
    ]
    return write_table(
        create_small_dataframe(spark, rows, _RESULTS_SCHEMA).coalesce(1),
        f"{output}/{TUNING_RESULTS}",
    )


def select_best_candidate(mean_aucs: dict[Forest, float | None]) -> Forest:
    """Return the candidate with the highest mean AUC. Ties favour simpler models: lower depth, then larger leaves."""

    def sort_key(forest: Forest) -> tuple:
        auc = mean_aucs[forest]
        return -1 if auc is None else auc, -forest.depth, forest.min_leaf_rows

    return max(mean_aucs, key=sort_key)


def _evaluate_fold(
    dealt: DataFrame, fold: int, candidates: Sequence[Forest]
) -> FoldResult:
    """Preprocess and bin the training folds once, fit every candidate on them, and evaluate each on ``fold``."""
    validation, train = (
        dealt.filter(f"fold {op} {fold}").select("row.*") for op in ("=", "<>")
    )
    counts = count_labels(validation)
    if not min(counts) or train.isEmpty():
        return FoldResult(sum(counts), {})
    preprocessor = fit_table_preprocessor(train, [ROW_KEY])
    binned_train = BinnedSet.of(
        preprocessor.transform(train), [ROW_KEY], candidates[0].bins
    )
    validation_vectors = checkpoint(
        preprocessor.transform(validation).select("target", "features")
    )

    def fit_and_score(forest: Forest) -> DataFrame:
        classifier = forest.grow(binned_train)
        return checkpoint(
            with_probability(classifier, validation_vectors).drop("features")
        )

    return FoldResult(
        sum(counts), _roc_auc_by_candidate({c: fit_and_score(c) for c in candidates})
    )


def _roc_auc_by_candidate(scores: dict[Forest, DataFrame]) -> dict[Forest, float]:
    candidates = list(scores)
    results = metrics.evaluate(
        union_with_source(dict(enumerate(scores.values())), "candidate"), ["candidate"]
    )
    return {
        candidates[row["candidate"]]: row["roc_auc"]
        for row in records(results.select("candidate", "roc_auc"))
    }


def _mean_roc_auc(results: Sequence[FoldResult], candidate: Forest) -> float | None:
    aucs = [result.areas[candidate] for result in results if result.areas]
    return fmean(aucs) if aucs else None
