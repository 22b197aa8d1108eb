"""Reproducible splits, folds, undersampling and class weights for rows labelled 0 or 1 in ``target``.

Exact stratification normally requires ranking rows within each label, which sorts all the data in just two
tasks. Instead, only the rows at the split boundaries are looked up. Every other row is assigned by comparing
its random sort key with those boundaries, so the full table is never shuffled.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metersift.functions.draws import SEED, draw, uniform
from metersift.functions.risk import IS_LABELLED
from metersift.functions.sql import (
    aggregate,
    alias_expressions,
    double,
    format_column_list,
    quote,
)
from metersift.operators.ordering import MAX_BUCKETS, RANGE_BUCKET, values_at_ranks
from metersift.runtime import get_parallelism

TEST_FRACTION = 0.2
NUM_FOLDS = 5

_BUCKETS_PER_TASK = 32


class LabelCounts(NamedTuple):
    """Row counts per class, indexable by label."""

    honest: int
    fraud: int

    @property
    def rarer(self) -> int:
        """The minority class label, or the fraud label on a tie."""
        return int(self.fraud <= self.honest)

    def balanced_weight(self) -> str:
        """Return SQL for a row weight that gives each class half of the total weight."""
        return f"try_divide({sum(self)}L, 2 * IF(target = 1, {self.fraud}L, {self.honest}L))"

    def boosting_weight(self) -> str:
        """Return SQL for a row weight that scales the fraud class to the total weight of the non-fraud class."""
        return f"IF(target = 1, try_divide({self.honest}L, {self.fraud}L), 1D)"

    def as_record(self) -> dict:
        """Return the row count, fraud count and fraud rate for reporting."""
        row_count = sum(self)
        return {
            "row_count": row_count,
            "fraud_count": self.fraud,
            "fraud_rate": self.fraud / row_count if row_count else None,
        }


def filter_labelled(rows: DataFrame) -> DataFrame:
    """Return the rows that have a label."""
    return rows.filter(IS_LABELLED)


def count_labels(rows: DataFrame) -> LabelCounts:
    """Count the rows of each label."""
    return LabelCounts(
        *rows.selectExpr("count_if(target = 0)", "count_if(target = 1)").first()
    )


def assign_stratified_splits(
    rows: DataFrame,
    keys: Sequence[str],
    start_ranks: Sequence[str],
    salt: str,
    seed: int,
) -> DataFrame:
    """Add ``_part``, the index of the contiguous split that a row falls in when each label is randomly ordered.

    Args:
        keys: Columns that uniquely identify a row.
        start_ranks: SQL expressions for the zero-based starting rank of each split after split 0. They may
            reference ``target`` and ``group_size``, the number of rows with that label.
    """
    sort_key = f"struct({draw(keys, salt, seed)} AS _draw, {format_column_list(keys)})"
    bucket_bits = min(
        _BUCKETS_PER_TASK * get_parallelism(rows.sparkSession), MAX_BUCKETS
    ).bit_length()
    keyed = rows.selectExpr("target", f"{sort_key} AS _ticket")
    bucketed = keyed.selectExpr(
        "*", f"shiftright(_ticket._draw, {64 - bucket_bits}) AS {RANGE_BUCKET}"
    )
    boundary_rows = values_at_ranks(
        bucketed, ["target"], ["_ticket"], f"array({', '.join(start_ranks)})"
    )
    bounds = aggregate(boundary_rows, ["target"], {"_cuts": "collect_list(_ticket)"})
    split_index_expr = " + ".join(
        f"IF(get(_cuts, {index}) <= {sort_key}, 1, 0)"
        for index in range(len(start_ranks))
    )
    joined = rows.join(F.broadcast(bounds), "target", "left")
    return joined.selectExpr(*map(quote, rows.columns), f"{split_index_expr} AS _part")


def _test_size_sql(count_expr: str, test_share: float) -> str:
    return f"floor({count_expr} * {double(test_share)} + 0.5D)"


def stratified_split(
    rows: DataFrame,
    keys: Sequence[str],
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split``: ``test`` for exactly ``test_share`` of each label (rounded) and ``train`` for the rest."""
    assigned = assign_stratified_splits(
        rows, keys, [_test_size_sql("group_size", test_share)], "split", seed
    )
    return assigned.selectExpr("*", "IF(_part = 0, 'test', 'train') AS split").drop(
        "_part"
    )


def random_split_sql(
    keys: Sequence[str], test_share: float = TEST_FRACTION, seed: int = SEED
) -> str:
    """Return SQL that independently assigns each row to ``test`` with probability ``test_share``, else ``train``."""
    return f"IF({uniform(keys, 'random_split', seed)} < {double(test_share)}, 'test', 'train')"


def random_split(
    rows: DataFrame,
    keys: Sequence[str],
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add a ``split`` column using :func:`random_split_sql`."""
    return rows.selectExpr("*", f"{random_split_sql(keys, test_share, seed)} AS split")


def stratified_folds(
    rows: DataFrame, keys: Sequence[str], folds: int = NUM_FOLDS, seed: int = SEED
) -> DataFrame:
    """Add a zero-based ``fold`` column. Within each label, fold sizes differ by at most one row."""
    if folds < 2:
        raise ValueError("Cross-validation needs at least two folds")
    start_ranks = [f"ceil({fold} * group_size / {folds})" for fold in range(1, folds)]
    return assign_stratified_splits(
        rows, keys, start_ranks, "fold", seed
    ).withColumnRenamed("_part", "fold")


def undersample(rows: DataFrame, keys: Sequence[str], seed: int = SEED) -> DataFrame:
    """Keep all minority class rows and sample the same number from the majority class without replacement."""
    minority_count = min(count_labels(rows))
    return (
        assign_stratified_splits(
            rows, keys, [f"{minority_count}L"], "undersample", seed
        )
        .filter("_part = 0")
        .drop("_part")
    )


def with_class_weights(rows: DataFrame) -> DataFrame:
    """Add the two weights that offset class imbalance: ``balanced_weight`` and ``boosting_weight``."""
    counts = count_labels(rows)
    weight_exprs = {
        "balanced_weight": counts.balanced_weight(),
        "boosting_weight": counts.boosting_weight(),
    }
    return rows.selectExpr("*", *alias_expressions(weight_exprs))


def label_distribution(rows: DataFrame, test_share: float = TEST_FRACTION) -> DataFrame:
    """Report class balance overall, per split and after over- or undersampling, using only the two label counts."""
    counts = rows.selectExpr(
        "count_if(target = 0) AS all_0", "count_if(target = 1) AS all_1"
    )
    test_counts = counts.selectExpr(
        "*", *(f"{_test_size_sql(f'all_{y}', test_share)} AS test_{y}" for y in (0, 1))
    )
    split_counts = test_counts.selectExpr(
        "*", *(f"all_{y} - test_{y} AS train_{y}" for y in (0, 1))
    )
    resampled_exprs = {
        f"{stage}_{y}": f"IF(least(train_0, train_1) = 0, train_{y}, {size_fn}(train_0, train_1))"
        for stage, size_fn in (("oversampled", "greatest"), ("undersampled", "least"))
        for y in (0, 1)
    }
    stage_structs = ", ".join(
        f"struct('{stage}' AS stage, {stage}_0 + {stage}_1 AS row_count, {stage}_1 AS fraud_count)"
        for stage in ("all", "test", "train", "oversampled", "undersampled")
    )
    per_stage = split_counts.selectExpr(
        "*", *alias_expressions(resampled_exprs)
    ).selectExpr(f"inline(array({stage_structs}))")
    return per_stage.selectExpr("*", "try_divide(fraud_count, row_count) AS fraud_rate")
