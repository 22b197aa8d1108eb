"""Frequency-based indexing of categorical string features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from metersift.functions.sql import aggregate, quote
from metersift.operators.ordering import with_running_totals, with_range_bucket
from metersift.runtime import checkpoint, collect_small


def category_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column_name``, ``category`` and ``frequency`` for each non-null value of the string ``columns``."""
    values_df = df.selectExpr(*map(quote, columns)).unpivot(
        [], None, "column_name", "category"
    )
    return aggregate(
        values_df.filter("category IS NOT NULL"),
        ["column_name", "category"],
        {"frequency": "count(*)"},
    )


def category_index(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Index each column's categories from 0 by descending frequency, then code point. Scales to any cardinality."""
    counts_df = checkpoint(category_frequencies(df, columns)).selectExpr(
        "*", "-frequency AS rarity", "1 AS places"
    )
    sort_cols = ["rarity", "category"]
    ranked_df = with_running_totals(
        with_range_bucket(counts_df, ["column_name", *sort_cols]),
        ["column_name"],
        sort_cols,
        ["places"],
    )
    return ranked_df.selectExpr(
        "column_name",
        "category",
        "int(running_places - 1) AS category_index",
        "frequency",
    )


def learn_categories(df: DataFrame, columns: Sequence[str]) -> dict[str, list[str]]:
    """Collect each column's categories in :func:`category_index` order, for storing with a model."""
    categories: dict[str, list[str]] = {name: [] for name in columns}
    if columns:
        frequencies = collect_small(category_frequencies(df, columns), "categories")
        for row in sorted(frequencies, key=lambda row: (-row.frequency, row.category)):
            categories[row.column_name].append(row.category)
    return categories
