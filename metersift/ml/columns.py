"""Feature column selection and sanitization for arbitrary tables."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from metersift.functions.dates import epoch_days
from metersift.functions.numbers import sanitize_number
from metersift.functions.sql import quote, with_columns

# Readings above this magnitude indicate a metering system fault.
MAX_MAGNITUDE = 1e10

# String columns whose names contain one of these are treated as identifiers or dates, not categorical features.
NON_CATEGORY_WORDS = ("id", "date")

_TIME_TYPES = (DateType, TimestampType, TimestampNTZType)


def _columns_of_type(
    df: DataFrame, keys: Collection[str], data_types: tuple[type, ...]
) -> list[str]:
    excluded = {*keys, "target"}
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, data_types) and f.name not in excluded
    ]


def numeric_features(df: DataFrame, keys: Collection[str]) -> list[str]:
    """Return the numeric and boolean column names in schema order, excluding the keys and the label."""
    return _columns_of_type(df, keys, (NumericType, BooleanType))


def categorical_features(df: DataFrame, keys: Collection[str]) -> list[str]:
    """Return the categorical string column names in schema order."""
    string_cols = _columns_of_type(df, keys, (StringType,))
    return [
        name
        for name in string_cols
        if not any(word in name.lower() for word in NON_CATEGORY_WORDS)
    ]


def sanitize(
    df: DataFrame,
    columns: Sequence[str],
    max_magnitude: float | None = None,
    single_precision: bool = False,
) -> DataFrame:
    """Convert ``columns`` to finite doubles, replacing the original columns.

    Dates and date strings become days since the Unix epoch. Missing columns and values that are null,
    unparseable, NaN, infinite or beyond ``max_magnitude`` become 0. ``single_precision`` rounds to float32,
    so that floating-point summation order cannot move a statistic across a tree's split threshold.
    """
    column_types = {field.name: field.dataType for field in df.schema}

    def build_numeric_expr(name: str) -> str:
        if name not in column_types:
            return "0D"
        expr = quote(name)
        if isinstance(column_types[name], _TIME_TYPES):
            expr = f"unix_date(date({expr}))"
        elif isinstance(column_types[name], StringType):
            expr = epoch_days(expr)
        return sanitize_number(
            f"float({expr})" if single_precision else expr, max_magnitude
        )

    # Spark resolves names case-insensitively, so drop columns that differ only by case before adding missing ones.
    return with_columns(
        df.drop(*(set(columns) - set(column_types))),
        {name: build_numeric_expr(name) for name in columns},
    )


def align(df: DataFrame, keys: Sequence[str], input_cols: Sequence[str]) -> DataFrame:
    """Select ``keys`` and a ``features`` array ordered to match a model's ``input_cols``.

    Inputs with no exact name match among the numeric features default to 0. Unlisted columns are dropped.
    """
    numeric_cols = set(numeric_features(df, keys))
    features_sql = ", ".join(
        sanitize_number(quote(name)) if name in numeric_cols else "0D"
        for name in input_cols
    )
    return df.selectExpr(
        *map(quote, keys), f"CAST(array({features_sql}) AS ARRAY<DOUBLE>) AS features"
    )
