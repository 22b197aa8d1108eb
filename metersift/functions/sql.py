"""Helpers for building named SQL expressions and applying them to DataFrames."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping backticks."""
    return "`" + name.replace("`", "``") + "`"


def format_column_list(names: Iterable[str]) -> str:
    """Format column names as a comma-separated list of quoted identifiers."""
    return ", ".join(map(quote, names))


def partition_by_clause(keys: Sequence[str]) -> str:
    """Return a window ``PARTITION BY`` clause for ``keys``, or an empty string if there are none."""
    return f"PARTITION BY {format_column_list(keys)}" if keys else ""


def double(value: float | None) -> str:
    """Format a Python number as a SQL double without losing precision."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def array_literal(value: Sequence, sql_type: str) -> Column:
    """Embed a list as a single literal in the query plan, regardless of its length or string contents."""
    return F.from_json(F.lit(json.dumps(value)), sql_type)


def prevent_inlining(expression: str) -> str:
    """Wrap ``expression`` so that downstream filters reuse its result instead of inlining it."""
    return f"explode(array({expression}))"


def alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    """Format each entry as ``expression AS name``."""
    return [
        f"{expression} AS {quote(name)}" for name, expression in expressions.items()
    ]


def with_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace or append columns in a single projection."""
    return df.selectExpr(
        *alias_expressions(
            {**{name: quote(name) for name in df.columns}, **expressions}
        )
    )


def aggregate(
    df: DataFrame, keys: Sequence[str], expressions: Mapping[str, str]
) -> DataFrame:
    """Group by ``keys`` and compute the named aggregates."""
    return df.groupBy(*map(quote, keys)).agg(
        *map(F.expr, alias_expressions(expressions))
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All must have the same columns."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def union_with_source(
    dfs: Mapping[str | int, DataFrame], source_column: str
) -> DataFrame:
    """Union DataFrames, prepending a column that identifies each row's source."""
    return union_all(
        df.select(F.lit(source).alias(source_column), "*") for source, df in dfs.items()
    )


def unpivot_features(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Unpivot numeric ``columns`` into ``keys``, ``position`` and ``value``, one row per input row and column."""
    # Exploding an array generates one small loop, whereas the built-in unpivot generates code for every column.
    values = ", ".join(f"double({quote(name)})" for name in columns)
    return df.selectExpr(
        *map(quote, keys), f"posexplode(array({values})) AS (position, value)"
    )


def map_positions_to_names(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace ``position`` from :func:`unpivot_features`, a cheap grouping key, with the ``feature`` name."""
    name = F.get(array_literal(list(columns), "array<string>"), "position")
    return df.withColumn("position", name).withColumnRenamed("position", "feature")
