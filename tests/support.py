"""Test helpers for comparing results and building small input DataFrames."""

import math
from pathlib import Path

import duckdb
import numpy as np

from metersift.runtime import create_small_dataframe
from metersift.schemas import CLIENTS, INVOICES
from metersift.sources.tables import conform_to_schema

SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "DOUBLE[]": "array<double>",
    "INTEGER[]": "array<int>",
}


def _is_close(left, right):
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def _sort_key(row):
    return [
        f"{value + 0.0:.6e}" if isinstance(value, float) else repr(value)
        for value in row
    ]


def assert_same_rows(actual, expected):
    """Assert that two collections of rows are equal within floating-point tolerance, ignoring row order."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"


def connect_duckdb(data_dir):
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def assert_matches_sql(df, sql, data_dir):
    """Assert that a DataFrame's schema and rows match a DuckDB query over the tables in ``data_dir``."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        expected_types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, expected_types, strict=True)), (
            df.dtypes,
            expected_types,
        )
        assert_same_rows(df.collect(), expected.fetchall())


def make_df(spark, column_types, records):
    """Build a DataFrame with the given column types. Fields missing from a record are null."""
    ddl = ", ".join(f"{name} {sql_type}" for name, sql_type in column_types.items())
    return create_small_dataframe(
        spark, [[record.get(name) for name in column_types] for record in records], ddl
    )


def make_invoices_df(spark, records):
    """Build a DataFrame with the invoice schema, assigning ``invoice_id`` in input order."""
    records_with_ids = [{"invoice_id": i, **record} for i, record in enumerate(records)]
    column_types = {"invoice_id": "bigint", "batch_id": "string", **INVOICES.columns}
    return conform_to_schema(make_df(spark, column_types, records_with_ids), INVOICES)


def make_clients_df(spark, records):
    """Build a DataFrame with the client schema, assigning ``row_id`` in input order."""
    records_with_ids = [{"row_id": i, **record} for i, record in enumerate(records)]
    return make_df(spark, {"row_id": "bigint", **CLIENTS.columns}, records_with_ids)


def collect_by_key(df, key):
    """Collect rows into a dict keyed by the ``key`` column, asserting that it is unique."""
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} is not unique"
    return rows_by_key


def pairwise_auc(labels, scores):
    """Compute ROC AUC by comparing the scores of every positive-negative pair."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        (
            np.sign(np.subtract.outer(scores[labels == 1], scores[labels == 0])).mean()
            + 1
        )
        / 2
    )


def pairwise_distances(points):
    """Return the Euclidean distance matrix with the diagonal set to infinity."""
    points = np.asarray(points, dtype=float)
    distances = np.sqrt(sum(np.subtract.outer(axis, axis) ** 2 for axis in points.T))
    np.fill_diagonal(distances, np.inf)
    return distances


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
