"""Write reports and logs for users and downstream tools, as JSON Lines or CSV with a header."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from metersift.runtime import collect_small
from metersift.sources.documents import exists
from metersift.sources.tables import (
    TIME_FORMAT,
    is_csv,
    create_overwrite_writer,
    write_table,
)

_JSON_OPTIONS = {"timestampNTZFormat": TIME_FORMAT, "ignoreNullFields": False}


def records(report: DataFrame) -> list[dict]:
    """Collect an aggregate report as plain dictionaries for logging or JSON serialization."""
    return [row.asDict(recursive=True) for row in collect_small(report, "report rows")]


def _read_json_report(report: DataFrame, path: str) -> DataFrame:
    return (
        report.sparkSession.read.schema(report.schema)
        .options(**_JSON_OPTIONS)
        .json(path, mode="FAILFAST")
    )


def write_report(report: DataFrame, path: str, order_by: str) -> DataFrame:
    """Overwrite ``path`` with the sorted report and read it back. Use CSV for ``.csv`` paths, otherwise JSON Lines."""
    report = report.orderBy(order_by)
    if is_csv(path):
        return write_table(report, path)
    create_overwrite_writer(report, path).options(**_JSON_OPTIONS).json(path)
    return _read_json_report(report, path)


def append_new_entries(
    entries_df: DataFrame, path: str, keys: Sequence[str]
) -> DataFrame:
    """Append entries whose keys are not already in the JSON log, and return the full log."""
    if exists(entries_df.sparkSession, path):
        entries_df = entries_df.join(
            _read_json_report(entries_df, path), list(keys), "left_anti"
        )
    entries_df.write.mode("append").options(**_JSON_OPTIONS).json(path)
    return _read_json_report(entries_df, path)
