"""Assign row numbers in file order to data that has none."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metersift.functions.sql import aggregate, quote
from metersift.operators.lookup import join_lookup
from metersift.runtime import checkpoint, resolve_hadoop_path, materialize


def with_row_numbers(
    scan_df: DataFrame, column: str, per_file: bool = False
) -> DataFrame:
    """Add 1-based row numbers to a file scan in file order, either across files sorted by path or per file.

    Only one row per file split is sorted, so a large file is still read and numbered in parallel.
    """
    positioned_df = scan_df.selectExpr(
        "*",
        "struct(_metadata.file_path, _metadata.file_block_start) AS _split",
        "monotonically_increasing_id() AS _position",
    )
    # Splits and positions depend on the available executors, so materialize them to keep them stable.
    rows_df = materialize(positioned_df, "file_rows")
    window = f"{'PARTITION BY _split.file_path' if per_file else ''} ORDER BY _split"
    splits_df = aggregate(
        rows_df, ["_split"], {"row_count": "count(*)", "last": "max(_position)"}
    )
    offsets_df = splits_df.selectExpr(
        "_split", f"sum(row_count) OVER ({window}) - last AS _shift"
    )
    joined_df = join_lookup(
        rows_df, checkpoint(offsets_df), "_split", spread_by="_position"
    )
    return joined_df.selectExpr(
        *map(quote, scan_df.columns), f"_position + _shift AS {quote(column)}"
    )


def list_files(spark: SparkSession, directory: str, suffix: str) -> DataFrame:
    """Recursively list ``file_name``, ``length`` and ``modified`` of files with ``suffix``, without opening them."""
    files_df = spark.read.load(
        directory, "binaryFile", recursiveFileLookup=True, pathGlobFilter=f"*{suffix}"
    )
    return files_df.selectExpr(
        "_metadata.file_path AS file_name",
        "length",
        "unix_micros(modificationTime) AS modified",
    )


def read_lines(
    spark: SparkSession,
    directory: str,
    suffix: str,
    file_names: Sequence[str] | None = None,
) -> DataFrame:
    """Read ``file_name``, ``line_no`` and ``line_text`` from all or selected files found by :func:`list_files`."""
    text_df = spark.read.text(
        directory, recursiveFileLookup=True, pathGlobFilter=f"*{suffix}"
    )
    # File metadata filters are pushed down to the listing, so other files are never opened.
    filtered_df = (
        text_df
        if file_names is None
        else text_df.filter(F.col("_metadata.file_path").isin(list(file_names)))
    )
    lines_df = filtered_df.selectExpr(
        "_metadata.file_path AS file_name", "value AS line_text"
    )
    return with_row_numbers(lines_df, "line_no", per_file=True).select(
        "file_name", "line_no", "line_text"
    )


def with_relative_paths(lines_df: DataFrame, base_dir: str) -> DataFrame:
    """Convert each ``file_name`` from a percent-encoded URI to a decoded path relative to ``base_dir``."""
    depth = resolve_hadoop_path(lines_df.sparkSession, base_dir)[1].depth()
    relative_path = F.regexp_replace(
        "file_name", rf"\A[^/]*(?://[^/]*)?(?:/[^/]+){{{depth}}}/", ""
    )
    return lines_df.withColumn(
        "file_name", F.url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B")))
    )
