"""Shared conventions and helpers for corpus operators.

A corpus is a DataFrame with an integer ``doc_id`` and a ``text``. Unless an operator documents otherwise:

- Null text is treated as empty, and invalid UTF-8 bytes are replaced with U+FFFD.
- Documents are ordered by ``doc_id``, nulls last, with a hash of the text as the tiebreaker.
- Rows with the same ``doc_id`` and ``text`` count as one document and all receive the same result.
- Extra columns may have any name. Reports omit them; filters pass them through unchanged.
- An empty corpus produces an empty result with the usual schema.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from metersift.functions.draws import draw, uniform
from metersift.functions.sql import aggregate, double, prevent_inlining
from metersift.runtime import resolve_hadoop_path

# Identifies a document even if its ``doc_id`` is null or duplicated. Sorting ascending gives corpus order.
KEY = ["_id", "_version"]

WHITESPACE_CHARS = r"\x20\x09-\x0D"


def split_words(text: str) -> str:
    """Return a SQL expression that splits ``text`` into words on ASCII whitespace."""
    return f"regexp_extract_all({text}, r'[^{WHITESPACE_CHARS}]+', 0)"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from ``data_dir``."""
    return read_corpus(spark, f"{data_dir}/documents.parquet")


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet corpus. If it fits in a single input split, repartition it to use all cores."""
    docs = spark.read.parquet(path)
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    if file_system.getContentSummary(hadoop_path).getLength() > max_partition_bytes:
        return docs
    return docs.repartition(spark.sparkContext.defaultParallelism, "doc_id")


def with_document_key(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, non-null ``text``, ``KEY`` and the input row, nested in ``_row`` to avoid name collisions."""
    return docs.selectExpr(
        "bigint(doc_id) AS doc_id",
        "coalesce(make_valid_utf8(text), '') AS text",
        f"coalesce(bigint(doc_id), {2**63 - 1}) AS _id",
        "xxhash64(text) AS _version",
        "struct(*) AS _row",
    )


def with_chained_columns(df: DataFrame, column_exprs: Mapping[str, str]) -> DataFrame:
    """Add columns that may reference earlier ones. Each is evaluated once per row, even if a later lambda uses it."""
    for name, expr in column_exprs.items():
        df = df.selectExpr("*", f"{prevent_inlining(expr)} AS {name}")
    return df


def bounded_sample(
    df: DataFrame, keys: Sequence[str], size: int, salt: str
) -> DataFrame:
    """Sample up to roughly ``size`` rows, deduplicated on ``keys``. Rows are selected by a hash of the keys alone."""
    sampled_df = df.filter(
        f"{uniform(keys, salt)} < {double(size / max(df.count(), 1))}"
    )
    deduped_df = sampled_df.selectExpr(
        "*", f"{draw(keys, salt)} AS _draw"
    ).dropDuplicates(["_draw"])
    return deduped_df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, "_draw"
    ).drop("_draw")


def group_totals(df: DataFrame, key: str, agg_exprs: Mapping[str, str]) -> DataFrame:
    """Aggregate to one row per ``key``, for joining to a table with skewed keys.

    The key is itself emitted as an aggregate, which forces the result to be reshuffled for the join. Adaptive
    query execution only splits skewed partitions when both sides of a join come directly from a shuffle.
    """
    grouped_df = aggregate(
        df.selectExpr("*", f"{key} AS _group"),
        ["_group"],
        {key: f"min({key})", **agg_exprs},
    )
    return grouped_df.drop("_group")


def with_group_totals(
    df: DataFrame, key: str, agg_exprs: Mapping[str, str]
) -> DataFrame:
    """Add aggregates per non-null ``key``. Uses a join because a window would send a hot key to a single task."""
    return df.join(group_totals(df, key, agg_exprs), key)
