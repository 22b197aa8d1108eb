"""Streaming sources: a landing directory for incoming files, or a replay of a stored table."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from metersift.runtime import get_parallelism
from metersift.schemas import INVOICES
from metersift.sources.documents import exists
from metersift.sources.tables import create_overwrite_writer
from metersift.streaming.job import CHECKPOINT, StreamJob

DELIVERED_INVOICE_SCHEMA = (
    "invoice_id bigint, batch_id string, sent_at timestamp_ntz, "
    + ", ".join(f"{name} {sql_type}" for name, sql_type in INVOICES.columns.items())
)
SCORE_SCHEMA = "client_id string, batch_id string, model string, fraud_probability double, scored_at timestamp_ntz"

# Every state partition commits files in every micro-batch, regardless of its size.
ROWS_PER_STATE_PARTITION = 250_000


def read_parquet_stream(
    spark: SparkSession,
    directory: str,
    schema: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from ``directory``."""
    options = (
        {"maxFilesPerTrigger": max_files_per_trigger} if max_files_per_trigger else {}
    )
    return spark.readStream.schema(schema).options(**options).parquet(directory)


def backfill(
    spark: SparkSession,
    table_path: str,
    schema: str,
    job: Callable[[DataFrame], StreamJob],
    output: str,
    instalments: int = 3,
) -> DataFrame:
    """Replay a Parquet table through a streaming job in several micro-batches and return the job's result.

    A table with at least ``instalments`` files is streamed in place. Otherwise it is first split into
    more files under ``output``, preserving row order. Calling again resumes the replay.
    """
    source_df = spark.read.schema(schema).parquet(table_path)
    num_rows = source_df.count()
    source_dir = table_path
    if len(source_df.inputFiles()) < instalments:
        source_dir = f"{output}/instalments"
        if not exists(spark, f"{output}/{CHECKPOINT}"):
            create_overwrite_writer(source_df, source_dir).option(
                "maxRecordsPerFile", math.ceil(num_rows / instalments)
            ).parquet(source_dir)
    num_files = len(spark.read.schema(schema).parquet(source_dir).inputFiles())
    stream_df = read_parquet_stream(
        spark, source_dir, schema, math.ceil(num_files / instalments)
    )
    target_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(num_rows / ROWS_PER_STATE_PARTITION),
    )
    return job(stream_df).catch_up(
        output, partitions=min(target_partitions, get_parallelism(spark))
    )
