"""The prediction table, partitioned by batch so that each batch can be read or overwritten independently."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Partition by a URL-encoded copy of the batch id. The original id stays in the data files, where neither
# the file system nor partition type inference can alter it.
_PARTITION_COLUMN = "batch"


def write_predictions(predictions_df: DataFrame, path: str) -> None:
    """Write predictions, overwriting only the partitions of the batches in ``predictions_df``.

    Rows are not repartitioned by batch, to avoid skew: one batch may make up most of the input.
    """
    output_df = predictions_df.withColumn(_PARTITION_COLUMN, F.url_encode("batch_id"))
    output_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).parquet(path, partitionBy=_PARTITION_COLUMN)


def read_predictions(
    spark: SparkSession, path: str, schema: str, batch_id: str | None = None
) -> DataFrame:
    """Read the columns in ``schema`` for all predictions, or for one batch using partition pruning."""
    df = spark.read.schema(f"{schema}, {_PARTITION_COLUMN} string").parquet(path)
    if batch_id is not None:
        df = df.filter(
            F.coalesce(_PARTITION_COLUMN, F.lit("")) == F.url_encode(F.lit(batch_id))
        )
    return df.drop(_PARTITION_COLUMN)
