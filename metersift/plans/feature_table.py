"""Feature job: read the merged table and write the per-client feature table."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from metersift.operators import features
from metersift.runtime import temporary_tables
from metersift.schemas import require_columns
from metersift.sources.reports import records, write_report
from metersift.sources.tables import (
    path_for_format,
    is_csv,
    read_merged,
    read_path,
    write_table,
)

log = logging.getLogger(__name__)

FEATURE_TABLE = "customer_features.parquet"
FEATURE_METADATA = "customer_features_metadata.csv"


@dataclass(frozen=True)
class FeatureTable:
    """The written feature table and its metadata sidecar."""

    features: DataFrame
    metadata: DataFrame


def build_feature_table(
    spark: SparkSession,
    merged_path: str,
    output_dir: str,
    as_of: date,
    by_date: bool = False,
    file_format: str = "parquet",
) -> FeatureTable:
    """Write ``FEATURE_TABLE`` and ``FEATURE_METADATA`` under ``output_dir``, overwriting any previous versions."""
    merged = read_merged(spark, merged_path)
    with temporary_tables(spark, "merged") as materialise:
        # Several passes each read a few columns, so materialise CSV input in a columnar format to parse it only once.
        client_features = features.customer_features(
            materialise(merged) if is_csv(merged_path) else merged,
            as_of,
            by_date=by_date,
        )
        table = write_table(
            client_features,
            path_for_format(f"{output_dir}/{FEATURE_TABLE}", file_format),
        )
    metadata = write_report(
        features.feature_metadata(table),
        f"{output_dir}/{FEATURE_METADATA}",
        order_by="position",
    )
    log.info("Feature table: %s", records(features.feature_summary(table))[0])
    for client in records(features.preview(table)):
        log.info("Key features: %s", client)
    return FeatureTable(table, metadata)


def read_labelled_table(spark: SparkSession, path: str, key: str | None) -> DataFrame:
    """Read a training table and validate that it has a ``target`` column and, if given, the ``key`` column."""
    keys = [key] if key else []
    table = read_path(spark, path, text_columns=keys)
    require_columns(table, [*keys, "target"], path)
    return table
