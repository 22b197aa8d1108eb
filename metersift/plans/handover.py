"""Export job: build the feature table from the raw training tables, writing CSV at every step for CSV-only consumers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from metersift.operators.merge import merge_invoices
from metersift.plans.feature_table import (
    FEATURE_TABLE,
    build_feature_table,
    read_labelled_table,
)
from metersift.plans.loading import MERGED_TABLE, read_training_tables
from metersift.sources.tables import path_for_format, write_table


def hand_over_as_csv(
    spark: SparkSession, input_dir: str, output_dir: str, as_of: date
) -> DataFrame:
    """Write the merged table, feature table and metadata as CSV under ``output_dir``, overwriting previous exports.

    The raw tables may also be CSV. Features are built only from the written merged table, where empty strings
    are read as null. Returns the feature table as the training job reads it.
    """
    merged_path, features_path = (
        path_for_format(f"{output_dir}/{table}", "csv")
        for table in (MERGED_TABLE, FEATURE_TABLE)
    )
    write_table(merge_invoices(*read_training_tables(spark, input_dir)), merged_path)
    build_feature_table(spark, merged_path, output_dir, as_of, file_format="csv")
    return read_labelled_table(spark, features_path, "client_id")
