"""Queries that ingest the CSV files received from branch offices."""

from pyspark.sql import DataFrame, SparkSession

from metersift.operators import csv_lines
from metersift.plans.ingest import CLIENT_FILES, INVOICE_FILES, ingest_lines
from metersift.runtime import checkpoint, scratch_folder
from metersift.sources.tables import read_table


def ingest_invoice_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load invoice files with varying layouts into one typed table and quarantine malformed lines."""
    lines = read_table(spark, data_dir, "csv_lines")
    return ingest_lines(lines, INVOICE_FILES, scratch_folder(spark, "invoices")).rows


def ingest_client_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load client files into one typed table, accepting either spelling of the district column."""
    lines = read_table(spark, data_dir, "csv_lines")
    return ingest_lines(lines, CLIENT_FILES, scratch_folder(spark, "clients")).rows


def file_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the loaded, skipped and quarantined lines of each input file, with reasons."""
    lines = read_table(spark, data_dir, "csv_lines")
    return csv_lines.load_report(
        csv_lines.classify_lines(lines, checkpoint(csv_lines.file_headers(lines)))
    )
