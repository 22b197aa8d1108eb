"""Loading job: join the raw training tables, then write the merged table and a data quality report."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from metersift.operators import profiling
from metersift.operators.merge import merge_invoices
from metersift.runtime import checkpoint, run_in_parallel
from metersift.sources.documents import write_json
from metersift.sources.reports import records
from metersift.sources.tables import (
    path_for_format,
    read_clients,
    read_invoices,
    write_table,
)

log = logging.getLogger(__name__)

MERGED_TABLE = "train_merged.parquet"
LOADING_REPORT = "loading_report.json"


@dataclass(frozen=True)
class LoadResult:
    """The written merged table and the data quality report, keyed by section."""

    merged: DataFrame
    report: dict[str, list[dict]]


def read_training_tables(
    spark: SparkSession, input_dir: str, ordered: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Read the training invoices and the labelled clients."""
    invoices = read_invoices(spark, input_dir, "invoice_train", ordered=ordered)
    return invoices, read_clients(
        spark, input_dir, "client_train", ["client_id", "target"], ordered
    )


def read_raw_tables(
    spark: SparkSession, input_dir: str, ordered: bool = False
) -> dict[str, DataFrame]:
    """Read the training and test tables, failing on missing required columns. ``ordered`` applies to training only."""
    invoices, clients = read_training_tables(spark, input_dir, ordered)
    return {
        "client_train": clients,
        "invoice_train": invoices,
        "client_test": read_clients(spark, input_dir, "client_test", ordered=False),
        "invoice_test": read_invoices(spark, input_dir, "invoice_test", ordered=False),
    }


def prepare_training_data(
    spark: SparkSession, input_dir: str, output_dir: str, file_format: str = "parquet"
) -> LoadResult:
    """Join the training tables in ``input_dir`` and write ``MERGED_TABLE`` and ``LOADING_REPORT`` under ``output_dir``."""
    tables = read_raw_tables(spark, input_dir, ordered=True)
    path = path_for_format(f"{output_dir}/{MERGED_TABLE}", file_format)
    invoices = tables["invoice_train"]
    clients = tables["client_train"]
    merged, report = run_in_parallel(
        spark,
        [
            lambda: write_table(merge_invoices(invoices, clients), path),
            lambda: _profile_tables(tables),
        ],
    )
    write_json(spark, f"{output_dir}/{LOADING_REPORT}", report)
    for section, rows in report.items():
        log.info("%s: %s", section, rows)
    if unlabelled_count := report["labels"][0]["unlabelled_rows"]:
        log.warning("%d merged rows have no target", unlabelled_count)
    return LoadResult(merged, report)


def _profile_tables(tables: dict[str, DataFrame]) -> dict[str, list[dict]]:
    invoices = tables["invoice_train"]
    clients = tables["client_train"]
    merged_stats = checkpoint(profiling.aggregate_merged_stats(invoices, clients))
    sections = {
        "row_counts": profiling.row_counts(tables),
        "basic_stats": profiling.basic_stats(invoices, clients),
        "labels": profiling.count_unlabelled_rows(merged_stats),
        "quality": profiling.quality_report(invoices, clients),
        "missing_values": profiling.null_counts(merged_stats),
        "cohorts": profiling.cohort_stats(merged_stats),
    }
    section_rows = run_in_parallel(
        invoices.sparkSession,
        [partial(records, section) for section in sections.values()],
    )
    return dict(zip(sections, section_rows, strict=True))
