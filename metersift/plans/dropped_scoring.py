"""File-drop scoring job: read each office's CSV files and write per-office predictions and summaries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metersift.functions.dates import format_batch_id, timestamp_literal
from metersift.functions.risk import DECISION_THRESHOLD
from metersift.functions.sql import union_all
from metersift.operators import csv_lines
from metersift.operators.features import serving_features
from metersift.operators.monitoring import batch_summary, with_predictions
from metersift.plans.ingest import CLIENT_FILES, INVOICE_FILES, FileSpec
from metersift.plans.scoring import load_serving_model
from metersift.runtime import checkpoint, temporary_tables
from metersift.sources.file_order import read_lines, with_relative_paths
from metersift.sources.tables import write_table

PREDICTIONS = "predictions.csv"
SUMMARIES = "summaries.csv"
QUARANTINE = "quarantine.csv"
LOAD_REPORT = "load_report.csv"

# Features written alongside each score to give inspectors the client's location and billing context.
OUTPUT_FEATURES = ("billing_frequency", "avg_monthly_consumption", "region")

_FOLDER_SQL = r"regexp_extract(file_name, r'(?s)\A(.*)/', 1) AS folder"

# Filesystem-safe partition value for a folder. The hash suffix prevents collisions between similar names.
_OFFICE_SQL = "right(regexp_replace(folder, '[^A-Za-z0-9]+', '_'), 80) || '-' || left(sha2(folder, 256), 16) AS office"


def get_run_dir(output_dir: str, run_time: datetime) -> str:
    """Return the directory for the four output tables of the run started at ``run_time``."""
    return f"{output_dir}/{format_batch_id(run_time)}"


def score_dropped_files(
    spark: SparkSession,
    model_path: str,
    source: str,
    output_dir: str,
    run_time: datetime,
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Score each drop folder as a separate batch and return the written predictions.

    ``source`` is a directory tree of CSV files or a ``.parquet`` table of their lines. All folders share one query
    plan, with the folder as part of the client key. Under :func:`get_run_dir`, ``PREDICTIONS`` and ``SUMMARIES`` are
    partitioned by office, ``QUARANTINE`` holds the malformed lines, and ``LOAD_REPORT`` accounts for every line.
    A rerun overwrites only the output for the same ``run_time``.
    """
    model = load_serving_model(spark, model_path)
    lines = _read_lines(spark, source)
    run_dir = get_run_dir(output_dir, run_time)
    with temporary_tables(spark, "dropped_lines") as materialise:
        invoice_lines, client_lines = classified = [
            materialise(_parse_and_validate_lines(lines, spec))
            for spec in (INVOICE_FILES, CLIENT_FILES)
        ]
        write_table(
            union_all([csv_lines.quarantined_lines(df) for df in classified]),
            f"{run_dir}/{QUARANTINE}",
        )
        write_table(
            union_all([csv_lines.load_report(df) for df in classified]),
            f"{run_dir}/{LOAD_REPORT}",
        )

        invoices = _to_typed_rows(invoice_lines, INVOICE_FILES)
        clients = _to_typed_rows(client_lines, CLIENT_FILES)
        features = serving_features(invoices, clients, within=["folder"])
        scores = with_predictions(
            model.score(features, ["folder", "client_id", *OUTPUT_FEATURES]), threshold
        )
        predictions = _write_by_office(
            scores.selectExpr("*", f"{timestamp_literal(run_time)} AS scored_at"),
            f"{run_dir}/{PREDICTIONS}",
        )
    _write_by_office(
        batch_summary(predictions, keys=["folder"]), f"{run_dir}/{SUMMARIES}"
    )
    return predictions


def _read_lines(spark: SparkSession, source: str) -> DataFrame:
    if source.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(source)
    return with_relative_paths(read_lines(spark, source, ".csv"), source)


def _parse_and_validate_lines(lines: DataFrame, spec: FileSpec) -> DataFrame:
    """Parse and classify the lines of files matching ``spec``, clearing the raw text of successfully loaded lines."""
    matching_lines = lines.filter(F.col("file_name").endswith(spec.suffix))
    headers = csv_lines.locate_columns(
        csv_lines.file_headers(matching_lines), spec.columns, spec.layout.spellings
    )
    classified = csv_lines.classify_lines(
        matching_lines, checkpoint(headers.drop("last_no", "last_text"))
    )
    return classified.withColumn(
        "line_text", F.expr("IF(outcome = 'loaded', NULL, line_text)")
    ).drop("header_text")


def _to_typed_rows(classified: DataFrame, spec: FileSpec) -> DataFrame:
    typed_rows = csv_lines.parse_loaded_rows(
        classified, spec.columns, keep=["file_name", "line_no"]
    )
    return typed_rows.selectExpr(
        _FOLDER_SQL,
        f"struct(file_name, line_no) AS {spec.layout.row_number}",
        *spec.columns,
    )


def _write_by_office(df: DataFrame, path: str) -> DataFrame:
    # Rebalance so that a small office gets a single file while a large one is still split across tasks.
    rebalanced = df.selectExpr("*", _OFFICE_SQL).hint("rebalance", "office")
    return write_table(rebalanced, path, partition_by=["office"]).drop("office")
