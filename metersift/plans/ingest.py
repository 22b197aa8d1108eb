"""Ingest the CSV files delivered by branch offices."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metersift.operators import csv_lines
from metersift.runtime import checkpoint, collect_small
from metersift.schemas import CLIENTS, INVOICES, TableSchema
from metersift.sources.file_order import list_files, read_lines
from metersift.sources.ledger import Ledger


@dataclass(frozen=True)
class FileSpec:
    """File name suffix and target schema for one table's input files."""

    suffix: str
    layout: TableSchema

    @property
    def columns(self) -> dict[str, str]:
        """The SQL type of each column to load. Excludes ``target`` because the input files are unlabelled."""
        return {
            name: sql_type
            for name, sql_type in self.layout.columns.items()
            if name != "target"
        }


INVOICE_FILES = FileSpec("invoice_data.csv", INVOICES)
CLIENT_FILES = FileSpec("client_data.csv", CLIENTS)


@dataclass(frozen=True)
class IngestResult:
    """All data ingested so far: typed rows, and quarantined lines with their source file and rejection reason."""

    rows: DataFrame
    quarantine: DataFrame


def read_ingested(spark: SparkSession, spec: FileSpec, output_dir: str) -> IngestResult:
    """Read all rows and quarantined lines ingested into ``output_dir`` so far."""
    ledger = Ledger(spark, output_dir)
    last_lines = ledger.read("files").selectExpr(
        "*", "last_no AS line_no", "last_text AS line_text"
    )
    classified = csv_lines.with_line_outcome(last_lines)
    return IngestResult(
        ledger.read("settled_rows").unionByName(
            csv_lines.parse_loaded_rows(classified, spec.columns)
        ),
        ledger.read("settled_quarantine").unionByName(
            csv_lines.quarantined_lines(classified)
        ),
    )


def ingest_lines(lines: DataFrame, spec: FileSpec, output_dir: str) -> IngestResult:
    """Incrementally load ``lines``, which must contain whole files, into the tables at ``output_dir``.

    The job tracks a line offset per file, so reruns are idempotent and pick up both new files and lines
    appended to known files. A file's last line may be partially written, so it is parsed as usual
    but stored separately, and the next run replaces it with the line's current contents.
    """
    ledger = Ledger(lines.sparkSession, output_dir)
    _load_lines(ledger, lines.filter(F.col("file_name").endswith(spec.suffix)), spec)
    ledger.commit()
    return read_ingested(lines.sparkSession, spec, output_dir)


def ingest_folder(
    spark: SparkSession, input_dir: str, spec: FileSpec, output_dir: str
) -> IngestResult:
    """Ingest files under ``input_dir`` as in :func:`ingest_lines`, skipping those with unchanged size and mtime."""
    ledger, changed_files = Ledger(spark, output_dir), list_files(
        spark, input_dir, spec.suffix
    )
    if "listing" in ledger:
        changed_files = changed_files.join(
            ledger.read("listing"), changed_files.columns, "left_anti"
        )
    changed_files = checkpoint(changed_files)
    file_names = [
        row.file_name
        for row in collect_small(changed_files, "changed files in one run")
    ]
    if file_names or "listing" not in ledger:
        _load_lines(ledger, read_lines(spark, input_dir, spec.suffix, file_names), spec)
        ledger.upsert("listing", changed_files, ["file_name"])
        ledger.commit()
    return read_ingested(spark, spec, output_dir)


def _load_lines(ledger: Ledger, lines: DataFrame, spec: FileSpec) -> None:
    headers = csv_lines.locate_columns(
        csv_lines.file_headers(lines), spec.columns, spec.layout.spellings
    )
    if "files" in ledger:
        offsets = ledger.read("files").selectExpr("file_name", "last_no AS resume_at")
        headers = headers.join(offsets, "file_name", "left").filter(
            "resume_at IS NULL OR resume_at <= last_no"
        )
    else:
        headers = headers.selectExpr("*", "bigint(NULL) AS resume_at")
    headers = ledger.upsert("files", headers, ["file_name"]).drop("last_text")

    is_new_complete_line = (
        "line_no >= coalesce(resume_at, header_no) AND line_no < last_no"
    )
    classified = csv_lines.classify_lines(lines, headers).filter(is_new_complete_line)
    # Persist so that lines are parsed once for both tables. Loaded lines no longer need their raw text.
    required_columns = [
        "file_name",
        "line_no",
        "outcome",
        "fields",
        *(f"{name}_at" for name in spec.columns),
    ]
    classified = classified.selectExpr(
        *required_columns, "IF(outcome = 'loaded', NULL, line_text) AS line_text"
    ).persist()
    try:
        ledger.append(
            "settled_rows", csv_lines.parse_loaded_rows(classified, spec.columns)
        )
        ledger.append("settled_quarantine", csv_lines.quarantined_lines(classified))
    finally:
        classified.unpersist()
