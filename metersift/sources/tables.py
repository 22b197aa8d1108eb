"""Typed table readers and writers. Paths ending in ``.csv`` are CSV with a header; all others are Parquet."""

import uuid
from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from metersift.functions.csv_text import ENDS_INSIDE_QUOTES
from metersift.functions.numbers import finite_or_null
from metersift.functions.sql import alias_expressions, quote
from metersift.schemas import (
    CLIENTS,
    INVOICES,
    MERGED,
    SCORES,
    TableSchema,
    require_columns,
)
from metersift.sources.documents import count_entries, exists, read_json, write_json
from metersift.sources.file_order import with_row_numbers

# Escape quotes by doubling them and preserve whitespace, so that strings survive a round trip.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark's default timestamp format only has millisecond precision.
TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# Multiline CSV files are not splittable, so limit the size of the files we write.
CSV_ROWS_PER_FILE = 1_000_000

# Sidecar file in every CSV table we write. It stores the schema, and its presence enables multiline parsing.
CSV_SCHEMA_FILE = "_schema.json"

# Enables multiline parsing for external CSV tables. An unclosed quote then consumes the following lines.
CSV_MULTI_LINE_CONF = "spark.metersift.csv.multiLine"

FORMATS = ("parquet", "csv")


class UnclosedQuoteError(ValueError):
    """Raised when a CSV line ends inside a quoted field."""


def is_csv(path: str) -> bool:
    """Return whether the file or directory ``path`` has a ``.csv`` extension."""
    return path.rstrip("/").endswith(".csv")


def path_for_format(path: str, file_format: str) -> str:
    """Convert a Parquet table path to its equivalent for ``file_format``, which must be one of ``FORMATS``."""
    if file_format not in FORMATS:
        raise ValueError(
            f"Unknown format {file_format!r}; choose from {', '.join(FORMATS)}"
        )
    return (
        path
        if file_format == "parquet"
        else f"{path.removesuffix('.parquet')}.{file_format}"
    )


def find_table(spark: SparkSession, directory: str, name: str) -> str:
    """Return the path of ``name.parquet`` in ``directory``, falling back to ``name.csv``."""
    for path in (f"{directory}/{name}.parquet", f"{directory}/{name}.csv"):
        if exists(spark, path):
            return path
    raise FileNotFoundError(f"{directory} holds neither {name}.parquet nor {name}.csv")


def _require_one_line_records(spark: SparkSession, path: str) -> None:
    """Raise ``UnclosedQuoteError`` with the file and line number if a line ends inside a quoted field."""
    has_open_quote = f"""contains(value, '"') AND value RLIKE r'{ENDS_INSIDE_QUOTES}'"""
    lines_df = spark.read.text(path).selectExpr("_metadata.file_path AS file", "value")
    if (malformed_row := lines_df.filter(has_open_quote).first()) is None:
        return
    numbered_df = with_row_numbers(
        lines_df.filter(F.col("file") == malformed_row.file), "line"
    )
    raise UnclosedQuoteError(
        f"Line {numbered_df.filter(has_open_quote).selectExpr('min(line)').first()[0]} of {malformed_row.file} ends inside a quoted "
        f"field. Repair it, or set {CSV_MULTI_LINE_CONF}=true if fields are meant to hold line breaks"
    )


def _csv_reader(spark: SparkSession, path: str) -> DataFrameReader:
    """Return a CSV reader that splits files across tasks unless multiline parsing is enabled."""
    multi_line = (
        exists(spark, f"{path}/{CSV_SCHEMA_FILE}")
        or spark.conf.get(CSV_MULTI_LINE_CONF, "false").lower() == "true"
    )
    if not multi_line:
        _require_one_line_records(spark, path)
    return spark.read.options(**CSV_DIALECT, enforceSchema=False, multiLine=multi_line)


def read_path(
    spark: SparkSession, path: str, text_columns: Collection[str] = ()
) -> DataFrame:
    """Read the table at ``path``. For external CSV tables, infer the schema but keep ``text_columns`` as strings."""
    if not is_csv(path):
        return spark.read.parquet(path)
    reader = _csv_reader(spark, path)
    if exists(spark, f"{path}/{CSV_SCHEMA_FILE}"):
        schema = StructType.fromJson(read_json(spark, f"{path}/{CSV_SCHEMA_FILE}"))
        # With a null marker that matches no field, unquoted empty fields are null and quoted ones are empty strings.
        return reader.csv(path, schema, nullValue=uuid.uuid4().hex)
    inferred = reader.csv(path, inferSchema=True).schema
    fields = [
        StructField(field.name, StringType()) if field.name in text_columns else field
        for field in inferred
    ]
    return reader.csv(path, StructType(fields))


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read table ``name`` from ``directory`` without conforming it to a declared schema."""
    return read_path(spark, find_table(spark, directory, name))


def create_overwrite_writer(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrameWriter:
    """Return an overwrite-mode writer. Raise ``FileExistsError`` if ``path`` contains anything but Spark output."""
    spark = df.sparkSession
    num_entries = count_entries(spark, path, "*")
    output_glob = f"{partition_by[0]}=*" if partition_by else "part-*"
    if num_entries and num_entries > count_entries(
        spark, path, f"{{{output_glob},_*}}"
    ):
        raise FileExistsError(f"{path} holds something other than an earlier result")
    writer = df.write.mode("overwrite")
    return writer.partitionBy(*partition_by) if partition_by else writer


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` to ``path``, overwriting any previous table, and read it back."""
    spark = df.sparkSession
    writer = create_overwrite_writer(df, path, partition_by)
    if not is_csv(path):
        writer.parquet(path)
        return spark.read.schema(df.schema).parquet(path)
    writer.options(
        **CSV_DIALECT,
        timestampNTZFormat=TIME_FORMAT,
        maxRecordsPerFile=CSV_ROWS_PER_FILE,
    ).csv(path)
    write_json(spark, f"{path}/{CSV_SCHEMA_FILE}", df.schema.jsonValue())
    return read_path(spark, path)


def conform_to_schema(
    df: DataFrame,
    schema: TableSchema,
    required: Iterable[str] = (),
    table_name: str = "Input",
) -> DataFrame:
    """Conform a batch or streaming DataFrame to its declared schema, as operators expect of their input.

    Columns are matched by name. Missing optional columns, values that fail to cast, NaN and
    infinities become null. Undeclared columns are kept unchanged after the declared ones.
    """
    for name, alias in schema.spellings.items():
        if name not in df.columns:
            df = df.withColumnRenamed(alias, name)
    require_columns(df, required, table_name)
    source_types = dict(df.dtypes)

    def build_cast_expr(name: str, sql_type: str) -> str:
        source_expr = name if name in source_types else "NULL"
        if source_types.get(name) == "string" and sql_type in ("int", "bigint"):
            # Tools without nullable integers export 60 as 60.0.
            source_expr = rf"regexp_replace({name}, r'\.0+\z', '')"
        cast_expr = f"try_cast({source_expr} AS {sql_type})"
        return finite_or_null(cast_expr) if sql_type == "double" else cast_expr

    columns = (
        {schema.row_number: "bigint", **schema.columns}
        if schema.row_number
        else schema.columns
    )
    cast_exprs = {
        name: build_cast_expr(name, sql_type) for name, sql_type in columns.items()
    }
    return df.selectExpr(
        *alias_expressions(cast_exprs),
        *(quote(name) for name in df.columns if name not in cast_exprs),
    )


def _read_without_inference(spark: SparkSession, path: str) -> DataFrame:
    return (
        _csv_reader(spark, path).csv(path) if is_csv(path) else spark.read.parquet(path)
    )


def _read_with_schema(
    spark: SparkSession,
    path: str,
    schema: TableSchema,
    required: Iterable[str],
    ordered: bool,
) -> DataFrame:
    raw_df = _read_without_inference(spark, path)
    conformed_df = conform_to_schema(raw_df, schema, required, path)
    if ordered and schema.row_number not in raw_df.columns:
        return conform_to_schema(with_row_numbers(raw_df, schema.row_number), schema)
    return conformed_df


def read_invoices(
    spark: SparkSession,
    directory: str,
    name: str,
    required: Iterable[str] = tuple(INVOICES.columns),
    ordered: bool = True,
) -> DataFrame:
    """Read an invoice table and conform it to its declared schema.

    If ``invoice_id`` is missing, rows are numbered in file order, which materializes a copy of the table.
    If order does not matter, pass ``ordered=False`` to skip the copy and get null ids instead.
    """
    return _read_with_schema(
        spark, find_table(spark, directory, name), INVOICES, required, ordered
    )


def read_deliveries(spark: SparkSession, directory: str) -> DataFrame:
    """Read the ``invoice_data`` table, requiring ``invoice_id`` and ``batch_id`` as well as the invoice columns."""
    return read_invoices(
        spark, directory, "invoice_data", ["invoice_id", "batch_id", *INVOICES.columns]
    )


def read_clients(
    spark: SparkSession,
    directory: str,
    name: str,
    required: Iterable[str] = ("client_id",),
    ordered: bool = True,
) -> DataFrame:
    """Read and conform a client table. ``row_id`` is handled like ``invoice_id`` in :func:`read_invoices`."""
    return _read_with_schema(
        spark, find_table(spark, directory, name), CLIENTS, required, ordered
    )


def read_merged(spark: SparkSession, path: str) -> DataFrame:
    """Read a merged table and conform it to its declared schema, matching columns by name."""
    return _read_with_schema(
        spark, path, MERGED, [*INVOICES.columns, "total_consumption"], ordered=True
    )


def read_scores(spark: SparkSession, path: str) -> DataFrame:
    """Read a score table with its declared types, so that client ids ``007`` and ``7`` remain distinct."""
    return conform_to_schema(
        _read_without_inference(spark, path),
        SCORES,
        ["batch_id", "fraud_probability", "scored_at"],
        path,
    )
