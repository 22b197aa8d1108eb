"""Parse raw lines into typed rows, for CSV files with headers and varying schemas.

The input has ``file_name``, ``line_no`` and ``line_text``. Only header extraction groups by file; lines are
classified in parallel, so a single very large file does not become a bottleneck.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from metersift.functions.csv_text import split_fields
from metersift.functions.numbers import parse_double, parse_int
from metersift.functions.sql import aggregate, alias_expressions, prevent_inlining
from metersift.operators.lookup import join_lookup

QUARANTINE_REASONS = ("no_key", "bad_quotes", "too_many_fields")
OUTCOMES = ("skipped", *QUARANTINE_REASONS, "loaded")

_OUTCOME = """CASE
    WHEN line_no = header_no THEN 'header'
    WHEN line_text IN ('', header_text) THEN 'skipped'
    WHEN array_contains(header_names, 'client_id') IS NOT TRUE THEN 'no_key'
    WHEN fields IS NULL THEN 'bad_quotes'
    WHEN size(fields) > size(header_names) THEN 'too_many_fields'
    ELSE 'loaded' END"""

_PARSERS = {"int": parse_int, "double": parse_double, "string": "nullif({}, '')".format}


def file_headers(lines: DataFrame) -> DataFrame:
    """Return each file's first and last lines and its header column names (null if the header is malformed)."""
    boundary_aggs = {
        "header_no": "min(line_no)",
        "header_text": "min_by(line_text, line_no)",
        "last_no": "max(line_no)",
        "last_text": "max_by(line_text, line_no)",
    }
    files = aggregate(lines, ["file_name"], boundary_aggs)
    return files.selectExpr("*", f"{split_fields('header_text')} AS header_names")


def locate_columns(
    headers: DataFrame, columns: Iterable[str], aliases: Mapping[str, str]
) -> DataFrame:
    """Add ``x_at`` for each column ``x``: the index of its first header match, falling back to its alias."""

    def index_expr(name: str) -> str:
        return f"int(nullif(array_position(header_names, '{name}'), 0) - 1)"

    index_exprs = {
        f"{name}_at": f"coalesce({index_expr(name)}, {index_expr(aliases.get(name, name))})"
        for name in columns
    }
    return headers.selectExpr("*", *alias_expressions(index_exprs))


def with_line_outcome(lines_with_headers: DataFrame) -> DataFrame:
    """Add ``fields`` and ``outcome`` (``header`` or one of ``OUTCOMES``) to lines joined with their file header."""
    split_lines = lines_with_headers.selectExpr(
        "*", f"{prevent_inlining(split_fields('line_text'))} AS fields"
    )
    return split_lines.selectExpr("*", f"{_OUTCOME} AS outcome")


def classify_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Join each line with its file header and assign an outcome."""
    return with_line_outcome(
        join_lookup(lines, headers, "file_name", spread_by="line_no")
    )


def parse_loaded_rows(
    classified: DataFrame,
    column_types: Mapping[str, str],
    keep: Sequence[str] = ("file_name",),
) -> DataFrame:
    """Parse loaded lines into typed columns, passing through the ``keep`` columns.

    Requires the indices from :func:`locate_columns`. Missing, empty and unparseable fields become null.
    """
    field_exprs = {name: f"get(fields, {name}_at)" for name in column_types}
    raw_rows = classified.filter("outcome = 'loaded'").selectExpr(
        *keep, *alias_expressions(field_exprs)
    )
    return raw_rows.selectExpr(
        *keep,
        *alias_expressions(
            {name: _PARSERS[column_types[name]](name) for name in column_types}
        ),
    )


def quarantined_lines(classified: DataFrame) -> DataFrame:
    """Return the rejected lines with their quarantine reason."""
    rejected = classified.filter(f"outcome IN {QUARANTINE_REASONS}")
    return rejected.selectExpr("file_name", "line_no", "line_text", "outcome AS reason")


def load_report(classified: DataFrame) -> DataFrame:
    """Return each file's header field count and line counts by outcome."""
    outcome_aggs = {outcome: f"count_if(outcome = '{outcome}')" for outcome in OUTCOMES}
    size_aggs = {
        "header_fields": "max(array_size(header_names))",
        "data_lines": "count_if(outcome <> 'header')",
    }
    return aggregate(classified, ["file_name"], {**size_aggs, **outcome_aggs})
