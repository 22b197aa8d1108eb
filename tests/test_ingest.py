"""Tests for CSV ingestion from a drop folder. The files and their corrupt lines are synthetic."""

import csv
import itertools
import math
import os
from collections import Counter

import pytest

from metersift.functions.csv_text import split_fields
from metersift.operators.csv_lines import OUTCOMES
from metersift.plans.ingest import CLIENT_FILES, ingest_folder, ingest_lines
from metersift.queries import ingest
from metersift.runtime import configured, create_small_dataframe
from metersift.sources.tables import read_table
from tests.support import assert_same_rows

FILES = {
    "a/client_data.csv": [
        'region,"client_id",disrict,region,note',
        '1,"x,""y""", 60 ,2,ignored',
        "",
        'region,"client_id",disrict,region,note',
        "junk, short\\",
        '1,"",',
        '1,"cut off',
        '1,st"ray',
        "1,2,3,4,5,6",
    ],
    "b/client_data.csv": [
        "disrict,client_id,district",
        "1,both,2",
        "1,both,2",
        "1,short",
    ],
    "c/client_data.csv": ["Client_id", "no key"],
    "d/client_data.csv": ['client_id,"broken', "no header"],
    "e/client_data.csv": ["client_id"],
    "f/invoice_data.csv": ["client_id", "another table"],
}


def parse_csv_line(line):
    """Parse a CSV line into fields, character by character. Return ``None`` if its quoting is malformed."""
    fields, state = [""], "start"
    for character in line:
        if state == "quoted":
            state = "closed" if character == '"' else state
            fields[-1] += character.strip('"')
        elif character == ",":
            fields, state = [*fields, ""], "start"
        elif character == '"' and state != "plain":
            fields[-1] += '"' * (state == "closed")
            state = "quoted"
        elif character == '"' or state == "closed":
            return None
        else:
            fields[-1], state = fields[-1] + character, "plain"
    return None if state == "quoted" else fields


def classify_lines(spark, data_dir):
    """Yield the file name, header columns, load outcome and fields for each data line."""
    lines = (
        read_table(spark, data_dir, "csv_lines")
        .orderBy("file_name", "line_no")
        .collect()
    )
    for file_name, rows in itertools.groupby(lines, lambda row: row.file_name):
        header, *data_lines = (row.line_text for row in rows)
        columns = parse_csv_line(header) or []
        for line in data_lines:
            fields = parse_csv_line(line)
            has_extra_fields = len(fields or []) > len(columns)
            outcome_conditions = [
                line in ("", header),
                "client_id" not in columns,
                fields is None,
                has_extra_fields,
                True,
            ]
            yield file_name, columns, OUTCOMES[outcome_conditions.index(True)], fields


def cast_value(text, sql_type):
    try:
        value = (
            {"int": int, "double": float, "string": str}[sql_type](text)
            if text
            else None
        )
    except ValueError:
        return None
    limit = {"int": 2**31, "double": math.inf}.get(sql_type)
    return value if value is None or limit is None or abs(value) < limit else None


def make_lines_df(spark, files):
    rows = [
        (name, 10 * i, line)
        for name, lines in files.items()
        for i, line in enumerate(lines, 1)
    ]
    return create_small_dataframe(
        spark, rows[::-1], "file_name string, line_no bigint, line_text string"
    )


def test_split_fields_matches_reference_parser(spark):
    lines = [
        "".join(line)
        for length in range(8)
        for line in itertools.product('a,"', repeat=length)
    ]
    lines += ['"' + 'long "" note, ' * 20_000 + '"', ",".join(['"x"'] * 20_000)]
    fields_df = create_small_dataframe(spark, zip(lines), "line string").selectExpr(
        split_fields("line")
    )
    assert [row[0] for row in fields_df.collect()] == [
        parse_csv_line(line) for line in lines
    ]
    assert all(
        parse_csv_line(line) in (None, next(csv.reader([line]))) for line in lines[1:-2]
    )


@pytest.mark.parametrize(
    ("query", "kind"),
    [(ingest.ingest_invoice_files, "invoice"), (ingest.ingest_client_files, "client")],
)
def test_ingested_rows_match_reference_parser(spark, learnable_dir, query, kind):
    ingested_df = query(spark, learnable_dir)
    expected = []
    for file_name, columns, outcome, fields in classify_lines(spark, learnable_dir):
        if outcome == "loaded" and file_name.endswith(f"{kind}_data.csv"):
            record = dict(reversed(list(itertools.zip_longest(columns, fields))))
            record.setdefault("district", record.get("disrict"))
            expected.append(
                (
                    file_name,
                    *(
                        cast_value(record.get(name), sql_type)
                        for name, sql_type in ingested_df.dtypes[1:]
                    ),
                )
            )
    assert_same_rows(ingested_df.collect(), expected)


def test_load_report_accounts_for_every_line(spark, learnable_dir):
    classified_lines = list(classify_lines(spark, learnable_dir))
    counts = Counter(
        (file_name, outcome) for file_name, _, outcome, _ in classified_lines
    )
    column_counts = {
        file_name: len(columns) or None for file_name, columns, _, _ in classified_lines
    }
    outcome_counts = {
        file_name: [counts[file_name, outcome] for outcome in OUTCOMES]
        for file_name in column_counts
    }
    expected = [
        (file_name, column_counts[file_name], sum(line_counts), *line_counts)
        for file_name, line_counts in outcome_counts.items()
    ]
    assert_same_rows(ingest.file_load_report(spark, learnable_dir).collect(), expected)


@pytest.mark.usefixtures("as_if_large")
def test_ingest_quarantines_malformed_lines_and_is_idempotent(spark, tmp_path):
    for _ in range(2):
        result = ingest_lines(make_lines_df(spark, FILES), CLIENT_FILES, str(tmp_path))
        assert_same_rows(
            result.rows.select("client_id", "district", "region").collect(),
            [('x,"y"', 60, 1), (" short\\", None, None), (None, None, 1)]
            + [("both", 2, None), ("both", 2, None), ("short", None, None)],
        )
        assert_same_rows(
            result.quarantine.selectExpr(
                "left(file_name, 1)", "line_no", "reason"
            ).collect(),
            [
                ("a", 70, "bad_quotes"),
                ("a", 80, "bad_quotes"),
                ("a", 90, "too_many_fields"),
            ]
            + [("c", 20, "no_key"), ("d", 20, "no_key")],
        )


def test_ingest_folder_handles_input_splits_and_loads_incrementally(spark, tmp_path):
    def append_lines(office, lines):
        (tmp_path / "drop" / office).mkdir(parents=True, exist_ok=True)
        with (tmp_path / "drop" / office / "client_data.csv").open(
            "a", newline=""
        ) as file:
            file.writelines(f"{line}\r\n" for line in lines)

    def run_ingest():
        with configured(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
            return ingest_folder(
                spark, str(tmp_path / "drop"), CLIENT_FILES, str(tmp_path / "out")
            )

    append_lines(
        "north", ["region,client_id", *(f"{i},c{i}" for i in range(500)), '1,"cut off']
    )
    assert run_ingest().rows.count() == 500
    append_lines("north", ["500,c500"])
    append_lines("south", ["client_id,region", "c501,501"])
    result = run_ingest()
    assert_same_rows(
        result.rows.select("client_id", "region").collect(),
        [(f"c{n}", n) for n in range(502)],
    )
    assert result.quarantine.select("line_no", "line_text").collect() == [
        (502, '1,"cut off')
    ]


def test_ingest_replaces_partial_lines_and_skips_unchanged_files(spark, tmp_path):
    growing_file, finished_file = (
        tmp_path / "drop" / f"{name} client_data.csv"
        for name in ("growing", "finished")
    )
    growing_file.parent.mkdir()

    def run_ingest():
        result = ingest_folder(
            spark, str(growing_file.parent), CLIENT_FILES, str(tmp_path / "out")
        )
        return (
            sorted(result.rows.select("client_id", "region", "district").collect()),
            result.quarantine.count(),
        )

    finished_file.write_text("client_id\nc0")
    growing_file.write_text("client_id,region,district\nc1,1,1\nc2,12")
    assert run_ingest() == ([("c0", None, None), ("c1", 1, 1), ("c2", 12, None)], 0)

    # Preserve the file size and mtime so the change is only visible if the file is read again.
    original_stat = finished_file.stat()
    finished_file.write_text("client_id\nxx")
    os.utime(finished_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    growing_file.write_text(growing_file.read_text() + '345,9\n"c')
    complete_rows = [("c0", None, None), ("c1", 1, 1), ("c2", 12345, 9)]
    assert run_ingest() == (complete_rows, 1)
    growing_file.write_text(growing_file.read_text() + '3",3,3\n')
    assert run_ingest() == run_ingest() == ([*complete_rows, ("c3", 3, 3)], 0)
