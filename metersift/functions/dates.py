"""Parsing of mixed-format dates, with the format detected per value.

A regex validates the format and a cast validates the calendar date. Unlike format-string parsing, this does not
depend on the session's time zone or parser policy, and malformed input incurs no exception overhead.
"""

from datetime import date, datetime

from metersift.functions.numbers import parse_plain_decimal

DAYS_PER_YEAR = 365.25

_YEAR = "(?!0000)[0-9]{4}"
_TIME = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_YEAR_FIRST = rf"\A{_YEAR}-[0-9][0-9]-[0-9][0-9](?: {_TIME})?\z"
_DAY_FIRST = rf"\A[0-9][0-9]?/[0-9][0-9]?/{_YEAR}\z"


def parse_day_first(text: str) -> str:
    """Return SQL that strictly parses a ``d/M/yyyy`` date, or null if invalid."""
    year_first = f"concat_ws('-', reverse(split({text}, '/')))"
    return f"IF({text} RLIKE r'{_DAY_FIRST}', try_cast({year_first} AS DATE), NULL)"


def parse_date(text: str) -> str:
    """Return SQL that strictly parses a ``yyyy-MM-dd[ HH:mm:ss]`` or ``d/M/yyyy`` date, or null if invalid."""
    return f"IF({text} RLIKE r'{_YEAR_FIRST}', try_cast({text} AS DATE), {parse_day_first(text)})"


def epoch_days(text: str) -> str:
    """Return SQL that converts a date string to epoch days. Plain numbers pass through; anything else is null."""
    return (
        f"coalesce(double(unix_date({parse_date(text)})), {parse_plain_decimal(text)})"
    )


def age_in_years(text: str, as_of: date) -> str:
    """Return SQL for the years from a day-first date to ``as_of``, or 0 if the date cannot be parsed."""
    return f"coalesce(datediff(DATE'{as_of:%Y-%m-%d}', {parse_day_first(text)}) / {DAYS_PER_YEAR}D, 0D)"


def timestamp_literal(timestamp: datetime) -> str:
    """Format ``timestamp`` as a SQL ``TIMESTAMP_NTZ`` literal."""
    return f"TIMESTAMP_NTZ'{timestamp:%Y-%m-%d %H:%M:%S.%f}'"


def format_batch_id(run_time: datetime) -> str:
    """Return the batch ID for a run that starts at ``run_time``."""
    return f"{run_time:%Y%m%d_%H%M%S}"
