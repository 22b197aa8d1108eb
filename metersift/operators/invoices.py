"""Derived columns at the invoice level."""

from pyspark.sql import DataFrame

from metersift.functions.billing import READING_DIFFERENCE, TOTAL_CONSUMPTION
from metersift.functions.dates import parse_date
from metersift.functions.sql import prevent_inlining, with_columns


def with_total_consumption(invoices: DataFrame) -> DataFrame:
    """Add ``total_consumption`` if it is missing, summing the tiers with nulls treated as 0."""
    if "total_consumption" in invoices.columns:
        return invoices
    return invoices.selectExpr("*", f"{TOTAL_CONSUMPTION} AS total_consumption")


def with_meter_values(invoices: DataFrame) -> DataFrame:
    """Add total consumption, the meter reading difference and coefficient-adjusted consumption."""
    return with_total_consumption(invoices).selectExpr(
        "*",
        f"{READING_DIFFERENCE} AS reading_difference",
        "total_consumption * counter_coefficient AS coefficient_adjusted_consumption",
    )


def with_calendar(invoices: DataFrame) -> DataFrame:
    """Parse ``invoice_date`` as a date (null if invalid) and add ``year``, ``month`` and ``quarter``."""
    parsed = with_columns(
        invoices, {"invoice_date": prevent_inlining(parse_date("invoice_date"))}
    )
    return parsed.selectExpr(
        "*",
        *(f"{part}(invoice_date) AS {part}" for part in ("year", "month", "quarter")),
    )


def filter_valid_dates(invoices: DataFrame) -> DataFrame:
    """Return invoices with a valid date, with calendar columns added."""
    return with_calendar(invoices).filter("invoice_date IS NOT NULL")
