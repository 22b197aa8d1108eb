"""Fraud features from a client's invoice sequence: sudden drops, trend, zero streaks and long billing periods.

Each segment of consecutive invoices reduces to a constant-size summary, and the summaries of adjacent segments
can be merged. Long histories can therefore be aggregated segment by segment, and a streaming job
only needs to replace the summary of the segment that contains a late-arriving invoice.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from metersift.functions.dates import parse_date
from metersift.functions.sql import aggregate, format_column_list
from metersift.operators.invoices import with_total_consumption
from metersift.operators.ordering import RANGE_BUCKET, with_range_bucket

# Drop and trend default to 0 for clients with fewer invoices than this.
MIN_INVOICES = 3

# A billing period is unusual if it exceeds this multiple of the client's median.
LONG_PERIOD_FACTOR = 2

_TREND_SQL = f"IF(invoice_count >= {MIN_INVOICES}, (last_total - first_total) / invoice_count, 0D)"


def combine_summaries(
    summaries: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Merge adjacent segment summaries, sorted by ``order_by``, into one summary per ``keys`` group."""
    window = f"PARTITION BY {format_column_list(keys)} ORDER BY {format_column_list(order_by)}"
    with_offsets = summaries.selectExpr(
        "*",
        f"sum(invoice_count) OVER ({window} ROWS UNBOUNDED PRECEDING) - invoice_count AS start",
        f"lag(last_total) OVER ({window}) AS previous",
    )
    # 1-based position, within the group, of the segment's last invoice with non-zero consumption.
    last_nonzero_pos = "IF(trailing_zeros < invoice_count, start + invoice_count - trailing_zeros, NULL)"
    preceding_window = f"{window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    with_run_start = with_offsets.selectExpr(
        "*",
        f"coalesce(max({last_nonzero_pos}) OVER ({preceding_window}), 0) AS run_start",
    )
    agg_exprs = {
        "invoice_count": "sum(invoice_count)",
        "first_total": "min_by(first_total, start)",
        "last_total": "max_by(last_total, start)",
        "max_drop": "max(greatest(max_drop, IF(previous > 0, (previous - first_total) / previous, NULL)))",
        "leading_zeros": (
            "coalesce(min(IF(leading_zeros < invoice_count, start + leading_zeros, NULL)), sum(invoice_count))"
        ),
        "trailing_zeros": f"sum(invoice_count) - coalesce(max({last_nonzero_pos}), 0)",
        "longest_zeros": "max(greatest(longest_zeros, start + leading_zeros - run_start))",
    }
    return aggregate(with_run_start, keys, agg_exprs)


def summarise_totals(
    totals: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Summarise ``total_consumption``, sorted by ``order_by``, for each segment identified by ``keys``."""
    # Repartition before adding the per-invoice summary columns so that they are not shuffled.
    repartitioned = totals.selectExpr(
        *keys, *order_by, "total_consumption"
    ).repartition(*keys)
    invoice_summaries = repartitioned.selectExpr(
        *keys,
        *order_by,
        "1L AS invoice_count",
        "total_consumption AS first_total",
        "total_consumption AS last_total",
        "double(NULL) AS max_drop",
        *(
            f"bigint(total_consumption = 0) AS {streak}_zeros"
            for streak in ("leading", "trailing", "longest")
        ),
    )
    return combine_summaries(invoice_summaries, keys, order_by)


def summary_features(summaries: DataFrame) -> DataFrame:
    """Derive the sequence features from each client's full-history summary."""
    return summaries.selectExpr(
        "client_id",
        "invoice_count",
        f"IF(invoice_count >= {MIN_INVOICES}, coalesce(max_drop, 0D), 0D) AS max_consumption_drop",
        f"{_TREND_SQL} AS consumption_trend",
        "longest_zeros AS max_zero_consumption_streak",
    )


def sequence_features(invoices: DataFrame, by_date: bool = False) -> DataFrame:
    """Compute each client's largest relative drop, trend and longest zero-consumption streak.

    Invoices are sorted in file order, or by invoice date (nulls last) if ``by_date`` is set.
    """
    totals = with_total_consumption(invoices).filter("client_id IS NOT NULL")
    order_by = ["invoice_id"]
    if by_date:
        totals = totals.selectExpr(
            "*",
            f"coalesce(unix_date({parse_date('invoice_date')}), {2**31 - 1}) AS _day",
        )
        order_by = ["_day", "invoice_id"]
    segments = summarise_totals(
        with_range_bucket(totals, ["client_id", *order_by]),
        ["client_id", RANGE_BUCKET],
        order_by,
    )
    return summary_features(combine_summaries(segments, ["client_id"], [RANGE_BUCKET]))


def consumption_trend(invoices: DataFrame) -> DataFrame:
    """Compute only the trend, in file order. No sort is needed, as it compares just the first and last invoices."""
    agg_exprs = {
        "invoice_count": "count(*)",
        "first_total": "min_by(total_consumption, invoice_id)",
        "last_total": "max_by(total_consumption, invoice_id)",
    }
    totals = with_total_consumption(invoices).filter("client_id IS NOT NULL")
    return aggregate(totals, ["client_id"], agg_exprs).selectExpr(
        "client_id", f"{_TREND_SQL} AS consumption_trend"
    )


def billing_gaps_from_histogram(
    histogram: DataFrame, sum_columns: Sequence[str] = ()
) -> DataFrame:
    """Compute :func:`billing_gaps` from a histogram of ``client_id``, ``value`` (period length) and ``frequency``.

    Any ``sum_columns`` are summed per client in the same aggregation.
    """
    window = "PARTITION BY client_id ORDER BY value"
    bill_count_expr = "IF(value IS NULL, 0, frequency) AS bills"
    period_counts = histogram.selectExpr(
        "client_id", "double(value) AS value", bill_count_expr, *sum_columns
    )
    cumulative_counts = period_counts.selectExpr(
        "*",
        f"sum(bills) OVER ({window} ROWS UNBOUNDED PRECEDING) AS reached",
        "sum(bills) OVER (PARTITION BY client_id) AS total",
    )
    lower, upper = (
        f"min(IF(bills > 0 AND 2 * reached {comparison} total, value, NULL)) OVER (PARTITION BY client_id)"
        for comparison in (">=", ">")
    )
    agg_exprs = {
        "median_months": "max(median)",
        "unusual_billing_gaps": f"sum(IF(value > {LONG_PERIOD_FACTOR} * median, bills, 0))",
        **{name: f"sum({name})" for name in sum_columns},
    }
    return aggregate(
        cumulative_counts.selectExpr("*", f"({lower} + {upper}) / 2 AS median"),
        ["client_id"],
        agg_exprs,
    )


def billing_gaps(invoices: DataFrame) -> DataFrame:
    """Compute each client's exact median billing period and count the periods more than twice as long.

    Invoices are pre-aggregated, so each window partition has only one row per distinct period length.
    """
    periods = invoices.filter("client_id IS NOT NULL").selectExpr(
        "client_id", "months_number AS value"
    )
    return billing_gaps_from_histogram(
        aggregate(periods, ["client_id", "value"], {"frequency": "count(*)"})
    )
