"""Size, data quality and cohort reports on the merged table.

Every metric is a sum over merged rows, so both tables are pre-aggregated by client before the join. This
shuffles a fraction of the data and avoids join skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metersift.functions.billing import IS_ROLLBACK
from metersift.functions.risk import IS_LABELLED
from metersift.functions.sql import (
    aggregate,
    alias_expressions,
    union_with_source,
    with_columns,
)
from metersift.operators.invoices import with_total_consumption
from metersift.operators.lookup import fits_broadcast
from metersift.schemas import CLIENT_ATTRIBUTES, CLIENTS, INVOICES, TIER_COLUMNS

QUALITY_COUNTS = {
    "negative_consumption": "count_if(consommation_level_1 < 0)",
    "zero_consumption": "count_if(total_consumption = 0)",
    "invalid_readings": f"count_if({IS_ROLLBACK})",
}

# 2^14 registers give distinct counts a standard error of 0.8%.
HLL_PRECISION = 14

_INVOICE_COLUMNS = (*INVOICES.columns, "total_consumption")


def _count_where_sql(condition: str) -> str:
    return f"coalesce(sum(row_count) FILTER (WHERE {condition}), 0)"


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for each table."""
    return union_with_source(
        {
            name: table.selectExpr("count(*) AS row_count")
            for name, table in tables.items()
        },
        "table_name",
    )


def basic_stats(invoices: DataFrame, clients: DataFrame) -> DataFrame:
    """Return one row with the row counts and class balance of the two tables before merging."""
    combined = clients.selectExpr("true AS is_client", "target").unionByName(
        invoices.selectExpr("false AS is_client"), allowMissingColumns=True
    )
    count_exprs = {
        "total_customers": "count_if(is_client)",
        "total_invoices": "count_if(NOT is_client)",
        "fraud_count": "count_if(target = 1)",
        "normal_count": "count_if(target = 0)",
    }
    return aggregate(combined, [], count_exprs).selectExpr(
        "*",
        "try_divide(fraud_count, fraud_count + normal_count) AS fraud_rate",
        "try_divide(total_invoices, total_customers) AS avg_invoices_per_customer",
    )


def aggregate_merged_stats(invoices: DataFrame, clients: DataFrame) -> DataFrame:
    """Compute counts and sums over each client's merged rows, as input to the reports below.

    A client's rows are grouped by label, region and which attributes are non-null. ``matches`` is the
    number of client rows in the group, or null if there is no matching client row.
    """
    agg_exprs = {
        "row_count": "count(*)",
        **QUALITY_COUNTS,
        **{f"{name}_count": f"count({name})" for name in _INVOICE_COLUMNS},
        **{
            f"{name}_sum": f"sum({name})"
            for name in (*TIER_COLUMNS, "total_consumption")
        },
    }
    invoice_stats = aggregate(
        with_total_consumption(invoices), ["client_id"], agg_exprs
    )
    not_null_exprs = {
        f"has_{name}": f"{name} IS NOT NULL" for name in CLIENT_ATTRIBUTES
    }
    client_flags = clients.selectExpr(
        "client_id", "target", "region", *alias_expressions(not_null_exprs)
    )
    client_counts = aggregate(
        client_flags, client_flags.columns, {"matches": "count(*)"}
    )
    fanout_exprs = {name: f"{name} * coalesce(matches, 1)" for name in agg_exprs}
    return with_columns(
        invoice_stats.join(client_counts, "client_id", "left"), fanout_exprs
    )


def count_unlabelled_rows(merged_stats: DataFrame) -> DataFrame:
    """Return one row with counts of unlabelled merged rows, broken down by cause."""
    conditions = {
        "merged_rows": "true",
        "unlabelled_rows": "target IS NULL",
        "null_key_rows": "client_id IS NULL",
        "orphan_rows": "client_id IS NOT NULL AND matches IS NULL",
        "null_target_rows": "matches IS NOT NULL AND target IS NULL",
    }
    return aggregate(
        merged_stats,
        [],
        {name: _count_where_sql(condition) for name, condition in conditions.items()},
    )


def null_counts(merged_stats: DataFrame) -> DataFrame:
    """Count the nulls in each column of the merged table."""
    null_count_exprs = {
        **{
            name: f"coalesce(sum(row_count - {name}_count), 0)"
            for name in _INVOICE_COLUMNS
        },
        **{
            name: _count_where_sql(f"has_{name} IS NOT TRUE")
            for name in CLIENT_ATTRIBUTES
        },
    }
    return aggregate(merged_stats, [], null_count_exprs).unpivot(
        [], None, "column_name", "missing_count"
    )


def quality_rules(invoices: DataFrame) -> DataFrame:
    """Return one row of data quality violation counts for any invoice-level table, merged or not."""
    return aggregate(with_total_consumption(invoices), [], QUALITY_COUNTS)


def quality_report(invoices: DataFrame, clients: DataFrame) -> DataFrame:
    """Return one row with the merged table's row, duplicate and rule violation counts.

    A client's distinct merged row count is the product of its distinct invoice and client row counts, so
    each table is checked for duplicates separately. Sequential row IDs are excluded from the comparison.
    """
    violation_exprs = {name: f"sum({name})" for name in QUALITY_COUNTS}
    distinct_invoices = aggregate(
        with_total_consumption(invoices),
        list(INVOICES.columns),
        {"copies": "count(*)", **QUALITY_COUNTS},
    )
    invoice_counts = aggregate(
        distinct_invoices,
        ["client_id"],
        {"bills": "sum(copies)", "distinct_bills": "count(*)", **violation_exprs},
    )
    distinct_clients = aggregate(clients, list(CLIENTS.columns), {"copies": "count(*)"})
    client_counts = aggregate(
        distinct_clients,
        ["client_id"],
        {"matches": "sum(copies)", "distinct_matches": "count(*)"},
    )
    per_client_exprs = {
        "merged_rows": "bills * matches",
        "duplicates": "bills * matches - distinct_bills * distinct_matches",
        **{name: f"{name} * matches" for name in QUALITY_COUNTS},
    }
    joined = invoice_counts.join(client_counts, "client_id", "left").fillna(
        1, ["matches", "distinct_matches"]
    )
    return joined.selectExpr(
        *alias_expressions(
            {
                name: f"coalesce(sum({expr}), 0)"
                for name, expr in per_client_exprs.items()
            }
        )
    )


def cohort_stats(merged_stats: DataFrame) -> DataFrame:
    """Compute billing and consumption statistics per label. Clients with conflicting labels are in both cohorts."""
    tier_means = {
        f"level_{number}_avg": f"try_divide(sum({tier}_sum), sum({tier}_count))"
        for number, tier in enumerate(TIER_COLUMNS, 1)
    }
    agg_exprs = {
        "invoice_count": "sum(row_count)",
        "client_count": "count(DISTINCT client_id)",
        "avg_invoices": "sum(row_count) / count(DISTINCT client_id)",
        "avg_consumption": "sum(total_consumption_sum) / sum(row_count)",
        "zero_consumption_rate": "sum(zero_consumption) / sum(row_count)",
    }
    return aggregate(
        merged_stats.filter(IS_LABELLED), ["target"], {**agg_exprs, **tier_means}
    )


def estimate_cohort_clients(invoices: DataFrame, clients: DataFrame) -> DataFrame:
    """Compute exact merged row counts and HyperLogLog distinct client estimates per label and region.

    If the labelled clients can be broadcast, sketches are built map-side and only the sketches are shuffled.
    Otherwise, invoices are pre-aggregated by client to avoid join skew.
    """
    labelled_clients = clients.filter(IS_LABELLED).select(
        "client_id", "target", "region"
    )
    if fits_broadcast(labelled_clients):
        merged = invoices.selectExpr("client_id", "1L AS bills").join(
            F.broadcast(labelled_clients), "client_id"
        )
    else:
        merged = aggregate(invoices, ["client_id"], {"bills": "count(*)"}).join(
            labelled_clients, "client_id"
        )
    agg_exprs = {
        "invoice_count": "sum(bills)",
        "client_estimate": f"hll_sketch_estimate(hll_sketch_agg(xxhash64(client_id), {HLL_PRECISION}))",
    }
    cohorts = aggregate(merged, ["target", "region"], agg_exprs)
    return cohorts.selectExpr("*", "invoice_count / client_estimate AS avg_invoices")
