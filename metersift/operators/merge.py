"""Joins between invoices and clients, and client deduplication."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from metersift.functions.sql import aggregate
from metersift.operators.invoices import with_total_consumption
from metersift.operators.lookup import join_lookup
from metersift.schemas import CLIENT_ATTRIBUTES, MERGED


def merge_invoices(invoices: DataFrame, clients: DataFrame) -> DataFrame:
    """Build the merged table by left-joining invoices to all matching client rows and adding total consumption.

    Unmatched invoices are kept with null client columns. Clients without invoices are dropped.
    """
    client_rows = clients.selectExpr(
        "client_id", "row_id AS client_row_id", *CLIENT_ATTRIBUTES
    )
    merged = join_lookup(
        with_total_consumption(invoices),
        client_rows,
        "client_id",
        spread_by="invoice_id",
    )
    return merged.selectExpr(MERGED.row_number, *MERGED.columns)


def extract_clients(merged: DataFrame) -> DataFrame:
    """Return the distinct client rows of a merged table. Clients found only in invoices have null attributes."""
    return merged.selectExpr(
        "client_row_id AS row_id", "client_id", *CLIENT_ATTRIBUTES
    ).distinct()


def resolve_clients(
    clients: DataFrame,
    attributes: Sequence[str] = CLIENT_ATTRIBUTES,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate by client and ``extra_keys``, taking each attribute's first non-null value in file order."""
    agg_exprs = {
        name: f"min_by({name}, row_id) FILTER (WHERE {name} IS NOT NULL)"
        for name in attributes
    }
    return aggregate(
        clients.filter("client_id IS NOT NULL"), ["client_id", *extra_keys], agg_exprs
    )


def join_client_attributes(
    per_client: DataFrame,
    clients: DataFrame,
    attributes: Sequence[str],
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Join deduplicated attributes to a per-client table. Keys are unique on both sides, so there is no skew."""
    return per_client.join(
        resolve_clients(clients, attributes, extra_keys),
        ["client_id", *extra_keys],
        "left",
    )
