"""Streaming jobs for delivered invoices.

Invoices can arrive months late and must still be counted, so no job sets a watermark. State therefore grows with
the number of clients or invoices seen and is stored in RocksDB. Each state row has a bounded size.
"""

from pyspark.sql import DataFrame

from metersift.functions.sql import aggregate
from metersift.operators import sequences, statistics
from metersift.operators.features import fill_undefined_with_zero
from metersift.operators.invoices import with_total_consumption
from metersift.operators.lookup import join_lookup
from metersift.operators.merge import resolve_clients
from metersift.operators.profiling import QUALITY_COUNTS
from metersift.runtime import checkpoint, temporary_tables
from metersift.schemas import CODE_LABELS
from metersift.sources.ledger import BY_CLIENT, Ledger
from metersift.streaming.job import RESULT, StreamJob

# Consecutive invoice ids are grouped into blocks, and consecutive blocks into sections.
IDS_PER_BLOCK = 2**12
BLOCKS_PER_SECTION = 2**16


def land_invoices(invoices: DataFrame, clients: DataFrame) -> StreamJob:
    """Deduplicate invoices, however late they arrive, and store them with total consumption and client codes."""
    client_codes_df = checkpoint(resolve_clients(clients, list(CODE_LABELS)))
    base_columns = ["invoice_id", "batch_id", "sent_at", "client_id"]
    deduped_df = (
        with_total_consumption(invoices)
        .selectExpr(*base_columns, "total_consumption")
        .dropDuplicates(["invoice_id"])
    )

    def write_batch(ledger: Ledger, batch_df: DataFrame) -> None:
        # Join per micro-batch so that the join can detect and salt that batch's skewed client keys.
        with temporary_tables(batch_df.sparkSession, "instalment") as materialize_temp:
            enriched_df = join_lookup(
                materialize_temp(batch_df),
                client_codes_df,
                "client_id",
                spread_by="invoice_id",
            )
            ledger.append(
                RESULT,
                enriched_df.selectExpr(
                    *base_columns, *CODE_LABELS, "total_consumption"
                ),
            )

    return StreamJob(deduped_df, write_batch, "append")


def quality_counters(invoices: DataFrame) -> StreamJob:
    """Count incoming invoices and their data quality issues per clock hour of ``sent_at``."""
    # Build the hour from its fields, because date_trunc would convert the timestamp_ntz via the session time zone.
    hour_expr = "make_timestamp_ntz(year(sent_at), month(sent_at), day(sent_at), hour(sent_at), 0, 0)"
    count_exprs = {
        "invoice_count": "count(*)",
        "missing_client_id": "count_if(client_id IS NULL)",
        **QUALITY_COUNTS,
    }
    hourly_df = with_total_consumption(invoices).selectExpr(
        "*", f"{hour_expr} AS hour_start"
    )
    return StreamJob.upserting(
        aggregate(hourly_df, ["hour_start"], count_exprs), ["hour_start"]
    )


def serving_statistics(invoices: DataFrame) -> StreamJob:
    """Incrementally update each client's serving statistics.

    Streaming aggregations do not support exact distinct counts. Instead, the first occurrence of each code
    for a client is emitted as a separate event, and the aggregation counts those events.
    """
    valid_df = invoices.filter("client_id IS NOT NULL")
    distinct_features = statistics.get_feature_exprs(
        statistics.SERVING, statistics.FeatureKind.DISTINCT
    )
    codes_df = valid_df.unpivot(
        "client_id", list(distinct_features.values()), "sighting", "code"
    )
    events_df = valid_df.unionByName(
        codes_df.filter("code IS NOT NULL").dropDuplicates(), allowMissingColumns=True
    )
    agg_exprs = {
        **{feature.name: feature.sql for feature in statistics.SERVING},
        **{
            name: f"count_if(sighting = '{column}')"
            for name, column in distinct_features.items()
        },
        "billing_frequency": "count_if(sighting IS NULL)",
    }
    return StreamJob.upserting(
        fill_undefined_with_zero(aggregate(events_df, ["client_id"], agg_exprs)),
        ["client_id"],
    )


def sequence_signals(invoices: DataFrame) -> StreamJob:
    """Incrementally update each client's consumption drop, trend and zero streak, in ``invoice_id`` order.

    A late invoice can split a streak or undo a drop, so all totals are retained, in one state row per client and
    block of ids. A new invoice updates only its block's summary, and the client's summaries are then merged
    again. This avoids sorting or holding a client's full history in one task, even for the largest accounts.
    """
    totals_df = with_total_consumption(invoices).filter("client_id IS NOT NULL")
    with_block_df = totals_df.selectExpr(
        "*", f"invoice_id div {IDS_PER_BLOCK} AS block"
    )
    block_keys = ["client_id", "block"]
    blocks_df = aggregate(
        with_block_df,
        block_keys,
        {"bills": "collect_set(struct(invoice_id, total_consumption))"},
    )

    def write_batch(ledger: Ledger, batch_df: DataFrame) -> None:
        exploded_df = batch_df.selectExpr(*block_keys, "inline(bills)")
        block_summaries_df = sequences.summarise_totals(
            exploded_df, block_keys, ["invoice_id"]
        )
        updated_df = ledger.upsert("blocks", block_summaries_df, block_keys, BY_CLIENT)
        client_blocks_df = ledger.read(
            "blocks", among=updated_df.select("client_id").distinct()
        )
        with_section_df = client_blocks_df.selectExpr(
            "*", f"block div {BLOCKS_PER_SECTION} AS section"
        )
        section_summaries_df = sequences.combine_summaries(
            with_section_df, ["client_id", "section"], ["block"]
        )
        client_summaries_df = sequences.combine_summaries(
            section_summaries_df, ["client_id"], ["section"]
        )
        ledger.upsert(
            RESULT, sequences.summary_features(client_summaries_df), ["client_id"]
        )

    return StreamJob(blocks_df, write_batch, "update")
