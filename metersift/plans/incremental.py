"""Jobs that incrementally update per-client tables as invoice and score batches arrive.

Each call is one run against a :class:`~metersift.sources.ledger.Ledger`. It reads only new input and stored
per-client state, writes only the clients that changed, and returns the full current table.

Input may mix new batches, replayed batches and late-arriving invoices for batches that were already applied.
The ledger tracks every invoice applied to its tables, so each is processed exactly once.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metersift.functions.risk import PROBABILITY
from metersift.functions.sql import aggregate
from metersift.ml.model import FraudModel
from metersift.operators import statistics
from metersift.operators.accumulation import AggregationSpec
from metersift.operators.features import (
    SERVING_INVOICE_COLUMNS,
    FeatureSet,
    complete_serving_features,
)
from metersift.operators.invoices import with_total_consumption
from metersift.operators.monitoring import with_predictions
from metersift.operators.sequences import billing_gaps_from_histogram
from metersift.plans.scoring import feature_set_of
from metersift.runtime import checkpoint, collect_small, create_small_dataframe
from metersift.schemas import TIER_COLUMNS
from metersift.sources.ledger import BY_BATCH, BY_CLIENT, Ledger

_FEATURE_STATE = AggregationSpec(
    measures=["total_consumption"],
    counters={
        "zero_bills": "count_if(total_consumption = 0)",
        "meter_rollbacks": statistics.ROLLBACK_FEATURE.sql,
    },
    codes=["reading_remarque", "months_number"],
)

_SERVING_STATE = AggregationSpec(
    measures=[*TIER_COLUMNS, "months_number", "counter_coefficient"],
    counters={"new_index_count": "count(new_index)", "billing_frequency": "count(*)"},
    codes=["reading_remarque", "tarif_type"],
)


def list_batch_ids(df: DataFrame) -> list[str]:
    """Return the distinct batch IDs in ``df``, oldest first."""
    return sorted(
        row.batch_id
        for row in collect_small(df.select("batch_id").distinct(), "batches")
    )


def filter_by_batches(df: DataFrame, batch_ids: Sequence[str]) -> DataFrame:
    """Filter ``df`` to the given batches. The predicate is pushed down to the scan."""
    return df.filter(F.col("batch_id").isin(list(batch_ids)))


def get_applied_batches(ledger: Ledger) -> DataFrame:
    """Return the ``batch_id`` of each invoice batch already applied to the ledger's tables."""
    return ledger.read("deliveries").select("batch_id").distinct()


def refresh_features(invoices: DataFrame, output_dir: str) -> DataFrame:
    """Merge unprocessed ``invoices`` into the feature table at ``output_dir``.

    Resent invoices (exact duplicate rows, including ``batch_id``) are deduplicated.
    """
    ledger = Ledger(invoices.sparkSession, output_dir)
    required_columns = [
        "client_id",
        "total_consumption",
        "old_index",
        "new_index",
        *_FEATURE_STATE.codes,
    ]
    new_invoices = _register_new_invoices(
        ledger, with_total_consumption(invoices), required_columns, copies="1L"
    )
    if new_invoices is not None:
        totals, frequencies = _update_client_state(ledger, _FEATURE_STATE, new_invoices)
        gaps = billing_gaps_from_histogram(frequencies.filter("code = 'months_number'"))
        ledger.upsert(
            "clients", totals.join(gaps, "client_id", "left"), ["client_id"], BY_CLIENT
        )
        ledger.commit()
    return ledger.read("clients").selectExpr(
        "client_id",
        "total_consumption_count AS invoice_count",
        "total_consumption_mean",
        "coalesce(total_consumption_std, 0D) AS total_consumption_std",
        "zero_bills / total_consumption_count AS zero_consumption_rate",
        "meter_rollbacks",
        "coalesce(reading_remarque_nunique, 0) AS reading_remarque_nunique",
        "coalesce(unusual_billing_gaps, 0) AS unusual_billing_gaps",
        "last_batch_id",
    )


def rescore_changed_clients(
    model: FraudModel, invoices: DataFrame, clients: DataFrame, output_dir: str
) -> DataFrame:
    """Rescore clients that have unprocessed invoices, using features that cover their full history.

    ``model`` must be a saved serving model. A risk table must not mix scores from different models, so
    passing a model other than the one used in the first run raises ``ValueError``.
    """
    if feature_set_of(model) is not FeatureSet.SERVING:
        raise ValueError(
            "Incremental scoring needs a model that was trained on the serving features"
        )
    ledger = Ledger(invoices.sparkSession, output_dir)
    if ledger.progress.get("model", model.classifier.uid) != model.classifier.uid:
        raise ValueError(
            f"The risk table at {output_dir} holds the scores of another model"
        )
    new_invoices = _register_new_invoices(
        ledger, invoices, SERVING_INVOICE_COLUMNS, copies="count(*)"
    )
    if new_invoices is not None:
        totals, _ = _update_client_state(ledger, _SERVING_STATE, new_invoices)
        changed_clients = ledger.upsert("clients", totals, ["client_id"], BY_CLIENT)
        features = complete_serving_features(changed_clients, clients)
        scores = model.score(
            features, ["client_id", "billing_frequency", "last_batch_id"]
        )
        ledger.upsert("risk", with_predictions(scores), ["client_id"])
        ledger.commit(model=model.classifier.uid)
    return ledger.read("risk")


def upsert_current_risk(scores: DataFrame, output_dir: str) -> DataFrame:
    """Upsert scores into the current risk table at ``output_dir``, keyed by client and model.

    Keeps the latest score, breaking ties by highest batch ID and then highest probability. The result does not
    depend on run order, so late, duplicate and partial batches are all safe to process.
    """
    keys = ["client_id", "model"]
    batch_keys = [*keys, "batch_id"]
    score_expr = f"struct(scored_at, batch_id, {PROBABILITY} AS fraud_probability)"
    ledger = Ledger(scores.sparkSession, output_dir)
    incoming_scores = checkpoint(
        aggregate(scores, batch_keys, {"score": f"max({score_expr})"})
    )

    new_batch_keys = incoming_scores.selectExpr(*batch_keys)
    if "sightings" in ledger:
        new_batch_keys = new_batch_keys.join(
            ledger.read_buckets("sightings", incoming_scores), batch_keys, "left_anti"
        )
    count_increments = ledger.append("sightings", new_batch_keys, BY_BATCH).selectExpr(
        *keys, "1L AS batch_count"
    )
    candidates = incoming_scores.selectExpr(*keys, "score").unionByName(
        count_increments, allowMissingColumns=True
    )
    if "risk" in ledger:
        existing_risk = ledger.read(
            "risk", among=incoming_scores.selectExpr(*keys).distinct()
        )
        candidates = candidates.unionByName(
            existing_risk.selectExpr(*keys, f"{score_expr} AS score", "batch_count")
        )

    latest_scores = aggregate(
        candidates, keys, {"score": "max(score)", "batch_count": "sum(batch_count)"}
    )
    output_columns = [
        *batch_keys,
        "scored_at",
        "fraud_probability",
        "fraud_prediction",
        "risk_level",
        "batch_count",
    ]
    ledger.upsert(
        "risk",
        with_predictions(latest_scores.selectExpr("*", "score.*")).selectExpr(
            *output_columns
        ),
        keys,
        BY_CLIENT,
    )
    ledger.commit()
    return ledger.read("risk")


def _register_new_invoices(
    ledger: Ledger, invoices: DataFrame, columns: Sequence[str], copies: str
) -> DataFrame | None:
    """Record unprocessed invoices with a non-null ``client_id`` in the ledger and return their ``columns``.

    A batch already recorded with the same row count and checksum is skipped after a two-column scan. Returns ``None``
    if all batches are skipped. ``copies`` is the aggregate expression for how many times a duplicate invoice counts.
    """
    invoice_keys = ["batch_id", "invoice_id"]
    batch_stats = aggregate(
        invoices,
        ["batch_id"],
        {"row_count": "count(*)", "checksum": "sum(hash(invoice_id))"},
    )
    if "deliveries" in ledger:
        batch_stats = batch_stats.join(
            ledger.read("deliveries"), batch_stats.columns, "left_anti"
        )
    pending = collect_small(batch_stats, "new deliveries in one run")
    if not pending and "deliveries" in ledger:
        return None
    new_batches = ledger.append(
        "deliveries",
        create_small_dataframe(
            invoices.sparkSession, pending, batch_stats.schema.toDDL()
        ),
    )

    incoming_invoices = filter_by_batches(
        invoices, [row.batch_id for row in pending]
    ).filter("client_id IS NOT NULL")
    counts = aggregate(incoming_invoices, [*invoice_keys, *columns], {"copies": copies})
    if "invoices" in ledger:
        applied = aggregate(
            ledger.read_buckets("invoices", new_batches),
            invoice_keys,
            {"applied": "sum(copies)"},
        )
        counts = counts.join(applied, invoice_keys, "left").withColumn(
            "copies", F.expr("copies - coalesce(applied, 0)")
        )
    new_invoices = checkpoint(counts.filter("copies > 0"))
    ledger.append("invoices", new_invoices.select(*invoice_keys, "copies"), BY_BATCH)
    return new_invoices.selectExpr(
        "batch_id", *columns, "explode(sequence(1, copies)) AS copy_no"
    )


def _update_client_state(
    ledger: Ledger, spec: AggregationSpec, invoices: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Upsert the affected clients' code frequencies and return their totals (with distinct counts) and frequencies."""
    affected_clients = invoices.select("client_id").distinct()

    def read_previous_state(table: str) -> DataFrame | None:
        return ledger.read(table, among=affected_clients) if table in ledger else None

    frequency_updates = spec.frequencies(invoices, read_previous_state("codes"))
    frequencies = ledger.upsert(
        "codes", frequency_updates, ["client_id", "code", "value"]
    )
    totals = spec.totals(invoices, read_previous_state("clients"))
    return (
        totals.join(spec.distinct_counts(frequencies), "client_id", "left"),
        frequencies,
    )
