"""Reports for analysts and inspectors: fraud rates by segment, feature comparisons and inspection worklists."""

from pyspark.sql import DataFrame

from metersift.functions.risk import PROBABILITY
from metersift.functions.sql import (
    aggregate,
    unpivot_features,
    map_positions_to_names,
    union_with_source,
)
from metersift.operators import statistics
from metersift.operators.invoices import with_total_consumption
from metersift.operators.merge import join_client_attributes, resolve_clients
from metersift.operators.monitoring import with_predictions
from metersift.operators.ordering import exact_quantiles
from metersift.operators.sampling import filter_labelled
from metersift.runtime import checkpoint
from metersift.schemas import CODE_LABELS

MAIN_SIGNALS = (
    "total_consumption_mean",
    "consumption_volatility",
    "zero_consumption_rate",
    "meter_rollbacks",
)


def main_signals(invoices: DataFrame) -> DataFrame:
    """Compute ``MAIN_SIGNALS`` per client, filling undefined volatility with 0."""
    features = [*statistics.CONSUMPTION_FEATURES, statistics.ROLLBACK_FEATURE]
    signals = statistics.aggregate_by_client(with_total_consumption(invoices), features)
    return signals.selectExpr("client_id", *MAIN_SIGNALS).fillna(
        0, ["consumption_volatility"]
    )


def most_volatile_clients(
    invoices: DataFrame, clients: DataFrame, top_n: int = 100
) -> DataFrame:
    """Return the ``top_n`` clients by consumption volatility, with region and label.

    Volatility is compared at six decimal places so that floating-point summation order cannot change the ranking.
    """
    consumption_stats = statistics.consumption_features(invoices).filter(
        "consumption_volatility IS NOT NULL"
    )
    enriched = join_client_attributes(consumption_stats, clients, ["region", "target"])
    sorted_clients = enriched.selectExpr(
        "*", "-round(consumption_volatility, 6) AS calm"
    ).orderBy("calm", "client_id")
    return sorted_clients.limit(top_n).selectExpr(
        "client_id",
        "row_number() OVER (ORDER BY calm, client_id) AS rank_no",
        "total_consumption_count AS invoice_count",
        "total_consumption_mean",
        "consumption_volatility",
        "region",
        "target",
    )


def fraud_rate_by_segment(clients: DataFrame) -> DataFrame:
    """Compute the fraud rate of labelled clients by district, category and region, with lift over the overall rate."""
    labelled_clients = filter_labelled(
        resolve_clients(clients, [*CODE_LABELS, "target"])
    )
    unpivoted = labelled_clients.withColumnsRenamed(CODE_LABELS).unpivot(
        "target", list(CODE_LABELS.values()), "attribute", "code"
    )
    segment_aggs = {
        "client_count": "count(*)",
        "fraud_count": "sum(target)",
        "fraud_rate": "avg(target)",
    }
    overall_rate = "sum(fraud_count) OVER (PARTITION BY attribute) / sum(client_count) OVER (PARTITION BY attribute)"
    segments = aggregate(unpivoted, ["attribute", "code"], segment_aggs)
    return segments.selectExpr("*", f"try_divide(fraud_rate, {overall_rate}) AS lift")


def cohort_feature_contrast(invoices: DataFrame, clients: DataFrame) -> DataFrame:
    """Compute the mean and exact median of each main signal for the fraud and non-fraud cohorts."""
    cohorts = filter_labelled(
        join_client_attributes(main_signals(invoices), clients, ["target"])
    )
    values = unpivot_features(
        checkpoint(cohorts.drop("client_id")), ["target"], MAIN_SIGNALS
    )
    keys = ["target", "position"]
    means = aggregate(
        values, keys, {"client_count": "count(*)", "mean_value": "avg(value)"}
    )
    return map_positions_to_names(
        means.join(exact_quantiles(values, keys, {"median_value": 0.5}), keys),
        MAIN_SIGNALS,
    )


def feature_shift(train_invoices: DataFrame, test_invoices: DataFrame) -> DataFrame:
    """Compute the train-to-test shift in each main signal's mean, in training standard deviations."""
    signals = union_with_source(
        {"train": main_signals(train_invoices), "test": main_signals(test_invoices)},
        "side",
    )
    stat_structs = ", ".join(
        f"""struct('{name}' AS feature,
            avg({name}) FILTER (WHERE side = 'train') AS train_mean,
            stddev_samp({name}) FILTER (WHERE side = 'train') AS train_std,
            avg({name}) FILTER (WHERE side = 'test') AS test_mean)"""
        for name in MAIN_SIGNALS
    )
    feature_stats = signals.selectExpr(f"array({stat_structs}) AS figures").selectExpr(
        "inline(figures)"
    )
    return feature_stats.selectExpr(
        "*", "try_divide(test_mean - train_mean, train_std) AS shift"
    )


def inspection_worklist(
    scores: DataFrame, clients: DataFrame, max_per_region: int = 20
) -> DataFrame:
    """Return the top flagged clients in each region, ranked by their latest score.

    Each task keeps at most ``max_per_region`` rows per region before the shuffle, regardless of region size.
    """
    latest_agg = {"latest": "max(struct(scored_at, fraud_probability))"}
    latest_scores = aggregate(
        scores.filter(f"{PROBABILITY} IS NOT NULL"), ["client_id"], latest_agg
    )
    flagged = with_predictions(
        latest_scores.selectExpr("client_id", "latest.*")
    ).filter("fraud_prediction = 1")
    ranked = join_client_attributes(flagged, clients, ["region"]).selectExpr(
        "client_id",
        "region",
        "row_number() OVER (PARTITION BY region ORDER BY fraud_probability DESC, client_id) AS rank_no",
        "fraud_probability",
        "scored_at",
        "risk_level",
    )
    return ranked.filter(f"rank_no <= {max_per_region}")
