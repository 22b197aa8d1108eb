"""Order-independent statistics of each client's invoice history.

Each feature group is a list of feature definitions. Any combination of groups can be computed in one pass.
"""

from collections.abc import Sequence
from enum import Enum, auto
from typing import NamedTuple

from pyspark.sql import DataFrame

from metersift.functions.billing import IS_ROLLBACK
from metersift.functions.sql import aggregate, alias_expressions
from metersift.operators.invoices import (
    with_calendar,
    with_meter_values,
    with_total_consumption,
)
from metersift.schemas import TIER_COLUMNS


class FeatureKind(Enum):
    """How a feature's SQL expression is evaluated."""

    AGGREGATE = auto()  # An aggregate over the client's invoices.
    DISTINCT = auto()  # A column whose distinct values are counted.
    DERIVED = auto()  # An expression over the client's other features.


class Feature(NamedTuple):
    """Definition of one column in a per-client feature table."""

    name: str
    sql: str
    kind: FeatureKind = FeatureKind.AGGREGATE


_AGGREGATE_TEMPLATES = {
    "mean": "avg({})",
    "std": "stddev_samp({})",
    "min": "min({})",
    "max": "max({})",
    "count": "count({})",
    "sum": "coalesce(sum({}), 0)",
}


def _aggregate_features(column: str, *statistics: str) -> list[Feature]:
    return [
        Feature(f"{column}_{name}", _AGGREGATE_TEMPLATES[name].format(column))
        for name in statistics
    ]


def _distinct_count_feature(column: str) -> Feature:
    return Feature(f"{column}_nunique", column, FeatureKind.DISTINCT)


def _derived_feature(name: str, sql: str) -> Feature:
    return Feature(name, sql, FeatureKind.DERIVED)


CONSUMPTION_FEATURES = [
    *_aggregate_features(
        "total_consumption", "mean", "std", "min", "max", "count", "sum"
    ),
    *(
        feature
        for tier in TIER_COLUMNS
        for feature in _aggregate_features(tier, "mean", "std", "sum")
    ),
    _derived_feature(
        "consumption_volatility",
        "try_divide(total_consumption_std, total_consumption_mean + 1)",
    ),
    _derived_feature(
        "consumption_range", "total_consumption_max - total_consumption_min"
    ),
    Feature("zero_consumption_rate", "count_if(total_consumption = 0) / count(*)"),
]

BILLING_FEATURES = [
    *_aggregate_features("months_number", "mean", "std", "min", "max"),
    _distinct_count_feature("reading_remarque"),
    *_aggregate_features("reading_remarque", "count"),
    _distinct_count_feature("counter_statue"),
    _distinct_count_feature("counter_code"),
    _derived_feature(
        "billing_irregularity", "try_divide(months_number_std, months_number_mean + 1)"
    ),
    _derived_feature(
        "remarks_frequency",
        "try_divide(reading_remarque_nunique, reading_remarque_count)",
    ),
]

ROLLBACK_FEATURE = Feature("meter_rollbacks", f"count_if({IS_ROLLBACK})")

METER_FEATURES = [
    *_aggregate_features("reading_difference", "mean", "std", "min", "max"),
    *_aggregate_features("coefficient_adjusted_consumption", "mean", "std"),
    *_aggregate_features("counter_coefficient", "mean", "std"),
    _distinct_count_feature("counter_coefficient"),
    *_aggregate_features("old_index", "min", "max"),
    *_aggregate_features("new_index", "min", "max"),
    _derived_feature("meter_progression", "new_index_max - old_index_min"),
    ROLLBACK_FEATURE,
]

TEMPORAL_FEATURES = [
    *_aggregate_features("invoice_date", "min", "max", "count"),
    _distinct_count_feature("year"),
    Feature("month_nunique", "bigint(bit_count(bit_or(shiftleft(1, month))))"),
    Feature("quarter_nunique", "bigint(bit_count(bit_or(shiftleft(1, quarter))))"),
    _derived_feature(
        "customer_tenure_days", "bigint(datediff(invoice_date_max, invoice_date_min))"
    ),
    _derived_feature(
        "avg_days_between_bills",
        "coalesce(try_divide(datediff(invoice_date_max, invoice_date_min), invoice_date_count - 1), 0D)",
    ),
]

SERVING = [
    *(
        feature
        for tier in TIER_COLUMNS
        for feature in _aggregate_features(tier, "mean", "std", "max", "min", "sum")
    ),
    *_aggregate_features("new_index", "count"),
    *_aggregate_features("months_number", "mean", "std", "min", "max"),
    *_aggregate_features("counter_coefficient", "mean", "std"),
    _distinct_count_feature("reading_remarque"),
    _distinct_count_feature("tarif_type"),
    Feature("billing_frequency", "count(*)"),
]


def get_feature_exprs(features: Sequence[Feature], kind: FeatureKind) -> dict[str, str]:
    """Return a name-to-SQL mapping for the features of the given kind."""
    return {feature.name: feature.sql for feature in features if feature.kind is kind}


def aggregate_by_client(
    invoices: DataFrame,
    features: Sequence[Feature],
    distinct_counts: DataFrame | None = None,
    within: Sequence[str] = (),
) -> DataFrame:
    """Compute ``features`` for each non-null ``client_id``. Undefined statistics are null.

    Partial aggregation runs before the shuffle with constant-size state, so client skew adds no extra cost.
    Multiple distinct counts expand their input rows, so they are computed separately on a narrow projection.
    Both branches end up partitioned by client and join without another shuffle. Pass ``distinct_counts`` to
    reuse precomputed counts. ``within`` adds grouping columns that split the invoices into separate batches.
    """
    valid_invoices = invoices.filter("client_id IS NOT NULL")
    keys = ["client_id", *within]
    agg_exprs = get_feature_exprs(features, FeatureKind.AGGREGATE)
    distinct_exprs = {
        name: f"count(DISTINCT {column})"
        for name, column in get_feature_exprs(features, FeatureKind.DISTINCT).items()
    }
    if distinct_counts is None and len(distinct_exprs) > 1:
        distinct_counts = aggregate(valid_invoices, keys, distinct_exprs)
    if distinct_counts is not None:
        aggregated = aggregate(valid_invoices, keys, agg_exprs).join(
            distinct_counts, keys, "left"
        )
    else:
        aggregated = aggregate(valid_invoices, keys, agg_exprs | distinct_exprs)
    output_exprs = {
        feature.name: feature.name for feature in features
    } | get_feature_exprs(features, FeatureKind.DERIVED)
    return aggregated.selectExpr(*keys, *alias_expressions(output_exprs))


def consumption_features(invoices: DataFrame) -> DataFrame:
    """Compute each client's total and per-tier consumption statistics and zero-consumption rate."""
    return aggregate_by_client(with_total_consumption(invoices), CONSUMPTION_FEATURES)


def billing_features(invoices: DataFrame) -> DataFrame:
    """Compute each client's billing period statistics and distinct counts of remarks, meter statuses and meter codes."""
    return aggregate_by_client(invoices, BILLING_FEATURES)


def meter_features(invoices: DataFrame) -> DataFrame:
    """Compute each client's reading and coefficient statistics, overall meter progression and rollback count."""
    return aggregate_by_client(with_meter_values(invoices), METER_FEATURES)


def temporal_features(invoices: DataFrame) -> DataFrame:
    """Compute calendar coverage, tenure and average billing interval for each client with a valid invoice date."""
    return aggregate_by_client(with_calendar(invoices), TEMPORAL_FEATURES).filter(
        "invoice_date_count > 0"
    )
