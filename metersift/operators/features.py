"""Per-client feature sets: a full set for training and a date-independent set for fast scoring."""

from collections.abc import Sequence
from datetime import date
from enum import StrEnum

from pyspark.sql import DataFrame

from metersift.functions.numbers import sanitize_number
from metersift.functions.sql import aggregate, quote, with_columns
from metersift.operators import statistics
from metersift.operators.invoices import with_calendar, with_meter_values
from metersift.operators.merge import join_client_attributes, extract_clients
from metersift.operators.profiles import client_profiles, one_hot_encode, fit_indicators
from metersift.operators.sequences import billing_gaps_from_histogram, sequence_features
from metersift.runtime import checkpoint, create_small_dataframe
from metersift.schemas import TIER_COLUMNS

# The features that an analyst looks at first.
KEY_FEATURES = (
    "total_consumption_mean",
    "consumption_volatility",
    "zero_consumption_rate",
    "billing_irregularity",
    "max_consumption_drop",
    "max_zero_consumption_streak",
)

# A column belongs to a family if its name contains one of the keywords. Families can overlap.
FEATURE_FAMILY_KEYWORDS = {
    "consumption": ("consumption",),
    "billing": ("months", "reading", "counter"),
    "temporal": ("date", "tenure", "age"),
    "profile": ("district", "category", "region"),
    "fraud_specific": ("drop", "streak", "trend"),
}

# Client and invoice columns required by the serving features.
SERVING_CODES = ("client_catg", "region", "district")
SERVING_INVOICE_COLUMNS = (
    "client_id",
    *TIER_COLUMNS,
    "new_index",
    "months_number",
    "counter_coefficient",
    "reading_remarque",
    "tarif_type",
)

_HISTORY_FEATURES = [
    *statistics.CONSUMPTION_FEATURES,
    *statistics.BILLING_FEATURES,
    *statistics.METER_FEATURES,
    *statistics.TEMPORAL_FEATURES,
]
_BILLING_GAPS_FEATURE = statistics.Feature(
    "unusual_billing_gaps", "unusual_billing_gaps", statistics.FeatureKind.DERIVED
)
_SIGNALS = (
    "max_consumption_drop",
    "consumption_trend",
    "unusual_billing_gaps",
    "max_zero_consumption_streak",
)


class FeatureSet(StrEnum):
    """Identifies how a per-client feature table was built.

    Stored in the table's key column metadata and in the model manifest, so that scoring builds the same
    features used in training.
    """

    IN_FILE_ORDER = "customer_features"
    IN_DATE_ORDER = "customer_features_by_date"
    SERVING = "serving_features"

    def mark(self, features: DataFrame) -> DataFrame:
        """Tag ``features`` with this feature set in the ``client_id`` column metadata."""
        return features.withMetadata("client_id", {"feature_set": self.value})

    @classmethod
    def of(cls, features: DataFrame) -> "FeatureSet":
        """Read the feature set from column metadata. Untagged tables, such as CSV input, default to file order."""
        return cls(
            features.schema["client_id"].metadata.get("feature_set", cls.IN_FILE_ORDER)
        )


def fill_undefined_with_zero(features: DataFrame) -> DataFrame:
    """Replace null, NaN and infinite numeric values with 0, preserving types. The label is left unchanged."""
    fill_exprs = {
        name: (
            sanitize_number(quote(name))
            if sql_type == "double"
            else f"coalesce({quote(name)}, 0)"
        )
        for name, sql_type in features.dtypes
        if sql_type in ("double", "int", "bigint") and name != "target"
    }
    return with_columns(features, fill_exprs)


def _distinct_counts_and_gaps(invoices: DataFrame) -> DataFrame:
    """Compute the ``_HISTORY_FEATURES`` distinct counts and the billing gaps from one per-client frequency table."""
    distinct_columns = statistics.get_feature_exprs(
        _HISTORY_FEATURES, statistics.FeatureKind.DISTINCT
    )
    column_types = dict(invoices.dtypes)
    code_structs = ", ".join(
        (
            f"struct({code} AS code, double(NULL) AS number, {name} AS text)"
            if column_types[name] == "string"
            else f"struct({code} AS code, double({name}) AS number, string(NULL) AS text)"
        )
        for code, name in enumerate(["months_number", *distinct_columns.values()])
    )
    values = invoices.filter("client_id IS NOT NULL").selectExpr(
        "client_id", f"inline(array({code_structs}))"
    )
    frequencies = aggregate(
        values.dropna("all", subset=["number", "text"]),
        values.columns,
        {"frequency": "count(*)"},
    )
    # Keep separate rows only for billing period lengths, so a client's many other values are aggregated before sorting.
    periods = frequencies.selectExpr("*", "IF(code = 0, number, NULL) AS value")
    count_aggs = {
        name: f"count_if(code = {code})"
        for code, name in enumerate(distinct_columns, 1)
    }
    histogram = aggregate(
        periods, ["client_id", "value"], {"frequency": "sum(frequency)", **count_aggs}
    )
    return billing_gaps_from_histogram(histogram, list(count_aggs))


def customer_features(
    merged: DataFrame,
    as_of: date,
    indicators: Sequence[str] | None = None,
    by_date: bool = False,
) -> DataFrame:
    """Build the feature table: 59 features, one-hot indicators and the label for each client with invoices.

    Args:
        merged: A materialized merged table. Several branches of the plan scan it, each reading a few columns.
        as_of: Reference date for computing account age.
        indicators: One-hot indicator columns from a trained model. Fitted on ``merged`` by default.
        by_date: Process invoices in date order instead of file order.
    """
    profiles = client_profiles(extract_clients(merged), as_of)
    if indicators is None:
        profiles = checkpoint(profiles)
        indicators = fit_indicators(profiles)
    encoded_profiles = one_hot_encode(profiles, indicators)
    invoices = with_calendar(with_meter_values(merged))
    history = statistics.aggregate_by_client(
        invoices,
        [*_HISTORY_FEATURES, _BILLING_GAPS_FEATURE],
        _distinct_counts_and_gaps(invoices),
    )
    # The invoice aggregates are already partitioned by client and need no further shuffle. Join the widest last.
    other_features = encoded_profiles.join(
        sequence_features(merged, by_date), "client_id", "left"
    )
    columns = [
        "client_id",
        *(feature.name for feature in _HISTORY_FEATURES),
        *encoded_profiles.columns[1:],
        *_SIGNALS,
    ]
    feature_set = FeatureSet.IN_DATE_ORDER if by_date else FeatureSet.IN_FILE_ORDER
    return feature_set.mark(
        fill_undefined_with_zero(
            history.join(other_features, "client_id", "left").selectExpr(
                *map(quote, columns)
            )
        )
    )


def complete_serving_features(
    invoice_stats: DataFrame, clients: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Build serving features from per-client ``statistics.SERVING`` aggregates, keeping extra columns at the end."""
    stat_columns = [
        feature.name
        for feature in statistics.SERVING
        if feature.name != "billing_frequency"
    ]
    features = join_client_attributes(
        invoice_stats, clients, SERVING_CODES, within
    ).selectExpr(
        "client_id",
        *stat_columns,
        *SERVING_CODES,
        "consommation_level_1_std AS consumption_volatility",
        "consommation_level_1_mean AS avg_monthly_consumption",
        *(
            name
            for name in invoice_stats.columns
            if name != "client_id" and name not in stat_columns
        ),
    )
    return FeatureSet.SERVING.mark(fill_undefined_with_zero(features))


def serving_features(
    invoices: DataFrame, clients: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Build 35 features for each client with invoices, none of which depend on dates or invoice order.

    The ``within`` columns group both tables into batches that are processed independently.
    """
    invoice_stats = statistics.aggregate_by_client(
        invoices, statistics.SERVING, within=within
    )
    return complete_serving_features(invoice_stats, clients, within)


def feature_summary(features: DataFrame) -> DataFrame:
    """Return a single row with the client count, fraud count and column counts per feature family."""
    columns = [name for name in features.columns if name != "client_id"]
    summary_aggs = {
        "total_customers": "count(*)",
        "fraud_cases": "count_if(target = 1)" if "target" in columns else "0L",
        "total_features": f"{len(columns)}L",
    }
    for family, keywords in FEATURE_FAMILY_KEYWORDS.items():
        summary_aggs[f"{family}_columns"] = (
            f"{sum(any(keyword in name for keyword in keywords) for name in columns)}L"
        )
    return aggregate(features, [], summary_aggs)


def feature_metadata(features: DataFrame) -> DataFrame:
    """List each non-key column with its position and whether it is a feature or the target."""
    columns = [name for name in features.columns if name != "client_id"]
    rows = [
        (position, name, "target" if name == "target" else "feature")
        for position, name in enumerate(columns)
    ]
    return create_small_dataframe(
        features.sparkSession,
        rows,
        "position int, feature_name string, feature_type string",
    )


def key_features(features: DataFrame) -> DataFrame:
    """Select the key features and label for every client."""
    return features.selectExpr("client_id", *KEY_FEATURES, "target")


def preview(features: DataFrame, num_clients: int = 5) -> DataFrame:
    """Return the key features of the first ``num_clients`` clients, ordered by ID."""
    return key_features(features).orderBy("client_id").limit(num_clients)
