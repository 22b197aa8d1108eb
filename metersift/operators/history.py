"""Point-in-time serving statistics per client, as of the end of each year in which it has invoices.

Invoices are pre-aggregated by client and year before any sort, then accumulated with window functions. This avoids
duplicating invoices for later years and limits skew: even a very large account contributes only one row per year.
"""

from pyspark.sql import DataFrame

from metersift.functions.sql import aggregate, alias_expressions
from metersift.operators import statistics
from metersift.operators.invoices import filter_valid_dates
from metersift.schemas import TIER_COLUMNS

_KEYS = ["client_id", "year"]
_MEASURES = (*TIER_COLUMNS, "months_number", "counter_coefficient")
_COUNTERS = {"billing_frequency": "count(*)", "new_index_count": "count(new_index)"}
_DISTINCT_COUNT_FEATURES = statistics.get_feature_exprs(
    statistics.SERVING, statistics.FeatureKind.DISTINCT
)

_CLIENT_YEAR_WINDOW = "PARTITION BY client_id ORDER BY year"
_CUMULATIVE_WINDOW = f"OVER ({_CLIENT_YEAR_WINDOW} ROWS UNBOUNDED PRECEDING)"


def _count_first_seen_values(invoices: DataFrame) -> DataFrame:
    """Count the values of each code column that are first seen in each year, per client."""
    values = invoices.unpivot(
        _KEYS, list(_DISTINCT_COUNT_FEATURES.values()), "code", "value"
    ).filter("value IS NOT NULL")
    first_seen = aggregate(
        values, ["client_id", "code", "value"], {"year": "min(year)"}
    )
    return aggregate(
        first_seen,
        _KEYS,
        {
            name: f"count_if(code = '{code}')"
            for name, code in _DISTINCT_COUNT_FEATURES.items()
        },
    )


def serving_statistics_by_year(invoices: DataFrame) -> DataFrame:
    """Compute ``statistics.SERVING`` per ``client_id`` and ``year`` over invoices dated in or before that year.

    Invoices without a client ID or a valid date are excluded. Undefined statistics are null.
    """
    yearly_aggs, derived_exprs = dict(_COUNTERS), {}
    cumulative_exprs = {
        name: f"sum(coalesce({name}, 0)) {_CUMULATIVE_WINDOW}"
        for name in (*_COUNTERS, *_DISTINCT_COUNT_FEATURES)
    }
    for x in _MEASURES:
        yearly_aggs |= {
            f"{x}_n": f"count({x})",
            f"{x}_total": f"sum(double({x}))",
            f"{x}_low": f"min({x})",
            f"{x}_high": f"max({x})",
            f"{x}_squares": f"var_pop({x}) * count({x})",
        }
        cumulative_exprs |= {
            **{name: name for name in (f"{x}_n", f"{x}_total", f"{x}_squares")},
            f"{x}_count": f"sum({x}_n) {_CUMULATIVE_WINDOW}",
            f"{x}_sum": f"sum({x}_total) {_CUMULATIVE_WINDOW}",
            f"{x}_min": f"min({x}_low) {_CUMULATIVE_WINDOW}",
            f"{x}_max": f"max({x}_high) {_CUMULATIVE_WINDOW}",
        }
        # Each year adds its own sum of squared deviations, plus a term for the difference between its mean and the
        # previous cumulative mean (Chan et al., 1979).
        mean = f"try_divide({x}_sum, {x}_count)"
        mean_delta = (
            f"try_divide({x}_total, {x}_n) - lag({mean}) OVER ({_CLIENT_YEAR_WINDOW})"
        )
        between_term = (
            f"try_divide(pow({mean_delta}, 2) * {x}_n * ({x}_count - {x}_n), {x}_count)"
        )
        squares_increment = (
            f"IF({x}_min = {x}_max, 0, {x}_squares + coalesce({between_term}, 0))"
        )
        derived_exprs |= {f"{x}_mean": mean, f"{x}_added": squares_increment}
    stddev_exprs = {
        f"{x}_std": f"sqrt(try_divide(sum({x}_added) {_CUMULATIVE_WINDOW}, {x}_count - 1))"
        for x in _MEASURES
    }

    valid_invoices = filter_valid_dates(invoices.filter("client_id IS NOT NULL"))
    yearly_stats = aggregate(valid_invoices, _KEYS, yearly_aggs).join(
        _count_first_seen_values(valid_invoices), _KEYS, "left"
    )
    cumulative_stats = yearly_stats.selectExpr(
        *_KEYS, *alias_expressions(cumulative_exprs)
    ).selectExpr("*", *alias_expressions(derived_exprs))
    return cumulative_stats.selectExpr(
        *_KEYS,
        *alias_expressions(
            {name: stddev_exprs.get(name, name) for name, *_ in statistics.SERVING}
        ),
    )
