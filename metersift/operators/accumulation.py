"""Incremental per-client aggregates that are updated without rescanning historical invoices."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from metersift.functions.sql import aggregate, alias_expressions


@dataclass(frozen=True)
class AggregationSpec:
    """Defines the aggregates maintained over each client's invoices.

    Attributes:
        measures: Columns ``x`` aggregated to ``x_count``, ``x_sum``, ``x_min``, ``x_max`` and ``x_squares``, the
            sum of squared deviations from the mean.
        counters: Additive aggregate expressions, keyed by output column name.
        codes: Integer columns whose distinct values and frequencies are stored in a separate table.
    """

    measures: Sequence[str]
    counters: Mapping[str, str]
    codes: Sequence[str]

    def totals(
        self, invoices: DataFrame, previous: DataFrame | None = None
    ) -> DataFrame:
        """Aggregate ``invoices`` per client, merge in any ``previous`` totals, and add ``x_mean`` and ``x_std``."""
        batch_aggs = {**self.counters, "last_batch_id": "max(batch_id)"}
        merge_aggs = {
            **{name: f"sum({name})" for name in self.counters},
            "last_batch_id": "max(last_batch_id)",
        }
        derived_exprs = {}
        for x in self.measures:
            mean = f"try_divide({x}_sum, {x}_count)"
            batch_aggs |= {
                f"{x}_count": f"count({x})",
                f"{x}_sum": f"sum(double({x}))",
                f"{x}_min": f"min({x})",
                f"{x}_max": f"max({x})",
                f"{x}_squares": f"var_pop({x}) * count({x})",
            }
            # Pairwise variance update (Chan et al., 1979). Each client has at most two rows, the previous totals
            # and the new batch, so the group's min and max recover the two operands.
            between_term = (
                f"pow(max({mean}) - min({mean}), 2) * min({x}_count) * max({x}_count)"
            )
            merge_aggs |= {
                f"{x}_count": f"sum({x}_count)",
                f"{x}_sum": f"sum({x}_sum)",
                f"{x}_min": f"min({x}_min)",
                f"{x}_max": f"max({x}_max)",
                f"{x}_squares": f"sum({x}_squares) + try_divide({between_term}, sum({x}_count))",
            }
            derived_exprs |= {
                f"{x}_mean": mean,
                f"{x}_std": f"sqrt(try_divide({x}_squares, {x}_count - 1))",
            }
        totals = aggregate(invoices, ["client_id"], batch_aggs)
        if previous is not None:
            totals = aggregate(
                totals.unionByName(previous.selectExpr(*totals.columns)),
                ["client_id"],
                merge_aggs,
            )
        return totals.selectExpr("*", *alias_expressions(derived_exprs))

    def frequencies(
        self, invoices: DataFrame, previous: DataFrame | None = None
    ) -> DataFrame:
        """Count each non-null ``value`` per client and ``code``, adding any ``previous`` frequencies."""
        values = invoices.unpivot(
            "client_id", list(self.codes), "code", "value"
        ).filter("value IS NOT NULL")
        occurrences = values.selectExpr("*", "1L AS frequency")
        if previous is not None:
            occurrences = occurrences.unionByName(previous)
        return aggregate(
            occurrences, ["client_id", "code", "value"], {"frequency": "sum(frequency)"}
        )

    def distinct_counts(self, frequencies: DataFrame) -> DataFrame:
        """Compute ``x_nunique`` for each code column, for clients with at least one non-null value."""
        count_aggs = {
            f"{code}_nunique": f"count_if(code = '{code}')" for code in self.codes
        }
        return aggregate(frequencies, ["client_id"], count_aggs)
