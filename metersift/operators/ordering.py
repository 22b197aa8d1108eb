"""Ordered computations over groups that are too large for one task.

A window function sorts each group in a single task, and one label, model or collective account can hold a
third of all rows. To avoid this skew, rows are split by sort order into *range buckets* of roughly equal
size. Windows run within a bucket, and only one summary row per bucket is sorted per group. Results are exact
for any bucket boundaries; the sample used to choose them only affects load balance.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metersift.functions.sql import (
    aggregate,
    double,
    format_column_list,
    partition_by_clause,
    quote,
)
from metersift.runtime import get_parallelism

RANGE_BUCKET = "_slice"

BUCKETS_PER_TASK = 4
MAX_BUCKETS = 32_768
SAMPLE_ROWS_PER_BUCKET = 32
DEFAULT_MIN_BUCKET_ROWS = 10_000


def sample_for_range_bounds(df: DataFrame) -> DataFrame | None:
    """Sample about ``SAMPLE_ROWS_PER_BUCKET`` rows per bucket, or return ``None`` if one bucket is enough."""
    spark = df.sparkSession
    min_rows = int(
        spark.conf.get("spark.metersift.minSliceRows", str(DEFAULT_MIN_BUCKET_ROWS))
    )
    row_count = df.count()
    num_buckets = min(
        row_count // min_rows, BUCKETS_PER_TASK * get_parallelism(spark), MAX_BUCKETS
    )
    return (
        df.sample(min(1.0, SAMPLE_ROWS_PER_BUCKET * num_buckets / row_count), seed=0)
        if num_buckets > 1
        else None
    )


def with_range_bucket(
    df: DataFrame, order_by: Sequence[str], like: DataFrame | None = None
) -> DataFrame:
    """Add ``RANGE_BUCKET``, a bucket ID that is non-decreasing when rows are sorted by ``order_by``.

    ``order_by`` starts with the grouping keys, so small groups stay together and large ones span many
    buckets. If ``df`` is an aggregate, pass its input as ``like`` to sample the boundaries without a shuffle.
    """
    sort_key = f"struct({format_column_list(order_by)})"
    sample = sample_for_range_bounds(df if like is None else like)
    if sample is None:
        return df.selectExpr("*", f"0 AS {RANGE_BUCKET}")
    bounds_expr = f"filter(sort_array(collect_list({sort_key})), (cut, i) -> (i + 1) % {SAMPLE_ROWS_PER_BUCKET} = 0)"
    bounds_df = sample.selectExpr(f"{bounds_expr} AS cuts")
    bounds_json, num_bounds = bounds_df.selectExpr(
        "to_json(cuts)", "size(cuts)"
    ).first()
    bounds = F.from_json(F.lit(bounds_json), bounds_df.schema["cuts"].dataType)

    # The boundaries are literals in the query plan, so bucket assignment is deterministic across task retries.
    # Each projection is one step of a binary search over the boundaries.
    bucketed = df.selectExpr(
        "*", f"{sort_key} AS _position", f"0 AS {RANGE_BUCKET}"
    ).withColumn("_cuts", bounds)
    for step in (1 << bit for bit in reversed(range(num_bounds.bit_length()))):
        bucket_expr = f"{RANGE_BUCKET} + IF(get(_cuts, {RANGE_BUCKET} + {step - 1}) <= _position, {step}, 0)"
        bucketed = bucketed.withColumn(RANGE_BUCKET, F.expr(bucket_expr))
    return bucketed.drop("_position", "_cuts")


def with_running_totals(
    bucketed: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sum_columns: Sequence[str],
) -> DataFrame:
    """Add the running total ``running_x`` and group total ``all_x`` for each column ``x`` in ``sum_columns``.

    Each bucket gets a temporary offset row holding the sum of all preceding buckets in its group.
    """
    partition_clause = partition_by_clause(keys)
    bucket_totals = aggregate(
        bucketed, [*keys, RANGE_BUCKET], {x: f"sum({x})" for x in sum_columns}
    )
    offsets = bucket_totals.selectExpr(
        *map(quote, keys),
        RANGE_BUCKET,
        "true AS _opening",
        *(
            f"sum({x}) OVER ({partition_clause} ORDER BY {RANGE_BUCKET}) - {x} AS {x}"
            for x in sum_columns
        ),
        *(f"sum({x}) OVER ({partition_clause}) AS _all_{x}" for x in sum_columns),
    )
    running_window = f"{partition_by_clause([*keys, RANGE_BUCKET])} ORDER BY _opening DESC, {format_column_list(order_by)} ROWS UNBOUNDED PRECEDING"
    running_totals = bucketed.unionByName(offsets, allowMissingColumns=True).selectExpr(
        *map(quote, bucketed.columns),
        "_opening",
        *(f"sum({x}) OVER ({running_window}) AS running_{x}" for x in sum_columns),
        *(f"first(_all_{x}) OVER ({running_window}) AS all_{x}" for x in sum_columns),
    )
    return running_totals.filter("_opening IS NULL").drop("_opening", RANGE_BUCKET)


def values_at_ranks(
    bucketed: DataFrame, keys: Sequence[str], order_by: Sequence[str], ranks: str
) -> DataFrame:
    """Select the ``order_by`` values at a few ranks per group, sorting only the buckets that contain them.

    Args:
        keys: Non-null, low-cardinality columns, such as labels or column names. One row per group and
            rank is broadcast.
        ranks: SQL expression for an array of zero-based ranks. May reference ``keys`` and ``group_size``.

    Returns:
        ``keys``, ``group_size``, ``rank`` and ``order_by``, with one row per group and in-range array element.
    """
    partition_clause = partition_by_clause(keys)
    bucket_keys = [*keys, RANGE_BUCKET]
    bucket_sizes = aggregate(bucketed, bucket_keys, {"_rows": "count(*)"}).selectExpr(
        "*",
        f"sum(_rows) OVER ({partition_clause} ORDER BY {RANGE_BUCKET}) - _rows AS _start",
        f"sum(_rows) OVER ({partition_clause}) AS group_size",
    )
    ranks_in_bucket = (
        f"filter({ranks}, rank -> rank >= _start AND rank < _start + _rows)"
    )
    target_buckets = (
        bucket_sizes.selectExpr("*", f"{ranks_in_bucket} AS _ranks")
        .filter("size(_ranks) > 0")
        .drop("_rows")
    )

    candidates = bucketed.join(F.broadcast(target_buckets), bucket_keys)
    value_counts = aggregate(
        candidates, [*target_buckets.columns, *order_by], {"_copies": "count(*)"}
    )
    end_rank = f"_start + sum(_copies) OVER ({partition_by_clause(bucket_keys)} ORDER BY {format_column_list(order_by)})"
    ranked = value_counts.selectExpr("*", f"{end_rank} AS _end").selectExpr(
        "*", "explode(_ranks) AS rank"
    )
    return ranked.filter("rank >= _end - _copies AND rank < _end").selectExpr(
        *map(quote, [*keys, "group_size", "rank", *order_by])
    )


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles of the non-null ``value`` column by low-cardinality ``keys``."""
    positions = {
        name: f"({double(q)} * (group_size - 1))" for name, q in quantiles.items()
    }
    ranks = ", ".join(
        f"floor({position}), ceil({position})" for position in positions.values()
    )
    rank_values = values_at_ranks(
        with_range_bucket(df, [*keys, "value"]), keys, ["value"], f"array({ranks})"
    )

    def interpolate_sql(position: str) -> str:
        low, high = (
            f"max(IF(rank = {round_fn}({position}), value, NULL))"
            for round_fn in ("floor", "ceil")
        )
        return f"{low} + ({position} - floor({position})) * ({high} - {low})"

    agg_exprs = {
        name: interpolate_sql(position) for name, position in positions.items()
    }
    return aggregate(rank_values, [*keys, "group_size"], agg_exprs).drop("group_size")
