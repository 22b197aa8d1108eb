"""A left join that handles key skew on either side by broadcasting or salting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from metersift.functions.sql import aggregate, format_column_list, quote
from metersift.operators.ordering import SAMPLE_ROWS_PER_BUCKET, sample_for_range_bounds
from metersift.runtime import create_small_dataframe

DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the measured size of ``frame`` is within ``spark.metersift.broadcastBytes``."""
    max_bytes = int(
        df.sparkSession.conf.get(
            "spark.metersift.broadcastBytes", str(DEFAULT_BROADCAST_BYTES)
        )
    )
    size_exprs = [f"{8 * (len(df.columns) + 1)}L"] + [
        f"coalesce(octet_length(string({quote(field.name)})), 0)"
        for field in df.schema
        if not isinstance(field.dataType, NumericType)
    ]
    return (
        df.selectExpr(f"coalesce(sum({' + '.join(size_exprs)}), 0)").first()[0]
        <= max_bytes
    )


def join_lookup(
    facts: DataFrame, lookup: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Left-join ``lookup`` to ``facts`` on ``key``.

    The lookup is broadcast if its measured size is small enough. Otherwise, hot keys on either side are
    salted. ``spread_by`` is the fact column hashed to compute the salt, so it should vary within a join key.
    """
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), key, "left")
    fact_hot_keys = _find_hot_keys(facts, key)
    lookup_hot_keys = _find_hot_keys(lookup, key)
    salt_columns = []
    if lookup_hot_keys is not None:
        salt_columns.append("_lookup_salt")
        lookup = _with_salt(
            lookup,
            key,
            lookup_hot_keys,
            f"pmod(hash({format_column_list(lookup.columns)}), _salts) AS _lookup_salt",
        )
        # Replicate facts only for salts present in the lookup; unused salts would add spurious unmatched rows.
        used_salts = (
            lookup.filter("_lookup_salt IS NOT NULL")
            .select(key, "_lookup_salt")
            .distinct()
        )
        facts = facts.join(F.broadcast(used_salts), key, "left").fillna(0, salt_columns)
        lookup = lookup.fillna(0, salt_columns)
    if fact_hot_keys is not None:
        salt_columns.append("_fact_salt")
        facts = _with_salt(
            facts,
            key,
            fact_hot_keys,
            f"pmod(hash({quote(spread_by)}), coalesce(_salts, 1)) AS _fact_salt",
        )
        lookup = _with_salt(
            lookup,
            key,
            fact_hot_keys,
            "explode(sequence(0, coalesce(_salts, 1) - 1)) AS _fact_salt",
        )
    return facts.join(lookup, [key, *salt_columns], "left").drop(*salt_columns)


def _find_hot_keys(df: DataFrame, key: str) -> DataFrame | None:
    """Return the hot keys and the number of salts each needs, or ``None`` if there are none.

    A key, including null, is hot if it is estimated to fill at least one range bucket. The number of hot
    keys is bounded by the bucket count, so the result is safe to broadcast.
    """
    sample = sample_for_range_bounds(df.selectExpr(f"{quote(key)} AS _hot_key"))
    if sample is None:
        return None
    salt_counts = aggregate(
        sample,
        ["_hot_key"],
        {"_salts": f"int(2 * count(*) / {SAMPLE_ROWS_PER_BUCKET})"},
    )
    hot_keys = salt_counts.filter("_salts > 1").collect()
    return (
        create_small_dataframe(df.sparkSession, hot_keys, salt_counts.schema.toDDL())
        if hot_keys
        else None
    )


def _with_salt(
    df: DataFrame, key: str, hot_keys: DataFrame, salt_expr: str
) -> DataFrame:
    """Add the column ``salt_expr``, which may reference ``_salts``: the key's salt count, or null if not hot."""
    joined = df.join(
        F.broadcast(hot_keys), F.expr(f"{quote(key)} <=> _hot_key"), "left"
    )
    return joined.selectExpr(*map(quote, df.columns), salt_expr)
