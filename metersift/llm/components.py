"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from metersift.functions.sql import aggregate
from metersift.llm.corpus import group_totals, with_group_totals


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has no other edge."""
    nodes = edges.selectExpr(
        "inline(array(struct(node AS id, true AS child), struct(parent AS id, false AS child)))"
    )
    return (
        aggregate(nodes, ["id"], {"tangled": "bool_or(child) AND count(*) > 1"})
        .filter("tangled")
        .isEmpty()
    )


def connected_components(
    pairs: DataFrame, materialize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Map each ``node`` to its ``component``, the smallest node reachable from it. Component roots are omitted.

    Args:
        pairs: Undirected edges between integer nodes ``a`` and ``b``. Self-loops, duplicates and nulls are ignored.
        materialize: Writes a DataFrame to shared storage and reads it back. It checkpoints each of the
            logarithmically many iterations, so losing an executor costs at most one iteration.
    """
    edges = materialize(
        pairs.filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS parent")
        .distinct()
    )
    while not _is_star_forest(edges):
        grandparents = group_totals(
            edges, "node", {"above": "min(parent)"}
        ).withColumnRenamed("node", "parent")
        large_star = edges.join(grandparents, "parent", "left").selectExpr(
            "node", "coalesce(above, parent) AS parent"
        )
        with_min = with_group_totals(large_star, "node", {"lowest": "min(parent)"})
        edges = materialize(
            with_min.selectExpr(
                "IF(parent = lowest, node, parent) AS node", "lowest AS parent"
            ).distinct()
        )
    return edges.withColumnRenamed("parent", "component")
