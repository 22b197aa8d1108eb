"""Distributed training of random forests with deep trees (cf. Panda et al., 2009).

Large nodes are split using histograms aggregated over all blocks, with one pass per level for all trees. Once a
node's rows fit in memory they are shuffled to a single task, which grows the whole subtree. Only the top levels of
each tree reach the driver; tasks attach the subtrees and write the finished trees.
"""

import math
from collections.abc import Iterator, Sequence
from operator import add

import numpy as np
from pyspark import RDD

from metersift.ml.binning import BinnedSet
from metersift.ml.ensemble import TreeEnsemble, append_trees
from metersift.ml.tree_growth import (
    SubtreeRoot,
    TreeBuilder,
    Rows,
    TreeParams,
    Tree,
    best_splits,
    grow_subtree,
)
from metersift.runtime import scratch_folder

BLOCK_BYTES = 16 << 20
BRANCH_BYTES = 64 << 20

# Each tree shuffles its own bootstrap sample, so limit the number of samples on disk at once.
TREES_PER_SHUFFLE = 12


def fit_forest(training: BinnedSet, rules: TreeParams, trees: int) -> TreeEnsemble:
    """Fit a forest of ``trees`` trees, each on its own bootstrap sample of all rows."""
    spark = training.batches.sparkSession
    n_rows = sum(training.counts)
    folder = scratch_folder(spark, "forest")
    max_subtree_rows = training.rows_within(BRANCH_BYTES)
    roots = [
        rules.root(tree_id, training.counts.fraud / n_rows) for tree_id in range(trees)
    ]
    builders = [TreeBuilder(rules, root) for root in roots]
    blocks = training.blocks(
        math.ceil(n_rows / training.rows_within(BLOCK_BYTES))
    ).cache()
    try:
        if n_rows <= max_subtree_rows:
            # All roots sample from the same rows, so roots in the same task share one copy.
            n_tasks = min(trees, spark.sparkContext.defaultParallelism)
            shuffles = [[roots[task_id::n_tasks] for task_id in range(n_tasks)]]
        else:
            subtree_roots = _grow_top_levels(blocks, builders, rules, max_subtree_rows)
            starts = range(0, trees, TREES_PER_SHUFFLE)
            shuffles = [
                [
                    [root]
                    for root in subtree_roots
                    if 0 <= root.number - start < TREES_PER_SHUFFLE
                ]
                for start in starts
            ]
        pending = {tree_id: builder.tree for tree_id, builder in enumerate(builders)}
        for groups in filter(None, shuffles):
            tree_ids = {root.number for group in groups for root in group}
            trees_rdd = _grow_subtrees(
                blocks,
                groups,
                {tree_id: pending.pop(tree_id) for tree_id in tree_ids},
                rules,
            )
            append_trees(spark, trees_rdd, folder)
            trees_rdd.cleanShuffleDependencies()
        if pending:
            append_trees(
                spark, spark.sparkContext.parallelize(list(pending.items()), 1), folder
            )
    finally:
        blocks.unpersist()
    return TreeEnsemble.of(
        spark, folder, rules, edges=training.edges, size=trees, boosted=False
    )


def _grow_top_levels(
    blocks: RDD,
    builders: Sequence[TreeBuilder],
    rules: TreeParams,
    max_subtree_rows: int,
) -> list[SubtreeRoot]:
    """Split all nodes with more than ``max_subtree_rows`` rows, and return the remaining splittable nodes."""
    subtree_roots = []
    while level := {
        n: (builder.tree, builder.nodes, builder.tried())
        for n, builder in enumerate(builders)
        if builder.is_open()
    }:
        for tree_id, splits in sorted(_split_level(blocks, level, rules).items()):
            builders[tree_id].split(splits)
            builders[tree_id].close_settled()
            subtree_roots += builders[tree_id].hand_over(max_subtree_rows)
    return subtree_roots


def _split_level(
    blocks: RDD, level: dict[int, tuple], rules: TreeParams
) -> dict[int, np.ndarray]:
    """Find the best splits per tree. ``level`` maps tree id to (current tree, nodes to split, candidate features)."""

    def compute_histograms(rows: Rows) -> Iterator[tuple[int, np.ndarray]]:
        return (
            (tree_id, rules.bootstrap(rows, tree_id).histograms(*args))
            for tree_id, args in level.items()
        )

    histograms = blocks.flatMap(compute_histograms).reduceByKey(
        add, min(len(level), blocks.context.defaultParallelism)
    )
    return histograms.map(
        lambda kv: (kv[0], best_splits(kv[1], level[kv[0]][2], rules.min_leaf_rows))
    ).collectAsMap()


def _grow_subtrees(
    blocks: RDD,
    groups: Sequence[Sequence[SubtreeRoot]],
    partial_trees: dict[int, Tree],
    rules: TreeParams,
) -> RDD:
    """Return the finished trees keyed by id. Each group (one subtree root or several tree roots) runs as one task."""

    def route_rows(rows: Rows) -> Iterator[tuple[int, tuple]]:
        assignments = {}
        for task_id, (root, *other_roots) in enumerate(groups):
            if other_roots:
                yield task_id, (rows.codes, rows.labels, rows.draws)
                continue
            if root.number not in assignments:
                in_bag_idx = np.flatnonzero(rules.in_bag(rows.draws, root.number))
                assignments[root.number] = in_bag_idx, partial_trees[
                    root.number
                ].leaves(rows.codes, in_bag_idx)
            in_bag_idx, nodes = assignments[root.number]
            yield task_id, rows.part(in_bag_idx[nodes == root.node])

    def fit_partition(
        task_id: int, parts: Iterator[tuple[int, tuple]]
    ) -> Iterator[tuple[int, tuple[SubtreeRoot, Tree]]]:
        if arrays := [part for _, part in parts]:
            rows = Rows.join(arrays)
            arrays.clear()
            yield from (
                (root.number, (root, grow_subtree(rules, root, rows)))
                for root in groups[task_id]
            )

    subtrees = (
        blocks.flatMap(route_rows)
        .partitionBy(len(groups), int)
        .mapPartitionsWithIndex(fit_partition)
    )
    if sum(map(len, groups)) == len(partial_trees):
        # With one subtree per tree no grouping shuffle is needed, so the task that grows a tree also writes it.
        by_tree = subtrees.mapValues(lambda subtree: [subtree])
    else:
        by_tree = subtrees.groupByKey(
            min(len(partial_trees), blocks.context.defaultParallelism)
        )
    return by_tree.map(lambda kv: (kv[0], partial_trees[kv[0]].grafted(kv[1])))
