"""Gradient-boosted tree training using histograms aggregated over blocks of rows.

If there is a core for every block, all rounds run in one barrier stage: each task keeps its block and only
histograms are exchanged. Otherwise the blocks are cached with their rows' margins, and each tree level runs as one
job without a shuffle. Both strategies produce the same trees.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from operator import add

import numpy as np
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import SparkSession

from metersift.ml import shared_sums
from metersift.ml.binning import BinnedSet
from metersift.ml.ensemble import TreeEnsemble, append_trees
from metersift.ml.tree_growth import Rows, TreeParams, Tree, grow_boosted_tree
from metersift.runtime import resolve_hadoop_path, scratch_folder, simultaneous_tasks

# Pickle the module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(shared_sums)

# A block that stays in one task only needs to be large enough to amortize the histogram exchange.
RESIDENT_BLOCK_BYTES = 16 << 20

# Training takes thousands of passes, so a block must amortize its task overhead. Blocks grow once every core has one.
BLOCK_BYTES = 48 << 20
MAX_BLOCK_BYTES = 192 << 20

# Above this many blocks, histograms are partially aggregated on the executors with treeReduce.
MAX_COLLECTED_BLOCKS = 32

# Checkpoint interval for the blocks. It bounds both their lineage and the recomputation after losing an executor.
ROUNDS_PER_SAVE = 20


def fit_boosting(
    training: BinnedSet, rules: TreeParams, rounds: int, rate: float
) -> TreeEnsemble:
    """Fit ``rounds`` trees, each on the residuals of the previous trees."""
    spark = training.batches.sparkSession
    n_rows = sum(training.counts)
    folder = scratch_folder(spark, "boosting")
    cores = spark.sparkContext.defaultParallelism
    min_partitions = math.ceil(n_rows / training.rows_within(MAX_BLOCK_BYTES))
    slots = simultaneous_tasks(spark)
    if min_partitions <= slots:
        partitions = max(
            min_partitions,
            min(math.ceil(n_rows / training.rows_within(RESIDENT_BLOCK_BYTES)), slots),
        )
        trees = _boost_in_one_stage(
            spark, training.blocks(partitions), rules, rounds, rate
        )
    else:
        partitions = min(
            math.ceil(n_rows / training.rows_within(BLOCK_BYTES)),
            math.ceil(min_partitions / cores) * cores,
        )
        trees = _boost_blocks(spark, training.blocks(partitions), rules, rounds, rate)
    append_trees(
        spark, spark.sparkContext.parallelize(list(enumerate(trees)), 1), folder
    )
    return TreeEnsemble.of(
        spark, folder, rules, edges=training.edges, size=rounds, boosted=True
    )


def _boost_in_one_stage(
    spark: SparkSession, blocks: RDD, rules: TreeParams, rounds: int, rate: float
) -> list[Tree]:
    file_system, folder = resolve_hadoop_path(
        spark, scratch_folder(spark, "histograms")
    )
    uri = folder.toUri().toASCIIString()

    def fit_trees(
        rows: Rows, all_reduce: Callable[[np.ndarray], np.ndarray]
    ) -> Iterator[Tree]:
        def compute_histograms(tree: Tree, nodes: np.ndarray) -> np.ndarray:
            return all_reduce(sample.histograms(tree, nodes))

        margins = np.zeros(len(rows.labels))
        for round_idx in range(rounds):
            sample = rules.residuals(rows, margins, round_idx)
            tree = grow_boosted_tree(rules, round_idx, rate, compute_histograms)
            margins += tree.predict(rows.codes)
            yield tree

    def fit_barrier_partition(local_blocks: Iterator[Rows]) -> list[Tree]:
        local_blocks = list(local_blocks)
        reducer = shared_sums.AllReduce(uri, bool(local_blocks))
        trees = [
            tree for rows in local_blocks for tree in fit_trees(rows, reducer.total)
        ]
        return trees if reducer.is_first else []

    try:
        if blocks.getNumPartitions() == 1:
            trees_rdd = blocks.flatMap(
                lambda rows: fit_trees(rows, lambda histograms: histograms)
            )
        else:
            trees_rdd = blocks.barrier().mapPartitions(fit_barrier_partition)
        return [
            Tree.of_record(record)
            for record in trees_rdd.map(lambda tree: tree.record()).collect()
        ]
    finally:
        file_system.delete(folder, True)


def _boost_blocks(
    spark: SparkSession, blocks: RDD, rules: TreeParams, rounds: int, rate: float
) -> list[Tree]:
    state = prev_state = blocks.map(lambda rows: (rows, np.zeros(len(rows.labels))))
    trees = []
    checkpoint_dir = scratch_folder(spark, "margins")
    file_system, checkpoint_path = resolve_hadoop_path(spark, checkpoint_dir)
    try:
        for round_idx in range(rounds):
            prev_state, state = state, _begin_round(
                state, rules, round_idx, trees[-1] if trees else None
            )
            trees.append(
                grow_boosted_tree(
                    rules, round_idx, rate, partial(_aggregate_histograms, state)
                )
            )
            prev_state.unpersist()
            if len(trees) % ROUNDS_PER_SAVE == 0 and len(trees) < rounds:
                state.map(lambda block: block[:2]).saveAsPickleFile(
                    f"{checkpoint_dir}/{round_idx}", 1
                )
                state.unpersist()
                state = _read_blocks(
                    spark, f"{checkpoint_dir}/{round_idx}", blocks.getNumPartitions()
                )
                file_system.delete(
                    resolve_hadoop_path(
                        spark, f"{checkpoint_dir}/{round_idx - ROUNDS_PER_SAVE}"
                    )[1],
                    True,
                )
    finally:
        prev_state.unpersist()
        state.unpersist()
        file_system.delete(checkpoint_path, True)
    return trees


def _read_blocks(spark: SparkSession, folder: str, partitions: int) -> RDD:
    """Read checkpointed blocks, restoring each to its own partition."""
    sc = spark.sparkContext
    return sc.union(
        [
            sc.pickleFile(f"{folder}/part-{n:05d}", 1).coalesce(1)
            for n in range(partitions)
        ]
    )


def _begin_round(state: RDD, rules: TreeParams, number: int, last: Tree | None) -> RDD:
    """Return a persisted RDD of each block's rows, margins after the ``last`` tree, and sample for the next tree."""

    def update_block(block: tuple) -> tuple:
        rows, margins = block[:2]
        margins = margins if last is None else margins + last.predict(rows.codes)
        return rows, margins, rules.residuals(rows, margins, number)

    return state.map(update_block).persist(StorageLevel.MEMORY_AND_DISK)


def _aggregate_histograms(state: RDD, tree: Tree, nodes: np.ndarray) -> np.ndarray:
    histograms = state.map(lambda block: block[2].histograms(tree, nodes))
    return (
        histograms.reduce(add)
        if histograms.getNumPartitions() <= MAX_COLLECTED_BLOCKS
        else histograms.treeReduce(add)
    )
