"""Feature binning for tree training: rows are stored in blocks, with a one-byte bin index per value."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from metersift.functions.draws import draw, uniform
from metersift.functions.sql import double
from metersift.ml.tree_growth import MAX_BINS, Rows, bin_features
from metersift.operators.sampling import LabelCounts, count_labels
from metersift.runtime import checkpoint

# As in MLlib, bin edges are quantiles of a sample of about this many rows. All rows are binned and used for training.
EDGE_SAMPLE_ROWS = 10_000

# Per-row memory overhead in a task, excluding the bins: label, sampling hash, weights, node and temporary values.
_WORKING_BYTES = 100


def row_sampling_hash(keys: Sequence[str]) -> Column:
    """Return the hash that determines which trees sample a row."""
    return F.expr(draw(keys, "bag"))


def _compute_bin_edges(values: np.ndarray, bins: int) -> list[float]:
    """Compute edges for approximately equal-frequency bins, each midway between two adjacent distinct values."""
    distinct, counts = np.unique(values, return_counts=True)
    split_idx = np.arange(len(distinct) - 1)
    if len(distinct) > bins:
        midranks = counts.cumsum() - counts / 2
        split_idx = np.flatnonzero(np.diff(midranks * bins // len(values)))
    return (distinct[split_idx] / 2 + distinct[split_idx + 1] / 2).tolist()


@dataclass(frozen=True)
class BinnedSet:
    """Labelled vectors, binned once and reused across trees. Each row of ``batches`` holds a batch of vectors."""

    batches: DataFrame
    edges: list[list[float]]
    counts: LabelCounts

    @classmethod
    def of(cls, vectors: DataFrame, keys: Sequence[str], bins: int) -> "BinnedSet":
        """Bin a DataFrame with the ``keys`` columns, ``features`` and a ``target`` of 0 or 1."""
        if not 2 <= bins <= MAX_BINS:
            raise ValueError(f"bins must lie between 2 and {MAX_BINS}")
        counts = count_labels(vectors)
        if not sum(counts):
            raise ValueError("There are no labelled rows to learn from")
        columns = [
            vector_to_array("features").alias("vector"),
            F.col("target").cast("byte"),
        ]
        train_df = vectors.select(*columns, row_sampling_hash(keys).alias("draw"))
        fraction = max(EDGE_SAMPLE_ROWS, bins**2) / sum(counts)
        sample = (
            train_df.filter(
                f"{uniform(['draw', 'vector'], 'edges')} < {double(fraction)}"
            )
            .select("vector")
            .toArrow()
        )
        sample = (
            sample
            if len(sample)
            else train_df.select("vector").limit(EDGE_SAMPLE_ROWS).toArrow()
        )[0]
        values = sample.combine_chunks().flatten().to_numpy().reshape(len(sample), -1)
        edges = [_compute_bin_edges(column, bins) for column in values.T]

        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                row_hashes = batch["draw"].to_numpy().astype("<u4")
                arrays = (
                    bin_features(batch["vector"], edges),
                    batch["target"].to_numpy(),
                    row_hashes,
                )
                yield pa.record_batch(
                    [[array.tobytes()] for array in arrays],
                    ["codes", "labels", "draws"],
                )

        return cls(
            checkpoint(
                train_df.mapInArrow(
                    pack_batches, "codes binary, labels binary, draws binary"
                )
            ),
            edges,
            counts,
        )

    @property
    def bins(self) -> int:
        """The maximum number of bins across features."""
        return 1 + max(map(len, self.edges))

    def rows_within(self, memory_bytes: int) -> int:
        """Return the number of rows a task can process within ``memory_bytes``."""
        return max(1, memory_bytes // (len(self.edges) + _WORKING_BYTES))

    def blocks(self, partitions: int) -> RDD:
        """Return an RDD with one :class:`Rows` block per non-empty partition."""
        n_features = len(self.edges)

        def unpack_batches(batches: Iterator[Row]) -> Iterator[Rows]:
            arrays = (
                map(np.frombuffer, batch, ("u1", "u1", "<u4")) for batch in batches
            )
            if parts := [
                (codes.reshape(n_features, -1), labels, row_hashes)
                for codes, labels, row_hashes in arrays
            ]:
                yield Rows.join(parts)

        return self.batches.repartition(partitions).rdd.mapPartitions(unpack_batches)
