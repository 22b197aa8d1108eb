"""Tree ensembles stored as Parquet. Scoring tasks read one tree at a time through PyArrow to bound memory use."""

from collections.abc import Callable, Iterator
from dataclasses import asdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem
from pyspark import RDD, cloudpickle
from pyspark.ml import Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.ml.param import Param, Params
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metersift.ml import tree_growth
from metersift.ml.tree_growth import TreeParams, Tree, bin_features
from metersift.runtime import collect_small, resolve_hadoop_path

# Pickle the tree code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(tree_growth)

_TREE_SCHEMA = "number int, feature binary, cut binary, child binary, value binary, gains binary, depth int"
_TREES_PER_FILE = 25

# Scoring buffers binned rows until it reaches either limit, then reads the trees once for the whole buffer.
_SCORED_ROWS = 100_000
_SCORED_BYTES = 16 << 20


def append_trees(spark: SparkSession, trees: RDD, folder: str) -> None:
    """Append (tree index, :class:`Tree`) pairs to the Parquet table at ``folder``."""
    _append_tree_table(
        spark.createDataFrame(
            trees.map(lambda pair: (pair[0], *pair[1].record())), _TREE_SCHEMA
        ),
        folder,
    )


def _append_tree_table(trees_df: DataFrame, folder: str) -> None:
    trees_df.write.option("maxRecordsPerFile", _TREES_PER_FILE).parquet(
        folder, mode="append"
    )


class _EnsembleWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        _append_tree_table(self.instance.table(), f"{path}/trees")


class TreeEnsemble(Model, DefaultParamsReadable, DefaultParamsWritable):
    """A random forest or boosted tree model that computes ``fraud_probability`` from the ``features`` column."""

    rules = Param(Params._dummy(), "rules", "How the trees were grown")
    edges = Param(Params._dummy(), "edges", "Each feature's boundaries between bins")
    size = Param(Params._dummy(), "size", "The number of trees")
    boosted = Param(
        Params._dummy(),
        "boosted",
        "Whether the trees add up to a margin instead of voting",
    )

    @classmethod
    def of(
        cls, spark: SparkSession, folder: str, rules: TreeParams, **params
    ) -> "TreeEnsemble":
        """Create an ensemble from the trees that :func:`append_trees` wrote to ``folder``."""
        return cls()._set(rules=asdict(rules), **params)._stored_at(spark, folder)

    def _stored_at(self, spark: SparkSession, folder: str) -> "TreeEnsemble":
        self._spark, self._folder = spark, folder
        return self

    def write(self) -> DefaultParamsWriter:
        """Return a writer that saves the trees alongside the Params."""
        return _EnsembleWriter(self)

    @classmethod
    def load(cls, path: str) -> "TreeEnsemble":
        """Load the ensemble saved at ``path``. Its trees are read from that location on demand."""
        reader = cls.read()
        ensemble = reader.load(path)._stored_at(reader.sparkSession, f"{path}/trees")
        if ensemble.table().count() != ensemble.getOrDefault("size"):
            raise FileNotFoundError(f"Trees are missing from {path}")
        return ensemble

    def table(self) -> DataFrame:
        """Return a DataFrame with one row per tree."""
        return self._spark.read.schema(_TREE_SCHEMA).parquet(self._folder)

    @property
    def featureImportances(self) -> DenseVector:
        """Normalized split gain per feature. As in MLlib, all trees in a forest are weighted equally."""
        trees = sorted(collect_small(self.table().select("number", "gains"), "trees"))
        gains = np.array([np.frombuffer(tree.gains, "<f8") for tree in trees])
        if not self.getOrDefault("boosted"):
            gains = np.array(
                [tree_gains / (tree_gains.sum() or 1) for tree_gains in gains]
            )
        return DenseVector(gains.sum(axis=0) / (gains.sum() or 1))

    def _reader(self) -> Callable[[], Iterator[tuple[int, Tree]]]:
        uri = resolve_hadoop_path(self._spark, self._folder)[1].toUri().toASCIIString()
        num_trees = self.getOrDefault("size")

        def read_trees() -> Iterator[tuple[int, Tree]]:
            (file_system, path), num_read = FileSystem.from_uri(uri), 0
            for file_info in file_system.get_file_info(FileSelector(path)):
                if file_info.extension == "parquet":
                    with file_system.open_input_file(file_info.path) as file:
                        for batch in pq.ParquetFile(file).iter_batches(
                            1, use_threads=False
                        ):
                            tree_index, *record = (
                                column[0].as_py() for column in batch.columns
                            )
                            num_read += 1
                            yield tree_index, Tree.of_record(record)
            if num_read != num_trees:
                raise FileNotFoundError(
                    f"Found {num_read} of {num_trees} trees at {uri}"
                )

        return read_trees

    def votes(self, row_hash: Column | None = None) -> Column:
        """Return a struct column with the number of ``trees`` that score a row and the ``total`` of their predictions.

        Pass the ``row_hash`` used to fit a forest to score each row only with the trees for which it is out-of-bag.
        """
        read_trees = self._reader()
        edges = self.getOrDefault("edges")
        tree_params = TreeParams(**self.getOrDefault("rules"))
        use_all_trees = row_hash is None
        max_buffered_rows = min(_SCORED_ROWS, _SCORED_BYTES // len(edges))

        def score_batches(
            binned_batches: list[tuple[np.ndarray, np.ndarray]],
        ) -> pa.Array:
            bin_indices, hashes = (
                np.concatenate(arrays, axis=-1)
                for arrays in zip(*binned_batches, strict=True)
            )
            tree_counts = np.zeros(len(hashes), np.int32)
            prediction_sums = np.zeros(len(hashes))
            for tree_index, tree in read_trees():
                row_indices = (
                    slice(None)
                    if use_all_trees
                    else np.flatnonzero(~tree_params.in_bag(hashes, tree_index))
                )
                tree_counts[row_indices] += 1
                prediction_sums[row_indices] += tree.predict(
                    bin_indices, None if use_all_trees else row_indices
                )
            return pa.StructArray.from_arrays(
                [tree_counts, prediction_sums], ["trees", "total"]
            )

        @F.arrow_udf("trees int, total double")
        def compute_votes(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            buffer = []
            for vectors, hashes in batches:
                buffer.append(
                    (bin_features(vectors, edges), hashes.to_numpy().astype(np.uint32))
                )
                if sum(len(batch[1]) for batch in buffer) >= max_buffered_rows:
                    yield score_batches(buffer)
                    buffer = []
            if buffer:
                yield score_batches(buffer)

        return compute_votes(
            vector_to_array("features"), F.lit(0) if use_all_trees else row_hash
        )

    def probability(self) -> Column:
        """Return a column with the predicted fraud probability."""
        total = self.votes()["total"]
        return (
            1 / (1 + F.exp(-2 * total))
            if self.getOrDefault("boosted")
            else total / self.getOrDefault("size")
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn("fraud_probability", self.probability())

    def losses(self, vectors: DataFrame) -> list[float]:
        """Return the mean log loss on labelled vectors after each boosting round, or NaNs if the input is empty."""
        read_trees = self._reader()
        edges = self.getOrDefault("edges")
        num_trees = self.getOrDefault("size")

        def sum_partition_losses(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            trees = dict(read_trees())
            loss_sums = np.zeros(num_trees)
            row_count = 0
            for batch in batches:
                bin_indices = bin_features(batch["vector"], edges)
                signed_labels = 2.0 * batch["target"].to_numpy() - 1
                margins = np.zeros(len(signed_labels))
                row_count = row_count + len(signed_labels)
                for tree_index in range(num_trees):
                    margins += trees[tree_index].predict(bin_indices)
                    loss_sums[tree_index] += np.logaddexp(
                        0, -2 * signed_labels * margins
                    ).sum()
            yield pa.record_batch(
                {
                    "number": np.arange(num_trees),
                    "loss": loss_sums,
                    "n": np.full(num_trees, row_count),
                }
            )

        labelled_df = vectors.select(
            vector_to_array("features").alias("vector"), F.col("target").cast("int")
        )
        by_round = (
            labelled_df.mapInArrow(
                sum_partition_losses, "number long, loss double, n long"
            )
            .filter("n > 0")
            .groupBy("number")
        )
        mean_losses = dict(
            collect_small(by_round.agg(F.expr("sum(loss) / sum(n)")), "rounds")
        )
        return [
            mean_losses.get(tree_index, float("nan")) for tree_index in range(num_trees)
        ]
