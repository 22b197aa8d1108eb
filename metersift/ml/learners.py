"""Random forest and gradient boosting learners and their hyperparameters."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metersift.functions.draws import SEED, draw
from metersift.functions.sql import quote
from metersift.ml.bagging import fit_forest
from metersift.ml.binning import BinnedSet
from metersift.ml.boosting import fit_boosting
from metersift.ml.ensemble import TreeEnsemble
from metersift.ml.tree_growth import TreeParams
from metersift.operators.sampling import LabelCounts, count_labels
from metersift.runtime import checkpoint

Classifier = TreeEnsemble | RandomForestClassificationModel

# Each tree level runs a job over all partitions, so partitions are kept large. Small training sets are still
# split across a few partitions.
ROWS_PER_PARTITION = 250_000
SMALL_SET_PARTITIONS = 8

# Declaring both classes avoids an MLlib scan and keeps the model binary if one class is absent.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass(frozen=True)
class TrainingSet:
    """Labelled feature vectors with deterministic partitioning and row order.

    MLlib samples each tree's rows by their position within a partition. Partitions here depend only on the data
    and are checkpointed, so training is reproducible across clusters and after executor loss.
    """

    rows: DataFrame
    counts: LabelCounts

    @classmethod
    def of(
        cls, vectors: DataFrame, keys: Sequence[str], min_partition_rows: int
    ) -> "TrainingSet":
        """Repartition, sort and checkpoint rows with ``keys``, ``features`` and a ``target`` of 0 or 1."""
        label_counts = count_labels(vectors)
        row_count = sum(label_counts)
        if not row_count:
            raise ValueError("There are no labelled rows to learn from")
        min_partitions = min(
            SMALL_SET_PARTITIONS, math.ceil(row_count / min_partition_rows)
        )
        num_partitions = max(min_partitions, math.ceil(row_count / ROWS_PER_PARTITION))
        label = (
            F.col("target")
            .cast("double")
            .alias("label", metadata=_BINARY_LABEL_METADATA)
        )
        partition_key = F.expr(draw(keys, "layout"))
        df = vectors.select(*map(quote, keys), "target", "features", label).repartition(
            num_partitions, partition_key
        )
        return cls(
            checkpoint(df.sortWithinPartitions(partition_key, *map(quote, keys))),
            label_counts,
        )

    def weighted(self, weight_expr: str) -> DataFrame:
        """Add a ``weight`` column from the SQL ``weight_expr``. All weights are 1 if only one class is present."""
        return self.rows.selectExpr(
            "*", f"{weight_expr if min(self.counts) else '1D'} AS weight"
        )


@dataclass(frozen=True)
class Forest:
    """A random forest that uses bootstrap sampling and considers sqrt(feature count) features per split."""

    name: ClassVar[str] = "random_forest"
    # A forest trains its trees in parallel, so a single fit saturates a cluster.
    concurrent_fits: ClassVar[int] = 2

    trees: int = 300
    depth: int = 20
    min_leaf_rows: int = 5
    row_share: float = 1.0
    bins: int = 32
    balanced: bool = True
    seed: int = SEED

    def grow(self, training_set: BinnedSet) -> TreeEnsemble:
        """Fit a forest on a pre-binned training set."""
        num_features = len(training_set.edges)
        counts = training_set.counts
        class_weights = (
            [sum(counts) / (2 * count) for count in counts]
            if self.balanced and min(counts)
            else [1.0, 1.0]
        )
        limits = (training_set.bins, self.depth, self.min_leaf_rows, self.row_share)
        tree_params = TreeParams(
            num_features,
            math.ceil(math.sqrt(num_features)),
            *limits,
            class_weights,
            self.seed,
        )
        return fit_forest(training_set, tree_params, self.trees)

    def fit(self, vectors: DataFrame, keys: Sequence[str]) -> Classifier:
        """Fit a forest on labelled feature vectors."""
        return self.grow(BinnedSet.of(vectors, keys, self.bins))


@dataclass(frozen=True)
class ShallowForest(Forest):
    """An MLlib random forest. Scoring runs entirely in the JVM, but all tree nodes must fit in driver memory."""

    min_partition_rows: ClassVar[int] = 500

    trees: int = 50
    depth: int = 10

    def estimator(self) -> RandomForestClassifier:
        """Build the MLlib estimator with these hyperparameters."""
        return RandomForestClassifier(
            numTrees=self.trees,
            maxDepth=self.depth,
            minInstancesPerNode=self.min_leaf_rows,
            subsamplingRate=self.row_share,
            maxBins=self.bins,
            featureSubsetStrategy="sqrt",
            weightCol="weight",
            seed=self.seed,
            # Cache node IDs to avoid sending all partially built trees to every task on each pass.
            cacheNodeIds=self.trees > 1,
        )

    def weighted(self, training_set: TrainingSet) -> DataFrame:
        """Return the training rows with a ``weight`` column."""
        return training_set.weighted(
            training_set.counts.balanced_weight() if self.balanced else "1D"
        )

    def fit(
        self, vectors: DataFrame, keys: Sequence[str]
    ) -> RandomForestClassificationModel:
        """Fit an MLlib forest on labelled feature vectors."""
        return self.estimator().fit(
            self.weighted(TrainingSet.of(vectors, keys, self.min_partition_rows))
        )


@dataclass(frozen=True)
class Boosting:
    """Gradient-boosted trees with logistic loss, giving the fraud and non-fraud classes equal total weight."""

    name: ClassVar[str] = "boosted_trees"
    # Boosting on a small dataset uses only a few cores, so several fits can run concurrently.
    concurrent_fits: ClassVar[int] = 8

    rounds: int = 300
    depth: int = 8
    rate: float = 0.05
    row_share: float = 0.8
    feature_share: float = 0.8
    # Each row's logistic loss Hessian is at most 1/4, so a Hessian sum of 3 requires at least 12 rows.
    min_leaf_rows: int = 12
    bins: int = 32
    seed: int = SEED

    def grow(self, training_set: BinnedSet) -> TreeEnsemble:
        """Fit boosted trees on a pre-binned training set."""
        num_features = len(training_set.edges)
        counts = training_set.counts
        class_weights = [1.0, counts.honest / counts.fraud if min(counts) else 1.0]
        limits = (training_set.bins, self.depth, self.min_leaf_rows, self.row_share)
        tree_params = TreeParams(
            num_features,
            math.ceil(self.feature_share * num_features),
            *limits,
            class_weights,
            self.seed,
        )
        return fit_boosting(training_set, tree_params, self.rounds, self.rate)

    def fit(self, vectors: DataFrame, keys: Sequence[str]) -> TreeEnsemble:
        """Fit boosted trees on labelled feature vectors."""
        return self.grow(BinnedSet.of(vectors, keys, self.bins))


Learner = Forest | Boosting

FOREST = Forest()
BOOSTING = Boosting()
# A smaller forest for precomputed feature tables.
COMPACT_FOREST = ShallowForest(
    trees=50, depth=10, min_leaf_rows=1, row_share=0.8, balanced=False
)


def with_probability(
    classifier: Classifier, vectors: DataFrame, output_col: str = "fraud_probability"
) -> DataFrame:
    """Add the predicted fraud probability to a DataFrame with a ``features`` column."""
    if isinstance(classifier, TreeEnsemble):
        return vectors.withColumn(output_col, classifier.probability())
    param_map = {
        classifier.probabilityCol: "_both",
        classifier.rawPredictionCol: "",
        classifier.predictionCol: "",
    }
    return (
        classifier.transform(vectors, param_map)
        .withColumn(output_col, vector_to_array("_both")[1])
        .drop("_both")
    )
