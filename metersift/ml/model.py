"""Training, scoring and persistence of a fraud model bundled with its preprocessing."""

import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import datetime
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from metersift.functions.sql import format_column_list
from metersift.ml.learners import Classifier, Learner, with_probability
from metersift.ml.preparation import Preprocessor
from metersift.runtime import create_small_dataframe
from metersift.sources.documents import publish_version, read_latest_version


class ModelUnavailableError(RuntimeError):
    """Raised when the model at a path is missing or incomplete."""


@dataclass(frozen=True)
class FraudModel:
    """A fitted preprocessor, a classifier, and a manifest describing them for users and scoring jobs."""

    preparation: Preprocessor
    classifier: Classifier
    manifest: dict[str, Any]

    @classmethod
    def of(
        cls,
        preprocessor: Preprocessor,
        learner: Learner,
        classifier: Classifier,
        **metadata: Any,
    ) -> "FraudModel":
        """Create a model from a newly fitted classifier, adding ``metadata`` to the manifest."""
        manifest = {
            "model": learner.name,
            "parameters": asdict(learner),
            "trained_at": datetime.now().isoformat(),
            **metadata,
            "features": preprocessor.positions,
            "importances": classifier.featureImportances.toArray().tolist(),
        }
        return cls(preprocessor, classifier, manifest)

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        preprocessor: Preprocessor,
        learner: Learner,
        **metadata: Any,
    ) -> "FraudModel":
        """Preprocess labelled rows and fit a classifier on them."""
        return cls.of(
            preprocessor,
            learner,
            learner.fit(preprocessor.transform(df), keys),
            **metadata,
        )

    def score(self, df: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
        """Return ``passthrough_cols`` and ``fraud_probability`` for each batch or streaming row, without a shuffle."""
        # Preprocessing overwrites feature columns, so copy the passthrough values into a struct first.
        features_df = self.preparation.transform(
            df.selectExpr(
                "*", f"struct({format_column_list(passthrough_cols)}) AS _kept"
            )
        )
        return with_probability(self.classifier, features_df).selectExpr(
            "_kept.*", "fraud_probability"
        )

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return feature importances (normalized split gain), with rank 1 as the most important."""
        importances = zip(
            self.manifest["features"], self.manifest["importances"], strict=True
        )
        ranked = enumerate(sorted(importances, key=lambda pair: (-pair[1], pair[0])), 1)
        rows = [
            (self.manifest["model"], feature, importance, rank)
            for rank, (feature, importance) in ranked
        ]
        return create_small_dataframe(
            spark, rows, "model string, feature string, importance double, rank_no int"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save this model as the latest version at ``path``.

        The pipeline is written to a new directory and its manifest is published last, so a scoring job that
        starts during a save, or after a failed one, still loads the previous model intact.
        """
        pipeline_dir = f"pipelines/{uuid.uuid4().hex}"
        PipelineModel([*self.preparation.stages, self.classifier]).save(
            f"{path}/{pipeline_dir}"
        )
        latest_version, _ = read_latest_version(spark, f"{path}/manifests")
        publish_version(
            spark,
            f"{path}/manifests",
            latest_version + 1,
            {**self.manifest, "pipeline": pipeline_dir},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FraudModel":
        """Load the latest model version from ``path`` without refitting."""
        _, manifest = read_latest_version(spark, f"{path}/manifests")
        if manifest is None:
            raise ModelUnavailableError(f"No fitted model is stored at {path}")
        try:
            *stages, classifier = PipelineModel.load(
                f"{path}/{manifest['pipeline']}"
            ).stages
            return cls(Preprocessor(stages, manifest["features"]), classifier, manifest)
        except (KeyError, FileNotFoundError, Py4JJavaError, PySparkException) as error:
            raise ModelUnavailableError(
                f"The model stored at {path} is incomplete"
            ) from error
