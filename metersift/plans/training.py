"""Train a single model on per-client features."""

import logging

from pyspark.sql import DataFrame, SparkSession

from metersift.ml.learners import Learner, ShallowForest
from metersift.ml.model import FraudModel
from metersift.ml.preparation import build_numeric_preprocessor
from metersift.operators.features import FeatureSet, serving_features
from metersift.operators.merge import join_client_attributes
from metersift.operators.sampling import filter_labelled, stratified_split
from metersift.runtime import checkpoint
from metersift.sources.reports import records, write_report

log = logging.getLogger(__name__)

KEY = "client_id"

SERVING_FOREST = ShallowForest(trees=50, depth=10)


def feature_names(features: DataFrame) -> list[str]:
    """Return the feature column names of a per-client feature table."""
    return [name for name in features.columns if name not in (KEY, "target", "split")]


def train_model(features: DataFrame, learner: Learner, model_path: str) -> FraudModel:
    """Train on all labelled rows of a materialized feature table and save the model with its feature order."""
    preprocessor = build_numeric_preprocessor(
        feature_names(features), single_precision=True
    )
    model = FraudModel.fit(
        filter_labelled(features),
        [KEY],
        preprocessor,
        learner,
        feature_set=FeatureSet.of(features),
    )
    model.save(features.sparkSession, model_path)
    return model


def train_with_hold_out(
    features: DataFrame, learner: Learner, model_path: str
) -> DataFrame:
    """Train with a stratified 80/20 split, save the model, and score both the train and test sets."""
    split = checkpoint(stratified_split(filter_labelled(features), [KEY]))
    return train_model(split.filter("split = 'train'"), learner, model_path).score(
        split, [KEY, "target", "split"]
    )


def train_serving_model(
    invoices: DataFrame,
    clients: DataFrame,
    model_path: str,
    learner: Learner = SERVING_FOREST,
) -> FraudModel:
    """Train and save a model on the serving features, which can be refreshed incrementally with each delivery."""
    features = filter_labelled(
        join_client_attributes(serving_features(invoices, clients), clients, ["target"])
    )
    return train_model(checkpoint(features), learner, model_path)


def report_importances(
    spark: SparkSession, model: FraudModel, output: str, top_n: int = 10
) -> DataFrame:
    """Write a model's feature importances in rank order and log the ``top_n`` most important features."""
    name = model.manifest["model"]
    importances = model.importances(spark)
    log.info(
        "Top features of %s: %s",
        name,
        records(importances.filter(f"rank_no <= {top_n}")),
    )
    return write_report(
        importances,
        f"{output}/reports/{name}_feature_importance.csv",
        order_by="rank_no",
    )
