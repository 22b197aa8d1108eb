"""Queries that train, validate and apply models."""

from pyspark.sql import DataFrame, SparkSession

from metersift.functions.risk import IS_LABELLED
from metersift.functions.sql import double
from metersift.ml import validation
from metersift.ml.columns import align, sanitize
from metersift.ml.learners import BOOSTING, FOREST, Learner
from metersift.ml.model import FraudModel
from metersift.ml.preparation import build_numeric_preprocessor
from metersift.operators.monitoring import with_predictions
from metersift.plans import (
    backfill,
    dropped_scoring,
    model_selection,
    scoring,
    table_training,
    training,
    tuning,
)
from metersift.plans.end_to_end import run_end_to_end
from metersift.plans.feature_table import FEATURE_TABLE
from metersift.plans.handover import hand_over_as_csv
from metersift.plans.loading import read_training_tables
from metersift.plans.model_selection import TrainingOptions
from metersift.queries.common import (
    MEASURES,
    PROFILE_KEY,
    RUN_TIME,
    read_labelled_measures,
    usage_profiles,
)
from metersift.queries.features import run_feature_job
from metersift.runtime import scratch_folder
from metersift.sources.tables import find_table, read_clients, read_invoices


def train_and_save_profile_model(spark: SparkSession, data_dir: str) -> str:
    """Fit the compact random forest on all labelled usage profiles and return the saved model's path."""
    path = scratch_folder(spark, "profile_model")
    table_training.fit_table_model(usage_profiles(spark, data_dir), PROFILE_KEY).save(
        spark, path
    )
    return path


def train_and_save_serving_model(spark: SparkSession, data_dir: str) -> str:
    """Fit a random forest on the training clients' serving features and return the saved model's path."""
    path = scratch_folder(spark, "serving_model")
    training.train_serving_model(*read_training_tables(spark, data_dir), path)
    return path


def _hold_out_scores(spark: SparkSession, data_dir: str, learner: Learner) -> DataFrame:
    output_dir = scratch_folder(spark, learner.name)
    features_df = run_feature_job(spark, data_dir, output_dir).features
    return with_predictions(
        training.train_with_hold_out(features_df, learner, f"{output_dir}/model")
    ).drop("risk_level")


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a class-balanced random forest on client features; score the training and held-out clients."""
    return _hold_out_scores(spark, data_dir, FOREST)


def boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save boosted trees on client features; score the training and held-out clients."""
    return _hold_out_scores(spark, data_dir, BOOSTING)


def train_all_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full training job on the client features and return its comparison of both models."""
    output_dir = scratch_folder(spark, "training")
    options = TrainingOptions(FOREST, BOOSTING)
    run_feature_job(spark, data_dir, output_dir)
    return model_selection.train_all_models(
        spark, f"{output_dir}/{FEATURE_TABLE}", output_dir, RUN_TIME, options
    )


def _run_training_job(spark: SparkSession, data_dir: str, **options) -> str:
    """Build the client features, train both models and return the run's output directory."""
    output_dir = scratch_folder(spark, "training")
    settings = TrainingOptions(FOREST, BOOSTING, out_of_bag=False, **options)
    run_feature_job(spark, data_dir, output_dir)
    model_selection.train_all_models(
        spark, f"{output_dir}/{FEATURE_TABLE}", output_dir, RUN_TIME, settings
    )
    return output_dir


def training_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and cross-validate both models; report dataset shapes, fraud rates and per-model metrics."""
    return model_selection.training_report(spark, _run_training_job(spark, data_dir))


def training_run_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and cross-validate both models; return their hold-out and per-fold counts from the saved report."""
    return model_selection.results_by_part(spark, _run_training_job(spark, data_dir))


def score_with_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the delivered clients to CSV with a run's best model; return the scores with both models' hold-out F1."""
    run_dir = _run_training_job(spark, data_dir, folds=0)
    output_dir = scratch_folder(spark, "scoring")
    scores_df = scoring.batch_process(
        spark,
        run_dir,
        data_dir,
        output_dir,
        RUN_TIME,
        file_format="csv",
        show=["meter_rollbacks"],
    )
    best_model, f1_scores = model_selection.hold_out_f1(spark, run_dir)
    f1_exprs = [
        f"{double(f1_scores[FOREST.name])} AS forest_f1",
        f"{double(f1_scores[BOOSTING.name])} AS boosted_f1",
    ]
    return scores_df.selectExpr(
        "client_id", f"'{best_model}' AS model", *f1_exprs, *scores_df.columns[1:]
    )


def csv_feature_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load data and build features with CSV between stages; return the exported features as numeric vectors."""
    features_df = hand_over_as_csv(
        spark, data_dir, scratch_folder(spark, "handover"), RUN_TIME.date()
    )
    feature_cols = training.feature_names(features_df)
    return align(
        sanitize(features_df, feature_cols), ["client_id", "target"], feature_cols
    ).select("client_id", "features", "target")


def tune_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the compact forest's depth and leaf size on the usage profiles; return results per candidate and fold."""
    path = find_table(spark, data_dir, "usage_profiles")
    output_dir = scratch_folder(spark, "tuning")
    return tuning.tune_forest(spark, path, PROFILE_KEY, output_dir, RUN_TIME)


def train_forest_on_labelled_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the generic training job on the usage profiles and return every labelled row's split and score."""
    path = find_table(spark, data_dir, "usage_profiles")
    output_dir = scratch_folder(spark, "table_training")
    return with_predictions(
        table_training.train_on_table(spark, path, PROFILE_KEY, output_dir, RUN_TIME)
    ).drop("risk_level")


def oob_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the random forest's out-of-bag accuracy, scoring each row with the trees not trained on it."""
    vectors_df = build_numeric_preprocessor(MEASURES).transform(
        read_labelled_measures(spark, data_dir)
    )
    return validation.out_of_bag(vectors_df, [PROFILE_KEY], FOREST)


def cross_validated_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the random forest's fraud F1 over five folds, oversampling only within each training fold."""
    return validation.cross_validate(
        validation.fold_trials(
            read_labelled_measures(spark, data_dir), PROFILE_KEY, MEASURES
        ),
        FOREST,
    )


def boosted_cross_validated_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the boosted trees' fraud F1 over the same five folds as the random forest."""
    return validation.cross_validate(
        validation.fold_trials(
            read_labelled_measures(spark, data_dir), PROFILE_KEY, MEASURES
        ),
        BOOSTING,
    )


def compare_resampling_strategies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest with each class-balancing strategy and evaluate all on the same hold-out set."""
    return validation.compare_strategies(
        read_labelled_measures(spark, data_dir), PROFILE_KEY, MEASURES, FOREST
    )


def boosting_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training and hold-out log loss after each boosting round, to show where it stops improving."""
    return validation.loss_curve(
        read_labelled_measures(spark, data_dir), PROFILE_KEY, MEASURES, BOOSTING
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the usage profiles' numeric features by their importance in the forest and in the boosted trees."""
    profiles_df = usage_profiles(spark, data_dir)
    output_dir = scratch_folder(spark, "ranking")
    return table_training.rank_features(
        profiles_df, PROFILE_KEY, output_dir, [FOREST, BOOSTING]
    )


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each row before and after saving and reloading the model, reversing the column order the second time."""
    profiles_df = usage_profiles(spark, data_dir)
    path = scratch_folder(spark, "profile_model")
    model = table_training.fit_table_model(profiles_df, PROFILE_KEY)
    model.save(spark, path)
    before_df = model.score(profiles_df, [PROFILE_KEY, "target"]).withColumnRenamed(
        "fraud_probability", "probability_before"
    )
    after_df = FraudModel.load(spark, path).score(
        profiles_df.select(profiles_df.columns[::-1]), [PROFILE_KEY]
    )
    return before_df.join(
        after_df.withColumnRenamed("fraud_probability", "probability_after"),
        PROFILE_KEY,
    )


def predict_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the unlabelled usage profiles with a saved model, without dropping rows that have invalid values."""
    unlabelled_df = usage_profiles(spark, data_dir).filter(
        f"({IS_LABELLED}) IS NOT TRUE"
    )
    model_path = train_and_save_profile_model(spark, data_dir)
    output_dir = scratch_folder(spark, "predictions")
    return scoring.predict_batch(
        unlabelled_df, PROFILE_KEY, model_path, output_dir
    ).drop("risk_level")


def predict_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the held-out clients directly from their raw rows with a saved serving model."""
    model = FraudModel.load(spark, train_and_save_serving_model(spark, data_dir))
    invoices_df = read_invoices(spark, data_dir, "invoice_test")
    clients_df = read_clients(spark, data_dir, "client_test")
    return scoring.predict_fraud(model, invoices_df, clients_df, RUN_TIME)


def batch_process(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full scoring job on the delivered clients and return the predictions it wrote."""
    model_path = train_and_save_serving_model(spark, data_dir)
    return scoring.batch_process(
        spark, model_path, data_dir, scratch_folder(spark, "scoring"), RUN_TIME
    )


def score_dropped_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming CSV files, write a prediction CSV and summary per office, and return the predictions."""
    lines_path = find_table(spark, data_dir, "csv_lines")
    output_dir = scratch_folder(spark, "offices")
    return dropped_scoring.score_dropped_files(
        spark,
        train_and_save_serving_model(spark, data_dir),
        lines_path,
        output_dir,
        RUN_TIME,
    )


def backfill_yearly_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each held-out client's score as of each year end, to show when suspected fraud began."""
    model_path = train_and_save_serving_model(spark, data_dir)
    return backfill.backfill_yearly_risk(
        spark, model_path, data_dir, scratch_folder(spark, "backfill")
    )


def raw_tables_to_monitored_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from loading to monitoring and return the held-out clients' stored scores."""
    return run_end_to_end(
        spark, data_dir, scratch_folder(spark, "end_to_end"), RUN_TIME, FOREST
    )
