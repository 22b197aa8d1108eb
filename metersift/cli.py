"""Run one fraud-analytics job. Cluster settings come from spark-submit or spark-defaults.conf."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from metersift.functions.risk import DECISION_THRESHOLD
from metersift.ml.learners import BOOSTING, FOREST
from metersift.ml.model import FraudModel
from metersift.operators.monitoring import (
    DEFAULT_DRIFT_RULE,
    DriftRule,
    with_predictions,
)
from metersift.operators.neighbours import EXACT
from metersift.operators.resampling import STRATEGIES
from metersift.plans import (
    end_to_end,
    feature_table,
    incremental,
    ingest,
    loading,
    monitoring,
    scoring,
    training,
)
from metersift.plans.backfill import backfill_yearly_risk
from metersift.plans.dropped_scoring import score_dropped_files
from metersift.plans.handover import hand_over_as_csv
from metersift.plans.model_selection import TrainingOptions, train_all_models
from metersift.plans.table_training import train_on_table
from metersift.plans.tuning import DEPTHS, LEAF_SIZES, tune_forest
from metersift.schemas import INVOICES
from metersift.sources.tables import (
    FORMATS,
    conform_to_schema,
    read_clients,
    read_deliveries,
    read_path,
    read_scores,
)
from metersift.streaming import invoices as invoice_streams
from metersift.streaming import scores as score_streams
from metersift.streaming.feeds import (
    DELIVERED_INVOICE_SCHEMA,
    SCORE_SCHEMA,
    read_parquet_stream,
)
from metersift.streaming.job import StreamJob

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], None]

_CLI_OPTIONS = {
    "model": {"required": True, "help": "location of a stored model"},
    "key": {"help": "the column that identifies a row, if there is one"},
    "format": {
        "choices": FORMATS,
        "default": "parquet",
        "help": "how to store the table (default: %(default)s)",
    },
    "fill-absent": {
        "action": "store_true",
        "help": "take columns of the model that INPUT lacks as 0 or unseen",
    },
    "files": {
        "type": int,
        "default": 1000,
        "help": "the most files in one instalment (default: %(default)s)",
    },
    "clients": {"required": True, "help": "the folder that holds client_data"},
    "run-time": {
        "type": datetime.fromisoformat,
        "help": "ISO time that names and dates the run (default: now)",
    },
    "by-date": {
        "action": "store_true",
        "help": "take bills in calendar order instead of file order",
    },
    "trees": {
        "type": int,
        "default": FOREST.trees,
        "help": "size of the forest (default: %(default)s)",
    },
    "rounds": {
        "type": int,
        "default": BOOSTING.rounds,
        "help": "boosting rounds (default: %(default)s)",
    },
    "depths": {
        "type": int,
        "nargs": "+",
        "default": DEPTHS,
        "help": "tree depths to try (default: %(default)s)",
    },
    "leaf-sizes": {
        "type": int,
        "nargs": "+",
        "default": LEAF_SIZES,
        "help": "sizes to try (default: %(default)s)",
    },
    "population": {
        "default": "test",
        "help": "read invoice_POPULATION and client_POPULATION (default: %(default)s)",
    },
    "show": {
        "nargs": "+",
        "default": (),
        "metavar": "FEATURE",
        "help": "features to store beside each score",
    },
    "strategy": {
        "choices": STRATEGIES,
        "default": "smote",
        "help": "how to balance labels (default: %(default)s)",
    },
    "reach": {
        "type": float,
        "default": EXACT,
        "help": "below 1, resample with near instead of nearest neighbours",
    },
    "threshold": {
        "type": float,
        "default": DECISION_THRESHOLD,
        "help": "flag above this (default: %(default)s)",
    },
    "baseline": {
        "type": float,
        "default": DEFAULT_DRIFT_RULE.baseline,
        "help": "expected rate (default: %(default)s)",
    },
    "every": {
        "help": "keep running, at an interval such as '1 minute' (default: catch up and stop)"
    },
}

_COMMANDS: dict[Command, Sequence[str]] = {}


def _register_command(*options: str) -> Callable[[Command], Command]:
    """Register a function as a subcommand that takes INPUT, OUTPUT and ``options``."""

    def register(command: Command) -> Command:
        _COMMANDS[command] = options
        return command

    return register


@_register_command()
def ingest_files(spark: SparkSession, args: Arguments) -> None:
    """Ingest the invoice and client CSV files from the landing directory INPUT."""
    ingest.ingest_folder(
        spark, args.input, ingest.INVOICE_FILES, f"{args.output}/invoices"
    )
    ingest.ingest_folder(
        spark, args.input, ingest.CLIENT_FILES, f"{args.output}/clients"
    )


@_register_command("format")
def load(spark: SparkSession, args: Arguments) -> None:
    """Merge and profile the training tables in INPUT."""
    loading.prepare_training_data(spark, args.input, args.output, args.format)


@_register_command("run-time", "by-date", "format")
def features(spark: SparkSession, args: Arguments) -> None:
    """Build the feature table from the merged table INPUT."""
    feature_table.build_feature_table(
        spark, args.input, args.output, args.run_time.date(), args.by_date, args.format
    )


@_register_command("run-time")
def csv_features(spark: SparkSession, args: Arguments) -> None:
    """Build the feature table from the training tables in INPUT, writing each stage's output as CSV."""
    hand_over_as_csv(spark, args.input, args.output, args.run_time.date())


@_register_command("run-time", "trees", "rounds", "strategy", "reach")
def train(spark: SparkSession, args: Arguments) -> None:
    """Fit, validate and compare a random forest and boosted trees on the feature table INPUT."""
    options = TrainingOptions(
        forest=replace(FOREST, trees=args.trees),
        boosting=replace(BOOSTING, rounds=args.rounds),
        strategy=args.strategy,
        reach=args.reach,
    )
    train_all_models(spark, args.input, args.output, args.run_time, options)


@_register_command()
def train_serving(spark: SparkSession, args: Arguments) -> None:
    """Fit a random forest on the date-independent features of the training tables in INPUT."""
    training.train_serving_model(
        *loading.read_training_tables(spark, args.input), args.output
    )


@_register_command("key", "run-time")
def train_table(spark: SparkSession, args: Arguments) -> None:
    """Fit a random forest on any labelled table INPUT."""
    train_on_table(spark, args.input, args.key, args.output, args.run_time)


@_register_command("key", "run-time", "depths", "leaf-sizes")
def tune(spark: SparkSession, args: Arguments) -> None:
    """Tune a random forest's depth and leaf size on any labelled table INPUT, and save the best model."""
    tune_forest(
        spark,
        args.input,
        args.key,
        args.output,
        args.run_time,
        args.depths,
        args.leaf_sizes,
    )


@_register_command("model", "run-time", "threshold", "format", "show")
def score(spark: SparkSession, args: Arguments) -> None:
    """Score the clients in INPUT from their raw invoices. MODEL may be the OUTPUT of train."""
    options = {
        "threshold": args.threshold,
        "file_format": args.format,
        "show": args.show,
    }
    scoring.batch_process(
        spark, args.model, args.input, args.output, args.run_time, **options
    )


@_register_command("model", "run-time", "threshold")
def score_files(spark: SparkSession, args: Arguments) -> None:
    """Score each directory of CSV files under INPUT, writing predictions and a summary for each."""
    score_dropped_files(
        spark, args.model, args.input, args.output, args.run_time, args.threshold
    )


@_register_command("model", "population", "threshold", "format")
def backfill(spark: SparkSession, args: Arguments) -> None:
    """Backfill scores for the clients in INPUT using their history as of each year end."""
    backfill_yearly_risk(
        spark,
        args.model,
        args.input,
        args.output,
        args.population,
        args.threshold,
        args.format,
    )


@_register_command("model", "key", "threshold", "fill-absent", "format")
def score_table(spark: SparkSession, args: Arguments) -> None:
    """Score every row of the precomputed feature table INPUT."""
    features_df = read_path(spark, args.input, text_columns=[args.key])
    scoring.predict_batch(
        features_df,
        args.key,
        args.model,
        args.output,
        args.threshold,
        args.fill_absent,
        args.format,
    )


@_register_command("run-time", "threshold", "baseline")
def monitor(spark: SparkSession, args: Arguments) -> None:
    """Log the new batches of the score table INPUT and alert on drift."""
    predictions = with_predictions(read_scores(spark, args.input), args.threshold)
    monitoring.monitor_batches(
        predictions, args.output, args.run_time, DriftRule(baseline=args.baseline)
    )


@_register_command("run-time", "trees")
def run_all(spark: SparkSession, args: Arguments) -> None:
    """Run the full pipeline, from the raw tables in INPUT to monitoring. Reuse the same run time to resume."""
    end_to_end.run_end_to_end(
        spark, args.input, args.output, args.run_time, replace(FOREST, trees=args.trees)
    )


@_register_command()
def refresh_features(spark: SparkSession, args: Arguments) -> None:
    """Incrementally update the current feature table with the new deliveries in INPUT."""
    incremental.refresh_features(read_deliveries(spark, args.input), args.output)


@_register_command("model")
def rescore(spark: SparkSession, args: Arguments) -> None:
    """Rescore the clients that have invoices in the new deliveries in INPUT."""
    invoices = read_deliveries(spark, args.input)
    clients = read_clients(spark, args.input, "client_data")
    incremental.rescore_changed_clients(
        FraudModel.load(spark, args.model), invoices, clients, args.output
    )


@_register_command()
def upsert_risk(spark: SparkSession, args: Arguments) -> None:
    """Upsert the score table INPUT into the current risk table."""
    incremental.upsert_current_risk(read_scores(spark, args.input), args.output)


def _read_invoice_stream(spark: SparkSession, args: Arguments) -> DataFrame:
    return conform_to_schema(
        read_parquet_stream(spark, args.input, DELIVERED_INVOICE_SCHEMA, args.files),
        INVOICES,
    )


def _follow(job: StreamJob, args: Arguments) -> None:
    job.start(args.output, args.every).awaitTermination()


@_register_command("clients", "every", "files")
def stream_invoices(spark: SparkSession, args: Arguments) -> None:
    """Ingest the invoice stream in INPUT with exactly-once semantics."""
    clients = read_clients(spark, args.clients, "client_data")
    _follow(
        invoice_streams.land_invoices(_read_invoice_stream(spark, args), clients), args
    )


@_register_command("every", "files")
def stream_quality(spark: SparkSession, args: Arguments) -> None:
    """Count data quality violations per hour for the invoice stream in INPUT."""
    _follow(invoice_streams.quality_counters(_read_invoice_stream(spark, args)), args)


@_register_command("every", "files")
def stream_features(spark: SparkSession, args: Arguments) -> None:
    """Update serving statistics from the invoice stream in INPUT."""
    _follow(invoice_streams.serving_statistics(_read_invoice_stream(spark, args)), args)


@_register_command("every", "files")
def stream_sequences(spark: SparkSession, args: Arguments) -> None:
    """Update sequence features (drops, trends and zero streaks) from the invoice stream in INPUT."""
    _follow(invoice_streams.sequence_signals(_read_invoice_stream(spark, args)), args)


@_register_command("model", "key", "threshold", "fill-absent", "every", "files")
def stream_scores(spark: SparkSession, args: Arguments) -> None:
    """Score the feature stream in INPUT, which must already contain a file for schema inference."""
    features_df = read_parquet_stream(
        spark, args.input, spark.read.parquet(args.input).schema.toDDL(), args.files
    )
    _follow(
        score_streams.score_rows(
            features_df, args.key, args.model, args.threshold, args.fill_absent
        ),
        args,
    )


@_register_command("baseline", "every", "files")
def stream_drift(spark: SparkSession, args: Arguments) -> None:
    """Monitor the score stream in INPUT for drift, per model and day."""
    scores = read_parquet_stream(spark, args.input, SCORE_SCHEMA, args.files)
    _follow(score_streams.daily_drift(scores, DriftRule(baseline=args.baseline)), args)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all registered subcommands."""
    parser = argparse.ArgumentParser(prog="metersift", description=__doc__)
    jobs = parser.add_subparsers(required=True, metavar="JOB")
    for command, options in _COMMANDS.items():
        job = jobs.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        job.add_argument("input", metavar="INPUT")
        job.add_argument(
            "output",
            metavar="OUTPUT",
            help="the folder under which the job stores its results",
        )
        for option in options:
            job.add_argument(f"--{option}", **_CLI_OPTIONS[option])
        job.set_defaults(
            command=command, run_time=datetime.now().replace(microsecond=0)
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("metersift").setLevel(logging.INFO)
    args.command(
        SparkSession.builder.appName(
            f"metersift {args.command.__name__}"
        ).getOrCreate(),
        args,
    )
