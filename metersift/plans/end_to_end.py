"""One run from the raw training tables to monitored scores for the held-out clients."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from metersift.functions.dates import format_batch_id
from metersift.ml.learners import FOREST, Learner
from metersift.plans import feature_table, loading, monitoring, scoring, training
from metersift.sources.documents import exists, write_json_atomic

log = logging.getLogger(__name__)


def run_end_to_end(
    spark: SparkSession,
    folder: str,
    output: str,
    run_time: datetime,
    learner: Learner = FOREST,
) -> DataFrame:
    """Load, build features, train, score and monitor. Returns the stored predictions.

    Stages hand over through storage under ``output/runs/<run name>`` and mark themselves finished there.
    Calling again with the same ``run_time`` resumes at the first unfinished stage. Predictions, summaries
    and the monitoring logs of all runs accumulate directly under ``output``.
    """
    workspace = f"{output}/runs/{format_batch_id(run_time)}"
    model_path = f"{workspace}/model"

    def predictions() -> DataFrame:
        return spark.read.parquet(scoring.predictions_path(output, run_time))

    def load() -> None:
        loading.prepare_training_data(spark, folder, workspace)

    def build_features() -> None:
        feature_table.build_feature_table(
            spark, f"{workspace}/{loading.MERGED_TABLE}", workspace, run_time.date()
        )

    def train() -> None:
        table = feature_table.read_labelled_table(
            spark, f"{workspace}/{feature_table.FEATURE_TABLE}", training.KEY
        )
        training.train_model(table, learner, model_path)

    def score() -> None:
        scoring.batch_process(
            spark, model_path, folder, output, run_time, population="test"
        )

    def monitor() -> None:
        batch = predictions().selectExpr(
            "*", f"'{format_batch_id(run_time)}' AS batch_id"
        )
        monitoring.monitor_batches(batch, output, run_time)

    for stage in (load, build_features, train, score, monitor):
        marker = f"{workspace}/finished/{stage.__name__}.json"
        if exists(spark, marker):
            log.info("Stage %s is already finished", stage.__name__)
            continue
        stage()
        write_json_atomic(spark, marker, {"finished_at": datetime.now()})
    return predictions()
