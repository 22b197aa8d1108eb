"""Training jobs for any table that has a ``target`` column."""

import logging
from collections.abc import Sequence
from datetime import datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from metersift.functions.sql import quote, union_all
from metersift.ml.columns import numeric_features
from metersift.ml.learners import BOOSTING, COMPACT_FOREST, FOREST, Forest, Learner
from metersift.ml.model import FraudModel
from metersift.ml.preparation import fit_table_preprocessor, build_numeric_preprocessor
from metersift.operators import metrics
from metersift.operators.sampling import filter_labelled, random_split_sql
from metersift.plans.feature_table import read_labelled_table
from metersift.plans.training import report_importances
from metersift.runtime import checkpoint, run_in_parallel
from metersift.sources.documents import write_json
from metersift.sources.file_order import with_row_numbers
from metersift.sources.reports import records

log = logging.getLogger(__name__)

TABLE_MODEL = "model"
HOLD_OUT_METRICS = "hold_out_metrics.json"

ROW_KEY = "_row_key"


def read_labelled_rows(
    spark: SparkSession, table_path: str, key: str | None
) -> DataFrame:
    """Read a table's labelled rows. ``ROW_KEY`` holds the ``key`` column, or the row number if no key is given."""
    table = read_labelled_table(spark, table_path, key)
    return filter_labelled(
        table.withColumnRenamed(key, ROW_KEY)
        if key
        else with_row_numbers(table, ROW_KEY)
    )


def fit_table_model(
    rows: DataFrame, key: str, forest: Forest = COMPACT_FOREST, **metadata: Any
) -> FraudModel:
    """Fit categorical encoding, scaling and a forest on the labelled rows. ``metadata`` is added to the manifest."""
    labelled = filter_labelled(rows)
    return FraudModel.fit(
        labelled, [key], fit_table_preprocessor(labelled, [key]), forest, **metadata
    )


def train_on_table(
    spark: SparkSession,
    table_path: str,
    key: str | None,
    output: str,
    run_time: datetime,
    forest: Forest = COMPACT_FOREST,
) -> DataFrame:
    """Train a forest on about 80% of a table's labelled rows and evaluate it on the rest.

    Features are selected by column type and name. Writes ``TABLE_MODEL`` and ``HOLD_OUT_METRICS`` under
    ``output`` and returns the ``split`` and score of every labelled row. Without a ``key``, rows are identified by
    ``row_no``, their row number in the table.
    """
    labelled = read_labelled_rows(spark, table_path, key)
    split_expr = random_split_sql([ROW_KEY])
    model = fit_table_model(
        labelled.filter(f"{split_expr} = 'train'"),
        ROW_KEY,
        forest,
        trained_at=run_time.isoformat(),
    )
    model.save(spark, f"{output}/{TABLE_MODEL}")

    columns = [
        f"{ROW_KEY} AS {quote(key or 'row_no')}",
        "target",
        f"{split_expr} AS split",
        "fraud_probability",
    ]
    scores = checkpoint(model.score(labelled, [ROW_KEY, "target"]).selectExpr(*columns))
    results = metrics.evaluate(scores.filter("split = 'test'"), ["split"])
    report = {
        "run_time": run_time,
        "row_counts": {
            row["split"]: row["count"]
            for row in records(scores.groupBy("split").count())
        },
        "metrics": records(
            results.selectExpr(
                "split", *metrics.CONFUSION_CELLS, "roc_auc", *metrics.WEIGHTED_METRICS
            )
        ),
    }
    write_json(spark, f"{output}/{HOLD_OUT_METRICS}", report)
    log.info("Hold-out report: %s", report)
    return scores


def rank_features(
    rows: DataFrame,
    key: str,
    output: str,
    learners: Sequence[Learner] = (FOREST, BOOSTING),
) -> DataFrame:
    """Fit each learner on the numeric columns of the labelled rows and report its feature importances."""
    spark = rows.sparkSession
    preprocessor = build_numeric_preprocessor(numeric_features(rows, [key]))

    def fit_and_report(learner: Learner) -> DataFrame:
        return report_importances(
            spark,
            FraudModel.fit(filter_labelled(rows), [key], preprocessor, learner),
            output,
        )

    return union_all(
        run_in_parallel(
            spark, [partial(fit_and_report, learner) for learner in learners]
        )
    )
