"""Backfill job: compute historical yearly fraud scores and the first year each client was flagged."""

import logging

from pyspark.sql import DataFrame, SparkSession

from metersift.functions.risk import DECISION_THRESHOLD
from metersift.functions.sql import aggregate
from metersift.operators import features
from metersift.operators.history import serving_statistics_by_year
from metersift.operators.invoices import with_calendar
from metersift.operators.monitoring import with_predictions
from metersift.plans.scoring import load_serving_model
from metersift.sources.documents import write_json
from metersift.sources.reports import records
from metersift.sources.tables import (
    path_for_format,
    read_clients,
    read_invoices,
    write_table,
)

log = logging.getLogger(__name__)

YEARLY_RISK = "yearly_risk.parquet"
BACKFILL_REPORT = "backfill_report.json"

# Features written alongside each yearly score.
OUTPUT_FEATURES = (
    "billing_frequency",
    "avg_monthly_consumption",
    "consumption_volatility",
    "reading_remarque_nunique",
)

_INVOICE_COUNTS = {
    "invoices": "count(*)",
    "without_client_id": "count_if(client_id IS NULL)",
    "without_valid_date": "count_if(invoice_date IS NULL)",
    "left_out": "count_if(client_id IS NULL OR invoice_date IS NULL)",
}

_FIRST_FLAGGED_YEAR_SQL = "min(IF(fraud_prediction = 1, year, NULL)) OVER (PARTITION BY client_id) AS first_flagged_year"


def backfill_yearly_risk(
    spark: SparkSession,
    model_path: str,
    input_dir: str,
    output_dir: str,
    population: str = "test",
    threshold: float = DECISION_THRESHOLD,
    file_format: str = "parquet",
) -> DataFrame:
    """Score every client in ``population`` as of the end of each year in which it was billed.

    All years use the same saved serving model. Overwrites ``YEARLY_RISK`` under ``output_dir`` and returns the
    written table. ``BACKFILL_REPORT`` counts the invoices excluded for lacking a client ID or a valid date.
    """
    model = load_serving_model(spark, model_path)
    required_columns = [*features.SERVING_INVOICE_COLUMNS, "invoice_date"]
    invoices = read_invoices(
        spark, input_dir, f"invoice_{population}", required_columns, ordered=False
    )
    clients = read_clients(
        spark, input_dir, f"client_{population}", ["client_id", *features.SERVING_CODES]
    )

    yearly_features = features.complete_serving_features(
        serving_statistics_by_year(invoices), clients
    )
    scores = with_predictions(
        model.score(yearly_features, ["client_id", "year", *OUTPUT_FEATURES]), threshold
    )
    yearly_risk = scores.selectExpr("*", _FIRST_FLAGGED_YEAR_SQL).drop(
        "fraud_prediction"
    )
    stored_risk = write_table(
        yearly_risk, path_for_format(f"{output_dir}/{YEARLY_RISK}", file_format)
    )

    (report,) = records(aggregate(with_calendar(invoices), [], _INVOICE_COUNTS))
    write_json(spark, f"{output_dir}/{BACKFILL_REPORT}", report)
    log.info("Backfill: %s", report)
    return stored_risk
