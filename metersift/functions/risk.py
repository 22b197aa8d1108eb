"""SQL expressions for labels and for mapping a fraud probability to a prediction and a risk level."""

from metersift.functions.sql import double

# A client is flagged strictly above the decision threshold; risk level lower bounds are inclusive.
DECISION_THRESHOLD = 0.5
MEDIUM_RISK_THRESHOLD = 0.3
HIGH_RISK_THRESHOLD = 0.7

RISK_LEVELS = ("HIGH", "MEDIUM", "LOW")

IS_LABELLED = "target IN (0, 1)"

# Spark treats NaN as greater than every number, so it must become null before any comparison.
PROBABILITY = "nanvl(fraud_probability, NULL)"

# A missing score maps to HIGH so that the client gets a manual review.
RISK_LEVEL = (
    f"CASE WHEN {PROBABILITY} < {MEDIUM_RISK_THRESHOLD}D THEN 'LOW' "
    f"WHEN {PROBABILITY} < {HIGH_RISK_THRESHOLD}D THEN 'MEDIUM' ELSE 'HIGH' END"
)


def prediction(threshold: float = DECISION_THRESHOLD) -> str:
    """Return SQL that yields 1 if ``fraud_probability`` exceeds ``threshold``, else 0 (including missing scores)."""
    return f"IF({PROBABILITY} > {double(threshold)}, 1, 0)"
