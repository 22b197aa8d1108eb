"""SQL expressions over a single invoice. NaN and infinite inputs must already be replaced with null."""

from metersift.schemas import TIER_COLUMNS

TOTAL_CONSUMPTION = (
    "(" + " + ".join(f"coalesce({tier}, 0D)" for tier in TIER_COLUMNS) + ")"
)
READING_DIFFERENCE = "new_index - old_index"
IS_ROLLBACK = "new_index < old_index"
