"""Column names and types of the billing tables."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

# Consumption in the four price tiers.
TIER_COLUMNS = tuple(f"consommation_level_{tier}" for tier in (1, 2, 3, 4))

# Maps each client code column to the label used in indicator and segment names.
CODE_LABELS = {"district": "district", "client_catg": "category", "region": "region"}


@dataclass(frozen=True)
class TableSchema:
    """The declared schema of an input table.

    Attributes:
        columns: SQL type by column name, in output order.
        row_number: The column that numbers rows in file order, if that order is significant.
        spellings: Maps a column name to an alias that may appear in source data.
    """

    columns: Mapping[str, str]
    row_number: str | None = None
    spellings: Mapping[str, str] = field(default_factory=dict)


INVOICES = TableSchema(
    columns={
        "client_id": "string",
        "invoice_date": "string",
        "tarif_type": "int",
        "counter_statue": "string",
        "counter_code": "int",
        "reading_remarque": "int",
        "counter_coefficient": "double",
        **dict.fromkeys(TIER_COLUMNS, "double"),
        "old_index": "double",
        "new_index": "double",
        "months_number": "int",
    },
    row_number="invoice_id",
)

CLIENTS = TableSchema(
    columns={
        "client_id": "string",
        "district": "int",
        "client_catg": "int",
        "region": "int",
        "creation_date": "string",
        "target": "int",
    },
    row_number="row_id",
    spellings={"district": "disrict"},
)

CLIENT_ATTRIBUTES = tuple(name for name in CLIENTS.columns if name != "client_id")

MERGED = TableSchema(
    columns={
        "client_row_id": "bigint",
        **INVOICES.columns,
        **CLIENTS.columns,
        "total_consumption": "double",
    },
    row_number="invoice_id",
    spellings=CLIENTS.spellings,
)

SCORES = TableSchema(
    columns={
        "client_id": "string",
        "batch_id": "string",
        "model": "string",
        "fraud_probability": "double",
        "scored_at": "timestamp_ntz",
        "target": "int",
    }
)


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def require_columns(df: DataFrame, required: Iterable[str], table_name: str) -> None:
    """Raise ``MissingColumnsError`` listing any ``required`` columns missing from ``df``."""
    missing = [name for name in required if name not in df.columns]
    if missing:
        raise MissingColumnsError(
            f"{table_name} lacks the required column(s): {', '.join(missing)}"
        )
