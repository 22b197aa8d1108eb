"""SQL expressions for sanitizing numbers and parsing them from strings."""

from metersift.functions.sql import double

_DECIMAL = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)"


def finite_or_null(value: str) -> str:
    """Return SQL that replaces NaN and infinities with null. Spark orders NaN above infinity, so one check suffices."""
    return f"IF(abs({value}) < double('inf'), {value}, NULL)"


def sanitize_number(value: str, max_magnitude: float | None = None) -> str:
    """Return SQL that casts ``value`` to double, using 0 if it is null, NaN, infinite or exceeds ``max_magnitude``."""
    number = f"double({value})"
    bound = (
        "< double('inf')" if max_magnitude is None else f"<= {double(max_magnitude)}"
    )
    return f"IF(abs({number}) {bound}, {number}, 0D)"


def parse_int(text: str) -> str:
    """Return SQL that parses a signed 32-bit integer with optional space padding, or null if invalid."""
    return rf"IF({text} RLIKE r'\A *+[+-]?[0-9]++ *+\z', try_cast({text} AS INT), NULL)"


def parse_double(text: str) -> str:
    """Return SQL that parses a finite decimal with optional exponent and space padding, or null if invalid."""
    pattern = rf"\A *+{_DECIMAL}(?:[eE][+-]?[0-9]++)? *+\z"
    return f"IF({text} RLIKE r'{pattern}', {finite_or_null(f'try_cast({text} AS DOUBLE)')}, NULL)"


def parse_plain_decimal(text: str) -> str:
    """Return SQL that parses a signed decimal with no exponent or padding, or null if invalid."""
    return rf"IF({text} RLIKE r'\A{_DECIMAL}\z', try_cast({text} AS DOUBLE), NULL)"
