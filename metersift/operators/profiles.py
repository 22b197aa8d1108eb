"""Client profile features: one-hot indicators for district, category and region, plus account age."""

import re
from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from metersift.functions.dates import age_in_years
from metersift.functions.sql import alias_expressions
from metersift.operators.merge import resolve_clients
from metersift.runtime import collect_small
from metersift.schemas import CODE_LABELS

_LABELS = list(CODE_LABELS.values())
_INDICATOR_PATTERN = re.compile(rf"({'|'.join(_LABELS)})_(-?[0-9]+)")
_INDICATOR_COLUMNS_SQL = ", ".join(f"{label}_indicator" for label in _LABELS)


def _parse_indicator(indicator: str) -> tuple[str, int]:
    match = _INDICATOR_PATTERN.fullmatch(indicator)
    if match is None:
        raise ValueError(f"{indicator!r} is not the name of an indicator")
    return match[1], int(match[2])


def client_profiles(clients: DataFrame, as_of: date) -> DataFrame:
    """Return each client's three indicator names, account age on ``as_of`` and label."""
    return resolve_clients(clients).selectExpr(
        "client_id",
        *(
            f"'{label}_' || string({code}) AS {label}_indicator"
            for code, label in CODE_LABELS.items()
        ),
        f"{age_in_years('creation_date', as_of)} AS account_age_years",
        "target",
    )


def billed_client_profiles(
    invoices: DataFrame, clients: DataFrame, as_of: date
) -> DataFrame:
    """Return :func:`client_profiles` for only the clients with invoices, including any missing from ``clients``."""
    billed_ids = invoices.filter("client_id IS NOT NULL").select("client_id").distinct()
    return billed_ids.join(client_profiles(clients, as_of), "client_id", "left").fillna(
        0, ["account_age_years"]
    )


def fit_indicators(profiles: DataFrame) -> list[str]:
    """Collect the distinct indicators in ``profiles``, sorted by type (district, category, region), then code."""
    names = (
        profiles.selectExpr(f"explode(array({_INDICATOR_COLUMNS_SQL})) AS name")
        .dropna()
        .distinct()
    )

    def sort_key(indicator: str) -> tuple[int, int]:
        label, code = _parse_indicator(indicator)
        return _LABELS.index(label), code

    return sorted(
        (row.name for row in collect_small(names, "client codes")), key=sort_key
    )


def filter_indicator_names(features: Iterable[str]) -> list[str]:
    """Return the indicator names in a stored feature list."""
    return [name for name in features if _INDICATOR_PATTERN.fullmatch(name)]


def one_hot_encode(profiles: DataFrame, indicators: Sequence[str]) -> DataFrame:
    """Replace indicator names with one 0/1 column per fitted indicator. Unseen codes encode as all zeros."""
    flag_exprs = {
        name: f"int({_parse_indicator(name)[0]}_indicator <=> '{name}')"
        for name in indicators
    }
    return profiles.selectExpr(
        "client_id", *alias_expressions(flag_exprs), "account_age_years", "target"
    )


def one_hot_encode_long(profiles: DataFrame, indicators: Sequence[str]) -> DataFrame:
    """Return the one-hot encoding in long format, with columns ``client_id``, ``feature`` and ``is_set``."""
    names = ", ".join("'{}_{}'".format(*_parse_indicator(name)) for name in indicators)
    exploded = profiles.selectExpr(
        "*", f"explode(CAST(array({names}) AS ARRAY<STRING>)) AS feature"
    )
    return exploded.selectExpr(
        "client_id",
        "feature",
        f"IF(feature IN ({_INDICATOR_COLUMNS_SQL}), 1, 0) AS is_set",
    )
