"""Small synthetic test tables with far more dirty data and edge cases than real inputs."""

import math
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from metersift.queries.common import MEASURES
from metersift.schemas import CLIENTS, INVOICES, TIER_COLUMNS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us"),
}

NULL_AND_NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]
CLIENT_IDS = ["", "a", "A", "a ", "é", "é", "it's", *(f"c{i}" for i in range(30))]
STATUSES = [
    None,
    "",
    "0",
    "00",
    " 0",
    "0 ",
    'say "no", then',
    "a\\b",
    "two\nlines",
    "#",
    "é",
    "é",
    "x" * 5000,
]
BAD_DATES = [
    None,
    "",
    "junk",
    "2019-02-30",
    "12/25/2017",
    " 2019-01-01",
    "2019-1-1",
    "2019-01-01 25:00:00",
    "1/1/19",
]
CATEGORIES = [
    None,
    "",
    "plain",
    "plain",
    "plain",
    "Plain",
    "plain ",
    "～",
    "\U0001f600",
    'it\'s \\ "odd"',
]
BATCHES = ["20240131_020000", "20240229_020000", "007", "7", "a/b=c %", "é", ""]
COUNT_COLUMNS = ("payment_delays", "complaint_count", "meter_reading_gaps")

# Just before the daylight saving gap in the test session's time zone.
START_TIME = datetime(2024, 3, 31, 1, 30)


def write_edge_case_tables(output_dir):
    """Write every input table except ``csv_lines`` to ``output_dir`` as Parquet."""
    rng = random.Random(7)

    def write_table(name, column_types, records):
        schema = pa.schema(
            {column: ARROW_TYPES[sql_type] for column, sql_type in column_types.items()}
        )
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )

    client_schema = {"row_id": "bigint", **CLIENTS.columns}
    del client_schema["target"]
    raw_client_schema = {
        name.replace("district", "disrict"): sql_type
        for name, sql_type in client_schema.items()
    }
    write_table(
        "client_train", {**raw_client_schema, "target": "int"}, _generate_clients(rng)
    )
    write_table(
        "client_test",
        raw_client_schema,
        [
            {**client, "region": rng.choice([101, 999])}
            for client in _generate_clients(rng)
        ],
    )
    write_table("client_data", client_schema, _generate_clients(rng))

    invoice_schema = {"invoice_id": "bigint", **INVOICES.columns}
    write_table("invoice_train", invoice_schema, _generate_invoices(rng))
    write_table("invoice_test", invoice_schema, _generate_invoices(rng))
    write_table(
        "invoice_data",
        {**invoice_schema, "batch_id": "string", "sent_at": "timestamp"},
        _add_duplicates(rng, _generate_invoices(rng)),
    )

    score_schema = {
        "client_id": "string",
        "batch_id": "string",
        "model": "string",
        "fraud_probability": "double",
    }
    write_table(
        "score_history",
        {**score_schema, "scored_at": "timestamp", "target": "int"},
        _add_duplicates(rng, _generate_scores(rng)),
    )

    profile_schema = {
        "customer_id": "bigint",
        **{name: "bigint" if name in COUNT_COLUMNS else "double" for name in MEASURES},
        "supply_voltage": "int",
        "feed_in_credit": "double",
        **dict.fromkeys(
            ["tariff_plan", "meter_type", "meter_id", "last_visit_date"], "string"
        ),
        "target": "int",
    }
    write_table("usage_profiles", profile_schema, _generate_profiles(rng))

    feature_names = [
        "usage_volatility",
        "target",
        "Payment_Delays",
        "meter_type",
        "no `such`",
        "payment_delays",
    ] * 2
    model_inputs = [
        {"slot": slot, "feature_name": name}
        for slot, name in zip(rng.sample(range(-9, 99), 12), feature_names)
    ]
    write_table(
        "model_inputs", {"slot": "bigint", "feature_name": "string"}, model_inputs
    )


def _maybe_inject_edge_case(rng, edge_cases, value):
    return rng.choice(edge_cases) if rng.random() < 0.15 else value


def _add_duplicates(rng, records):
    with_duplicates = records + rng.choices(records, k=len(records) // 5)
    return rng.sample(with_duplicates, len(with_duplicates))


def _generate_date(rng):
    dt = datetime(2018, 12, 1) + timedelta(
        days=rng.randrange(0, 800, 20), seconds=rng.randrange(86_400)
    )
    date_strings = [
        f"{dt:%Y-%m-%d}",
        f"{dt:%Y-%m-%d %H:%M:%S}",
        f"{dt:%d/%m/%Y}",
        f"{dt.day}/{dt.month}/{dt.year}",
    ]
    return _maybe_inject_edge_case(
        rng, [*BAD_DATES, "01/01/1900", "31/12/2099"], rng.choice(date_strings)
    )


def _generate_clients(rng):
    client_ids = [
        None,
        None,
        "collective",
        "collective",
        "unbilled",
        *CLIENT_IDS[:-4],
        *rng.choices(CLIENT_IDS, k=8),
    ]
    rows = [
        {
            "client_id": client_id,
            **dict.fromkeys(["district", "disrict"], rng.choice([None, -1, 60, 61])),
            "client_catg": rng.choice([None, 11, 12]),
            "region": rng.choice([None, 9, 101, 102]),
            "creation_date": _generate_date(rng),
            "target": rng.choice([None, 2, 0, 0, 0, 1, 1]),
        }
        for client_id in client_ids
    ]
    rows = _add_duplicates(rng, rows)
    return [
        {**row, "row_id": row_id}
        for row, row_id in zip(rows, rng.sample(range(-99, 999), len(rows)))
    ]


def _generate_invoices(rng):
    """Generate skewed invoices: one client has a third of the rows. IDs mix a dense range with the full 64-bit range."""
    client_ids = (
        ["collective"] * 150
        + ["once", "twice", "twice"]
        + rng.choices([None, *CLIENT_IDS], k=297)
    )
    invoice_ids = rng.sample(range(-9_000, 9_000), 300) + [
        rng.randrange(-(2**63), 2**63) for _ in range(150)
    ]
    rows = []
    for invoice_id, client_id in zip(
        invoice_ids, rng.sample(client_ids, len(client_ids)), strict=True
    ):
        tiers = rng.choice(
            [
                [0.0] * 4,
                [None] * 4,
                [5.0, -5.0, -0.0, None],
                [-1.0, 0.0, 0.0, 0.0],
                [],
                [],
                [],
            ]
        )
        tiers = tiers or [
            _maybe_inject_edge_case(
                rng, NULL_AND_NON_FINITE_VALUES, float(rng.randrange(500))
            )
            for _ in TIER_COLUMNS
        ]
        code_columns = ("tarif_type", "counter_code", "reading_remarque")
        rows.append(
            {
                "invoice_id": invoice_id,
                "batch_id": rng.choice(BATCHES),
                "sent_at": START_TIME + timedelta(minutes=rng.randrange(0, 300, 10)),
                "client_id": client_id,
                "invoice_date": "junk" if client_id == "twice" else _generate_date(rng),
                "counter_statue": rng.choice(STATUSES),
                **{
                    name: None if client_id == "a" else rng.choice([None, 0, 1, 2])
                    for name in code_columns
                },
                "counter_coefficient": _maybe_inject_edge_case(
                    rng, NULL_AND_NON_FINITE_VALUES, rng.choice([0.0, -0.0, 1.0, 1.5])
                ),
                **dict(zip(TIER_COLUMNS, tiers, strict=True)),
                "old_index": _maybe_inject_edge_case(
                    rng, NULL_AND_NON_FINITE_VALUES, float(rng.randrange(1_000))
                ),
                "new_index": _maybe_inject_edge_case(
                    rng, NULL_AND_NON_FINITE_VALUES, float(rng.randrange(3_000))
                ),
                "months_number": (
                    None
                    if client_id == "a"
                    else rng.choice([None, -1, 0, 2, 4, 4, 5, 12, 2**31 - 1])
                ),
            }
        )
    return rows


def _generate_scores(rng):
    rows = []
    for model in rng.choices(
        ["coarse", "fine", "Fine", "all honest", "all fraud", 'a,"b"', ""], k=400
    ):
        probability = (
            rng.choice([0.0, 0.3, 0.5, 0.7, 1.0])
            if model == "coarse"
            else 0.5 + rng.uniform(-1e-9, 1e-9)
        )
        rows.append(
            {
                "client_id": rng.choice(CLIENT_IDS),
                "batch_id": rng.choice(BATCHES),
                "model": model,
                "fraud_probability": _maybe_inject_edge_case(
                    rng, [None, math.nan], 0.1 if model == "all honest" else probability
                ),
                "scored_at": START_TIME
                + timedelta(hours=rng.choice([0, 1, 22.5, 50]), microseconds=1),
                "target": {"all honest": 0, "all fraud": 1}.get(
                    model, rng.choice([None, 2, 0, 0, 1])
                ),
            }
        )
    return rows


def _generate_profiles(rng):
    """Generate usage profiles in which about a third of the customers have identical measures."""

    def generate_measures():
        return {
            name: (
                _maybe_inject_edge_case(rng, [None, 10**11], rng.randrange(4))
                if name in COUNT_COLUMNS
                else _maybe_inject_edge_case(
                    rng, [*NULL_AND_NON_FINITE_VALUES, 1e10, -4e12], rng.gauss(0, 1)
                )
            )
            for name in MEASURES
        }

    shared_measures = generate_measures()
    return [
        {
            "customer_id": customer_id,
            **(shared_measures if rng.random() < 1 / 3 else generate_measures()),
            "supply_voltage": 230,
            "feed_in_credit": rng.choice([0.0, *NULL_AND_NON_FINITE_VALUES]),
            "tariff_plan": (
                "uninspected only" if target is None else rng.choice(CATEGORIES)
            ),
            "meter_type": rng.choice(CATEGORIES),
            "meter_id": f"M{customer_id}",
            "last_visit_date": _maybe_inject_edge_case(
                rng,
                ["19000", "-3", "+18007.5", "1e3", " 5", "2016.07.09"],
                _generate_date(rng),
            ),
            "target": target,
        }
        for customer_id, target in zip(
            rng.sample(range(-500, 500), 240),
            rng.choices([None, 2, 1, *[0] * 4], k=240),
        )
    ]
