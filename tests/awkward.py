"""Generators for small test tables with a high density of edge cases.

All data, including the malformed JSON, is synthetic. Timestamps fall on window, day and horizon
boundaries; stations share coordinates or lie at the antimeridian or a pole.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from dockpulse.schemas import STATION_RECORD_SCHEMA
from dockpulse.sources.tables import SCHEMAS, table_path

START = datetime(2025, 3, 28, 22, tzinfo=UTC)
END = datetime(2025, 3, 31, 9, tzinfo=UTC)
CENTRES = {
    "Brumevanne": (0.001, -0.001),
    "007": (-16.5, 179.999),
    "a/b = c%20": (89.998, 40.0),
    "": (45.0, 5.0),
}
NAMES = [
    "500 - PARVIS OLMIVANE",
    "Toutes",
    "",
    "Quai",
    "quai",
    "Quai ",
    'É "x"\\',
    "～",
    "😀",
]
GAP_SECONDS = [0, 1, 299, 300, 600, 900, 900, 900, 900, 1799, 1800, 1801, 3600, 3601]
EDGE_CASE_VALUES = {
    "number": [None],
    "name": [None, *NAMES],
    "bike_stands": [None, 0, -3, 2**31 - 1, 2**31, -(2**31) - 1],
    "available_bikes": [None, -1, 90],
    "available_bike_stands": [None, -1, 0],
    "status": [None, "CLOSED", "open"],
    "last_update": [None, 0, 1_743_200_000, 10**12, 10**12 - 1, 2**62],
    "collection_timestamp": [
        None,
        "",
        "20250230_101500",
        "20250329_101560",
        "20250329_240000",
        "20250329_101500\n",
        "2025329_1015000",
        "20000229_000000",
        "19700101_000000",
        "19691231_235959",
    ],
    "position": [
        None,
        {"lat": None, "lng": None},
        {"lat": None, "lng": 3.0},
        {"lat": 0.0, "lng": 0.0},
        {"lat": 999.0, "lng": 3.0},
        {"lat": float("nan"), "lng": 3.0},
        {"lat": 0.0, "lng": -180.0},
    ],
}
EDGE_CASE_JSON_VALUES = [
    2.0,
    2.5,
    "2",
    "",
    True,
    None,
    2**63,
    [1, {"number": 2}],
    {"lat": "1", "lng": 7},
]
MALFORMED_JSON = [
    "",
    " \t",
    "null",
    "7",
    '"{}"',
    "<html>",
    "{'number': 1}",
    '{"number": 1} x',
]
MEASURES = [
    None,
    " 7.0 ",
    "1.200e+01",
    "7,5",
    "NaN",
    "inf",
    "1e999",
    "7d",
    "",
    ".5",
    "-2.",
    "+3",
]
DEPOTS = [
    ("Brumevanne", {"lat": 0.0, "lng": 0.0}, 20),
    ("Brumevanne", {"lat": 0.002, "lng": 0.0}, 3),
    ("Brumevanne", {"lat": 0.002, "lng": 0.0}, 40),
    ("Brumevanne", {"lat": -0.002, "lng": 0.0}, 16),
    ("007", {"lat": -16.5, "lng": 180.0}, 0),
    ("007", None, 20),
    ("", {"lat": 45.0, "lng": None}, None),
    ("Nowhere", {"lat": 1.0, "lng": 1.0}, 20),
]


def tables(seed: int) -> dict[str, list[dict]]:
    """Generate the rows for every table, keyed by table name."""
    rng = random.Random(seed)
    snapshots = [
        row
        for contract in CENTRES
        for station_number in (-4, 0, 1, 2, 3, 500, 2**40)[: 7 if contract else 1]
        for row in _make_station_rows(rng, contract, station_number)
    ]
    rng.shuffle(snapshots)
    time_zones = {
        "Brumevanne": "Europe/Paris",
        "007": "Mars/Olympus",
        "": "Australia/Adelaide",
    }
    return {
        "station_snapshots": snapshots,
        "lake_lines": [
            _make_line(rng, index, row) for index, row in enumerate(snapshots[:900])
        ],
        "poll_payloads": [_make_poll(rng, index, snapshots) for index in range(200)],
        "window_docs": [_make_document(rng, index) for index in range(900)],
        "city_contracts": [
            {"contract": contract, "region_name": region, "time_zone": time_zone}
            for (contract, time_zone), region in zip(
                time_zones.items(), ["North", None, "North"]
            )
        ],
        "dock_attempts": [
            _make_attempt(rng, index, row) for index, row in enumerate(snapshots[:3000])
        ],
        "truck_depots": [
            {
                "depot_id": index,
                "contract": contract,
                "position": position,
                "truck_capacity": capacity,
            }
            for index, (contract, position, capacity) in enumerate(DEPOTS)
        ],
    }


def write_tables(data_dir: Path, rows_by_table: dict[str, list[dict]]) -> str:
    """Write every table as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(
            rows_by_table.get(name, []), to_arrow_schema(schema)
        )
        pq.write_table(table, table_path(str(data_dir), name))
    return str(data_dir)


def _make_station_rows(
    rng: random.Random, contract: str, station_number: int
) -> list[dict]:
    lat, lng = (
        coord + rng.choice([0, 0, 0.001, -0.003]) for coord in CENTRES[contract]
    )
    lng = (lng + rng.choice([0, 0.003]) + 180) % 360 - 180
    rows, ts, bikes, last_update = [], START, 0, 0
    while ts < END:
        if rng.random() < 0.4:
            bikes = rng.choice([0, 0, 1, 3, 8, 11, 11])
            last_update = int(ts.timestamp()) * 1000 - 1
        row = {
            "number": station_number,
            "name": f"{station_number} - Gare",
            "bike_stands": 11 + station_number % 2,
            "available_bikes": bikes,
            "available_bike_stands": 11 - bikes,
            "status": "OPEN",
            "last_update": last_update,
            "collection_timestamp": f"{ts:%Y%m%d_%H%M%S}",
            "position": {"lat": lat, "lng": lng},
            "contract": contract,
            "landed_at": ts
            + timedelta(seconds=rng.choice([1, 1, 1, 600, 601, 90_000])),
        }
        row.update(
            {
                key: rng.choice(values)
                for key, values in EDGE_CASE_VALUES.items()
                if rng.random() < 0.03
            }
        )
        rows += [row] * rng.choice([1, 1, 1, 2])
        ts += timedelta(
            seconds=rng.choice(GAP_SECONDS) if rng.random() < 0.998 else 100_000
        )
    return rows


def _make_record(rng: random.Random, row: dict) -> dict:
    record = {
        field: row.get(field)
        for field in STATION_RECORD_SCHEMA.names
        if rng.random() < 0.97
    }
    if rng.random() < 0.3:
        record[rng.choice([*STATION_RECORD_SCHEMA.names, "Number", "extra"])] = (
            rng.choice(EDGE_CASE_JSON_VALUES)
        )
    return record


def _make_json_text(rng: random.Random, value: object, **json_kwargs: object) -> str:
    text = json.dumps(value, ensure_ascii=rng.random() < 0.5, **json_kwargs).replace(
        "NaN", '"NaN"'
    )
    malformed = [
        *MALFORMED_JSON,
        text[: rng.randrange(len(text))],
        f"[{text}]",
        text * 2,
        f"{text}]",
    ]
    return (
        rng.choice(malformed) if rng.random() < 0.2 else rng.choice([text, f" {text} "])
    )


def _make_line(rng: random.Random, index: int, row: dict) -> dict:
    line = _make_json_text(rng, _make_record(rng, row) if index % 50 else {})
    return {**row, "file_id": index // 10, "line_no": index % 10 + 1, "line": line}


def _make_poll(rng: random.Random, index: int, snapshots: list[dict]) -> dict:
    records = [
        _make_record(rng, row) for row in rng.sample(snapshots, rng.randrange(4))
    ]
    records += rng.choice([[], [], [], [], records, [{}], [None], ["{}"], [3]])
    return {
        "poll_id": index,
        "contract": rng.choice(list(CENTRES)),
        "polled_at": START
        + timedelta(seconds=rng.randrange(40) * 150 + rng.choice([0, -0.001])),
        "http_status": rng.choice([200] * 9 + [399, 400, None]),
        "body": (
            _make_json_text(rng, records, indent=rng.choice([None, 1]))
            if index % 40
            else None
        ),
    }


def _make_document(rng: random.Random, index: int) -> dict:
    start = START + timedelta(minutes=5 * rng.choice([*range(12), *range(280, 300)]))
    window = {"start": start, "end": start + timedelta(minutes=10)}
    station_number = rng.choice([None, 1, 500])

    def make_measure() -> str | None:
        return (
            rng.choice(MEASURES) if rng.random() < 0.4 else str(rng.randrange(90) / 3)
        )

    return {
        "object_id": f"{rng.getrandbits(64):016x}{index:08x}",
        "time_window": rng.choice([window] * 20 + [None, {**window, "start": None}]),
        "stationcode": station_number,
        "name": rng.choice(
            [None, *NAMES, f"{station_number} - Gare", f"Rue {rng.randrange(30)}"]
        ),
        "avg_available_bikes": make_measure(),
        "avg_available_stands": make_measure(),
    }


def _make_attempt(rng: random.Random, index: int, row: dict) -> dict:
    """Build a dock attempt, usually at or within a microsecond of a poll's timestamp."""
    attempted_at = row["landed_at"] + timedelta(
        seconds=rng.choice([-1, -1, -1.000001, -0.999999, -400])
    )
    return {
        "attempt_id": index,
        "contract": row["contract"],
        "number": None if row["number"] == 3 else row["number"],
        "attempted_at": rng.choice([attempted_at] * 20 + [None]),
        "action": rng.choice(["rent", "return"] * 5 + ["RENT", None]),
        "served": row["number"] != 2 and rng.choice([True] * 8 + [False, None]),
    }
