"""Helpers for building small synthetic test DataFrames."""

from collections.abc import Iterable
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dockpulse.schemas import SNAPSHOT_SCHEMA

READING_SCHEMA = (
    "contract string, stationcode bigint, ts timestamp, bikes bigint, stands bigint"
)
STATION_LOCATION_SCHEMA = "contract string, stationcode bigint, lat double, lng double"


def at(minutes: float) -> datetime:
    """Return the timestamp ``minutes`` after midnight UTC on Monday, 2025-03-24."""
    return datetime(2025, 3, 24, tzinfo=UTC) + timedelta(minutes=minutes)


def make_df(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from dicts or tuples. Missing dict keys become nulls."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first and timestamps in UTC."""
    selected_df = df.select(*columns) if columns else df
    rows = [tuple(row.values()) for row in selected_df.toArrow().to_pylist()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def make_snapshot(
    minutes: float, bikes: int | None, stands: int | None = 10, **overrides: object
) -> dict:
    """Build a valid snapshot record for station 1, then apply any field ``overrides``."""
    return {
        "contract": "Aven",
        "number": 1,
        "name": "Quay",
        "bike_stands": 20,
        "available_bikes": bikes,
        "available_bike_stands": stands,
        "status": "OPEN",
        "last_update": int(at(minutes).timestamp()) * 1000,
        "collection_timestamp": f"{at(minutes):%Y%m%d_%H%M%S}",
        "position": {"lat": 45.0, "lng": 5.0},
        "landed_at": at(minutes),
        **overrides,
    }


def make_snapshots_df(spark: SparkSession, *rows: dict) -> DataFrame:
    """Create a DataFrame from :func:`make_snapshot` records."""
    return make_df(spark, rows, SNAPSHOT_SCHEMA)
