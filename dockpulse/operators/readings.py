"""Snapshot views shared by all analyses.

Each view is an aggregation, so a station polled many times a second is reduced map-side before
the shuffle and its rows are distributed across all partitions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, max_by, min_by, shiftright, when

from dockpulse.functions.geo import is_valid_position
from dockpulse.functions.numbers import INT_MAX
from dockpulse.functions.times import HOUR, period_start, with_poll_time
from dockpulse.operators.latest import deduplicate_by_max
from dockpulse.schemas import STATION_KEY

AVAILABILITY_FIELDS = (
    "contract",
    "number",
    "status",
    "available_bikes",
    "available_bike_stands",
)
READING_FIELDS = (*AVAILABILITY_FIELDS, "collection_timestamp")


def has_counts() -> Column:
    """Return whether both availability counts are present and non-negative."""
    return (col("available_bikes") >= 0) & (col("available_bike_stands") >= 0)


def has_capacity() -> Column:
    """Return whether ``bike_stands`` is within the valid range."""
    return col("bike_stands").between(1, INT_MAX)


def is_open() -> Column:
    """Return whether the status is exactly 'OPEN', the vendor's value for a working station."""
    return col("status") == "OPEN"


def occupancy_state() -> Column:
    """Classify a reading as 'empty' (no bikes), else 'full' (no free stands), else 'normal'."""
    return (
        when(col("bikes") == 0, "empty")
        .when(col("stands") == 0, "full")
        .otherwise("normal")
    )


def get_observations(records: DataFrame) -> DataFrame:
    """Derive ``stationcode`` and ``ts``, and drop the records where either is null."""
    timestamped = with_poll_time(records.withColumnRenamed("number", "stationcode"))
    return timestamped.filter(col("stationcode").isNotNull() & col("ts").isNotNull())


def get_readings(records: DataFrame) -> DataFrame:
    """Return one row per open station and ``ts``, with the maximum ``bikes`` and ``stands``."""
    valid_observations = get_observations(records.filter(is_open() & has_counts()))
    return valid_observations.groupBy(*STATION_KEY, "ts").agg(
        F.max("available_bikes").alias("bikes"),
        F.max("available_bike_stands").alias("stands"),
    )


def aggregate_hourly(readings: DataFrame) -> DataFrame:
    """Compute mean ``bikes``, empty share, and first and last counts per station and UTC hour.

    With at most 24 rows per station and day, windows partitioned by station are safe from skew.
    """
    by_hour = readings.groupBy(
        *STATION_KEY, period_start("ts", HOUR).alias("hour_start")
    )
    return by_hour.agg(
        avg("bikes").alias("bikes"),
        avg((col("bikes") == 0).cast("int")).alias("empty_share"),
        min_by("bikes", "ts").alias("first_bikes"),
        max_by("bikes", "ts").alias("last_bikes"),
        max_by("stands", "ts").alias("last_stands"),
    )


def get_latest_positions(snapshots: DataFrame) -> DataFrame:
    """Return the latest valid ``lat`` and ``lng`` by arrival time, omitting stations with none."""
    valid_snapshots = snapshots.filter(
        col("number").isNotNull() & is_valid_position(col("position"))
    )
    positions = valid_snapshots.groupBy(
        "contract", col("number").alias("stationcode"), "position.lat", "position.lng"
    ).agg(F.max("landed_at").alias("landed_at"))
    return deduplicate_by_max(positions, STATION_KEY, ["landed_at", "lat", "lng"]).drop(
        "landed_at"
    )


def compute_imbalances(readings: DataFrame, positions: DataFrame) -> DataFrame:
    """Join positions to stations not half full at their last reading. Deficits are negative."""
    bikes = max_by("bikes", "ts")
    stands = max_by("stands", "ts")
    # Equivalent to bikes - floor((bikes + stands) / 2), but avoids overflow in the sum.
    surplus = -shiftright(stands - bikes, 1)
    latest = readings.groupBy(*STATION_KEY).agg(surplus.alias("surplus"))
    return latest.filter(col("surplus") != 0).join(positions, list(STATION_KEY))
