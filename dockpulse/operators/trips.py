"""Reconcile the terminals' rental and return logs with polled station readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    lag,
    lit,
    timestamp_seconds,
    try_sum,
    unix_seconds,
)

from dockpulse.functions.times import seconds_between, utc_date
from dockpulse.operators.timeline import (
    MAX_STEP_SECONDS,
    explode_day_blocks,
    is_in_own_block,
    block_window,
)
from dockpulse.schemas import STATION_KEY


def reconcile_flows(readings: DataFrame, attempts: DataFrame) -> DataFrame:
    """Compare polled and logged trip counts per station and UTC date, for stations with a log.

    A step is the interval between consecutive readings at most ``MAX_STEP_SECONDS`` apart, and
    covers the trips served in it, end inclusive. Polls miss trips that cancel out within a step.
    ``unexplained_bikes`` sums the changes not explained by logged trips, such as truck rebalancing.

    Instead of a range join, trips and readings are unioned into one timeline, and a step's trips
    are the difference between the running totals at its ends. Totals overflowing 64 bits are null.
    """
    attempts = attempts.withColumnRenamed("number", "stationcode")
    timeline = readings.unionByName(
        _trips_by_second(attempts), allowMissingColumns=True
    )
    running_totals = {
        column: coalesce(F.sum(column).over(block_window()), lit(0))
        for column in ("pickups", "returns")
    }
    cumulative = explode_day_blocks(timeline, look_back=MAX_STEP_SECONDS).withColumns(
        running_totals
    )

    def compute_delta(column: str) -> Column:
        return (col(column) - lag(column).over(block_window())).alias(column)

    is_within_gap = (
        seconds_between(lag("ts").over(block_window()), "ts") <= MAX_STEP_SECONDS
    )
    steps = cumulative.dropna(subset="bikes").select(
        *STATION_KEY,
        "ts",
        *map(compute_delta, ("bikes", *running_totals)),
        (is_within_gap & is_in_own_block()).alias("is_step")
    )
    bike_delta = col("bikes")
    unexplained = F.abs(
        bike_delta.cast("decimal(20)") - col("returns") + col("pickups")
    )
    daily_groups = steps.filter("is_step").groupBy(
        *STATION_KEY, utc_date("ts").alias("poll_date")
    )
    return daily_groups.agg(
        count("*").alias("n_steps"),
        try_sum(greatest(-bike_delta, lit(0))).alias("polled_pickups"),
        try_sum(greatest(bike_delta, lit(0))).alias("polled_returns"),
        F.sum("pickups").alias("logged_pickups"),
        F.sum("returns").alias("logged_returns"),
        F.sum(unexplained).try_cast("bigint").alias("unexplained_bikes"),
    ).join(attempts.select(*STATION_KEY).distinct(), list(STATION_KEY), "semi")


def _trips_by_second(attempts: DataFrame) -> DataFrame:
    """Count served attempts per station by the first whole second a poll could observe them."""
    ceil_seconds = unix_seconds(expr("attempted_at + INTERVAL 999999 MICROSECONDS"))
    served = attempts.filter("served").dropna(subset=["stationcode", "attempted_at"])
    return served.groupBy(
        *STATION_KEY, timestamp_seconds(ceil_seconds).alias("ts")
    ).agg(
        count_if(col("action") == "rent").alias("pickups"),
        count_if(col("action") == "return").alias("returns"),
    )
