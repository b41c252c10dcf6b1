"""Estimate unmet demand at empty or full stations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, try_divide, when

from dockpulse.functions.columns import sum_where
from dockpulse.functions.times import (
    HOUR,
    is_weekend,
    seconds_between,
    utc_date,
    utc_hour,
)
from dockpulse.operators.series import MIN_REBALANCING_JUMP
from dockpulse.operators.timeline import split_reading_durations
from dockpulse.schemas import STATION_KEY

# Demand type -> (required inventory column, blocking state, change in bike count).
_DEMAND_TYPES = {"rentals": ("bikes", "empty", -1), "returns": ("stands", "full", 1)}


def estimate_unmet_demand(readings: DataFrame, prior_seconds: int = HOUR) -> DataFrame:
    """Compute observed and estimated lost rentals and returns per station and UTC date.

    Assumes riders keep arriving at an empty or full station at the rate observed while it is
    available in the same hour and day type (weekday or weekend). To handle sparse data, that rate
    is shrunk toward the hour's rate over all days, which is in turn shrunk toward the station's
    overall rate. Each prior counts as ``prior_seconds`` of exposure. Rebalancing is excluded.

    A rental and a return between two polls cancel out, so all figures are lower bounds. Lost demand
    is null if the station was blocked but never observed as available for that demand type.
    """
    hourly = _hourly_exposure(readings).repartition(*STATION_KEY)
    hour = utc_hour("period_start")
    weekend = is_weekend("period_start")

    aggregates = []
    for demand_type, (_, blocked_state, _) in _DEMAND_TYPES.items():
        observed = F.sum(f"seen_{demand_type}")
        exposure = F.sum(f"open_for_{demand_type}")
        station_window = Window.partitionBy(*STATION_KEY)
        rate = try_divide(observed.over(station_window), exposure.over(station_window))
        for extra_keys in ([hour], [hour, weekend]):
            window = Window.partitionBy(*STATION_KEY, *extra_keys)
            rate = (observed.over(window) + rate * prior_seconds) / (
                exposure.over(window) + prior_seconds
            )
        hourly = hourly.withColumn(
            f"lost_{demand_type}", rate * col(f"{blocked_state}_seconds")
        )

        blocked_seconds = F.sum(f"{blocked_state}_seconds")
        lost_demand = when(blocked_seconds == 0, 0.0).otherwise(
            F.sum(f"lost_{demand_type}")
        )
        aggregates += [
            blocked_seconds.alias(f"{blocked_state}_seconds"),
            observed.alias(f"seen_{demand_type}"),
            lost_demand.alias(f"lost_{demand_type}"),
        ]
    return hourly.groupBy(
        *STATION_KEY, utc_date("period_start").alias("service_date")
    ).agg(*aggregates)


def _hourly_exposure(readings: DataFrame) -> DataFrame:
    """Sum blocked seconds, available seconds and riders per station, hour and demand type."""
    seconds = col("seconds")
    change = col("next_bikes") - col("bikes")
    interval_fraction = seconds / seconds_between("ts", "next_ts")

    def build_aggregates(demand_type: str) -> list[Column]:
        inventory_col, blocked_state, sign = _DEMAND_TYPES[demand_type]
        is_available = (col(inventory_col) > 0) & (F.abs(change) < MIN_REBALANCING_JUMP)
        riders = greatest(sign * change, lit(0)) * interval_fraction
        return [
            sum_where(col(inventory_col) == 0, seconds).alias(
                f"{blocked_state}_seconds"
            ),
            sum_where(is_available, seconds).alias(f"open_for_{demand_type}"),
            sum_where(is_available, riders).alias(f"seen_{demand_type}"),
        ]

    by_hour = split_reading_durations(readings, HOUR).groupBy(
        *STATION_KEY, "period_start"
    )
    return by_hour.agg(*build_aggregates("rentals"), *build_aggregates("returns"))
