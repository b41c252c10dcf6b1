"""Availability aggregates by location and time of day, and station rankings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    date_add,
    floor,
    from_utc_timestamp,
    grouping,
    inline,
    lit,
    percentile,
    row_number,
    shiftright,
    sqrt,
    struct,
    try_divide,
    try_to_timestamp,
    when,
    xxhash64,
)

from dockpulse.functions.geo import is_valid_position
from dockpulse.functions.numbers import share_of_total
from dockpulse.functions.times import HOUR, is_weekend, period_start, utc_date, utc_hour
from dockpulse.operators.readings import has_counts, get_observations
from dockpulse.schemas import STATION_KEY
from dockpulse.session import estimate_partitions
from dockpulse.sources.scratch import materialize

SPREAD_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}

# Map zoom levels: 2**zoom cells per degree, so each cell has one parent at every coarser level.
MAP_ZOOMS = (4, 6, 8)


def regional_rollup(records_df: DataFrame, cities_df: DataFrame) -> DataFrame:
    """Roll up availability with subtotals by day, contract and region, and a grand total.

    Rows are pre-aggregated per station and day to reduce the input to the join and rollup.
    """
    by_station_day = get_observations(records_df.filter(has_counts())).groupBy(
        *STATION_KEY, utc_date("ts").alias("poll_date")
    )
    daily_df = by_station_day.agg(
        count("*").alias("rows"),
        F.sum(col("available_bikes").cast("double")).alias("bikes"),
        F.sum(col("available_bike_stands").cast("double")).alias("stands"),
    )
    enriched_df = daily_df.join(
        cities_df.select("contract", "region_name"), "contract", "left"
    )
    level = (
        when(grouping("region_name") == 1, "all")
        .when(grouping("contract") == 1, "region")
        .when(grouping("poll_date") == 1, "contract")
        .otherwise("day")
    )
    totals_df = (
        enriched_df.fillna({"region_name": "unknown"})
        .withColumn("station", struct(*STATION_KEY))
        .rollup("region_name", "contract", "poll_date")
        .agg(
            F.sum("rows").alias("n_rows"),
            count_distinct("station").alias("stations"),
            (F.sum("bikes") / F.sum("rows")).alias("avg_available_bikes"),
            share_of_total(F.sum("bikes"), F.sum("stands")).alias("bike_share"),
            level.alias("level"),
        )
    )
    return totals_df.select("level", *totals_df.drop("level").columns)


def local_hour_profile(readings_df: DataFrame, cities_df: DataFrame) -> DataFrame:
    """Aggregate each station's availability by local hour and day type (weekday or weekend).

    A contract whose time zone is missing or unknown to Spark is reported in UTC.
    """
    time_zone_probe = try_to_timestamp(
        concat(lit("2000 "), "time_zone"), lit("yyyy VV")
    )
    time_zones_df = cities_df.filter(time_zone_probe.isNotNull()).select(
        "contract", "time_zone"
    )
    local_time_df = readings_df.join(time_zones_df, "contract", "left").withColumn(
        "wall_clock", coalesce(from_utc_timestamp("ts", col("time_zone")), "ts")
    )
    return local_time_df.groupBy(
        *STATION_KEY,
        when(is_weekend("wall_clock"), "weekend")
        .otherwise("weekday")
        .alias("day_type"),
        utc_hour("wall_clock").alias("local_hour"),
    ).agg(
        count("*").alias("readings"),
        avg("bikes").alias("avg_bikes"),
        avg("stands").alias("avg_stands"),
        avg((col("bikes") == 0).cast("int")).alias("empty_share"),
    )


def bike_percentiles(records_df: DataFrame) -> DataFrame:
    """Compute exact quantiles and the standard deviation of available bikes per station.

    Both are derived from the station's histogram, which has one row per distinct bike count.
    """
    valid_df = records_df.filter(
        col("number").isNotNull() & (col("available_bikes") >= 0)
    )
    histogram_df = valid_df.groupBy(
        "contract", col("number").alias("stationcode"), "available_bikes"
    ).count()

    bikes = col("available_bikes").cast("double")
    frequency = col("count")
    station_window = Window.partitionBy(*STATION_KEY)
    mean = F.sum(bikes * frequency).over(station_window) / F.sum(frequency).over(
        station_window
    )
    quantiles = percentile(
        "available_bikes", list(SPREAD_QUANTILES.values()), frequency
    )
    by_station = histogram_df.withColumn(
        "squares", frequency * (bikes - mean) ** 2
    ).groupBy(*STATION_KEY)
    return by_station.agg(
        F.sum(frequency).alias("n_rows"),
        *(quantiles[index].alias(name) for index, name in enumerate(SPREAD_QUANTILES)),
        sqrt(try_divide(F.sum("squares"), F.sum(frequency) - 1)).alias("stddev_bikes"),
    )


def top_stations_daily(readings_df: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` stations by mean bikes per contract and UTC day, with prior-day rank.

    A top-k query avoids ranking a whole contract. Each top station's previous rank is computed
    by counting the stations that sorted at or ahead of it on the previous day.
    """
    contract_day_key = ["contract", "poll_date"]
    by_station_day = readings_df.groupBy(
        *STATION_KEY, utc_date("ts").alias("poll_date")
    )
    sort_key = struct((-F.round("avg_bikes", 9)).alias("shortfall"), "stationcode")
    means_df = materialize(by_station_day.agg(avg("bikes").alias("avg_bikes")))

    rank = row_number().over(Window.partitionBy(*contract_day_key).orderBy(sort_key))
    top_k_df = means_df.withColumn("rank", rank).filter(col("rank") <= k)
    previous_day_df = means_df.select(
        *STATION_KEY,
        date_add("poll_date", 1).alias("poll_date"),
        sort_key.alias("stood"),
    )
    peers_df = previous_day_df.select(
        *contract_day_key, col("stood").alias("rival_stood")
    )
    station_day_key = [*contract_day_key, "stationcode"]
    at_or_above_df = (
        top_k_df.join(previous_day_df, station_day_key)
        .join(peers_df, contract_day_key)
        .filter(col("rival_stood") <= col("stood"))
    )
    previous_ranks_df = at_or_above_df.groupBy(*station_day_key).agg(
        count("*").cast("int").alias("previous_rank")
    )
    return top_k_df.join(previous_ranks_df, station_day_key, "left").select(
        *contract_day_key, "rank", "stationcode", "avg_bikes", "previous_rank"
    )


def map_cells(records_df: DataFrame, zooms: Sequence[int] = MAP_ZOOMS) -> DataFrame:
    """Count stations and sum their mean bikes per hour, map cell and zoom level.

    Rows are pre-aggregated once at the finest zoom, then partitioned by the coarsest cell so that
    all levels roll up without another shuffle. The partition count scales with the row count.
    """
    max_zoom, min_zoom = max(zooms), min(zooms)
    is_valid = (col("available_bikes") >= 0) & is_valid_position(col("position"))
    gridded_df = get_observations(records_df.filter(is_valid)).select(
        *STATION_KEY,
        "available_bikes",
        period_start("ts", HOUR).alias("hour_start"),
        floor(col("position.lat") * 2**max_zoom).cast("int").alias("y"),
        floor(col("position.lng") * 2**max_zoom).cast("int").alias("x"),
    )

    def cell_at_zoom(zoom: int) -> Column:
        return struct(
            lit(2**zoom).alias("cells_per_degree"),
            shiftright("y", max_zoom - zoom).alias("cell_y"),
            shiftright("x", max_zoom - zoom).alias("cell_x"),
        )

    num_partitions = estimate_partitions(records_df.sparkSession, records_df.count())
    max_zoom_key = [*STATION_KEY, "hour_start", "y", "x"]
    max_zoom_df = (
        gridded_df.repartition(num_partitions, *max_zoom_key)
        .groupBy(*max_zoom_key)
        .agg(
            F.sum(col("available_bikes").cast("double")).alias("total"),
            count("*").alias("rows"),
        )
    )
    tile_hash = xxhash64(cell_at_zoom(min_zoom), "hour_start")
    tiled_df = max_zoom_df.withColumn("tile", tile_hash).repartition(
        num_partitions, "tile"
    )
    cell_key = ["tile", "cells_per_degree", "cell_y", "cell_x", "hour_start"]
    all_zooms_df = tiled_df.select("*", inline(array(*map(cell_at_zoom, zooms))))
    means_df = all_zooms_df.groupBy(*cell_key, *STATION_KEY).agg(
        (F.sum("total") / F.sum("rows")).alias("bikes")
    )
    cells_df = means_df.groupBy(*cell_key).agg(
        count("*").alias("stations"), F.sum("bikes").alias("bikes")
    )
    return cells_df.drop("tile")
