"""Spatial analysis of stations within walking distance of each other."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    count,
    count_distinct,
    covar_pop,
    inline,
    lag,
    min_by,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from dockpulse.functions.columns import collect_by_hour
from dockpulse.functions.geo import hilbert_index, to_millimetres, grid_cell_key
from dockpulse.functions.times import (
    DAY,
    HOUR,
    period_index,
    period_start,
    seconds_between,
    utc_hour,
)
from dockpulse.operators.components import with_component
from dockpulse.operators.numbering import with_ordered_id
from dockpulse.operators.proximity import LOCATION_KEY, join_within_distance
from dockpulse.operators.timeline import (
    MAX_STEP_SECONDS,
    explode_day_blocks,
    block_window,
)
from dockpulse.schemas import STATION_KEY
from dockpulse.sources.scratch import materialize, materialize_all

WALK_METRES = 500
SHORT_WALK_METRES = 300


def empty_station_alternatives(
    readings_df: DataFrame, positions_df: DataFrame, radius_metres: float = WALK_METRES
) -> DataFrame:
    """For each zero-bike reading, find the nearest station in range with bikes at that time.

    Lookups are unioned with each neighbour's readings and sorted by time, and each takes the
    latest preceding reading unless it is stale. The cost of this as-of join is linear in both inputs.
    """
    bike_counts_df, stations_df = materialize_all(
        readings_df.drop("stands"), positions_df
    )
    zero_bikes_df = bike_counts_df.filter(col("bikes") == 0).join(
        stations_df, list(STATION_KEY)
    )

    nearby_df = join_within_distance(
        stations_df.select(*LOCATION_KEY).distinct(),
        stations_df,
        radius_metres,
        ["contract"],
    )
    lookups_df = (
        zero_bikes_df.select(*LOCATION_KEY, "ts")
        .distinct()
        .join(nearby_df, list(LOCATION_KEY))
    )
    combined_df = explode_day_blocks(lookups_df).unionByName(
        explode_day_blocks(bike_counts_df, look_back=MAX_STEP_SECONDS),
        allowMissingColumns=True,
    )
    is_reading = col("bikes").isNotNull()
    as_of_df = combined_df.withColumn(
        "latest", F.max(when(is_reading, struct("ts", "bikes"))).over(block_window())
    )
    is_recent = seconds_between("latest.ts", "ts") <= MAX_STEP_SECONDS
    candidates_df = as_of_df.filter(~is_reading & is_recent & (col("latest.bikes") > 0))

    candidate = struct(
        to_millimetres(col("metres")).alias("millimetres"),
        col("stationcode").alias("alternative"),
        "metres",
        col("latest.bikes").alias("alternative_bikes"),
    )
    nearest_df = candidates_df.groupBy(*LOCATION_KEY, "ts").agg(
        F.min(candidate).alias("best")
    )
    return (
        zero_bikes_df.join(nearest_df, [*LOCATION_KEY, "ts"], "left")
        .select(*STATION_KEY, "ts", "best.*")
        .drop("millimetres")
    )


def neighbour_correlation(
    readings_df: DataFrame,
    positions_df: DataFrame,
    radius_metres: float = WALK_METRES,
    min_hours: int = 24,
) -> DataFrame:
    """Compute the Pearson correlation of hourly mean bikes for each pair of nearby stations.

    The correlation is null if either series is constant. Each station-day is packed into an array
    of 24 means, so the joins shuffle one row per pair and day instead of one per pair and hour.
    """
    station_day_key = [*STATION_KEY, "day"]
    # Repartition first to shuffle raw readings instead of 24 mostly empty partial sums for each.
    partitioned_df = readings_df.withColumn("day", period_index("ts", DAY)).repartition(
        *station_day_key
    )
    by_station_hour = partitioned_df.groupBy(
        *station_day_key, utc_hour("ts").alias("hour")
    )
    by_station_day = by_station_hour.agg(avg("bikes").alias("bikes")).groupBy(
        *station_day_key
    )
    daily_df, stations_df = materialize_all(
        by_station_day.agg(collect_by_hour("hour", "bikes").alias("means")),
        positions_df,
    )

    def rename_for_join(df: DataFrame, side: str) -> DataFrame:
        return df.withColumnsRenamed({"stationcode": f"station_{side}", "means": side})

    pairs_df = join_within_distance(
        rename_for_join(stations_df, "a"),
        rename_for_join(stations_df, "b"),
        radius_metres,
        ["contract"],
    )
    pair_key = ["contract", "station_a", "station_b"]
    common_hours_df = (
        pairs_df.filter(col("station_a") < col("station_b"))
        .join(rename_for_join(daily_df, "a"), ["contract", "station_a"])
        .join(rename_for_join(daily_df, "b"), ["contract", "station_b", "day"])
        .select(*pair_key, inline(arrays_zip("a", "b")))
        .dropna(subset=["a", "b"])
    )
    both_vary = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    pearson = try_divide(covar_pop("a", "b"), stddev_pop("a") * stddev_pop("b"))
    correlations_df = common_hours_df.groupBy(*pair_key).agg(
        count("*").alias("common_hours"), when(both_vary, pearson).alias("correlation")
    )
    return correlations_df.filter(col("common_hours") >= min_hours)


def walkable_zones(
    positions_df: DataFrame, radius_metres: float = SHORT_WALK_METRES
) -> DataFrame:
    """Assign each station a zone: its connected component in the walking-distance graph.

    Nodes are distinct locations, so co-located stations do not enlarge the graph. ``links``
    counts the other stations within ``radius_metres``.
    """
    stations_df = materialize(positions_df)
    locations_df = stations_df.groupBy(*LOCATION_KEY).agg(
        count("*").alias("crowd"), F.min("stationcode").alias("first_station")
    )
    hilbert_df = locations_df.withColumn("curve", hilbert_index(col("lat"), col("lng")))
    nodes_df = with_ordered_id(hilbert_df, "node", ["contract", "curve"])

    edges_df = materialize(
        _build_walk_edges(nodes_df, nodes_df, radius_metres, ["contract"])
    )
    link_counts_df = edges_df.groupBy(col("source").alias("node")).agg(
        (F.sum("crowd") - 1).alias("links")
    )

    labelled_df = with_component(nodes_df, edges_df)
    zones_df = labelled_df.groupBy("component").agg(
        F.min("first_station").alias("zone_id"), F.sum("crowd").alias("zone_size")
    )
    enriched_df = labelled_df.join(link_counts_df, "node").join(
        materialize(zones_df), "component"
    )
    return stations_df.join(enriched_df, list(LOCATION_KEY)).select(
        *STATION_KEY, "zone_id", "zone_size", "links"
    )


def shortage_areas(
    readings_df: DataFrame, positions_df: DataFrame, radius_metres: float = WALK_METRES
) -> DataFrame:
    """Cluster station-hours with a zero-bike reading into spatiotemporal connected components.

    Edges connect the same station in consecutive hours, and nearby stations in the same hour.
    """
    zero_bikes_df = readings_df.filter(col("bikes") == 0)
    shortage_hours_df = zero_bikes_df.select(
        *STATION_KEY, period_start("ts", HOUR).alias("hour")
    ).distinct()
    nodes_df = with_ordered_id(
        shortage_hours_df.join(positions_df, list(STATION_KEY)),
        "node",
        ["contract", "hour", "stationcode"],
    )
    station_window = Window.partitionBy(*STATION_KEY).orderBy("hour")
    is_consecutive = seconds_between(lag("hour").over(station_window), "hour") == HOUR
    temporal_edges_df = nodes_df.select(
        when(is_consecutive, lag("node").over(station_window)), "node"
    ).dropna()

    # Use one representative node per location and hour as the edge target for all nodes there.
    representatives_df = nodes_df.groupBy(*LOCATION_KEY, "hour").agg(
        F.min("node").alias("node"), count("*").alias("crowd")
    )
    spatial_edges_df = _build_walk_edges(
        nodes_df, representatives_df, radius_metres, ["contract", "hour"]
    ).select("source", "target")

    labelled_df = with_component(nodes_df, spatial_edges_df.union(temporal_edges_df))
    areas_df = labelled_df.groupBy("contract", "component").agg(
        F.min("hour").alias("first_hour"),
        min_by("stationcode", "node").alias("first_station"),
        F.max("hour").alias("last_hour"),
        count_distinct("stationcode").alias("stations"),
        count("*").alias("station_hours"),
    )
    return areas_df.drop("component")


def _build_walk_edges(
    nodes_df: DataFrame,
    locations_df: DataFrame,
    radius_metres: float,
    join_keys: Sequence[str],
) -> DataFrame:
    """Build one edge per node and nearby grid cell; ``crowd`` counts the cell's stations in range.

    All locations in a cell are within range of each other, so one edge per cell preserves
    connectivity. This caps a node's out-degree at a few dozen, regardless of station density.
    """
    sources_df = nodes_df.select(*join_keys, "lat", "lng", col("node").alias("source"))
    targets_df = locations_df.withColumn(
        "patch", grid_cell_key(col("lat"), col("lng"), radius_metres)
    )
    by_source_cell = join_within_distance(
        sources_df, targets_df, radius_metres, join_keys
    ).groupBy("source", "patch")
    return by_source_cell.agg(
        F.min("node").alias("target"), F.sum("crowd").alias("crowd")
    ).drop("patch")
