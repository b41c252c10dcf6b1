"""Exact k-nearest-neighbour search over stations, with no distance limit.

Each contract's stations are indexed in a Hilbert-packed R-tree. Every query location traverses
the tree and prunes a bounding box once another is guaranteed to hold enough closer stations.
A remote station is therefore compared only with the near edge of a dense cluster, and no
station is replicated.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    row_number,
    sqrt,
    struct,
    when,
)

from dockpulse.functions.geo import (
    to_cartesian,
    great_circle_metres,
    hilbert_index,
    to_millimetres,
)
from dockpulse.operators.numbering import with_row_number
from dockpulse.operators.proximity import TOLERANCE_METRES, LOCATION_KEY
from dockpulse.schemas import STATION_KEY
from dockpulse.sources.scratch import materialize

_FANOUT = 8
# To avoid join skew, a box gets one replica per this many stations; queries are spread over them.
_STATIONS_PER_REPLICA = 4096
_AXES = ("x", "y", "z")


def find_nearest_stations(positions_df: DataFrame, k: int = 5) -> DataFrame:
    """Find each station's exact ``k`` nearest neighbours within its contract.

    Co-located stations share one search. Distance ties are broken by the lower station code.
    """
    stations_df = materialize(positions_df)
    # Fetch one extra neighbour, since a location's results can include the station itself.
    num_candidates = k + 1
    distance_order = [to_millimetres(col("metres")), col("neighbour")]
    candidates_df = _top_n_per_group(
        find_neighbour_candidates(stations_df, num_candidates),
        LOCATION_KEY,
        distance_order,
        num_candidates,
    )
    neighbours_df = stations_df.join(candidates_df, list(LOCATION_KEY)).filter(
        col("neighbour") != col("stationcode")
    )
    return _top_n_per_group(neighbours_df, STATION_KEY, distance_order, k).select(
        *STATION_KEY, "rank", "neighbour", "metres"
    )


def find_neighbour_candidates(stations_df: DataFrame, wanted: int) -> DataFrame:
    """Return a small superset of each location's ``wanted`` nearest stations, with distances."""
    lat, lng = col("lat"), col("lng")
    eligible_df = _top_n_per_group(
        stations_df, LOCATION_KEY, [col("stationcode")], wanted
    )
    hilbert_df = eligible_df.withColumn("curve", hilbert_index(lat, lng))
    numbered_df = with_row_number(
        hilbert_df, "place", ["curve", "stationcode"], within=["contract"]
    )
    leaves_df = materialize(
        numbered_df.withColumns({"place": col("place") - 1, **to_cartesian(lat, lng)})
    )

    fanout, height = max(_FANOUT, wanted), 1
    max_leaf_index = leaves_df.agg(F.max("place")).first()[0] or 0
    while fanout**height <= max_leaf_index:
        height += 1
    tree_df = materialize(_build_spatial_tree(leaves_df, fanout, height))

    frontier_df = leaves_df.filter("rank = 1").select(
        *LOCATION_KEY,
        *_AXES,
        "place",
        lit(float("inf")).alias("reach"),
        lit(0).alias("box"),
        floor(col("place") / _STATIONS_PER_REPLICA).alias("copy"),
    )
    for level in range(height - 1, 0, -1):
        frontier_df = _prune_by_distance(
            _expand_nodes(frontier_df, tree_df, level), wanted
        )
    candidate = col("part.station")
    metres = great_circle_metres(lat, lng, candidate["lat"], candidate["lng"])
    return _expand_nodes(frontier_df, tree_df, 0).select(
        *LOCATION_KEY,
        candidate["stationcode"].alias("neighbour"),
        metres.alias("metres"),
    )


def _build_spatial_tree(leaves_df: DataFrame, fanout: int, height: int) -> DataFrame:
    """Build one row per ``box`` replica, with its children in ``parts`` (stations at level 0)."""
    subtree_sizes = lit([fanout**level for level in range(height)])
    exploded_df = leaves_df.select(
        "*", posexplode(subtree_sizes).alias("level", "size")
    )
    station = when(col("level") == 0, struct("stationcode", "lat", "lng")).alias(
        "station"
    )
    child_index = floor(col("place") / col("size")).alias("number")
    children_df = exploded_df.groupBy("contract", "level", child_index, station).agg(
        count("*").alias("stations"),
        struct(*(F.min(axis).alias(axis) for axis in _AXES)).alias("low"),
        struct(*(F.max(axis).alias(axis) for axis in _AXES)).alias("high"),
    )
    nodes_df = children_df.groupBy(
        "contract", "level", floor(col("number") / fanout).alias("box")
    ).agg(
        collect_list(struct("number", "stations", "low", "high", "station")).alias(
            "parts"
        ),
        _replica_count(F.sum("stations")).alias("copies"),
    )
    return nodes_df.withColumn("copy", expr("explode(sequence(0, copies - 1))")).drop(
        "copies"
    )


def _expand_nodes(frontier_df: DataFrame, tree_df: DataFrame, level: int) -> DataFrame:
    joined_df = frontier_df.join(
        tree_df.filter(col("level") == level), ["contract", "box", "copy"]
    )
    return joined_df.withColumn("part", explode("parts")).drop("level", "parts")


def _prune_by_distance(children_df: DataFrame, wanted: int) -> DataFrame:
    """Drop child boxes whose minimum distance exceeds the search radius.

    The radius is the smallest maximum distance to a box with at least ``wanted`` stations.
    Distances are 3D chord lengths, which sort in the same order as great-circle distances.
    """
    axis_gaps = [
        (col(f"part.low.{axis}") - col(axis), col(axis) - col(f"part.high.{axis}"))
        for axis in _AXES
    ]
    min_distance = sqrt(sum(F.pow(greatest(*gap, lit(0.0)), 2) for gap in axis_gaps))
    max_distance = sqrt(sum(F.pow(least(*gap), 2) for gap in axis_gaps))
    search_radius = F.min(when(col("part.stations") >= wanted, max_distance)).over(
        Window.partitionBy(*LOCATION_KEY)
    )
    bounded_df = children_df.withColumn("reach", least("reach", search_radius))
    next_join_keys = {
        "box": col("part.number"),
        "copy": col("place") % _replica_count(col("part.stations")),
    }
    return (
        bounded_df.filter(min_distance <= col("reach") + TOLERANCE_METRES)
        .withColumns(next_join_keys)
        .drop("part")
    )


def _replica_count(station_count: Column) -> Column:
    return ceil(station_count / _STATIONS_PER_REPLICA)


def _top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column], n: int
) -> DataFrame:
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols))
    return df.withColumn("rank", rank).filter(col("rank") <= n)
