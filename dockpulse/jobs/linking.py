"""Record linkage between stations and stored windows, which have no contract column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    lower,
    struct,
    trim,
    when,
)

from dockpulse.session import side_by_side
from dockpulse.sources.scratch import materialize, scratch_scope
from dockpulse.sources.store import Store

LINKED_WINDOWS = "linked_windows"
UNLINKED_WINDOWS = "unlinked_windows"

_LINK_COLUMNS = ("candidates", "contract", "number", "current_name")


def link_windows(
    documents_df: DataFrame, snapshots_df: DataFrame, store: Store
) -> DataFrame:
    """Link documents that match exactly one station, and store linked and unlinked rows separately.

    A station matches on its number and any current or past name, ignoring case and surrounding
    spaces. A document missing one of these fields is matched on the other; one missing both has no
    match. Returns one row per number and name, read back from the store, with ``n_docs``,
    ``candidates`` and the linked station's ``contract``, ``number`` and ``current_name``.
    """
    spark = documents_df.sparkSession
    with scratch_scope(spark):
        lookup_df = materialize(_build_station_lookup(snapshots_df))
        keyed_df = documents_df.withColumn(
            "clue", _null_safe_join_key(col("stationcode"), col("name"))
        )
        joined_df = (
            keyed_df.join(lookup_df, "clue", "left")
            .drop("clue")
            .fillna({"candidates": 0})
        )
        linked_df, unlinked_df = side_by_side(
            spark,
            lambda: store.overwrite(joined_df.filter("candidates = 1"), LINKED_WINDOWS),
            lambda: store.overwrite(
                joined_df.filter("candidates != 1"), UNLINKED_WINDOWS
            ),
        )
    counts_df = (
        linked_df.unionByName(unlinked_df)
        .groupBy("stationcode", "name", *_LINK_COLUMNS)
        .count()
    )
    return counts_df.select(
        "stationcode", "name", col("count").alias("n_docs"), *_LINK_COLUMNS
    )


def _build_station_lookup(snapshots_df: DataFrame) -> DataFrame:
    """Return the candidate count per join key (``clue``), and the station for unique matches."""
    station_key = ["contract", "number"]
    number = col("number")
    name = col("name")
    grouped = snapshots_df.filter(number.isNotNull()).groupBy(*station_key, name)
    name_history_df = materialize(grouped.agg(F.max("landed_at").alias("landed_at")))
    latest_name = F.max(when(name.isNotNull(), struct("landed_at", name)))["name"]
    current_names_df = name_history_df.groupBy(*station_key).agg(
        latest_name.alias("current_name")
    )

    join_keys = array(
        _null_safe_join_key(number, name),
        _null_safe_join_key(number, lit(None)),
        _null_safe_join_key(lit(None), name),
    )
    candidates_df = name_history_df.select(
        *station_key, explode(join_keys).alias("clue")
    ).distinct()
    candidates_df = candidates_df.filter(
        "clue.number IS NOT NULL OR clue.name IS NOT NULL"
    )
    by_join_key = candidates_df.join(current_names_df, station_key).groupBy("clue")
    unique_match_aggs = (
        when(count("*") == 1, F.max(column)).alias(column)
        for column in _LINK_COLUMNS[1:]
    )
    return by_join_key.agg(count("*").alias("candidates"), *unique_match_aggs)


def _null_safe_join_key(number: Column, name: Column) -> Column:
    """Build a null-safe join key from the station number and the trimmed, lowercased name."""
    return struct(
        number.cast("bigint").alias("number"), lower(trim(name)).alias("name")
    )
