"""Change tracking for the set of stations and their master data."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    date_add,
    lag,
    lead,
    posexplode,
    row_number,
    struct,
    when,
)

from dockpulse.functions.geo import is_valid_position
from dockpulse.functions.times import utc_date
from dockpulse.operators.readings import has_capacity, is_open, get_observations
from dockpulse.operators.timeline import (
    explode_day_blocks,
    find_state_runs,
    block_window,
)
from dockpulse.schemas import STATION_KEY
from dockpulse.sources.scratch import materialize


def station_history(records_df: DataFrame) -> DataFrame:
    """Build a type 2 slowly changing dimension over station name, capacity and position.

    Consecutive duplicates are dropped within each day first, so the per-station window only
    processes changes plus one row per day. ``valid_to`` is null for the current version.
    """
    has_attributes = (
        col("name").isNotNull() & has_capacity() & is_valid_position(col("position"))
    )
    attributes = {
        "name": col("name"),
        "capacity": col("bike_stands").cast("int"),
        "lat": col("position.lat"),
        "lon": col("position.lng"),
    }
    flattened_df = records_df.filter(has_attributes).withColumns(attributes)
    reports_df = flattened_df.select(
        "contract", "number", "collection_timestamp", *attributes
    ).distinct()
    candidates_df = get_observations(reports_df).select(
        *STATION_KEY, "ts", struct(*attributes).alias("state")
    )
    is_greatest = ~col("ts").eqNullSafe(
        lead("ts").over(block_window().orderBy("ts", "state"))
    )
    states_df = (
        explode_day_blocks(candidates_df)
        .withColumn("is_greatest", is_greatest)
        .filter("is_greatest")
    )

    station_window = Window.partitionBy(*STATION_KEY).orderBy("ts")
    versions_df = _drop_consecutive_duplicates(
        _drop_consecutive_duplicates(states_df, block_window()), station_window
    )
    return versions_df.select(
        *STATION_KEY,
        row_number().over(station_window).alias("version"),
        "state.*",
        col("ts").alias("valid_from"),
        lead("ts").over(station_window).alias("valid_to"),
    )


def roster_changes(records_df: DataFrame) -> DataFrame:
    """Find stations added to or removed from a contract's feed between consecutive UTC days.

    A day with no data for the whole contract is treated as an outage and excluded from comparison.
    """
    station_days_df = materialize(
        get_observations(records_df)
        .select(*STATION_KEY, utc_date("ts").alias("date"))
        .distinct()
    )
    exploded_df = station_days_df.select(
        *STATION_KEY,
        posexplode(array("date", date_add("date", 1))).alias("days_ago", "change_date"),
    )
    is_one_day_only = F.min("days_ago") == F.max("days_ago")
    outages_df = exploded_df.groupBy("contract", "change_date").agg(
        is_one_day_only.alias("outage")
    )
    change_type = when(
        is_one_day_only, when(F.min("days_ago") == 0, "added").otherwise("removed")
    )
    changes_df = (
        exploded_df.groupBy(*STATION_KEY, "change_date")
        .agg(change_type.alias("change"))
        .dropna()
    )
    valid_changes_df = changes_df.join(
        outages_df.filter(~col("outage")), ["contract", "change_date"], "semi"
    )
    return valid_changes_df.select(*changes_df.columns)


def find_closures(records_df: DataFrame) -> DataFrame:
    """Find each run of consecutive polls in which the vendor listed a station as closed.

    Statuses other than 'OPEN' and 'CLOSED' are ignored. If reports with the same timestamp
    conflict, the station counts as open.
    """
    known_status_df = get_observations(
        records_df.filter(col("status").isin("OPEN", "CLOSED"))
    )
    polls_df = known_status_df.groupBy(*STATION_KEY, "ts").agg(
        when(~bool_or(is_open()), True).alias("state")
    )
    return find_state_runs(polls_df).drop("state").withColumnRenamed("n_rows", "polls")


def _drop_consecutive_duplicates(states_df: DataFrame, window: WindowSpec) -> DataFrame:
    is_duplicate = col("state").eqNullSafe(lag("state").over(window))
    return states_df.withColumn("repeats", is_duplicate).filter(~col("repeats"))
