"""Compute full-history statistics and window means from the lake and write them to the store."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dockpulse.functions.times import utc_date
from dockpulse.operators.clean import clean_feed, clean_table
from dockpulse.operators.stats import (
    add_totals,
    capacity_stats,
    station_stats,
    station_totals,
)
from dockpulse.operators.windows import sliding_means, estimate_window_partitions
from dockpulse.session import side_by_side
from dockpulse.sources.keyed_table import KeyedTable
from dockpulse.sources.lake import read_lake
from dockpulse.sources.loads import Load
from dockpulse.sources.scratch import materialize, scratch_scope
from dockpulse.sources.store import Store

STATION_STATS = "station_stats"
CAPACITY_STATS = "capacity_stats"
BACKFILLED_WINDOWS = "window_means_backfill"


@dataclass(frozen=True)
class StoredStats:
    """The batch job's two output collections, read back from the store."""

    by_station: DataFrame
    capacity: DataFrame


def run_batch(
    spark: SparkSession,
    lake: str,
    store: Store,
    contract: str | None = None,
    *,
    station_collection: str = STATION_STATS,
    capacity_collection: str = CAPACITY_STATS,
    strict: bool = True,
) -> StoredStats:
    """Recompute and overwrite the per-station and global statistics in a single scan of the lake.

    Only the two named collections are written, so contracts can share a store. A line that is not
    exactly one JSON object is treated as an all-null record. A lake written only by this library
    has no such lines and can be read faster with ``strict=False``.
    """
    if station_collection == capacity_collection:
        raise ValueError("The two collections need different names")
    clean_df = clean_table(read_lake(spark, lake, contract, strict=strict))
    with scratch_scope(spark):
        totals_df = materialize(station_totals(clean_df))
        stored_dfs = side_by_side(
            spark,
            lambda: store.overwrite(
                station_stats(totals_df).drop("n_rows"), station_collection
            ),
            lambda: store.overwrite(capacity_stats(totals_df), capacity_collection),
        )
    return StoredStats(*stored_dfs)


def backfill_windows(records_df: DataFrame, store: Store) -> DataFrame:
    """Recompute all windows, including the late rows and open windows the streaming job omits."""
    means_df = sliding_means(
        clean_feed(records_df), tasks=estimate_window_partitions(records_df)
    )
    return store.overwrite(means_df, BACKFILLED_WINDOWS)


def arrival_days(snapshots_df: DataFrame) -> list[date]:
    """Return the distinct UTC ingestion dates of the snapshots in ascending order."""
    return sorted(
        day
        for (day,) in snapshots_df.select(utc_date("landed_at")).distinct().collect()
    )


def merge_arrivals(
    snapshots_df: DataFrame, days: Sequence[date], table: KeyedTable
) -> DataFrame:
    """Merge each UTC ingestion date into the stored totals and return the updated statistics.

    Days already merged are skipped without being read, so pass only completed days. The rest are
    aggregated in a single scan and then merged one at a time. A range filter on ``landed_at``
    skips the files and row groups of earlier days.
    """
    pending_days = sorted(
        {day for day in days if not table.loads.has(Load(day.isoformat()))}
    )
    if pending_days:
        with scratch_scope(snapshots_df.sparkSession):
            daily_totals_df = materialize(
                _compute_daily_totals(snapshots_df, pending_days[0], pending_days[-1])
            )
            for day in pending_days:
                increment_df = daily_totals_df.filter(col("day") == day).drop("day")
                table.merge(increment_df, Load(day.isoformat()), add_totals)
    return station_stats(table.read(station_totals(clean_table(snapshots_df)).schema))


def _compute_daily_totals(
    snapshots_df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    in_range = col("landed_at").between(
        datetime.combine(start_date, time.min, UTC),
        datetime.combine(end_date, time.max, UTC),
    )
    clean_df = clean_table(
        snapshots_df.filter(in_range), utc_date("landed_at").alias("day")
    )
    return station_totals(clean_df, "day")
