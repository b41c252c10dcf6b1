"""Streaming jobs that upsert into keyed tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from dockpulse.operators.latest import deduplicate_by_max
from dockpulse.operators.panels import (
    heatmap_cells,
    hourly_tallies,
    to_partial_aggregates,
)
from dockpulse.operators.readings import get_observations
from dockpulse.operators.windows import load_windows
from dockpulse.schemas import STATION_KEY
from dockpulse.sources.keyed_table import KeyedTable
from dockpulse.sources.loads import Load
from dockpulse.sources.scratch import cached
from dockpulse.streaming.run import StartedJob, StreamRun

_LATEST_RECORD_COLUMNS = (
    "ts",
    "last_update",
    "available_bikes",
    "available_bike_stands",
    "status",
    "name",
)


def start_latest_state(records: DataFrame, path: str, run: StreamRun) -> StartedJob:
    """Upsert each station's latest state into the keyed table at ``path``.

    Existing and new rows are deduplicated together, so late or replayed data never reverts state.
    """
    table = KeyedTable(records.sparkSession, path)
    states_df = get_observations(records).select(
        *STATION_KEY,
        "ts",
        "name",
        "status",
        "available_bikes",
        "available_bike_stands",
        "last_update"
    )

    def upsert_batch(batch_df: DataFrame, load_id: Load) -> None:
        table.merge(
            batch_df,
            load_id,
            lambda df: deduplicate_by_max(df, STATION_KEY, _LATEST_RECORD_COLUMNS),
        )

    return StartedJob(
        run.each_batch(states_df, upsert_batch), lambda: table.read(states_df.schema)
    )


def start_heatmap_cells(
    documents_df: DataFrame, path: str, run: StreamRun
) -> StartedJob:
    """Incrementally update the heatmap for all station names in the keyed table at ``path``.

    Each batch of window documents is merged into the stored aggregates exactly once, and only
    the affected hours of day are rewritten. Late documents are never dropped.
    """
    table = KeyedTable(documents_df.sparkSession, path)
    partial_aggs_df = to_partial_aggregates(load_windows(documents_df))

    def upsert_batch(batch_df: DataFrame, load_id: Load) -> None:
        with cached(hourly_tallies(batch_df)) as updates_df:
            table.merge(updates_df, load_id, hourly_tallies, shard=col("hour"))

    return StartedJob(
        run.each_batch(partial_aggs_df, upsert_batch),
        lambda: heatmap_cells(table.read(hourly_tallies(partial_aggs_df).schema)),
    )
