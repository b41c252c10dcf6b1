"""Alerts for stations that stay empty, with state persisted between batches in a keyed table."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, last, lead, lit, when
from pyspark.sql.types import StructType

from dockpulse.functions.times import HALF_HOUR, seconds_between
from dockpulse.operators.latest import deduplicate_by_max
from dockpulse.operators.readings import READING_FIELDS, get_readings
from dockpulse.operators.timeline import explode_day_blocks, block_window
from dockpulse.schemas import STATION_KEY
from dockpulse.sources.files import Folder
from dockpulse.sources.keyed_table import KeyedTable
from dockpulse.sources.loads import Load, append_once
from dockpulse.sources.scratch import cached
from dockpulse.streaming.run import StartedJob, StreamRun

_EVENT_SCHEMA = (
    "contract string, stationcode bigint, ts timestamp, event string, bikes bigint"
)
# Per-station state: the latest reading, the start of its empty run, and the latest alert event.
_ALERT_STATE_SCHEMA = f"{_EVENT_SCHEMA}, empty_since timestamp"


def start_empty_alerts(
    records: DataFrame,
    path: str,
    run: StreamRun,
    *,
    patience_seconds: int = HALF_HOUR,
    restocked_bikes: int = 3,
) -> StartedJob:
    """Raise an alert when a station is empty for ``patience_seconds``, and clear it on restock.

    Events are appended to the Parquet table ``events`` under ``path``. The sibling keyed table
    ``stations`` persists each station's empty run and alert status between batches, and can be
    queried for open alerts. Readings older than a station's latest processed one are ignored.
    """
    spark = records.sparkSession
    events_folder = (Folder(spark, path) / "events").create()
    state_table = KeyedTable(spark, f"{path}/stations")
    state_schema = StructType.fromDDL(_ALERT_STATE_SCHEMA)

    def process_batch(batch_df: DataFrame, load_id: Load) -> None:
        state_df = state_table.read(state_schema)
        unprocessed_df = _filter_unprocessed_readings(state_df, get_readings(batch_df))
        candidates_df = _select_candidate_readings(
            unprocessed_df, patience_seconds, restocked_bikes
        )
        transitions_df = _compute_alert_transitions(
            state_df, candidates_df, patience_seconds, restocked_bikes
        )
        with cached(transitions_df):
            events_df = transitions_df.filter("is_event").select(
                *STATION_KEY, "ts", "event", "bikes"
            )
            # Write events first: they cannot be recomputed once the state has been updated.
            append_once(events_folder, load_id, events_df.write.parquet)
            state_table.merge(
                transitions_df.select(*state_schema.names),
                load_id,
                lambda df: deduplicate_by_max(df, STATION_KEY, ["ts"]),
            )

    # Column pruning does not cross the foreachBatch boundary, so select the columns here.
    projected_df = records.select(*READING_FIELDS)
    return StartedJob(
        run.each_batch(projected_df, process_batch),
        lambda: spark.read.schema(_EVENT_SCHEMA).parquet(events_folder.path),
    )


def _filter_unprocessed_readings(
    state_df: DataFrame, readings_df: DataFrame
) -> DataFrame:
    last_processed_df = state_df.select(*STATION_KEY, col("ts").alias("followed_until"))
    joined_df = readings_df.join(last_processed_df, list(STATION_KEY), "left")
    return joined_df.filter("followed_until IS NULL OR ts > followed_until").drop(
        "followed_until"
    )


def _select_candidate_readings(
    readings_df: DataFrame, patience_seconds: int, restocked_bikes: int
) -> DataFrame:
    """Keep the readings that could change an alert, plus the last one per station and day.

    Candidates are transitions between empty, low and restocked, and the readings of an empty run
    up to the first that reaches ``patience_seconds``. Few rows remain even for the busiest station.
    """
    day_window, bikes = block_window(), col("bikes")
    stock_level = (
        when(bikes == 0, "empty")
        .when(bikes < restocked_bikes, "low")
        .otherwise("restocked")
    )
    prev_empty_seconds = seconds_between(
        F.max("ran_empty_at").over(day_window), lag("ts").over(day_window)
    )
    is_candidate = (
        ~stock_level.eqNullSafe(lag(stock_level).over(day_window))
        | ((bikes == 0) & (prev_empty_seconds < patience_seconds))
        | lead("ts").over(day_window).isNull()
    )
    # Repartition to avoid skew: the join on station key leaves all of a station's days in one task.
    blocks_df = explode_day_blocks(readings_df).repartition(*STATION_KEY, "block")
    with_run_start_df = blocks_df.withColumn(
        "ran_empty_at", _empty_run_start(day_window)
    )
    return (
        with_run_start_df.withColumn("matters", is_candidate)
        .filter("matters")
        .select(*STATION_KEY, "ts", "bikes")
    )


def _compute_alert_transitions(
    state_df: DataFrame,
    readings_df: DataFrame,
    patience_seconds: int,
    restocked_bikes: int,
) -> DataFrame:
    """Return the state after each alert transition and after each station's latest reading."""
    station_window = Window.partitionBy(*STATION_KEY).orderBy("ts")
    is_state_row = col("event").isNotNull()
    is_empty = col("bikes") == 0

    # A union runs in its left side's session; only the batch's has the run's shuffle partitions.
    df = readings_df.unionByName(state_df, allowMissingColumns=True)
    run_start = coalesce("empty_since", _empty_run_start(station_window))
    df = df.withColumn(
        "empty_since", when(is_empty, F.max(run_start).over(station_window))
    )

    status_update = (
        when(is_state_row, col("event"))
        .when(seconds_between("empty_since", "ts") >= patience_seconds, "raised")
        .when(col("bikes") >= restocked_bikes, "cleared")
    )
    alert_status = coalesce(
        last(status_update, ignorenulls=True).over(station_window), lit("cleared")
    )
    df = df.withColumns({"is_fresh": ~is_state_row, "event": alert_status})

    status_changed = col("event") != lag("event", default="cleared").over(
        station_window
    )
    return df.withColumns(
        {
            "is_event": col("is_fresh") & status_changed,
            "is_last": lead("ts").over(station_window).isNull(),
        }
    ).filter(col("is_event") | col("is_last"))


def _empty_run_start(window_spec: WindowSpec) -> Column:
    """Return ``ts`` for the first reading in a run of zero-bike readings, otherwise null."""
    is_empty = col("bikes") == 0
    return when(is_empty & ~lag(is_empty, default=False).over(window_spec), col("ts"))
