"""Lag and lead operations on station readings that avoid sorting a full history in one task.

Readings are partitioned into blocks by station and UTC day. A block holds at most one row per
second, regardless of station activity or history length. Rows near midnight are replicated to the
adjacent block, so every row has its full look-back or look-ahead range after a single shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    sequence,
    timestamp_seconds,
    unix_seconds,
    when,
)

from dockpulse.functions.times import DAY, HALF_HOUR, period_index, seconds_between
from dockpulse.schemas import STATION_KEY

# Two poll intervals: a longer gap between readings is treated as missing data.
MAX_STEP_SECONDS = HALF_HOUR


def explode_day_blocks(
    df: DataFrame, *, look_back: int = 0, look_ahead: int = 0
) -> DataFrame:
    """Add ``block``, emitting each row for its own day and each day whose range includes it."""
    blocks = sequence(
        period_index("ts", DAY, -look_ahead), period_index("ts", DAY, look_back)
    )
    return df.withColumn("block", explode(blocks))


def is_in_own_block() -> Column:
    """Return true for a row in its own day's block and false for a replicated copy."""
    return col("block") == period_index("ts", DAY)


def block_window(order_by: Column | str = "ts") -> WindowSpec:
    """Return a window partitioned by station and block, ordered by time by default."""
    return Window.partitionBy(*STATION_KEY, "block").orderBy(order_by)


def boundary_partition_key(is_boundary: Column) -> Column:
    """Return a partition key that is null for block boundary rows and ``block`` otherwise.

    A station's boundary rows share one partition, so a window can propagate values across any
    number of days using only two rows per day.
    """
    return when(~is_boundary, col("block"))


def with_previous(
    readings: DataFrame, columns: Sequence[str], max_gap_seconds: int = MAX_STEP_SECONDS
) -> DataFrame:
    """Add ``previous_<column>`` from the station's previous reading; null beyond the max gap."""
    window = block_window()
    is_within_gap = seconds_between(lag("ts").over(window), "ts") <= max_gap_seconds
    lag_columns = {
        f"previous_{name}": when(is_within_gap, lag(name).over(window))
        for name in columns
    }
    return (
        explode_day_blocks(readings, look_back=max_gap_seconds)
        .withColumns(lag_columns)
        .filter(is_in_own_block())
    )


def with_next(
    readings: DataFrame, columns: Sequence[str], max_gap_seconds: int = MAX_STEP_SECONDS
) -> DataFrame:
    """Add ``next_<column>`` from the station's next reading; null beyond the max gap."""
    window = block_window()
    is_within_gap = seconds_between("ts", lead("ts").over(window)) <= max_gap_seconds
    lead_columns = {
        f"next_{name}": when(is_within_gap, lead(name).over(window)) for name in columns
    }
    return (
        explode_day_blocks(readings, look_ahead=max_gap_seconds)
        .withColumns(lead_columns)
        .filter(is_in_own_block())
    )


def find_state_runs(states: DataFrame) -> DataFrame:
    """Find each station's runs of consecutive rows with the same non-null ``state``.

    Expects one row per station and ``ts``. Runs are detected per day (gaps and islands), and only
    the segments at day boundaries are then merged.
    """
    is_run_start = ~col("state").eqNullSafe(col("previous_state"))
    run_rows = with_previous(states, ["state"]).dropna(subset="state")
    # start_ts stays null for a segment that continues from the previous day.
    start_ts = F.max(when(is_run_start, col("ts"))).over(block_window())
    segments = (
        run_rows.withColumn("start_ts", start_ts)
        .groupBy(*STATION_KEY, "block", "start_ts", "state")
        .agg(F.max("ts").alias("end_ts"), count("*").alias("n_rows"))
    )

    may_continue = period_index("end_ts", DAY, MAX_STEP_SECONDS) > col("block")
    boundary_window = Window.partitionBy(*STATION_KEY, "seam").orderBy("end_ts")
    filled = segments.withColumn(
        "seam", boundary_partition_key(col("start_ts").isNull() | may_continue)
    ).withColumn("start_ts", F.max("start_ts").over(boundary_window))
    runs = filled.groupBy(*STATION_KEY, "seam", "start_ts", "state").agg(
        F.max("end_ts").alias("end_ts"), F.sum("n_rows").alias("n_rows")
    )
    seconds = seconds_between("start_ts", "end_ts").alias("seconds")
    return runs.select(*STATION_KEY, "start_ts", "end_ts", "state", seconds, "n_rows")


def split_reading_durations(readings: DataFrame, period_seconds: int) -> DataFrame:
    """Split each reading's validity interval into clock-aligned periods of ``period_seconds``.

    A reading is valid until the next one, for at most ``MAX_STEP_SECONDS``. Returns one row per
    segment with ``period_start``, ``seconds``, and the reading's ``next_ts`` and ``next_bikes``.
    """
    start = unix_seconds("ts")
    end = coalesce(unix_seconds("next_ts"), start + MAX_STEP_SECONDS)
    periods = sequence(
        period_index("ts", period_seconds) * period_seconds,
        end - 1,
        lit(period_seconds),
    )
    segments = with_next(readings, ["ts", "bikes"]).withColumn(
        "period_start", explode(periods)
    )
    period_start = col("period_start")
    return segments.withColumns(
        {
            "seconds": least(end, period_start + period_seconds)
            - greatest(start, period_start),
            "period_start": timestamp_seconds(period_start),
        }
    )
