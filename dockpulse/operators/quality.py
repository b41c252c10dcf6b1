"""Reports on feed data quality and station equipment health."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_diff,
    explode,
    floor,
    greatest,
    lag,
    lit,
    max_by,
    unix_micros,
    unix_millis,
    when,
)

from dockpulse.functions.columns import sum_where
from dockpulse.functions.geo import is_valid_position
from dockpulse.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    QUARTER_HOUR,
    period_index,
    period_start,
    seconds_between,
    utc_date,
    with_poll_time,
)
from dockpulse.operators.readings import (
    has_capacity,
    has_counts,
    is_open,
    get_observations,
)
from dockpulse.operators.timeline import MAX_STEP_SECONDS
from dockpulse.schemas import STATION_KEY
from dockpulse.sources.scratch import materialize

POLL_INTERVAL_SECONDS = QUARTER_HOUR
CANDIDATE_DELAYS_MINUTES = (0, 10, 30, 60, 360, 1440)

# Upper bound on the skew between two healthy clocks.
MAX_CLOCK_LEAD = 5 * MINUTE

# A smaller last_update is a placeholder or is in seconds instead of milliseconds.
MIN_EPOCH_MILLIS = 1_000_000_000_000


def count_faults(snapshots: DataFrame) -> DataFrame:
    """Count the snapshots that fail each quality check, per contract and arrival date."""
    checks = {
        "no_number": col("number").isNotNull(),
        "no_name": col("name") != "",
        "bad_time": col("ts").isNotNull(),
        "bad_capacity": has_capacity(),
        "bad_count": has_counts(),
        "over_capacity": coalesce(_unusable_stands() >= 0, lit(True)),
        "bad_position": is_valid_position(col("position")),
        "bad_status": col("status").isin("OPEN", "CLOSED"),
    }
    fault_counts = [
        count_if(~check.eqNullSafe(True)).alias(name) for name, check in checks.items()
    ]
    by_day = with_poll_time(snapshots).groupBy(
        "contract", utc_date("landed_at").alias("landed_date")
    )
    return by_day.agg(count("*").alias("n_rows"), *fault_counts)


def find_poll_gaps(
    records: DataFrame, threshold_seconds: int = MAX_STEP_SECONDS
) -> DataFrame:
    """Find gaps in each station's polling and flag those that match a contract-wide outage.

    A gap cannot fit inside a time slot as long as the threshold, so only each slot's first and
    last poll are kept. This bounds the rows per station and day regardless of polling frequency.
    """
    by_slot = get_observations(records).groupBy(
        *STATION_KEY, period_index("ts", threshold_seconds).alias("slot")
    )
    station_slots = materialize(
        by_slot.agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    )
    contract_slots = station_slots.groupBy("contract", "slot").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
    gap_seconds = seconds_between("gap_start", "gap_end")

    def find_gaps(slots: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        previous_ts = lag("last").over(Window.partitionBy(*key_cols).orderBy("slot"))
        bounds = slots.select(
            *key_cols, previous_ts.alias("gap_start"), col("first").alias("gap_end")
        )
        return bounds.filter(gap_seconds > threshold_seconds)

    # A station's polls are a subset of its contract's, so a shared gap has identical bounds.
    outages = find_gaps(contract_slots, ["contract"]).withColumn("outage", lit(True))
    gaps = find_gaps(station_slots, STATION_KEY).join(
        outages, ["contract", "gap_start", "gap_end"], "left"
    )
    return gaps.select(
        *STATION_KEY,
        "gap_start",
        "gap_end",
        gap_seconds.alias("gap_seconds"),
        (floor(gap_seconds / POLL_INTERVAL_SECONDS) - 1).alias("missed_polls"),
        col("outage").isNotNull().alias("whole_contract"),
    )


def lateness_report(
    snapshots: DataFrame, delays_minutes: Sequence[int] = CANDIDATE_DELAYS_MINUTES
) -> DataFrame:
    """Count the rows that would be late, per contract and candidate watermark delay.

    Lateness is how far a row's ``ts`` lags the maximum ``ts`` of earlier arrivals. That running
    maximum is computed within each arrival minute and then across the per-minute maxima, so no
    task sorts all of a contract's rows.
    """
    events = with_poll_time(snapshots).dropna(subset="ts")
    events = events.withColumn("minute", period_index("landed_at", MINUTE))

    def max_preceding_ts(partition_cols: Sequence[str], order_by: Column) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(order_by)
        return F.max("ts").over(window.rangeBetween(Window.unboundedPreceding, -1))

    arrivals = materialize(
        events.groupBy("contract", "minute", "landed_at", "ts").count()
    )
    minute_maxima = arrivals.groupBy("contract", "minute").agg(F.max("ts").alias("ts"))
    preceding_maxima = minute_maxima.select(
        "contract",
        "minute",
        max_preceding_ts(["contract"], col("minute")).alias("carried"),
    )
    max_ts_in_minute = max_preceding_ts(
        ["contract", "minute"], unix_micros("landed_at")
    )
    running_max_ts = greatest("carried", max_ts_in_minute)
    with_lateness = arrivals.join(preceding_maxima, ["contract", "minute"]).select(
        "contract", "count", seconds_between("ts", running_max_ts).alias("lateness")
    )

    is_late = col("lateness") > col("delay_minutes") * MINUTE
    with_delays = with_lateness.withColumn(
        "delay_minutes", explode(lit(list(delays_minutes)))
    )
    counts = with_delays.groupBy("contract", "delay_minutes").agg(
        F.sum("count").alias("n_rows"),
        sum_where(is_late, col("count")).alias("late_rows"),
    )
    return counts.withColumn("late_share", col("late_rows") / col("n_rows"))


def find_clock_faults(
    snapshots: DataFrame,
    max_lead_seconds: int = MAX_CLOCK_LEAD,
    max_lag_seconds: int = 30 * DAY,
) -> DataFrame:
    """Count the rows with implausible poll timestamps, per contract, arrival hour and fault.

    A clock is 'ahead' if its timestamps are later than the arrival time, which advances a stream's
    watermark and makes all valid rows late. It is 'reset' if its timestamps are too old for any
    ingestion delay. ``offset_seconds`` is the ``ts - landed_at`` with the largest magnitude.
    """
    offset = seconds_between("landed_at", "ts")
    fault = when(offset > max_lead_seconds, "ahead").when(
        offset < -max_lag_seconds, "reset"
    )
    faulty = with_poll_time(snapshots).withColumn("fault", fault).dropna(subset="fault")
    hour = period_start("landed_at", HOUR).alias("hour_start")
    return faulty.groupBy("contract", hour, "fault").agg(
        count("*").alias("n_rows"),
        count_distinct("number").alias("stations"),
        max_by(offset, F.abs(offset)).alias("offset_seconds"),
    )


def drop_future_timestamps(
    snapshots: DataFrame, max_lead_seconds: int = MAX_CLOCK_LEAD
) -> DataFrame:
    """Drop rows timestamped too far ahead of their arrival. An optional watermark safeguard."""
    is_future = seconds_between("landed_at", "ts") > max_lead_seconds
    return with_poll_time(snapshots).filter(~is_future.eqNullSafe(True)).drop("ts")


def find_stale_terminals(
    records: DataFrame, stale_after_seconds: int = 2 * HOUR
) -> DataFrame:
    """Summarize the polls that returned a stale report, per station and ``last_update``."""
    last_update = col("last_update")
    is_stale = (last_update >= MIN_EPOCH_MILLIS) & (
        unix_millis("ts") - stale_after_seconds * 1000 > last_update
    )
    by_report = (
        get_observations(records).filter(is_stale).groupBy(*STATION_KEY, "last_update")
    )
    stale_periods = by_report.agg(
        F.min("ts").alias("first_stale_ts"),
        F.max("ts").alias("last_stale_ts"),
        count_distinct("ts").alias("stale_polls"),
    )
    age_seconds = floor((unix_millis("last_stale_ts") - last_update) / 1000)
    return stale_periods.withColumn("max_age_seconds", age_seconds)


def out_of_service_stands(records: DataFrame) -> DataFrame:
    """Find station-days with unusable stands in every valid reading, and count consecutive days."""
    valid_records = records.filter(is_open() & has_capacity() & has_counts())
    observations = (
        get_observations(valid_records)
        .withColumn("lost", _unusable_stands())
        .filter(col("lost") >= 0)
    )
    daily_stats = observations.groupBy(
        *STATION_KEY, utc_date("ts").alias("poll_date")
    ).agg(F.min("lost").cast("bigint").alias("min_lost"), avg("lost").alias("avg_lost"))
    station_window = Window.partitionBy(*STATION_KEY).orderBy("poll_date")
    is_consecutive = date_diff(
        "poll_date", lag("poll_date").over(station_window)
    ).eqNullSafe(1)
    streaks = daily_stats.filter(col("min_lost") > 0).withColumn(
        "began", when(~is_consecutive, col("poll_date"))
    )
    streak_days = date_diff("poll_date", F.max("began").over(station_window)) + 1
    return streaks.withColumn("days_running", streak_days).drop("began")


def _unusable_stands() -> Column:
    """Count stands that are neither free nor occupied, as a double so outliers cannot overflow."""
    capacity = col("bike_stands").cast("double")
    return capacity - col("available_bikes") - col("available_bike_stands")
