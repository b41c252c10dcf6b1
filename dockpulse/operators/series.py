"""Station time series analyses. Every function takes the station readings as input.

Totals that overflow 64 bits become null, so a single extreme count cannot fail a job.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    nullif,
    sequence,
    sort_array,
    sqrt,
    struct,
    timestamp_seconds,
    transform,
    try_add,
    try_divide,
    try_multiply,
    try_sum,
    unix_seconds,
    when,
)

from dockpulse.functions.columns import sum_where
from dockpulse.functions.times import (
    DAY,
    HOUR,
    QUARTER_HOUR,
    period_index,
    period_start,
    seconds_between,
    utc_date,
)
from dockpulse.operators.readings import occupancy_state
from dockpulse.operators.timeline import (
    split_reading_durations,
    explode_day_blocks,
    is_in_own_block,
    boundary_partition_key,
    find_state_runs,
    with_next,
    with_previous,
    block_window,
)
from dockpulse.schemas import STATION_KEY

# Minimum change in bikes between readings that is attributed to a rebalancing truck, not riders.
MIN_REBALANCING_JUMP = 8


def resample_forward_fill(
    readings: DataFrame, step_seconds: int = QUARTER_HOUR, max_age_seconds: int = HOUR
) -> DataFrame:
    """Resample to regular ``mark`` timestamps, forward-filling for up to ``max_age_seconds``.

    Each reading is exploded into the timestamps it covers, so no calendar table is needed.
    """
    fill_start = period_index("ts", step_seconds, step_seconds - 1) * step_seconds
    fill_end = coalesce(
        unix_seconds("next_ts") - 1, unix_seconds("ts") + max_age_seconds
    )
    timestamps = when(
        fill_start <= fill_end, sequence(fill_start, fill_end, lit(step_seconds))
    )
    resampled = with_next(readings, ["ts"], max_age_seconds).withColumn(
        "mark", explode(timestamps)
    )
    return resampled.select(
        *STATION_KEY,
        timestamp_seconds("mark").alias("mark"),
        "bikes",
        "stands",
        (col("mark") - unix_seconds("ts")).alias("age_seconds"),
    )


def fleet_in_use(readings: DataFrame) -> DataFrame:
    """Estimate bikes in use per contract and ``mark`` as daily peak minus current docked bikes."""
    by_timestamp = resample_forward_fill(readings).groupBy("contract", "mark")
    fleet_totals = by_timestamp.agg(
        count("*").alias("stations"),
        try_sum("bikes").alias("docked_bikes"),
        try_sum("stands").alias("free_stands"),
    )
    daily_peak = F.max("docked_bikes").over(
        Window.partitionBy("contract", utc_date("mark"))
    )
    return fleet_totals.withColumn("bikes_away", daily_peak - col("docked_bikes"))


def empty_full_episodes(readings: DataFrame) -> DataFrame:
    """Find runs of consecutive readings in which a station stayed empty or stayed full."""
    empty_or_full = nullif(occupancy_state(), lit("normal"))
    return find_state_runs(
        readings.withColumn("state", empty_or_full)
    ).withColumnRenamed("n_rows", "readings")


def service_level_daily(readings: DataFrame) -> DataFrame:
    """Compute observed, empty and full seconds and time-weighted mean bikes per station-day (UTC)."""
    seconds = col("seconds")
    by_date = split_reading_durations(readings, DAY).groupBy(
        *STATION_KEY, utc_date("period_start").alias("service_date")
    )
    return by_date.agg(
        F.sum(seconds).alias("covered_seconds"),
        sum_where(col("bikes") == 0, seconds).alias("empty_seconds"),
        sum_where(col("stands") == 0, seconds).alias("full_seconds"),
        (F.sum(col("bikes").cast("double") * seconds) / F.sum(seconds)).alias(
            "avg_bikes"
        ),
    )


def hourly_flows(readings: DataFrame) -> DataFrame:
    """Estimate pickups and returns per station and hour from net changes between polls."""
    change = col("change")
    by_hour = _reading_deltas(readings).groupBy(
        *STATION_KEY, "block", period_start("ts", HOUR).alias("hour_start")
    )
    flows = by_hour.agg(
        count("*").alias("n_steps"),
        try_sum(greatest(-change, lit(0))).alias("pickups"),
        try_sum(greatest(change, lit(0))).alias("returns"),
    )
    return flows.withColumn("net_change", col("returns") - col("pickups")).drop("block")


def rebalancing_events(
    readings: DataFrame, min_jump: int = MIN_REBALANCING_JUMP
) -> DataFrame:
    """Infer rebalancing events from jumps in bikes, with the time since the station's last one."""
    jumps = _reading_deltas(readings).filter(F.abs("change") >= min_jump)
    is_block_boundary = (
        lag("ts").over(block_window()).isNull()
        | lead("ts").over(block_window()).isNull()
    )
    events = jumps.withColumns(
        {
            "earlier_today": lag("ts").over(block_window()),
            "seam": boundary_partition_key(is_block_boundary),
        }
    )
    previous_boundary_ts = lag("ts").over(
        Window.partitionBy(*STATION_KEY, "seam").orderBy("ts")
    )
    return events.select(
        *STATION_KEY,
        "ts",
        when(col("change") > 0, "refill").otherwise("removal").alias("kind"),
        col("previous_bikes").alias("bikes_before"),
        col("bikes").alias("bikes_after"),
        seconds_between(coalesce("earlier_today", previous_boundary_ts), "ts").alias(
            "seconds_since_last"
        ),
    )


def recommend_capacity(readings: DataFrame, target_coverage: float = 0.9) -> DataFrame:
    """Recommend the stands and bikes each station needs to operate a day without rebalancing.

    Net rider flow is accumulated from each UTC midnight, excluding rebalancing events. A day is
    covered if the initial stock meets its peak net outflow and the free stands its peak net inflow.
    The recommended stock is the one that needs the fewest stands to cover a ``target_coverage``
    fraction of the station's days. Unmet demand does not appear in the flow, so the result is a
    lower bound for stations that are often empty or full.
    """
    change = col("change")
    net_flow = sum_where(F.abs(change) < MIN_REBALANCING_JUMP, change).over(
        block_window()
    )
    by_day = (
        _reading_deltas(readings)
        .withColumn("net_flow", net_flow)
        .groupBy(*STATION_KEY, "block")
    )
    daily_peaks = by_day.agg(
        greatest(-F.min("net_flow"), lit(0)).alias("fall"),
        greatest(F.max("net_flow"), lit(0)).alias("rise"),
        F.max(try_add("bikes", "stands")).alias("working_stands"),
    )
    stations = daily_peaks.groupBy(*STATION_KEY).agg(
        count("*").alias("days"),
        max_by("working_stands", "block").alias("working_stands"),
        sort_array(collect_list(struct("rise", "fall"))).alias("by_rise"),
    )
    required_days = ceil(F.round(col("days") * target_coverage, 6)).cast("int")

    def build_candidate(stock: Column) -> Column:
        stocked_days = F.filter("by_rise", lambda day: day.fall <= stock)
        stands = stock + get(stocked_days, required_days - 1)["rise"]
        return when(
            stands.isNotNull(), struct(stands.alias("stands"), stock.alias("stock"))
        )

    best_candidate = array_min(
        transform(array_distinct("by_rise.fall"), build_candidate)
    )
    recommendations = stations.withColumn("best", best_candidate).select(
        *STATION_KEY,
        "days",
        "working_stands",
        col("best.stands").alias("stands_needed"),
        col("best.stock").alias("bikes_at_midnight"),
    )
    shortfall = greatest(col("stands_needed") - col("working_stands"), lit(0))
    return recommendations.withColumn("stands_lacking", shortfall)


def rolling_anomalies(
    readings: DataFrame,
    history_seconds: int = 6 * HOUR,
    min_history: int = 12,
    max_z: float = 3,
) -> DataFrame:
    """Find readings more than ``max_z`` standard deviations from the station's rolling mean.

    A sliding window frame is re-aggregated for each row, which is quadratic for a busy station.
    Subtracting two cumulative sums is linear, and exact because the sums are decimals.
    """
    time_window = block_window(unix_seconds("ts"))
    preceding_frame = time_window.rangeBetween(Window.unboundedPreceding, -1)
    expired_frame = time_window.rangeBetween(
        Window.unboundedPreceding, -history_seconds - 1
    )

    def rolling_sum(value: Column) -> Column:
        expired_sum = coalesce(try_sum(value).over(expired_frame), lit(0))
        return try_sum(value).over(preceding_frame) - expired_sum

    bikes_decimal = col("bikes").cast("decimal(19, 0)")
    rolling_totals = explode_day_blocks(
        readings, look_back=history_seconds
    ).withColumns(
        {
            "n_history": rolling_sum(lit(1)),
            "total": rolling_sum(col("bikes")).cast("decimal(19, 0)"),
            "squares": rolling_sum(bikes_decimal * bikes_decimal),
        }
    )
    n, total = col("n_history"), col("total")
    variance_numerator = try_multiply(n, "squares") - total * total
    rolling_stats = rolling_totals.filter(
        is_in_own_block() & (n >= min_history)
    ).select(
        *STATION_KEY,
        "ts",
        "bikes",
        n,
        try_divide(total.cast("double"), n).alias("mean_bikes"),
        sqrt(try_divide(variance_numerator.cast("double"), n * (n - 1))).alias(
            "stddev_bikes"
        ),
    )
    z_score = try_divide(col("bikes") - col("mean_bikes"), "stddev_bikes")
    # Rounding is slow, so short-circuit on the unrounded comparison first.
    is_anomaly = (F.abs("z") > max_z - 1e-6) & (F.round(F.abs("z"), 6) > max_z)
    return rolling_stats.withColumn("z", z_score).filter(is_anomaly)


def _reading_deltas(readings: DataFrame) -> DataFrame:
    """Add the ``change`` in bikes since the previous reading; drop rows without a recent one."""
    change = col("bikes") - col("previous_bikes")
    return (
        with_previous(readings, ["bikes"])
        .withColumn("change", change)
        .dropna(subset="change")
    )
