"""Reconciliation of streaming window aggregates against batch results over all rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count_if,
    expr,
    lit,
    struct,
    when,
    window,
)

from dockpulse.functions.times import MINUTE, period_index, utc_date, with_poll_time
from dockpulse.operators.windows import (
    LATENESS,
    WINDOW_LENGTH,
    WINDOW_SLIDE,
    estimate_window_partitions,
)
from dockpulse.sources.scratch import materialize

AUDIT_STATUSES = ("exact", "skewed", "missing", "open")


def simulate_streaming_windows(
    snapshots_df: DataFrame,
    trigger_seconds: int = MINUTE,
    watermark_delay: str = LATENESS,
) -> DataFrame:
    """Compute the batch result and the simulated streaming result for every sliding window.

    A micro-batch runs every ``trigger_seconds``. A row is dropped from any window that ended
    ``watermark_delay`` or more before the latest poll of earlier batches. ``truth`` (batch) and
    ``stored`` (streaming) hold the mean ``bikes`` and ``stands``; ``stored`` is null if all rows
    arrived late, or if the window ``is_open`` after the last batch.
    """
    timestamped_df = with_poll_time(
        snapshots_df.withColumnRenamed("number", "stationcode")
    ).dropna(subset="ts")
    batched_df = timestamped_df.withColumn(
        "batch", period_index("landed_at", trigger_seconds)
    )
    # One row per batch, so the unpartitioned window scales with time range, not station count.
    batch_watermark = F.max("ts") - expr(f"INTERVAL {watermark_delay}")
    batch_watermarks_df = batched_df.groupBy("batch").agg(batch_watermark.alias("mark"))
    preceding_window = Window.orderBy("batch").rowsBetween(
        Window.unboundedPreceding, -1
    )
    watermarks_df = batch_watermarks_df.select(
        "batch",
        F.max("mark").over(preceding_window).alias("watermark"),
        F.max("mark").over(Window.partitionBy()).alias("last_watermark"),
    )
    windowed_df = batched_df.join(materialize(watermarks_df), "batch").withColumn(
        "window", window("ts", WINDOW_LENGTH, WINDOW_SLIDE)
    )
    window_end = col("window.end")
    flagged_df = windowed_df.withColumns(
        {
            "window_start": col("window.start"),
            "in_time": col("watermark").isNull() | (window_end > col("watermark")),
            "ends_later": window_end > col("last_watermark"),
        }
    )
    group_key = ["window_start", "stationcode", "name"]
    is_on_time = col("in_time")
    is_open = bool_or("ends_later")
    return (
        flagged_df.repartition(estimate_window_partitions(snapshots_df), *group_key)
        .groupBy(*group_key)
        .agg(
            _conditional_means(lit(True)).alias("truth"),
            when(bool_or(is_on_time) & ~is_open, _conditional_means(is_on_time)).alias(
                "stored"
            ),
            is_open.alias("is_open"),
        )
    )


def audit_windows(windows_df: DataFrame) -> DataFrame:
    """Count the windows from :func:`simulate_streaming_windows` by UTC date and audit status.

    A window is ``exact``, ``skewed`` (closed before some of its rows arrived), ``missing``
    (all rows arrived late) or still ``open``. ``worst_error`` is the maximum absolute error
    in mean bikes.
    """
    status = (
        when(col("is_open"), "open")
        .when(col("stored").isNull(), "missing")
        .when(col("stored") == col("truth"), "exact")
        .otherwise("skewed")
    )
    return windows_df.groupBy(utc_date("window_start").alias("window_date")).agg(
        *(count_if(status == name).alias(name) for name in AUDIT_STATUSES),
        F.max(F.abs(col("stored.bikes") - col("truth.bikes"))).alias("worst_error"),
    )


def _conditional_means(condition: Column) -> Column:
    return struct(
        avg(when(condition, col("available_bikes"))).alias("bikes"),
        avg(when(condition, col("available_bike_stands"))).alias("stands"),
    )
