"""Compute sliding-window means and load stored windows as a typed table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, window

from dockpulse.functions.numbers import to_finite_double
from dockpulse.functions.times import utc_hour
from dockpulse.session import estimate_partitions

# Monitoring window settings and the streaming watermark delay for late rows.
WINDOW_LENGTH = "10 minutes"
WINDOW_SLIDE = "5 minutes"
WINDOWS_PER_ROW = 2
LATENESS = "10 minutes"

MEASURES = ("avg_available_bikes", "avg_available_stands")


def estimate_window_partitions(records: DataFrame) -> int:
    """Estimate the partition count for aggregating a table into monitoring windows.

    Most windows contain one or two rows, so map-side aggregation would only waste memory.
    """
    return estimate_partitions(records.sparkSession, WINDOWS_PER_ROW * records.count())


def sliding_means(
    feed: DataFrame,
    length: str = WINDOW_LENGTH,
    slide: str = WINDOW_SLIDE,
    *,
    tasks: int | None = None,
) -> DataFrame:
    """Average bikes and free stands per window and (stationcode, name), in batch or streaming.

    Windows are epoch-aligned and end-exclusive. Rows with a null ``ts`` are dropped.
    If ``tasks`` is set, rows are repartitioned into that many partitions before aggregation.
    """
    group_keys = ["window", "stationcode", "name"]
    windowed = feed.withColumn("window", window("ts", length, slide))
    if tasks:
        windowed = windowed.repartition(tasks, *group_keys)
    means = windowed.groupBy(*group_keys).agg(
        avg("available_bikes").alias("avg_available_bikes"),
        avg("available_bike_stands").alias("avg_available_stands"),
    )
    return means.withColumnRenamed("window", "time_window")


def normalize_column_names(documents: DataFrame) -> DataFrame:
    """Rename Spark's ``window`` and the store's ``_id`` to their canonical names, if present."""
    return documents.withColumnsRenamed({"window": "time_window", "_id": "object_id"})


def flatten_windows(documents: DataFrame) -> DataFrame:
    """Flatten window bounds and cast measures to finite doubles, keeping any ``object_id``."""
    documents = normalize_column_names(documents)
    measures = [
        to_finite_double(col(name), documents.schema[name].dataType).alias(name)
        for name in MEASURES
    ]
    return documents.select(
        col("time_window.start").cast("timestamp").alias("window_start"),
        col("time_window.end").cast("timestamp").alias("window_end"),
        "stationcode",
        "name",
        *measures,
        *({"object_id"} & set(documents.columns)),
    )


def load_windows(documents: DataFrame, *, keep_id: bool = False) -> DataFrame:
    """Return flattened, typed windows with their UTC start hour for the dashboard."""
    windows = flatten_windows(documents).withColumn("hour", utc_hour("window_start"))
    return windows if keep_id else windows.drop("object_id")
