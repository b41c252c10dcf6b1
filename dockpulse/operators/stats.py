"""Capacity and availability statistics.

Both are derived from one table of per-station totals. The totals are mergeable, so the lake is
scanned once for both, and each day's data can be added incrementally without rereading history.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide

_GROUP_KEY = ("stationcode", "name")
_MEASURES = {
    "capacity": "capacity",
    "bikes": "available_bikes",
    "stands": "available_bike_stands",
}
_ADDITIVE_COLUMNS = (
    "n_rows",
    *(f"{measure}_{suffix}" for measure in _MEASURES for suffix in ("sum", "n")),
)


def station_totals(clean_records: DataFrame, *also_by: str) -> DataFrame:
    """Compute sums, counts and capacity range per (stationcode, name), including null keys."""
    totals = [count("*").alias("n_rows")]
    for measure, column in _MEASURES.items():
        totals.append(F.sum(col(column).cast("double")).alias(f"{measure}_sum"))
        totals.append(count(column).alias(f"{measure}_n"))
    return clean_records.groupBy(*_GROUP_KEY, *also_by).agg(
        F.min("capacity").alias("min_capacity"),
        F.max("capacity").alias("max_capacity"),
        *totals,
    )


def add_totals(totals: DataFrame, *also_by: str) -> DataFrame:
    """Merge the totals of several loads into one row per station."""
    return totals.groupBy(*_GROUP_KEY, *also_by).agg(*_merge_expressions())


def station_stats(totals: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return each station's maximum capacity, mean availability, row count and ``extra_cols``."""
    return totals.select(
        *_GROUP_KEY,
        "max_capacity",
        _mean("bikes").alias("avg_available_bikes"),
        _mean("stands").alias("avg_available_stands"),
        "n_rows",
        *extra_cols,
    )


def capacity_stats(totals: DataFrame) -> DataFrame:
    """Return one row with the mean, min and max capacity over all rows, not over stations."""
    return totals.agg(*_merge_expressions()).select(
        _mean("capacity").alias("moyenne_capacity"), "min_capacity", "max_capacity"
    )


def _merge_expressions() -> list[Column]:
    return [
        F.min("min_capacity").alias("min_capacity"),
        F.max("max_capacity").alias("max_capacity"),
        *(F.sum(column).alias(column) for column in _ADDITIVE_COLUMNS),
    ]


def _mean(measure: str) -> Column:
    return try_divide(f"{measure}_sum", f"{measure}_n")
