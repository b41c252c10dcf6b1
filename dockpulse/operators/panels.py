"""Queries for the dashboard's KPI tiles, charts and lists.

Tiles and charts are computed from partial aggregates (``tallies``): a sum and a count per measure.
These are additive, so a panel gives the same result on individual windows and on the much smaller
output of :func:`merge_partial_aggregates`.

Means are unweighted means of window means and ignore nulls. Rows with a null grouping key are
excluded from that chart, but still count towards the KPIs. Names sort by code point.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    first,
    isnotnull,
    lit,
    row_number,
    try_divide,
)

from dockpulse.functions.numbers import (
    format_percent,
    share_of_total,
    truncate_to_count,
)
from dockpulse.functions.times import HALF_HOUR
from dockpulse.operators.latest import deduplicate_by_max
from dockpulse.operators.numbering import with_row_number
from dockpulse.operators.windows import MEASURES, load_windows, normalize_column_names

# The station list's label for "no filter", and the row limit for each panel.
ALL_STATIONS = "Toutes"
TOP_NAMES = 10
STACKED_NAMES = 20
HEATMAP_NAMES = 15
PREVIEW_ROWS = 500

HOUR_COLUMNS = tuple(f"h{hour:02d}" for hour in range(24))

_MEASURE_COLUMNS = dict(zip(("bikes", "stands"), MEASURES))


def to_partial_aggregates(windows: DataFrame) -> DataFrame:
    """Replace each window's two means with ``<measure>_sum`` and ``<measure>_n`` columns."""
    sum_names = {measure: f"{name}_sum" for name, measure in _MEASURE_COLUMNS.items()}
    count_exprs = {
        f"{name}_n": isnotnull(f"{name}_sum").cast("bigint")
        for name in _MEASURE_COLUMNS
    }
    return windows.withColumnsRenamed(sum_names).withColumns(count_exprs)


def merge_partial_aggregates(tallies: DataFrame, *group_cols: str) -> DataFrame:
    """Sum the partial aggregates by ``group_cols``. Null keys form their own groups."""
    columns = [
        f"{name}_{suffix}" for name in _MEASURE_COLUMNS for suffix in ("sum", "n")
    ]
    return tallies.groupBy(*group_cols).agg(
        *(F.sum(column).alias(column) for column in columns)
    )


def station_options(rows: DataFrame) -> DataFrame:
    """Return the station filter options: ``ALL_STATIONS`` at ``ord`` 0, then the sorted names."""
    names = with_row_number(rows.select("name").dropna().distinct(), "ord", ["name"])
    all_stations_option = rows.sparkSession.range(1, numPartitions=1).select(
        col("id").alias("ord"), lit(ALL_STATIONS).alias("name")
    )
    return all_stations_option.unionByName(names)


def choose_station(rows: DataFrame, station: str) -> DataFrame:
    """Filter rows by exact station name, or return every row for ``ALL_STATIONS``."""
    return rows if station == ALL_STATIONS else rows.filter(col("name") == station)


def kpi_totals(tallies: DataFrame) -> DataFrame:
    """Compute the four KPIs over all stored windows: stations, bikes, stands and bike share."""
    kpis = tallies.agg(
        count_distinct("stationcode").alias("stations"), *_availability_kpis()
    )
    return kpis.withColumn("bike_share_text", format_percent(col("bike_share")))


def kpi_by_station(tallies: DataFrame) -> DataFrame:
    """Precompute the KPIs per station name, so that selecting a station needs no scan."""
    by_name = tallies.dropna(subset="name").groupBy("name")
    return by_name.agg(
        count_distinct("stationcode").alias("stations"), *_availability_kpis()
    )


def kpi_latest(windows: DataFrame, max_age_seconds: int = HALF_HOUR) -> DataFrame:
    """Compute the current KPIs from each station's latest window, excluding stale windows.

    Duplicate windows resolve to the last one written, so ``windows`` must include ``object_id``.
    """
    valid_windows = windows.dropna(subset=["stationcode", "name", "window_start"])
    cutoff = F.max("window_start") - expr(f"INTERVAL {max_age_seconds} SECONDS")
    recent = valid_windows.filter(
        col("window_start") >= valid_windows.agg(cutoff).scalar()
    )
    latest = deduplicate_by_max(
        recent, ["stationcode", "name"], ["window_start", "object_id"]
    )
    return to_partial_aggregates(latest).agg(
        F.max("window_start").alias("as_of"),
        count("*").alias("stations"),
        *_availability_kpis(),
    )


def occupancy_by_time(tallies: DataFrame, *, count_stations: bool = False) -> DataFrame:
    """Return a time series of mean bikes and free stands per window start."""
    extra_aggs = (
        [count_distinct("stationcode").alias("stations")] if count_stations else []
    )
    return (
        tallies.dropna(subset="window_start")
        .groupBy("window_start")
        .agg(*extra_aggs, *_mean_columns())
    )


def top_stations(tallies: DataFrame, limit: int = TOP_NAMES) -> DataFrame:
    """Return the top station names by mean bikes, breaking ties at nine decimals by name."""
    order_by = [F.round("avg_available_bikes", 9).desc_nulls_last(), col("name")]
    top_names = _means_by_name(tallies).orderBy(*order_by).limit(limit)
    rank = row_number().over(Window.orderBy(*order_by))
    return top_names.select(rank.alias("rank"), "name", "avg_available_bikes")


def stacked_long(tallies: DataFrame, limit: int = STACKED_NAMES) -> DataFrame:
    """Unpivot both means of the first ``limit`` names to long format for the stacked bar chart."""
    first_names = _means_by_name(tallies).orderBy("name").limit(limit)
    return first_names.unpivot("name", list(MEASURES), "type", "valeur")


def hourly_tallies(tallies: DataFrame) -> DataFrame:
    """Merge the partial aggregates by station name and hour of day."""
    return merge_partial_aggregates(
        tallies.dropna(subset=["name", "hour"]), "name", "hour"
    )


def heatmap_cells(hourly: DataFrame) -> DataFrame:
    """Return mean bikes and the value count for each :func:`hourly_tallies` row with bike data."""
    return hourly.filter(col("bikes_n") > 0).select(
        "name",
        "hour",
        col("bikes_n").alias("n_docs"),
        try_divide("bikes_sum", "bikes_n").alias("avg_available_bikes"),
    )


def hour_heatmap(tallies: DataFrame, limit: int = HEATMAP_NAMES) -> DataFrame:
    """Pivot mean bikes into all 24 hour columns for the first ``limit`` names that have data."""
    by_hour = (
        heatmap_cells(hourly_tallies(tallies))
        .groupBy("name")
        .pivot("hour", list(range(24)))
    )
    heatmap = by_hour.agg(first("avg_available_bikes")).toDF("name", *HOUR_COLUMNS)
    return heatmap.orderBy("name").limit(limit)


def raw_preview(documents: DataFrame, limit: int = PREVIEW_ROWS) -> DataFrame:
    """Return the earliest stored windows by ``object_id``, or by time if that column is absent.

    Takes the raw documents so that the limit is applied before parsing.
    """
    documents = normalize_column_names(documents)
    has_ids = "object_id" in documents.columns
    order_by = (
        ["object_id"] if has_ids else ["time_window.start", "stationcode", "name"]
    )
    return load_windows(documents.orderBy(*order_by).limit(limit))


def _availability_kpis() -> list[Column]:
    bikes, stands = (
        coalesce(F.sum(f"{name}_sum"), lit(0.0)) for name in _MEASURE_COLUMNS
    )
    return [
        truncate_to_count(bikes).alias("bikes"),
        truncate_to_count(stands).alias("stands"),
        share_of_total(bikes, stands).alias("bike_share"),
    ]


def _mean_columns() -> list[Column]:
    return [
        try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_n")).alias(measure)
        for name, measure in _MEASURE_COLUMNS.items()
    ]


def _means_by_name(tallies: DataFrame) -> DataFrame:
    return tallies.dropna(subset="name").groupBy("name").agg(*_mean_columns())
