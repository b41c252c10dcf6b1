"""Dashboard panel queries over the archived window documents."""

from pyspark.sql import DataFrame, SparkSession

from dockpulse.jobs.dashboard import refresh_dashboard, get_displayed_values
from dockpulse.operators import panels
from dockpulse.operators.windows import load_windows
from dockpulse.plans.sql_terms import STORED_WINDOWS_CTE
from dockpulse.sources.store import create_scratch_store
from dockpulse.sources.tables import read_table

_AVAILABILITY_KPI_COLUMNS = """
  trunc(round(coalesce(sum(avg_available_bikes), 0), 6))::BIGINT AS bikes,
  trunc(round(coalesce(sum(avg_available_stands), 0), 6))::BIGINT AS stands,
  coalesce(sum(avg_available_bikes), 0) / nullif(
    coalesce(sum(avg_available_bikes), 0) + coalesce(sum(avg_available_stands), 0), 0
  ) AS bike_share"""


def dashboard_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored window as a flat, typed row with its hour of day."""
    return _read_windows(spark, data_dir)


LOADED_WINDOWS_SQL = (
    f"WITH {STORED_WINDOWS_CTE} SELECT * EXCLUDE (object_id) FROM windows"
)


def station_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station filter options: the all-stations label, then the sorted names."""
    return panels.station_options(_read_windows(spark, data_dir))


STATION_LIST_SQL = """
SELECT 0::BIGINT AS ord, 'Toutes' AS name
UNION ALL
SELECT row_number() OVER (ORDER BY name), name FROM window_docs WHERE name IS NOT NULL
GROUP BY name"""


def station_filter(
    spark: SparkSession, data_dir: str, station: str = "500 - PARVIS OLMIVANE"
) -> DataFrame:
    """Filter the stored windows by station name."""
    return panels.choose_station(_read_windows(spark, data_dir), station)


ONE_STATION_WINDOWS_SQL = f"{LOADED_WINDOWS_SQL} WHERE name = '500 - PARVIS OLMIVANE'"


def kpi_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the four KPIs over all stored windows."""
    return panels.kpi_totals(_load_partial_aggregates(spark, data_dir))


KPI_TOTALS_SQL = f"""
WITH {STORED_WINDOWS_CTE}
SELECT count(DISTINCT stationcode) AS stations, {_AVAILABILITY_KPI_COLUMNS},
       printf('%.1f%%', 100 * bike_share) AS bike_share_text
FROM windows"""


def kpi_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute current KPIs from the latest window of each recently seen station."""
    return panels.kpi_latest(_read_windows(spark, data_dir, keep_id=True))


KPI_LATEST_SQL = f"""
WITH {STORED_WINDOWS_CTE},
newest AS (
  FROM windows WHERE stationcode IS NOT NULL AND name IS NOT NULL AND window_start IS NOT NULL
  QUALIFY window_start >= max(window_start) OVER () - INTERVAL 30 MINUTE AND row_number() OVER (
    PARTITION BY stationcode, name ORDER BY window_start DESC, object_id DESC) = 1)
SELECT max(window_start) AS as_of, count(*) AS stations, {_AVAILABILITY_KPI_COLUMNS} FROM newest"""


def kpi_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KPIs for each station name."""
    return panels.kpi_by_station(_load_partial_aggregates(spark, data_dir))


KPI_BY_STATION_SQL = f"""
WITH {STORED_WINDOWS_CTE}
SELECT name, count(DISTINCT stationcode) AS stations, {_AVAILABILITY_KPI_COLUMNS}
FROM windows WHERE name IS NOT NULL GROUP BY name"""


def occupancy_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time series of average available bikes and stands."""
    return panels.occupancy_by_time(_load_partial_aggregates(spark, data_dir))


TIME_SERIES_SQL = f"""
WITH {STORED_WINDOWS_CTE}
SELECT window_start, avg(avg_available_bikes) AS avg_available_bikes,
       avg(avg_available_stands) AS avg_available_stands
FROM windows WHERE window_start IS NOT NULL GROUP BY window_start"""


def top_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 station names by average available bikes."""
    return panels.top_stations(_load_partial_aggregates(spark, data_dir))


TOP_NAMES_SQL = f"""
WITH {STORED_WINDOWS_CTE},
means AS (
  SELECT name, avg(avg_available_bikes) AS bikes FROM windows WHERE name IS NOT NULL GROUP BY name)
SELECT (row_number() OVER (ORDER BY round(bikes, 9) DESC NULLS LAST, name))::INTEGER AS rank,
       name, bikes AS avg_available_bikes
FROM means QUALIFY rank <= 10"""


def stacked_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return long-format stacked bar chart data for the first 20 station names."""
    return panels.stacked_long(_load_partial_aggregates(spark, data_dir))


STACKED_BARS_SQL = f"""
WITH {STORED_WINDOWS_CTE},
means AS (
  SELECT name, [avg(avg_available_bikes), avg(avg_available_stands)] AS both_means
  FROM windows WHERE name IS NOT NULL GROUP BY name ORDER BY name LIMIT 20)
SELECT name, unnest(['avg_available_bikes', 'avg_available_stands']) AS type,
       unnest(both_means) AS valeur
FROM means"""


def hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average available bikes by hour of day for the first 15 station names."""
    return panels.hour_heatmap(_load_partial_aggregates(spark, data_dir))


_HOUR_MEANS = ", ".join(
    f"avg(avg_available_bikes) FILTER (hour = {hour}) AS h{hour:02d}"
    for hour in range(24)
)
HEATMAP_SQL = f"""
WITH {STORED_WINDOWS_CTE}
SELECT name, {_HOUR_MEANS} FROM windows
WHERE name IS NOT NULL AND hour IS NOT NULL AND avg_available_bikes IS NOT NULL
GROUP BY name ORDER BY name LIMIT 15"""


def raw_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 500 windows by insertion order."""
    return panels.raw_preview(read_table(spark, data_dir, "window_docs"))


FIRST_WINDOWS_SQL = f"{LOADED_WINDOWS_SQL} ORDER BY object_id LIMIT 500"


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize every panel for all stations and return the displayed values."""
    return get_displayed_values(
        refresh_dashboard(
            read_table(spark, data_dir, "window_docs"), create_scratch_store(spark)
        )
    )


SHOWN_VALUES_SQL = f"""
SELECT panel, measure, name, window_start, hour, value FROM (
  SELECT 'kpi' AS panel, unnest(['stations', 'bikes', 'stands', 'share']) AS measure,
         unnest([stations, bikes, stands, bike_share]) AS value
  FROM ({KPI_TOTALS_SQL})
  UNION ALL BY NAME
  SELECT 'time' AS panel, window_start, unnest(['bikes', 'stands']) AS measure,
         unnest([avg_available_bikes, avg_available_stands]) AS value
  FROM ({TIME_SERIES_SQL})
  UNION ALL BY NAME
  SELECT 'top' AS panel, name, 'bikes' AS measure, avg_available_bikes AS value
  FROM ({TOP_NAMES_SQL})
  UNION ALL BY NAME
  SELECT 'stack' AS panel, name, replace(type, 'avg_available_', '') AS measure, valeur AS value
  FROM ({STACKED_BARS_SQL})
  UNION ALL BY NAME
  SELECT 'heat' AS panel, name, 'bikes' AS measure, heading[2:]::INTEGER AS hour, value
  FROM (UNPIVOT ({HEATMAP_SQL}) ON COLUMNS(* EXCLUDE (name)) INTO NAME heading VALUE value))"""


def _read_windows(
    spark: SparkSession, data_dir: str, *, keep_id: bool = False
) -> DataFrame:
    return load_windows(read_table(spark, data_dir, "window_docs"), keep_id=keep_id)


def _load_partial_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels.to_partial_aggregates(_read_windows(spark, data_dir))
