"""Availability and usage over time, from all archived snapshots."""

from pyspark.sql import DataFrame, SparkSession

from dockpulse.operators import availability, series
from dockpulse.operators.readings import get_readings
from dockpulse.operators.trips import reconcile_flows
from dockpulse.plans import sql_terms as sql
from dockpulse.sources.tables import read_snapshots, read_table

_READING_DELTAS_CTE = f"""
steps AS (
  SELECT *, lag(bikes) OVER station AS bikes_before, bikes - bikes_before AS change FROM readings
  {sql.STATION_WINDOW} QUALIFY ts <= lag(ts) OVER station + INTERVAL 30 MINUTE)"""


def availability_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up availability by day, contract and region, with a grand total."""
    cities = read_table(spark, data_dir, "city_contracts")
    return availability.regional_rollup(read_snapshots(spark, data_dir), cities)


REGIONAL_ROLLUP_SQL = f"""
WITH {sql.SNAPSHOTS_CTE},
used AS (
  SELECT coalesce(region_name, 'unknown') AS region_name, contract, ts::DATE AS poll_date,
         (contract, stationcode) AS station, available_bikes, available_bike_stands
  FROM sightings LEFT JOIN city_contracts USING (contract)
  WHERE available_bikes >= 0 AND available_bike_stands >= 0)
SELECT CASE grouping(region_name, contract, poll_date) WHEN 0 THEN 'day' WHEN 1 THEN 'contract'
            WHEN 3 THEN 'region' ELSE 'all' END AS level,
       region_name, contract, poll_date, count(*) AS n_rows, count(DISTINCT station) AS stations,
       avg(available_bikes) AS avg_available_bikes,
       sum(available_bikes) / nullif(sum(available_bikes) + sum(available_bike_stands), 0)
         AS bike_share
FROM used GROUP BY ROLLUP (region_name, contract, poll_date) HAVING count(*) > 0"""


def local_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's availability by local hour, split into weekdays and weekends."""
    cities = read_table(spark, data_dir, "city_contracts")
    return availability.local_hour_profile(_load_readings(spark, data_dir), cities)


LOCAL_HOURS_SQL = f"""
WITH {sql.READINGS_CTE},
zones AS (FROM city_contracts WHERE time_zone IN (SELECT name FROM pg_timezone_names())),
local AS (
  SELECT *, timezone(coalesce(time_zone, 'UTC'), timezone('UTC', ts)) AS wall_clock
  FROM readings LEFT JOIN zones USING (contract))
SELECT contract, stationcode, if(isodow(wall_clock) >= 6, 'weekend', 'weekday') AS day_type,
       hour(wall_clock)::INTEGER AS local_hour, count(*) AS readings, avg(bikes) AS avg_bikes,
       avg(stands) AS avg_stands, avg((bikes = 0)::INTEGER) AS empty_share
FROM local GROUP BY ALL"""


def availability_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles and the standard deviation of available bikes per station."""
    return availability.bike_percentiles(read_snapshots(spark, data_dir))


BIKE_PERCENTILES_SQL = """
SELECT contract, number AS stationcode, count(*) AS n_rows,
       quantile_cont(available_bikes, 0.1) AS p10, quantile_cont(available_bikes, 0.5) AS p50,
       quantile_cont(available_bikes, 0.9) AS p90, stddev_samp(available_bikes) AS stddev_bikes
FROM station_snapshots WHERE number IS NOT NULL AND available_bikes >= 0 GROUP BY ALL"""


def top_stations_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contract's daily top ten stations by mean bikes, with the previous day's rank."""
    return availability.top_stations_daily(_load_readings(spark, data_dir))


DAILY_LEADERS_SQL = f"""
WITH {sql.READINGS_CTE},
means AS (
  SELECT contract, ts::DATE AS poll_date, stationcode, avg(bikes) AS avg_bikes
  FROM readings GROUP BY ALL),
ranked AS (
  SELECT *, (row_number() OVER (
    PARTITION BY contract, poll_date ORDER BY round(avg_bikes, 9) DESC, stationcode))::INTEGER
    AS rank
  FROM means)
SELECT t.contract, t.poll_date, t.rank, t.stationcode, t.avg_bikes, y.rank AS previous_rank
FROM ranked t LEFT JOIN ranked y
  ON y.contract = t.contract AND y.stationcode = t.stationcode AND y.poll_date = t.poll_date - 1
WHERE t.rank <= 10"""


def map_cell_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly station and bike counts on a map grid at three zoom levels."""
    return availability.map_cells(read_snapshots(spark, data_dir))


MAP_CELLS_SQL = f"""
WITH {sql.SNAPSHOTS_CTE},
means AS (
  SELECT cells_per_degree, floor(lat * cells_per_degree)::INTEGER AS cell_y,
         floor(lng * cells_per_degree)::INTEGER AS cell_x, date_trunc('hour', ts) AS hour_start,
         contract, stationcode, avg(available_bikes) AS mean_bikes
  FROM (SELECT *, unnest([16, 64, 256]) AS cells_per_degree FROM sightings
        WHERE available_bikes >= 0 AND {sql.VALID_POSITION})
  GROUP BY ALL)
SELECT cells_per_degree, cell_y, cell_x, hour_start, count(*) AS stations, sum(mean_bikes) AS bikes
FROM means GROUP BY ALL"""


def station_grid_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each station to 15-minute intervals, forward-filling for up to an hour."""
    return series.resample_forward_fill(_load_readings(spark, data_dir))


QUARTER_HOUR_GRID_SQL = f"""
WITH {sql.READINGS_CTE}
SELECT contract, stationcode, mark, bikes, stands, date_diff('second', ts, mark) AS age_seconds
FROM (SELECT *, time_bucket(INTERVAL 15 MINUTE, ts) + to_minutes(15 * unnest(range(5))) AS mark
      FROM readings)
WHERE age_seconds BETWEEN 0 AND 3600
QUALIFY ts = max(ts) OVER (PARTITION BY contract, stationcode, mark)"""


def fleet_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count docked bikes and estimate bikes in use per contract every 15 minutes."""
    return series.fleet_in_use(_load_readings(spark, data_dir))


DOCKED_FLEET_SQL = f"""
SELECT *, max(docked_bikes) OVER (PARTITION BY contract, mark::DATE) - docked_bikes AS bikes_away
FROM (SELECT contract, mark, count(*) AS stations, sum(bikes)::BIGINT AS docked_bikes,
             sum(stands)::BIGINT AS free_stands
      FROM ({QUARTER_HOUR_GRID_SQL}) GROUP BY ALL)"""


def empty_full_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the intervals in which an open station had no bikes or no free stands."""
    return series.empty_full_episodes(_load_readings(spark, data_dir))


EPISODES_SQL = f"""
WITH {sql.READINGS_CTE},
stated AS (
  SELECT *, CASE WHEN bikes = 0 THEN 'empty' WHEN stands = 0 THEN 'full' ELSE 'normal' END AS state
  FROM readings),
marked AS (
  SELECT *, (state = lag(state) OVER station
             AND ts <= lag(ts) OVER station + INTERVAL 30 MINUTE) IS NOT TRUE AS opens
  FROM stated {sql.STATION_WINDOW}),
runs AS (SELECT *, count_if(opens) OVER station AS run FROM marked {sql.STATION_WINDOW})
SELECT contract, stationcode, min(ts) AS start_ts, max(ts) AS end_ts, state,
       date_diff('second', min(ts), max(ts)) AS seconds, count(*) AS readings
FROM runs WHERE state <> 'normal' GROUP BY contract, stationcode, run, state"""


def service_level_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how long each station was observed, empty and full per day."""
    return series.service_level_daily(_load_readings(spark, data_dir))


SERVICE_LEVEL_SQL = f"""
WITH {sql.READINGS_CTE},
spans AS (
  SELECT *, least(lead(ts) OVER station, ts + INTERVAL 30 MINUTE) AS until
  FROM readings {sql.STATION_WINDOW}),
pieces AS (
  SELECT *, date_diff('second', greatest(ts, service_date), least(until, service_date + 1)) AS held
  FROM (SELECT *, ts::DATE + unnest([0, 1]) AS service_date FROM spans))
SELECT contract, stationcode, service_date, sum(held)::BIGINT AS covered_seconds,
       sum(if(bikes = 0, held, 0))::BIGINT AS empty_seconds,
       sum(if(stands = 0, held, 0))::BIGINT AS full_seconds,
       sum(bikes::DOUBLE * held) / sum(held) AS avg_bikes
FROM pieces WHERE held > 0 GROUP BY ALL"""


def station_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly pickups and returns per station from the changes between polls."""
    return series.hourly_flows(_load_readings(spark, data_dir))


HOURLY_FLOWS_SQL = f"""
WITH {sql.READINGS_CTE}, {_READING_DELTAS_CTE}
SELECT contract, stationcode, date_trunc('hour', ts) AS hour_start, count(*) AS n_steps,
       sum(greatest(-change, 0))::BIGINT AS pickups, sum(greatest(change, 0))::BIGINT AS "returns",
       sum(change)::BIGINT AS net_change
FROM steps GROUP BY ALL"""


def rebalancing_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely truck visits and compute the time since the previous visit."""
    return series.rebalancing_events(_load_readings(spark, data_dir))


TRUCK_VISITS_SQL = f"""
WITH {sql.READINGS_CTE}, {_READING_DELTAS_CTE}
SELECT contract, stationcode, ts, if(change > 0, 'refill', 'removal') AS kind, bikes_before,
       bikes AS bikes_after, date_diff('second', lag(ts) OVER station, ts) AS seconds_since_last
FROM steps WHERE abs(change) >= 8 {sql.STATION_WINDOW}"""


def station_capacity_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the stands and bikes each station needs to avoid rebalancing on 90% of days."""
    return series.recommend_capacity(_load_readings(spark, data_dir))


CAPACITY_ADVICE_SQL = f"""
WITH {sql.READINGS_CTE}, {_READING_DELTAS_CTE},
flows AS (
  SELECT *, sum(if(abs(change) < 8, change, 0)) OVER (
    PARTITION BY contract, stationcode, ts::DATE ORDER BY ts) AS net_flow
  FROM steps),
daily AS (
  SELECT contract, stationcode, ts::DATE AS day, -least(min(net_flow), 0) AS fall,
         greatest(max(net_flow), 0) AS rise, max(bikes + stands) AS room
  FROM flows GROUP BY contract, stationcode, day),
choices AS (
  SELECT DISTINCT contract, stationcode, a.fall AS stock, a.fall + b.rise AS stands
  FROM daily a JOIN daily b USING (contract, stationcode))
SELECT contract, stationcode, count(*) AS days, arg_max(room, day) AS working_stands,
       stands::BIGINT AS stands_needed, stock::BIGINT AS bikes_at_midnight,
       greatest(stands_needed - working_stands, 0) AS stands_lacking
FROM choices JOIN daily USING (contract, stationcode) GROUP BY contract, stationcode, stands, stock
HAVING 10 * count_if(stock >= fall AND stock + rise <= stands) >= 9 * count(*)
QUALIFY row_number() OVER (PARTITION BY contract, stationcode ORDER BY stands, stock) = 1"""


def flow_log_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile polls with the trip log to find missed trips and unexplained bike movements."""
    attempts = read_table(spark, data_dir, "dock_attempts")
    return reconcile_flows(_load_readings(spark, data_dir), attempts)


RECONCILED_FLOWS_SQL = f"""
WITH {sql.READINGS_CTE},
steps AS (
  SELECT contract, stationcode, ts, lag(ts) OVER station AS since,
         bikes - lag(bikes) OVER station AS change
  FROM readings {sql.STATION_WINDOW} QUALIFY ts <= since + INTERVAL 30 MINUTE),
attempts AS (
  SELECT *, number AS stationcode, make_timestamp(epoch_us(attempted_at)) AS moment
  FROM dock_attempts),
explained AS (
  SELECT s.contract, s.stationcode, ts, change, count(*) FILTER (action = 'rent') AS taken,
         count(*) FILTER (action = 'return') AS brought
  FROM (FROM steps SEMI JOIN attempts USING (contract, stationcode)) s
  LEFT JOIN (FROM attempts WHERE served) a
    ON a.contract = s.contract AND a.stationcode = s.stationcode AND moment > since AND moment <= ts
  GROUP BY ALL)
SELECT contract, stationcode, ts::DATE AS poll_date, count(*) AS n_steps,
       sum(greatest(-change, 0))::BIGINT AS polled_pickups,
       sum(greatest(change, 0))::BIGINT AS polled_returns,
       sum(taken)::BIGINT AS logged_pickups, sum(brought)::BIGINT AS logged_returns,
       sum(abs(change - brought + taken))::BIGINT AS unexplained_bikes
FROM explained GROUP BY ALL"""


def rolling_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalous readings by z-score against the station's preceding six hours."""
    return series.rolling_anomalies(_load_readings(spark, data_dir))


ANOMALIES_SQL = f"""
WITH {sql.READINGS_CTE}
SELECT contract, stationcode, ts, bikes, count(*) OVER history AS n_history,
       avg(bikes) OVER history AS mean_bikes, stddev_samp(bikes) OVER history AS stddev_bikes,
       (bikes - mean_bikes) / stddev_bikes AS z
FROM readings
WINDOW history AS (PARTITION BY contract, stationcode ORDER BY ts
                   RANGE BETWEEN INTERVAL 6 HOUR PRECEDING AND INTERVAL 1 SECOND PRECEDING)
QUALIFY n_history >= 12 AND min(bikes) OVER history < max(bikes) OVER history
    AND round(abs(z), 6) > 3"""


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_readings(read_snapshots(spark, data_dir))
