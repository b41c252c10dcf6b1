"""Data quality reports over all archived feed snapshots."""

from pyspark.sql import DataFrame, SparkSession

from dockpulse.jobs.collector import PREVIEW_COLUMNS
from dockpulse.operators import history, quality, sketches
from dockpulse.operators.sampling import sample_per_group
from dockpulse.plans import sql_terms as sql
from dockpulse.sources.store import create_scratch_store
from dockpulse.sources.tables import read_snapshots


def snapshot_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid snapshots by contract, ingestion date and failed check."""
    return quality.count_faults(read_snapshots(spark, data_dir))


FAULT_COUNTS_SQL = f"""
WITH {sql.SNAPSHOTS_CTE}
SELECT contract, landed_at::DATE AS landed_date, count(*) AS n_rows,
  count(*) FILTER (number IS NULL) AS no_number,
  count(*) FILTER (coalesce(name, '') = '') AS no_name,
  count(*) FILTER (ts IS NULL) AS bad_time,
  count(*) FILTER (coalesce(bike_stands, 0) NOT BETWEEN 1 AND 2147483647) AS bad_capacity,
  count(*) FILTER ((available_bikes >= 0 AND available_bike_stands >= 0) IS NOT TRUE) AS bad_count,
  count(*) FILTER (available_bikes::HUGEINT + available_bike_stands > bike_stands) AS over_capacity,
  count(*) FILTER (NOT {sql.VALID_POSITION}) AS bad_position,
  count(*) FILTER (coalesce(status, '') NOT IN ('OPEN', 'CLOSED')) AS bad_status
FROM snapshots GROUP BY ALL"""


def poll_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's polling gaps longer than 30 minutes and flag collector outages."""
    return quality.find_poll_gaps(read_snapshots(spark, data_dir))


POLL_GAPS_SQL = f"""
WITH {sql.SNAPSHOTS_CTE},
times AS (
  SELECT DISTINCT contract, stationcode, ts,
         dense_rank() OVER (PARTITION BY contract ORDER BY ts) AS contract_poll
  FROM sightings)
SELECT contract, stationcode, lag(ts) OVER station AS gap_start, ts AS gap_end,
       date_diff('second', gap_start, ts) AS gap_seconds, gap_seconds // 900 - 1 AS missed_polls,
       contract_poll = lag(contract_poll) OVER station + 1 AS whole_contract
FROM times {sql.STATION_WINDOW} QUALIFY gap_seconds > 1800"""


def watermark_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per contract that would be late under each candidate watermark delay."""
    return quality.lateness_report(read_snapshots(spark, data_dir))


LATE_ROWS_SQL = f"""
WITH {sql.SNAPSHOTS_CTE},
arrivals AS (
  SELECT contract, landed_at, max(max(ts)) OVER (
    PARTITION BY contract ORDER BY landed_at
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
  FROM snapshots GROUP BY contract, landed_at),
late AS (
  SELECT contract, date_diff('second', ts, newest_before) AS lateness
  FROM snapshots JOIN arrivals USING (contract, landed_at) WHERE ts IS NOT NULL)
SELECT contract, delay_minutes, count(*) AS n_rows,
       count(*) FILTER (lateness > 60 * delay_minutes) AS late_rows,
       late_rows / n_rows AS late_share
FROM (SELECT *, unnest([0, 10, 30, 60, 360, 1440]) AS delay_minutes FROM late)
GROUP BY contract, delay_minutes"""


def clock_fault_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the contracts and hours in which a collector's clock ran ahead or was reset."""
    return quality.find_clock_faults(read_snapshots(spark, data_dir))


CLOCK_FAULTS_SQL = f"""
WITH {sql.SNAPSHOTS_CTE},
offsets AS (SELECT *, date_diff('second', date_trunc('second', landed_at), ts) AS s FROM snapshots)
SELECT contract, date_trunc('hour', landed_at) AS hour_start, if(s > 0, 'ahead', 'reset') AS fault,
       count(*) AS n_rows, count(DISTINCT number) AS stations,
       if(max(s) > 0, max(s), min(s)) AS offset_seconds
FROM offsets WHERE s > 300 OR s < -30 * 86400 GROUP BY ALL"""


def stale_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terminals whose last update was more than two hours old when polled."""
    return quality.find_stale_terminals(read_snapshots(spark, data_dir))


STALE_TERMINALS_SQL = f"""
WITH {sql.SNAPSHOTS_CTE}
SELECT contract, stationcode, last_update, min(ts) AS first_stale_ts, max(ts) AS last_stale_ts,
       count(DISTINCT ts) AS stale_polls,
       (epoch_ms(max(ts)) - last_update) // 1000 AS max_age_seconds
FROM sightings WHERE last_update >= 1000000000000 AND epoch_ms(ts) - 7200000 > last_update
GROUP BY contract, stationcode, last_update"""


def station_roster_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stations added to or removed from each contract's feed between consecutive days."""
    return history.roster_changes(read_snapshots(spark, data_dir))


ROSTER_CHANGES_SQL = f"""
WITH {sql.SNAPSHOTS_CTE},
today AS (SELECT DISTINCT contract, stationcode, ts::DATE AS change_date FROM sightings),
yesterday AS (SELECT contract, stationcode, change_date + 1 AS change_date FROM today)
SELECT *, 'added' AS change
FROM (FROM today EXCEPT FROM yesterday) SEMI JOIN yesterday USING (contract, change_date)
UNION ALL
SELECT *, 'removed'
FROM (FROM yesterday EXCEPT FROM today) SEMI JOIN today USING (contract, change_date)"""


def station_closures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find station closure periods, which the availability reports exclude."""
    return history.find_closures(read_snapshots(spark, data_dir))


CLOSURES_SQL = f"""
WITH {sql.SNAPSHOTS_CTE},
polls AS (
  SELECT contract, stationcode, ts, max(status) AS status
  FROM sightings WHERE status IN ('OPEN', 'CLOSED') GROUP BY ALL),
marked AS (
  SELECT *, (status = lag(status) OVER station
             AND ts <= lag(ts) OVER station + INTERVAL 30 MINUTE) IS NOT TRUE AS opens
  FROM polls {sql.STATION_WINDOW}),
runs AS (SELECT *, count_if(opens) OVER station AS run FROM marked {sql.STATION_WINDOW})
SELECT contract, stationcode, min(ts) AS start_ts, max(ts) AS end_ts,
       date_diff('second', min(ts), max(ts)) AS seconds, count(*) AS polls
FROM runs WHERE status = 'CLOSED' GROUP BY contract, stationcode, run"""


def out_of_service_stands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dates on which a station had stands out of service all day, for maintenance."""
    return quality.out_of_service_stands(read_snapshots(spark, data_dir))


OUT_OF_SERVICE_STANDS_SQL = f"""
WITH {sql.SNAPSHOTS_CTE},
usable AS (
  SELECT *, bike_stands::HUGEINT - available_bikes - available_bike_stands AS lost FROM sightings
  WHERE status = 'OPEN' AND bike_stands BETWEEN 1 AND 2147483647
    AND available_bikes >= 0 AND available_bike_stands >= 0 AND lost >= 0),
days AS (
  SELECT contract, stationcode, ts::DATE AS poll_date, min(lost)::BIGINT AS min_lost,
         avg(lost) AS avg_lost
  FROM usable GROUP BY ALL HAVING min(lost) > 0),
streaks AS (
  SELECT *, poll_date - (row_number() OVER (
    PARTITION BY contract, stationcode ORDER BY poll_date))::INTEGER AS streak
  FROM days)
SELECT * EXCLUDE (streak), (row_number() OVER (
  PARTITION BY contract, stationcode, streak ORDER BY poll_date))::INTEGER AS days_running
FROM streaks"""


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches per contract and use them to estimate distinct stations and updates."""
    daily_sketches = sketches.build_daily_sketches(read_snapshots(spark, data_dir))
    return sketches.estimate_distinct_counts(
        create_scratch_store(spark).overwrite(daily_sketches, "daily_sketches")
    )


def approx_feed_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail quantiles of data age at poll time, per contract and overall."""
    return sketches.feed_age_quantiles(read_snapshots(spark, data_dir))


def preview_sample(spark: SparkSession, data_dir: str, size: int = 500) -> DataFrame:
    """Return a uniform, deterministic sample of each contract's snapshots."""
    columns = ["contract", *PREVIEW_COLUMNS, "collection_timestamp", "landed_at"]
    return sample_per_group(
        read_snapshots(spark, data_dir).select(*columns), ["contract"], size
    )
