"""Collector queries over archived polls, standalone and as part of the end-to-end pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dockpulse.jobs.chain import run_polls_to_series
from dockpulse.jobs.collector import ingest_polls
from dockpulse.operators.clean import flat_records
from dockpulse.operators.polls import validate_polls, hourly_health
from dockpulse.plans import sql_terms as sql
from dockpulse.session import ensure_parallelism
from dockpulse.sources.lake import read_lake
from dockpulse.sources.scratch import ScratchFolder
from dockpulse.sources.store import create_scratch_store
from dockpulse.sources.tables import read_table
from dockpulse.streaming.collector import start_collector
from dockpulse.streaming.replay import replay_rows


def collector_land_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid polls into a new lake and return its flattened records."""
    lake_path = ScratchFolder(spark).path
    ingest_polls(_load_polls(spark, data_dir), lake_path)
    return flat_records(read_lake(spark, lake_path))


LANDED_RECORDS_SQL = (
    f"WITH {sql.POLL_RECORDS_CTE} SELECT {sql.RECORD_FIELDS} FROM documents"
)


def collector_stream_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest polls as a stream that is restarted halfway through, and return the poll log."""
    lake_path = ScratchFolder(spark).path
    ledger_path = ScratchFolder(spark).path
    return replay_rows(
        read_table(spark, data_dir, "poll_payloads"),
        col("poll_id"),
        lambda polls, run: start_collector(polls, lake_path, ledger_path, run),
    )


POLL_LOG_SQL = f"""
WITH {sql.POLL_RECORDS_CTE}
SELECT poll_id, contract, stamp AS collection_timestamp, outcome,
       CASE WHEN outcome = 'landed' THEN len(items) ELSE 0 END AS records_landed
FROM polls"""


def collector_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly poll outcomes per contract to tell vendor errors from collector outages."""
    return hourly_health(validate_polls(_load_polls(spark, data_dir)))


POLL_OUTCOMES_SQL = f"""
WITH {sql.POLL_RECORDS_CTE},
timed AS (
  SELECT *, date_trunc('hour', make_timestamp(epoch_us(polled_at))) AS hour_start FROM polls),
hours AS (
  SELECT contract, unnest(generate_series(
    min(t.hour_start), (SELECT max(hour_start) FROM timed), INTERVAL 1 HOUR)) AS hour_start
  FROM timed t GROUP BY contract)
SELECT contract, hour_start, count(outcome) AS polls,
       count(*) FILTER (outcome = 'no_response') AS no_response,
       count(*) FILTER (outcome = 'http_error') AS http_error,
       count(*) FILTER (outcome = 'bad_body') AS bad_body,
       count(*) FILTER (outcome = 'empty') AS empty, count(*) FILTER (outcome = 'landed') AS landed,
       sum(if(outcome = 'landed', len(items), 0))::BIGINT AS records,
       (no_response + http_error + bad_body) / nullif(count(outcome), 0) AS failed_share
FROM hours LEFT JOIN timed USING (contract, hour_start) GROUP BY contract, hour_start"""


def polls_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run polls through the lake, stream and store, and return the dashboard's time series."""
    with ScratchFolder(spark) as lake:
        return run_polls_to_series(
            _load_polls(spark, data_dir), lake.path, create_scratch_store(spark)
        )


SERIES_FROM_POLLS_SQL = f"""
WITH {sql.POLL_RECORDS_CTE},
feed AS (
  SELECT *, number AS stationcode, {sql.POLL_TIME} AS ts
  FROM (SELECT {sql.RECORD_FIELDS} FROM documents)),
{sql.IN_WINDOWS_CTE},
stored AS ({sql.WINDOW_MEANS} WHERE {sql.IS_FINAL} GROUP BY ALL)
SELECT window_start, count(DISTINCT stationcode) AS stations,
       avg(avg_available_bikes) AS avg_available_bikes,
       avg(avg_available_stands) AS avg_available_stands
FROM stored GROUP BY window_start"""


def _load_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, data_dir, "poll_payloads"))
