"""Batch statistics and window backfill plans over archived snapshots and raw lines."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from dockpulse.jobs.batch import (
    StoredStats,
    arrival_days,
    backfill_windows,
    merge_arrivals,
    run_batch,
)
from dockpulse.operators.clean import clean_table
from dockpulse.operators.windows import flatten_windows
from dockpulse.plans import sql_terms as sql
from dockpulse.session import side_by_side
from dockpulse.sources.keyed_table import KeyedTable
from dockpulse.sources.lake import append_lines, by_folder, restore_lake
from dockpulse.sources.scratch import ScratchFolder
from dockpulse.sources.store import create_scratch_store
from dockpulse.sources.tables import read_snapshots, read_table

_STATION_STATS_COLUMNS = """
  number AS stationcode, name, max(try_cast(bike_stands AS INTEGER)) AS max_capacity,
  avg(available_bikes) AS avg_available_bikes, avg(available_bike_stands) AS avg_available_stands"""

_COLLECTION_SCHEMA = (
    "collection string, stationcode bigint, name string, max_capacity int, "
    "avg_available_bikes double, avg_available_stands double, moyenne_capacity double, "
    "min_capacity int"
)


def clean_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every snapshot into the eleven columns used by the batch job."""
    return clean_table(read_snapshots(spark, data_dir))


CLEAN_TABLE_SQL = """
SELECT number AS stationcode, name, contract_name, try_cast(bike_stands AS INTEGER) AS capacity,
       available_bikes, available_bike_stands, status, "position".lat AS lat,
       "position".lng AS lon, last_update, collection_timestamp
FROM station_snapshots"""


def batch_station_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job over a lake of all snapshots, and return the per-station collection."""
    return _run_over_snapshot_lake(spark, data_dir).by_station


STATION_STATS_SQL = (
    f"SELECT {_STATION_STATS_COLUMNS} FROM station_snapshots GROUP BY ALL"
)


def batch_global_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job over a lake of all snapshots, and return the one-row capacity summary."""
    return _run_over_snapshot_lake(spark, data_dir).capacity


CAPACITY_STATS_SQL = f"""
SELECT avg(capacity) AS moyenne_capacity, min(capacity) AS min_capacity,
       max(capacity) AS max_capacity
FROM ({CLEAN_TABLE_SQL})"""


def batch_one_contract(
    spark: SparkSession, data_dir: str, contract: str = "Brumevanne"
) -> DataFrame:
    """Run the batch job on one contract's folder of raw lines, including malformed ones."""
    with ScratchFolder(spark) as lake:
        append_lines(by_folder(read_table(spark, data_dir, "lake_lines")), lake.path)
        return run_batch(
            spark, lake.path, create_scratch_store(spark), contract
        ).by_station


ONE_CONTRACT_STATS_SQL = f"""
WITH {sql.LINE_RECORDS_CTE}
SELECT {_STATION_STATS_COLUMNS}
FROM (SELECT {sql.RECORD_FIELDS} FROM documents WHERE NOT blank AND contract = 'Brumevanne')
GROUP BY ALL"""


def batch_named_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job per contract into one store, rerun the last, and union all collections."""
    snapshots = read_snapshots(spark, data_dir)
    store = create_scratch_store(spark)
    contracts = sorted(
        name for (name,) in snapshots.select("contract").distinct().collect()
    )

    def run_contract(lake_path: str, contract: str) -> dict[str, DataFrame]:
        station_collection = f"{contract}_by_station"
        capacity_collection = f"{contract}_stats"
        collection_names = {
            "station_collection": station_collection,
            "capacity_collection": capacity_collection,
        }
        stats = run_batch(
            spark, lake_path, store, contract, strict=False, **collection_names
        )
        return {
            station_collection: stats.by_station,
            capacity_collection: stats.capacity,
        }

    with ScratchFolder(spark) as lake:
        restore_lake(snapshots, lake.path)
        results = side_by_side(
            spark, *(partial(run_contract, lake.path, name) for name in contracts)
        )
        results += [run_contract(lake.path, name) for name in contracts[-1:]]
    collections = {name: df for result in results for name, df in result.items()}
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        (df.withColumn("collection", lit(name)) for name, df in collections.items()),
        spark.createDataFrame([], _COLLECTION_SCHEMA).limit(0),
    )


STATS_BY_CONTRACT_SQL = f"""
SELECT contract || '_by_station' AS collection, {_STATION_STATS_COLUMNS} FROM station_snapshots GROUP BY ALL
UNION ALL BY NAME
SELECT contract || '_stats' AS collection, avg(capacity) AS moyenne_capacity,
       min(capacity) AS min_capacity, max(capacity) AS max_capacity
FROM (SELECT contract, try_cast(bike_stands AS INTEGER) AS capacity FROM station_snapshots)
GROUP BY ALL"""


def station_stats_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build per-station statistics incrementally by day, then replay the last day as a retry."""
    snapshots = read_snapshots(spark, data_dir)
    days = arrival_days(snapshots)
    table = KeyedTable(spark, ScratchFolder(spark).path)
    merge_arrivals(snapshots, days, table)
    return merge_arrivals(snapshots, days[-1:], table)


COUNTED_STATION_STATS_SQL = f"""
SELECT {_STATION_STATS_COLUMNS}, count(*) AS n_rows FROM station_snapshots GROUP BY ALL"""


def window_avg_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the sliding-window means over the full history and return them."""
    return flatten_windows(
        backfill_windows(read_snapshots(spark, data_dir), create_scratch_store(spark))
    )


ALL_WINDOWS_SQL = f"""
WITH {sql.SNAPSHOTS_CTE}, feed AS (FROM snapshots), {sql.IN_WINDOWS_CTE} {sql.WINDOW_MEANS} GROUP BY ALL"""


def _run_over_snapshot_lake(spark: SparkSession, data_dir: str) -> StoredStats:
    with ScratchFolder(spark) as lake:
        restore_lake(read_snapshots(spark, data_dir), lake.path)
        return run_batch(spark, lake.path, create_scratch_store(spark), strict=False)
