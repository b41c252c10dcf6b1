"""Retention job that limits a typed lake's size by rolling up old snapshots by hour."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import DateType, StructField, StructType

from dockpulse.functions.times import (
    DAY,
    HOUR,
    period_index,
    period_start,
    utc_date,
    with_poll_time,
)
from dockpulse.operators.clean import clean_table
from dockpulse.operators.stats import add_totals, station_totals
from dockpulse.schemas import SNAPSHOT_SCHEMA
from dockpulse.session import side_by_side
from dockpulse.sources.files import Folder
from dockpulse.sources.keyed_table import KeyedTable, day_shard
from dockpulse.sources.lake import contract_folder, with_folder_contract
from dockpulse.sources.loads import Load

_PARTITION_COLUMNS = ("contract", "landed_date")
_TYPED_LAKE_SCHEMA = StructType(
    [*SNAPSHOT_SCHEMA, StructField("landed_date", DateType())]
)

# Each run records its cutoff at the start and is resumed by later runs until marked as finished.
_BEGUN = "expiry-begun"
_MERGED = "expiry-merged"
_FINISHED = "expiry-finished"


def append_typed(snapshots_df: DataFrame, lake: str) -> None:
    """Append snapshots to a Parquet lake partitioned by contract and ingestion date."""
    output_df = snapshots_df.withColumn("landed_date", utc_date("landed_at")).hint(
        "rebalance", *_PARTITION_COLUMNS
    )
    output_df.write.partitionBy(*_PARTITION_COLUMNS).parquet(lake, mode="append")


def read_typed(spark: SparkSession, lake: str) -> DataFrame:
    """Read the snapshots written by :func:`append_typed`, including ``landed_date``."""
    return with_folder_contract(spark.read.schema(_TYPED_LAKE_SCHEMA).parquet(lake))


def expire(
    spark: SparkSession, lake: str, summaries: KeyedTable, cutoff: date
) -> DataFrame:
    """Replace rows ingested before the UTC date ``cutoff`` with totals per station and hour.

    The totals are merged into ``summaries`` before the expired partitions are overwritten; other
    partitions are untouched. An interrupted run is completed by the next one, so no row is lost
    or double-counted. Do not append to an expiring partition until the run has completed.

    Returns totals labelled by ``tier``: 'summary' for stored totals and 'raw' for retained rows.
    """
    last_run_number, last_cutoff = summaries.loads.last(_BEGUN)
    if not summaries.loads.has(Load(_FINISHED, last_run_number)):
        _finalize_expiration(
            spark, lake, summaries, last_run_number, date.fromisoformat(last_cutoff)
        )
    summaries.loads.record(Load(_BEGUN, last_run_number + 1), cutoff.isoformat())
    _finalize_expiration(spark, lake, summaries, last_run_number + 1, cutoff)

    raw_totals_df = _compute_hourly_totals(read_typed(spark, lake))
    summary_df = summaries.read(raw_totals_df.schema).withColumn("tier", lit("summary"))
    return summary_df.unionByName(raw_totals_df.withColumn("tier", lit("raw")))


def _finalize_expiration(
    spark: SparkSession, lake: str, summaries: KeyedTable, number: int, cutoff: date
) -> None:
    expired_df = read_typed(spark, lake).filter(col("landed_date") < cutoff)
    partition_dirs = [
        contract_folder(Folder(spark, lake), contract) / f"landed_date={day}"
        for contract, day in expired_df.select(*_PARTITION_COLUMNS).distinct().collect()
    ]
    if partition_dirs:
        summaries.merge(
            _compute_hourly_totals(expired_df),
            Load(_MERGED, number),
            lambda totals_df: add_totals(totals_df, "contract", "hour_start"),
            shard=day_shard(coalesce(period_index("hour_start", DAY), lit(0))),
        )
        empty_df = expired_df.drop(*_PARTITION_COLUMNS).limit(0)
        side_by_side(
            spark,
            *(
                partial(_overwrite_partition, partition_dir, empty_df)
                for partition_dir in partition_dirs
            ),
        )
    summaries.loads.record(Load(_FINISHED, number))


def _overwrite_partition(day: Folder, rows: DataFrame) -> None:
    rows.write.parquet(day.path, mode="overwrite")


def _compute_hourly_totals(snapshots_df: DataFrame) -> DataFrame:
    hour_start = period_start("ts", HOUR).alias("hour_start")
    clean_df = clean_table(with_poll_time(snapshots_df), col("contract"), hour_start)
    return station_totals(clean_df, "contract", "hour_start")
