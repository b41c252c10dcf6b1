"""Maintenance jobs for the data lake and result store: quarantine, compaction and upserts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    floor,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from dockpulse.functions.times import DAY, period_index, utc_date, with_poll_time
from dockpulse.operators.latest import deduplicate_by_max
from dockpulse.operators.line_checks import validate_lines
from dockpulse.operators.windows import flatten_windows
from dockpulse.schemas import LAKE_RECORD_SCHEMA
from dockpulse.session import ROWS_PER_TASK
from dockpulse.sources.keyed_table import KeyedTable, day_shard
from dockpulse.sources.lake import with_folder_contract
from dockpulse.sources.loads import Load
from dockpulse.sources.scratch import cached
from dockpulse.sources.store import Store

ACCEPTED = "accepted_records"
QUARANTINE = "quarantine"
STORE_CHECK = "store_check"

_PARTITION_COLUMNS = ("contract", "poll_date")
_PARTITIONS_PER_TASK = 16


def quarantine_lines(lines: DataFrame, store: Store) -> DataFrame:
    """Write valid lines as typed records and quarantine invalid ones with a rejection reason.

    All columns of ``lines`` other than ``line`` are lineage metadata and are kept in both outputs.
    Returns the quarantined rows.
    """
    lineage_columns = [column for column in lines.columns if column != "line"]
    is_rejected = col("reason").isNotNull()
    validated = validate_lines(lines).withColumn("line", when(is_rejected, col("line")))
    with cached(validated):
        store.overwrite(validated.filter(~is_rejected).drop("line", "reason"), ACCEPTED)
        quarantined = validated.filter(is_rejected).select(
            *lineage_columns, "reason", "line"
        )
        return store.overwrite(quarantined, QUARANTINE)


def compact(
    snapshots: DataFrame,
    target_path: str,
    days: tuple[date, date] | None = None,
    *,
    rows_per_file: int = ROWS_PER_TASK,
) -> DataFrame:
    """Deduplicate snapshots and write them as Parquet, partitioned by contract and poll date.

    Each record keeps its earliest ``landed_at``, and ``copies`` counts its occurrences. Only
    partitions that receive records are overwritten. To backfill late-arriving rows, pass all
    snapshots and set ``days`` to the inclusive range of poll dates to rewrite in full.
    Partitions are split evenly into files, each built from at most about ``rows_per_file`` input
    rows. Returns the input and output row counts for every partition of the table.
    """
    dated_snapshots = with_poll_time(snapshots).withColumn("poll_date", utc_date("ts"))
    if days:
        dated_snapshots = dated_snapshots.filter(col("poll_date").between(*days))
    with cached(_plan_write_tasks(dated_snapshots, rows_per_file)) as write_plan:
        grouped = _repartition_by_write_task(dated_snapshots, write_plan).groupBy(
            "task", *LAKE_RECORD_SCHEMA.names, "poll_date"
        )
        deduplicated = grouped.agg(
            F.min("landed_at").alias("landed_at"), count("*").alias("copies")
        )
        deduplicated = deduplicated.drop("task")
        writer = deduplicated.write.partitionBy(*_PARTITION_COLUMNS)
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            target_path
        )

    compacted = snapshots.sparkSession.read.schema(deduplicated.schema).parquet(
        target_path
    )
    return (
        with_folder_contract(compacted)
        .groupBy(*_PARTITION_COLUMNS)
        .agg(
            F.sum("copies").alias("rows_in"),
            count("*").alias("rows_kept"),
            F.max("landed_at").alias("last_landed_at"),
        )
    )


def upsert_windows(documents: DataFrame, table: KeyedTable, load_id: str) -> DataFrame:
    """Upsert window documents into a keyed table and return the table's contents.

    Keeps the most recently written document per (window_start, stationcode, name), regardless of
    load order. Documents without a window start are skipped. If the source store provides no ids,
    ``load_id`` is used as ``object_id``, so the ids of such loads must be in ascending order.
    """
    windows = flatten_windows(documents).dropna(subset="window_start")
    if "object_id" not in windows.columns:
        windows = windows.withColumn("object_id", lit(load_id))
    table.merge(
        windows,
        Load(load_id),
        lambda df: deduplicate_by_max(
            df, ["window_start", "stationcode", "name"], ["object_id"]
        ),
        shard=day_shard(period_index("window_start", DAY)),
    )
    return table.read(windows.schema)


def check_store(records: DataFrame, store: Store, appends: int = 2) -> DataFrame:
    """Append each record's name and bike count ``appends`` times, then read the collection back."""
    bike_counts = records.select("name", col("available_bikes").alias("bikes"))
    for _ in range(appends):
        store.append(bike_counts, STORE_CHECK)
    return store.read(records.sparkSession, STORE_CHECK, bike_counts.schema)


def probe_store(spark: SparkSession, store: Store) -> DataFrame:
    """Check store connectivity and permissions with two synthetic rows. Needs no lake data."""
    probe_records = spark.createDataFrame(
        [("Probe 1", 1), ("Probe 2", 2)], ["name", "available_bikes"]
    )
    return check_store(probe_records, store, appends=1)


def _plan_write_tasks(snapshots: DataFrame, rows_per_file: int) -> DataFrame:
    """Compute the ``files`` count and ``first_task`` per partition. Small ones share a task."""
    fractional_files = col("count") / rows_per_file
    task_share = when(fractional_files > 1, ceil(fractional_files)).otherwise(
        ceil(fractional_files * _PARTITIONS_PER_TASK) / _PARTITIONS_PER_TASK
    )
    partition_counts = snapshots.groupBy(
        struct(*_PARTITION_COLUMNS).alias("folder")
    ).count()
    # The global window is safe because there is only one row per output partition.
    task_offset = F.sum(task_share).over(Window.orderBy("folder")) - task_share
    return partition_counts.select(
        "folder",
        ceil(fractional_files).alias("files"),
        floor(task_offset).alias("first_task"),
    )


def _repartition_by_write_task(
    snapshots: DataFrame, write_plan: DataFrame
) -> DataFrame:
    """Co-locate duplicates in their write ``task``, so deduplication needs no second shuffle."""
    num_tasks = write_plan.agg(F.max(col("first_task") + col("files"))).first()[0] or 1
    file_index = pmod(
        xxhash64(*(name for name in LAKE_RECORD_SCHEMA.names if name != "position")),
        "files",
    )
    assigned = snapshots.withColumn("folder", struct(*_PARTITION_COLUMNS)).join(
        broadcast(write_plan), "folder"
    )
    assigned = assigned.withColumn("task", (col("first_task") + file_index).cast("int"))
    return assigned.repartitionById(num_tasks, col("task"))
