"""Upserts into a plain, partitioned Parquet table."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import IntegerType, StructField, StructType

from dockpulse.sources.files import Folder
from dockpulse.sources.loads import Load, LoadLog

logger = logging.getLogger(__name__)

SHARD = "shard"

# Bounds the partition count even with outlier dates. Only days years apart share a shard.
DAY_SHARDS = 2048

# Each task writes one file per shard it holds. Above this many shards, shuffling first is cheaper.
_SHARDS_PER_TASK = 4


def day_shard(epoch_day: Column) -> Column:
    """Return the shard ID for a day, given as days since the epoch."""
    return pmod(epoch_day, DAY_SHARDS).cast("int")


def read_shards(
    folder: Folder, schema: StructType, shard_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read a shard-partitioned folder, limiting file listing to ``shard_ids`` if given."""
    data_fields = [field for field in schema if field.name != SHARD]
    reader = folder.spark.read.schema(
        StructType([*data_fields, StructField(SHARD, IntegerType())])
    )
    if shard_ids is None:
        return reader.parquet(folder.path)
    partitions = {f"{SHARD}={shard_id}" for shard_id in shard_ids}.intersection(
        folder.subfolders()
    )
    paths = [(folder / name).path for name in sorted(partitions)]
    return reader.option("basePath", folder.path).parquet(*paths)


def get_affected_shards(updates_df: DataFrame, shard: Column) -> list[int]:
    """Collect the distinct shard IDs in ``updates_df``. A table has at most a few thousand."""
    return [shard_id for (shard_id,) in updates_df.select(shard).distinct().collect()]


class KeyedTable:
    """A single-writer table with one row per key and exactly-once upserts.

    Data is stored as plain Parquet in the ``rows`` subfolder, so any tool can read it. Each merge
    is written to ``staged`` before any data is replaced, so an interrupted merge can always be
    completed. Committed loads are recorded in ``loads``.
    """

    def __init__(self, spark: SparkSession, path: str):
        root = Folder(spark, path)
        self._rows = (root / "rows").create()
        self._staged = root / "staged"
        self._staged_load = self._staged / "_load"
        self.loads = LoadLog(root / "loads")

    def read(self, schema: StructType) -> DataFrame:
        """Read the table. The result is empty before the first merge."""
        return read_shards(self._rows, schema).drop(SHARD)

    def merge(
        self,
        updates_df: DataFrame,
        load_id: Load,
        merge_fn: Callable[[DataFrame], DataFrame],
        shard: Column | None = None,
    ) -> None:
        """Upsert ``updates_df`` into the table, unless ``load_id`` is already committed.

        ``merge_fn`` reduces existing and new rows to one row per key. For large tables, pass a
        ``shard`` expression derived from the key, such as :func:`day_shard`, so that only the
        affected shards are read and rewritten.
        """
        self._publish_staged(updates_df.schema)
        if self.loads.has(load_id):
            logger.info("Skipped %s, which %s already holds", load_id, self._rows.path)
            return
        affected_shards = (
            [0] if shard is None else get_affected_shards(updates_df, shard)
        )
        existing_df = read_shards(self._rows, updates_df.schema, affected_shards)
        merged_df = merge_fn(existing_df.drop(SHARD).unionByName(updates_df))
        merged_df = merged_df.withColumn(SHARD, lit(0) if shard is None else shard)
        if len(affected_shards) > _SHARDS_PER_TASK:
            merged_df = merged_df.hint("rebalance", SHARD)
        _overwrite(merged_df, self._staged, "static")
        (self._staged_load / f"{load_id.number}-{load_id.name}").create()
        self._publish_staged(updates_df.schema)

    def _publish_staged(self, schema: StructType) -> None:
        """Commit the staged load: move new shards into place and overwrite existing ones via Spark."""
        for marker in self._staged_load.subfolders():
            number, _, name = marker.partition("-")
            load_id = Load(name, int(number))
            if self.loads.has(load_id):
                continue
            for new_shard in set(self._staged.subfolders()).difference(
                self._rows.subfolders()
            ):
                (self._staged / new_shard).move_to(self._rows / new_shard)
            if self._staged.subfolders():
                _overwrite(read_shards(self._staged, schema), self._rows, "dynamic")
            self.loads.record(load_id)
            logger.info("Merged %s into %s", load_id, self._rows.path)


def _overwrite(df: DataFrame, folder: Folder, overwrite_mode: str) -> None:
    writer = df.write.partitionBy(SHARD).option(
        "partitionOverwriteMode", overwrite_mode
    )
    writer.mode("overwrite").parquet(folder.path)
