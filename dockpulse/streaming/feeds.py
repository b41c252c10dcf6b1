"""Append-only streaming feeds of cleaned records and deduplicated terminal updates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    floor,
    pmod,
    shiftright,
    when,
    xxhash64,
)

from dockpulse.functions.times import HOUR
from dockpulse.operators.clean import clean_feed
from dockpulse.sources.files import Folder
from dockpulse.sources.keyed_table import SHARD, read_shards, get_affected_shards
from dockpulse.sources.loads import Load, append_once
from dockpulse.sources.scratch import cached
from dockpulse.sources.store import Store
from dockpulse.streaming.run import StartedJob, StreamRun

CLEAN_FEED = "clean_feed"

# Hours share a shard only if they are nearly two years apart.
_HOUR_SHARDS = 16_384
# Some terminals send epoch seconds instead of milliseconds. Values below this are read as seconds.
_MAX_EPOCH_SECONDS = 10**11
# Maximum number of 64-bit words in a batch's Bloom filter, regardless of batch size.
_BITMAP_WORDS = 1 << 20


def start_clean_feed(
    records: DataFrame, store: Store, run: StreamRun, *, collection: str = CLEAN_FEED
) -> StartedJob:
    """Append each record once, flattened and with its event time. Late rows are never dropped."""
    return run.append(clean_feed(records), store, collection)


def start_terminal_updates(records: DataFrame, path: str, run: StreamRun) -> StartedJob:
    """Append deduplicated terminal reports to the Parquet table at ``path``.

    Duplicates can arrive arbitrarily late, so streaming state could never be evicted.
    Instead, each batch is deduplicated against the target table, which is sharded by report
    hour so that only the hours present in the batch are read.
    """
    table_folder = Folder(records.sparkSession, path).create()
    last_update = col("last_update")
    epoch_seconds = when(last_update < _MAX_EPOCH_SECONDS, last_update).otherwise(
        last_update / 1000
    )
    reports_df = records.dropna(subset=["number", "last_update"]).select(
        "contract",
        col("number").alias("stationcode"),
        "last_update",
        "status",
        "available_bikes",
        "available_bike_stands",
        pmod(floor(epoch_seconds / HOUR), _HOUR_SHARDS).cast("int").alias(SHARD),
    )

    def append_batch(batch_df: DataFrame, load_id: Load) -> None:
        def write_new_reports(staging_path: str) -> None:
            with cached(batch_df.distinct()) as incoming_df:
                existing_df = read_shards(
                    table_folder,
                    batch_df.schema,
                    get_affected_shards(incoming_df, col(SHARD)),
                )
                new_df = _exclude_known_rows(
                    incoming_df, prefilter_known_rows(existing_df, incoming_df)
                )
                new_df.hint("rebalance", SHARD).write.partitionBy(SHARD).parquet(
                    staging_path
                )

        append_once(table_folder, load_id, write_new_reports)

    return StartedJob(
        run.each_batch(reports_df, append_batch),
        lambda: read_shards(table_folder, reports_df.schema).drop(SHARD),
    )


def prefilter_known_rows(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Filter ``existing_df`` with a broadcast, single-hash Bloom filter of ``incoming_df``.

    Keeps every matching row, plus some false positives, without shuffling ``existing_df``.
    """
    row_hash = xxhash64(*incoming_df.columns)
    bit_position = {
        "word": pmod(shiftright(row_hash, 6), _BITMAP_WORDS),
        "bit": pmod(row_hash, 64),
    }
    bitmask = bit_or(expr("shiftleft(1L, int(bit))")).alias("bits")
    bitmap_df = incoming_df.withColumns(bit_position).groupBy("word").agg(bitmask)
    joined_df = existing_df.withColumns(bit_position).join(broadcast(bitmap_df), "word")
    return joined_df.filter("getbit(bits, int(bit)) = 1").select(*incoming_df.columns)


def _exclude_known_rows(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Drop incoming rows that already exist, using a null-safe anti join.

    Equivalent to ``subtract`` for distinct rows, but avoids hashing and shuffling them again.
    """
    join_conditions = [
        col(f"offered.{name}").eqNullSafe(col(f"known.{name}"))
        for name in existing_df.columns
    ]
    return incoming_df.alias("offered").join(
        existing_df.alias("known"), join_conditions, "left_anti"
    )
