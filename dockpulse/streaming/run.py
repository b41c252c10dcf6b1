"""Checkpoint, trigger and state store settings for starting streaming jobs."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import timestamp_seconds, unix_seconds
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from dockpulse.functions.times import DAY
from dockpulse.session import session_settings
from dockpulse.sources.loads import Load
from dockpulse.sources.store import Store

ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Changelog checkpointing commits only state changes and leaves snapshots to a background task. An
# availableNow run exits before that task runs, so each restart would replay the entire changelog.
_LIVE_MODE_CONF = {
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true"
}

# Streams read many small files, which Spark's default 4 MB open cost packs into tasks poorly.
_SMALL_FILES_CONF = {"spark.sql.files.openCostInBytes": "1m"}

_NO_DATA_BATCHES_KEY = "spark.sql.streaming.noDataMicroBatches.enabled"
# Pre-aggregates a busy station's rows into sessions before the shuffle to the state store.
_MERGE_LOCAL_SESSIONS_KEY = (
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
)


@dataclass(frozen=True)
class StartedJob:
    """A running streaming query and a function that reads its output."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate and return all output written so far."""
        self.query.awaitTermination()
        return self.read()


@dataclass(frozen=True)
class StreamRun:
    """Run configuration for a streaming job.

    Attributes:
        checkpoint: Checkpoint location on shared storage. Must be unique per job.
        interval: Trigger interval for a live run, such as '1 minute'. If unset, the job uses
            the ``availableNow`` trigger: it processes all available data and stops.
        defaults: Spark SQL settings for the query, applied unless already set on the session.
        partitions: Number of shuffle and state partitions, overriding the session's value.
        clock_shift_days: Days added to event times in the query and subtracted from its output.
            Spark's initial watermark is the epoch, so without a shift a row from a clock reset
            to 1970 is late even in the first batch. Must not change for an existing checkpoint.
    """

    checkpoint: str
    interval: str | None = None
    defaults: Mapping[str, str] = field(default_factory=ROCKSDB_STATE_CONF.copy)
    partitions: int | None = None
    clock_shift_days: int = 0

    def watermarked(self, df: DataFrame, column: str, lateness: str) -> DataFrame:
        """Apply the clock shift to ``column`` and watermark it with a delay of ``lateness``."""
        shifted_ts = timestamp_seconds(
            unix_seconds(column) + self.clock_shift_days * DAY
        )
        return df.withColumn(column, shifted_ts).withWatermark(column, lateness)

    def plain_time(self, column: str) -> Column:
        """Remove the clock shift and watermark metadata from an event time or window bound."""
        return timestamp_seconds(unix_seconds(column) - self.clock_shift_days * DAY)

    def append(
        self,
        df: DataFrame,
        store: Store,
        collection: str,
        key_columns: Sequence[str] = (),
        *,
        flush: bool = True,
    ) -> StartedJob:
        """Append a stream to a collection, with ``key_columns`` uniquely identifying each row.

        ``flush`` enables no-data micro-batches, which emit finalized results without waiting for
        more input. Jobs whose output does not wait for the watermark can disable it.
        """
        spark = df.sparkSession
        query = self._start(
            spark, store.stream_writer(df, collection, key_columns), flush=flush
        )
        return StartedJob(query, lambda: store.read(spark, collection, df.schema))

    def each_batch(
        self, df: DataFrame, batch_fn: Callable[[DataFrame, Load], None]
    ) -> StreamingQuery:
        """Call ``batch_fn(batch_df, load_id)`` per micro-batch. Replays reuse the same load ID."""
        spark = df.sparkSession

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Batch IDs restart with each new checkpoint, so the query ID keeps load IDs unique.
            query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            batch_fn(batch_df, Load(query_id, batch_id))

        return self._start(
            spark, df.writeStream.foreachBatch(process_batch), flush=False
        )

    def _start(
        self, spark: SparkSession, writer: DataStreamWriter, *, flush: bool
    ) -> StreamingQuery:
        defaults = {
            **_SMALL_FILES_CONF,
            **(_LIVE_MODE_CONF if self.interval else {}),
            **self.defaults,
        }
        settings = {key: spark.conf.get(key, value) for key, value in defaults.items()}
        settings |= {
            _NO_DATA_BATCHES_KEY: str(flush).lower(),
            _MERGE_LOCAL_SESSIONS_KEY: "true",
        }
        if self.partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.partitions)
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        # A query copies the session's settings at startup, so they can be restored afterwards.
        with session_settings(spark, settings):
            return (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )
