"""End-to-end pipeline: collector, lake, streaming job, store and time series."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length, unix_seconds

from dockpulse.jobs.collector import ingest_polls
from dockpulse.operators.panels import occupancy_by_time, to_partial_aggregates
from dockpulse.operators.windows import load_windows
from dockpulse.sources.lake import stream_lake
from dockpulse.sources.scratch import ScratchFolder
from dockpulse.sources.store import Store
from dockpulse.streaming.aggregates import start_window_means
from dockpulse.streaming.replay import bounded_deliveries, hold_deliveries, replay_run
from dockpulse.streaming.run import StreamRun

# Approximate minimum size of one station record in a response body.
_RECORD_BYTES = 200


def run_polls_to_series(
    polls_df: DataFrame, lake: str, store: Store, stream_run: StreamRun | None = None
) -> DataFrame:
    """Ingest polls, store the finalized windows and return the dashboard's time series.

    Polls are ingested in bounded batches, oldest first, and the stream processes each batch before
    the next is ingested. With a finite ``stream_run``, a later call with newer polls resumes from
    the checkpoint. Without one, this is a one-off run into a new lake and store.
    """
    spark = polls_df.sparkSession
    estimated_records = octet_length("body") / _RECORD_BYTES
    batch_id = bounded_deliveries(
        polls_df, unix_seconds("polled_at"), estimated_records
    )
    with ScratchFolder(spark) as scratch_dir:
        stream_run, staging_dir = (
            stream_run or replay_run(scratch_dir / "checkpoint"),
            scratch_dir / "held",
        )
        for batch_dir in hold_deliveries(polls_df, batch_id, staging_dir) or [
            staging_dir
        ]:
            ingest_polls(
                spark.read.schema(polls_df.schema).parquet(batch_dir.path), lake
            )
            stored_df = start_window_means(
                stream_lake(spark, lake), store, stream_run
            ).result()
    return occupancy_by_time(
        to_partial_aggregates(load_windows(stored_df)), count_stations=True
    )
