"""Streaming job that ingests polls into the data lake."""

from pyspark.sql import DataFrame

from dockpulse.operators.polls import (
    validate_polls,
    build_poll_log,
    to_timestamped_lines,
)
from dockpulse.sources.files import Folder
from dockpulse.sources.lake import append_lines, by_folder
from dockpulse.sources.loads import Load, append_once
from dockpulse.sources.scratch import cached
from dockpulse.streaming.run import StartedJob, StreamRun


def start_collector(
    polls_df: DataFrame, lake_path: str, poll_log_path: str, run: StreamRun
) -> StartedJob:
    """Ingest a stream of polls into the lake and log each to a Parquet table at ``poll_log_path``.

    Both outputs are appended exactly once per micro-batch, so an interruption never loses or
    duplicates a poll. Failed polls are logged with their outcome and do not stop the job.
    """
    spark = polls_df.sparkSession
    poll_log_folder = Folder(spark, poll_log_path).create()

    def write_batch(batch_df: DataFrame, load_id: Load) -> None:
        with cached(batch_df):
            append_lines(
                by_folder(to_timestamped_lines(batch_df).dropna(subset="line")),
                lake_path,
                load_id,
            )
            append_once(
                poll_log_folder, load_id, build_poll_log(batch_df).write.parquet
            )

    validated_df = validate_polls(polls_df)
    return StartedJob(
        run.each_batch(validated_df, write_batch),
        lambda: spark.read.schema(build_poll_log(validated_df).schema).parquet(
            poll_log_path
        ),
    )
