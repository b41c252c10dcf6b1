"""Collector job that ingests raw poll responses into the lake as timestamped records."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import coalesce, count, count_if, lit

from dockpulse.operators.polls import validate_polls, has_failed, to_timestamped_lines
from dockpulse.schemas import STATION_RECORD_SCHEMA
from dockpulse.sources.files import Folder
from dockpulse.sources.lake import append_lines, by_folder
from dockpulse.sources.loads import Load, was_appended

logger = logging.getLogger(__name__)

# Columns and row limit for the preview of newly ingested records.
PREVIEW_COLUMNS = ("number", "name", "available_bikes", "bike_stands")
PREVIEW_RECORDS = 5


@dataclass(frozen=True)
class IngestResult:
    """Record preview and metrics from one collector run."""

    preview: DataFrame
    polls: int = 0
    failed_polls: int = 0
    records_received: int = 0
    records_written: int = 0


def ingest_polls(
    polls_df: DataFrame, lake: str, load_id: Load | None = None
) -> IngestResult:
    """Append each successful poll's records to its contract's directory in a single pass.

    Failed polls are skipped without failing the job. Metrics are collected in the write tasks,
    and Spark counts each task once regardless of retries.

    Passing ``load_id`` makes the run idempotent, so it is safe to retry after a crash. If all polls
    were already read, the retry only completes the load and reports zero counts.
    """
    metrics = Observation()
    lines_df = by_folder(to_timestamped_lines(validate_polls(polls_df))).observe(
        metrics,
        count_if(coalesce("record_no", lit(0)) == 0).alias("polls"),
        count_if(has_failed()).alias("failed_polls"),
        count("record_no").alias("records_received"),
        count("line").alias("records_written"),
    )
    already_appended = load_id is not None and was_appended(
        Folder(polls_df.sparkSession, lake), load_id
    )
    written_files = append_lines(lines_df.dropna(subset="line"), lake, load_id)

    # Written files are never empty, so PREVIEW_RECORDS files are enough to fill the preview.
    ingested_df = polls_df.sparkSession.read.schema(STATION_RECORD_SCHEMA).json(
        written_files[:PREVIEW_RECORDS]
    )
    preview_df = ingested_df.select(*PREVIEW_COLUMNS).limit(PREVIEW_RECORDS)
    result = (
        IngestResult(preview_df)
        if already_appended
        else IngestResult(preview_df, **metrics.get)
    )
    logger.info(
        "%(polls)d polls, %(failed_polls)d failed; "
        "%(records_received)d records received, %(records_written)d written",
        vars(result),
    )
    return result
