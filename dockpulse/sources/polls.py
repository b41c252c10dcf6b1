"""Readers for polls stored as a table of responses or as one file per response."""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, lit, xxhash64
from pyspark.sql.streaming import DataStreamReader

from dockpulse.schemas import POLL_SCHEMA

# Format name for raw response bodies saved by any HTTP client as ``contract=<name>/<file>``.
RESPONSE_FILES = "responses"


def read_polls(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read the polls at ``path``, stored in any Spark file format or as ``RESPONSE_FILES``.

    Each response file is treated as a successful poll made at the file's modification time.
    """
    return _load_polls(spark.read, path, file_format)


def stream_polls(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Streaming version of :func:`read_polls`. Input files must be written atomically."""
    return _load_polls(spark.readStream, path, file_format)


def _load_polls(
    reader: DataFrameReader | DataStreamReader, path: str, file_format: str
) -> DataFrame:
    if file_format != RESPONSE_FILES:
        return reader.load(path, file_format, POLL_SCHEMA)
    return (
        reader.schema("value string, contract string")
        .text(path, wholetext=True)
        .select(
            xxhash64("contract", "_metadata.file_name").alias("poll_id"),
            "contract",
            col("_metadata.file_modification_time").alias("polled_at"),
            lit(200).alias("http_status"),
            col("value").alias("body"),
        )
    )
