"""Readers for archived tables, each a ``<name>.parquet`` file or folder in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from dockpulse import schemas
from dockpulse.sources.files import Folder

SCHEMAS = {
    "station_snapshots": schemas.SNAPSHOT_SCHEMA,
    "lake_lines": schemas.LAKE_LINE_SCHEMA,
    "poll_payloads": schemas.POLL_SCHEMA,
    "window_docs": schemas.WINDOW_DOCUMENT_SCHEMA,
    "city_contracts": schemas.CITY_CONTRACT_SCHEMA,
    "dock_attempts": schemas.DOCK_ATTEMPT_SCHEMA,
    "truck_depots": schemas.TRUCK_DEPOT_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, regardless of partition layout."""
    schema = SCHEMAS[name]
    return (
        spark.read.schema(schema)
        .parquet(table_path(data_dir, name))
        .selectExpr(schema.names)
    )


def read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the station snapshots (one row per station and poll), the input to most reports."""
    return read_table(spark, data_dir, "station_snapshots")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table's files as a stream, without copying them."""
    path = table_path(data_dir, name)
    if Folder(spark, path).is_file():
        # File streams accept a folder or a glob but not a single file, so add braces to form a glob.
        path = table_path(data_dir, f"{{{name}}}")
    return (
        spark.readStream.schema(SCHEMAS[name])
        .parquet(path)
        .selectExpr(SCHEMAS[name].names)
    )
