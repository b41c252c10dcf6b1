"""Explicit schemas for all job inputs."""

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# A composite key is needed because station numbers repeat across contracts and names can change.
STATION_KEY = ("contract", "stationcode")

POSITION_SCHEMA = StructType(
    [StructField("lat", DoubleType()), StructField("lng", DoubleType())]
)

# One record per station per poll: the vendor's fields plus the collection timestamp.
STATION_RECORD_SCHEMA = StructType(
    [
        StructField("number", LongType()),
        StructField("contract_name", StringType()),
        StructField("name", StringType()),
        StructField("address", StringType()),
        StructField("bike_stands", LongType()),
        StructField("available_bike_stands", LongType()),
        StructField("available_bikes", LongType()),
        StructField("status", StringType()),
        StructField("last_update", LongType()),
        StructField("collection_timestamp", StringType()),
        StructField("position", POSITION_SCHEMA),
    ]
)

LAKE_RECORD_SCHEMA = StructType(
    [*STATION_RECORD_SCHEMA, StructField("contract", StringType())]
)

SNAPSHOT_SCHEMA = StructType(
    [*LAKE_RECORD_SCHEMA, StructField("landed_at", TimestampType())]
)

LAKE_LINE_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("line_no", IntegerType()),
        StructField("contract", StringType()),
        StructField("landed_at", TimestampType()),
        StructField("line", StringType()),
    ]
)

POLL_SCHEMA = StructType(
    [
        StructField("poll_id", LongType()),
        StructField("contract", StringType()),
        StructField("polled_at", TimestampType()),
        StructField("http_status", IntegerType()),
        StructField("body", StringType()),
    ]
)

TIME_WINDOW_SCHEMA = StructType(
    [StructField("start", TimestampType()), StructField("end", TimestampType())]
)

# A window aggregate as written by the streaming job.
WINDOW_MEAN_SCHEMA = StructType(
    [
        StructField("time_window", TIME_WINDOW_SCHEMA),
        StructField("stationcode", LongType()),
        StructField("name", StringType()),
        StructField("avg_available_bikes", DoubleType()),
        StructField("avg_available_stands", DoubleType()),
    ]
)

# A window aggregate exported from a document store, with its document ID and measures as strings.
WINDOW_DOCUMENT_SCHEMA = StructType(
    [
        StructField("object_id", StringType()),
        StructField("time_window", TIME_WINDOW_SCHEMA),
        StructField("stationcode", LongType()),
        StructField("name", StringType()),
        StructField("avg_available_bikes", StringType()),
        StructField("avg_available_stands", StringType()),
    ]
)

CITY_CONTRACT_SCHEMA = StructType(
    [
        StructField("contract", StringType()),
        StructField("brand", StringType()),
        StructField("region_name", StringType()),
        StructField("time_zone", StringType()),
    ]
)

# One rental or return attempt, logged by a terminal equipped with a rider counter.
DOCK_ATTEMPT_SCHEMA = StructType(
    [
        StructField("attempt_id", LongType()),
        StructField("contract", StringType()),
        StructField("number", LongType()),
        StructField("attempted_at", TimestampType()),
        StructField("action", StringType()),
        StructField("served", BooleanType()),
    ]
)

TRUCK_DEPOT_SCHEMA = StructType(
    [
        StructField("depot_id", LongType()),
        StructField("contract", StringType()),
        StructField("position", POSITION_SCHEMA),
        StructField("truck_capacity", IntegerType()),
    ]
)
