"""Convert raw vendor responses into the JSON lines that the collector writes to the lake."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    forall,
    from_json,
    isnotnull,
    lead,
    lit,
    posexplode_outer,
    sequence,
    size,
    timestamp_seconds,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructType

from dockpulse.functions.columns import evaluate_once
from dockpulse.functions.json_text import set_text_field, with_parsed
from dockpulse.functions.times import HOUR, period_index, format_poll_timestamp
from dockpulse.sources.scratch import materialize

FIRST_ERROR_STATUS = 400
FAILURE_OUTCOMES = ("no_response", "http_error", "bad_body")


def validate_polls(polls: DataFrame) -> DataFrame:
    """Give each poll its ``collection_timestamp``, ``outcome`` and the ``records`` to land.

    The outcome is the first that applies of 'no_response', 'http_error', 'bad_body' (anything
    but a well-formed JSON array of objects), 'empty' and 'landed'. Records stay JSON text, so
    fields that the schema does not know yet reach the lake too.
    """
    status = col("http_status")
    records = col("records")
    body = when(status < FIRST_ERROR_STATUS, col("body"))
    # When parsed as text, the JSON string "{}" is indistinguishable from an object. Reparse only
    # the bodies that may contain a string starting with a brace.
    is_unambiguous = ~body.contains('"{') & ~body.contains(r'"\u007')
    parses_as_structs = forall(from_json("body", ArrayType(StructType())), isnotnull)
    is_object_array = forall(records, lambda item: item.startswith("{")) & (
        is_unambiguous | parses_as_structs
    )
    outcome = (
        when(status.isNull(), "no_response")
        .when(status >= FIRST_ERROR_STATUS, "http_error")
        .when(~is_object_array.eqNullSafe(True), "bad_body")
        .when(size(records) == 0, "empty")
        .otherwise("landed")
    )
    parsed = with_parsed(polls, "records", body, ArrayType(StringType()))
    return parsed.withColumn("outcome", evaluate_once(outcome)).select(
        "poll_id",
        "contract",
        "polled_at",
        format_poll_timestamp("polled_at").alias("collection_timestamp"),
        "outcome",
        when(col("outcome") == "landed", records).otherwise(array()).alias("records"),
    )


def has_failed() -> Column:
    """Return whether a validated poll failed. An empty station list is not a failure."""
    return col("outcome").isin(*FAILURE_OUTCOMES)


def to_timestamped_lines(validated_polls: DataFrame) -> DataFrame:
    """Explode polls into one JSON ``line`` per record, with the poll timestamp as its last field.

    An existing ``collection_timestamp`` is replaced. Records are minified, and numbers with a
    fraction or an exponent are serialized as 64-bit floats, so ``1e3`` becomes ``1000.0``.
    A poll without records yields one row with null ``record_no`` and ``line``.
    """
    records = validated_polls.select(
        "*", posexplode_outer("records").alias("record_no", "json")
    )
    line = set_text_field(
        col("json"), "collection_timestamp", col("collection_timestamp")
    )
    return records.select("contract", "outcome", "record_no", line.alias("line"))


def build_poll_log(validated_polls: DataFrame) -> DataFrame:
    """Build an audit log with one row per poll, including failed polls."""
    return validated_polls.select(
        "poll_id",
        "contract",
        "collection_timestamp",
        "outcome",
        size("records").cast("bigint").alias("records_landed"),
    )


def hourly_health(validated_polls: DataFrame) -> DataFrame:
    """Count polls by outcome and records received, per contract and UTC hour.

    Each contract has a row for every hour from its first poll to the last poll of any contract.
    Hours without polls indicate a poller outage and have zero counts and a null ``failed_share``.
    """
    outcomes = (*FAILURE_OUTCOMES, "empty", "landed")
    hourly_counts = materialize(
        validated_polls.groupBy(
            "contract", period_index("polled_at", HOUR).alias("own")
        ).agg(
            count("*").alias("polls"),
            *(
                count_if(col("outcome") == outcome).alias(outcome)
                for outcome in outcomes
            ),
            F.sum(size("records")).alias("records"),
            avg(has_failed().cast("int")).alias("failed_share"),
        )
    )
    next_polled_hour = lead("own").over(Window.partitionBy("contract").orderBy("own"))
    span_end = coalesce(
        next_polled_hour - 1, lit(hourly_counts.agg(F.max("own")).first()[0])
    )
    spans = hourly_counts.withColumn("until", span_end)
    is_polled = col("hour") == col("own")
    count_cols = ("polls", *outcomes, "records")
    return spans.withColumn("hour", explode(sequence("own", "until"))).select(
        "contract",
        timestamp_seconds(col("hour") * HOUR).alias("hour_start"),
        *(
            when(is_polled, col(column)).otherwise(0).alias(column)
            for column in count_cols
        ),
        when(is_polled, col("failed_share")).alias("failed_share"),
    )
