"""Validation and schema drift profiling for the data lake's raw lines."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    flatten,
    from_json,
    inline,
    lit,
    map_entries,
    nullif,
    reverse,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import MapType, StringType

from dockpulse.functions.geo import is_valid_position
from dockpulse.functions.json_text import (
    is_blank,
    json_type,
    tag_strings,
    untagged,
    with_parsed,
    with_shape,
)
from dockpulse.functions.numbers import INT_MAX
from dockpulse.functions.times import with_poll_time
from dockpulse.schemas import STATION_RECORD_SCHEMA

CORRUPT_FIELD = "_corrupt_record"

_JSON_OBJECT_TYPE = MapType(StringType(), StringType())


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Add each line's typed fields, its ``ts`` and the first rejection ``reason``, if any."""
    parsed_df = with_parsed(lines_df, "record", col("line"), STATION_RECORD_SCHEMA)
    typed_df = with_poll_time(parsed_df.select("*", "record.*"))
    valid_capacity, valid_bikes, valid_stands = (
        col(count_col).between(0, INT_MAX)
        for count_col in ("bike_stands", "available_bikes", "available_bike_stands")
    )
    reason = (
        when(is_blank(col("line")), "blank")
        .when(col("record").isNull(), "malformed")
        .when(col("number").isNull(), "bad_number")
        .when(col("ts").isNull(), "bad_timestamp")
        .when(
            ~(valid_capacity & valid_bikes & valid_stands).eqNullSafe(True), "bad_count"
        )
        .when(~is_valid_position(col("position")), "bad_position")
    )
    return typed_df.withColumn("reason", reason).drop("record")


def profile_schema(lines_df: DataFrame) -> DataFrame:
    """Report the line count and first-seen time per contract, field and JSON type.

    Covers top-level keys and keys nested one level deep. ``merged_type`` is the type needed to
    read the field across the whole lake.

    Most lines share a few JSON shapes, so only one sample line per shape is parsed.
    """
    non_blank_df = with_shape(
        lines_df.filter(~is_blank(col("line"))), "shape", col("line")
    )
    samples_df = non_blank_df.groupBy("contract", "shape").agg(
        F.min("line").alias("line"),
        count("*").alias("lines"),
        F.min("landed_at").alias("since"),
    )
    parsed_df = with_parsed(
        samples_df, "members", tag_strings(col("line")), _JSON_OBJECT_TYPE
    )
    corrupt_fallback = array(_field_type_struct(lit(CORRUPT_FIELD), lit("string")))
    fields_df = parsed_df.select(
        "*", inline(coalesce(_extract_field_types(col("members")), corrupt_fallback))
    )
    field_stats_df = fields_df.groupBy("contract", "field", "json_type").agg(
        F.sum("lines").alias("n_lines"), F.min("since").alias("first_landed_at")
    )
    observed_types = sort_array(
        collect_set(nullif("json_type", lit("null"))).over(Window.partitionBy("field"))
    )
    merged_type = (
        when(size(observed_types) == 1, observed_types[0])
        .when(observed_types == lit(["double", "integer"]), "double")
        .otherwise("string")
    )
    return field_stats_df.withColumn("merged_type", merged_type)


def _extract_field_types(json_object: Column) -> Column:
    """Return the distinct (field, json_type) pairs of one parsed line."""

    def flatten_entry(entry: Column) -> Column:
        name = untagged(entry["key"])
        value = entry["value"]
        parent = array(_field_type_struct(name, json_type(value)))
        children = transform(
            _deduplicate_entries(from_json(value, _JSON_OBJECT_TYPE)),
            lambda child: _field_type_struct(
                concat(name, lit("."), untagged(child["key"])),
                json_type(child["value"]),
            ),
        )
        return when(value.startswith("{"), concat(parent, children)).otherwise(parent)

    return array_distinct(
        flatten(transform(_deduplicate_entries(json_object), flatten_entry))
    )


def _deduplicate_entries(json_object: Column) -> Column:
    """Return a parsed object's entries, keeping the last one per key as JSON parsers do."""

    def keep_first_per_key(entries: Column) -> Column:
        return F.filter(
            entries,
            lambda entry, index: array_position(entries["key"], entry["key"])
            == index + 1,
        )

    # The one-element array binds the entries to a lambda variable, so they are evaluated only once.
    return transform(array(reverse(map_entries(json_object))), keep_first_per_key)[0]


def _field_type_struct(field_name: Column, field_type: Column) -> Column:
    return struct(field_name.alias("field"), field_type.alias("json_type"))
