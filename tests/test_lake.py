"""Tests for data lake reads, appends and maintenance. All malformed lines are synthetic."""

import json
from datetime import date
from pathlib import Path

import pytest

from dockpulse.jobs.upkeep import compact, quarantine_lines
from dockpulse.operators.line_checks import profile_schema
from dockpulse.schemas import LAKE_LINE_SCHEMA
from dockpulse.streaming.feeds import start_clean_feed
from tests.rows import (
    at,
    make_df,
    make_snapshot,
    make_snapshots_df,
    collect_sorted_tuples,
)

EDGE_CASE_CONTRACTS = ["007", "7", "a/b = c%20", "x*y?[z]{1,2}", "L'Isle #1: été", ""]


def test_compaction_fully_rebuilds_only_selected_date_partitions(spark, table_path):
    monday = date(2025, 3, 24)
    tuesday = date(2025, 3, 25)
    archived_rows = [make_snapshot(0, 1), make_snapshot(15, 2), make_snapshot(1440, 3)]
    compact(make_snapshots_df(spark, *archived_rows), table_path)
    late_rows = [
        make_snapshot(30, 4, landed_at=at(3000)),
        make_snapshot(1455, 5, landed_at=at(3000)),
    ]
    partitions_df = compact(
        make_snapshots_df(spark, *archived_rows, *late_rows),
        table_path,
        days=(monday, monday),
    )
    assert collect_sorted_tuples(partitions_df, "poll_date", "rows_kept") == [
        (monday, 3),
        (tuesday, 1),
    ]


def test_schema_profile_uses_last_duplicate_key_and_merges_types(spark):
    lines = ['{"n":"1","n":1,"p":{"a":null,"b":{"c":1}}}', '{"n":1e3,"p":"{}"}', "[]"]
    profile_df = profile_schema(
        make_df(spark, [{"line": line} for line in lines], LAKE_LINE_SCHEMA)
    )
    assert collect_sorted_tuples(
        profile_df, "field", "json_type", "n_lines", "merged_type"
    ) == [
        ("_corrupt_record", "string", 1, "string"),
        ("n", "double", 1, "double"),
        ("n", "integer", 1, "double"),
        ("p", "object", 1, "string"),
        ("p", "string", 1, "string"),
        ("p.a", "null", 1, "string"),
        ("p.b", "object", 1, "object"),
    ]


def test_schema_profile_distinguishes_types_in_similar_lines(spark):
    large_integer = "1" * 20
    lines = [
        '{"n":1}',
        '{"n":2}',
        '{"n":3} x',
        '{"n":4.0}',
        f'{{"n":{large_integer}}}',
        f'{{"n":{large_integer}.0}}',
    ]
    profile_df = profile_schema(
        make_df(spark, [{"line": line} for line in lines], LAKE_LINE_SCHEMA)
    )
    assert collect_sorted_tuples(profile_df, "json_type", "n_lines") == [
        ("double", 2),
        ("integer", 3),
        ("string", 1),
    ]


def test_compaction_keeps_earliest_duplicate_and_overwrites_only_affected_partitions(
    spark, table_path
):
    monday_rows = [
        make_snapshot(0, 1, position=None),
        make_snapshot(0, 1, position=None, landed_at=at(90)),
        make_snapshot(0, 1, position={"lat": None, "lng": None}),
    ]
    other_rows = [
        make_snapshot(1440, 2),
        make_snapshot(5, 3, collection_timestamp="soon"),
    ]
    compact(make_snapshots_df(spark, *monday_rows, *other_rows), table_path)
    assert collect_sorted_tuples(
        compact(make_snapshots_df(spark, *monday_rows), table_path)
    ) == [
        ("Aven", None, 1, 1, at(5)),
        ("Aven", date(2025, 3, 24), 3, 2, at(0)),
        ("Aven", date(2025, 3, 25), 1, 1, at(1440)),
    ]
    assert len(list(Path(table_path).glob("contract=Aven/poll_date=*/*.parquet"))) == 3
