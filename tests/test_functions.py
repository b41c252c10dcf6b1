"""Tests for column expressions against plain Python reference implementations."""

import json
import math
import re
from datetime import UTC, datetime
from itertools import pairwise, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, unix_seconds
from pyspark.sql.types import DoubleType, StringType

from dockpulse.functions.geo import (
    METRES_PER_DEGREE,
    great_circle_metres,
    hilbert_index,
)
from dockpulse.functions.numbers import (
    to_finite_double,
    format_percent,
    truncate_to_count,
)
from dockpulse.functions.times import format_poll_timestamp, with_poll_time
from tests.rows import make_df, collect_sorted_tuples


def parse_epoch_seconds_strict(text):
    if not re.fullmatch(r"[0-9]{8}_[0-9]{6}", text):
        return None
    fields = [
        int(text[start:end])
        for start, end in ((0, 4), (4, 6), (6, 8), (9, 11), (11, 13), (13, 15))
    ]
    try:
        return int(datetime(*fields, tzinfo=UTC).timestamp())
    except ValueError:
        return None


def test_poll_time_is_parsed_strictly(spark):
    dates = product(
        (0, 1, 1582, 1900, 1969, 2000, 2024, 2025, 9999), range(14), range(33)
    )
    raw_timestamps = [
        f"{year:04d}{month:02d}{day:02d}_235959" for year, month, day in dates
    ]
    raw_timestamps += [
        f"20250330_{time_part}"
        for time_part in ("023000", "240000", "126000", "120060", "12000")
    ]
    raw_timestamps += [
        "",
        "n/a",
        " 20250330_120000",
        "20250330_120000\n",
        "20250330T120000",
    ]
    raw_timestamps += [
        "20250330_12000 ",
        "20250330_1200_0",
        "20250330_1200.0",
        "-0250330_120000",
    ]
    raw_timestamps += ["+0250330_120000", "٢٠٢٥0330_120000"]
    parsed_df = with_poll_time(
        make_df(spark, zip(raw_timestamps), "collection_timestamp string")
    )
    actual = dict(collect_sorted_tuples(parsed_df.withColumn("ts", unix_seconds("ts"))))
    assert actual == {text: parse_epoch_seconds_strict(text) for text in raw_timestamps}


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(st.datetimes(timezones=st.just(UTC)), min_size=20, max_size=60))
def test_poll_timestamp_round_trip_truncates_to_seconds(spark, timestamps):
    polls_df = make_df(spark, zip(timestamps), "polled_at timestamp")
    parsed_df = with_poll_time(
        polls_df.select(
            format_poll_timestamp("polled_at").alias("collection_timestamp")
        )
    )
    assert collect_sorted_tuples(parsed_df, "ts") == sorted(
        (ts.replace(microsecond=0),) for ts in timestamps
    )


def test_to_finite_double_parses_only_finite_decimal_strings(spark):
    valid_cases = {
        " 7.0 ": 7,
        "1.200e+01": 12,
        ".5": 0.5,
        "-2.": -2,
        "+3": 3,
        "1e-999": 0,
    }
    invalid_inputs = [
        "7,5",
        "NaN",
        "Infinity",
        "-inf",
        "1e999",
        "7d",
        "0x1p3",
        "1 2",
        "\t7",
        "e1",
    ]
    invalid_inputs += ["", None]
    df = make_df(spark, zip([*valid_cases, *invalid_inputs]), "text string")
    parsed_df = df.select("text", to_finite_double(col("text"), StringType()))
    assert dict(collect_sorted_tuples(parsed_df)) == valid_cases | dict.fromkeys(
        invalid_inputs
    )


def test_to_finite_double_converts_nan_and_infinity_to_null(spark):
    df = make_df(
        spark, enumerate([1.5, math.nan, math.inf, -math.inf]), "id int, value double"
    )
    cleaned_df = df.select("id", to_finite_double(col("value"), DoubleType()))
    assert collect_sorted_tuples(cleaned_df) == [
        (0, 1.5),
        (1, None),
        (2, None),
        (3, None),
    ]


def test_truncate_to_count_rounds_toward_zero_and_tolerates_float_error(spark):
    expected = {2.9999999999: 3, 2.99999: 2, -2.5: -2}
    totals_df = make_df(spark, zip(expected), "total double")
    assert (
        dict(
            collect_sorted_tuples(
                totals_df.select("total", truncate_to_count(col("total")))
            )
        )
        == expected
    )


def test_format_percent_matches_python_formatting(spark):
    ratios = [step / 2000 for step in range(-40, 2001)] + [12.3456]
    formatted_df = make_df(spark, zip(ratios), "share double").select(
        "*", format_percent(col("share"))
    )
    assert dict(collect_sorted_tuples(formatted_df)) == {
        ratio: f"{ratio:.1%}" for ratio in ratios
    }


@pytest.mark.parametrize(
    ("positions", "degrees"),
    [
        ((10, 20, 10, 20), 0),
        ((0, 179.5, 0, -179.5), 1),
        ((89, 0, 89, 180), 2),
        ((0, 0, 0, 180), 180),
    ],
)
def test_great_circle_distance_matches_arc_length(spark, positions, degrees):
    metres = spark.range(1).select(great_circle_metres(*map(lit, positions))).first()[0]
    assert metres == pytest.approx(degrees * METRES_PER_DEGREE)


def test_consecutive_hilbert_indices_map_to_adjacent_cells(spark):
    cells_df = make_df(spark, product(range(16), repeat=2), "x int, y int")
    lat, lng = (col(axis) * 24 - 180 for axis in ("y", "x"))
    ordered_cells = collect_sorted_tuples(
        cells_df.select(hilbert_index(lat, lng, bits=4), "x", "y")
    )
    assert [index for index, _, _ in ordered_cells] == list(range(256))
    assert all(
        math.dist(cell[1:], next_cell[1:]) == 1
        for cell, next_cell in pairwise(ordered_cells)
    )
