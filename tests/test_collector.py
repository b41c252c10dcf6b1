"""Tests for batch and streaming poll ingestion. All responses, valid or malformed, are synthetic."""

import json
import os
from pathlib import Path

import pytest

from dockpulse.jobs.chain import run_polls_to_series
from dockpulse.jobs.collector import ingest_polls
from dockpulse.operators.polls import validate_polls, hourly_health
from dockpulse.schemas import POLL_SCHEMA
from dockpulse.sources.polls import RESPONSE_FILES, read_polls, stream_polls
from dockpulse.streaming.collector import start_collector
from tests.rows import at, make_df, collect_sorted_tuples

STATIONS = [
    {"number": number, "available_bikes": 4, "bonus": [True]} for number in range(7)
]
POLLS = [
    (1, "Aven", at(0.999 / 60), 200, json.dumps(STATIONS, indent=2)),
    (2, "Brel", at(15), 304, json.dumps(STATIONS[:1] * 2)),
    (3, "Aven", at(30), 200, "[]"),
    (4, "Aven", at(45), None, None),
    (5, "Aven", at(60), 503, json.dumps(STATIONS)),
    (6, "Aven", at(75), 200, json.dumps(STATIONS)[:-1]),
    (7, "Aven", at(90), 200, json.dumps([*STATIONS, 7])),
]


def read_lake_files(lake):
    return {path: path.read_bytes() for path in Path(lake).glob("contract=*/*.json")}


def test_writes_no_records_when_all_polls_fail(spark, lake):
    result = ingest_polls(make_df(spark, POLLS[3:], POLL_SCHEMA), lake)
    assert (result.polls, result.failed_polls, result.records_written) == (4, 4, 0)
    assert result.preview.isEmpty()


def test_response_body_must_be_an_array_of_json_objects(spark):
    expected_outcomes = {
        '[{"name": "{}"}, { }]': "landed",
        '[{}, "{}"]': "bad_body",
        r'[{}, "\u007B}"]': "bad_body",
        "[{}, null]": "bad_body",
        "[[{}]]": "bad_body",
        "{}": "bad_body",
    }
    polls = [
        (index, "Aven", at(0), 200, body)
        for index, body in enumerate(expected_outcomes)
    ]
    validated_df = validate_polls(make_df(spark, polls, POLL_SCHEMA))
    assert collect_sorted_tuples(validated_df, "poll_id", "outcome") == list(
        enumerate(expected_outcomes.values())
    )


def test_hourly_health_reports_zero_polls_during_poller_outage(spark):
    polls = [*POLLS[:5], (8, "Aven", at(190), 200, "[]")]
    health_df = hourly_health(validate_polls(make_df(spark, polls, POLL_SCHEMA)))
    assert collect_sorted_tuples(
        health_df, "contract", "hour_start", "polls", "records", "failed_share"
    ) == [
        ("Aven", at(0), 3, 7, 1 / 3),
        ("Aven", at(60), 1, 0, 1),
        ("Aven", at(120), 0, 0, None),
        ("Aven", at(180), 1, 0, 0),
        ("Brel", at(0), 1, 2, 0),
        *(("Brel", at(minutes), 0, 0, None) for minutes in (60, 120, 180)),
    ]


def test_response_files_use_modification_time_as_poll_time(spark, lake, run, tmp_path):
    response_file = tmp_path / "responses" / "contract=Aven" / "first.json"
    response_file.parent.mkdir(parents=True)
    response_file.write_text(json.dumps(STATIONS, indent=2))
    os.utime(response_file, (at(15).timestamp(),) * 2)
    responses_path = str(tmp_path / "responses")
    ledger_path = str(tmp_path / "ledger")

    assert (
        ingest_polls(
            read_polls(spark, responses_path, RESPONSE_FILES), lake
        ).records_written
        == 7
    )
    job = start_collector(
        stream_polls(spark, responses_path, RESPONSE_FILES), lake, ledger_path, run
    )
    assert collect_sorted_tuples(job.result().drop("poll_id")) == [
        ("Aven", "20250324_001500", "landed", 7)
    ]


def test_pipeline_processes_new_polls_incrementally(spark, lake, store, run):
    def ingest_and_collect_series(minutes, bikes):
        body = json.dumps([{"number": 1, "available_bikes": bikes}])
        polls_df = make_df(
            spark, [(minutes, "Aven", at(minutes), 200, body)], POLL_SCHEMA
        )
        series_df = run_polls_to_series(polls_df, lake, store, run)
        return collect_sorted_tuples(
            series_df, "window_start", "stations", "avg_available_bikes"
        )

    assert ingest_and_collect_series(0, 2) == ingest_and_collect_series(7, 4) == []
    assert ingest_and_collect_series(20, 9) == [(at(-5), 1, 2), (at(0), 1, 3)]
