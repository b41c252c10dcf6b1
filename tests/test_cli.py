"""Tests for every CLI subcommand, on a small dataset set up by collect, stream and dashboard."""

import json
import shlex
from datetime import UTC, datetime, timedelta

import pytest

from dockpulse.cli import STORE_STREAMS, TABLE_STREAMS, main
from dockpulse.jobs.retention import append_typed
from dockpulse.schemas import POLL_SCHEMA
from dockpulse.sources.store import Store
from tests.rows import (
    at,
    make_df,
    make_snapshot,
    make_snapshots_df,
    collect_sorted_tuples,
)


def body(minutes):
    records = [
        make_snapshot(minutes, 0, 12),
        make_snapshot(minutes, 8, 0, number=2, name="Bridge"),
    ]
    return json.dumps(records, default=str)


@pytest.fixture(scope="module")
def home(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("system")
    polls = [
        (minutes, "Aven", at(minutes), 200, body(minutes))
        for minutes in (0, 15, 30, 120)
    ]
    make_df(spark, polls, POLL_SCHEMA).write.parquet(f"{base_dir}/polls")
    for command in (
        f"collect --polls {base_dir}/polls --lake {base_dir}/lake",
        f"stream --lake {base_dir}/lake --store {base_dir}/store --checkpoint {base_dir}/checkpoint",
        f"dashboard --store {base_dir}/store --station Bridge",
    ):
        main(shlex.split(command), spark)
    return base_dir


@pytest.fixture
def shown_rows(spark, home, tmp_path, capsys):
    """Provide a function that runs a CLI command and returns the number of rows printed."""
    options = {
        "POLLS": f"--polls {home}/polls --lake {tmp_path}/lake",
        "LAKE": f"--lake {home}/lake",
        "WINDOWS": f"--store {home}/store",
        "STORE": f"--store {tmp_path}/store",
        "TABLE": f"--table {tmp_path}/table",
        "CHECKPOINT": f"--checkpoint {tmp_path}/checkpoint --partitions 2",
    }

    def run_and_count_rows(command):
        capsys.readouterr()
        main(
            shlex.split(
                " ".join(options.get(token, token) for token in command.split())
            ),
            spark,
        )
        return capsys.readouterr().out.count("\n|") - 1

    return run_and_count_rows


def test_pipeline_computes_dashboard_kpis_from_polls(spark, home):
    kpi_df = Store(f"{home}/store").read(spark, "dashboard_kpi")
    assert collect_sorted_tuples(kpi_df) == [(1, 48, 0, 1.0, "100.0%")]


@pytest.mark.parametrize(
    ("line", "rows"),
    [
        ("collect POLLS --load-id poller --load-number 7", 5),
        ("collect-stream POLLS TABLE CHECKPOINT", 4),
        ("chain POLLS STORE CHECKPOINT", 6),
        ("batch LAKE STORE --contract Aven --no-strict --station-collection aven", 2),
        ("batch LAKE STORE --store-format csv --store-option header=true", 2),
        ("backfill LAKE STORE", 16),
        ("quarantine LAKE STORE", 0),
        ("check-store STORE", 2),
        ("stream LAKE STORE CHECKPOINT --length '1 hour' --slide '1 hour'", 2),
        (
            "stream totals LAKE STORE CHECKPOINT --lateness '100 minutes' --collection slow",
            1,
        ),
        ("compact LAKE TABLE", 1),
        ("compact LAKE TABLE --days 2025-03-25 2025-03-26", 0),
        ("deviations LAKE WINDOWS CHECKPOINT --skip-clocks-ahead", 0),
        ("heatmap WINDOWS TABLE CHECKPOINT", 4),
        ("upsert WINDOWS TABLE --load-id first", 12),
    ],
)
def test_command_prints_expected_row_count(shown_rows, line, rows):
    assert shown_rows(line) == rows


@pytest.mark.parametrize("job", STORE_STREAMS)
def test_streaming_job_writes_to_store(shown_rows, job):
    expected_counts = {
        "windows": 12,
        "clean": 8,
        "totals": 3,
        "sessions": 2,
        "pairs": 4,
    }
    assert shown_rows(f"stream {job} LAKE STORE CHECKPOINT") == expected_counts[job]


@pytest.mark.parametrize("job", TABLE_STREAMS)
def test_streaming_job_writes_to_table(shown_rows, job):
    expected_counts = {"updates": 8, "latest": 2, "alerts": 1}
    assert shown_rows(f"track {job} LAKE TABLE CHECKPOINT") == expected_counts[job]


def test_merges_statistics_by_file_landing_date(shown_rows):
    today = datetime.now(UTC).date()
    assert (
        shown_rows(f"merge-stats LAKE TABLE {today - timedelta(days=1)} {today}") == 2
    )


def test_expires_typed_lake_data_before_cutoff(spark, shown_rows, lake):
    append_typed(
        make_snapshots_df(
            spark, make_snapshot(0, 1), make_snapshot(15, 2), make_snapshot(1440, 3)
        ),
        lake,
    )
    assert shown_rows(f"expire --lake {lake} TABLE --cutoff 2025-03-25") == 2


def test_report_accepts_only_options_supported_by_its_plan(shown_rows, small_tables):
    assert shown_rows(f"report kpi_totals STORE --tables {small_tables}") == 1
    assert (
        shown_rows(
            f"report station_filter STORE --tables {small_tables} --station None"
        )
        == 0
    )
    with pytest.raises(SystemExit, match="no setting station"):
        shown_rows(f"report kpi_totals STORE --tables {small_tables} --station Quay")
