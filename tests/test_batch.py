"""Tests for batch statistics and the window backfill."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import assert_true, col

from dockpulse.jobs.batch import backfill_windows, merge_arrivals, run_batch
from dockpulse.operators.audit import audit_windows, simulate_streaming_windows
from dockpulse.operators.windows import flatten_windows
from dockpulse.sources.keyed_table import KeyedTable
from tests.rows import at, make_snapshot, make_snapshots_df, collect_sorted_tuples

MONDAY = date(2025, 3, 24)
TUESDAY = date(2025, 3, 25)


def test_merges_arrivals_by_day_and_skips_loaded_days(spark, table_path):
    snapshots_df = make_snapshots_df(
        spark, make_snapshot(1439.999, 1), make_snapshot(0, 5, landed_at=at(1440))
    )

    def merge(source_df, *days):
        stats_df = merge_arrivals(source_df, days, KeyedTable(spark, table_path))
        return collect_sorted_tuples(stats_df, "n_rows", "avg_available_bikes")

    assert merge(snapshots_df, MONDAY) == [(1, 1)]
    assert merge(snapshots_df, MONDAY, TUESDAY, TUESDAY) == [(2, 3)]
    fail_on_read_df = snapshots_df.filter(assert_true(col("number") == 0).isNull())
    assert merge(fail_on_read_df, MONDAY, TUESDAY) == [(2, 3)]


def test_backfill_overwrites_previous_windows(spark, store):
    backfill_windows(make_snapshots_df(spark, make_snapshot(500, 9)), store)
    windows_df = backfill_windows(
        make_snapshots_df(spark, make_snapshot(0, 1), make_snapshot(5, 3)), store
    )
    assert collect_sorted_tuples(
        flatten_windows(windows_df), "window_start", "window_end", "avg_available_bikes"
    ) == [
        (at(-5), at(5), 1),
        (at(0), at(10), 2),
        (at(5), at(15), 3),
    ]


def test_malformed_lines_are_read_as_null_records(spark, lake, store):
    Path(lake, "contract=Aven").mkdir()
    # Synthetic malformed lines: neither is exactly one JSON object.
    Path(lake, "contract=Aven", "a.json").write_text(
        '[{"number":1},{"number":2}]\n{"number":3} x'
    )
    assert collect_sorted_tuples(
        run_batch(spark, lake, store).by_station, "stationcode"
    ) == [(None,)]


@pytest.mark.parametrize(
    ("pace_seconds", "verdicts"), [(60, (0, 2, 2, 2, 2.0)), (86_400, (4, 0, 0, 2, 0.0))]
)
def test_audit_classifies_each_window_exactly_once(spark, pace_seconds, verdicts):
    late_rows = [
        make_snapshot(11, 5, landed_at=at(70)),
        make_snapshot(30, 3, landed_at=at(70)),
    ]
    snapshots_df = make_snapshots_df(
        spark, make_snapshot(10, 1), make_snapshot(60, 2), *late_rows
    )
    assert collect_sorted_tuples(
        audit_windows(simulate_streaming_windows(snapshots_df, pace_seconds))
    ) == [(MONDAY, *verdicts)]
