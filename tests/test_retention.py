"""Tests for replacing expired data in the lake with hourly summaries."""

from datetime import date
from pathlib import Path

import pytest

from dockpulse.jobs import retention
from dockpulse.jobs.retention import append_typed, expire
from dockpulse.sources.keyed_table import KeyedTable
from tests.faults import crash_in
from tests.rows import at, make_snapshot, make_snapshots_df, collect_sorted_tuples

TUESDAY = date(2025, 3, 25)
WEDNESDAY = date(2025, 3, 26)


@pytest.mark.parametrize(
    ("owner", "step", "call"),
    [(KeyedTable, "_publish_staged", 2), (retention, "side_by_side", 1)],
    ids=["while merging", "before the lake is rewritten"],
)
def test_interrupted_run_recovers_on_retry_with_later_cutoff(
    spark, lake, table_path, owner, step, call
):
    late_snapshot = make_snapshot(30, 6, landed_at=at(1440))
    recent_snapshot = make_snapshot(2880, 9)
    append_typed(
        make_snapshots_df(
            spark,
            make_snapshot(0, 1),
            make_snapshot(15, 2),
            late_snapshot,
            recent_snapshot,
        ),
        lake,
    )
    retained_paths = set(Path(lake).glob(f"*/landed_date={WEDNESDAY}/*"))
    summaries = KeyedTable(spark, table_path)
    with crash_in(owner, step, call=call):
        expire(spark, lake, summaries, TUESDAY)

    tiers_df = expire(spark, lake, summaries, WEDNESDAY)
    assert collect_sorted_tuples(
        tiers_df, "tier", "hour_start", "n_rows", "bikes_sum"
    ) == [
        ("raw", at(2880), 1, 9),
        ("summary", at(0), 3, 9),
    ]
    assert retained_paths and all(path.exists() for path in retained_paths)
