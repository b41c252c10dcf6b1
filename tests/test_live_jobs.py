"""Tests for stateful streaming jobs: alerts, pairs, terminal updates and live tables."""

import random
from dataclasses import replace
from datetime import timedelta

import pytest

from dockpulse.schemas import WINDOW_MEAN_SCHEMA
from dockpulse.streaming.alerts import start_empty_alerts
from dockpulse.streaming.feeds import start_terminal_updates
from dockpulse.streaming.live_tables import start_heatmap_cells, start_latest_state
from dockpulse.streaming.signals import start_full_empty_pairs
from tests.faults import delete_last_commit
from tests.rows import at, make_df, collect_sorted_tuples


def compute_expected_alerts(rows):
    empty_since, alerted = {}, set()
    for row in rows:
        station = row["number"]
        ts = row["landed_at"]
        bikes = row["available_bikes"]
        empty_since[station] = None if bikes else empty_since.get(station) or ts
        if station in alerted:
            if bikes >= 3:
                alerted.remove(station)
                yield station, ts, "cleared", bikes
        elif not bikes and ts - empty_since[station] >= timedelta(minutes=30):
            alerted.add(station)
            yield station, ts, "raised", bikes


def test_heatmap_batch_replay_is_idempotent(spark, store, table_path, run):
    def append_and_collect_cells(*windows):
        rows = [
            ((at(start), at(start + 10)), 1, "Quay", bikes, None)
            for start, bikes in windows
        ]
        store.append(make_df(spark, rows, WINDOW_MEAN_SCHEMA), "windows")
        stream_df = store.read_stream(spark, "windows", WINDOW_MEAN_SCHEMA)
        return collect_sorted_tuples(
            start_heatmap_cells(stream_df, table_path, run).result()
        )

    assert append_and_collect_cells((0, 1.0), (60, 5.0), (120, None)) == [
        ("Quay", 0, 1, 1),
        ("Quay", 1, 1, 5),
    ]
    delete_last_commit(run)
    assert append_and_collect_cells((1440, 2.0)) == [
        ("Quay", 0, 2, 1.5),
        ("Quay", 1, 1, 5),
    ]
