"""Tests for time-series operators at day boundaries and time thresholds."""

import random
from datetime import date
from itertools import accumulate

from dockpulse.operators import series
from dockpulse.operators.history import find_closures
from dockpulse.operators.quality import find_clock_faults
from dockpulse.operators.trips import reconcile_flows
from dockpulse.schemas import DOCK_ATTEMPT_SCHEMA
from tests.rows import (
    READING_SCHEMA,
    at,
    make_df,
    make_snapshot,
    make_snapshots_df,
    collect_sorted_tuples,
)

MONDAY = date(2025, 3, 24)
TUESDAY = date(2025, 3, 25)
MINUTES_PER_DAY = 1440


def station(spark, bikes_by_minute):
    rows = [
        ("Aven", 1, at(minute), bikes, 20 - bikes)
        for minute, bikes in bikes_by_minute.items()
    ]
    return make_df(spark, rows, READING_SCHEMA)


def test_episode_spans_multiple_days_and_ends_at_gap(spark):
    end_minute = 3 * MINUTES_PER_DAY + 10
    zero_bike_readings = dict.fromkeys(
        [*range(1420, end_minute + 1, 30), end_minute + 31], 0
    )
    episodes_df = series.empty_full_episodes(
        station(spark, {1400: 20, **zero_bike_readings})
    )
    assert collect_sorted_tuples(
        episodes_df, "start_ts", "end_ts", "state", "readings"
    ) == [
        (at(1400), at(1400), "full", 1),
        (at(1420), at(end_minute), "empty", 98),
        (at(end_minute + 31), at(end_minute + 31), "empty", 1),
    ]


def test_forward_fill_is_limited_to_one_hour(spark):
    resampled_df = series.resample_forward_fill(
        station(
            spark,
            {MINUTES_PER_DAY - 15: 1, MINUTES_PER_DAY + 61: 2, MINUTES_PER_DAY + 62: 3},
        )
    )
    assert collect_sorted_tuples(resampled_df, "mark", "bikes") == [
        *((at(MINUTES_PER_DAY + minutes), 1) for minutes in (-15, 0, 15, 30, 45)),
        *((at(MINUTES_PER_DAY + minutes), 3) for minutes in (75, 90, 105, 120)),
    ]


def test_service_level_splits_durations_at_midnight(spark):
    daily_df = series.service_level_daily(
        station(spark, {MINUTES_PER_DAY - 5: 0, MINUTES_PER_DAY + 10: 20})
    )
    assert collect_sorted_tuples(daily_df.drop("contract", "stationcode")) == [
        (MONDAY, 300, 300, 0, 0),
        (TUESDAY, 2400, 600, 1800, 15),
    ]


def test_time_since_last_rebalancing_spans_days_without_events(spark):
    gap_minutes = 5 * MINUTES_PER_DAY
    events_df = series.rebalancing_events(
        station(spark, {0: 2, 15: 10, gap_minutes: 19, gap_minutes + 15: 3})
    )
    assert collect_sorted_tuples(events_df, "ts", "kind", "seconds_since_last") == [
        (at(15), "refill", None),
        (at(gap_minutes + 15), "removal", gap_minutes * 60),
    ]


def test_capacity_recommendation_excludes_rebalancing_events(spark):
    bikes_by_minute = {0: 15, 15: 8, 30: 1, 45: 15, 60: 9, 75: 3, 90: 6}
    capacity_df = series.recommend_capacity(station(spark, bikes_by_minute))
    assert collect_sorted_tuples(
        capacity_df, "stands_needed", "bikes_at_midnight", "stands_lacking"
    ) == [(26, 26, 6)]


def test_initial_stock_covers_net_outflow_and_net_inflow_days(spark):
    bikes_by_minute = {
        600: 10,
        615: 5,
        630: 0,
        MINUTES_PER_DAY + 600: 5,
        MINUTES_PER_DAY + 615: 10,
        MINUTES_PER_DAY + 630: 15,
    }
    capacity_df = series.recommend_capacity(station(spark, bikes_by_minute))
    assert collect_sorted_tuples(capacity_df, "stands_needed", "bikes_at_midnight") == [
        (20, 10)
    ]


def test_recommends_minimum_capacity_covering_90_percent_of_days(spark):
    rng = random.Random(1)
    cumulative_flows = [
        [
            [0, *accumulate(rng.randint(-7, 7) for _ in range(12))]
            for _ in range(10 + number)
        ]
        for number in range(25)
    ]
    rows = [
        ("Aven", number, at(day * MINUTES_PER_DAY + 15 * step), 100 + flow, 0)
        for number, daily_flows in enumerate(cumulative_flows)
        for day, steps in enumerate(daily_flows)
        for step, flow in enumerate(steps)
    ]

    def meets_coverage_target(daily_flows, stands, stock):
        covered_days = sum(
            all(0 <= stock + flow <= stands for flow in day) for day in daily_flows
        )
        return 10 * covered_days >= 9 * len(daily_flows)

    capacity_df = series.recommend_capacity(make_df(spark, rows, READING_SCHEMA))
    recommendations = collect_sorted_tuples(
        capacity_df, "stationcode", "stands_needed", "bikes_at_midnight"
    )
    for daily_flows, (_, stands, stock) in zip(
        cumulative_flows, recommendations, strict=True
    ):
        assert meets_coverage_target(daily_flows, stands, stock)
        assert not any(
            meets_coverage_target(daily_flows, stands - 1, candidate_stock)
            for candidate_stock in range(stands)
        )


def test_trips_are_assigned_to_right_closed_poll_intervals(spark):
    readings_df = station(
        spark,
        {
            MINUTES_PER_DAY - 10: 5,
            MINUTES_PER_DAY + 5: 4,
            MINUTES_PER_DAY + 20: 14,
            2000: 0,
        },
    )
    trips = [
        (-10, "rent"),
        (-9.999, "rent"),
        (1, "return"),
        (5, "rent"),
        (5.001, "return"),
    ]
    attempts = [
        (0, "Aven", 1, at(MINUTES_PER_DAY + minutes), action, True)
        for minutes, action in trips
    ]
    attempts.append((0, "Aven", 1, at(MINUTES_PER_DAY), "rent", False))
    attempts.append((0, "Aven", 1, at(1999), "rent", True))
    daily_df = reconcile_flows(
        readings_df, make_df(spark, attempts, DOCK_ATTEMPT_SCHEMA)
    )
    assert collect_sorted_tuples(daily_df) == [("Aven", 1, TUESDAY, 2, 1, 10, 2, 2, 9)]


def test_closure_ends_at_open_status_or_gap(spark):
    reports = [
        (0, "CLOSED"),
        (10, "UNKNOWN"),
        (20, "CLOSED"),
        (30, "CLOSED"),
        (30, "OPEN"),
    ]
    reports += [(45, "CLOSED"), (76, "CLOSED")]
    snapshots_df = make_snapshots_df(
        spark,
        *(make_snapshot(minutes, 0, status=status) for minutes, status in reports),
    )
    assert collect_sorted_tuples(
        find_closures(snapshots_df), "start_ts", "seconds", "polls"
    ) == [
        (at(0), 1200, 2),
        (at(45), 0, 1),
        (at(76), 0, 1),
    ]


def test_clock_skew_and_resets_are_distinguished_from_late_data(spark):
    polls = [
        (1, 70),
        (2, 100),
        (2, 70),
        (3, 10),
        (4, -2 * MINUTES_PER_DAY),
        (5, 10 - 31 * MINUTES_PER_DAY),
    ]
    rows = [
        make_snapshot(minutes, 0, number=number, landed_at=at(10))
        for number, minutes in polls
    ]
    assert collect_sorted_tuples(
        find_clock_faults(make_snapshots_df(spark, *rows))
    ) == [
        ("Aven", at(0), "ahead", 3, 2, 90 * 60),
        ("Aven", at(0), "reset", 1, 1, -31 * 86_400),
    ]


def test_totals_are_null_on_overflow(spark):
    rows = [
        ("Aven", number, at(minute), minute % 2 * 2**62, 0)
        for number in (1, 2)
        for minute in range(1, 6)
    ]
    readings_df = make_df(spark, rows, READING_SCHEMA)
    assert set(
        collect_sorted_tuples(series.hourly_flows(readings_df), "n_steps", "returns")
    ) == {(4, None)}
    assert set(
        collect_sorted_tuples(
            series.fleet_in_use(readings_df), "stations", "docked_bikes"
        )
    ) == {(2, None)}
