"""Tests for the dashboard's missing value handling and station filter."""

from pathlib import Path

import pytest

from dockpulse.jobs.dashboard import refresh_dashboard, get_displayed_values
from dockpulse.operators import panels
from dockpulse.schemas import WINDOW_DOCUMENT_SCHEMA
from tests.rows import at, make_df, collect_sorted_tuples

# (station name, hour of day, stored average of available bikes)
STORED_ROWS = [
    ("b", 1, "1"),
    ("a", 2, "2"),
    (None, 1, "9"),
    ("c", 3, "NaN"),
    ("c", 3, "n/a"),
    ("a", 1, " 4.0"),
]


@pytest.fixture
def documents(spark):
    rows = [
        (
            f"{index:024x}",
            (at(60 * hour), at(60 * hour + 10)),
            index % 3,
            name,
            bikes,
            "1.5",
        )
        for index, (name, hour, bikes) in enumerate(STORED_ROWS)
    ]
    return make_df(spark, rows, WINDOW_DOCUMENT_SCHEMA)


def test_null_names_are_excluded_from_station_charts_but_included_in_kpis(
    documents, store
):
    panel_dfs = refresh_dashboard(documents, store)
    assert collect_sorted_tuples(panel_dfs["kpi"]) == [(3, 16, 9, 0.64, "64.0%")]
    assert collect_sorted_tuples(panel_dfs["top"]) == [
        (1, "a", 3),
        (2, "b", 1),
        (3, "c", None),
    ]
    assert collect_sorted_tuples(panel_dfs["heat"], "name", "h01", "h02", "h03") == [
        ("a", 4, 2, None),
        ("b", 1, None, None),
    ]
    assert collect_sorted_tuples(panel_dfs["time"]) == [
        (at(60), 14 / 3, 1.5),
        (at(120), 2, 1.5),
        (at(180), None, 1.5),
    ]
    assert ("c", "avg_available_bikes", None) in collect_sorted_tuples(
        panel_dfs["stack"]
    )


def test_station_filter_applies_to_all_panels_except_station_list(
    spark, documents, store
):
    refresh_dashboard(documents, store)
    panel_dfs = refresh_dashboard(documents, store, station="a")
    assert collect_sorted_tuples(panel_dfs["stations"]) == [
        (0, "Toutes"),
        (1, "a"),
        (2, "b"),
        (3, "c"),
    ]
    assert collect_sorted_tuples(
        store.read(spark, "dashboard_kpi"), "stations", "bikes"
    ) == [(2, 6)]
    assert collect_sorted_tuples(panel_dfs["time"], "avg_available_bikes") == [
        (2,),
        (4,),
    ]
    for panel in ("top", "stack", "heat", "preview"):
        assert set(collect_sorted_tuples(panel_dfs[panel], "name")) == {("a",)}


def test_refresh_leaves_no_checkpoint_files(spark, documents, store):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    refresh_dashboard(documents, store)
    assert set(checkpoint_dir.iterdir()) == paths_before


def test_unknown_station_returns_only_zeroed_kpis(documents, store):
    values_df = get_displayed_values(refresh_dashboard(documents, store, station="A"))
    assert collect_sorted_tuples(values_df, "measure", "value") == [
        ("bikes", 0),
        ("share", None),
        ("stands", 0),
        ("stations", 0),
    ]


def test_preview_orders_by_id_and_falls_back_to_time(documents):
    exported_df = documents.withColumnsRenamed(
        {"object_id": "_id", "time_window": "window"}
    )
    assert collect_sorted_tuples(panels.raw_preview(exported_df, 2), "hour") == [
        (1,),
        (2,),
    ]
    assert collect_sorted_tuples(
        panels.raw_preview(documents.drop("object_id"), 2), "hour"
    ) == [(1,), (1,)]


@pytest.mark.usefixtures("many_tasks")
def test_station_options_are_indexed_in_code_point_order_across_partitions(spark):
    names = [
        "",
        "Toutes",
        "～",
        "😀",
        "é",
        *(f"Stop {number}" for number in range(300)),
    ]
    options_df = panels.station_options(
        make_df(spark, zip([None, *names, *names]), "name string")
    )
    assert collect_sorted_tuples(options_df) == list(
        enumerate(["Toutes", *sorted(names)])
    )
