"""Dashboard refresh job that builds one small table per panel from the stored windows."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, substring

from dockpulse.operators import panels
from dockpulse.operators.windows import load_windows
from dockpulse.session import side_by_side
from dockpulse.sources.scratch import materialize, scratch_scope
from dockpulse.sources.store import Store

_DISPLAY_NAMES = {
    "avg_available_bikes": "bikes",
    "avg_available_stands": "stands",
    "bike_share": "share",
}


def refresh_dashboard(
    documents_df: DataFrame, store: Store, station: str = panels.ALL_STATIONS
) -> dict[str, DataFrame]:
    """Overwrite each panel's ``dashboard_<panel>`` collection and return the stored panels.

    ``station`` filters every panel except the station list.
    """

    def write_panel(name: str, builder: Callable[[], DataFrame]) -> DataFrame:
        return store.overwrite(builder(), f"dashboard_{name}")

    with scratch_scope(documents_df.sparkSession):
        builders = _get_panel_builders(documents_df, station)
        write_tasks = (
            partial(write_panel, name, builder) for name, builder in builders.items()
        )
        return dict(
            zip(builders, side_by_side(documents_df.sparkSession, *write_tasks))
        )


def _get_panel_builders(
    documents_df: DataFrame, station: str
) -> dict[str, Callable[[], DataFrame]]:
    """Return a builder function for each panel, keyed by panel name.

    The documents are pre-aggregated by name, station and hour of day. Five panels reuse these
    partial aggregates, so only the time series and the preview rescan the documents.
    """
    partial_aggs_df = panels.to_partial_aggregates(load_windows(documents_df))
    hourly_aggs_df = materialize(
        panels.merge_partial_aggregates(partial_aggs_df, "name", "stationcode", "hour")
    )
    filter_station = partial(panels.choose_station, station=station)
    return {
        "stations": lambda: panels.station_options(hourly_aggs_df),
        "kpi": lambda: panels.kpi_totals(filter_station(hourly_aggs_df)),
        "time": lambda: panels.occupancy_by_time(filter_station(partial_aggs_df)),
        "top": lambda: panels.top_stations(filter_station(hourly_aggs_df)),
        "stack": lambda: panels.stacked_long(filter_station(hourly_aggs_df)),
        "heat": lambda: panels.hour_heatmap(filter_station(hourly_aggs_df)),
        "preview": lambda: panels.raw_preview(filter_station(documents_df)),
    }


def get_displayed_values(panel_dfs: dict[str, DataFrame]) -> DataFrame:
    """Return all tile and chart values from :func:`refresh_dashboard` as one long-format table."""
    heatmap_df = panel_dfs["heat"].unpivot(
        "name", list(panels.HOUR_COLUMNS), "hour", "value"
    )
    stacked_df = (
        panel_dfs["stack"]
        .select("name", "type", "valeur")
        .toDF("name", "measure", "value")
    )
    values_by_panel = {
        "kpi": _unpivot_panel(
            panel_dfs["kpi"], [], ["stations", "bikes", "stands", "share"]
        ),
        "time": _unpivot_panel(
            panel_dfs["time"], ["window_start"], ["bikes", "stands"]
        ),
        "top": _unpivot_panel(panel_dfs["top"], ["name"], ["bikes"]),
        "stack": stacked_df.replace(_DISPLAY_NAMES, subset="measure"),
        "heat": heatmap_df.dropna(subset="value").withColumns(
            {"measure": lit("bikes"), "hour": substring("hour", 2, 2).cast("int")}
        ),
    }
    labelled_dfs = [
        df.withColumn("panel", lit(panel)) for panel, df in values_by_panel.items()
    ]
    combined_df = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), labelled_dfs
    )
    return combined_df.select(
        "panel", "measure", "name", "window_start", "hour", "value"
    )


def _unpivot_panel(
    panel_df: DataFrame, id_cols: list[str], measure_cols: list[str]
) -> DataFrame:
    return panel_df.withColumnsRenamed(_DISPLAY_NAMES).unpivot(
        id_cols, measure_cols, "measure", "value"
    )
