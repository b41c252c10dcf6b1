"""Scalability tests for physical query plans and data skew handling."""

import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from dockpulse.operators import proximity
from dockpulse.operators.numbering import with_running_aggregates
from dockpulse.operators.readings import get_readings
from dockpulse.operators.timeline import with_previous
from dockpulse.plans import availability, dashboard, geography, quality
from dockpulse.schemas import SNAPSHOT_SCHEMA, WINDOW_MEAN_SCHEMA
from dockpulse.session import ensure_parallelism, session_settings
from dockpulse.sources.tables import read_snapshots
from dockpulse.streaming.feeds import prefilter_known_rows
from dockpulse.streaming.signals import start_baseline_deviations
from tests.rows import at, make_df, make_snapshot, make_snapshots_df

pytestmark = pytest.mark.usefixtures("many_tasks")

PLANS_WITH_JOINS = [
    availability.availability_rollup,
    availability.local_hour_profile,
    availability.top_stations_daily,
    geography.empty_station_alternatives,
    geography.nearest_stations,
    geography.neighbour_correlation,
    geography.shortage_areas,
    geography.walkable_zones,
    quality.poll_gaps,
    quality.station_roster_changes,
    quality.watermark_delay_report,
]


@pytest.fixture
def explain(spark, small_tables, capsys):
    def explain(plan):
        plan(spark, small_tables).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("plan", "shuffles"),
    [
        (dashboard.dashboard_load, 0),
        (dashboard.occupancy_by_time, 1),
        (quality.snapshot_quality_report, 1),
        (availability.station_flows, 2),
        (availability.station_grid_fill, 2),
        (availability.rolling_anomalies, 2),
    ],
)
def test_plan_has_single_scan_bounded_shuffles_and_no_python_udfs(
    explain, plan, shuffles
):
    operators = re.findall(r"^\(\d+\) (\w+)", explain(plan), re.MULTILINE)
    assert operators.count("Scan") == 1 and operators.count("Exchange") <= shuffles
    assert not [
        operator for operator in operators if re.search("Python|Pandas|Arrow", operator)
    ]


def test_predicate_pushdown_and_column_pruning(explain):
    assert "EqualTo(name,500 - PARVIS OLMIVANE)" in explain(dashboard.station_filter)
    flows_plan = explain(availability.station_flows)
    assert "EqualTo(status,OPEN)" in flows_plan
    assert not re.search("address|position|landed_at", flows_plan)


@pytest.mark.parametrize(
    "plan",
    [
        dashboard.top_stations,
        dashboard.stacked_long,
        dashboard.hour_heatmap,
        dashboard.raw_preview,
    ],
)
def test_top_n_avoids_global_sort(explain, plan):
    physical_plan = explain(plan)
    assert (
        "TakeOrderedAndProject" in physical_plan
        and "rangepartitioning" not in physical_plan
    )


def test_skewed_station_is_distributed_across_partitions(spark):
    timestamp_expr = "format_string('202503%02d_12%02d00', id % 28 + 1, id div 28 % 60)"
    skewed_df = spark.range(100_000).selectExpr(
        "'Aven' AS contract",
        "500 AS number",
        "'OPEN' AS status",
        "3 AS available_bikes",
        "4 AS available_bike_stands",
        f"{timestamp_expr} AS collection_timestamp",
    )
    lagged_df = with_previous(get_readings(skewed_df), ["bikes"]).withColumn(
        "task", spark_partition_id()
    )
    partition_ids = lagged_df.toArrow().to_pandas().task
    assert len(partition_ids) == 28 * 60
    assert partition_ids.value_counts(normalize=True).max() < 1 / 3


def test_running_aggregates_accumulate_per_key_across_partitions(spark, many_tasks):
    values = [None if index % 5 == 0 else index * 37 % 101 - 50 for index in range(600)]
    rows = [
        (None if index % 50 == 1 else "hot", index, n, n)
        for index, n in enumerate(values)
    ]
    input_df = spark.createDataFrame(
        rows, "key string, place int, total bigint, top bigint"
    )
    running_df = with_running_aggregates(
        input_df, {"total": F.sum, "top": F.max}, ["place"], ["key"]
    )

    def compute_expected_row(key, index):
        window_values = [
            row[2] for row in rows[: index + 1] if row[0] == key and row[2] is not None
        ]
        return (
            key,
            index,
            sum(window_values) if window_values else None,
            max(window_values, default=None),
        )

    actual = (
        running_df.withColumn("task", spark_partition_id()).orderBy("place").collect()
    )
    assert [row[:4] for row in actual] == [
        compute_expected_row(*row[:2]) for row in rows
    ]
    assert len({row.task for row in actual if row.key == "hot"}) > 2


def test_distance_join_splits_skewed_cell_without_duplicate_pairs(spark, monkeypatch):
    monkeypatch.setattr(proximity, "_BLOCK_ROWS", 8)
    # 400 stations within five metres, and two more that are near only each other.
    stations_df = spark.range(402).selectExpr(
        "'Aven' AS contract", "45 + id div 400 + id * 1e-7 AS lat", "5d AS lng", "id"
    )
    pairs_df = proximity.join_within_distance(
        stations_df, stations_df.withColumnRenamed("id", "other"), 500, ["contract"]
    )
    pairs_pdf = pairs_df.withColumn("task", spark_partition_id()).toArrow().to_pandas()
    assert (
        len(pairs_pdf) == 400**2 + 2**2
        and not pairs_pdf.duplicated(["id", "other"]).any()
    )
    assert pairs_pdf.task.value_counts(normalize=True).max() < 1 / 3


def test_baseline_too_large_to_broadcast_uses_skew_join(
    spark, store, run, table_path, capsys
):
    skewed_df = make_snapshots_df(
        spark, *(make_snapshot(0, 30 + offset) for offset in range(4000))
    )
    skewed_df.repartition(4).write.parquet(table_path)
    window_means_df = make_df(
        spark, [((at(0), at(10)), 1, "Quay", 5.0, 5.0)], WINDOW_MEAN_SCHEMA
    )
    stream_df = spark.readStream.schema(SNAPSHOT_SCHEMA).parquet(table_path)
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with session_settings(spark, skew_join_conf):
        job = start_baseline_deviations(
            stream_df, window_means_df, store, replace(run, partitions=7)
        )
    assert job.result().count() == 4000
    job.query.explain()
    assert "skew=true" in capsys.readouterr().out


def test_prefiltered_row_count_does_not_grow_with_store_size(spark):
    batch_df = spark.range(100)
    for stored_count in (1000, 1_000_000):
        assert (
            100
            <= prefilter_known_rows(spark.range(stored_count), batch_df).count()
            < 110
        )


def test_ensure_parallelism_repartitions_only_when_partitions_are_too_few(
    spark, small_tables
):
    parallelism = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(100, numPartitions=parallelism)
    assert ensure_parallelism(partitioned_df) is partitioned_df
    assert (
        ensure_parallelism(read_snapshots(spark, small_tables)).rdd.getNumPartitions()
        == parallelism
    )
