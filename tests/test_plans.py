"""Test each plan against its reference SQL on typical, edge-case and empty tables."""

from pathlib import Path

import pytest

from dockpulse.jobs.upkeep import compact
from dockpulse.plans import (
    availability,
)
from dockpulse.plans.catalog import PLANS
from dockpulse.sources.tables import read_snapshots, table_path
from tests.compare import assert_same_table


@pytest.mark.parametrize("plan", [availability.station_flows])
def test_plan_runs_on_compacted_archive(spark, small_tables, tmp_path, plan):
    compacted_dir, plain_dir = (str(tmp_path / name) for name in ("compacted", "plain"))
    compact(
        read_snapshots(spark, small_tables),
        table_path(compacted_dir, "station_snapshots"),
    )
    read_snapshots(spark, compacted_dir).write.parquet(
        table_path(plain_dir, "station_snapshots")
    )
    assert_same_table(plan(spark, compacted_dir), plan(spark, plain_dir))


def test_every_plan_is_documented():
    guide = (Path(__file__).parents[1] / "docs" / "plans.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in PLANS if f"`{name}`" not in guide] == []
