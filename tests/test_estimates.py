"""Tests comparing sketches and samples with exact results."""

from collections import Counter

import pandas as pd
import pytest
from pyspark.sql.functions import desc, unix_millis

from dockpulse.functions.times import with_poll_time
from dockpulse.operators.sampling import sample_per_group
from dockpulse.operators.sketches import AGE_QUANTILES
from dockpulse.plans import quality
from dockpulse.sources.tables import read_snapshots
from tests.rows import make_df, collect_sorted_tuples


@pytest.fixture(params=["medium_tables", "awkward_tables"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def snapshots(spark, data_dir):
    snapshots_df = with_poll_time(read_snapshots(spark, data_dir)).withColumn(
        "ts", unix_millis("ts")
    )
    snapshots_pdf = snapshots_df.toArrow().to_pandas()
    return snapshots_pdf.assign(landed_date=snapshots_pdf.landed_at.dt.date)


def test_approx_distinct_counts_are_within_tolerance_at_each_rollup_level(
    spark, data_dir, snapshots
):
    valid_pdf = snapshots.dropna(subset=["number", "last_update"])
    groups = {("all", None, None): valid_pdf}
    groups |= {
        ("contract", key, None): group for key, group in valid_pdf.groupby("contract")
    }
    groups |= {
        ("day", *key): group
        for key, group in valid_pdf.groupby(["contract", "landed_date"])
    }
    actual = {
        row[:3]: row[3:]
        for row in collect_sorted_tuples(
            quality.approx_distinct_counts(spark, data_dir)
        )
    }

    assert actual.keys() == groups.keys()
    for key, (n_rows, *estimates) in actual.items():
        station_key, update_key = ["contract", "number"], [
            "contract",
            "number",
            "last_update",
        ]
        exact_counts = [
            len(groups[key].drop_duplicates(columns))
            for columns in (station_key, update_key)
        ]
        assert n_rows == len(groups[key])
        assert estimates == pytest.approx(exact_counts, rel=0.03)


def test_approx_age_quantiles_are_within_rank_error_tolerance(
    spark, data_dir, snapshots
):
    valid_pdf = snapshots[snapshots.last_update >= 10**12].dropna(subset="ts")
    age_seconds = (valid_pdf.ts - valid_pdf.last_update) / 1000
    groups = {None: age_seconds, **dict(list(age_seconds.groupby(valid_pdf.contract)))}
    actual = {
        row[0]: row[1:]
        for row in collect_sorted_tuples(
            quality.approx_feed_age_quantiles(spark, data_dir)
        )
    }

    assert actual.keys() == groups.keys()
    for contract, (n_rows, *quantiles) in actual.items():
        ages = groups[contract]
        assert n_rows == len(ages)
        for rank, value in zip(AGE_QUANTILES.values(), quantiles):
            assert (
                (ages < value).mean() - 0.005 <= rank <= (ages <= value).mean() + 0.005
            )


def test_preview_sample_is_representative_of_each_contract(spark, data_dir, snapshots):
    sample_df = quality.preview_sample(spark, data_dir)
    assert sample_df.exceptAll(
        read_snapshots(spark, data_dir).select(*sample_df.columns)
    ).isEmpty()
    sample_pdf = sample_df.toArrow().to_pandas()
    sample_pdf["landed_date"] = sample_pdf.landed_at.dt.date
    for contract, population in snapshots.groupby("contract"):
        contract_sample = sample_pdf[sample_pdf.contract == contract]
        assert len(contract_sample) == min(500, len(population))
        for column in ("landed_date", "number"):
            distributions = [
                pdf[column].value_counts(normalize=True)
                for pdf in (contract_sample, population)
            ]
            assert pd.Series.sub(*distributions, fill_value=0).abs().max() < 0.1


def test_sampling_is_order_independent_and_samples_duplicates_proportionally(spark):
    values = [None] * 3000 + list(range(6000))
    df = make_df(
        spark, [("Aven", value) for value in values], "contract string, value int"
    )
    sample = collect_sorted_tuples(sample_per_group(df, ["contract"], 90), "value")
    reordered_df = df.repartition(5).sortWithinPartitions(desc("value"))
    assert (
        collect_sorted_tuples(sample_per_group(reordered_df, ["contract"], 90), "value")
        == sample
    )
    assert (
        collect_sorted_tuples(sample_per_group(df, ["contract"], 90, seed=1), "value")
        != sample
    )
    assert sorted(Counter(sample).values()) == [1] * 60 + [30]


def test_sampling_is_uniform(spark):
    df = spark.range(20_000).selectExpr("id div 10 AS trial", "id % 10 AS member")
    sample_counts = Counter(
        collect_sorted_tuples(sample_per_group(df, ["trial"], 3), "member")
    )
    assert list(sample_counts.values()) == pytest.approx([600] * 10, rel=0.12)
