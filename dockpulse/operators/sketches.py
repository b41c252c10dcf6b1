"""Approximate aggregates from mergeable sketches, where exact results would shuffle every row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
    unix_millis,
    when,
    xxhash64,
)

from dockpulse.functions.times import utc_date, with_poll_time
from dockpulse.operators.quality import MIN_EPOCH_MILLIS
from dockpulse.sources.scratch import materialize

# 2**14 HyperLogLog buckets: at most 16 kB per sketch, and a standard error of 0.8%.
HLL_LOG2_BUCKETS = 14

# KLL sketches of this size take about 50 kB, with a rank error under 0.15% at 99% confidence.
KLL_SIZE = 2000
AGE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

_MERGE_TASKS = 512

_DISTINCT_KEYS = {
    "stations": ("contract", "number"),
    "updates": ("contract", "number", "last_update"),
}


def build_daily_sketches(snapshots: DataFrame) -> DataFrame:
    """Count rows and build HLL sketches of stations and updates, per contract and arrival date."""
    sketches = [
        hll_sketch_agg(xxhash64(*key_cols), HLL_LOG2_BUCKETS).alias(name)
        for name, key_cols in _DISTINCT_KEYS.items()
    ]
    reports = snapshots.filter(
        col("number").isNotNull() & col("last_update").isNotNull()
    )
    by_day = reports.groupBy("contract", utc_date("landed_at").alias("landed_date"))
    return by_day.agg(count("*").alias("n_rows"), *sketches)


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct stations and updates per day, per contract and overall."""
    count_exprs = [
        coalesce(F.sum("n_rows"), lit(0)).alias("n_rows"),
        *(
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in _DISTINCT_KEYS
        ),
    ]

    def aggregate_level(name: str, *group_cols: str) -> DataFrame:
        return (
            sketches.groupBy(*group_cols)
            .agg(*count_exprs)
            .select(lit(name).alias("level"), "*")
        )

    return (
        aggregate_level("day", "contract", "landed_date")
        .unionByName(aggregate_level("contract", "contract"), allowMissingColumns=True)
        .unionByName(aggregate_level("all"), allowMissingColumns=True)
    )


def feed_age_quantiles(snapshots: DataFrame) -> DataFrame:
    """Estimate quantiles of report age in seconds at poll time, per contract and overall (null).

    Sketches are merged in two stages, so no single task merges those of every input split.
    """
    reports = with_poll_time(snapshots.filter(col("last_update") >= MIN_EPOCH_MILLIS))
    age_seconds = (unix_millis("ts").cast("double") - col("last_update")) / 1000
    salted = reports.dropna(subset="ts").withColumn(
        "salt", spark_partition_id() % _MERGE_TASKS
    )
    sketch = kll_sketch_agg_double(age_seconds, KLL_SIZE).alias("ages")
    partial_sketches = salted.groupBy("contract", "salt").agg(sketch)

    merged_sketch = kll_merge_agg_double("ages", KLL_SIZE).alias("ages")
    by_contract = materialize(partial_sketches.groupBy("contract").agg(merged_sketch))
    sketches = by_contract.unionByName(
        by_contract.agg(merged_sketch), allowMissingColumns=True
    )
    n_rows = kll_sketch_get_n_double("ages")
    quantiles = [
        when(n_rows > 0, kll_sketch_get_quantile_double("ages", lit(rank))).alias(name)
        for name, rank in AGE_QUANTILES.items()
    ]
    return sketches.select("contract", n_rows.alias("n_rows"), *quantiles)
