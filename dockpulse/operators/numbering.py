"""Distributed row numbering and running aggregates that avoid a single-partition sort."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    monotonically_increasing_id,
    shiftright,
)

from dockpulse.sources.scratch import materialize

# Number of low bits in which monotonically_increasing_id stores the row index within a partition.
_ROW_BITS = 33


def with_ordered_id(
    df: DataFrame, output_col: str, order_cols: Sequence[str]
) -> DataFrame:
    """Add a unique, non-consecutive id ordered by ``order_cols``, materialized for stability."""
    return materialize(
        df.orderBy(*order_cols).withColumn(output_col, monotonically_increasing_id())
    )


def with_row_number(
    df: DataFrame,
    output_col: str,
    order_cols: Sequence[str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number by ``order_cols``, restarting for each non-null ``within`` key.

    A distributed sort range-partitions the rows. Only the per-partition counts pass through a
    window, to compute each partition's offset.
    """
    partitioned_df = with_ordered_id(df, output_col, [*within, *order_cols]).withColumn(
        "range", shiftright(output_col, _ROW_BITS)
    )
    partition_sizes_df = partitioned_df.groupBy(*within, "range").agg(
        count("*").alias("size"), F.max(output_col).alias("last_id")
    )
    cumulative_count = F.sum("size").over(Window.partitionBy(*within).orderBy("range"))
    offsets_df = partition_sizes_df.select(
        *within, "range", (cumulative_count - col("last_id")).alias("offset")
    )
    return partitioned_df.join(offsets_df, [*within, "range"]).select(
        *df.columns, (col(output_col) + col("offset")).alias(output_col)
    )


def with_running_aggregates(
    df: DataFrame,
    aggregations: Mapping[str, Callable[[str], Column]],
    order_cols: Sequence[str],
    within: Sequence[str],
) -> DataFrame:
    """Replace each column in ``aggregations`` with its running sum, minimum or maximum.

    Aggregates follow ``order_cols`` and restart for each ``within`` key. A distributed sort
    range-partitions each key's rows, and each partition is seeded with one extra row holding the
    aggregate of all preceding partitions.
    """
    partitioned_df = with_ordered_id(df, "serial", [*within, *order_cols]).withColumn(
        "range", shiftright("serial", _ROW_BITS)
    )
    partition_totals_df = partitioned_df.groupBy(*within, "range").agg(
        *(agg_func(name).alias(name) for name, agg_func in aggregations.items())
    )
    preceding_window = (
        Window.partitionBy(*within)
        .orderBy("range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seeds_df = partition_totals_df.withColumns(
        {
            name: agg_func(name).over(preceding_window)
            for name, agg_func in aggregations.items()
        }
    )
    running_window = Window.partitionBy(*within, "range").orderBy(
        asc_nulls_first("serial")
    )
    running_df = partitioned_df.unionByName(
        seeds_df, allowMissingColumns=True
    ).withColumns(
        {
            name: agg_func(name).over(running_window)
            for name, agg_func in aggregations.items()
        }
    )
    return running_df.filter(col("serial").isNotNull()).select(df.columns)
