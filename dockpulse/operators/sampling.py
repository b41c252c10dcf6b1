"""Reproducible random sampling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    explode,
    expr,
    isnull,
    lit,
    pmod,
    xxhash64,
)

from dockpulse.sources.scratch import materialize

# Hash buckets per requested row in each group. Only about one row in this many is shuffled.
_BUCKETS_PER_SAMPLE = 16


def sample_per_group(
    df: DataFrame, group_cols: Sequence[str], size: int, seed: int = 0
) -> DataFrame:
    """Sample ``size`` rows per non-null group, with equal probability and without replacement.

    Uses systematic sampling: each group's rows are ordered by content hash and selected at
    regular intervals from a random offset. The result is independent of input order and
    partitioning, and duplicate rows are sampled in proportion to their frequency.

    To avoid a full sort, the first pass counts the rows in each hash bucket. The counts identify
    the buckets that contain a sampled row, and the second pass sorts only those.
    """
    # Include null flags because the hash skips nulls, so (null, 5) and (5, null) would collide.
    row_hash = xxhash64(lit(seed), *map(isnull, df.columns), *df.columns)
    bucketed = df.withColumn("lot", pmod(row_hash, size * _BUCKETS_PER_SAMPLE))
    bucket_key = [*group_cols, "lot"]
    sample_count = _samples_before("before + count", size) - _samples_before(
        "before", size
    )

    bucket_counts = bucketed.groupBy(*bucket_key).count()
    bucket_offsets = (
        bucket_counts.withColumn("before", _rows_before(group_cols, ["lot"]))
        .withColumn("total", F.sum("count").over(Window.partitionBy(*group_cols)))
        .withColumn("start", pmod(xxhash64(lit(seed), *group_cols), "total"))
    )
    candidates = bucketed.join(
        materialize(bucket_offsets.filter(sample_count > 0).drop("count")), bucket_key
    )

    row_counts = candidates.groupBy(*candidates.columns).count()
    row_offset = col("before") + _rows_before(bucket_key, [row_hash, *df.columns])
    sampled = row_counts.withColumn("before", row_offset).withColumn(
        "pick", explode(array_repeat(lit(0), sample_count.cast("int")))
    )
    return sampled.select(*df.columns)


def _rows_before(
    partition_cols: Sequence[str], order_by: Sequence[Column | str]
) -> Column:
    return F.sum("count").over(
        Window.partitionBy(*partition_cols).orderBy(*order_by)
    ) - col("count")


def _samples_before(offset_expr: str, size: int) -> Column:
    """Return the number of sampled rows before ``offset_expr`` in the group's hash order."""
    return expr(f"(({offset_expr}) * least({size}, total) + start) div total")
