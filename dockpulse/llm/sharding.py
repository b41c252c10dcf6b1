"""Size-balanced sharding by histogram sort, using only DataFrame operations.

Each row gets a pseudo-random key. Each pass over the keys and sizes counts the exact bytes below
a set of probe keys, then refines the probes wherever a splitter is still too far from its target
(Kale and Krishnan, 1993). The full rows are shuffled only once, after the splitters are chosen.
"""

import json
import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    from_json,
    get,
    lit,
    octet_length,
    row_number,
    shiftleft,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from dockpulse.llm.frames import stored, text_or_empty

NUM_SHARDS = 16
TOLERANCE = 0.001

# The high bits of a key come from the text and the low bits from the id.
_TEXT_BITS, _ID_BITS = 36, 24
_PROBES_PER_GAP = 64


def assign_shards(
    docs: DataFrame, shards: int = NUM_SHARDS, tolerance: float = TOLERANCE
) -> DataFrame:
    """Add ``size`` (UTF-8 bytes plus 1), ``shard`` and ``slot`` (consecutive from 0 per shard).

    Each shard boundary is within ``tolerance`` times a shard's byte size of its ideal position,
    or as close as whole documents allow. Identical texts are adjacent and span shards only when a
    boundary cannot otherwise meet the tolerance. The session's shuffle partition count determines
    how many tasks sort each shard, but does not affect the result.

    Input columns are preserved, except that any with the three new names are replaced. Null and
    empty texts have size 1, long texts are never split, and empty input returns no rows. Ids may be
    null or duplicated. Rows with the same id and text get consecutive slots in the same shard.
    """
    if shards < 1 or tolerance < 0:
        raise ValueError("There must be at least one shard and no negative tolerance")
    text = text_or_empty(docs)
    sort_key = shiftleft(_hash_bits(text, _TEXT_BITS), _ID_BITS) + _hash_bits(
        docs["doc_id"], _ID_BITS
    )
    keyed_docs = docs.drop("size", "shard", "slot").select(
        struct("*").alias("row"),
        sort_key.alias("key"),
        (octet_length(text).cast("bigint") + 1).alias("size"),
    )

    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges_per_shard = math.ceil(num_partitions / shards)
    sizes = stored(keyed_docs.select("key", "size"))
    splitters, rows_below = _find_splitters(sizes, shards, ranges_per_shard, tolerance)
    row_offsets = np.append(0, rows_below).reshape(shards, ranges_per_shard)
    slot_offsets = _array_literal((row_offsets - row_offsets[:, :1]).ravel())

    repartitioned = _with_range(keyed_docs, splitters).repartitionById(
        shards * ranges_per_shard, "range"
    )
    range_window = Window.partitionBy("range").orderBy("key", "row.doc_id", "size")
    return repartitioned.select(
        "row.*",
        "size",
        floor(col("range") / ranges_per_shard).cast("int").alias("shard"),
        (get(slot_offsets, "range") + row_number().over(range_window) - 1).alias(
            "slot"
        ),
    )


def write_shards(
    docs: DataFrame, path: str, shards: int = NUM_SHARDS, tolerance: float = TOLERANCE
) -> None:
    """Write the result of :func:`assign_shards` to a new Parquet table partitioned by shard."""
    assign_shards(docs, shards, tolerance).write.partitionBy("shard").parquet(path)


def _find_splitters(
    sizes: DataFrame, shards: int, ranges_per_shard: int, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start key of every range except the first, and the row count below each key."""
    num_ranges = shards * ranges_per_shard
    boundaries = np.arange(1, num_ranges)
    # Boundaries within a shard only parallelize the sort, so they may be off by a quarter of a range.
    max_error = np.where(
        boundaries % ranges_per_shard == 0, tolerance / shards, 0.25 / num_ranges
    )
    splitters, rows_below = np.zeros((2, num_ranges - 1), np.int64)

    pending = np.arange(num_ranges - 1)
    bin_starts = np.array([0])
    bin_width = 1 << (_TEXT_BITS + _ID_BITS)
    while len(pending):
        bin_width //= _PROBES_PER_GAP
        probes = np.unique(
            np.add.outer(bin_starts, bin_width * np.arange(_PROBES_PER_GAP + 1))
        )
        cum_bytes, cum_rows, is_splittable, total_bytes = _compute_histogram(
            sizes, probes
        )
        targets = total_bytes * (boundaries[pending] / num_ranges)
        upper = np.searchsorted(cum_bytes, targets).clip(1, len(probes) - 1)
        nearest = upper - (targets - cum_bytes[upper - 1] <= cum_bytes[upper] - targets)
        splitters[pending], rows_below[pending] = probes[nearest], cum_rows[nearest]
        exceeds_tolerance = (
            np.abs(cum_bytes[nearest] - targets) > max_error[pending] * total_bytes
        )
        needs_refinement = exceeds_tolerance & is_splittable[upper]
        pending = pending[needs_refinement]
        bin_starts = np.unique(probes[upper[needs_refinement] - 1])
    # Splitters that converge in the same empty key interval may be out of order.
    return np.sort(splitters), np.sort(rows_below)


def _compute_histogram(
    sizes: DataFrame, probes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Compute a cumulative histogram over the probe keys.

    Returns the byte and row counts below each probe, whether the bin before each probe has
    multiple distinct keys, and the total byte count.
    """
    is_splittable = (F.min("key") < F.max("key")).cast("int")
    bins = (
        _with_range(sizes, probes)
        .groupBy("range")
        .agg(F.sum("size"), count("*"), is_splittable)
    )
    histogram = np.zeros((len(probes) + 1, 3), np.int64)
    for bin_idx, *stats in bins.collect():
        histogram[bin_idx] = stats
    cumulative = histogram.cumsum(axis=0)
    return (
        cumulative[:-1, 0],
        cumulative[:-1, 1],
        histogram[:-1, 2] > 0,
        int(cumulative[-1, 0]),
    )


def _with_range(df: DataFrame, splitters: np.ndarray) -> DataFrame:
    """Add ``range``, the number of sorted splitters at or below ``key``, using binary search."""
    splitter_array = _array_literal(splitters)
    df = df.withColumn("range", lit(0))
    for bit in reversed(range(len(splitters).bit_length())):
        candidate_range = col("range") + (1 << bit)
        should_advance = get(splitter_array, candidate_range - 1) <= col("key")
        df = df.withColumn(
            "range", when(should_advance, candidate_range).otherwise(col("range"))
        )
    return df


def _array_literal(values: Sequence[int]) -> Column:
    """Build a constant array that is a single query plan node regardless of its length."""
    return from_json(lit(json.dumps([int(value) for value in values])), "array<bigint>")


def _hash_bits(column: Column, num_bits: int) -> Column:
    return shiftrightunsigned(xxhash64(column), 64 - num_bits)
