"""Exact deduplication by deterministic block naming, using only DataFrame operations.

Texts are split into fixed-size blocks, which are sorted to give equal blocks the same integer id
(the ``name`` column). Pairs of adjacent ids are then assigned new ids, level by level, until each
text has a single id (Karp, Miller and Rosenberg, 1972). Two texts share a final id and level if and
only if they are equal. Contents are compared, so hash collisions cannot merge different texts.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    struct,
    substring,
    when,
    xxhash64,
)

from dockpulse.llm.frames import (
    document_key,
    select_keyed_texts,
    select_one_row_per_document,
    stored,
    with_group_aggregates,
)

BLOCK_BYTES = 1024

# Maximum number of frequent values assigned ids by broadcast join (4 MB at the default block size).
# Any other value covers under 1/4096 of the rows or has fewer than ``_MIN_FREQUENT_COUNT`` rows.
_MAX_FREQUENT_VALUES = 4096
_MIN_FREQUENT_COUNT = 256

_RESULT_COLUMNS = ("keep_id", "group_size", "kept")


def find_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Group rows with identical text and mark the row with the largest id in each group as kept.

    Returns every row without ``text``, adding or replacing ``keep_id``, ``group_size`` and
    ``kept``. Null and empty texts form one group, long texts are compared in full, and empty
    input returns no rows. Null ids rank lowest. Duplicate rows all count toward ``group_size``,
    and exactly one row per group is kept even when ids tie.
    """
    keyed_docs = docs.withColumn("text", document_key(docs)).drop(*_RESULT_COLUMNS)
    rows = keyed_docs.select(
        col("text").alias("doc"), struct("*").dropFields("text").alias("row")
    )
    return _mark_duplicates(rows, _compute_content_ids(docs, block_bytes)).select(
        "row.*", *_RESULT_COLUMNS
    )


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return the rows kept by :func:`find_exact_duplicates`, with their columns unchanged."""
    keys_to_keep = (
        _compute_content_ids(docs, block_bytes)
        .groupBy("level", "name")
        .agg(F.max("doc").alias("doc"))
    )
    return select_one_row_per_document(docs, keys_to_keep)


def _mark_duplicates(df: DataFrame, content_ids: DataFrame) -> DataFrame:
    joined = df.join(content_ids, "doc")
    numbered = stored(joined.withColumn("serial", monotonically_increasing_id()))
    sort_key = struct("doc.id", "serial")
    aggregates = F.max(sort_key).alias("winner"), F.count("*").alias("group_size")
    with_group_stats = with_group_aggregates(
        numbered, ["level", "name"], *aggregates, spread_by=["serial"]
    )
    return with_group_stats.withColumns(
        {"keep_id": col("winner.id"), "kept": sort_key == col("winner")}
    )


def _compute_content_ids(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Return each ``doc`` with the (``level``, ``name``) pair that identifies its full text."""
    if block_bytes < 1:
        raise ValueError("A block needs at least one byte")
    last_index = greatest(ceil(length("text") / block_bytes) - 1, lit(0)).cast("int")
    exploded = select_keyed_texts(docs).select(
        "*", explode(sequence(lit(0), last_index)).alias("place")
    )
    block = substring("text", col("place") * block_bytes + 1, block_bytes)
    values = exploded.select(
        "doc", "place", last_index.alias("last"), block.alias("value")
    )

    content_ids_by_level = []
    for level in count():
        value_ids = stored(_assign_value_ids(values))
        content_ids_by_level.append(
            value_ids.filter("last = 0").select(
                "doc", lit(level).alias("level"), "name"
            )
        )
        remaining = value_ids.filter("last > 0")
        if remaining.isEmpty():
            return reduce(DataFrame.union, content_ids_by_level).distinct()
        values = stored(_pair_adjacent_ids(remaining))


def _pair_adjacent_ids(value_ids: DataFrame) -> DataFrame:
    """Pair the ids at positions 0 and 1, 2 and 3, and so on. A leftover id is paired with null."""
    parent_indices = [
        shiftright(column, 1).alias(column) for column in ("place", "last")
    ]
    left, right = (
        F.max(when(col("place") % 2 == parity, col("name"))) for parity in (0, 1)
    )
    pair = struct(left.alias("left"), right.alias("right"))
    return value_ids.groupBy("doc", *parent_indices).agg(pair.alias("value"))


def _assign_value_ids(values: DataFrame) -> DataFrame:
    """Replace ``value`` with ``name``, the id of the value's first row after sorting.

    To avoid skew, frequent values get ids up front, then are nulled and spread across partitions.
    """
    joined = values.join(broadcast(_assign_frequent_value_ids(values)), "value", "left")
    is_rare = col("name").isNull()
    with_shuffle_key = joined.withColumns(
        {
            "route": when(is_rare, xxhash64("value")).otherwise(
                xxhash64("doc", "place")
            ),
            "value": when(is_rare, col("value")),
        }
    )
    sorted_values = with_shuffle_key.repartition("route").sortWithinPartitions(
        "route", "value"
    )
    numbered = sorted_values.withColumn("number", monotonically_increasing_id())
    first_row_id = F.min("number").over(Window.partitionBy("route", "value"))
    return numbered.select(
        "doc", "place", "last", coalesce("name", first_row_id).alias("name")
    )


def _assign_frequent_value_ids(values: DataFrame) -> DataFrame:
    """Assign negative ids to the most frequent values, counting hashes to avoid shuffling text."""
    hashed = values.select("value", xxhash64("value").alias("hash"))
    hash_counts = (
        hashed.groupBy("hash").count().filter(col("count") >= _MIN_FREQUENT_COUNT)
    )
    top_hashes = hash_counts.orderBy(desc("count"), "hash").limit(_MAX_FREQUENT_VALUES)
    frequent_values = (
        hashed.join(broadcast(top_hashes), "hash", "left_semi")
        .select("value")
        .distinct()
    )
    capped_values = frequent_values.orderBy("value").limit(_MAX_FREQUENT_VALUES)
    return capped_values.withColumn("name", -1 - monotonically_increasing_id())
