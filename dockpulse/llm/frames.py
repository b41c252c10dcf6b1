"""DataFrame helpers shared by the operators: document keys, materialization and salted joins."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    getbit,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from dockpulse.session import session_settings
from dockpulse.sources.scratch import materialize

DOC_TYPE = "struct<id: bigint, version: bigint>"

# Each salt takes one bit of a 64-bit mask.
_NUM_SALTS = 64

_MATERIALIZE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def text_or_empty(docs: DataFrame) -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(docs["text"].cast("string"), lit(""))


def hashed_fraction(value: Column, seed: int) -> Column:
    """Hash ``value`` to a pseudorandom number from 0 to 1 that is deterministic across retries."""
    return xxhash64(value, lit(seed)) / 2.0**64 + 0.5


def document_key(docs: DataFrame) -> Column:
    """Build an (id, text hash) join key that sorts by id and handles null or duplicate ids."""
    # Match the exact type of materialized keys, so joins need no cast and can reuse partitioning.
    return struct(docs["doc_id"], xxhash64(text_or_empty(docs))).cast(DOC_TYPE)


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each row's document key as ``doc`` and its UTF-8 bytes as ``text``."""
    text = text_or_empty(docs).cast("binary")
    return docs.select(document_key(docs).alias("doc"), text.alias("text"))


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against the ``doc`` keys in ``excluded``, preserving all columns."""
    keys = stored(excluded.select("doc").distinct())
    return docs.join(keys, document_key(docs) == keys["doc"], "left_anti")


def select_one_row_per_document(docs: DataFrame, included: DataFrame) -> DataFrame:
    """Return one row of ``docs`` per ``doc`` key in ``included``, preserving all columns."""
    keyed_docs = docs.select(document_key(docs).alias("doc"), struct("*").alias("row"))
    keys = stored(included.select("doc"))
    return (
        keyed_docs.dropDuplicates(["doc"])
        .join(keys, "doc", "left_semi")
        .select("row.*")
    )


def stored(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared scratch storage and clean up its upstream shuffle files."""
    with session_settings(df.sparkSession, _MATERIALIZE_CONF):
        return materialize(df)


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    *aggregates: Column,
    spread_by: Sequence[str],
    then: Callable[[DataFrame], DataFrame] = lambda groups: groups,
) -> DataFrame:
    """Add group-level aggregates to each row, using a salted join to avoid skew.

    Rows are salted by ``spread_by``. The aggregation tracks which salts each group uses and
    replicates its result only for those, so salting adds no cost for small groups. ``then`` may
    filter out groups (and thus their rows) or add columns, but must preserve its input columns.
    """
    salted = df.withColumn("salt", pmod(F.hash(*spread_by), lit(_NUM_SALTS)))
    salt_mask = bit_or(expr("shiftleft(1L, salt)")).alias("salts")
    groups = then(salted.groupBy(*keys).agg(salt_mask, *aggregates))
    all_salts = sequence(lit(0), lit(_NUM_SALTS - 1))
    used_salts = F.filter(all_salts, lambda salt: getbit("salts", salt) == 1)
    replicated_groups = groups.withColumn("salt", explode(used_salts)).drop("salts")
    return salted.join(replicated_groups, [*keys, "salt"]).drop("salt")


def filter_repeated_keys(
    df: DataFrame, key: str, *aggregates: Column, spread_by: Sequence[str]
) -> DataFrame:
    """Keep rows whose ``key`` occurs more than once, adding ``group_size`` and ``aggregates``."""
    return with_group_aggregates(
        df,
        [key],
        count("*").alias("group_size"),
        *aggregates,
        spread_by=spread_by,
        then=lambda groups: groups.filter("group_size > 1"),
    )


def salted_lookup(
    df: DataFrame, lookup: DataFrame, key: str, spread_by: Sequence[str]
) -> DataFrame:
    """Inner-join a lookup table with few rows per ``key``, salting to handle skew in ``df``."""
    return with_group_aggregates(
        df, [key], spread_by=spread_by, then=lambda groups: groups.join(lookup, key)
    )


def merge_ranges(ranges: DataFrame, *keys: str) -> DataFrame:
    """Merge overlapping or adjacent half-open ranges ``[start, end)`` for each key."""
    window = Window.partitionBy(*keys).orderBy("start", "end")
    previous_max_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_range_start = when(
        previous_max_end.isNull() | (col("start") > previous_max_end), col("start")
    )
    labeled_ranges = ranges.withColumn("opens", new_range_start).withColumn(
        "opened", F.max("opens").over(window)
    )
    return labeled_ranges.groupBy(*keys, col("opened").alias("start")).agg(
        F.max("end").alias("end")
    )


def spans_by_document(ranges: DataFrame) -> DataFrame:
    """Merge the ranges of each ``doc`` and collect them into a sorted ``spans`` array."""
    spans = sort_array(collect_list(struct("start", "end")))
    return merge_ranges(ranges, "doc").groupBy("doc").agg(spans.alias("spans"))


def with_spans(df: DataFrame, ranges: DataFrame) -> DataFrame:
    """Add each document's merged ranges as ``spans``, defaulting to an empty array."""
    joined = df.join(spans_by_document(ranges), "doc", "left")
    return joined.withColumn("spans", coalesce("spans", array()))


def total_span_length(spans_column: str) -> Column:
    """Return the total length of an array of disjoint spans."""
    zero = lit(0).cast("bigint")
    return aggregate(
        spans_column, zero, lambda total, span: total + span.end - span.start
    )
