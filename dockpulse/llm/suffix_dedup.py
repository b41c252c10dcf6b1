"""Exact substring deduplication using run-length indexes.

A corpus is too large to index in one task, so the index is partitioned by content. Winnowing
assigns an anchor to every substring of the threshold length, and adjacent substrings with the same
anchor form a chunk. All occurrences of a substring fall in chunks that share an anchor, so the
task indexing those chunks finds every match. Chunks with a unique anchor are never shuffled.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, struct

from dockpulse.llm.arrays import (
    run_start_mask,
    ranges_to_mask,
    find_segment_ids,
    find_true_runs,
    winnow,
)
from dockpulse.llm.batches import (
    Columns,
    arrow_schema,
    explode_structs,
    integers,
    map_slices,
    to_record_batch,
    slice_batches,
)
from dockpulse.llm.frames import (
    DOC_TYPE,
    filter_repeated_keys,
    select_keyed_texts,
    stored,
    total_span_length,
    with_group_aggregates,
    with_spans,
)
from dockpulse.llm.run_length_index import MAX_SYMBOLS, RunLengthIndex
from dockpulse.llm.texts import Texts

MATCH_BYTES = 200
ANCHOR_BYTES = 40

_BLOCK_BYTES = 1 << 16
_SPAN_SCHEMA = f"doc {DOC_TYPE}, start int, end int"


def remove_long_matches(
    docs: DataFrame,
    length: int = MATCH_BYTES,
    anchor: int = ANCHOR_BYTES,
    group_bytes: int = MAX_SYMBOLS // 2,
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that occurs more than once.

    All occurrences are removed, including the first. They may overlap or be in the same document,
    but never cross document boundaries. ``anchor`` (the anchor size in bytes) and ``group_bytes``
    (the maximum size of an anchor group before it is split) affect only performance.

    Returns one row per input row with ``doc_id``, ``n_bytes``, ``n_removed``, ``spans`` (the
    maximal removed ranges) and ``kept`` (the remaining bytes, possibly split inside a UTF-8
    character). Nothing is removed from null, empty or short texts, long texts are not truncated,
    and empty input yields no rows. IDs may be null or non-unique; duplicate rows match each other
    like any other repeated text.
    """
    if not 1 <= anchor <= length or not 2 * length <= group_bytes <= MAX_SYMBOLS // 2:
        raise ValueError(
            "An anchor must fit into a match, and two matches into a group under 1 MB"
        )
    texts = select_keyed_texts(docs)
    chunks, duplicate_spans = _split_skewed_groups(
        _find_candidate_chunks(texts, length, anchor), length, group_bytes
    )
    sorted_chunks = chunks.repartition("anchor").sortWithinPartitions("anchor")
    matches = sorted_chunks.mapInArrow(
        partial(_find_match_spans, length=length, schema=arrow_schema(_SPAN_SCHEMA)),
        _SPAN_SCHEMA,
    )

    schema = "doc_id bigint, n_bytes bigint, spans array<struct<start: int, end: int>>, kept binary"
    deduplicated = map_slices(
        with_spans(texts, stored(matches.unionByName(duplicate_spans))),
        _remove_byte_spans,
        schema,
    )
    n_removed = total_span_length("spans").alias("n_removed")
    return deduplicated.select("doc_id", "n_bytes", n_removed, "spans", "kept")


def _find_candidate_chunks(texts: DataFrame, length: int, anchor: int) -> DataFrame:
    """Return chunks with a repeated anchor. Anchors are counted before any text is shuffled."""
    locate = partial(_locate_chunks, length=length, anchor=anchor)
    chunk_spans = stored(map_slices(texts, locate, f"{_SPAN_SCHEMA}, anchor bigint"))
    candidates = filter_repeated_keys(chunk_spans, "anchor", spread_by=["doc", "start"])
    candidates_by_doc = candidates.groupBy("doc").agg(
        collect_list(struct("start", "end", "anchor", "group_size")).alias("pieces")
    )
    schema = f"{_SPAN_SCHEMA}, anchor bigint, group_size bigint, text binary"
    return stored(
        map_slices(texts.join(stored(candidates_by_doc), "doc"), _read_chunks, schema)
    )


def _split_skewed_groups(
    chunks: DataFrame, length: int, group_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return the chunks to index, in groups that fit one index, and the spans of duplicate chunks.

    In an oversized anchor group, identical chunks are recorded as full matches and deduplicated.
    The remaining chunks are split again with a much longer anchor, and finally with the entire
    substring as the anchor, at which point each group contains only identical chunks.
    """
    is_skewed = col("group_size") > group_bytes // (2 * length)
    position = struct("doc", "start")
    indexable_dfs = []
    duplicate_dfs = [chunks.limit(0)]
    for anchor in (length - length // 16, length, None):
        indexable_dfs.append(chunks.filter(~is_skewed))
        if chunks.filter(is_skewed).isEmpty():
            break
        aggregates = count("*").alias("copies"), F.min(position).alias("first")
        skewed_chunks = stored(
            with_group_aggregates(
                chunks.filter(is_skewed),
                ["text"],
                *aggregates,
                spread_by=["doc", "start"],
            )
        )
        duplicate_dfs.append(skewed_chunks.filter("copies > 1"))
        distinct = skewed_chunks.filter(position == col("first"))
        if anchor is None:
            indexable_dfs.append(distinct)
        else:
            rechunk = partial(_rechunk, length=length, anchor=anchor)
            subchunks = stored(
                map_slices(
                    distinct, rechunk, f"{_SPAN_SCHEMA}, anchor bigint, text binary"
                )
            )
            chunks = stored(
                filter_repeated_keys(subchunks, "anchor", spread_by=["doc", "start"])
            )
    return _union(indexable_dfs, "doc", "start", "anchor", "text"), _union(
        duplicate_dfs, "doc", "start", "end"
    )


def _union(dfs: list[DataFrame], *columns: str) -> DataFrame:
    return reduce(DataFrame.union, (df.select(*columns) for df in dfs))


def _compute_chunks(texts: Texts, length: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Return each chunk's row, anchor, start and end. Chunks are under ``2 * length`` bytes."""
    anchors = winnow(texts.data, texts.bounds, anchor, length)
    # In periodic text the same anchor recurs every few bytes. Merge those chunks up to a bounded
    # size, but keep the first separate so that the anchor still counts as repeated.
    is_new_anchor = run_start_mask(anchors.row) | run_start_mask(anchors.value)
    is_new_stride = run_start_mask(anchors.start // length) | run_start_mask(
        anchors.end // length
    )
    is_start = is_new_anchor | np.roll(is_new_anchor, 1) | is_new_stride
    ends = anchors.end[np.roll(is_start, -1)] + (length - 1)
    return anchors.row[is_start], anchors.value[is_start], anchors.start[is_start], ends


def _locate_chunks(batch: pa.RecordBatch, length: int, anchor: int) -> Columns:
    rows, anchors, starts, ends = _compute_chunks(
        Texts.of(batch["text"]), length, anchor
    )
    return {
        "doc": batch["doc"].take(rows),
        "start": starts,
        "end": ends,
        "anchor": anchors,
    }


def _read_chunks(batch: pa.RecordBatch) -> Columns:
    texts = Texts.of(batch["text"])
    rows, chunks = explode_structs(batch["pieces"])
    starts, ends = (
        texts.bounds[rows] + offsets for offsets in integers(chunks, "start", "end")
    )
    columns = dict(zip(chunks.column_names, chunks.columns))
    return {**columns, "doc": batch["doc"].take(rows), "text": texts.cut(starts, ends)}


def _rechunk(batch: pa.RecordBatch, length: int, anchor: int) -> Columns:
    texts = Texts.of(batch["text"])
    rows, anchors, starts, ends = _compute_chunks(texts, length, anchor)
    doc_offsets = batch["start"].to_numpy()[rows]
    batch_offsets = texts.bounds[rows]
    return {
        "doc": batch["doc"].take(rows),
        "start": doc_offsets + starts,
        "end": doc_offsets + ends,
        "anchor": anchors,
        "text": texts.cut(batch_offsets + starts, batch_offsets + ends),
    }


def _iter_anchor_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch chunks sorted by anchor into small blocks without splitting an anchor group."""
    buffered: list[pa.RecordBatch] = []
    for batch in slice_batches(batches, _BLOCK_BYTES):
        anchors = batch["anchor"].to_numpy()
        last_group_start = int(np.searchsorted(anchors, anchors[-1]))
        if last_group_start or (
            buffered and buffered[-1]["anchor"][-1].as_py() != anchors[0]
        ):
            yield pa.concat_batches([*buffered, batch.slice(0, last_group_start)])
            buffered = []
        buffered.append(batch.slice(last_group_start))
    if buffered:
        yield pa.concat_batches(buffered)


def _find_match_spans(
    batches: Iterator[pa.RecordBatch], length: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for block in _iter_anchor_blocks(batches):
        index = RunLengthIndex.build(Texts.of(block["text"]))
        starts, ends = find_true_runs(index.matching_statistics() >= length)
        rows = find_segment_ids(index.bounds, starts)
        shift = block["start"].to_numpy()[rows] - index.bounds[rows]
        starts = starts + shift
        ends = ends + shift + (length - 1)
        spans = {"doc": block["doc"].take(rows), "start": starts, "end": ends}
        yield to_record_batch(spans, schema)


def _remove_byte_spans(batch: pa.RecordBatch) -> Columns:
    texts = Texts.of(batch["text"])
    rows, spans = explode_structs(batch["spans"])
    starts, ends = (
        texts.bounds[rows] + offsets for offsets in integers(spans, "start", "end")
    )
    return {
        "doc_id": batch["doc"].field("id"),
        "n_bytes": texts.lengths,
        "spans": batch["spans"],
        "kept": texts.without(ranges_to_mask(len(texts.data), starts, ends)).to_arrow(),
    }
