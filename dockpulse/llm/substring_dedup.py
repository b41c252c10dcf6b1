"""Substring deduplication by seed-and-extend, keeping the first occurrence of each passage.

1. Winnowing selects an anchor in each window of words; identical windows get the same anchor.
   Repeats within a document are extended immediately by the task that reads it.
2. Each remaining anchor is joined only to its earliest occurrence, so a passage in a million
   documents produces a million seeds. Adjacent seeds with the same source are chained.
3. The source text around each chain is fetched, and the match is extended in both directions.
4. A seeded window that does not match its source may still match another unmatched window. These
   few are reseeded with the whole window as the anchor, which resolves all remaining cases.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, sha2, struct, unhex

from dockpulse.llm.arrays import (
    Anchors,
    counts_to_offsets,
    run_start_mask,
    ranges_to_mask,
    find_segment_ids,
    winnow,
)
from dockpulse.llm.batches import Columns, explode_structs, integers, map_slices
from dockpulse.llm.frames import (
    DOC_TYPE,
    filter_repeated_keys,
    select_keyed_texts,
    merge_ranges,
    stored,
    total_span_length,
    with_group_aggregates,
    with_spans,
)
from dockpulse.llm.texts import VERBATIM_WORDS, Texts, Words, find_common_runs

WINDOW_WORDS = 20
ANCHOR_WORDS = 7

# In this module, ``start`` and ``end`` bound the start positions of a run of windows. Each run lies
# on an alignment diagonal: its match in the ``source`` document is offset by ``shift`` words.
_DIAGONAL_KEYS = ("doc", "source", "shift")


def remove_repeats(
    docs: DataFrame, window: int = WINDOW_WORDS, anchor: int = ANCHOR_WORDS
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also occurs earlier.

    Words are split on ASCII whitespace and compared verbatim. An occurrence is earlier if it is in
    a document with a smaller id, or starts earlier in the same document. ``anchor``, the seed
    length in words, affects only performance.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``spans`` (the removed word ranges) and ``text``
    (the remaining text with its original whitespace) for each row. Nothing is removed from null,
    empty or short texts, long texts are not truncated, and empty input returns no rows. Duplicate
    rows do not count as repeats of each other. Different texts with the same id, including null,
    are ordered by hash.
    """
    texts = select_keyed_texts(docs)
    ranges = _find_repeated_windows(texts, window, anchor).withColumn(
        "end", col("end") + (window - 1)
    )
    schema = "doc_id bigint, n_words bigint, spans array<struct<start: int, end: int>>, text string"
    deduplicated = map_slices(with_spans(texts, ranges), _remove_word_spans, schema)
    removed_count = total_span_length("spans").alias("n_removed")
    return deduplicated.select("doc_id", "n_words", removed_count, "spans", "text")


def find_repeats(
    docs: DataFrame, window: int = WINDOW_WORDS, anchor: int = ANCHOR_WORDS
) -> DataFrame:
    """Find the passages that :func:`remove_repeats` removes, each with an earlier occurrence.

    Returns ``doc_id``, ``start``, ``n_words``, ``source_id`` and ``source_start``. Positions are
    zero-based word offsets.
    """
    return _find_repeated_windows(select_keyed_texts(docs), window, anchor).select(
        col("doc.id").alias("doc_id"),
        "start",
        (col("end") - col("start") + (window - 1)).alias("n_words"),
        col("source.id").alias("source_id"),
        (col("start") + col("shift")).alias("source_start"),
    )


def _find_repeated_windows(texts: DataFrame, window: int, anchor: int) -> DataFrame:
    if not 1 <= anchor <= window:
        raise ValueError(
            "An anchor needs at least one word and must fit into the window"
        )
    schema = (
        f"doc {DOC_TYPE}, anchor bigint, position int, shift int, start int, end int"
    )
    anchors = stored(
        map_slices(
            texts, partial(_extract_anchors, window=window, anchor=anchor), schema
        )
    )
    chains = stored(
        merge_ranges(
            _find_seed_matches(anchors.filter("shift = 0").drop("shift")),
            *_DIAGONAL_KEYS,
        )
    )

    schema = f"doc {DOC_TYPE}, source {DOC_TYPE}, shift int, start int, end int, unmatched binary"
    excerpts = _with_excerpts(chains, texts, window)
    extended = map_slices(excerpts, partial(_extend_matches, window=window), schema)
    window_hash = unhex(sha2("unmatched", 256))
    extended = stored(extended.withColumn("anchor", window_hash).drop("unmatched"))

    self_matches = (
        anchors.filter("shift != 0").withColumn("source", col("doc")).drop("position")
    )
    matched = (
        extended.filter("anchor IS NULL")
        .drop("anchor")
        .unionByName(self_matches.drop("anchor"))
    )
    unmatched = extended.filter("anchor IS NOT NULL").withColumn(
        "position", col("start")
    )
    return stored(
        merge_ranges(
            matched.unionByName(_find_seed_matches(unmatched)), *_DIAGONAL_KEYS
        )
    )


def _find_seed_matches(anchors: DataFrame) -> DataFrame:
    """Align each later occurrence of an anchor with its earliest occurrence."""
    occurrence = struct("doc", "position")
    first_occurrence = F.min(occurrence).alias("first")
    repeated_anchors = filter_repeated_keys(
        anchors, "anchor", first_occurrence, spread_by=["doc", "position"]
    )
    return repeated_anchors.filter(occurrence != col("first")).select(
        "doc",
        col("first.doc").alias("source"),
        (col("first.position") - col("position")).alias("shift"),
        "start",
        "end",
    )


def _with_excerpts(chains: DataFrame, texts: DataFrame, window: int) -> DataFrame:
    """Add the words each chain covers as ``text``, and the source's words as ``source_text``."""
    end = col("end") + (window - 1)
    shift = col("shift")
    source_requests = chains.withColumns(
        {"low": col("start") + shift, "high": end + shift}
    )
    with_source_text = with_group_aggregates(
        source_requests,
        ["source", "low", "high"],
        spread_by=["doc", "start"],
        then=lambda unique_requests: _fetch_excerpts(unique_requests, "source", texts),
    )
    with_source_text = with_source_text.withColumnRenamed("text", "source_text")
    doc_requests = with_source_text.withColumns({"low": col("start"), "high": end})
    return _fetch_excerpts(doc_requests, "doc", texts)


def _fetch_excerpts(requests: DataFrame, join_key: str, texts: DataFrame) -> DataFrame:
    """Add ``text``, the word range ``[low, high)`` of the document identified by ``join_key``."""
    requests_by_doc = requests.groupBy(col(join_key).alias("doc")).agg(
        collect_list(struct(*requests.columns)).alias("requests")
    )
    schema = ", ".join(
        f"{name} {dtype}" for name, dtype in [*requests.dtypes, ("text", "binary")]
    )
    return map_slices(texts.join(requests_by_doc, "doc"), _extract_excerpts, schema)


def _extract_anchors(batch: pa.RecordBatch, window: int, anchor: int) -> Columns:
    """Extract anchors (``shift`` of 0) and runs of windows repeated within the same document."""
    words = Words.of(batch["text"], VERBATIM_WORDS)
    anchors = winnow(words.hashes(), words.bounds, anchor, window)
    shift = _find_self_match_shifts(words, anchors, window)
    is_run_start = (shift == 0) | run_start_mask(shift) | run_start_mask(anchors.row)
    return {
        "doc": batch["doc"].take(anchors.row[is_run_start]),
        "anchor": anchors.value[is_run_start],
        "position": anchors.position[is_run_start],
        "shift": shift[is_run_start],
        "start": anchors.start[is_run_start],
        "end": anchors.end[np.roll(is_run_start, -1)],
    }


def _find_self_match_shifts(words: Words, anchors: Anchors, window: int) -> np.ndarray:
    """Return the offset from each anchor to its previous occurrence in the same text.

    The offset is 0 unless there is such an occurrence and all of the anchor's windows match there.
    """
    order = np.argsort(anchors.value, kind="stable")
    sorted_repeat_idx = np.flatnonzero(
        ~(run_start_mask(anchors.value[order]) | run_start_mask(anchors.row[order]))
    )
    repeat_idx = order[sorted_repeat_idx]
    offsets = (
        anchors.position[order[sorted_repeat_idx - 1]] - anchors.position[repeat_idx]
    )
    rows = anchors.row[repeat_idx]
    low = anchors.start[repeat_idx]
    high = anchors.end[repeat_idx] + (window - 1)
    is_match = pc.equal(
        words.phrases(rows, low, high),
        words.phrases(rows, low + offsets, high + offsets),
    )
    shifts = np.zeros_like(anchors.position)
    shifts[repeat_idx] = offsets * is_match.to_numpy(zero_copy_only=False)
    return shifts


def _extract_excerpts(batch: pa.RecordBatch) -> Columns:
    rows, requests = explode_structs(batch["requests"])
    words = Words.of(batch["text"], VERBATIM_WORDS)
    excerpts = words.phrases(rows, *integers(requests, "low", "high"))
    return {**dict(zip(requests.column_names, requests.columns)), "text": excerpts}


def _extend_matches(batch: pa.RecordBatch, window: int) -> Columns:
    """Return the runs of windows matching each chain's source, then one row per unmatched window."""
    start, end, shift = integers(batch, "start", "end", "shift")
    doc_words, source_words = (
        Words.of(batch[name], VERBATIM_WORDS) for name in ("text", "source_text")
    )
    matched_rows, low, high = find_common_runs(
        doc_words, source_words, np.minimum(start + shift, 0)
    )
    high = high - (window - 1)
    matched_rows, low, high = (
        column[low < high] for column in (matched_rows, low, high)
    )

    offsets = counts_to_offsets(end - start)
    unmatched_starts = np.flatnonzero(
        ~ranges_to_mask(
            offsets[-1], offsets[matched_rows] + low, offsets[matched_rows] + high
        )
    )
    unmatched_rows = find_segment_ids(offsets, unmatched_starts)
    unmatched_starts -= offsets[unmatched_rows]
    unmatched_texts = doc_words.phrases(
        unmatched_rows, unmatched_starts, unmatched_starts + window
    )

    rows = np.concatenate([matched_rows, unmatched_rows])
    return {
        **{name: batch[name].take(rows) for name in _DIAGONAL_KEYS},
        "start": start[rows] + np.concatenate([low, unmatched_starts]),
        "end": start[rows] + np.concatenate([high, unmatched_starts + 1]),
        "unmatched": pa.concat_arrays(
            [pa.nulls(len(matched_rows), unmatched_texts.type), unmatched_texts]
        ),
    }


def _remove_word_spans(batch: pa.RecordBatch) -> Columns:
    texts = Texts.of(batch["text"])
    words = Words.of(batch["text"], VERBATIM_WORDS)
    rows, spans = explode_structs(batch["spans"])
    start_idx, end_idx = (
        words.bounds[rows] + position for position in integers(spans, "start", "end")
    )
    byte_offsets = np.append(words.origins, len(texts.data))
    end_offsets = np.minimum(byte_offsets[end_idx], texts.bounds[rows + 1])
    removal_mask = ranges_to_mask(len(texts.data), byte_offsets[start_idx], end_offsets)
    return {
        "doc_id": batch["doc"].field("id"),
        "n_words": words.counts,
        "spans": batch["spans"],
        "text": texts.without(removal_mask).to_arrow(),
    }
