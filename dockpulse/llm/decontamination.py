"""Detect benchmark contamination in training documents using winnowing.

Documents and benchmark items are fingerprinted with the minimum n-gram hash of each word window.
Identical windows have the same fingerprint, so joining on it finds every shared span of at least
one window. Each candidate match is then extended word by word, which also removes false positives.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    collect_set,
    expr,
    shiftright,
    sort_array,
)

from dockpulse.llm.arrays import Anchors, winnow
from dockpulse.llm.batches import Columns, integers, map_slices
from dockpulse.llm.frames import (
    DOC_TYPE,
    select_keyed_texts,
    salted_lookup,
    stored,
    total_span_length,
    text_or_empty,
    with_spans,
    exclude_documents,
)
from dockpulse.llm.texts import ALPHANUMERIC_WORDS, Words, find_common_runs

WINDOW_WORDS = 13
NGRAM_WORDS = 7
CONTAMINATION_THRESHOLD_PERCENT = 5

# Documents are prefiltered with a bitmap that sets one bit per benchmark fingerprint. Its size is
# fixed at 2**20 64-bit words (8 MB). A denser bitmap only passes more fingerprints to the join.
_BITMAP_WORDS = 1 << 20

_FINGERPRINT_SCHEMA = "fingerprint bigint, position int, start int, text binary"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    gram: int = NGRAM_WORDS,
    percent: float = CONTAMINATION_THRESHOLD_PERCENT,
) -> DataFrame:
    """Find document spans that match at least ``window`` consecutive words of a benchmark item.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
    An item shorter than ``window`` counts as one window. ``gram`` affects only performance.
    ``benchmark`` must have ``item_id`` and ``text`` columns.

    Returns one row per input row with ``doc_id``, ``n_words``, ``n_hit``, ``spans`` (matched word
    ranges), ``items`` (distinct matched item ids, sorted as strings) and ``contaminated`` (true if
    at least one word and at least ``percent`` percent of the words match).

    Null and empty texts have no words in either input, and long texts are not truncated. Items
    with a null id can match but are omitted from ``items``. Document ids may be null or
    non-unique, and duplicate rows get identical results. Either input may be empty.
    """
    contamination = _compute_contamination(docs, benchmark, window, gram, percent)
    columns = "n_words", "n_hit", "spans", "items", "contaminated"
    return contamination.select(col("doc.id").alias("doc_id"), *columns)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    gram: int = NGRAM_WORDS,
    percent: float = CONTAMINATION_THRESHOLD_PERCENT,
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`, leaving the columns unchanged."""
    contamination = _compute_contamination(docs, benchmark, window, gram, percent)
    return exclude_documents(docs, contamination.filter("contaminated"))


def _compute_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int, gram: int, percent: float
) -> DataFrame:
    if not 1 <= gram <= window:
        raise ValueError("A gram needs at least one word and must fit into the window")
    items = benchmark.select(
        col("item_id").cast("string"), text_or_empty(benchmark).alias("text")
    )
    fingerprint_batch = partial(_fingerprint_items, window=window, gram=gram)
    item_fingerprints = stored(
        map_slices(
            items,
            fingerprint_batch,
            f"item_id string, needed int, {_FINGERPRINT_SCHEMA}",
        )
    )
    window_lengths = {
        window,
        *(
            row.needed
            for row in item_fingerprints.select("needed").distinct().collect()
        ),
    }

    scan_batch = partial(
        _scan_documents,
        grams=_get_ngram_lengths(window_lengths, window, gram),
        bitmap=_broadcast_bitmap(item_fingerprints),
    )
    schema = f"doc {DOC_TYPE}, n_words bigint, {_FINGERPRINT_SCHEMA}"
    scanned = stored(map_slices(select_keyed_texts(docs), scan_batch, schema))
    item_lookup = item_fingerprints.select(
        "fingerprint",
        "item_id",
        "needed",
        (col("position") - col("start")).alias("item_offset"),
        col("text").alias("item_text"),
    )
    doc_fingerprints = scanned.filter("n_words IS NULL")
    candidates = salted_lookup(
        doc_fingerprints, item_lookup, "fingerprint", ["doc", "start"]
    )
    matches = stored(
        map_slices(
            candidates,
            _extend_matches,
            f"doc {DOC_TYPE}, item_id string, start int, end int",
        )
    )

    matched_items = matches.groupBy("doc").agg(
        sort_array(collect_set("item_id")).alias("items")
    )
    word_counts = scanned.filter("n_words IS NOT NULL").select("doc", "n_words")
    contamination = with_spans(word_counts, matches).join(matched_items, "doc", "left")
    contamination = contamination.withColumns(
        {"n_hit": total_span_length("spans"), "items": coalesce("items", array())}
    )
    meets_threshold = 100 * col("n_hit") >= percent * col("n_words")
    return contamination.withColumn(
        "contaminated", (col("n_hit") > 0) & meets_threshold
    )


def _get_ngram_lengths(
    window_lengths: set[int], window: int, gram: int
) -> dict[int, int]:
    """Map window lengths to n-gram lengths. An item shorter than ``window`` is a single n-gram."""
    return {
        length: gram if length == window else length
        for length in sorted(window_lengths)
    }


def _broadcast_bitmap(item_fingerprints: DataFrame) -> Broadcast:
    word_index = (
        shiftright("fingerprint", 6).bitwiseAND(_BITMAP_WORDS - 1).alias("word")
    )
    bits = bit_or(expr("shiftleft(1L, int(fingerprint & 63))")).alias("bits")
    indices, values = integers(
        item_fingerprints.groupBy(word_index).agg(bits).toArrow(), "word", "bits"
    )
    bitmap = np.zeros(_BITMAP_WORDS, np.int64)
    bitmap[indices] = values
    return item_fingerprints.sparkSession.sparkContext.broadcast(bitmap)


def _fingerprints_with_context(
    words: Words, anchors: Anchors, mask: np.ndarray, window: int
) -> pa.RecordBatch:
    """Return the fingerprints selected by ``mask``, each with the text of its source windows."""
    row, value, position, start, end = (column[mask] for column in anchors)
    text = words.phrases(row, start, end + window - 1)
    return pa.record_batch(
        {
            "row": row,
            "fingerprint": value,
            "position": position,
            "start": start,
            "text": text,
        }
    )


def _fingerprint_items(batch: pa.RecordBatch, window: int, gram: int) -> Columns:
    words = Words.of(batch["text"], ALPHANUMERIC_WORDS)
    hashes = words.hashes()
    min_match_lengths = np.minimum(words.counts, window)
    parts = []
    for window_length, ngram_length in _get_ngram_lengths(
        {window, *min_match_lengths[min_match_lengths > 0].tolist()}, window, gram
    ).items():
        anchors = winnow(hashes, words.bounds, ngram_length, window_length)
        parts.append(
            _fingerprints_with_context(
                words,
                anchors,
                min_match_lengths[anchors.row] == window_length,
                window_length,
            )
        )
    fingerprints = pa.concat_batches(parts)
    columns = dict(zip(fingerprints.column_names, fingerprints.columns))
    row_indices = fingerprints["row"]
    return {
        **columns,
        "item_id": batch["item_id"].take(row_indices),
        "needed": min_match_lengths[row_indices],
    }


def _scan_documents(
    batch: pa.RecordBatch, grams: dict[int, int], bitmap: Broadcast
) -> Columns:
    """Emit one ``n_words`` row per text, then one row per fingerprint passing the bitmap filter."""
    words = Words.of(batch["text"], ALPHANUMERIC_WORDS)
    hashes = words.hashes()
    parts = [pa.table({"row": np.arange(len(batch)), "n_words": words.counts})]
    for window_length, ngram_length in grams.items():
        anchors = winnow(hashes, words.bounds, ngram_length, window_length)
        bits = bitmap.value[(anchors.value >> 6) & (_BITMAP_WORDS - 1)] >> (
            anchors.value & 63
        )
        parts.append(
            pa.table(
                _fingerprints_with_context(words, anchors, bits & 1 == 1, window_length)
            )
        )
    table = pa.concat_tables(parts, promote_options="default")
    columns = {name: table[name].combine_chunks() for name in table.column_names}
    return {**columns, "doc": batch["doc"].take(columns["row"])}


def _extend_matches(batch: pa.RecordBatch) -> Columns:
    position, start, min_match_lengths = integers(batch, "position", "start", "needed")
    item_offset = batch["item_offset"].to_numpy()
    doc_words, item_words = (
        Words.of(batch[name], ALPHANUMERIC_WORDS) for name in ("text", "item_text")
    )
    row, run_start, run_end = find_common_runs(
        doc_words, item_words, item_offset - (position - start)
    )
    row, run_start, run_end = (
        column[run_end - run_start >= min_match_lengths[row]]
        for column in (row, run_start, run_end)
    )
    return {
        "doc": batch["doc"].take(row),
        "item_id": batch["item_id"].take(row),
        "start": start[row] + run_start,
        "end": start[row] + run_end,
    }
