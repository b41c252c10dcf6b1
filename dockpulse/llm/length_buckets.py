"""Length-bucketed training batches that minimize padding for a fixed number of buckets.

Bucket boundaries are chosen by dynamic programming over the histogram of all sequence lengths.
Within each bucket, sequences are shuffled and split into batches that fit a token budget.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    concat,
    floor,
    get,
    lit,
    size,
    sort_array,
    struct,
    xxhash64,
)

from dockpulse.llm.arrays import counts_to_offsets, expand_segments
from dockpulse.llm.batches import Columns, integers, map_slices
from dockpulse.llm.frames import DOC_TYPE, select_keyed_texts, stored
from dockpulse.llm.tokens import Tokenizer
from dockpulse.operators.numbering import with_row_number

MAX_LENGTH = 2048
NUM_BUCKETS = 16
BATCH_TOKENS = 65_536

_SEQUENCE_SCHEMA = f"doc {DOC_TYPE}, token_start bigint, n_tokens int"


def plan_batches(
    docs: DataFrame,
    tokenizer: Tokenizer,
    max_length: int = MAX_LENGTH,
    num_buckets: int = NUM_BUCKETS,
    batch_tokens: int = BATCH_TOKENS,
) -> DataFrame:
    """Assign all tokens of each text, plus a trailing end-of-text token, to batches.

    Texts over ``max_length`` tokens are split into multiple sequences. Returns a row per sequence:
    ``doc_id``, ``token_start``, ``n_tokens``, ``bucket``, ``padded_length``, ``batch_id`` and
    ``slot``; the last two are contiguous from 0. A batch holds at most ``batch_tokens`` tokens
    including padding, and only the last batch in each bucket can be partial.

    A null or empty text yields only the end-of-text token, and empty input produces empty output.
    IDs may be null or non-unique, and duplicate rows are preserved. Ties between bucket boundaries
    resolve to the shorter length, and the result is independent of input partitioning.
    """
    sequences = _build_sequences(docs, tokenizer, max_length, with_tokens=False)
    return _assign_batches(sequences, max_length, num_buckets, batch_tokens)


def build_batches(
    docs: DataFrame,
    tokenizer: Tokenizer,
    max_length: int = MAX_LENGTH,
    num_buckets: int = NUM_BUCKETS,
    batch_tokens: int = BATCH_TOKENS,
) -> DataFrame:
    """Build the batches from :func:`plan_batches` with their token IDs, one row per batch.

    Returns ``batch_id``, ``padded_length`` and the arrays ``doc_ids``, ``lengths`` and
    ``input_ids``, ordered by slot. ``input_ids`` are padded with the end-of-text token.
    """
    sequences = _build_sequences(docs, tokenizer, max_length, with_tokens=True)
    assigned_df = _assign_batches(sequences, max_length, num_buckets, batch_tokens)
    pad_count = col("padded_length") - col("n_tokens")
    padding = array_repeat(lit(tokenizer.end_of_text), pad_count)
    entry = struct(
        "slot", "doc_id", "n_tokens", concat("tokens", padding).alias("tokens")
    )
    sorted_entries = sort_array(collect_list(entry)).alias("seats")
    batches = assigned_df.groupBy("batch_id", "padded_length").agg(sorted_entries)
    return batches.select(
        "batch_id",
        "padded_length",
        col("seats.doc_id").alias("doc_ids"),
        col("seats.n_tokens").alias("lengths"),
        col("seats.tokens").alias("input_ids"),
    )


def find_optimal_boundaries(
    lengths: np.ndarray, counts: np.ndarray, num_buckets: int
) -> list[int]:
    """Choose up to ``num_buckets`` boundaries from ascending ``lengths`` to minimize padding."""
    cum_counts = counts_to_offsets(counts)
    num_buckets = min(num_buckets, len(lengths))
    # cost[k, j]: minimum token count, including padding, for the first j lengths in k buckets.
    cost = np.full((num_buckets + 1, len(lengths) + 1), np.iinfo(np.int64).max // 2)
    cost[0, 0] = 0
    backpointers = np.zeros(cost.shape, np.int64)
    for end, length in enumerate(lengths, start=1):
        split_costs = cost[:-1, :end] + length * (cum_counts[end] - cum_counts[:end])
        backpointers[1:, end], cost[1:, end] = split_costs.argmin(
            axis=1
        ), split_costs.min(axis=1)

    boundaries, end = [], len(lengths)
    for bucket in range(num_buckets, 0, -1):
        boundaries.append(int(lengths[end - 1]))
        end = backpointers[bucket, end]
    return boundaries[::-1]


def _build_sequences(
    docs: DataFrame, tokenizer: Tokenizer, max_length: int, with_tokens: bool
) -> DataFrame:
    split_fn = partial(
        _tokenize_and_split,
        tokenizer=tokenizer,
        max_length=max_length,
        with_tokens=with_tokens,
    )
    schema = (
        f"{_SEQUENCE_SCHEMA}, tokens array<int>" if with_tokens else _SEQUENCE_SCHEMA
    )
    return map_slices(select_keyed_texts(docs), split_fn, schema, slice_bytes=1 << 22)


def _assign_batches(
    sequences: DataFrame, max_length: int, num_buckets: int, batch_tokens: int
) -> DataFrame:
    if num_buckets < 1 or not 1 <= max_length <= batch_tokens:
        raise ValueError(
            "There must be a bucket, and a batch must hold the longest sequence"
        )
    sequences = stored(sequences)
    # Safe to collect: the histogram has at most ``max_length`` rows.
    histogram = sequences.groupBy("n_tokens").count().toArrow().sort_by("n_tokens")
    lengths, counts = integers(histogram, "n_tokens", "count")
    boundaries = find_optimal_boundaries(lengths, counts, num_buckets) or [max_length]
    bucket_counts = np.diff(
        counts_to_offsets(counts)[
            np.searchsorted(lengths, [0, *boundaries], side="right")
        ]
    )
    batch_sizes = batch_tokens // np.array(boundaries)
    batch_offsets = counts_to_offsets(-(-bucket_counts // batch_sizes))

    bucket = size(
        F.filter(lit(boundaries), lambda boundary: boundary < col("n_tokens"))
    )
    bucketed_df = sequences.withColumns(
        {"bucket": bucket, "draw": xxhash64("doc", "token_start")}
    )
    numbered_df = with_row_number(
        bucketed_df, "position", ["draw", "doc", "token_start"], within=["bucket"]
    )
    row_idx = col("position") - 1
    batch_size = get(lit(batch_sizes.tolist()), "bucket")
    return numbered_df.select(
        col("doc.id").alias("doc_id"),
        *sequences.columns[1:],
        "bucket",
        get(lit(boundaries), "bucket").alias("padded_length"),
        (
            get(lit(batch_offsets.tolist()), "bucket") + floor(row_idx / batch_size)
        ).alias("batch_id"),
        (row_idx % batch_size).cast("int").alias("slot"),
    )


def _tokenize_and_split(
    batch: pa.RecordBatch, tokenizer: Tokenizer, max_length: int, with_tokens: bool
) -> Columns:
    if with_tokens:
        texts = batch["text"].to_pylist()
        encoded = pa.array(
            [[*tokenizer.encode(text), tokenizer.end_of_text] for text in texts]
        )
        token_counts = encoded.value_lengths().to_numpy()
    else:
        token_counts = tokenizer.count(batch["text"]) + 1
    row_idx, chunk_idx = expand_segments(-(-token_counts // max_length))
    starts = chunk_idx * max_length
    lengths = np.minimum(token_counts[row_idx] - starts, max_length)
    columns = {
        "doc": batch["doc"].take(row_idx),
        "token_start": starts,
        "n_tokens": lengths,
    }
    if with_tokens:
        columns["tokens"] = pa.ListArray.from_arrays(
            counts_to_offsets(lengths), encoded.flatten()
        )
    return columns
