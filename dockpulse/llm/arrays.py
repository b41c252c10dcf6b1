"""NumPy helpers shared by operator tasks: variable-length segments, hashing and winnowing."""

from typing import NamedTuple

import numpy as np

# SplitMix64 constants.
_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)

_LOW_32_MASK = np.uint64(0xFFFFFFFF)
# Number of windows per winnowing chunk, sized so that the hashes fit in the CPU cache.
_WINDOWS_AT_ONCE = 1 << 15


class Anchors(NamedTuple):
    """Winnowed n-grams. Each has the minimum hash of the windows starting in ``[start, end)``."""

    row: np.ndarray
    value: np.ndarray
    position: np.ndarray
    start: np.ndarray
    end: np.ndarray


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_segments(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand segment lengths into each element's segment id and index within that segment."""
    segment_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - counts_to_offsets(counts)[segment_ids],
    )


def find_segment_ids(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the id of the segment containing each position."""
    return np.searchsorted(offsets, positions, side="right") - 1


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment along axis 0. Segments must cover ``values``; empty ones sum to zero."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], axis=0)
    return sums


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def ranges_to_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask that is true inside the given ranges, which must be sorted and disjoint."""
    edges = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(edges) - 1) % 2 == 1, np.diff(edges))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer, so each output bit depends on all input bits."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MIX_FIRST
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MIX_SECOND
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_ngrams(symbols: np.ndarray, length: int) -> np.ndarray:
    """Hash the n-gram of ``length`` symbols at each position, zero-padding past the end."""
    padded = np.concatenate([symbols, np.zeros(length, np.uint64)], dtype=np.uint64)
    hashes, hashed_length = padded, 1
    for bit in f"{length:b}"[1:]:
        hashes = (
            hashes[:-hashed_length]
            * np.uint64(pow(_GOLDEN_RATIO_64, hashed_length, 2**64))
            + hashes[hashed_length:]
        )
        hashed_length *= 2
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(_GOLDEN_RATIO_64) + padded[hashed_length:]
            hashed_length += 1
    return mix64(hashes[: len(symbols)] + np.uint64(length))


def winnow(symbols: np.ndarray, offsets: np.ndarray, gram: int, window: int) -> Anchors:
    """Select the n-gram with the minimum hash in every sliding window of each segment.

    Selection depends only on a window's content, so identical windows select the same n-gram at
    the same offset (Schleimer, Wilkerson and Aiken, 2003). Positions are relative to the segment.
    """
    chunk_anchors = []
    for chunk_start in range(0, max(len(symbols), 1), _WINDOWS_AT_ONCE):
        chunk = symbols[chunk_start : chunk_start + _WINDOWS_AT_ONCE + window - 1]
        chunk_anchors.append(_winnow_chunk(chunk, offsets - chunk_start, gram, window))
    return Anchors(*map(np.concatenate, zip(*chunk_anchors)))


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    weights = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return weights / weights.sum(axis=-1, keepdims=True)


def _winnow_chunk(
    symbols: np.ndarray, offsets: np.ndarray, gram: int, window: int
) -> Anchors:
    hashes = hash_ngrams(symbols, gram)
    minima = (hashes & ~_LOW_32_MASK) | np.arange(len(hashes), dtype=np.uint64)
    width, ngrams_per_window = 1, window - gram + 1
    while width < ngrams_per_window:
        step = min(width, ngrams_per_window - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width += step

    minima = minima[:_WINDOWS_AT_ONCE]
    is_run_start = run_start_mask(minima)
    is_run_start[offsets[(offsets >= 0) & (offsets < len(is_run_start))]] = True
    start = np.flatnonzero(is_run_start)
    row = find_segment_ids(offsets, start)
    end = np.minimum(np.append(start[1:], len(minima)), offsets[row + 1] - window + 1)
    row, start, end = (column[start < end] for column in (row, start, end))
    position = (minima[start] & _LOW_32_MASK).astype(np.int64)
    segment_start = offsets[row]
    value = hashes[position].view(np.int64)
    return Anchors(
        row, value, position - segment_start, start - segment_start, end - segment_start
    )
