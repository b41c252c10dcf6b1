"""HyperMinHash sketches of shingle sets (Yu and Weber, 2020).

Shingle hashes are bucketed by their leading bits. Each register stores its bucket's minimum hash in
16 bits instead of 64, keeping only the leading zero count and the ten bits after the first set bit.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from dockpulse.llm.arrays import (
    counts_to_offsets,
    run_start_mask,
    expand_segments,
    hash_ngrams,
    mix64,
)
from dockpulse.llm.texts import CASELESS_WORDS, Words

_BUCKET_BITS = 8
_EXPONENT_BITS = 5
_MANTISSA_BITS = 10
NUM_BUCKETS = 1 << _BUCKET_BITS
REGISTER_DTYPE = np.dtype("<u2")

# The top bit flags an empty bucket, whose register is copied from another during densification.
_DENSIFIED_FLAG = 1 << (_EXPONENT_BITS + _MANTISSA_BITS)
_MAX_LEADING_ZEROS = (1 << _EXPONENT_BITS) - 1
_FRACTION_BITS = 48


@dataclass(frozen=True)
class ShingleSets:
    """Sorted, distinct shingle hashes: text ``i`` has ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @staticmethod
    def of(texts: pa.Array, size: int) -> ShingleSets:
        """Build ``size``-word shingles. A shorter text yields one, or none if it has no words."""
        words = Words.of(texts, CASELESS_WORDS)
        # Zero-pad between texts so that a short text still forms a full shingle.
        padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], size), 0)
        counts = np.maximum(words.counts - size + 1, words.counts > 0)
        row, position = expand_segments(counts)
        hashes = hash_ngrams(padded, size)[words.bounds[row] + size * row + position]
        offsets = counts_to_offsets(counts)
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            hashes[start:end].sort()
        distinct_mask = run_start_mask(hashes) | run_start_mask(row)
        return ShingleSets(
            hashes[distinct_mask], counts_to_offsets(distinct_mask)[offsets]
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of distinct shingles in each text."""
        return np.diff(self.bounds)

    def __getitem__(self, row: int) -> np.ndarray:
        return self.hashes[self.bounds[row] : self.bounds[row + 1]]


def compute_sketches(shingle_sets: ShingleSets) -> np.ndarray:
    """Compute one row of registers per shingle set. An empty set has only empty buckets."""
    row = np.repeat(np.arange(len(shingle_sets.sizes)), shingle_sets.sizes)
    register_index = row * NUM_BUCKETS + (
        shingle_sets.hashes >> np.uint64(64 - _BUCKET_BITS)
    ).astype(np.int64)
    is_bucket_min = run_start_mask(register_index)
    fraction = (
        shingle_sets.hashes[is_bucket_min]
        << np.uint64(_BUCKET_BITS)
        >> np.uint64(64 - _FRACTION_BITS)
    )
    significand, exponent = np.frexp((fraction | np.uint64(1)) / 2.0**_FRACTION_BITS)
    mantissa = ((2 * significand - 1) * 2**_MANTISSA_BITS).astype(np.int64)

    registers = np.full(
        (len(shingle_sets.sizes), NUM_BUCKETS), _DENSIFIED_FLAG, REGISTER_DTYPE
    )
    registers.flat[register_index[is_bucket_min]] = (
        np.minimum(-exponent, _MAX_LEADING_ZEROS) << _MANTISSA_BITS | mantissa
    )
    return _densify(registers, shingle_sets.sizes > 0)


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the estimated Jaccard similarity and number of buckets used for each sketch pair.

    Both sets must be non-empty. Registers are quantized and can match by chance, so the expected
    collision count for disjoint sets of these sizes is subtracted from the match count.
    """
    matches = ((left == right) & (left < _DENSIFIED_FLAG)).sum(axis=1)
    buckets_used = (np.minimum(left, right) < _DENSIFIED_FLAG).sum(axis=1)
    return (
        matches - expected_collisions(left_sizes, right_sizes)
    ) / buckets_used, buckets_used


def expected_collisions(left_sizes: np.ndarray, right_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between disjoint sets of the given sizes.

    A bucket's minimum hash is approximately exponentially distributed, with the bucket's load as
    its rate. The product of the two densities is integrated over each interval with the same
    leading zero count and multiplied by that interval's mantissa step.
    """
    left_rate = left_sizes[:, None] / NUM_BUCKETS
    right_rate = right_sizes[:, None] / NUM_BUCKETS
    lower_bounds = 0.5 ** np.arange(1, _MAX_LEADING_ZEROS + 2)
    interval_mass = np.exp(-(left_rate + right_rate) * lower_bounds) - np.exp(
        -(left_rate + right_rate) * 2 * lower_bounds
    )
    collision_prob = (
        left_rate
        * right_rate
        / (left_rate + right_rate)
        * interval_mass
        * lower_bounds
        / 2**_MANTISSA_BITS
    )
    return NUM_BUCKETS * collision_prob.sum(axis=1)


def choose_rows_per_band(similarity: float, max_false_negative_rate: float) -> int:
    """Return the largest LSH band size within the false negative limit at ``similarity``, or 1."""
    valid_band_sizes = [
        rows_per_band
        for rows_per_band in range(1, NUM_BUCKETS + 1)
        if (1 - similarity**rows_per_band) ** (NUM_BUCKETS // rows_per_band)
        <= max_false_negative_rate
    ]
    return max(valid_band_sizes, default=1)


def _densify(registers: np.ndarray, has_shingles: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from the first non-empty one in its fixed pseudorandom probe order.

    Otherwise, bands of short texts would match just because they are empty (Shrivastava, 2017).
    """
    probe_order = np.argsort(
        mix64(np.arange(1, NUM_BUCKETS**2 + 1, dtype=np.uint64)).reshape(
            NUM_BUCKETS, -1
        )
    )
    densified = registers.copy()
    rows, buckets = np.nonzero((registers == _DENSIFIED_FLAG) & has_shingles[:, None])
    for attempt in range(NUM_BUCKETS):
        if not len(rows):
            break
        probed = registers[rows, probe_order[buckets, attempt]]
        densified[rows, buckets] = probed | _DENSIFIED_FLAG
        rows = rows[probed == _DENSIFIED_FLAG]
        buckets = buckets[probed == _DENSIFIED_FLAG]
    return densified
