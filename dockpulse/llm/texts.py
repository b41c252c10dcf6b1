"""Text batches stored as flat arrays for vectorized word splitting and hashing."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dockpulse.llm.arrays import (
    counts_to_offsets,
    expand_segments,
    mix64,
    segment_sums,
    find_true_runs,
)

SPACE = ord(" ")

# Byte translation tables for word splitting: each maps its delimiters to a space.
_WHITESPACE = string.whitespace.encode()
_NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
VERBATIM_WORDS = bytes.maketrans(_WHITESPACE, b" " * len(_WHITESPACE))
CASELESS_WORDS = VERBATIM_WORDS.lower()
ALPHANUMERIC_WORDS = bytes.maketrans(
    _NOT_ALPHANUMERIC, b" " * len(_NOT_ALPHANUMERIC)
).lower()
LETTER_WORDS = ALPHANUMERIC_WORDS.replace(
    string.digits.encode(), b" " * len(string.digits)
)

_PREFIX_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Texts:
    """Concatenated byte strings, where string ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @staticmethod
    def of(column: pa.Array) -> Texts:
        """Create a view of an Arrow string or binary array, treating nulls as empty strings."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        sliced_data = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
        return Texts(sliced_data, bounds - bounds[0])

    @property
    def lengths(self) -> np.ndarray:
        """The length of each string in bytes."""
        return np.diff(self.bounds)

    def to_arrow(self) -> pa.Array:
        """Return a zero-copy view as an Arrow binary array."""
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.bounds) - 1, buffers)

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Extract the given byte ranges from ``data``. Ranges may overlap."""
        data = self.data.tobytes()
        ranges = zip(starts.tolist(), ends.tolist())
        return pa.array([data[start:end] for start, end in ranges], pa.large_binary())

    def without(self, mask: np.ndarray) -> Texts:
        """Return the strings with the bytes selected by ``mask`` removed."""
        n_removed_before = np.searchsorted(np.flatnonzero(mask), self.bounds)
        return Texts(self.data[~mask], self.bounds - n_removed_before)

    def read(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Read up to eight bytes of ``data`` at each start offset as a little-endian integer."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        windows = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        return windows[starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]


@dataclass(frozen=True)
class Words:
    """Texts split into words, where text ``i`` contains words ``bounds[i]:bounds[i + 1]``.

    ``spelled`` stores each word with a trailing space, so consecutive words form one byte range.
    ``origins`` holds each word's start offset in the concatenated source texts.
    """

    spelled: Texts
    bounds: np.ndarray
    origins: np.ndarray

    @staticmethod
    def of(column: pa.Array, translation: bytes) -> Words:
        """Split an Arrow array's texts into words using one of this module's translation tables."""
        texts = Texts.of(column)
        delimited = np.insert(texts.data, texts.bounds[1:], SPACE).tobytes()
        data = np.frombuffer(delimited.translate(translation), np.uint8)
        keep_mask = data != SPACE
        starts, ends = find_true_runs(keep_mask)
        keep_mask[ends] = True
        spaces_added = np.arange(len(texts.bounds))
        bounds = np.searchsorted(starts, texts.bounds + spaces_added)
        origins = starts - np.repeat(spaces_added[:-1], np.diff(bounds))
        return Words(
            Texts(data[keep_mask], counts_to_offsets(ends - starts + 1)),
            bounds,
            origins,
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each word."""
        starts = self.spelled.bounds[:-1]
        lengths = self.spelled.lengths
        hashes = mix64(self.spelled.read(starts, lengths))
        long_words = np.flatnonzero(lengths > 8)
        n_extra_blocks = (lengths[long_words] - 1) // 8
        segment_ids, block_indices = expand_segments(n_extra_blocks)
        word_indices = long_words[segment_ids]
        offsets = 8 * (block_indices + 1)
        block_hashes = mix64(
            self.spelled.read(
                starts[word_indices] + offsets, lengths[word_indices] - offsets
            )
        )
        hashes[long_words] += segment_sums(
            mix64(block_hashes + offsets.view(np.uint64)),
            counts_to_offsets(n_extra_blocks),
        )
        return hashes

    def phrases(
        self, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> pa.Array:
        """Extract word ranges ``[starts, ends)`` from the given rows, clipped to each text."""
        counts = self.counts[rows]
        first_word = self.bounds[rows]
        byte_offsets = (
            self.spelled.bounds[first_word + np.clip(pos, 0, counts)]
            for pos in (starts, ends)
        )
        return self.spelled.cut(*byte_offsets)


def find_common_runs(
    left: Words, right: Words, shifts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find matching word runs per row, aligning left word ``j`` with right word ``j + shift``.

    Returns the row, start and end (as left word indices) of every maximal run of equal words.
    Words are compared by value, not by hash.
    """
    overlap_starts = np.maximum(0, -shifts)
    rows, offsets = expand_segments(
        np.maximum(0, np.minimum(left.counts, right.counts - shifts) - overlap_starts)
    )
    positions = overlap_starts[rows] + offsets
    left_words = left.spelled.to_arrow().take(left.bounds[rows] + positions)
    right_words = right.spelled.to_arrow().take(
        right.bounds[rows] + positions + shifts[rows]
    )
    is_equal = pc.equal(left_words, right_words).to_numpy(zero_copy_only=False)
    continues_run = is_equal & np.roll(is_equal, 1) & (offsets > 0)
    is_start = is_equal & ~continues_run
    is_end = is_equal & ~np.roll(continues_run, -1)
    return rows[is_start], positions[is_start], positions[is_end] + 1
