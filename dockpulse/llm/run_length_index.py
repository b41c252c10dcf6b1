"""Run-length encoded Burrows-Wheeler transform (BWT) of a text block, sampled at run boundaries.

This is the r-index of Gagie, Navarro and Prezza (2018). Its size scales with the number of BWT
runs, which is small for repetitive text, rather than with the text length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from dockpulse.llm.arrays import run_start_mask
from dockpulse.llm.texts import Texts

# Sorting packs two ranks and a position into one 64-bit key.
_POSITION_BITS = 21
MAX_SYMBOLS = 2**_POSITION_BITS - 1

# A symbol is a byte value plus one; zero is the end-of-text sentinel.
_SYMBOL_BITS = 9
_SYMBOLS_PER_KEY = 4

# Most adjacent suffixes differ within one machine word. The rest are compared in larger chunks.
_WORD_BYTES, _STRIDE_BYTES = 8, 128


@dataclass(frozen=True)
class RunLengthIndex:
    """Index with one entry per run of identical symbols in the BWT.

    ``first`` and ``last`` are the suffix array samples at the run boundaries. ``overlap`` is the
    longest common prefix (LCP) length of the run's first suffix and the previous run's last suffix.
    Positions include a sentinel after each text; ``bounds`` holds the text offsets.
    """

    symbols: np.ndarray
    lengths: np.ndarray
    first: np.ndarray
    last: np.ndarray
    overlap: np.ndarray
    bounds: np.ndarray

    @staticmethod
    def build(texts: Texts) -> RunLengthIndex:
        """Index one or more texts. The full suffix array is discarded after sampling."""
        symbols = np.insert(texts.data.astype(np.int16) + 1, texts.bounds[1:], 0)
        if len(symbols) > MAX_SYMBOLS:
            raise ValueError(f"A block holds at most {MAX_SYMBOLS} symbols")
        offsets = texts.bounds + np.arange(len(texts.bounds))
        suffix_lengths = np.repeat(offsets[1:] - 1, np.diff(offsets)) - np.arange(
            len(symbols)
        )
        suffix_array = _build_suffix_array(symbols, suffix_lengths)

        bwt = symbols[suffix_array - 1]
        # Treat each sentinel as a distinct symbol so that matches never cross text boundaries.
        run_starts = np.flatnonzero(run_start_mask(bwt) | (bwt == 0))
        run_lengths = np.diff(run_starts, append=len(symbols))
        first = suffix_array[run_starts]
        last = suffix_array[run_starts + run_lengths - 1]
        lcp = _common_prefix_lengths(
            symbols.astype(np.uint8), first[1:], last[:-1], suffix_lengths
        )
        return RunLengthIndex(
            bwt[run_starts], run_lengths, first, last, np.append(0, lcp), offsets
        )

    def matching_statistics(self) -> np.ndarray:
        """Return the length of the longest repeated substring starting at each position.

        The longest match is with one of the two adjacent suffixes in sorted order. Adjacent
        suffixes within a run are preceded by the same symbol, so their match ends where the
        previous position's match ended. A single pass therefore only needs the run boundaries.
        """
        positions = np.arange(self.bounds[-1])
        match_ends = np.zeros_like(positions)
        match_ends[self.first] = self.first + self.overlap
        predecessors = self.last[:-1]
        match_ends[predecessors] = np.maximum(
            match_ends[predecessors], predecessors + self.overlap[1:]
        )
        return np.maximum.accumulate(match_ends) - positions


def _build_suffix_array(symbols: np.ndarray, suffix_lengths: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling. Suffixes equal up to their sentinels sort by position."""
    size = len(symbols)
    padded = np.concatenate([symbols, np.zeros(_SYMBOLS_PER_KEY, symbols.dtype)])
    keys = np.zeros(size, np.int64)
    for offset in range(_SYMBOLS_PER_KEY):
        keys <<= _SYMBOL_BITS
        keys |= padded[offset : offset + size] * (suffix_lengths >= offset)

    suffix_array = np.empty(size, np.int64)
    ranks = np.empty(size, np.int32)
    tied_suffixes = slots = np.arange(size)
    prefix_length = _SYMBOLS_PER_KEY
    while len(tied_suffixes):
        keys <<= _POSITION_BITS
        keys |= tied_suffixes
        keys.sort()
        tied_suffixes = keys & MAX_SYMBOLS
        is_group_start = (
            run_start_mask(keys >> _POSITION_BITS)
            | (suffix_lengths < prefix_length)[tied_suffixes]
        )
        group_ranks = np.maximum.accumulate(slots * is_group_start)
        suffix_array[slots], ranks[tied_suffixes] = tied_suffixes, group_ranks
        unresolved = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        tied_suffixes = tied_suffixes[unresolved]
        slots = slots[unresolved]
        keys = (
            group_ranks[unresolved] << _POSITION_BITS
            | ranks[tied_suffixes + prefix_length]
        )
        prefix_length *= 2
    return suffix_array


def _common_prefix_lengths(
    data: np.ndarray, left: np.ndarray, right: np.ndarray, suffix_lengths: np.ndarray
) -> np.ndarray:
    """Return the LCP length in bytes for each pair of positions, capped at the shorter suffix."""
    max_lengths = np.minimum(suffix_lengths[left], suffix_lengths[right])
    padded = np.concatenate([data, np.zeros(_STRIDE_BYTES, np.uint8)])
    words = np.ndarray(len(data), "<u8", padded, strides=(1,))
    diff_bits = words[left] ^ words[right]
    trailing_zeros = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1)))
    lengths = (trailing_zeros // 8).astype(np.int64)

    windows = sliding_window_view(padded, _STRIDE_BYTES)
    active = np.flatnonzero(diff_bits == 0)
    offset = _WORD_BYTES
    while len(active := active[max_lengths[active] > offset]):
        mismatches = windows[left[active] + offset] != windows[right[active] + offset]
        has_mismatch = mismatches.any(axis=1)
        lengths[active] += np.where(
            has_mismatch, mismatches.argmax(axis=1), _STRIDE_BYTES
        )
        active = active[~has_mismatch]
        offset = offset + _STRIDE_BYTES
    return np.minimum(lengths, max_lengths)
