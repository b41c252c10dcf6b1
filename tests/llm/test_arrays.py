"""Tests for the executor-side array routines, checked against plain Python on generated input."""

import re
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from dockpulse.llm import arrays, hyperminhash
from dockpulse.llm.arrays import counts_to_offsets, hash_ngrams, winnow
from dockpulse.llm.hyperminhash import ShingleSets
from dockpulse.llm.length_buckets import find_optimal_boundaries
from dockpulse.llm.run_length_index import RunLengthIndex
from dockpulse.llm.texts import ALPHANUMERIC_WORDS, VERBATIM_WORDS, Texts, Words
from tests.llm import brute_force

property_test_settings = settings(deadline=None, derandomize=True, database=None)
texts = st.lists(
    st.none() | st.text("abAé1 .\n\0", max_size=60), min_size=1, max_size=6
)
binaries = st.lists(
    st.lists(st.sampled_from([0, 1, 255]), max_size=40).map(bytes), min_size=1
)


@property_test_settings
@given(texts)
def test_word_splitting_matches_reference_without_hash_collisions(column):
    sliced = pa.array(["skipped", *column], pa.string())[1:]
    data = list(map(brute_force.utf8, column))
    for translation, expected in (
        (VERBATIM_WORDS, [text.split() for text in data]),
        (
            ALPHANUMERIC_WORDS,
            [re.findall(rb"[0-9a-z\x80-\xff]+", text.lower()) for text in data],
        ),
    ):
        words, flat = Words.of(sliced, translation), sum(expected, [])
        assert words.counts.tolist() == list(map(len, expected))
        assert words.spelled.to_arrow().to_pylist() == [word + b" " for word in flat]
        assert (
            len(set(flat))
            == len(set(words.hashes()))
            == len(set(zip(flat, words.hashes())))
        )


@property_test_settings
@given(binaries, st.integers(1, 6), st.integers(0, 9), st.sampled_from([7, 1000]))
def test_winnow_selects_leftmost_min_hash_per_window(
    column, ngram_size, extra_bytes, chunk_size
):
    data = Texts.of(pa.array(column))
    window = ngram_size + extra_bytes
    with patch.object(arrays, "_WINDOWS_AT_ONCE", chunk_size):
        result = winnow(data.data, data.bounds, ngram_size, window)
    actual = [
        (row, start, pos)
        for row, _, pos, *span in zip(*result)
        for start in range(*span)
    ]
    expected = []
    for row, text in enumerate(column):
        hashes = hash_ngrams(np.frombuffer(text, np.uint8), ngram_size) >> np.uint64(32)
        for start in range(len(text) - window + 1):
            expected.append(
                (row, start, start + hashes[start : start + extra_bytes + 1].argmin())
            )
    assert actual == expected


@property_test_settings
@given(binaries)
def test_matching_statistics_equal_longest_match_with_other_suffixes(column):
    suffixes = [text[start:] for text in column for start in range(len(text) + 1)]

    def max_match_length(pos: int) -> int:
        others, length = suffixes[:pos] + suffixes[pos + 1 :], len(suffixes[pos])
        while length and not any(
            other.startswith(suffixes[pos][:length]) for other in others
        ):
            length -= 1
        return length

    index = RunLengthIndex.build(Texts.of(pa.array(column)))
    assert index.matching_statistics().tolist() == [
        max_match_length(i) for i in range(len(suffixes))
    ]


def test_match_lengths_are_byte_exact():
    text = np.random.default_rng(1).integers(0, 250, 400, np.uint8).tobytes()
    for length in (7, 8, 9, 135, 136, 137, 263, 264, 265, 399):
        for suffix in (b"", b"\xff" + text[length + 1 :]):
            index = RunLengthIndex.build(
                Texts.of(pa.array([text, text[:length] + suffix]))
            )
            assert index.matching_statistics()[0] == length


def test_index_stores_run_length_bwt_and_duplicates_add_few_runs():
    index = RunLengthIndex.build(Texts.of(pa.array([b"banana"])))
    assert np.repeat(index.symbols - 1, index.lengths).tolist() == [
        *b"annb",
        -1,
        *b"aa",
    ]
    text = np.random.default_rng(0).bytes(2000)
    single, duplicated = (
        RunLengthIndex.build(Texts.of(pa.array([text] * n))) for n in (1, 50)
    )
    assert len(duplicated.lengths) <= len(single.lengths) + 50


@property_test_settings
@given(texts)
def test_shingle_set_sizes_and_intersections_match_brute_force(column):
    actual = ShingleSets.of(pa.array(column, pa.string()), 3)
    expected = [brute_force.get_shingles(text, 3) for text in column]
    assert actual.sizes.tolist() == list(map(len, expected))
    for a, b in combinations(range(len(column)), 2):
        assert len(np.intersect1d(actual[a], actual[b])) == len(
            expected[a] & expected[b]
        )


def _sketch_pairs(num_pairs: int, size: int, overlap: int) -> list[np.ndarray]:
    hashes = np.random.default_rng(size).integers(
        0, 2**64, (num_pairs, 2 * size - overlap), np.uint64
    )
    sizes = np.full(num_pairs, size)
    sides = (
        np.sort(side, axis=1).ravel() for side in (hashes[:, :size], hashes[:, -size:])
    )
    sketches = (
        hyperminhash.compute_sketches(ShingleSets(side, counts_to_offsets(sizes)))
        for side in sides
    )
    return [*sketches, sizes, sizes]


def test_sketches_estimate_jaccard_for_small_and_large_sets():
    for size in (18, 180, 1800):
        estimates, _ = hyperminhash.estimate_jaccard(
            *_sketch_pairs(300, size, size * 8 // 9)
        )
        assert abs(estimates.mean() - 0.8) < 0.005
        assert estimates.std() < 0.03


def test_expected_collisions_match_observed_for_disjoint_sets():
    left, right, *sizes = _sketch_pairs(4000, 1000, 0)
    collisions = ((left == right) & (left < 2**15)).sum()
    assert 0.7 < collisions / hyperminhash.expected_collisions(*sizes).sum() < 1.3


@property_test_settings
@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 50), min_size=1, max_size=9),
    st.integers(1, 4),
)
def test_bucket_boundaries_minimize_padding(histogram, num_buckets):
    lengths = sorted(histogram)

    def padded_size(boundaries: list[int]) -> int:
        return sum(
            n * min(b for b in boundaries if b >= length)
            for length, n in histogram.items()
        )

    choices = combinations(lengths[:-1], min(num_buckets, len(lengths)) - 1)
    boundaries = find_optimal_boundaries(
        np.array(lengths), np.array([histogram[n] for n in lengths]), num_buckets
    )
    assert len(boundaries) <= num_buckets
    assert padded_size(boundaries) == min(
        padded_size([*choice, lengths[-1]]) for choice in choices
    )
