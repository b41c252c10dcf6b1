"""Tests for repeated byte sequence removal against a brute-force reference."""

import random

from pyspark.sql import DataFrame
from pyspark.sql.functions import size

from dockpulse.llm import queries
from dockpulse.llm.suffix_dedup import remove_long_matches
from tests.llm import brute_force
from tests.llm.corpus import (
    to_multiset,
    make_documents_df,
    replace_random_words,
    make_edge_case_rows,
    make_text,
    read_table_rows,
    with_clashing_columns,
)


def _select_result_columns(result: DataFrame) -> DataFrame:
    return result.select("doc_id", "n_bytes", "n_removed", size("spans"), "kept")


def test_matches_brute_force_on_duplicates_overlaps_and_edge_cases(spark, many_tasks):
    base_text = make_text(200, 1)
    long_text = make_text(40_000, 2)
    ascii_text = "".join(random.Random(3).choices("abcdefgh", k=700))
    rows = [
        *((n, replace_random_words(base_text, n, n)) for n in range(8)),
        (10, ascii_text),
        (11, f"<{ascii_text[:199]}>"),
        (12, f"<{ascii_text[300:500]}>"),
        (13, ascii_text[550:]),
        (14, "z" * 200),
        (15, "y" * 201),
        (16, "xé" * 67 + "x"),
        (17, "-" * 300_000),
        (18, f"{long_text}{long_text[1000:1300]}"),
        *make_edge_case_rows(30),
    ]
    result = remove_long_matches(with_clashing_columns(make_documents_df(spark, rows)))
    assert to_multiset(_select_result_columns(result)) == to_multiset(
        brute_force.remove_repeated_bytes(rows)
    )


def test_splitting_skewed_anchor_groups_preserves_all_matches(spark):
    rng = random.Random(1)

    def make_random_text(length: int) -> str:
        return "".join(rng.choices("ab", k=length))

    shared_text = make_random_text(31)
    rows = [
        (n, make_random_text(20) + shared_text + make_random_text(20))
        for n in range(150)
    ]
    rows += [
        (200 + n, make_random_text(10) + shared_text[:22] + make_random_text(30))
        for n in range(150)
    ]
    rows += [(400 + n, shared_text[::-1] * 2) for n in range(20)]
    result = remove_long_matches(
        make_documents_df(spark, rows), length=32, anchor=4, group_bytes=64
    )
    assert to_multiset(_select_result_columns(result)) == to_multiset(
        brute_force.remove_repeated_bytes(rows, 32)
    )


def test_handles_null_ids_duplicate_ids_and_duplicate_rows(spark):
    passage = make_text(60, 1)
    other_passage = make_text(60, 2)
    rows = [
        (None, f"a{passage}"),
        (1, f"{passage}b"),
        (1, other_passage),
        (1, other_passage),
    ]
    result = remove_long_matches(make_documents_df(spark, rows)).select(
        "doc_id", "kept"
    )
    assert to_multiset(result) == to_multiset(
        [(None, b"a"), (1, b"b"), (1, b""), (1, b"")]
    )


def test_empty_table(spark):
    assert remove_long_matches(make_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force_on_sample_corpus(spark, small_tables):
    expected = brute_force.remove_repeated_bytes(read_table_rows(spark, small_tables))
    expected_hashed = [(*row[:-1], brute_force.sha256(row[-1])) for row in expected]
    assert to_multiset(queries.repeated_bytes(spark, small_tables)) == to_multiset(
        expected_hashed
    )
