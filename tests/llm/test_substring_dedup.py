"""Tests for word-level substring deduplication, checked against a brute-force reference."""

from pyspark.sql import DataFrame

from dockpulse.llm import queries
from dockpulse.llm.substring_dedup import find_repeats, remove_repeats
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


def _collect_result_rows(result: DataFrame) -> list[tuple]:
    rows = result.collect()
    return [(*row[:3], b" ".join(row.text.encode().split())) for row in rows]


def test_handles_near_duplicates_shared_passages_and_edge_case_rows(spark, many_tasks):
    base = make_text(300, 1)
    passage = make_text(45, 2)
    long_text = make_text(120_000, 3)
    rows = [
        *((n, replace_random_words(base, n, n)) for n in range(12)),
        *(
            (100 + n, f"{make_text(n, 100 + n)}\n{passage}\t{make_text(30, 200 + n)}")
            for n in range(60)
        ),
        (-5, " ".join(passage.split()[:19])),
        (-4, "  ".join(passage.split()[20:40])),
        (200, "la " * 5000),
        (201, "tick tock " * 11),
        (2**62, f"{long_text} {long_text[5000:9000]}"),
        *make_edge_case_rows(300),
    ]
    result = remove_repeats(with_clashing_columns(make_documents_df(spark, rows)))
    assert to_multiset(_collect_result_rows(result)) == to_multiset(
        brute_force.remove_repeated_passages(rows)
    )


def test_finds_matches_beyond_first_anchor_occurrence(spark):
    rows = [(n, make_text(150, n, vocabulary=2)) for n in range(40)]
    result = remove_repeats(make_documents_df(spark, rows), window=14, anchor=3)
    assert to_multiset(_collect_result_rows(result)) == to_multiset(
        brute_force.remove_repeated_passages(rows, 14)
    )


def test_repeats_are_maximal_and_include_source_location(spark):
    passage = make_text(80, 1)
    rows = [
        (1, f"{make_text(7, 2)} {passage} end"),
        (2, f"{make_text(30, 3)} {passage} other"),
    ]
    assert to_multiset(find_repeats(make_documents_df(spark, rows))) == to_multiset(
        [(2, 30, 80, 1, 7)]
    )


def test_preserves_whitespace_with_null_ids_duplicate_ids_and_duplicate_rows(spark):
    passage = make_text(25, 1)
    other = make_text(25, 2)
    rows = [(None, passage), (1, f"a\n\nb {passage}\nc  d"), (1, other), (1, other)]
    result = remove_repeats(make_documents_df(spark, rows)).select(
        "doc_id", "n_removed", "text"
    )
    expected = [
        (None, 0, passage),
        (1, 25, "a\n\nb c  d"),
        (1, 0, other),
        (1, 0, other),
    ]
    assert to_multiset(result) == to_multiset(expected)


def test_empty_table(spark):
    assert remove_repeats(make_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force_on_sample_corpus(spark, medium_tables):
    expected = brute_force.remove_repeated_passages(
        read_table_rows(spark, medium_tables)
    )
    expected_hashed = [(*row[:-1], brute_force.sha256(row[-1])) for row in expected]
    assert to_multiset(queries.repeated_passages(spark, medium_tables)) == to_multiset(
        expected_hashed
    )
