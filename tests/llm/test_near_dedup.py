"""Tests for near-duplicate detection, checked against a brute-force pairwise comparison."""

import pytest

from dockpulse.llm import near_dedup, queries
from dockpulse.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tests.llm import brute_force
from tests.llm.corpus import (
    to_multiset,
    make_documents_df,
    replace_random_words,
    make_edge_case_rows,
    make_text,
    read_table_rows,
    with_clashing_columns,
    make_words,
)


@pytest.mark.parametrize("percent, block_weight", [(85, 500_000), (80, 5000)])
def test_handles_near_threshold_pairs_transitive_matches_and_edge_case_rows(
    spark, many_tasks, monkeypatch, percent, block_weight
):
    monkeypatch.setattr(near_dedup, "_BLOCK_WEIGHT", block_weight)
    base = make_text(200, 1)
    passage = make_text(60, 2)
    long_text = make_text(60_000, 3)
    chain_words = make_words(400, 4, 10**6)
    threshold_words = make_words(24, 5, 10**6)
    rows = [
        *(
            (
                n,
                replace_random_words(
                    replace_random_words(base, 2, n % 9), n % 4, 1000 + n
                ),
            )
            for n in range(120)
        ),
        *((200 + n, f"{passage} {make_text(1 + n % 25, 200 + n)}") for n in range(100)),
        *((400 - n, " ".join(chain_words[6 * n : 6 * n + 100])) for n in range(40)),
        *(
            (500, " ".join(threshold_words)),
            (501, " ".join(threshold_words[:21]).upper()),
            (502, " ".join(threshold_words[4:])),
        ),
        *((510, "Short One"), (511, "short\none"), (512, "short one too")),
        *((520, long_text), (521, replace_random_words(long_text, 100, 6))),
        *make_edge_case_rows(600),
    ]
    result = find_near_duplicates(
        with_clashing_columns(make_documents_df(spark, rows)), percent
    )
    assert to_multiset(result) == to_multiset(
        brute_force.near_duplicates(rows, percent)
    )


def test_handles_null_ids_duplicate_ids_and_duplicate_rows(spark):
    first, second, third = (make_text(100, seed, 10**6) for seed in range(3))
    rows = [
        (None, first),
        (7, f"{first} x"),
        (7, second),
        (7, second),
        (None, third),
        (8, None),
    ]
    docs = with_clashing_columns(make_documents_df(spark, rows))
    assert to_multiset(find_near_duplicates(docs).drop("n_shingles")) == to_multiset(
        [(None, 7, False), *[(7, 7, True)] * 3, (None, None, True), (8, 8, True)]
    )
    expected = with_clashing_columns(make_documents_df(spark, set(rows[1:])))
    assert to_multiset(drop_near_duplicates(docs)) == to_multiset(expected)


def test_empty_table(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force_on_sample_corpus(spark, medium_tables):
    expected = brute_force.near_duplicates(read_table_rows(spark, medium_tables), 85)
    assert to_multiset(
        queries.near_duplicate_groups(spark, medium_tables)
    ) == to_multiset(expected)
