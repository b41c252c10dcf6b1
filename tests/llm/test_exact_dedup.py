"""Tests for block-based exact deduplication."""

from itertools import product

import duckdb
from pyspark.sql import functions as F

from dockpulse.llm import queries
from dockpulse.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.compare import assert_same_table
from tests.llm.corpus import (
    Rows,
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    make_text,
    with_clashing_columns,
)


def _compute_expected_rows(rows: Rows) -> list[tuple]:
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(text or "", []).append(doc_id)
    return [
        (key, max(ids), len(ids), key == max(ids))
        for ids in groups.values()
        for key in ids
    ]


def test_all_short_strings_with_frequent_and_rare_blocks(spark, many_tasks):
    texts = [
        "".join(letters) for size in range(10) for letters in product("ab", repeat=size)
    ]
    texts += [f"ab{n}é" for n in range(40)] * 2 + texts[::7] + ["abbaabba"] * 600
    rows = [*enumerate(texts), *make_edge_case_rows(5000)]
    assert to_multiset(
        find_exact_duplicates(make_documents_df(spark, rows), block_bytes=2)
    ) == to_multiset(_compute_expected_rows(rows))


def test_distinguishes_long_texts_that_differ_by_one_byte(spark):
    text = make_text(150_000, 1)
    texts = [
        text,
        text,
        f"{text} ",
        f"{text[:-1]}_",
        f"{text[:500_000]}_{text[500_001:]}",
    ]
    rows = list(enumerate(texts))
    result = find_exact_duplicates(make_documents_df(spark, rows), block_bytes=1 << 18)
    assert to_multiset(result) == to_multiset(_compute_expected_rows(rows))


def test_hash_collisions_do_not_cause_false_duplicates(spark, monkeypatch):
    monkeypatch.setattr(
        F, "xxhash64", lambda *columns: F.hash(*columns).cast("bigint") % 2
    )
    rows = list(
        enumerate(["abcd", "abdc", "cdab", "abcd", "ab", "cd", "abc", *["dcba"] * 300])
    )
    assert to_multiset(
        find_exact_duplicates(make_documents_df(spark, rows), block_bytes=2)
    ) == to_multiset(_compute_expected_rows(rows))


def test_handles_null_and_duplicate_ids_duplicate_rows_and_clashing_columns(spark):
    rows = [
        (None, "a"),
        (1, "a"),
        (2, "b"),
        (2, "b"),
        (2, "c"),
        (None, "d"),
        (None, "d"),
    ]
    docs = with_clashing_columns(make_documents_df(spark, rows))
    result = find_exact_duplicates(docs).filter("name = 'own name' AND doc = 'own doc'")
    assert to_multiset(
        result.select("doc_id", "keep_id", "group_size", "kept")
    ) == to_multiset(
        [
            *((None, 1, 2, False), (1, 1, 2, True)),
            *((2, 2, 2, True), (2, 2, 2, False), (2, 2, 1, True)),
            *((None, None, 2, True), (None, None, 2, False)),
        ]
    )
    expected = make_documents_df(spark, [(1, "a"), (2, "b"), (2, "c"), (None, "d")])
    assert to_multiset(drop_exact_duplicates(docs)) == to_multiset(
        with_clashing_columns(expected)
    )


def test_empty_table(spark):
    assert find_exact_duplicates(make_documents_df(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, medium_tables):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_tables}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries.EXACT_DUPLICATE_GROUPS_SQL).to_arrow_table()
    assert_same_table(queries.exact_duplicate_groups(spark, medium_tables), expected)
