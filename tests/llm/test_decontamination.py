"""Tests for benchmark decontamination, checked against a brute-force reference."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join

from dockpulse.llm import queries
from dockpulse.llm.decontamination import drop_contaminated, find_contamination
from tests.llm import brute_force
from tests.llm.corpus import (
    Rows,
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    make_text,
    read_table_rows,
    with_clashing_columns,
    make_words,
)


def _make_benchmark_df(spark: SparkSession, items: Rows) -> DataFrame:
    return with_clashing_columns(
        make_documents_df(spark, items).toDF("item_id", "text")
    )


def _run_decontamination(
    spark: SparkSession, rows: Rows, items: Rows, **options: int
) -> DataFrame:
    docs = with_clashing_columns(make_documents_df(spark, rows))
    result = find_contamination(docs, _make_benchmark_df(spark, items), **options)
    return result.select(
        "doc_id", "n_words", "n_hit", array_join("items", ","), "contaminated"
    )


def test_detects_full_window_overlaps_and_ignores_partial_ones(spark, many_tasks):
    item_words = make_words(40, 1)
    null_id_text = make_text(13, 2)
    items = [
        (10, " ".join(item_words)),
        (9, " ".join(item_words[20:])),
        (9, "Two, words"),
        (None, null_id_text),
    ]
    items += [(3, "x"), (3, "x"), (4, None), (5, "?!"), (6, make_text(30_000, 3))]
    spans = [
        item_words[start : start + size] for size in (12, 13, 14) for start in range(27)
    ]
    rows = [
        (n, f"{make_text(n, 50 + n)} {'; '.join(span)}.{make_text(9, 200 + n)}")
        for n, span in enumerate(spans)
    ]
    rows += [
        (100, f"{null_id_text} {make_text(247, 4)}"),
        (101, f"{null_id_text} {make_text(248, 4)}"),
    ]
    rows += [
        (None, "TWO-words two"),
        (None, "two words"),
        (102, null_id_text),
        (102, null_id_text),
    ]
    rows += [
        (103, f"{make_text(100_000, 5)} {make_text(30_000, 3)}"),
        *make_edge_case_rows(200),
    ]
    assert to_multiset(_run_decontamination(spark, rows, items)) == to_multiset(
        brute_force.contamination(rows, items)
    )


def test_small_vocabulary_with_many_coincidental_matches(spark):
    rows = [(n, make_text(200, n, vocabulary=2)) for n in range(30)] + [
        (30, "w0 " * 300)
    ]
    items = [(n, make_text(8 + n, 100 + n, vocabulary=2)) for n in range(25)] + [
        (25, "w0 " * 20)
    ]
    assert to_multiset(_run_decontamination(spark, rows, items, gram=3)) == to_multiset(
        brute_force.contamination(rows, items)
    )


def test_drop_contaminated_preserves_clean_rows(spark):
    clean_rows = [(1, make_text(50, 1)), (2, None), (2, None)]
    docs = with_clashing_columns(
        make_documents_df(spark, [*clean_rows, (1, make_text(20, 2))])
    )
    result = drop_contaminated(docs, _make_benchmark_df(spark, [(1, make_text(20, 2))]))
    assert to_multiset(result) == to_multiset(
        with_clashing_columns(make_documents_df(spark, clean_rows))
    )


def test_empty_tables(spark):
    assert _run_decontamination(spark, [], [(1, "item")]).collect() == []
    assert to_multiset(_run_decontamination(spark, [(1, "a text")], [])) == to_multiset(
        [(1, 2, 0, "", False)]
    )


def test_query_matches_brute_force_on_sample_corpus(spark, medium_tables):
    tables = (
        read_table_rows(spark, medium_tables, name)
        for name in ("documents", "benchmark")
    )
    expected = [
        (
            *counts,
            items.count(",") + bool(items),
            brute_force.sha256(items.encode()),
            contaminated,
        )
        for *counts, items, contaminated in brute_force.contamination(*tables)
    ]
    assert any(row[-1] for row in expected)
    assert to_multiset(queries.benchmark_overlap(spark, medium_tables)) == to_multiset(
        expected
    )
