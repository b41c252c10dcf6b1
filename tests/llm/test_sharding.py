"""Tests for assigning documents to shards balanced by byte size."""

import zlib

import numpy as np
import pandas as pd

from dockpulse.llm import queries
from dockpulse.llm.sharding import assign_shards, write_shards
from dockpulse.session import session_settings
from tests.llm.brute_force import utf8
from tests.llm.corpus import (
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    make_text,
    read_table_rows,
    with_clashing_columns,
)


def _assert_balanced(
    assignments: pd.DataFrame, num_shards: int, tolerance: float = 0.001
) -> None:
    for _, shard in assignments.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    sizes = np.bincount(assignments["shard"], assignments["size"], num_shards)
    errors = np.abs(sizes.cumsum() - sizes.mean() * np.arange(1, num_shards + 1))
    assert errors.max() <= max(tolerance * sizes.mean(), assignments["size"].max() / 2)


def test_skewed_input_is_balanced_identically_across_partition_counts(spark):
    rows = [
        (n, make_text(n % 9, n) if n % 3 else "one of very many copies")
        for n in range(9000)
    ]
    docs, results = make_documents_df(spark, rows), []
    for partitions in ("2", "37"):
        with session_settings(spark, {"spark.sql.shuffle.partitions": partitions}):
            results.append(
                assign_shards(docs, shards=7).toPandas().sort_values("doc_id")
            )
    _assert_balanced(results[0], 7)
    assert results[0].values.tolist() == results[1].values.tolist()


def test_duplicate_texts_are_colocated_when_tolerance_allows(spark):
    docs = make_documents_df(spark, [(n, make_text(5, n % 1000)) for n in range(3000)])
    assignments = assign_shards(docs, shards=4, tolerance=0.05).toPandas()
    _assert_balanced(assignments, 4, 0.05)
    assert assignments.groupby("text")["shard"].nunique().max() == 1


def test_plan_has_one_shuffle_and_no_python_udfs(spark, small_tables):
    execution = assign_shards(
        queries.read_documents(spark, small_tables)
    )._jdf.queryExecution()
    plan = execution.executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "Python" not in plan and "Arrow" not in plan


def test_write_shards_preserves_edge_case_rows(spark, tmp_path):
    rows = [
        *make_edge_case_rows(0),
        (None, "a"),
        (None, "b"),
        (1, "c"),
        (1, "c"),
        (9, make_text(200_000, 1)),
    ]
    write_shards(
        with_clashing_columns(make_documents_df(spark, rows)), str(tmp_path / "shards")
    )
    written = spark.read.parquet(str(tmp_path / "shards"))
    expected = [(doc_id, text, len(utf8(text)) + 1, "own key") for doc_id, text in rows]
    assert to_multiset(written.select("doc_id", "text", "size", "key")) == to_multiset(
        expected
    )
    _assert_balanced(written.toPandas(), 16)


def test_empty_table_and_single_shard(spark):
    assert assign_shards(make_documents_df(spark, [])).collect() == []
    _assert_balanced(
        assign_shards(
            make_documents_df(spark, make_edge_case_rows(0)), shards=1
        ).toPandas(),
        1,
    )


def test_query_balances_shards_on_sample_corpus(spark, medium_tables):
    assignments = queries.balanced_shards(spark, medium_tables).toPandas()
    _assert_balanced(assignments, 16)
    texts = {
        doc_id: utf8(text) for doc_id, text in read_table_rows(spark, medium_tables)
    }
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    assert to_multiset(
        assignments[["doc_id", "size", "text_crc32"]].values.tolist()
    ) == to_multiset(expected)
