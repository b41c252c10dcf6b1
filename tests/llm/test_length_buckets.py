"""Tests for token counting, length bucketing and batching."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dockpulse.llm import queries
from dockpulse.llm.length_buckets import BATCH_TOKENS, build_batches, plan_batches
from dockpulse.llm.tokens import Tokenizer
from tests.llm.brute_force import utf8
from tests.llm.corpus import (
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    make_text,
    read_table_rows,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.load()


@settings(deadline=None, derandomize=True, database=None, max_examples=300)
@given(
    st.lists(st.text("as'1.é語 \n\t\x1c\x85\xa0\u2003\u3000à", max_size=30), min_size=1)
)
def test_per_word_token_count_matches_full_text_encoding(tokenizer, texts):
    expected = [len(tokenizer.encode(text.encode())) for text in texts]
    assert tokenizer.count(pa.array(texts)).tolist() == expected


def test_batches_preserve_all_tokens_for_edge_case_rows(spark, many_tasks, tokenizer):
    rows = [(n, make_text(n, n)) for n in range(40)] + make_edge_case_rows(100)
    rows += [
        (None, "no id"),
        (1, "shared id"),
        (1, "shared id"),
        (200, make_text(20_000, 1)),
    ]
    docs = with_clashing_columns(make_documents_df(spark, rows))
    limits = (64, 3, 256)
    sequences_by_slot = {}
    for batch in build_batches(docs, tokenizer, *limits).collect():
        assert {len(ids) for ids in batch.input_ids} == {batch.padded_length}
        assert len(batch.input_ids) * batch.padded_length <= 256
        sequences = zip(batch.doc_ids, batch.lengths, batch.input_ids)
        for slot, (doc_id, length, ids) in enumerate(sequences):
            sequences_by_slot[batch.batch_id, slot] = (doc_id, *ids[:length])

    plan = plan_batches(docs.repartition(5), tokenizer, *limits).collect()
    encoded = [
        (key, [*tokenizer.encode(utf8(text)), tokenizer.end_of_text])
        for key, text in rows
    ]
    assert len(plan) == len(sequences_by_slot)
    assert to_multiset(
        (row.token_start, *sequences_by_slot[row.batch_id, row.slot]) for row in plan
    ) == to_multiset(
        (pos, key, *ids[pos : pos + 64])
        for key, ids in encoded
        for pos in range(0, len(ids), 64)
    )


def test_empty_table(spark, tokenizer):
    assert plan_batches(make_documents_df(spark, []), tokenizer).collect() == []


def test_query_fills_batches_with_low_padding_overhead(spark, medium_tables, tokenizer):
    plan = queries.training_batches(spark, medium_tables).toPandas()
    rows = read_table_rows(spark, medium_tables)
    token_counts = {
        doc_id: len(tokenizer.encode(utf8(text))) + 1 for doc_id, text in rows
    }
    assert plan.groupby("doc_id")["n_tokens"].sum().to_dict() == token_counts
    assert (plan["n_tokens"] <= plan["padded_length"]).all()
    assert plan["padded_length"].sum() < (-(-plan["n_tokens"] // 128) * 128).sum()

    batches = plan.groupby("batch_id").agg(
        length=("padded_length", "max"), slots=("slot", sorted)
    )
    assert batches.index.tolist() == list(range(len(batches)))
    assert all(slots == list(range(len(slots))) for slots in batches["slots"])
    free_slots = BATCH_TOKENS // batches["length"] - batches["slots"].map(len)
    assert free_slots.min() >= 0
    assert not free_slots[batches["length"].duplicated(keep="last")].any()
