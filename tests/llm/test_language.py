"""Tests for language identification, evaluated on held-out documents."""

import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from dockpulse.llm import queries
from dockpulse.llm.language import (
    LanguageModel,
    drop_unidentified,
    identify_languages,
    train_language_model,
)
from tests.llm.corpus import to_multiset, make_documents_df, with_clashing_columns


@pytest.fixture(scope="module")
def model(spark, medium_tables) -> LanguageModel:
    return train_language_model(
        queries.read_documents(spark, medium_tables).filter("doc_id < 700")
    )


@pytest.fixture(scope="module")
def unseen(spark, medium_tables) -> list:
    return (
        queries.read_documents(spark, medium_tables).filter("doc_id >= 700").collect()
    )


def test_query_is_accurate_on_held_out_split(spark, medium_tables):
    labels = queries.read_documents(spark, medium_tables).select("doc_id", "lang")
    rows = (
        queries.document_languages(spark, medium_tables)
        .join(labels, "doc_id")
        .collect()
    )
    assert len(rows) == labels.count()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.98
    assert np.mean([row.rejected for row in rows]) < 0.02


def test_single_word_scores_are_calibrated_and_rejection_improves_accuracy(
    model, unseen
):
    rng = random.Random(1)
    cases = [
        (row.lang, rng.choice(row.text.split())) for row in unseen for _ in range(10)
    ]
    predictions = model.predict(pa.array([word for _, word in cases]), min_score=0.65)
    correct = predictions["lang_pred"] == np.array([lang for lang, _ in cases])
    assert abs(predictions["score"].mean() - correct.mean()) < 0.1
    assert (
        correct[~predictions["rejected"]].mean()
        > 0.9
        > correct[predictions["rejected"]].mean()
    )


def test_handles_edge_case_rows_and_unseen_scripts(spark, model, unseen):
    english, french = (
        " ".join(row.text for row in unseen if row.lang == lang)
        for lang in ("en", "fr")
    )
    accepted = [
        (None, english),
        (1, french),
        (1, french),
        (2, english[:5000] + french * 20),
    ]
    non_alphabetic = [(3, None), (4, ""), (5, "12 + 34 = 46 € 😀")]
    # Synthetic sentences in scripts that do not appear in the corpus.
    unseen_scripts = [(6, "это совсем другой язык"), (7, "これは全く別の言語です")]
    docs = with_clashing_columns(
        make_documents_df(spark, accepted + non_alphabetic + unseen_scripts)
    )
    result = identify_languages(docs, model)
    assert to_multiset(
        result.filter("NOT rejected").select("doc_id", "lang_pred")
    ) == to_multiset([(None, "en"), (1, "fr"), (1, "fr"), (2, "fr")])
    assert to_multiset(result.filter("lang_pred = 'und'")) == to_multiset(
        (n, "und", 0.0, True) for n in (3, 4, 5)
    )
    expected = with_clashing_columns(make_documents_df(spark, accepted))
    assert to_multiset(drop_unidentified(docs, model)) == to_multiset(expected)


def test_capped_training_sample_is_independent_of_row_order(spark, medium_tables):
    docs = queries.read_documents(spark, medium_tables)
    first, second = (train_language_model(df, 60) for df in (docs, docs.repartition(5)))
    assert first.languages == ("de", "en", "es", "fr")
    assert np.array_equal(first.logits, second.logits)


def test_training_memory_does_not_grow_with_text_length(spark):
    def measure_peak_bytes(num_words: int) -> int:
        # Two synthetic languages of random words with disjoint alphabets.
        rng = random.Random(1)
        alphabets = {"am": "abcdefghijklm", "nz": "nopqrstuvwxyz"}
        rows = [
            (
                lang,
                " ".join("".join(rng.choices(letters, k=9)) for _ in range(num_words)),
            )
            for lang, letters in alphabets.items()
            for _ in range(100)
        ]
        train_df = spark.createDataFrame(rows, "lang string, text string")
        tracemalloc.start()
        try:
            model = train_language_model(train_df)
            _, peak = tracemalloc.get_traced_memory()
        finally:
            tracemalloc.stop()
        assert model.predict(pa.array(["black", "rusty"]), 0)["lang_pred"].tolist() == [
            "am",
            "nz",
        ]
        return peak

    short_text_peak = measure_peak_bytes(10)
    long_text_peak = measure_peak_bytes(1000)
    assert long_text_peak < 1.2 * short_text_peak


def test_learns_language_with_only_duplicate_examples(spark):
    rows = [("ba", "baba bibi bobo")] * 900 + [
        ("zu", f"zuzu zaza {'z' * n}") for n in range(50)
    ]
    model = train_language_model(
        spark.createDataFrame(rows, "lang string, text string"), 20
    )
    assert model.predict(pa.array(["bobo", "zaza"]), 0.5)["lang_pred"].tolist() == [
        "ba",
        "zu",
    ]


def test_predicts_undetermined_when_trained_without_labels(spark):
    docs = make_documents_df(spark, [(1, "a text")]).withColumn("lang", lit(None))
    for train_df in (docs, docs.limit(0)):
        model = train_language_model(train_df)
        assert to_multiset(identify_languages(docs, model)) == to_multiset(
            [(1, "und", 0.0, True)]
        )
    assert identify_languages(docs.limit(0), model).collect() == []
