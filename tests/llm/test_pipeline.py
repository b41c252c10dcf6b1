"""End-to-end tests for the corpus pipeline, running each stage on the previous stage's output."""

import corpus_pipeline
from dockpulse.llm.frames import stored
from dockpulse.llm.queries import read_documents
from tests.llm import brute_force
from tests.llm.corpus import (
    to_multiset,
    replace_random_words,
    read_table_rows,
    with_clashing_columns,
)


def test_each_stage_removes_only_expected_rows(spark, small_tables):
    sample = read_documents(spark, small_tables)
    english = [
        row.text for row in sample.filter("lang = 'en' AND n_chars > 2000").collect()
    ]
    items = read_table_rows(spark, small_tables, "benchmark")
    # Synthetic rows: three with no known language, duplicates, a benchmark leak and a long text.
    texts = [
        None,
        "",
        "совсем другой язык",
        english[0],
        replace_random_words(english[1], 2, 1),
        items[0][1],
    ]
    extra_rows = [*enumerate(texts, start=1000), *[(None, " ".join(english) * 5)] * 2]
    extra_df = spark.createDataFrame(
        [(*row, None, None, None) for row in extra_rows], sample.schema
    )
    docs = with_clashing_columns(sample.union(extra_df))

    stage_rows = {
        "input": [tuple(row) for row in docs.select("doc_id", "text").collect()]
    }
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stored(stage(spark, docs, small_tables))
        assert result.dtypes == docs.dtypes
        assert to_multiset(result) <= to_multiset(docs)
        docs = result
        stage_rows[name] = [
            tuple(row) for row in docs.select("doc_id", "text").fillna(-1).collect()
        ]

    ids = {name: {key for key, _ in rows} for name, rows in stage_rows.items()}
    assert ids["language_id"] & set(range(1000, 1006)) == {1003, 1004, 1005}
    long_doc_ids = {
        key for key, text in stage_rows["input"] if key and len(text or "") > 200
    }
    assert long_doc_ids <= ids["language_id"]
    max_id_by_text = {text: key for key, text in sorted(stage_rows["language_id"])}
    assert to_multiset(stage_rows["exact_dedup"]) == to_multiset(
        (key, text) for text, key in max_id_by_text.items()
    )
    groups = brute_force.near_duplicates(stage_rows["exact_dedup"], 80)
    assert ids["near_dedup"] == {
        key for key, *_, is_canonical in groups if is_canonical
    }
    assert 1004 not in ids["near_dedup"]
    overlaps = brute_force.contamination(stage_rows["near_dedup"], items)
    assert ids["decontamination"] == {
        key for key, *_, contaminated in overlaps if not contaminated
    } - {1005}
    batches = corpus_pipeline.pack(spark, docs, small_tables)
    assert to_multiset(
        batches.filter("token_start = 0").select("doc_id")
    ) == to_multiset(docs.select("doc_id"))


def test_empty_tables_pass_through_every_stage(spark, small_tables, tmp_path):
    for name in ("documents.parquet", "benchmark.parquet"):
        spark.read.parquet(f"{small_tables}/{name}").limit(0).write.parquet(
            str(tmp_path / name)
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
