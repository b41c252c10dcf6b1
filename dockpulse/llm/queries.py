"""Predefined queries that run the corpus operators on the full tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_sort,
    col,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    to_json,
    trim,
)

from dockpulse.llm.decontamination import find_contamination
from dockpulse.llm.exact_dedup import find_exact_duplicates
from dockpulse.llm.frames import text_or_empty
from dockpulse.llm.language import identify_languages, train_language_model
from dockpulse.llm.length_buckets import plan_batches
from dockpulse.llm.licenses import scan_licenses, train_license_model
from dockpulse.llm.near_dedup import find_near_duplicates
from dockpulse.llm.sharding import assign_shards
from dockpulse.llm.substring_dedup import remove_repeats
from dockpulse.llm.suffix_dedup import remove_long_matches
from dockpulse.llm.tokens import Tokenizer
from dockpulse.sources.tables import table_path


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text``, ``lang`` and any additional columns."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the evaluation items (``item_id``, ``text``) that must be excluded from the corpus."""
    return spark.read.parquet(table_path(data_dir, "benchmark"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word spans; return word counts and a hash of the remaining text per document."""
    normalized_text = trim(regexp_replace("text", r"[ \t-\r]{2,}|[\t-\r]", " "))
    return remove_repeats(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in repeated 200-byte substrings and hash the remaining bytes."""
    return remove_long_matches(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license and confirmed license families, with the findings as JSON."""
    docs = read_documents(spark, data_dir)
    confirmed_families = F.filter("findings", lambda finding: finding.confirmed)[
        "family"
    ]
    return scan_licenses(docs, train_license_model(docs)).select(
        "doc_id",
        "license",
        array_join(array_sort(array_distinct(confirmed_families)), ",").alias(
            "families"
        ),
        "n_paragraphs",
        size("findings").alias("n_findings"),
        size(confirmed_families).alias("n_confirmed"),
        to_json("findings").alias("findings"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the corpus from training."""
    docs = read_documents(spark, data_dir)
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document shares with benchmark items and hash the list of matches."""
    contamination = find_contamination(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("bigint").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def training_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a bucket, batch and slot to every token sequence in the corpus."""
    return plan_batches(read_documents(spark, data_dir), Tokenizer.load())


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster at an 85% Jaccard similarity threshold."""
    return find_near_duplicates(read_documents(spark, data_dir), percent=85)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and a hash of its text."""
    docs = read_documents(spark, data_dir)
    docs_with_hash = docs.select(
        "doc_id", "text", sha2(text_or_empty(docs), 256).alias("text_sha256")
    )
    groups = find_exact_duplicates(docs_with_hash)
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


EXACT_DUPLICATE_GROUPS_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards of roughly equal byte size."""
    docs = read_documents(spark, data_dir)
    docs_with_checksum = docs.select(
        "doc_id", "text", crc32(text_or_empty(docs)).alias("text_crc32")
    )
    return assign_shards(docs_with_checksum, shards=16).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )
