"""Five-stage pipeline from raw documents to training batches. Each stage writes its output.

Usage: spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

Every stage except the last only filters rows and preserves all columns, including extra ones.
The first stage drops null texts and texts without letters; the second drops duplicate rows. Texts
are not truncated, ids may be null or non-unique, and empty input gives empty output at every stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from dockpulse.llm.decontamination import drop_contaminated
from dockpulse.llm.exact_dedup import drop_exact_duplicates
from dockpulse.llm.language import drop_unidentified, train_language_model
from dockpulse.llm.length_buckets import plan_batches
from dockpulse.llm.near_dedup import drop_near_duplicates
from dockpulse.llm.queries import read_benchmark, read_documents
from dockpulse.llm.tokens import Tokenizer
from dockpulse.session import get_session
from dockpulse.sources.scratch import ScratchFolder, scratch_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language ID model on the documents' labels and drop texts it cannot identify."""
    return drop_unidentified(docs, train_language_model(docs))


def keep_distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the document with the largest id."""
    return drop_exact_duplicates(docs)


def keep_dissimilar_texts(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (80% five-word shingle similarity)."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the content overlaps with the benchmark."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens of the remaining documents into batches, with one row per sequence."""
    return plan_batches(docs, Tokenizer.load())


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_distinct_texts),
    ("near_dedup", keep_dissimilar_texts),
    ("decontamination", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each reads the previous stage's output."""
    docs = read_documents(spark, sf_dir)
    scratch_dir = ScratchFolder(spark)
    for name, stage in STAGES:
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet((scratch_dir / name).path)
        docs = spark.read.parquet((scratch_dir / name).path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training batches."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="new folder for the batch plan")
    arguments = parser.parse_args()
    run(get_session("corpus pipeline"), arguments.data_dir).write.parquet(
        arguments.output_dir
    )
