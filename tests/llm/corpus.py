"""Helpers for building small synthetic test corpora."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.rows import make_df

Rows = Sequence[tuple[int | None, str | None]]

# Column names that collide with the ones the operators create.
CLASHING_NAMES = (
    "doc row name value key range salt start end anchor node component bucket size shard slot "
    "kept keep_id group_size n_words score spans position"
).split()


def make_words(num_words: int, seed: int, vocabulary: int = 5000) -> list[str]:
    """Generate random words of varying length, some with two- or three-byte UTF-8 characters."""
    rng = random.Random(seed)
    stems = ("w", "Word", "été", "語", "averyveryverylongword")
    return [
        f"{stems[n % 5]}{n}"
        for n in (rng.randrange(vocabulary) for _ in range(num_words))
    ]


def make_text(num_words: int, seed: int, vocabulary: int = 5000) -> str:
    return " ".join(make_words(num_words, seed, vocabulary))


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Replace ``num_edits`` randomly chosen words with new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def make_edge_case_rows(first_id: int) -> list[tuple[int, str | None]]:
    """Return rows covering null, empty, blank and very short texts, and unusual whitespace."""
    texts = [
        None,
        None,
        "",
        " \t\r\n",
        "x",
        "a\x00b \x00",
        "one two three",
        "\x0b😀\x0c",
    ]
    return list(enumerate(texts, start=first_id))


def make_documents_df(spark: SparkSession, rows: Rows) -> DataFrame:
    return make_df(spark, rows, "doc_id bigint, text string").coalesce(3)


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns({name: lit(f"own {name}") for name in CLASHING_NAMES})


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset for order-insensitive comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def read_table_rows(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> list[tuple]:
    """Read a sample table as (id, text) tuples."""
    df = spark.read.parquet(f"{data_dir}/{table_name}.parquet")
    return [tuple(row) for row in df.select(df.columns[0], "text").collect()]
