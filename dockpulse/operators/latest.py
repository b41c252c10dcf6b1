"""Deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def deduplicate_by_max(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Keep the row with the greatest ``order_cols`` values per key, with nulls sorting lowest.

    Ties are broken by the remaining columns, so the result is independent of input order.
    Aggregating instead of using a ranking window reduces hot keys before the shuffle.
    """
    remaining_cols = [
        column for column in df.columns if column not in (*key_cols, *order_cols)
    ]
    max_rows_df = df.groupBy(*key_cols).agg(
        F.max(struct(*order_cols, *remaining_cols)).alias("winner")
    )
    return max_rows_df.select(*key_cols, "winner.*").select(*df.columns)
