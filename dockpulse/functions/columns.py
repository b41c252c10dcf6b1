"""General-purpose helpers for building column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, when


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so that downstream filters do not re-evaluate it.

    Catalyst pushes a filter below a projection by inlining the projected expression. A generator
    blocks that predicate pushdown, and this one yields exactly one row per input row.
    """
    return explode(array(expr))


def collect_by_hour(hour_col: str, value_col: str) -> Column:
    """Aggregate at most one row per hour into a 24-element array, with null for missing hours."""
    hourly_aggs_sql = ", ".join(
        f"max({value_col}) FILTER (WHERE {hour_col} = {hour})" for hour in range(24)
    )
    return F.expr(f"array({hourly_aggs_sql})")


def sum_where(condition: Column, value: Column) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if none match."""
    return F.sum(when(condition, value).otherwise(0))
