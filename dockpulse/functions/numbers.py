"""Numeric parsing and formatting helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, concat, lit, nanvl, try_divide, when
from pyspark.sql.types import DataType, NumericType

INT_MAX = 2**31 - 1

# Matches a decimal number with optional sign, exponent and surrounding spaces. A plain cast would
# also accept 'NaN', '7d' and hexadecimal floats.
_DECIMAL_NUMBER = r"\A *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"


def to_finite_double(value: Column, data_type: DataType) -> Column:
    """Cast a value to double. Invalid or non-finite values become null, so averages skip them."""
    if isinstance(data_type, NumericType):
        number = value.cast("double")
    else:
        text = value.cast("string")
        number = when(text.rlike(_DECIMAL_NUMBER), text.try_cast("double"))
    # Infinity minus itself is NaN, so a single nanvl handles both infinity and NaN.
    return nanvl(number + (number - number), lit(None))


def truncate_to_count(total: Column) -> Column:
    """Truncate a sum of means toward zero after rounding off floating-point error below 1e-6."""
    return F.round(total, 6).try_cast("bigint")


def share_of_total(part: Column, remainder: Column) -> Column:
    """Return ``part / (part + remainder)``, or null if the denominator is 0."""
    return try_divide(part, part.cast("double") + remainder)


def format_percent(fraction: Column) -> Column:
    """Format a fraction as a percentage with one decimal place, e.g. '45.3%'."""
    return concat(call_function("format_number", fraction * 100, lit("0.0")), lit("%"))
