"""UTC calendar arithmetic.

Everything works on seconds since the epoch, so neither the session's nor the machine's time
zone can change a result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    format_string,
    pmod,
    timestamp_seconds,
    unix_seconds,
    weekday,
)

from dockpulse.functions.columns import evaluate_once

MINUTE = 60
QUARTER_HOUR = 15 * MINUTE
HALF_HOUR = 30 * MINUTE
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def period_index(ts: Column | str, seconds: int, shift: int = 0) -> Column:
    """How many whole periods of ``seconds`` lie between the epoch and ``ts`` plus ``shift``."""
    return floor((unix_seconds(ts) + shift) / seconds)


def period_start(ts: Column | str, seconds: int) -> Column:
    """The start of the clock period (quarter hour, hour, day) that holds ``ts``."""
    return timestamp_seconds(period_index(ts, seconds) * seconds)


def utc_date(ts: Column | str) -> Column:
    """The UTC date of an instant."""
    return date_from_unix_date(period_index(ts, DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """The UTC hour of day of an instant, 0 to 23."""
    return pmod(period_index(ts, HOUR), 24).cast("int")


def is_weekend(ts: Column | str) -> Column:
    """Whether the UTC date of an instant is a Saturday or a Sunday."""
    return weekday(utc_date(ts)) >= 5


def seconds_between(earlier: Column | str, later: Column | str) -> Column:
    """Whole seconds from one instant to another."""
    return unix_seconds(later) - unix_seconds(earlier)


def format_poll_timestamp(ts: Column | str) -> Column:
    """An instant as the collector writes it: yyyyMMdd_HHmmss in UTC, fractions cut."""
    date = utc_date(ts)
    return format_string(
        "%04d%02d%02d_%02d%02d%02d",
        F.year(date),
        F.month(date),
        F.day(date),
        utc_hour(ts),
        pmod(period_index(ts, MINUTE), 60),
        pmod(unix_seconds(ts), 60),
    )


def poll_timestamp_as_number() -> Column:
    """``collection_timestamp`` as the number yyyyMMddHHmmss, which sorts as time does.

    Anything but eight digits, an underscore and six digits gives null or a negative number.
    """
    # Behind a leading 1, only fourteen true digits reach 10**14. A pattern costs twice as much.
    return expr(
        f"""
        CASE WHEN octet_length(collection_timestamp) = 15 AND instr(collection_timestamp, '_') = 9
        THEN try_cast('1' || replace(collection_timestamp, '_') AS BIGINT) - {10**14} END"""
    )


def with_poll_time(records: DataFrame) -> DataFrame:
    """Add ``ts``, the instant that ``collection_timestamp`` names, or null if it names none.

    The stamp is read as one number and taken apart arithmetically. That is strict, and several
    times cheaper than a date formatter on a step that nearly every job runs per row.
    """
    year = f"ts div {10**10}"
    month, day, hour, minute, second = (
        f"ts div {10**place} % 100" for place in (8, 6, 4, 2, 0)
    )
    first_of_month = f"make_date(int({year}), int({month}), 1)"
    instant = f"""
        CASE WHEN {year} < 1 OR {month} NOT BETWEEN 1 AND 12 OR {day} < 1
                  OR {hour} > 23 OR {minute} > 59 OR {second} > 59 THEN NULL
             WHEN {day} <= 28 OR {day} <= day(last_day({first_of_month}))
             THEN timestamp_seconds((unix_date({first_of_month}) + {day} - 1) * {DAY}
                                    + {hour} * {HOUR} + {minute} * {MINUTE} + {second}) END"""
    numbered = records.withColumn("ts", poll_timestamp_as_number())
    return numbered.withColumn("ts", evaluate_once(expr(instant)))
