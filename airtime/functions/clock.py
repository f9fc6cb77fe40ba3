"""Arithmetic on timestamps without a time zone (``timestamp_ntz``).

``date_trunc``, ``unix_micros`` and ``timestamp_diff`` convert through the session time zone and
shift times around DST transitions. These helpers give the same result in every time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, pmod, timestamp_add, to_date, trunc

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def timestamp_literal(text: str) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return lit(text).cast("timestamp_ntz")


def to_micros(timestamp: Column | str) -> Column:
    """Convert a timestamp to microseconds since 1970-01-01 00:00:00."""
    elapsed = (col(timestamp) if isinstance(timestamp, str) else timestamp) - expr(
        _EPOCH
    )
    return (elapsed.cast("decimal(18,6)") * SECOND).cast("bigint")


def from_micros(micros: Column | str) -> Column:
    """Convert microseconds since 1970-01-01 00:00:00 to a timestamp."""
    return timestamp_add("MICROSECOND", micros, expr(_EPOCH))


def floor_to(micros: Column, period_micros: int) -> Column:
    """Round ``micros`` down to a multiple of ``period_micros``."""
    return micros - pmod(micros, lit(period_micros))


def period_start(timestamp: Column | str, period_micros: int) -> Column:
    """Truncate a timestamp to a multiple of ``period_micros``, such as the start of its hour."""
    return from_micros(floor_to(to_micros(timestamp), period_micros))


def week_start(date_col: Column | str) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return trunc(to_date(date_col), "week")
