"""Time-zone-independent arithmetic on wall-clock (TIMESTAMP_NTZ) values.

`timestamp_diff`, `date_trunc` and `unix_micros` first convert a TIMESTAMP_NTZ to the session time
zone. That shifts values near a DST transition: 02:30 to 03:10 can come out as minus 20 minutes.
Subtracting two TIMESTAMP_NTZ values involves no time zone, so these helpers are built on that.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    expr,
    lit,
    month,
    pmod,
    year,
)

from farelake.functions.missing import as_column

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# One microsecond as a SQL interval literal.
MICROSECOND = "INTERVAL '0.000001' SECOND"

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact, signed number of microseconds from `start` to `end`."""
    return call_function("div", as_column(end) - as_column(start), expr(MICROSECOND))


def to_micros(timestamp: Column | str) -> Column:
    """Convert a timestamp to microseconds since 1970-01-01 00:00:00 in wall-clock time."""
    return micros_between(expr(_EPOCH), timestamp)


def from_micros(micros: Column | str) -> Column:
    """Convert epoch microseconds to a timestamp; the inverse of `to_micros`."""
    return expr(_EPOCH) + as_column(micros) * expr(MICROSECOND)


def floor_to(micros: Column | str, width: int) -> Column:
    """Round `micros` down to a multiple of `width` microseconds."""
    return as_column(micros) - pmod(micros, lit(width))


def month_key(timestamp: Column | str) -> Column:
    """Return the month as a yyyyMM partition key such as 202501, or 0 for a null timestamp."""
    return coalesce(year(timestamp) * 100 + month(timestamp), lit(0))


def in_stored_month(timestamp: Column | str) -> Column:
    """Check whether `timestamp` matches `data_year` and `data_month`; null for a null timestamp."""
    return (year(timestamp) == col("data_year")) & (
        month(timestamp) == col("data_month")
    )
