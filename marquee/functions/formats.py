"""Number and time formats used in reports and calendar grouping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def two_decimals(x: Column | str) -> Column:
    """The number with exactly two decimals, rounded half-even, without grouping commas."""
    c = F.col(x) if isinstance(x, str) else x
    return F.call_function("format_number", c, F.lit("0.00"))


def day_of(ts_seconds: Column | str) -> Column:
    """UTC calendar date of an epoch-seconds column, independent of the session time zone."""
    c = F.col(ts_seconds) if isinstance(ts_seconds, str) else ts_seconds
    return F.date_from_unix_date(F.floor(c / 86400).cast("int"))


def month_of(ts_seconds: Column | str) -> Column:
    """'YYYY-MM' of a UTC epoch-seconds column; null stays null."""
    return F.date_format(day_of(ts_seconds), "yyyy-MM")
