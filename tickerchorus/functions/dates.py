"""Date expressions. All use UTC regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

Month = tuple[int, int]

SECONDS_PER_DAY = 86_400
# Leaves room to add trading lags without overflowing the SQL date range.
MAX_YEAR = 9000


def has_valid_month() -> Column:
    """Check whether the row's ``year`` and ``month`` are valid; null if one is missing."""
    return F.col("year").between(1, MAX_YEAR) & F.col("month").between(1, 12)


def month_start() -> Column:
    """Return the first day of the row's ``year`` and ``month``, or null if they are invalid."""
    return F.when(has_valid_month(), F.make_date("year", "month", F.lit(1)))


def month_index() -> Column:
    """Return an index in which consecutive months differ by one, including across year boundaries."""
    return F.col("year") * 12 + F.col("month")


def in_period(start: Month, end: Month) -> Column:
    """Build a predicate for an inclusive ``(year, month)`` range that allows partition pruning."""
    year, month = F.col("year"), F.col("month")
    return (
        year.between(start[0], end[0])
        & month.between(1, 12)
        & ((year > start[0]) | (month >= start[1]))
        & ((year < end[0]) | (month <= end[1]))
    )


def in_or_after_month(start: Month) -> Column:
    """Check whether the row's ``(year, month)`` is ``start`` or later."""
    return in_period(start, (MAX_YEAR, 12))


def parse_epoch_seconds(text: Column) -> Column:
    """Parse 1 to 10 digits as epoch seconds. Return null for any other text."""
    return F.when(
        text.rlike(r"\A[0-9]{1,10}\z"), F.timestamp_seconds(text.try_cast("long"))
    )


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
