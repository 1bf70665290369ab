"""Date and timestamp helpers that are independent of the session and system time zones."""

from __future__ import annotations

from calendar import monthrange
from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, lit, sequence, transform, trunc, when

from lendtally.schema import TIMESTAMP_TYPE


def month_start(day: date, month_offset: int = 0) -> date:
    """Return the first day of the month containing ``day``, shifted by ``month_offset`` months."""
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)


def month_end(day: date) -> date:
    """Return the last day of the month containing ``day``."""
    return date(day.year, day.month, monthrange(day.year, day.month)[1])


def month_of(day: Column | str) -> Column:
    """Truncate a date column to the first day of its month."""
    return trunc(day, "month")


def calendar_months_between(end: Column | str, start: Column | str) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def month_sequence(start: Column, end: Column) -> Column:
    """Return the first day of each month from ``start`` through ``end``, or null if ``end`` is in an earlier month."""
    month_diff = calendar_months_between(end, start)
    months = transform(
        sequence(lit(0), month_diff), lambda offset: add_months(month_of(start), offset)
    )
    return when(month_diff >= 0, months)


def to_naive_utc(timestamp: datetime) -> datetime:
    """Convert to a naive UTC datetime. Naive input is assumed to be UTC already."""
    return (
        timestamp.astimezone(timezone.utc).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def timestamp_literal(timestamp: datetime) -> Column:
    """Build a UTC timestamp literal. It is cast from a string because ``lit`` applies the system time zone."""
    return lit(to_naive_utc(timestamp).isoformat(sep=" ")).cast(TIMESTAMP_TYPE)


def epoch_seconds(timestamp: Column) -> Column:
    """Return exact seconds since the Unix epoch as a decimal. ``timestampdiff`` would apply daylight saving rules."""
    return (timestamp - timestamp_literal(datetime(1970, 1, 1))).cast("decimal(20,6)")
