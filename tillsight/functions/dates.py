"""Date, time and duration expressions. All use UTC, regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    date_from_unix_date,
    dayofmonth,
    floor,
    lit,
    make_date,
    month,
    pmod,
    timestamp_diff,
    timestamp_micros,
    unix_seconds,
    year,
)

SECONDS_PER_DAY = 86_400
SECONDS_PER_HOUR = 3_600


def as_utc(timestamp_ntz: Column) -> Column:
    """Interpret a timestamp without a time zone as UTC."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_micros(timestamp_diff("MICROSECOND", epoch, timestamp_ntz))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return (
        pmod(unix_seconds(timestamp), lit(SECONDS_PER_DAY)) / SECONDS_PER_HOUR
    ).cast("int")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return whole seconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return unix_seconds(end) - unix_seconds(start)


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return fractional days from ``start`` to ``end``; negative if ``end`` is earlier."""
    return seconds_between(start, end) / SECONDS_PER_DAY


def date_key(date: Column | str) -> Column:
    """Convert a date to an integer key in yyyyMMdd format."""
    return year(date) * 10_000 + month(date) * 100 + dayofmonth(date)


def date_from_key(key: Column) -> Column:
    """Convert an integer key in yyyyMMdd format to a date."""
    return make_date(
        (key / 10_000).cast("int"), (key / 100).cast("int") % 100, key % 100
    )


def month_columns(date: Column | str) -> dict[str, Column]:
    """Return the ``year``, ``month`` and English ``month_name`` columns for a date."""
    return {
        "year": year(date),
        "month": month(date),
        "month_name": date_format(date, "MMMM"),
    }
