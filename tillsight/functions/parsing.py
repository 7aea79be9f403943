"""Strict parsers for string columns in the raw exports. Malformed values become null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit, when

from tillsight.functions.numbers import is_finite

# Validate the format first, because Spark's casts also accept values such as date-only strings, 'NaN' and '1d'.
TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
NUMBER_PATTERN = r"^ *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *\z"


def parse_time(column: str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as a UTC timestamp, returning null for invalid dates and times."""
    text = col(column)
    return when(
        text.rlike(TIMESTAMP_PATTERN), concat(text, lit("Z")).try_cast("timestamp")
    )


def parse_amount(column: str) -> Column:
    """Parse a finite number in decimal notation as a double."""
    text = col(column)
    number = text.try_cast("double")
    return when(text.rlike(NUMBER_PATTERN) & is_finite(number), number)


def parse_whole_number(column: str) -> Column:
    """Parse a number in decimal notation as an int, returning null if it is fractional or out of range."""
    number = parse_amount(column)
    return when(number % 1 == 0, number.try_cast("int"))
