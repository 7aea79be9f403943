"""Exact arithmetic for monetary amounts.

Amounts are stored as doubles but summed as decimals with scale 12. This makes totals independent of
partitioning and lets half cents round correctly, without floating-point error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    format_string,
    raise_error,
    rint,
    try_divide,
    when,
    zeroifnull,
)

# One digit below Spark's maximum decimal precision, so adding two values does not reduce the scale.
AMOUNT_DECIMAL_TYPE = "decimal(37,12)"
AMOUNT_LIMIT = 1e25
# At and above this limit, a double cannot distinguish consecutive integers.
EXACT_INTEGER_LIMIT = 2.0**53


def to_decimal(amount: Column | str) -> Column:
    """Cast a double amount to decimal. Overflow raises an error instead of returning null."""
    amount = col(amount) if isinstance(amount, str) else amount
    overflow_error = raise_error(
        format_string("The amount %s is too large for an exact total", amount)
    )
    return when(F.abs(amount) >= AMOUNT_LIMIT, overflow_error).otherwise(
        amount.cast(AMOUNT_DECIMAL_TYPE)
    )


def decimal_sum(amount: Column | str) -> Column:
    """Sum the non-null amounts as decimals, returning null if there are none."""
    return F.sum(to_decimal(amount))


def line_total(left: str, right: str) -> Column:
    """Add two doubles of any magnitude, treating null as 0. Whole cents are added exactly, so 0.1 + 0.2 is 0.3."""
    amounts = [zeroifnull(left), zeroifnull(right)]
    cents = [rint(amount * 100) for amount in amounts]
    are_whole_cents = (cents[0] / 100 == amounts[0]) & (cents[1] / 100 == amounts[1])
    in_exact_range = F.abs(cents[0]) + F.abs(cents[1]) < EXACT_INTEGER_LIMIT
    return when(
        are_whole_cents & in_exact_range, (cents[0] + cents[1]) / 100
    ).otherwise(amounts[0] + amounts[1])


def add_amounts(left: Column, right: Column) -> Column:
    """Add two decimals, treating null as 0."""
    return zeroifnull(left.cast(AMOUNT_DECIMAL_TYPE)) + zeroifnull(
        right.cast(AMOUNT_DECIMAL_TYPE)
    )


def multiply_amount(amount: Column, count: Column) -> Column:
    """Multiply a decimal by an integer without losing scale.

    The integer and fractional parts are multiplied separately, or Spark would reduce the product's scale to 6.
    """
    fractional_part = amount % 1
    count = count.cast("decimal(19,0)")
    integer_part = (amount.cast(AMOUNT_DECIMAL_TYPE) - fractional_part).cast(
        "decimal(25,0)"
    )
    return add_amounts(
        integer_part * count, fractional_part.cast("decimal(12,12)") * count
    )


def mean_amount(column: str) -> Column:
    """Aggregate a column's non-null values into an unrounded mean, using their exact sum."""
    return try_divide(decimal_sum(column).cast("double"), F.count(column))


def round_to_cents(amount: Column) -> Column:
    """Round a decimal to cents, half away from zero, and cast it to double."""
    return F.round(amount, 2).cast("double")


def rounded_ratio(
    dividend: Column, divisor: Column, digits: int = 2, factor: int = 1
) -> Column:
    """Return ``factor * dividend / divisor`` rounded half away from zero, or null if the divisor is 0.

    Integer division truncates the quotient at one extra digit. Decimal division would round instead,
    and double rounding can incorrectly round up a value just below the midpoint. Rounding is skipped
    when the quotient is too large for a double to represent the requested digits.
    """
    scale_factor = 10 ** (digits + 1)
    unrounded = try_divide(factor * dividend.cast("double"), divisor.cast("double"))
    truncated = call_function(
        "div",
        dividend.cast(AMOUNT_DECIMAL_TYPE) * (factor * scale_factor),
        divisor.cast(AMOUNT_DECIMAL_TYPE),
    )
    return when(
        F.abs(unrounded) * 10**digits < EXACT_INTEGER_LIMIT,
        F.round(truncated, -1) / scale_factor,
    ).otherwise(unrounded)


def rounded_percentage(part: Column, total: Column, digits: int = 2) -> Column:
    """Return ``part`` as a rounded percentage of ``total``, or null if ``total`` is 0."""
    return rounded_ratio(part, total, digits, factor=100)


def rounded_mean(column: str) -> Column:
    """Aggregate a column's non-null values into a mean rounded to two decimal places."""
    return rounded_ratio(decimal_sum(column), F.count(column))
