"""Helpers for safe floating-point comparisons and arithmetic."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, try_divide, when

# Values within this tolerance are treated as equal, so floating-point error does not affect comparisons.
TOLERANCE = 1e-9


def is_finite(value: Column | str) -> Column:
    """Return whether a value is finite, or null for null. NaN gives false because Spark orders it above infinity."""
    return F.abs(value) < math.inf


def finite_or_zero(column: str) -> Column:
    """Cast a column to double, replacing null, NaN and infinities with 0."""
    value = col(column).cast("double")
    return when(is_finite(value), value).otherwise(0.0)


def snap_to_zero(value: Column) -> Column:
    """Replace values within ``TOLERANCE`` of zero with exactly 0."""
    return when(F.abs(value) <= TOLERANCE, 0.0).otherwise(value)


def clamp(value: Column, min_value: float, max_value: float) -> Column:
    """Clamp a non-null value to ``[min_value, max_value]``."""
    return least(greatest(value, lit(min_value)), lit(max_value))


def exceeds(value: Column, threshold: Column | float) -> Column:
    """Return whether ``value`` exceeds ``threshold`` by more than ``TOLERANCE``; false if either is null."""
    return coalesce(value - threshold > TOLERANCE, lit(False))


def has_multiple_values(value: Column) -> Column:
    """Return whether a group has more than one distinct value.

    Compares min and max because merging partial aggregates can give a constant a slightly nonzero variance.
    """
    return F.min(value) < F.max(value)


def ratio_or_zero(dividend: Column | str, divisor: Column | str) -> Column:
    """Return the quotient, or 0 if the divisor is 0 or either operand is null."""
    return coalesce(try_divide(dividend, divisor), lit(0.0))


def ratio_if_positive(dividend: str, divisor: str) -> Column:
    """Return the quotient (null for a null dividend) if the divisor is positive, otherwise 0."""
    return when(col(divisor) > 0, try_divide(dividend, divisor)).otherwise(0.0)
