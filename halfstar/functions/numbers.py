"""Numeric column expressions for ratings, counts and effects."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import conv, length, lit, when

EPSILON = 1e-9


def is_finite(value: Column) -> Column:
    """Return true for finite values, false for NaN and infinities, and null for null."""
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), value)


def snap_to_zero(value: Column) -> Column:
    """Round values within ``EPSILON`` of zero to zero, removing floating-point summation error."""
    return when(F.abs(value) < EPSILON, 0.0).otherwise(value)


def floor_to_power(count: Column, base: int) -> Column:
    """Round a positive count down to the nearest power of ``base``.

    Counts digits because a floating-point logarithm can round just below an exact power.
    """
    n_digits = length(conv(count.cast("string"), 10, base))
    return F.pow(lit(base), n_digits - 1).cast("long")


def double(value: float | None) -> Column:
    """Return a literal of type double, even when the value is null."""
    return lit(value).cast("double")
