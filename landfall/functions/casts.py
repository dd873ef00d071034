"""Numeric casts of raw statistical-package numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exclusive bounds on a double whose whole part fits a 32-bit integer.
_INT_LOW = -2147483649.0
_INT_HIGH = 2147483648.0


def whole_number(col: Column | str) -> Column:
    """The whole part of a double, truncated toward zero, as INT.

    NULL, NaN, infinities and values whose whole part does not fit 32 bits give NULL, so a bad
    value never fails the job (2.7 -> 2, -2.7 -> -2, -1 -> -1, 3e10 -> NULL). Spark orders NaN above
    every number, so the upper bound also rejects NaN.
    """
    c = F.col(col) if isinstance(col, str) else col
    d = c.cast("double")
    return F.when((d > F.lit(_INT_LOW)) & (d < F.lit(_INT_HIGH)), d.cast("int"))


def whole_number_equals(col: Column | str, value: int) -> Column:
    """``whole_number(col) == value`` written as a range on the raw double.

    The range compares the column itself, so a Parquet scan can push it down, where the cast
    form could not be. ``value`` must be within the 32-bit range.
    """
    c = F.col(col) if isinstance(col, str) else col
    if value > 0:
        return (c >= F.lit(float(value))) & (c < F.lit(float(value + 1)))
    if value < 0:
        return (c > F.lit(float(value - 1))) & (c <= F.lit(float(value)))
    return (c > F.lit(-1.0)) & (c < F.lit(1.0))
