"""Missing-value handling, rounding and moments with well-defined edge cases."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    floor,
    lit,
    try_divide,
    var_pop,
    when,
)

# Absorbs floating-point error when decimal constants sum to an exact half; real near-ties differ by far more.
_HALF_TOLERANCE = 1e-6


def finite(value: Column | str) -> Column:
    """Replace NaN and infinite values with null (Spark orders NaN above infinity)."""
    value = col(value) if isinstance(value, str) else value
    return when(F.abs(value) < math.inf, value)


def round_half_up(value: Column, decimals: int) -> Column:
    """Round to ``decimals`` decimal places, breaking ties toward positive infinity."""
    scale = 10.0**decimals
    return floor(value * scale + (0.5 + _HALF_TOLERANCE)) / scale


def divide_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient, or 0 where the denominator is 0."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def stable_mean(value: Column | str) -> Column:
    """Return a mean aggregate that is exact for constant input, regardless of partitioning."""
    return when(F.min(value) == F.max(value), F.min(value)).otherwise(avg(value))


def stable_variance(value: Column | str) -> Column:
    """Return a population variance aggregate that is exactly 0 for constant input, regardless of partitioning."""
    return when(F.min(value) == F.max(value), 0.0).otherwise(var_pop(value))


def moments(value: Column | str) -> list[Column]:
    """Return aggregates for the non-null count ``n``, the :func:`stable_mean` and the :func:`stable_variance`."""
    return [
        count(value).alias("n"),
        stable_mean(value).alias("mean"),
        stable_variance(value).alias("variance"),
    ]
