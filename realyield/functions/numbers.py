"""Validation and rounding helpers for floating-point columns."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

HALF_CENT = 0.005


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp `value` to a range. Unlike ``greatest`` and ``least``, this preserves nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def is_valid_amount(value: Column) -> Column:
    """Check that `value` is finite and non-negative. Spark orders NaN above infinity, so the upper bound excludes both."""
    return (value >= 0) & (value < math.inf)


def zero_if_tiny(value: Column, tolerance: float = HALF_CENT) -> Column:
    """Replace values within `tolerance` of zero with 0 to suppress floating-point error."""
    return F.when(F.abs(value) < tolerance, 0.0).otherwise(value)


def round_double(value: Column, decimals: int) -> Column:
    """Round using only double arithmetic; ``round`` allocates a BigDecimal for every row."""
    scale = 10.0**decimals
    # Adding zero normalizes -0.0 to 0.0.
    return F.rint(value * scale) / scale + 0.0


def to_shortest_decimal(value: Column, decimal_type: DecimalType) -> Column:
    """Convert a double to its shortest round-trip decimal, rounded to fit `decimal_type`; null on overflow.

    A plain cast does the same, except that before Java 19 it adds spurious digits to numbers beyond 2**53.
    """
    large_integer = F.when(F.abs(value) > 2.0**53, value).try_cast("bigint")
    rounded_values = (
        F.bround(large_integer.cast("decimal(20,0)"), -zeros) for zeros in (3, 2, 1)
    )
    candidates = (
        F.when(rounded.cast("double") == value, rounded.try_cast(decimal_type))
        for rounded in rounded_values
    )
    return F.coalesce(*candidates, value.try_cast(decimal_type))
