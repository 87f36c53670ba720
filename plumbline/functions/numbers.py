"""NaN-safe comparisons of doubles: a comparison involving NaN is never true.

Spark orders NaN above every number and equal to itself. That suits sorting, but it would let NaN
pass a limit or count as a high outlier, so checks use these functions instead.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import isnan


def within(value: Column, lower: Column, upper: Column) -> Column:
    """Test ``lower <= value <= upper``; false if any of the three is NaN."""
    # NaN sorts last, so with a NaN operand both comparisons can only be true if ``upper`` is NaN.
    return (lower <= value) & (value <= upper) & ~isnan(upper)


def less_than(left: Column, right: Column) -> Column:
    """Test ``left < right``; false if either is NaN."""
    return (left < right) & ~isnan(right)


def is_number(value: Column) -> Column:
    """Test whether a value is neither null nor NaN. Infinities count as numbers."""
    return value.isNotNull() & ~isnan(value)


def is_finite(value: Column) -> Column:
    """Test whether a value is neither NaN nor infinite; null for null input."""
    return (value > -math.inf) & (value < math.inf)
