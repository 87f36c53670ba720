"""Range checks. Rows are evaluated independently, so these need no shuffle and work on streams."""

import math
from collections.abc import Sequence
from enum import StrEnum
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit

from plumbline.functions.columns import ColumnOrName, as_double
from plumbline.functions.formulas import parse_formula
from plumbline.functions.numbers import within
from plumbline.functions.verdicts import RANGE

Limit = Column | float


class NullPolicy(StrEnum):
    """How a range check handles null values."""

    ZERO = "zero"
    FAIL = "fail"
    SKIP = "skip"


_NULL_FILL_VALUES = {
    NullPolicy.ZERO: 0.0,
    NullPolicy.FAIL: math.nan,
    NullPolicy.SKIP: None,
}


def in_range(
    columns: Sequence[ColumnOrName],
    lower: Limit,
    upper: Limit,
    null_policy: NullPolicy = NullPolicy.ZERO,
) -> Column:
    """Return whether all columns are within the inclusive bounds. NaN is always out of range.

    Depending on ``null_policy``, a null value is treated as 0, fails, or gives a null result.
    Null bounds give a null result.
    """
    lower, upper = lit(lower).cast("double"), lit(upper).cast("double")
    fill_value = lit(_NULL_FILL_VALUES[NullPolicy(null_policy)])
    values = [coalesce(as_double(column), fill_value) for column in columns]
    return reduce(and_, [within(value, lower, upper) for value in values])


def in_relative_range(
    columns: Sequence[ColumnOrName],
    x: ColumnOrName,
    lower: str,
    upper: str,
    null_policy: NullPolicy = NullPolicy.ZERO,
) -> Column:
    """Apply ``in_range`` with bounds given as formulas in ``x``. Returns null if ``x`` is null."""
    x = as_double(x)
    return in_range(
        columns, parse_formula(lower)(x), parse_formula(upper)(x), null_policy
    )


def check_range(
    df: DataFrame,
    columns: Sequence[ColumnOrName],
    lower: Limit,
    upper: Limit,
    null_policy: NullPolicy = NullPolicy.ZERO,
) -> DataFrame:
    """Flag rows where any of ``columns`` is outside the bounds."""
    return RANGE.attach(df, in_range(columns, lower, upper, null_policy))


def check_relative_range(
    df: DataFrame,
    columns: Sequence[ColumnOrName],
    x: ColumnOrName,
    lower: str,
    upper: str,
    null_policy: NullPolicy = NullPolicy.ZERO,
) -> DataFrame:
    """Flag rows where any of ``columns`` violates a relative bound such as ``y>=0.8*x``."""
    return RANGE.attach(df, in_relative_range(columns, x, lower, upper, null_policy))
