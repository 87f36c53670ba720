"""Outlier checks using Tukey's fences: 1.5 interquartile ranges (IQR) beyond the quartiles."""

from collections.abc import Sequence
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from plumbline.functions.columns import ColumnOrName, as_double
from plumbline.functions.numbers import less_than
from plumbline.functions.verdicts import OUTLIER
from plumbline.operators.assessment import assess
from plumbline.operators.quantiles import (
    QUARTILES,
    approximate_quantiles,
    count_values,
    exact_quantiles,
    quantiles_of_counts,
)
from plumbline.operators.selection import select_quantiles
from plumbline.operators.skew import join_lookup_table
from plumbline.sources.scratch import materialize

# Distance from the quartiles to the fences, in interquartile ranges.
IQR_MULTIPLIER = 1.5

Number = TypeVar("Number", Column, float)


def fences(q1: Number, q3: Number) -> tuple[Number, Number]:
    """Return the inclusive lower and upper bounds for non-outlier values."""
    margin = IQR_MULTIPLIER * (q3 - q1)
    return q1 - margin, q3 + margin


def check_fences(
    df: DataFrame, column: ColumnOrName, lower: Column, upper: Column
) -> DataFrame:
    """Flag values strictly outside the given fences. NaN passes; null gives a null result."""
    value = as_double(column)
    is_outlier = less_than(value, lower) | less_than(upper, value)
    return OUTLIER.attach(df, when(value.isNotNull() & lower.isNotNull(), ~is_outlier))


def check_outliers(
    df: DataFrame,
    column: ColumnOrName,
    by: Sequence[str] = (),
    relative_error: float | None = None,
) -> DataFrame:
    """Flag outliers, either overall or within each ``by`` group, and add ``q1`` and ``q3``.

    Quartiles are exact unless ``relative_error`` sets a relative rank error for approximation.
    They are computed once, eagerly, so all rows and subsequent actions see the same values.
    """
    if by:
        with_quartiles_df = join_lookup_table(
            df, _quartiles_per_group(df, column, by, relative_error), by
        )
    else:
        quartiles = _quartiles(df, column, relative_error)
        with_quartiles_df = df.withColumns(
            {name: lit(quartiles[name]).cast("double") for name in QUARTILES}
        )
    return check_fences(with_quartiles_df, column, *fences(col("q1"), col("q3")))


def assess_outliers(
    df: DataFrame, column: ColumnOrName, by: Sequence[str] = ()
) -> DataFrame:
    """Summarize outliers per group from value counts, in one scan and without shuffling raw rows.

    Returns the ``assess`` columns plus the exact ``q1`` and ``q3``, ``n_low`` and ``n_high``.
    """
    if by:
        counts_df = materialize(count_values(df, column, by))
        values_df = join_lookup_table(
            counts_df, materialize(quantiles_of_counts(counts_df, QUARTILES, by)), by
        )
    else:
        values_df = df.select(as_double(column).alias("value"), lit(1).alias("n"))
        values_df = check_outliers(values_df, "value")
    lower, upper = fences(col("q1"), col("q3"))
    value, n = col("value"), col("n")
    measures = {
        "q1": F.min("q1"),
        "q3": F.min("q3"),
        "n_low": F.sum(when(less_than(value, lower), n).otherwise(0)),
        "n_high": F.sum(when(less_than(upper, value), n).otherwise(0)),
    }
    return assess(
        check_fences(values_df, value, lower, upper), by, weight=n, measures=measures
    )


def _quartiles(
    df: DataFrame, column: ColumnOrName, relative_error: float | None
) -> dict[str, float | None]:
    if relative_error is None:
        return select_quantiles(df, column, QUARTILES)
    return approximate_quantiles(df, column, QUARTILES, relative_error).first().asDict()


def _quartiles_per_group(
    df: DataFrame, column: ColumnOrName, by: Sequence[str], relative_error: float | None
) -> DataFrame:
    if relative_error is None:
        quartiles_df = exact_quantiles(df, column, QUARTILES, by)
    else:
        quartiles_df = approximate_quantiles(df, column, QUARTILES, relative_error, by)
    return materialize(quartiles_df.drop("n_values"))
