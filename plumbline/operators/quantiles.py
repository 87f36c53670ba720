"""Compute exact per-group quantiles at scale.

A single scan counts each distinct value. Measurements tend to have low cardinality, which keeps
the shuffle small. Even with high cardinality, the counts are ranked across the cluster and never
collected on a single node.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lit,
    percentile_approx,
    when,
)

from plumbline.functions.columns import ColumnOrName, as_double, named
from plumbline.functions.numbers import is_number
from plumbline.operators.ranking import running_totals

QUARTILES = {"q1": Fraction(1, 4), "q3": Fraction(3, 4)}


def count_values(
    df: DataFrame, column: ColumnOrName, by: Sequence[str] = ()
) -> DataFrame:
    """Return the count ``n`` of each distinct ``value`` (a nullable double) per group."""
    value = as_double(column).alias("value")
    return df.groupBy(*map(named, by), value).agg(F.count("*").alias("n"))


def rank_values(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each value's ``first_rank`` and ``last_rank`` out of its group's ``n_values``."""
    return running_totals(counts_df, by, ["value"], ["n"]).select(
        *map(named, by),
        "value",
        (col("n_through") - col("n") + 1).alias("first_rank"),
        col("n_through").alias("last_rank"),
        col("n_total").alias("n_values"),
    )


def quantiles_of_counts(
    counts_df: DataFrame, probabilities: Mapping[str, Fraction], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``exact_quantiles`` from the pre-aggregated output of ``count_values``."""
    ranked_df = rank_values(counts_df.filter(is_number(col("value"))), by)
    quantiles = [
        _value_at_rank(_quantile_rank(col("n_values"), probability)).alias(name)
        for name, probability in probabilities.items()
    ]
    n_values = coalesce(F.max("n_values"), lit(0)).alias("n_values")
    return ranked_df.groupBy(*map(named, by)).agg(n_values, *quantiles)


def exact_quantiles(
    df: DataFrame,
    column: ColumnOrName,
    probabilities: Mapping[str, Fraction],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return ``n_values`` and one quantile column per entry in ``probabilities`` for each group.

    Each quantile is the value at rank ceil(probability * n_values). Nulls and NaNs are ignored,
    and groups with no other values are omitted. Without ``by``, the result always has one row.
    """
    return quantiles_of_counts(count_values(df, column, by), probabilities, by)


def approximate_quantiles(
    df: DataFrame,
    column: ColumnOrName,
    probabilities: Mapping[str, Fraction],
    relative_error: float,
    by: Sequence[str] = (),
) -> DataFrame:
    """Estimate ``exact_quantiles`` using a sketch, with rank error up to ``relative_error * n``."""
    value = as_double(column)
    sketch = percentile_approx(
        value,
        [float(probability) for probability in probabilities.values()],
        math.ceil(1 / relative_error),
    )
    quantiles = [sketch[index].alias(name) for index, name in enumerate(probabilities)]
    grouped = df.filter(is_number(value)).groupBy(*map(named, by))
    return grouped.agg(F.count("*").alias("n_values"), *quantiles)


def _value_at_rank(rank: Column) -> Column:
    """Build an aggregate that selects the value at ``rank`` from ranked values."""
    return F.min(when(col("last_rank") >= rank, col("value")))


def _quantile_rank(count: Column, probability: Fraction) -> Column:
    scaled = count * probability.numerator + (probability.denominator - 1)
    return call_function("div", scaled, lit(probability.denominator))
