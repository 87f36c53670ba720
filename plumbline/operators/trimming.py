"""Iterative outlier trimming: repeat the outlier check until no outliers remain.

The sample is read and ranked once. The remaining values always form a contiguous rank range, so
each pass reads only the parts of the sorted table around its quartiles and outside its fences.
"""

import math
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from plumbline.functions.columns import ColumnOrName, as_double
from plumbline.functions.numbers import is_finite
from plumbline.operators.outliers import fences
from plumbline.operators.quantiles import QUARTILES, count_values, rank_values
from plumbline.sources.local import create_local_table
from plumbline.sources.scratch import as_table

_SCHEMA = """round_no int, n_values bigint, q1 double, q3 double,
    lower_fence double, upper_fence double, n_removed bigint"""


class _TrimmingPass(NamedTuple):
    round_no: int
    n_values: int
    q1: float
    q3: float
    lower_fence: float
    upper_fence: float
    n_removed: int


def trim_outliers(df: DataFrame, column: ColumnOrName) -> DataFrame:
    """Return one row per pass over the finite values. The last fences are unaffected by outliers."""
    value = as_double(column)
    ranked_df = as_table(rank_values(count_values(df.filter(is_finite(value)), value)))
    return create_local_table(
        df.sparkSession, _SCHEMA, [row._asdict() for row in _passes(ranked_df)]
    )


def _passes(ranked_df: DataFrame) -> Iterator[_TrimmingPass]:
    count_row = ranked_df.select("n_values").first()
    if count_row is None:
        return
    first_rank, last_rank = 1, count_row.n_values
    for round_no in count(1):
        q1, q3 = _quartiles(ranked_df, first_rank, last_rank)
        lower, upper = fences(q1, q3)
        remaining_df = ranked_df.filter(
            col("first_rank").between(first_rank, last_rank)
        )
        n_low, n_high = _count_outside(remaining_df, lower, upper)
        yield _TrimmingPass(
            round_no, last_rank - first_rank + 1, q1, q3, lower, upper, n_low + n_high
        )
        if n_low + n_high == 0:
            return
        first_rank = first_rank + n_low
        last_rank = last_rank - n_high


def _quartiles(
    ranked_df: DataFrame, first_rank: int, last_rank: int
) -> tuple[float, float]:
    q1_rank, q3_rank = (
        first_rank - 1 + math.ceil((last_rank - first_rank + 1) * fraction)
        for fraction in QUARTILES.values()
    )
    values = [
        row.value
        for row in ranked_df.filter(
            _contains_rank(q1_rank) | _contains_rank(q3_rank)
        ).collect()
    ]
    return min(values), max(values)


def _contains_rank(rank: int) -> Column:
    return (col("first_rank") <= rank) & (col("last_rank") >= rank)


def _count_outside(ranked_df: DataFrame, lower: float, upper: float) -> tuple[int, int]:
    is_low_outlier = col("value") < lower
    is_high_outlier = col("value") > upper
    n_values = F.sum(col("last_rank") - col("first_rank") + 1)
    counts = dict(
        ranked_df.filter(is_low_outlier | is_high_outlier)
        .groupBy(is_low_outlier)
        .agg(n_values)
        .collect()
    )
    return counts.get(True, 0), counts.get(False, 0)
