"""Compute exact quantiles of a whole sample without sorting or shuffling its values.

Each scan builds a small histogram, and the next scan splits only the buckets that contain a target
rank. Typical measurement data needs two scans of the column; the worst case is five.
"""

import math
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce
from itertools import accumulate
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, log2, rint, when

from plumbline.functions.columns import ColumnOrName, as_double
from plumbline.functions.numbers import is_number

# The first histogram is logarithmic, so its size is bounded regardless of the input values.
_BUCKETS_PER_DOUBLING = 16
_BUCKETS_PER_SPLIT = 8192


class _Bucket(NamedTuple):
    low: float
    high: float
    size: int


def select_quantiles(
    df: DataFrame, column: ColumnOrName, fractions: Mapping[str, Fraction]
) -> dict[str, float | None]:
    """Return each named quantile: the value at rank ceil(fraction * n), ignoring null and NaN."""
    value = col("value")
    values_df = df.select(as_double(column).alias("value")).filter(is_number(value))
    magnitude = rint(log2(F.abs(value)) * _BUCKETS_PER_DOUBLING)
    buckets = sorted(_histogram(values_df, value > 0, magnitude))
    while buckets:
        target_buckets = {
            name: _find_quantile_bucket(buckets, fraction)
            for name, fraction in fractions.items()
        }
        to_split = {
            bucket for bucket in target_buckets.values() if bucket.low < bucket.high
        }
        if not to_split:
            return {name: bucket.low for name, bucket in target_buckets.items()}
        buckets = sorted(
            (set(buckets) - to_split) | _split(values_df, sorted(to_split))
        )
    return dict.fromkeys(fractions)


def _find_quantile_bucket(buckets: Sequence[_Bucket], fraction: Fraction) -> _Bucket:
    last_ranks = list(accumulate(bucket.size for bucket in buckets))
    return buckets[bisect_left(last_ranks, math.ceil(fraction * last_ranks[-1]))]


def _split(values_df: DataFrame, buckets: Sequence[_Bucket]) -> set[_Bucket]:
    value = col("value")
    in_bucket = [value.between(low, high) for low, high, _ in buckets]
    sub_bucket_ids = [
        rint((value - low) / (high - low) * _BUCKETS_PER_SPLIT)
        for low, high, _ in buckets
    ]
    return _histogram(
        values_df.filter(reduce(or_, in_bucket)), *map(when, in_bucket, sub_bucket_ids)
    )


def _histogram(values_df: DataFrame, *keys: Column) -> set[_Bucket]:
    """Group values into buckets by ``keys``. Each group must cover one contiguous value range."""
    buckets_df = values_df.groupBy(*keys).agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        count("*").alias("size"),
    )
    return {_Bucket(*row) for row in buckets_df.select(*_Bucket._fields).collect()}
