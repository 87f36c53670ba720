"""Suggest rule items for tables that have none by profiling their current data."""

import re
from collections.abc import Iterable, Mapping
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    format_string,
    lit,
    posexplode,
    struct,
    substring_index,
    try_divide,
    when,
)
from pyspark.sql.types import (
    DateType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from plumbline.functions.columns import as_double, quoted
from plumbline.functions.dates import Grain, to_period, period_to_key
from plumbline.functions.numbers import is_finite
from plumbline.functions.verdicts import TOLERANCE
from plumbline.operators.nulls import profile_nulls
from plumbline.operators.quantiles import count_values, quantiles_of_counts
from plumbline.operators.ranges import in_range
from plumbline.operators.sketches import estimate_uniqueness
from plumbline.plans import items
from plumbline.sources.scratch import materialize

_TIME_TYPES = (DateType, TimestampType, TimestampNTZType)
_IDENTIFIER_SUFFIXES = ("_id", "_no", "_code", "key")
_DATE_COLUMN_PATTERN = re.compile(r"(^|_)(dt|ds|day|date)(_|$)", re.IGNORECASE)
_SUGGESTION_KEY = ["table_name", "kind", "check_object"]

# Range and calendar suggestions trim this fraction of values from each tail as likely outliers.
_TAIL_FRACTION = Fraction(1, 200)


def suggest_items(
    tables: Mapping[str, DataFrame], tolerance: float = TOLERANCE
) -> DataFrame:
    """Suggest not-null, unique key, range and calendar rules that the tables currently pass.

    ``method_text`` can be inserted into the rule table as is. ``expected_ratio`` is the fraction
    of rows that currently fail the rule. It is exact, except for keys, where it is an estimated
    upper bound. Calendar rules include the ``start_date`` and ``end_date`` to run them with.
    """
    # Quote column names up front so they match how rule items must reference them.
    tables = {
        name: df.toDF(*map(_quote_if_needed, df.columns)) for name, df in tables.items()
    }
    suggestions = [
        _suggest_required_columns(
            _union_by_name(
                _with_table_name(profile_nulls(df), name) for name, df in tables.items()
            )
        ),
        *[
            _keys(df, name, tolerance)
            for name, df in tables.items()
            if _key_candidates(df)
        ],
        _suggest_limits_and_calendars(tables, tolerance),
    ]
    columns = [
        *_SUGGESTION_KEY,
        "expected_ratio",
        "start_date",
        "end_date",
        "method_text",
    ]
    return (
        _union_by_name(suggestions)
        .filter(col("expected_ratio") <= tolerance)
        .select(*columns)
    )


def _suggest_required_columns(null_profiles_df: DataFrame) -> DataFrame:
    return null_profiles_df.withColumnRenamed(
        "column_name", "check_object"
    ).withColumns(
        {
            "kind": lit("required"),
            "expected_ratio": try_divide("n_null", "n_total"),
            "method_text": _build_rule_item(items.NULLS),
        }
    )


def _key_candidates(df: DataFrame) -> dict[str, list[str]]:
    """Return candidate keys: each identifier, and each ``*_id`` with the first date column."""
    candidates = [[name] for name in df.columns if _is_identifier(name)]
    date_col = next(
        (field.name for field in df.schema if _is_date_candidate(field)), None
    )
    candidates += [
        [name, date_col] for name in df.columns if date_col and name.endswith("_id")
    ]
    return {", ".join(columns): columns for columns in candidates}


def _keys(df: DataFrame, name: str, tolerance: float) -> DataFrame:
    """Suggest one key per identifier: alone if nearly unique, otherwise with the date column."""
    uniqueness_df = estimate_uniqueness(df, _key_candidates(df))
    # Upper bound: each duplicate row is flagged along with at most one first occurrence.
    flagged_ratio = 2 * col("surplus_ratio")
    is_simple_key = ~col("key_name").contains(",") & (flagged_ratio <= tolerance)
    sort_key = struct(
        ~is_simple_key, flagged_ratio.alias("expected_ratio"), col("key_name")
    )
    best_df = uniqueness_df.groupBy(substring_index("key_name", ",", 1)).agg(
        F.min(sort_key).alias("best")
    )
    best_df = best_df.select(
        col("best.key_name").alias("check_object"), "best.expected_ratio"
    )
    return _with_table_name(best_df, name).withColumns(
        {"kind": lit("key"), "method_text": _build_rule_item(items.DUPLICATE_KEYS)}
    )


def _suggest_limits_and_calendars(
    tables: Mapping[str, DataFrame], tolerance: float
) -> DataFrame:
    """Suggest range and calendar rules for all tables at once, treating dates as numbers."""
    counts_df = _union_by_name(
        _with_table_name(_numeric_value_counts(df), name) for name, df in tables.items()
    )
    counts_df = materialize(counts_df)
    value = col("value")
    n = col("n")
    low = col("low")
    high = col("high")
    quantiles_df = quantiles_of_counts(
        counts_df.filter(is_finite(value)),
        {"low": _TAIL_FRACTION, "high": 1 - _TAIL_FRACTION},
        _SUGGESTION_KEY,
    )
    # Safe to broadcast: there is one row of quantiles per column.
    stats_df = (
        counts_df.join(broadcast(quantiles_df), _SUGGESTION_KEY)
        .groupBy(*_SUGGESTION_KEY, low, high)
        .agg(
            (F.sum(n * (~in_range([value], low, high)).cast("int")) / F.sum(n)).alias(
                "outside"
            ),
            (F.sum(n * value.isNull().cast("int")) / F.sum(n)).alias("unreadable"),
            count_if(value.between(low, high)).alias("n_days"),
        )
    )
    is_calendar = col("kind") == "calendar"
    expected_days = high - low + 1
    missing_ratio = (expected_days - col("n_days")) / expected_days
    range_item = _build_rule_item(
        items.CONSTANT_RANGE, lower_limit=low, upper_limit=high
    )
    return stats_df.filter(~is_calendar | (col("unreadable") <= tolerance)).withColumns(
        {
            "expected_ratio": when(is_calendar, missing_ratio).otherwise(
                col("outside")
            ),
            "start_date": when(
                is_calendar, period_to_key(low, Grain.DAY).cast("string")
            ),
            "end_date": when(
                is_calendar, period_to_key(high, Grain.DAY).cast("string")
            ),
            "method_text": when(
                is_calendar, _build_rule_item(items.MISSING_DATES)
            ).otherwise(range_item),
        }
    )


def _numeric_value_counts(df: DataFrame) -> DataFrame:
    """Compute value counts for all measure and date columns in a single scan."""
    kinds, names, values = [], [], []
    for field in df.schema:
        if _is_date_candidate(field):
            kind = "calendar"
            value = to_period(field.name, field.dataType, Grain.DAY)
        elif isinstance(field.dataType, NumericType) and not _is_identifier(field.name):
            kind, value = "range", field.name
        else:
            continue
        kinds.append(kind)
        names.append(field.name)
        values.append(as_double(value))
    exploded_df = df.select(
        posexplode(array(*values).cast("array<double>")).alias("at", "value")
    )
    return count_values(exploded_df, "value", ["at"]).select(
        lit(kinds)[col("at")].alias("kind"),
        lit(names)[col("at")].alias("check_object"),
        "value",
        "n",
    )


def _quote_if_needed(name: str) -> str:
    return name if name.isascii() and name.isidentifier() else quoted(name)


def _is_identifier(name: str) -> bool:
    return name.lower() == "id" or name.lower().endswith(_IDENTIFIER_SUFFIXES)


def _is_date_candidate(field: StructField) -> bool:
    is_date_string = isinstance(
        field.dataType, StringType
    ) and _DATE_COLUMN_PATTERN.search(field.name)
    return isinstance(field.dataType, _TIME_TYPES) or bool(is_date_string)


def _build_rule_item(route: items.Route, **limits: Column) -> Column:
    columns = col("check_object")
    query = format_string("select %s from %s", columns, "table_name")
    return items.serialize_item(
        route, check_content=query, check_object=columns, **limits
    )


def _with_table_name(df: DataFrame, table_name: str) -> DataFrame:
    return df.withColumn("table_name", lit(table_name))


def _union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
