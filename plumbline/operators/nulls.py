"""Single-column null checks, null profiling and foreign key checks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnan,
    lit,
    ltrim,
    struct,
    when,
)
from pyspark.sql.types import DataType, DoubleType, FloatType, StringType

from plumbline.functions.columns import ColumnOrName, as_column, named
from plumbline.functions.verdicts import NULL, summary
from plumbline.operators.assessment import assess


def check_nulls(
    df: DataFrame, column: ColumnOrName, nan_is_null: bool = False
) -> DataFrame:
    """Flag rows where ``column`` is null. Empty strings pass, as does NaN by default."""
    value = as_column(column)
    has_value = value.isNotNull()
    if nan_is_null:
        has_value &= ~_is_nan(value, df.select(value).schema[0].dataType)
    return NULL.attach(df, has_value)


def profile_nulls(df: DataFrame) -> DataFrame:
    """Count nulls, NaNs and blank strings in a single scan, returning one row per column.

    ``summary`` treats only nulls as failures; ``strict_summary`` also includes NaNs and blanks.
    """
    profiles = [
        struct(
            lit(field.name).alias("column_name"),
            count("*").alias("n_total"),
            count_if(named(field.name).isNull()).alias("n_null"),
            count_if(_is_nan(named(field.name), field.dataType)).alias("n_nan"),
            count_if(_is_blank(named(field.name), field.dataType)).alias("n_blank"),
        )
        for field in df.schema
    ]
    n_missing = col("n_null") + col("n_nan") + col("n_blank")
    return (
        df.agg(array(*profiles).alias("profiles"))
        .select(inline("profiles"))
        .withColumns(
            {"summary": summary("n_null"), "strict_summary": summary(n_missing)}
        )
    )


def assess_foreign_key(
    df: DataFrame,
    foreign_key: str,
    parent_df: DataFrame,
    parent_key: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Summarize, per group, the rows whose ``foreign_key`` is null or matches no ``parent_key``.

    Returns the ``assess`` columns plus ``n_no_id`` (rows with a null key), ``n_orphans`` (rows
    with an unmatched key) and ``n_unknown_keys`` (distinct unmatched keys). Rows are counted per
    key before the join, so a hot key is joined only once per group.
    """
    counts_df = df.groupBy(*map(named, by), named(foreign_key).alias("_key")).agg(
        count("*").alias("_n")
    )
    parent_keys_df = parent_df.select(named(parent_key).alias("_known")).distinct()
    joined_df = counts_df.join(parent_keys_df, col("_key") == col("_known"), "left")
    is_orphan = col("_key").isNotNull() & col("_known").isNull()
    measures = {
        "n_no_id": F.sum(when(col("_key").isNull(), col("_n")).otherwise(0)),
        "n_orphans": F.sum(when(is_orphan, col("_n")).otherwise(0)),
        "n_unknown_keys": count_if(is_orphan),
    }
    return assess(
        check_nulls(joined_df, "_known"), by, weight=col("_n"), measures=measures
    )


def _is_nan(value: Column, data_type: DataType) -> Column:
    return (
        isnan(value) if isinstance(data_type, (FloatType, DoubleType)) else lit(False)
    )


def _is_blank(value: Column, data_type: DataType) -> Column:
    return ltrim(value) == "" if isinstance(data_type, StringType) else lit(False)
