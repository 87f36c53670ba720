"""Learn per-group limits for range checks and serialize them as rule items."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    greatest,
    lit,
    regexp_replace,
    regr_intercept,
    regr_slope,
    regr_sxy,
    regr_syy,
    sqrt,
)

from plumbline.functions.columns import as_double, all_not_null
from plumbline.functions.formulas import linear_formula
from plumbline.functions.numbers import is_finite
from plumbline.functions.verdicts import RANGE
from plumbline.operators.assessment import assess
from plumbline.operators.quantiles import exact_quantiles
from plumbline.operators.ranges import check_range, in_range
from plumbline.operators.skew import join_lookup_table
from plumbline.plans.items import CONSTANT_RANGE, RELATIVE_RANGE, serialize_item

MIN_TRAINING_ROWS = 10

# The margin around a fitted line is this multiple of its RMSE, with a floor of MIN_MARGIN.
MARGIN_IN_RESIDUALS = 3
MIN_MARGIN = 0.001


def learn_constant_limits(
    train_df: DataFrame,
    column: str,
    by: Sequence[str],
    tail: Fraction = Fraction(1, 50),
) -> DataFrame:
    """Compute per-group limits as the ``tail`` and ``1 - tail`` quantiles of the finite values."""
    valid_df = train_df.filter(all_not_null(by) & is_finite(as_double(column)))
    limits = exact_quantiles(
        valid_df, column, {"lower_limit": tail, "upper_limit": 1 - tail}, by
    )
    return limits.withColumnRenamed("n_values", "n_train")


def constant_limit_item(group_query: Column, column: str) -> Column:
    """Build the rule item for a row of learned limits. ``group_query`` selects the group's rows."""
    return serialize_item(
        CONSTANT_RANGE,
        check_content=group_query,
        check_object=column,
        lower_limit=col("lower_limit"),
        upper_limit=col("upper_limit"),
    )


def apply_constant_limits(
    df: DataFrame, column: str, by: Sequence[str], limits: DataFrame
) -> DataFrame:
    """Check ``df`` against stored ``limits``, returning each group's limits and assessment."""
    joined = join_lookup_table(df, limits.select(*by, "lower_limit", "upper_limit"), by)
    checked = check_range(joined, [column], col("lower_limit"), col("upper_limit"))
    return assess(checked, by, groups=limits)


def learn_linear_limits(
    train_df: DataFrame, y: str, x: str, by: Sequence[str]
) -> DataFrame:
    """Fit a least-squares regression of ``y`` on ``x`` per group, with a tolerance ``margin``.

    A single aggregation computes both, since the residuals derive from the same moments as the
    fit. Groups with too few finite pairs or a constant ``x`` are omitted.
    """
    y, x = as_double(y), as_double(x)
    slope = regr_slope(y, x)
    residual_sum_squares = greatest(regr_syy(y, x) - slope * regr_sxy(y, x), lit(0.0))
    raw_margin = MARGIN_IN_RESIDUALS * sqrt(residual_sum_squares / count("*"))
    return (
        train_df.filter(all_not_null(by) & is_finite(y) & is_finite(x))
        .groupBy(*by)
        .agg(
            count("*").alias("n_train"),
            slope.alias("slope"),
            regr_intercept(y, x).alias("intercept"),
            greatest(raw_margin, lit(MIN_MARGIN)).alias("margin"),
            (F.min(x) < F.max(x)).alias("_varies"),
        )
        .filter(col("_varies") & (col("n_train") >= MIN_TRAINING_ROWS))
        .drop("_varies")
    )


def linear_limit_item(group_query: Column, y: str, x: str) -> Column:
    """Build the rule item for a fitted line, with its lower and upper limits as formulas."""
    slope = col("slope")
    intercept = col("intercept")
    margin = col("margin")
    return serialize_item(
        RELATIVE_RANGE,
        check_content=group_query,
        check_object=f"{y} {x}",
        lower_limit=linear_formula("y>=", slope, intercept - margin),
        upper_limit=linear_formula("y<=", slope, intercept + margin),
    )


def apply_linear_limits(
    df: DataFrame, y: str, x: str, by: Sequence[str], limits: DataFrame
) -> DataFrame:
    """Return each group's linear ``limits`` and assessment on ``df``. An infinite ``x`` fails."""
    joined = join_lookup_table(
        df, limits.select(*by, "slope", "intercept", "margin"), by
    )
    x = as_double(x)
    expected = col("slope") * x + col("intercept")
    within_margin = in_range([y], expected - col("margin"), expected + col("margin"))
    return assess(RANGE.attach(joined, within_margin & is_finite(x)), by, groups=limits)


def sql_literal(column: str) -> Column:
    """Escape and quote a value as a SQL string literal that is safe to embed in a check query."""
    escaped = regexp_replace(col(column).cast("string"), r"(['\\{])", r"\\$1")
    return concat(lit("'"), escaped, lit("'"))
