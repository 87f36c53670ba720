"""Shared SQL fragments for the jobs' DuckDB reference queries."""

DAYS = """(SELECT CAST(day AS DATE) AS day
    FROM generate_series(DATE '2024-02-01', DATE '2024-03-31', INTERVAL 1 DAY) AS days(day))"""
HOURS = """(SELECT hour FROM generate_series(
    TIMESTAMP '2024-02-01 00:00', TIMESTAMP '2024-03-31 23:00', INTERVAL 1 HOUR) AS hours(hour))"""

DAY_DIGITS = "replace(replace(day_text, '-', ''), '/', '')"
USAGE_DAY = f"""CASE WHEN regexp_full_match({DAY_DIGITS}, '[0-9]{{8}}')
    THEN CAST(try_strptime({DAY_DIGITS}, '%Y%m%d') AS DATE) END"""

IS_HISTORICAL = "loaded_at < TIMESTAMP '2024-03-01'"
IS_UNQUALIFIED = """coalesce(check_result IN
    ('out_of_range', 'null', 'outlier', 'duplicate', 'missing', 'different'), false)"""


def count_where(condition: str) -> str:
    """Build an aggregate that counts the rows matching ``condition``."""
    return f"count(*) FILTER ({condition})"


def summary(n_unqualified: str = "n_unqualified", n_total: str = "n_total") -> str:
    """Build a status that passes non-empty groups with at most 10% failures, using integer math."""
    return (
        f"if({n_total} > 0 AND 10 * ({n_unqualified}) <= {n_total}, 'passed', 'failed')"
    )


def within(value: str, lower: object, upper: object) -> str:
    """Build an inclusive range predicate. A null value counts as 0; any NaN makes it false."""
    y, low, high = (
        f"CAST({term} AS DOUBLE)" for term in (f"coalesce({value}, 0)", lower, upper)
    )
    return f"({y} BETWEEN {low} AND {high} AND NOT (isnan({y}) OR isnan({low}) OR isnan({high})))"


def within_relative_limits(
    y: str, x: str, lower_factor: float, upper_factor: float
) -> str:
    """Build a predicate for ``y`` between two multiples of ``x``; null when ``x`` is null."""
    limits = (
        f"CAST({factor} AS DOUBLE) * {x}" for factor in (lower_factor, upper_factor)
    )
    return f"CASE WHEN {x} IS NOT NULL THEN {within(y, *limits)} END"


def result_and_basis(
    is_valid: str, fail_label: str, pass_label: str, reason: str
) -> str:
    """Build the ``result`` and ``basis`` (failure reason) columns for a row-level check."""
    return f"""CASE {is_valid} WHEN true THEN '{pass_label}' WHEN false THEN '{fail_label}' END AS result,
        if(NOT ({is_valid}), '{reason}', '') AS basis"""


def range_verdict(is_valid: str) -> str:
    """Build the ``result`` and ``basis`` columns for a range check."""
    return result_and_basis(is_valid, "out_of_range", "in_range", "outside its limits")


def quantile(value: str, numerator: int, denominator: int, condition: str) -> str:
    """Build a nearest-rank quantile: rank ceil(n * numerator / denominator) of n matching rows."""
    rank = (
        f"({count_where(condition)} * {numerator} + {denominator - 1}) // {denominator}"
    )
    return f"(list({value} ORDER BY {value}) FILTER ({condition}))[{rank}]"


def quartiles(value: str) -> str:
    """Build the ``q1`` and ``q3`` aggregates, ignoring nulls and NaNs."""
    is_valid = f"NOT isnan({value})"
    return f"{quantile(value, 1, 4, is_valid)} AS q1, {quantile(value, 3, 4, is_valid)} AS q3"


def is_low_outlier(value: str) -> str:
    """Build a predicate for values below the lower IQR fence, given ``q1`` and ``q3`` columns."""
    return f"({value} < q1 - 1.5 * (q3 - q1) AND NOT isnan(q1 - 1.5 * (q3 - q1)))"


def is_high_outlier(value: str) -> str:
    """Build a predicate for values above the upper IQR fence, given ``q1`` and ``q3`` columns."""
    return f"({value} > q3 + 1.5 * (q3 - q1) AND NOT isnan({value}))"


VOLTAGE_IN_RANGE = (
    "(" + " AND ".join(within(f"volt_{phase}", 207, 253) for phase in "abc") + ")"
)
MEETS_FORECAST = within_relative_limits("kwh", "forecast_kwh", 0.8, 1.2)
