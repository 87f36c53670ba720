"""Column expressions for parsing and converting days and hours.

A day or hour has two numeric forms. Its *key* is the human-readable yyyyMMdd or yyyyMMddHH. Its
*period* is the number of days or hours since 1970-01-01, so consecutive periods differ by one.
Every day has 24 hours: DST transitions in the session time zone are ignored.
"""

from enum import StrEnum

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_add,
    date_from_unix_date,
    dayofmonth,
    floor,
    hour,
    lit,
    make_dt_interval,
    pmod,
    replace,
    unix_date,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    NullType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from plumbline.functions.columns import ColumnOrName, as_column

SEPARATORS = "-/"
HOURS_PER_DAY = 24

_DAY_PATTERN = r"\A(?!0000)[0-9]{8}\z"
_HOUR_PATTERN = r"\A(?!0000)[0-9]{8}([01][0-9]|2[0-3])\z"


class Grain(StrEnum):
    """The time granularity of a period."""

    DAY = "day"
    HOUR = "hour"


def strip_separators(text: ColumnOrName) -> Column:
    """Remove every ``-`` and ``/`` from a date string, leaving the rest unchanged."""
    text = as_column(text)
    for separator in SEPARATORS:
        text = replace(text, lit(separator))
    return text


def parse_day(text: ColumnOrName) -> Column:
    """Parse a date string such as 20240228, 2024-02-28 or 2024/02/28; null if invalid."""
    return _parse_date_prefix(strip_separators(text), _DAY_PATTERN)


def to_date_key(day: ColumnOrName) -> Column:
    """Convert a date to a yyyyMMdd integer key."""
    day = as_column(day)
    return F.year(day) * 10_000 + F.month(day) * 100 + dayofmonth(day)


def shift_day(text: ColumnOrName, days: int) -> Column:
    """Parse a date string, add ``days`` and return the resulting date key."""
    return to_date_key(date_add(parse_day(text), days))


def time_to_period(timestamp: ColumnOrName, grain: Grain) -> Column:
    """Return the period that contains a date or timestamp."""
    timestamp = as_column(timestamp)
    day = unix_date(timestamp.cast("date")).cast("long")
    return day if grain is Grain.DAY else day * HOURS_PER_DAY + hour(timestamp)


def text_to_period(text: ColumnOrName, grain: Grain) -> Column:
    """Parse a string into a period; null unless it is a valid day or hour at the given grain."""
    if grain is Grain.DAY:
        return time_to_period(parse_day(text), grain)
    digits = strip_separators(text)
    day = time_to_period(_parse_date_prefix(digits, _HOUR_PATTERN), Grain.DAY)
    return day * HOURS_PER_DAY + digits.substr(9, 2).try_cast("int")


def to_period(value: ColumnOrName, data_type: DataType, grain: Grain) -> Column:
    """Convert a date, timestamp, date string or integer key to a period."""
    if isinstance(data_type, (DateType, TimestampType, TimestampNTZType)):
        return time_to_period(value, grain)
    if isinstance(data_type, (StringType, IntegralType, NullType)):
        return text_to_period(as_column(value).cast("string"), grain)
    raise ValueError(f"a column of type {data_type.simpleString()} holds no dates")


def period_to_date(period: ColumnOrName, grain: Grain) -> Column:
    """Convert a period to its calendar date."""
    period = as_column(period)
    day = period if grain is Grain.DAY else floor(period / HOURS_PER_DAY)
    return date_from_unix_date(day.cast("int"))


def period_to_key(period: ColumnOrName, grain: Grain) -> Column:
    """Convert a period to its yyyyMMdd or yyyyMMddHH key, as a bigint."""
    key = to_date_key(period_to_date(period, grain)).cast("long")
    return (
        key
        if grain is Grain.DAY
        else key * 100 + pmod(as_column(period), HOURS_PER_DAY)
    )


def hour_start(period: ColumnOrName) -> Column:
    """Return the start of an hourly period as a ``timestamp_ntz``."""
    midnight = period_to_date(period, Grain.HOUR).cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=pmod(as_column(period), HOURS_PER_DAY))


def _parse_date_prefix(digits: Column, pattern: str) -> Column:
    # A null dash propagates through concat. Unlike wrapping the result in a conditional, this lets
    # subexpression elimination compute ``digits`` once for all four uses.
    dash = when(digits.rlike(pattern), "-")
    year = digits.substr(1, 4)
    month = digits.substr(5, 2)
    day = digits.substr(7, 2)
    return concat(year, dash, month, lit("-"), day).try_cast("date")
