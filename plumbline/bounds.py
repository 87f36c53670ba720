"""The inclusive range of days or hours that a check covers."""

import re
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column

from plumbline.functions.columns import ColumnOrName, as_column
from plumbline.functions.dates import SEPARATORS, Grain

# Default bounds for rules without date parameters.
DEFAULT_START = "20200101"
DEFAULT_END = "99991231"

# Matches a variable in a sample query, with an optional Spark session variable prefix.
_VARIABLE_PATTERN = re.compile(
    r"\$\{(?:(?:hiveconf|hivevar|spark|sparkconf):)?(\S+?)\}"
)

_EPOCH = datetime(1970, 1, 1)
_STEP = {Grain.DAY: timedelta(days=1), Grain.HOUR: timedelta(hours=1)}
_BOUND_PATTERN = re.compile(r"([0-9]{4})([0-9]{2})([0-9]{2})([0-9]{2})?")


@dataclass(frozen=True)
class Bounds:
    """An inclusive range of days (yyyyMMdd) or hours (yyyyMMddHH), with optional ``-`` or ``/``.

    The original format is preserved because sample queries compare it with their own columns. Any
    string can be substituted into a query; date operations raise ``ValueError`` for invalid bounds.
    """

    start: str = DEFAULT_START
    end: str = DEFAULT_END

    @property
    def grain(self) -> Grain:
        """The granularity of the bounds: day or hour."""
        return self._parse()[0]

    @property
    def periods(self) -> range:
        """The periods covered (see ``functions.dates``); empty if the end is before the start."""
        grain, first, last = self._parse()
        return range(
            (first - _EPOCH) // _STEP[grain], (last - _EPOCH) // _STEP[grain] + 1
        )

    def previous(self) -> "Bounds":
        """Return the bounds shifted back one calendar day or hour, in the same format."""
        periods = self.periods
        return self._between(periods.start - 1, periods.stop - 2)

    def with_previous(self) -> "Bounds":
        """Return the bounds extended to include the preceding day or hour."""
        return Bounds(self.previous().start, self.end)

    def windows(self, length: int) -> list["Bounds"]:
        """Split into consecutive windows of ``length`` days or hours; the last may be shorter."""
        if length < 1:
            raise ValueError("a window holds at least one period")
        periods = self.periods
        return [
            self._between(first, min(first + length, periods.stop) - 1)
            for first in periods[::length]
        ]

    def fill(self, query: str) -> str:
        """The query with the bounds for ``${startDate}`` and ``${endDate}``.

        Any other variable raises ``ValueError``, since Spark would silently leave it blank.
        """
        values = {"startDate": self.start, "endDate": self.end}
        if unknown := set(_VARIABLE_PATTERN.findall(query)) - values.keys():
            raise ValueError(f"variable {min(unknown)!r} has no value")
        return _VARIABLE_PATTERN.sub(lambda match: values[match[1]], query)

    def as_variables(self, query: str) -> str:
        """Replace literal occurrences of the bounds in the query with variables."""
        variables = {self.end: "${endDate}", self.start: "${startDate}"}
        return re.sub(
            "|".join(map(re.escape, variables)),
            lambda match: variables[match[0]],
            query,
        )

    def contain(self, timestamp: ColumnOrName) -> Column:
        """Test whether a timestamp is within the bounds. Supports predicate pushdown."""
        grain, first, last = self._parse()
        inclusive_end = last + (_STEP[grain] - timedelta(microseconds=1))
        return as_column(timestamp).between(
            first.isoformat(), inclusive_end.isoformat()
        )

    def _parse(self) -> tuple[Grain, datetime, datetime]:
        (grain, first), (end_grain, last) = _parse_bound(self.start), _parse_bound(
            self.end
        )
        if grain is not end_grain:
            raise ValueError(
                f"bounds {self.start!r} and {self.end!r} mix a day and an hour"
            )
        return grain, first, last

    def _between(self, first_period: int, last_period: int) -> "Bounds":
        step = _STEP[self.grain]
        try:
            start = _EPOCH + first_period * step
            end = _EPOCH + last_period * step
        except OverflowError:
            raise ValueError(
                f"no calendar precedes {self.start!r} and {self.end!r}"
            ) from None
        return Bounds(_format_like(self.start, start), _format_like(self.end, end))


def _parse_bound(text: str) -> tuple[Grain, datetime]:
    match = _BOUND_PATTERN.fullmatch(
        "".join(char for char in text if char not in SEPARATORS)
    )
    if not match:
        raise ValueError(f"bound {text!r} is neither a day nor an hour")
    try:
        timestamp = datetime(*map(int, match.groups("0")))
    except ValueError as error:
        raise ValueError(f"bound {text!r} is not in the calendar: {error}") from None
    return Grain.HOUR if match[4] else Grain.DAY, timestamp


def _format_like(template: str, timestamp: datetime) -> str:
    digits = iter(f"{timestamp.year:04}{timestamp:%m%d%H}")
    return "".join(char if char in SEPARATORS else next(digits) for char in template)
