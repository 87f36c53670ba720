"""Brute-force reference implementations of the checks, in plain Python over lists of rows."""

import json
import math
import re
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from functools import reduce
from itertools import zip_longest
from types import SimpleNamespace

import duckdb
import numpy as np

from tests.support.results import fetch_records

MATH = SimpleNamespace(
    abs=np.abs,
    pow=lambda a, b: np.float_power(
        math.nan if abs(a) == 1 and not np.isfinite(b) else a, b
    ),
    min=lambda *values: reduce(np.minimum, values),
    max=lambda *values: reduce(np.maximum, values),
    sqrt=np.sqrt,
    floor=np.floor,
    ceil=np.ceil,
    round=lambda value: np.copysign(np.floor(value + 0.5), value),
    log=np.log,
    exp=np.exp,
)


def evaluate_formula(formula, x):
    """Evaluate a limit formula at ``x`` using IEEE floating-point arithmetic."""
    expression = re.sub(r"[0-9][0-9.]*", r"number(\g<0>)", formula.strip()[3:])
    with np.errstate(all="ignore"):
        return float(
            eval(expression, {"x": np.float64(x), "Math": MATH, "number": np.float64})
        )


def sort_key(value):
    """Return a sort key with nulls first and NaN last. Keys are equal exactly when values are."""
    if isinstance(value, (list, tuple)):
        return tuple(map(sort_key, value))
    return (0,) if value is None else (2,) if value != value else (1, value)


def quantile(values, fraction):
    """Return the nearest-rank quantile, at rank ceil(n * fraction), ignoring nulls and NaN."""
    numbers = sorted(
        float(value) for value in values if value is not None and value == value
    )
    return numbers[math.ceil(len(numbers) * fraction) - 1] if numbers else None


def fences(values):
    """Return Q1, Q3 and the inclusive lower and upper outlier fences (1.5 * IQR)."""
    q1 = quantile(values, 0.25)
    q3 = quantile(values, 0.75)
    return q1, q3, q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)


def trimming_passes(values):
    """Remove outliers iteratively and return the statistics for each pass."""
    remaining = [
        value for value in values if value is not None and math.isfinite(value)
    ]
    passes = []
    while remaining and (not passes or passes[-1][-1] > 0):
        q1, q3, lower, upper = fences(remaining)
        inliers = [value for value in remaining if lower <= value <= upper]
        n_values, remaining = len(remaining), inliers
        passes.append(
            (len(passes) + 1, n_values, q1, q3, lower, upper, n_values - len(inliers))
        )
    return passes


def clusters(keys_by_row):
    """Return each row ID with the minimum ID and size of its connected component."""
    components = {row_id: {row_id} for row_id in keys_by_row}
    for row_id, keys in keys_by_row.items():
        for other_id, other_keys in keys_by_row.items():
            if any(a is not None and a == b for a, b in zip(keys, other_keys)):
                merged = components[row_id] | components[other_id]
                components.update(dict.fromkeys(merged, merged))
    return [
        (row_id, min(members), len(members)) for row_id, members in components.items()
    ]


class StoredRules:
    """Run a warehouse's rules, using DuckDB for sample queries and Python for checks."""

    def __init__(self, connection):
        # Stored queries assume Spark's trim, which, unlike DuckDB's, keeps non-breaking spaces.
        connection.execute(
            "CREATE OR REPLACE MACRO trim(t) AS ltrim(rtrim(t, ' '), ' ')"
        )
        self._connection = connection
        self._checks = {
            ("BasicKind", "rangeCheck", "scene1"): self._constant_range,
            ("BasicKind", "rangeCheck", "scene2"): self._relative_range,
            ("BasicKind", "rangeCheck", "wave"): self._wave,
            ("BasicKind", "nullCheck", "scene1"): self._nulls,
            ("BasicKind", "outliersCheck", "scene1"): self._outliers,
            ("BasicKind", "duplicateDataCheck", "scene1"): self._duplicates,
            ("BasicKind", "duplicateDataCheck", "scene2"): self._duplicates,
            ("BasicKind", "deletionDateCheck", "scene1"): self._missing_dates,
            ("DataKind", "compareCheck", "scene1"): self._comparison,
        }

    def items(self, rule_name=None):
        """Return each item's ID, rule name, JSON text and bounds, optionally filtered by rule."""
        rows = self._connection.sql("""
            SELECT DISTINCT ON (rule_item_id) rule_item_id, rule_name, method_text,
                [coalesce(start_date, '20200101'), coalesce(end_date, '99991231')]
            FROM rule_item JOIN quality_rule USING (rule_id)
            LEFT JOIN date_parameter USING (rule_id) ORDER BY rule_item_id, parameter_id
        """).fetchall()
        return [row for row in rows if rule_name in (None, row[1])]

    def checked_rows(self, method_text, bounds):
        """Return ``(row, is_valid)`` pairs, or ``None`` if the item cannot run."""
        try:
            item = json.loads(method_text)
            return list(
                self._checks[item["category"], item["method"], item["scene"]](
                    item, bounds
                )
            )
        except (TypeError, KeyError, ValueError, NameError, SyntaxError, duckdb.Error):
            return None

    def verdict(self, method_text, bounds):
        """Return the row counts and summary status for an item."""
        rows = self.checked_rows(method_text, bounds)
        if rows is None:
            return {
                "n_total": None,
                "n_undecided": None,
                "n_unqualified": None,
                "summary": "error",
            }
        counts = Counter(is_valid for _, is_valid in rows)
        return {
            "n_total": len(rows),
            "n_undecided": counts[None],
            "n_unqualified": counts[False],
            "summary": (
                "passed" if rows and 10 * counts[False] <= len(rows) else "failed"
            ),
        }

    def _sample(self, query, bounds):
        rendered_query = query.replace("${startDate}", bounds[0]).replace(
            "${endDate}", bounds[1]
        )
        return fetch_records(self._connection, rendered_query)

    def _constant_range(self, item, bounds):
        lower = float(item["lowerLimit"])
        upper = float(item["upperLimit"])
        for row in self._sample(item["content"], bounds):
            yield row, all(
                lower <= float(row[c] or 0) <= upper for c in item["object"].split()
            )

    def _relative_range(self, item, bounds):
        y, x = item["object"].split()
        for row in self._sample(item["content"], bounds):
            yield row, _in_relative_range(item, row[y], row[x])

    def _wave(self, item, bounds):
        y = item["object"]
        current_rows, previous_rows = (
            sorted(
                self._sample(item["content"], b),
                key=lambda r: sort_key([r[y], *r.values()]),
            )
            for b in (bounds, [_previous_period(bound) for bound in bounds])
        )
        ranked_rows = [
            row | {"rn": rank} for rank, row in enumerate(current_rows, start=1)
        ]
        for row, previous_row in zip_longest(ranked_rows, previous_rows, fillvalue={}):
            yield row, _in_relative_range(item, row.get(y), previous_row.get(y))

    def _nulls(self, item, bounds):
        for row in self._sample(item["content"], bounds):
            yield row, row[item["object"]] is not None

    def _outliers(self, item, bounds):
        rows = self._sample(item["content"], bounds)
        values = [row[item["object"]] for row in rows]
        _, _, lower, upper = fences(values)
        for row, value in zip(rows, values):
            yield row, (
                None
                if value is None
                else not (float(value) < lower or float(value) > upper)
            )

    def _duplicates(self, item, bounds):
        key = "*COLUMNS(*)" if item["scene"] == "scene1" else item["object"]
        rows = self._sample(
            f"SELECT *, row({key}) AS _key FROM ({item['content']})", bounds
        )
        keys = [sort_key(row.pop("_key")) for row in rows]
        counts = Counter(keys)
        for row, key in zip(rows, keys):
            yield row | {"num": counts[key]}, counts[key] == 1

    def _missing_dates(self, item, bounds):
        (current, date_format, step), (end, _, _) = map(_parse_bound, bounds)
        values = [row[item["object"]] for row in self._sample(item["content"], bounds)]
        seen = {
            (
                v.strftime(date_format)
                if isinstance(v, date)
                else _strip_date_separators(v or "")
            )
            for v in values
        }
        while current <= end:
            period = current.strftime(date_format)
            yield {"dateTag": int(period), "tag": int(period in seen)}, period in seen
            current += step

    def _comparison(self, item, bounds):
        positions_by_row = defaultdict(dict)
        for side, query in zip(
            item["object"].split(), [item["content"], item["content2"]]
        ):
            rows = sorted(
                self._sample(query, bounds), key=lambda row: sort_key([*row.values()])
            )
            for position, row in enumerate(rows, start=1):
                null_side = side if None in row.values() else None
                positions_by_row[tuple(row.items()), null_side].setdefault(
                    f"rn_{side}", []
                ).append(position)
        for (fields, _), positions in positions_by_row.items():
            yield dict(fields) | positions, len(positions) == 2


def _in_relative_range(item, y, x):
    if x is None:
        return None
    lower, upper = (
        evaluate_formula(item[name], x) for name in ("lowerLimit", "upperLimit")
    )
    return lower <= float(y or 0) <= upper


def _strip_date_separators(text):
    return re.sub("[-/]", "", text)


def _parse_bound(bound):
    digits = _strip_date_separators(bound)
    date_format, hours = {8: ("%Y%m%d", 24), 10: ("%Y%m%d%H", 1)}[len(digits)]
    return datetime.strptime(digits, date_format), date_format, timedelta(hours=hours)


def _previous_period(bound):
    timestamp, date_format, step = _parse_bound(bound)
    digits = iter((timestamp - step).strftime(date_format))
    return re.sub("[0-9]", lambda _: next(digits), bound)
