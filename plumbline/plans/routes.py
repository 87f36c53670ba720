"""Run the data quality check for a validated item, with one handler per route."""

import re
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct
from pyspark.sql.types import BooleanType, NullType, NumericType, StringType

from plumbline import operators
from plumbline.bounds import Bounds
from plumbline.functions.columns import ColumnOrName
from plumbline.functions.formulas import parse_number
from plumbline.functions.verdicts import BASIS, RESULT
from plumbline.operators.compare import align_columns, list_positions
from plumbline.operators.duplicates import legacy_row_key
from plumbline.plans import items
from plumbline.plans.failures import ItemError, blaming_the_query, describe
from plumbline.plans.items import Item
from plumbline.plans.samples import SqlRunner, force_evaluation, query_sample
from plumbline.sources.scratch import materialize_if_needed

_NUMBER_TYPES = (NumericType, StringType, BooleanType, NullType)

# Column names in check_object are separated by whitespace, except inside backticks.
_OBJECT_NAME = re.compile(r"(?:`[^`]*`|\S)+")


def check_item(item: Item, bounds: Bounds, sql: SqlRunner) -> DataFrame:
    """Return the item's sample with its route-specific columns, ``result`` and ``basis``.

    Raises ``ItemError`` if the item is invalid or incompatible with its tables, sample or bounds.
    """
    if item.status != items.OK:
        raise ItemError(item.status, items.VALIDATION_ERRORS[item.status])
    try:
        with blaming_the_query():
            return ROUTES[item.route](item, bounds, sql)
    except (ValueError, AnalysisException) as error:
        raise ItemError("does_not_fit", describe(error)) from error


class _Sample:
    """A sample with columns renamed by position to avoid collisions with those a check adds.

    ``objects`` are the columns to check. Any that are not top-level columns of the sample,
    such as nested fields and expressions, are appended as derived columns.
    """

    def __init__(
        self, df: DataFrame, objects: Sequence[str] = (), expressions: bool = False
    ):
        self._names = df.columns
        self.columns = [f"c{index}" for index in range(len(self._names))]
        if all(self._names.count(name.strip()) == 1 for name in objects):
            self.objects = [
                self.columns[self._names.index(name.strip())] for name in objects
            ]
            self.rows = df.toDF(*self.columns)
            return
        objects_struct = (
            expr(f"struct({','.join(objects)})") if expressions else struct(*objects)
        )
        expanded_df = (
            df.withColumn("_objects", objects_struct)
            .select("*", "_objects.*")
            .drop("_objects")
        )
        self.objects = [
            f"c{index}" for index in range(len(self._names), len(expanded_df.columns))
        ]
        self.rows = expanded_df.toDF(*self.columns, *self.objects)

    def numbers(self) -> list[str]:
        """Return the columns to check, validating that their types can be cast to numeric."""
        for column in self.objects:
            data_type = self.rows.schema[column].dataType
            if not isinstance(data_type, _NUMBER_TYPES):
                raise ValueError(
                    f"a column of type {data_type.simpleString()} holds no numbers"
                )
        return self.objects

    def evaluate_others(self) -> None:
        """Surface evaluation errors in the other columns when a check reads only ``objects``."""
        if set(self.columns) - set(self.objects):
            force_evaluation(self.rows)

    def restore(self, checked_df: DataFrame, *extra_columns: ColumnOrName) -> DataFrame:
        """Select the sample columns with their original names, ``extra_columns`` and the verdict."""
        original_columns = [
            col(column).alias(name) for column, name in zip(self.columns, self._names)
        ]
        return checked_df.select(*original_columns, *extra_columns, RESULT, BASIS)


def _sample(item: Item, bounds: Bounds, sql: SqlRunner, objects: int | None) -> _Sample:
    """Load the item's sample, requiring ``objects`` columns to check (at least one if None)."""
    names = _OBJECT_NAME.findall(item.check_object)
    sample = _Sample(query_sample(item.check_content, bounds, sql), names)
    if not sample.objects or objects not in (None, len(sample.objects)):
        raise ValueError(
            f"object {item.check_object!r} must name {objects or 'some'} column(s)"
        )
    return sample


def _constant_range(item: Item, bounds: Bounds, sql: SqlRunner) -> DataFrame:
    sample = _sample(item, bounds, sql, objects=None)
    limits = parse_number(item.lower_limit), parse_number(item.upper_limit)
    return sample.restore(operators.check_range(sample.rows, sample.numbers(), *limits))


def _relative_range(item: Item, bounds: Bounds, sql: SqlRunner) -> DataFrame:
    sample = _sample(item, bounds, sql, objects=2)
    y, x = sample.numbers()
    limits = item.lower_limit, item.upper_limit
    return sample.restore(operators.check_relative_range(sample.rows, [y], x, *limits))


def _wave(item: Item, bounds: Bounds, sql: SqlRunner) -> DataFrame:
    if item.conventions.moves_written_bounds:
        item = replace(item, check_content=bounds.as_variables(item.check_content))
    previous_sample = _sample(item, bounds.previous(), sql, objects=1)
    sample = _sample(item, bounds, sql, objects=1)
    (y,) = sample.numbers()
    previous_sample.evaluate_others()
    checked_df = operators.check_wave(
        sample.rows, previous_sample.rows, y, item.lower_limit, item.upper_limit
    )
    return sample.restore(checked_df, "rn")


def _nulls(item: Item, bounds: Bounds, sql: SqlRunner) -> DataFrame:
    sample = _sample(item, bounds, sql, objects=1)
    return sample.restore(operators.check_nulls(sample.rows, *sample.objects))


def _outliers(item: Item, bounds: Bounds, sql: SqlRunner) -> DataFrame:
    sample = _sample(item, bounds, sql, objects=1)
    return sample.restore(
        operators.check_outliers(materialize_if_needed(sample.rows), *sample.numbers())
    )


def _check_duplicate_rows(item: Item, bounds: Bounds, sql: SqlRunner) -> DataFrame:
    sample = _Sample(query_sample(item.check_content, bounds, sql))
    keys = (
        [legacy_row_key(sample.columns)]
        if item.conventions.compares_joined_text
        else None
    )
    return sample.restore(
        operators.check_duplicates(materialize_if_needed(sample.rows), keys), "num"
    )


def _check_duplicate_keys(item: Item, bounds: Bounds, sql: SqlRunner) -> DataFrame:
    if not item.check_object.strip():
        raise ValueError("the object names no key")
    df = query_sample(item.check_content, bounds, sql)
    sample = _Sample(df, item.check_object.split(","), expressions=True)
    checked_df = operators.check_duplicates(
        materialize_if_needed(sample.rows), sample.objects
    )
    return sample.restore(checked_df, "num")


def _missing_dates(item: Item, bounds: Bounds, sql: SqlRunner) -> DataFrame:
    sample = _sample(item, bounds, sql, objects=1)
    checked_df = operators.check_missing_dates(sample.rows, *sample.objects, bounds)
    sample.evaluate_others()
    return checked_df.withColumnRenamed("date_tag", "dateTag")


def _comparison(item: Item, bounds: Bounds, sql: SqlRunner) -> DataFrame:
    names = item.check_object.split()
    if len(names) != 2 or names[0] == names[1]:
        raise ValueError(f"object {item.check_object!r} must name two different sides")
    source_df = query_sample(item.check_content, bounds, sql)
    target_df = align_columns(
        query_sample(item.second_content, bounds, sql), source_df.columns
    )

    spans = zip(names, ["rn_source", "rn_copy"])
    position_columns = [
        list_positions(col(span)).alias(f"rn_{name}") for name, span in spans
    ]
    source = _Sample(source_df)
    return source.restore(
        operators.compare_rows(source.rows, _Sample(target_df).rows), *position_columns
    )


ROUTES: dict[items.Route, Callable[[Item, Bounds, SqlRunner], DataFrame]] = {
    items.CONSTANT_RANGE: _constant_range,
    items.RELATIVE_RANGE: _relative_range,
    items.WAVE: _wave,
    items.NULLS: _nulls,
    items.OUTLIERS: _outliers,
    items.DUPLICATE_ROWS: _check_duplicate_rows,
    items.DUPLICATE_KEYS: _check_duplicate_keys,
    items.MISSING_DATES: _missing_dates,
    items.COMPARISON: _comparison,
}
