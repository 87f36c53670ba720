"""Helpers for referencing, casting and comparing columns."""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    expr,
    lit,
    map_entries,
    sort_array,
    struct,
    to_json,
    transform,
    transform_values,
    trim,
    upper,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return the top-level column with this name, which may contain dots, spaces or backticks."""
    return expr(quoted(name))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def as_column(column: ColumnOrName) -> Column:
    """Resolve a name to a top-level column; return a Column unchanged."""
    return named(column) if isinstance(column, str) else column


def as_double(column: ColumnOrName) -> Column:
    """Cast to double. Non-numeric strings become null instead of failing the job."""
    return as_column(column).try_cast("double")


def all_not_null(columns: Iterable[ColumnOrName]) -> Column:
    """Test whether all of the columns are non-null."""
    return reduce(
        and_, [as_column(column).isNotNull() for column in columns], lit(True)
    )


def normalize_text(text: ColumnOrName) -> Column:
    """Trim and uppercase text for use as a case-insensitive key."""
    return upper(trim(as_column(text)))


def is_sortable(data_type: DataType) -> bool:
    """Return whether Spark can sort values of this type. Maps and variants are not sortable."""
    if isinstance(data_type, StructType):
        return all(is_sortable(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return is_sortable(data_type.elementType)
    return not isinstance(data_type, (MapType, VariantType))


def to_comparable_key(value: Column, data_type: DataType) -> Column:
    """Convert a value to a comparable form: maps become sorted entries, variants become JSON."""
    if is_sortable(data_type):
        return value
    if isinstance(data_type, StructType):
        fields = [
            to_comparable_key(value[field.name], field.dataType) for field in data_type
        ]
        return when(value.isNotNull(), struct(*fields))
    if isinstance(data_type, ArrayType):
        return transform(
            value, lambda element: to_comparable_key(element, data_type.elementType)
        )
    if isinstance(data_type, MapType):
        entries = transform_values(
            value, lambda _, entry: to_comparable_key(entry, data_type.valueType)
        )
        return sort_array(map_entries(entries))
    return to_json(value)
