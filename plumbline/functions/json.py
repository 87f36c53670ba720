"""Strict parsing of JSON objects in string columns."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    size,
    transform,
    when,
    xxhash64,
)

from plumbline.functions.columns import ColumnOrName, as_column, quoted

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_OR_NUMBER = r'"((?:[^"\\]++|\\.)*+)"|(-?[0-9][0-9.eE+-]*+)'


def parse_object(text: ColumnOrName, fields: str) -> Column:
    """Parse JSON into a struct of ``fields`` (DDL); null unless it is exactly one complete object.

    Missing or mistyped fields are null; a string field accepts any value as text. ``from_json``
    alone stops after the first value and would accept trailing content, so the text is wrapped in
    an array with a sentinel that is the second element only if the text is well formed. The
    sentinel is the hash of the text itself, so the input cannot forge it.
    """
    sentinel = xxhash64(as_column(text))
    wrapped = concat(lit("["), as_column(text), lit(',{"_end":'), sentinel, lit("}]"))
    parsed = from_json(
        wrapped, f"array<struct<{fields}, _end bigint>>", _STRICT_JSON_OPTIONS
    )

    def unwrap_if_valid(pair: Column) -> Column:
        return when((size(pair) == 2) & (get(pair, 1)["_end"] == sentinel), pair[0])

    # Bind ``parsed`` in a lambda so the text is parsed once rather than once per reference.
    return transform(array(parsed), unwrap_if_valid)[0]


def parse_string_fields(text: ColumnOrName, names: Iterable[str]) -> Column:
    """Like ``parse_object`` for string fields, but keep numbers such as 0.10 and 1e3 verbatim."""
    fields = ", ".join(f"{quoted(name)} string" for name in names)
    numbers_quoted = regexp_replace(as_column(text), _STRING_OR_NUMBER, '"$1$2"')
    return when(
        parse_object(text, fields).isNotNull(), from_json(numbers_quoted, fields)
    )
