"""Helpers for inspecting query results and execution plans."""

import contextlib
import io
import math
from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id


def comparable(value):
    """Return a hashable form in which NaNs are equal and floats have 9 significant digits."""
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.9g}")
    if isinstance(value, dict):
        return comparable(list(value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(map(comparable, value))
    return value


def as_multiset(rows):
    """Convert a DataFrame or iterable of rows to a multiset for order-independent comparison."""
    return Counter(
        map(comparable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def column(df, col):
    """Collect the values of one column in row order."""
    return [value for (value,) in df.select(col).collect()]


def get_physical_plan(df):
    """Return the formatted physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def max_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    partition_counts = Counter(
        row[-1] for row in df.select("*", spark_partition_id()).collect()
    )
    return max(partition_counts.values()) / partition_counts.total()


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def fetch_records(connection, query):
    """Run a DuckDB query and return its rows as dictionaries."""
    result = connection.sql(query)
    return [dict(zip(result.columns, row)) for row in result.fetchall()]
