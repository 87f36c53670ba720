"""Small tables built from Python values, such as the list of items in a run."""

from collections.abc import Iterable, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def as_struct(schema: StructType | str) -> StructType:
    """Return the schema as a ``StructType``, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_local_table(
    spark: SparkSession,
    schema: StructType | str,
    rows: Iterable[Mapping[str, Any]] = (),
) -> DataFrame:
    """Create a local relation, which gives the optimizer a known size and needs no Python worker."""
    struct = as_struct(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct)), struct
    )
