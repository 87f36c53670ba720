"""Pass text to NumPy code in small Arrow slices to limit executor memory usage."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plumbline.functions.columns import ColumnOrName, as_column

# Target slice size. Texts are never split, so a slice with a long text can exceed it.
SLICE_BYTES = 2**20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 * 2**20
_ROWS_PER_BATCH = 128


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, str(_BATCH_BYTES))


def to_valid_utf8(column: ColumnOrName) -> Column:
    """Convert a column to valid UTF-8, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(as_column(column).cast("string"), lit("")))


def select_texts_with_id(df: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Select the id and ``text`` columns, dropping rows with a null id."""
    columns = col(id_col).cast("long").alias(id_col), to_valid_utf8("text").alias(
        "text"
    )
    return df.where(col(id_col).isNotNull()).select(*columns)


def id_hash() -> Column:
    """Hash ``doc_id`` as a long so the result does not depend on its integer type."""
    return xxhash64(col("doc_id").cast("long"))


def apply_to_texts(
    func: Callable[[pa.Array], pa.Array],
    text: ColumnOrName,
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to slices of texts as an Arrow UDF. It must return one value per text."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from (
                func(texts[row_slice])
                for row_slice in _slice_by_bytes(texts, slice_bytes)
            )

    return arrow_udf(process_batches, return_type)(to_valid_utf8(text))


def map_texts(
    df: DataFrame, func: Callable[[np.ndarray, pa.Array], list], schema: str
) -> DataFrame:
    """Map slices of ``select_texts_with_id`` output to ``schema`` using ``func(ids, texts)``."""
    arrow_schema = _arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.columns
            for row_slice in _slice_by_bytes(texts, SLICE_BYTES):
                columns = func(ids[row_slice].to_numpy(), texts[row_slice])
                yield pa.record_batch(columns, schema=arrow_schema)

    return df.mapInArrow(process_batches, schema)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through ``func`` as tuples, converting rows in small batches."""
    arrow_schema = _arrow_schema(schema)

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                columns = batch.slice(start, _ROWS_PER_BATCH).columns
                yield from zip(*[column.to_pylist() for column in columns])

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, size = [], 0
        for row in func(iter_rows(batches)):
            buffer.append(row)
            size += sum(len(value) if isinstance(value, str) else 8 for value in row)
            if size >= SLICE_BYTES:
                yield pa.record_batch(list(zip(*buffer)), schema=arrow_schema)
                buffer, size = [], 0
        if buffer:
            yield pa.record_batch(list(zip(*buffer)), schema=arrow_schema)

    return df.mapInArrow(process_batches, schema)


def _arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _slice_by_bytes(texts: pa.Array, slice_bytes: int) -> list[slice]:
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    boundaries = [
        *np.flatnonzero(np.diff(end_offsets // slice_bytes, prepend=-1)).tolist(),
        len(texts),
    ]
    return [slice(start, end) for start, end in zip(boundaries, boundaries[1:])]
