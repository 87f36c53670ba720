"""Content digests for distinguishing a retried write from new input."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, xxhash64

from plumbline.functions.columns import to_comparable_key, named


class NameConflictError(ValueError):
    """Raised when the name of already stored data is reused for different rows."""

    def __init__(self, description: str):
        super().__init__(
            f"{description} is stored with other rows; use a new name or a new store"
        )


def content_digest(df: DataFrame) -> str:
    """Return a digest of the row count and summed row hashes. Order is ignored; duplicates count."""
    values = [
        to_comparable_key(named(field.name), field.dataType) for field in df.schema
    ]
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(*values, *[value.isNull() for value in values])
    ((row_count, hash_sum),) = df.agg(
        count("*"), F.sum(row_hash.cast("decimal(28)"))
    ).collect()
    return f"{row_count}-{int(hash_sum or 0) % 2**64:016x}"


def require_same_rows(
    stored_df: DataFrame, incoming_df: DataFrame, description: str
) -> None:
    """Raise ``NameConflictError`` if the incoming rows differ from the stored rows."""
    if content_digest(
        stored_df.select(*map(named, incoming_df.columns))
    ) != content_digest(incoming_df):
        raise NameConflictError(description)
