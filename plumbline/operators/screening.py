"""Bitmap pre-filtering to avoid shuffling rows that cannot match."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    expr,
    lit,
    pmod,
    shiftright,
)

from plumbline.functions.columns import named, unique_column_name
from plumbline.sources.scratch import materialize

# Bitmap size in 64-bit words. More hashes raise the false positive rate but never the size.
BITMAP_WORDS = 2**20


def split_by_bitmap_filter(
    df: DataFrame, row_hash: Column, hashes_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose hash may be in ``hashes_df`` and rows whose hash is not.

    ``hashes_df`` must have a single column. Its hashes are encoded in a bitmap of bounded size,
    which is broadcast to avoid shuffling ``df``.
    """
    hash_column, word_column, bits_column = (
        unique_column_name(df, name) for name in ("_hash", "_word", "_bits")
    )
    word_index = pmod(shiftright(hash_column, 6), BITMAP_WORDS).alias(word_column)
    bitmask = expr(f"shiftleft(1L, int({hash_column} & 63))")
    bitmap_df = materialize(
        hashes_df.toDF(hash_column)
        .groupBy(word_index)
        .agg(bit_or(bitmask).alias(bits_column))
    )

    hashed_df = df.withColumn(hash_column, row_hash).select("*", word_index)
    joined_df = hashed_df.join(broadcast(bitmap_df), word_column, "left")
    may_match = coalesce(bits_column, lit(0)).bitwiseAND(bitmask) != 0
    columns = [named(column) for column in df.columns]
    return joined_df.filter(may_match).select(*columns), joined_df.filter(
        ~may_match
    ).select(*columns)
