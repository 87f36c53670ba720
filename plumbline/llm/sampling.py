"""Bounded, deterministic sampling for model training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length

from plumbline.llm.batches import id_hash, select_texts_with_id
from plumbline.sources.local import create_local_table
from plumbline.sources.scratch import as_table


def sample_by_hash(df: DataFrame, max_rows: int) -> DataFrame:
    """Return the ``max_rows`` rows with the smallest ``doc_id`` hashes, regardless of partitioning.

    A prefilter keeps about twice that many rows, so the final sort doesn't grow with the table.
    """
    min_hash, hash_range = -(2**63), 2**64 - 1
    cutoff = min_hash + min(
        hash_range * (2 * max_rows + 100) // max(df.count(), 1), hash_range
    )
    return df.filter(id_hash() <= cutoff).orderBy(id_hash()).limit(max_rows)


def sample_texts(
    docs: DataFrame, ids: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Sample full texts of up to ``max_rows`` documents in ``ids``, within ``max_bytes`` total."""
    sampled_ids = broadcast(sample_by_hash(ids.select("doc_id"), max_rows))
    texts = as_table(
        select_texts_with_id(docs).join(sampled_ids, "doc_id", "left_semi")
    )
    sizes = texts.groupBy("doc_id").agg(F.sum(octet_length("text") + 1).alias("size"))

    selected_ids, remaining_bytes = [], max_bytes
    for doc_id, size in sizes.orderBy(id_hash()).limit(max_rows).collect():
        if size <= remaining_bytes:
            selected_ids.append({"doc_id": doc_id})
            remaining_bytes -= size
    selected_ids = broadcast(
        create_local_table(docs.sparkSession, "doc_id long", selected_ids)
    )
    return texts.join(selected_ids, "doc_id", "left_semi")
