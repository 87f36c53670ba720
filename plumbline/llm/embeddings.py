"""Cluster near-duplicate embeddings by cosine similarity.

Random-hyperplane locality-sensitive hashing (LSH) assigns each vector to one bucket per hash table
(Charikar, 2002). Only ids are shuffled to find candidate buckets: those that hold multiple vectors
and don't duplicate an earlier bucket. These are split into tiles of bounded size, where one matrix
product gives the exact cosine similarities. Each tile emits a count and one edge per vector rather
than every pair, and skips pairs that already collided in an earlier table.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from plumbline.llm.arrays import matrix_to_list_array, lengths_to_offsets
from plumbline.operators.components import connected_components, relabel_nodes
from plumbline.operators.skew import with_group_aggregates
from plumbline.sources.scratch import as_table

# Larger buckets are split into blocks of about this many vectors. A tile covers one or two blocks.
BLOCK_VECTORS = 512

# A bucket id stores the hash code in this many low bits and the table index in the high bits.
_CODE_BITS = 48
# Each table has about 2**6 buckets per vector, so unrelated vectors rarely collide.
_SPARE_BITS = 6
# If that would need more tables than this, use fewer bits and therefore larger buckets.
_MAX_TABLES = 512
_VECTORS_AT_A_TIME = 1024


@dataclass(frozen=True)
class SignHasher:
    """An LSH hasher with ``tables * bits`` random hyperplanes, for vectors of any dimension."""

    tables: int
    bits: int
    _planes: dict[int, np.ndarray] = field(
        default_factory=dict, compare=False, repr=False
    )

    @classmethod
    def sized_for(
        cls, n_vectors: int, min_cosine: float, miss_rate: float
    ) -> "SignHasher":
        """Scale the bit count with ``n_vectors`` and use enough tables to meet ``miss_rate``."""
        bit_match_prob = 1 - math.acos(min_cosine) / math.pi
        min_collisions = -math.log(miss_rate)
        bits = min(n_vectors.bit_length() + _SPARE_BITS, _CODE_BITS)
        while bits > 1 and min_collisions > _MAX_TABLES * bit_match_prob**bits:
            bits -= 1
        return cls(math.ceil(min_collisions / bit_match_prob**bits), bits)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket id in every hash table."""
        dimension = vectors.shape[1]
        if dimension not in self._planes:
            shape = dimension, self.tables * self.bits
            self._planes[dimension] = np.random.RandomState(dimension).standard_normal(
                shape
            )
        signs = (vectors @ self._planes[dimension] > 0).reshape(-1, self.bits)
        codes = (
            (signs @ 2.0 ** np.arange(self.bits))
            .astype(np.int64)
            .reshape(-1, self.tables)
        )
        return codes | np.arange(self.tables) << _CODE_BITS


def find_similar_vectors(
    embeddings: DataFrame, min_cosine: float = 0.95, miss_rate: float = 1e-3
) -> DataFrame:
    """Cluster rows of ``vec_id`` and ``embedding`` by cosine similarity.

    Returns ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row. Vectors are linked
    if their double-precision cosine similarity is at least ``min_cosine``. The false negative rate
    is ``miss_rate`` at the threshold and much lower for closer pairs. ``component_id`` is the
    smallest id in the connected component, and ``kept`` is true only for that vector.

    Null, empty and zero vectors are never linked, nor are those with a null or non-finite element
    or pairs of different dimensions. Exact duplicates, including duplicate rows, are linked without
    being compared. Rows with a null id are dropped, and empty input gives an empty result.
    """
    vector = col("embedding")
    is_valid = forall(vector, lambda x: F.abs(x) < math.inf) & exists(
        vector, lambda x: x != 0
    )
    fingerprint = array(xxhash64(vector), xxhash64(size(vector), vector))
    vectors = embeddings.filter("vec_id IS NOT NULL").select(
        col("vec_id").cast("long"),
        when(is_valid, fingerprint).alias("fingerprint"),
        vector,
    )
    unique_vectors = as_table(
        vectors.filter("fingerprint IS NOT NULL")
        .groupBy("fingerprint", "embedding")
        .agg(F.min("vec_id").alias("original"), count("*").alias("copies"))
    )
    hasher = SignHasher.sized_for(unique_vectors.count(), min_cosine, miss_rate)
    tiles = _build_tiles(
        _assign_candidate_buckets(unique_vectors, hasher), unique_vectors
    )
    edges = as_table(_compare(tiles, hasher, min_cosine))
    components = connected_components(edges.select("original", "anchor").toDF("a", "b"))

    link_counts = edges.groupBy("original").agg(F.sum("n_links").alias("n_links"))
    groups = unique_vectors.join(link_counts, "original", "left").select(
        "fingerprint",
        (coalesce("n_links", lit(0)) + col("copies") - 1).alias("n_links"),
        col("original").alias("component_id"),
    )
    groups = as_table(relabel_nodes(groups, "component_id", components))
    labelled = vectors.join(groups, "fingerprint", "left").select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        coalesce("component_id", "vec_id").alias("component_id"),
    )
    return labelled.withColumn("kept", col("vec_id") == col("component_id"))


def _assign_candidate_buckets(
    unique_vectors: DataFrame, hasher: SignHasher
) -> DataFrame:
    """Return a row per vector id (``original``) and shared ``bucket``, with its size (``crowd``).

    Near duplicates collide in most tables. Buckets with identical members are deduplicated to the
    first one, since the rest add no new pairs.
    """

    def hash_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _VECTORS_AT_A_TIME):
                values, offsets = _flatten_embeddings(
                    batch.slice(start, _VECTORS_AT_A_TIME)
                )
                keys = np.empty((len(offsets) - 1, hasher.tables), np.int64)
                for dimension in np.unique(np.diff(offsets)):
                    row_idx = np.flatnonzero(np.diff(offsets) == dimension)
                    vectors = values[offsets[row_idx, None] + np.arange(dimension)]
                    keys[row_idx] = hasher.buckets(_l2_normalize(vectors))
                yield matrix_to_list_array(keys)

    keys = arrow_udf(hash_batches, "array<long>")("embedding")
    assignments = unique_vectors.select("original", explode(keys).alias("bucket"))
    members_hash = bit_xor(xxhash64("original"))
    return (
        with_group_aggregates(
            assignments, ["bucket"], crowd=count("*"), members=members_hash
        )
        .filter("crowd > 1")
        .groupBy("original", "crowd", "members")
        .agg(F.min("bucket").alias("bucket"))
        .drop("members")
    )


def _build_tiles(candidates: DataFrame, unique_vectors: DataFrame) -> DataFrame:
    """Collect each tile's ``members``, setting ``across`` if it spans two blocks of its bucket."""
    n_blocks = ceil(col("crowd") / BLOCK_VECTORS)
    assignments = candidates.join(unique_vectors, "original").select(
        "*",
        pmod(xxhash64("original"), n_blocks).alias("block"),
        explode(sequence(lit(0), n_blocks - 1)).alias("partner"),
    )
    low = least("block", "partner")
    high = greatest("block", "partner")
    member = struct(
        "original", "copies", (col("block") == low).alias("side"), "embedding"
    )
    return (
        assignments.groupBy(
            "bucket", size("embedding"), low.alias("low"), high.alias("high")
        )
        .agg(collect_list(member).alias("members"))
        .select("bucket", (col("low") < col("high")).alias("across"), "members")
    )


def _compare(tiles: DataFrame, hasher: SignHasher, min_cosine: float) -> DataFrame:
    """Return each linked vector's new link count and component root (``anchor``) per tile."""

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *columns, embeddings = batch["members"].flatten().flatten()
            ids, copies, sides = (
                column.to_numpy(zero_copy_only=False) for column in columns
            )
            values, offsets = _flatten_embeddings(embeddings)
            bounds = lengths_to_offsets(batch["members"].value_lengths().to_numpy())
            results = []
            tables = batch["bucket"].to_numpy() >> _CODE_BITS
            cross_block = batch["across"].tolist()
            for table, is_cross_block, low, high in zip(
                tables, cross_block, bounds, bounds[1:]
            ):
                vectors = _l2_normalize(
                    values[offsets[low] : offsets[high]].reshape(high - low, -1)
                )
                side = sides[low:high] if is_cross_block else np.arange(high - low)
                adjacency = (vectors @ vectors.T >= min_cosine) & (
                    side[:, None] != side
                )
                if adjacency.any() and _clear_seen_links(
                    adjacency, hasher.buckets(vectors)[:, :table]
                ):
                    tile_result = (
                        ids[low:high],
                        adjacency @ copies[low:high],
                        ids[low + _component_roots(adjacency)],
                    )
                    results.append(np.stack(tile_result)[:, adjacency.any(axis=1)])
            if results:
                yield pa.record_batch(
                    list(np.hstack(results)), ["original", "n_links", "anchor"]
                )

    return tiles.mapInArrow(compare_batches, "original long, n_links long, anchor long")


def _clear_seen_links(adjacency: np.ndarray, earlier_buckets: np.ndarray) -> bool:
    """Unlink pairs that collided in an earlier table, in place. Return whether any links remain."""
    for buckets in earlier_buckets.T:
        adjacency &= buckets[:, None] != buckets
        if not adjacency.any():
            return False
    return True


def _component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest index in each row's component, given a symmetric adjacency matrix."""
    roots = np.arange(len(adjacency))
    while True:
        next_roots = np.where(adjacency, roots, roots[:, None]).min(axis=1)
        if np.array_equal(next_roots, roots):
            return roots
        roots = next_roots[next_roots]


def _flatten_embeddings(embeddings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return embeddings.flatten().to_numpy(), lengths_to_offsets(
        embeddings.value_lengths().to_numpy()
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Normalize rows to unit length, rescaling first to avoid overflow and underflow in squares."""
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))
