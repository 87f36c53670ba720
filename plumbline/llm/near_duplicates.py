"""Near-duplicate detection by Jaccard similarity of word shingles.

1. Sketch every text in one pass. Documents with identical shingle sets share one representative.
2. Bucket the sketches by LSH banding. Each bucket member is compared with the bucket's leader on
   their full sets, so a near-duplicate group needs a linear number of comparisons, not all pairs.
3. A bucket whose non-leaders still span several components may contain more edges. An exact join
   on those members' rarest shingles finds them without pairing documents on shared boilerplate.

Aggregates are materialized before they are joined back, which lets adaptive query execution split
the skewed partition of a hot fingerprint, bucket or shingle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bool_or,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    max_by,
    row_number,
    struct,
)

from plumbline.llm.arrays import to_list_array, matrix_to_list_array
from plumbline.llm.batches import id_hash, select_texts_with_id, map_texts
from plumbline.llm.sketches import (
    band_keys,
    set_fingerprints,
    shingle_sets,
    similarity_sketches,
)
from plumbline.operators.components import connected_components, relabel_nodes
from plumbline.operators.screening import split_by_bitmap_filter
from plumbline.operators.skew import with_group_aggregates
from plumbline.sources.scratch import as_table


@dataclass(frozen=True)
class SimilarityConfig:
    """Two documents are near duplicates if their Jaccard similarity is at least ``min_percent``.

    With the default bands, a pair at exactly 80 percent shares no bucket with probability 3e-6.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 32
    band_bins: int = 5

    def is_met(self, intersection_size: Column, union_size: Column) -> Column:
        """Check whether the intersection and union sizes meet the Jaccard threshold."""
        return 100 * intersection_size >= self.min_percent * union_size


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    ``component_id`` is the smallest id in the connected component, and only that document is
    ``kept``. Texts are never truncated. A text shorter than one shingle counts as a single shingle.
    A null or blank text has no shingles and matches nothing. Duplicate rows get the same result,
    rows with a null id are dropped, and an empty table gives an empty result.
    """
    texts = select_texts_with_id(docs)
    sketches = as_table(_compute_sketches(texts, config))
    representatives = as_table(
        sketches.filter("n_shingles > 0")
        .groupBy("fingerprint", "n_shingles", "buckets")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    members = as_table(_bucket_members(representatives))
    doc_shingles = as_table(_compute_shingle_sets(texts, members, config))

    non_leaders = as_table(_assign_bucket_leaders(members))
    size_cols = "n_shingles", "leader_shingles"
    leader_pairs = non_leaders.filter(
        config.is_met(least(*size_cols), greatest(*size_cols))
    )
    leader_pairs = leader_pairs.select(
        col("leader").alias("a"), col("doc_id").alias("b")
    )
    components = connected_components(_verify_pairs(leader_pairs, doc_shingles, config))

    unresolved = as_table(
        doc_shingles.join(_find_unresolved_docs(non_leaders, components), "doc_id")
    )
    candidate_pairs = _find_prefix_candidates(unresolved, config)
    cross_edges = _verify_pairs(candidate_pairs, unresolved.drop("component"), config)
    merged = connected_components(
        cross_edges.select("component_a", "component_b").toDF("a", "b")
    )

    representative_ids = representatives.select(
        "fingerprint", col("doc_id").alias("original")
    )
    result = sketches.join(representative_ids, "fingerprint", "left").select(
        "doc_id", "n_shingles", coalesce("original", "doc_id").alias("component_id")
    )
    result = relabel_nodes(
        relabel_nodes(result, "component_id", components), "component_id", merged
    )
    return result.withColumn("kept", col("doc_id") == col("component_id"))


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` keeps, with all their columns.

    Rows that share an id are kept or dropped together, and are deduplicated by text.
    """
    ids = find_near_duplicates(docs, config).groupBy("doc_id")
    ids = ids.agg(bool_or("kept").alias("kept"), count("*").alias("n_rows"))
    duplicate_ids = as_table(ids.filter("NOT kept OR n_rows > 1"))
    key = id_hash()
    candidates, unaffected = split_by_bitmap_filter(
        docs.filter("doc_id IS NOT NULL"), key, duplicate_ids.select(key)
    )
    retained_docs = candidates.join(
        duplicate_ids.filter("NOT kept"), "doc_id", "left_anti"
    )
    return unaffected.unionByName(retained_docs.dropDuplicates(["doc_id", "text"]))


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_batch(ids: np.ndarray, batch: pa.Array) -> list:
        shingles, offsets = shingle_sets(batch, config.shingle_words)
        sketches = similarity_sketches(
            shingles, offsets, config.bands * config.band_bins
        )
        buckets = matrix_to_list_array(band_keys(sketches, config.bands))
        return [ids, np.diff(offsets), set_fingerprints(shingles, offsets), buckets]

    schema = "doc_id long, n_shingles long, fingerprint binary, buckets array<long>"
    return map_texts(texts, sketch_batch, schema)


def _bucket_members(representatives: DataFrame) -> DataFrame:
    """Return members of non-singleton buckets; ``company`` sums each document's bucket sizes."""
    members = representatives.select(
        "doc_id", "n_shingles", explode("buckets").alias("bucket")
    )
    members = with_group_aggregates(members, ["bucket"], crowd=count("*")).filter(
        "crowd > 1"
    )
    total_bucket_size = F.sum("crowd").over(Window.partitionBy("doc_id"))
    return members.select(
        "bucket", "doc_id", "n_shingles", total_bucket_size.alias("company")
    )


def _assign_bucket_leaders(members: DataFrame) -> DataFrame:
    """Pair each non-leader with its bucket's leader: the most central member by ``company``."""
    leader = F.min(struct(-col("company"), "doc_id", "n_shingles"))
    leaders = members.groupBy("bucket").agg(
        leader["doc_id"].alias("leader"), leader["n_shingles"].alias("leader_shingles")
    )
    return (
        members.drop("company")
        .join(as_table(leaders), "bucket")
        .filter("doc_id <> leader")
    )


def _compute_shingle_sets(
    texts: DataFrame, members: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compute full shingle sets for ``members``. A prefilter avoids shuffling most other texts."""

    def shingle_batch(ids: np.ndarray, batch: pa.Array) -> list:
        shingles, offsets = shingle_sets(batch, config.shingle_words)
        return [ids, to_list_array(shingles.view(np.int64), offsets)]

    ids = as_table(members.select("doc_id").distinct())
    key = id_hash()
    candidates, _ = split_by_bitmap_filter(texts, key, ids.select(key))
    member_texts = candidates.join(ids, "doc_id", "left_semi")
    return map_texts(member_texts, shingle_batch, "doc_id long, shingles array<long>")


def _verify_pairs(
    pairs: DataFrame, doc_shingles: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the distinct pairs (``a``, ``b``) whose shingle sets meet the Jaccard threshold."""
    joined = (
        pairs.distinct()
        .join(doc_shingles.toDF("b", "of_b"), "b")
        .join(doc_shingles.toDF("a", "of_a"), "a")
    )
    intersection_size = F.size(array_intersect("of_a", "of_b")).cast("long")
    total_size = F.size("of_a").cast("long") + F.size("of_b")
    # Same as ``is_met(intersection_size, total_size - intersection_size)``, but intersects once.
    is_similar = (
        100 + config.min_percent
    ) * intersection_size >= config.min_percent * total_size
    return joined.filter(is_similar).select(*pairs.columns)


def _find_unresolved_docs(non_leaders: DataFrame, components: DataFrame) -> DataFrame:
    """Return non-leaders, with ``component``, that share a bucket with one in another component."""
    labelled = non_leaders.select("bucket", "doc_id", col("doc_id").alias("component"))
    labelled = relabel_nodes(labelled, "component", components)
    buckets = labelled.groupBy("bucket").agg(
        (F.min("component") < F.max("component")).alias("mixed")
    )
    unresolved = labelled.join(as_table(buckets.filter("mixed")), "bucket", "left_semi")
    return as_table(unresolved.select("doc_id", "component").distinct())


def _find_prefix_candidates(
    doc_shingles: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Find all cross-component candidate pairs by prefix filtering (Xiao et al., 2008).

    The largest component for each shingle is never self-joined.
    """
    prefixes = as_table(_prefix_shingles(doc_shingles, config))
    size_bounds = F.min("size").alias("size"), F.max("reach").alias("reach")
    shingle_stats = (
        prefixes.groupBy("shingle", "component")
        .agg(*size_bounds, count("*").alias("members"))
        .groupBy("shingle")
        .agg(*size_bounds, max_by("component", "members"), count("*"))
        .toDF("shingle", "least_size", "most_reach", "largest", "components")
    )
    postings = prefixes.join(
        as_table(shingle_stats.filter("components > 1")), "shingle"
    )
    postings = as_table(postings.filter("reach >= least_size AND size <= most_reach"))
    return (
        postings.filter("component <> largest")
        .alias("a")
        .join(postings.alias("b"), "shingle")
        .filter("b.component = b.largest OR b.component > a.component")
        .filter("a.size <= b.reach AND b.size <= a.reach")
        .select("a.doc_id", "b.doc_id", "a.component", "b.component")
        .toDF("a", "b", "component_a", "component_b")
    )


def _prefix_shingles(doc_shingles: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the shingles that could be the rarest one a document shares with a near duplicate.

    The overlap is then limited to that shingle and the document's more frequent ones, so the other
    document can have at most ``reach`` shingles.
    """
    size = F.size("shingles").cast("long").alias("size")
    exploded = doc_shingles.select(
        "doc_id", "component", size, explode("shingles").alias("shingle")
    )
    frequencies = as_table(exploded.groupBy("shingle").count().filter("count > 1"))
    frequency_window = Window.partitionBy("doc_id").orderBy(desc("count"), "shingle")
    ranked = exploded.join(frequencies, "shingle").withColumn(
        "most_shared", row_number().over(frequency_window).cast("long")
    )
    percent = config.min_percent
    max_match_size = expr(f"most_shared * {100 + percent} DIV {percent} - size").alias(
        "reach"
    )
    prefixes = ranked.filter(config.is_met(col("most_shared"), col("size")))
    return prefixes.select("shingle", "doc_id", "component", "size", max_match_size)
