"""Detect benchmark contamination in documents, allowing for word substitutions.

A spaced seed is a mask such as ``1110010111``: words at the ones are hashed and the rest are
ignored (Ma, Tromp and Li, "PatternHunter", 2002). Document seeds are joined to benchmark seeds, and
each hit is verified by comparing the surrounding words. A Bloom filter of the benchmark seeds drops
spans with no hits, which make up nearly all of the corpus, before the join.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    greatest,
    inline,
    least,
    lit,
    sequence,
    size,
    struct,
    transform,
    when,
)

from plumbline.llm.arrays import (
    hash_windows,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from plumbline.llm.batches import id_hash, select_texts_with_id, map_texts
from plumbline.llm.bloom import BloomFilter
from plumbline.llm.words import split_normalized
from plumbline.operators.screening import split_by_bitmap_filter
from plumbline.sources.scratch import as_table

# Texts are compared in tiles of this many words plus a margin, which bounds the row size.
_TILE_WORDS = 64


@dataclass(frozen=True)
class SpacedSeeds:
    """Seed masks and thresholds for overlap detection.

    An overlap is ``window`` consecutive words with at most ``substitutions`` mismatches. A shorter
    item of at least ``short_window`` words must match in full, with one mismatch allowed unless
    ``substitutions`` is 0. Such items are detected with ``short_masks``.

    The masks must be lossless: for any set of mismatch positions, some mask must avoid them all.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111111", "1110010111", "10101110011")
    short_window: int = 7
    short_masks: tuple[str, ...] = ("11111", "110111", "111101")

    def __post_init__(self):
        _require_lossless(self.masks, self.window, self.substitutions)
        _require_lossless(self.short_masks, self.short_window, self.short_substitutions)

    @property
    def short_substitutions(self) -> int:
        """The maximum number of substitutions allowed in a short item."""
        return min(self.substitutions, 1)

    def is_short(self, length: Column | np.ndarray) -> Column | np.ndarray:
        """Return whether items of ``length`` words need the short masks."""
        return (length >= self.short_window) & (length < self.window)


def _mask_positions(masks: tuple[str, ...]) -> list[list[int]]:
    """Return the positions of the ones in each mask."""
    return [
        [position for position, bit in enumerate(mask) if bit == "1"] for mask in masks
    ]


def _require_lossless(masks: tuple[str, ...], window: int, substitutions: int) -> None:
    if not all(
        set(mask) <= {"0", "1"} and mask[:1] == mask[-1:] == "1" for mask in masks
    ):
        raise ValueError(
            "a mask consists of zeros and ones, and begins and ends with a one"
        )
    placements = [
        {shift + position for position in positions}
        for positions in _mask_positions(masks)
        for shift in range(window - positions[-1])
    ]
    for mismatches in combinations(range(window), substitutions):
        if not any(placement.isdisjoint(mismatches) for placement in placements):
            raise ValueError(
                f"the masks miss an overlap whose words {mismatches} differ"
            )


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Find all overlaps between documents and ``benchmark`` items (``item_id``, ``text``).

    Returns ``doc_id``, ``item_id``, the zero-based ``first_word`` and ``item_first_word``, and
    ``n_words``. Matching ignores case and punctuation, and texts are never truncated.
    An item shorter than the window must match in full, with at most one substitution. Items shorter
    than the short window and every long mask (7 words by default) are too short to indicate
    contamination and never match. Null or empty texts and rows with a null id never match either.
    Duplicate rows count once. The result is empty if either input is empty.
    """
    item_tiles = as_table(
        _build_tiles(select_texts_with_id(benchmark, "item_id").distinct(), seeds)
    )
    item_seeds = _explode_seeds(item_tiles).toDF(
        "item_id", "item_start", "seed", "item_at"
    )
    seed_filter = BloomFilter.of(item_seeds, col("seed"))
    has_short_items = not item_tiles.filter(seeds.is_short(col("length"))).isEmpty()
    doc_tiles = as_table(
        _build_tiles(select_texts_with_id(docs), seeds, seed_filter, has_short_items)
    )

    diagonal = (col("at") - col("item_at")).alias("diagonal")
    hits = _explode_seeds(doc_tiles).join(item_seeds, "seed")
    hits = hits.select("id", "start", "item_id", "item_start", diagonal).distinct()
    item_words = item_tiles.drop("seeds").toDF(
        "item_id", "item_start", "item_length", "item_words"
    )
    aligned = hits.join(item_words, ["item_id", "item_start"]).join(
        doc_tiles.select("id", "start", "words"), ["id", "start"]
    )
    return (
        _verify_overlap_spans(aligned, seeds)
        .groupBy(col("id").alias("doc_id"), "item_id", "diagonal")
        .agg(
            F.min("first").alias("first_word"),
            (F.min("first") - col("diagonal")).alias("item_first_word"),
            (F.max("end") - F.min("first")).alias("n_words"),
        )
        .drop("diagonal")
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return ``contaminated``, ``n_overlaps`` and ``longest_overlap`` for each row with an id."""
    stats = (
        find_overlaps(docs, benchmark, seeds)
        .groupBy("doc_id")
        .agg(count("*").alias("n_overlaps"), F.max("n_words").alias("longest_overlap"))
    )
    doc_stats = (
        select_texts_with_id(docs)
        .select("doc_id")
        .join(stats, "doc_id", "left")
        .fillna(0)
    )
    contaminated = (col("n_overlaps") > 0).alias("contaminated")
    return doc_stats.select("doc_id", contaminated, "n_overlaps", "longest_overlap")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop rows that overlap the benchmark or have a null id, preserving all columns."""
    contaminated_ids = as_table(find_overlaps(docs, benchmark, seeds).select("doc_id"))
    candidates, clean_docs = split_by_bitmap_filter(
        docs.filter("doc_id IS NOT NULL"), id_hash(), contaminated_ids.select(id_hash())
    )
    return clean_docs.unionByName(
        candidates.join(contaminated_ids, "doc_id", "left_anti")
    )


def _build_tiles(
    texts: DataFrame,
    seeds: SpacedSeeds,
    seed_filter: BloomFilter | None = None,
    force_short_masks: bool = False,
) -> DataFrame:
    """Return the tiles in which a seed starts, each padded with one window of context.

    If ``seed_filter`` is given, only seeds that pass it count. Short masks apply to all texts when
    ``force_short_masks`` is set, and otherwise only to short texts when there is no filter.
    """

    def tile_batch(ids: np.ndarray, batch: pa.Array) -> list:
        words = split_normalized(batch)
        hashes = words.hashes()
        remaining = words.remaining()
        use_short_masks = force_short_masks | (
            (seed_filter is None) & seeds.is_short(words.counts)
        )
        masks = seeds.masks + (seeds.short_masks if use_short_masks.any() else ())
        mask_hits = []
        for mask_idx, mask_positions in enumerate(_mask_positions(masks)):
            keys = hash_windows(hashes, mask_positions)
            word_idx = (
                np.arange(len(keys))
                if seed_filter is None
                else seed_filter.select(keys)
            )
            word_idx = word_idx[remaining[word_idx] > mask_positions[-1]]
            if mask_idx >= len(seeds.masks):
                word_idx = word_idx[
                    use_short_masks[
                        np.searchsorted(words.offsets, word_idx, side="right") - 1
                    ]
                ]
            mask_hits.append((word_idx, keys[word_idx].view(np.int64)))
        word_idx, keys = np.concatenate(mask_hits, axis=1)
        word_idx, keys = np.sort(word_idx), keys[np.argsort(word_idx)]

        text_idx = np.searchsorted(words.offsets, word_idx, side="right") - 1
        position = word_idx - words.offsets[text_idx]
        first_hits = np.flatnonzero(
            np.diff(word_idx - position % _TILE_WORDS, prepend=-1)
        )
        text_idx = text_idx[first_hits]
        tile_start = position[first_hits] // _TILE_WORDS * _TILE_WORDS
        start = np.maximum(tile_start - seeds.window, 0)
        sizes = (
            np.minimum(tile_start + _TILE_WORDS + seeds.window, words.counts[text_idx])
            - start
        )
        context = hashes[concat_ranges(words.offsets[text_idx] + start, sizes)].view(
            np.int64
        )
        hits = pa.StructArray.from_arrays([keys, position], ["seed", "at"])
        return [
            ids[text_idx],
            start,
            words.counts[text_idx],
            to_list_array(context, lengths_to_offsets(sizes)),
            to_list_array(hits, np.append(first_hits, len(word_idx))),
        ]

    schema = "id long, start long, length long, words array<long>"
    return map_texts(
        texts, tile_batch, f"{schema}, seeds array<struct<seed: long, at: long>>"
    )


def _explode_seeds(tiles: DataFrame) -> DataFrame:
    return tiles.select("id", "start", inline("seeds"))


def _verify_overlap_spans(aligned: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Return the longest spans (``first``, ``end``) of aligned tiles that qualify as overlaps."""
    start = col("start")
    item_start = col("item_start") + col("diagonal")
    low = greatest(start, item_start)
    high = least(start + size("words"), item_start + size("item_words"))
    mismatches = F.filter(
        sequence(low, high - 1),
        lambda pos: col("words")[pos - start] != col("item_words")[pos - item_start],
    )
    with_boundaries = aligned.withColumn(
        "fences", concat(array(low - 1), mismatches, array(high))
    )

    boundaries = col("fences")
    item_length = col("item_length")
    max_mismatches = (
        when(item_length >= seeds.window, seeds.substitutions)
        .when(seeds.is_short(item_length), seeds.short_substitutions)
        .otherwise(0)
    )
    spans = transform(
        boundaries,
        lambda boundary, index: struct(
            (boundary + 1).alias("first"),
            boundaries[least(index + max_mismatches + 1, size(boundaries) - 1)].alias(
                "end"
            ),
        ),
    )
    candidates = with_boundaries.select(
        "id", "item_id", "diagonal", "item_length", inline(spans)
    )
    return candidates.filter(
        col("end") - col("first") >= least(item_length, lit(seeds.window))
    )
