"""Shingle sets and their fast similarity sketches (Dahlgaard, Knudsen and Thorup, 2017)."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from plumbline.llm.arrays import (
    hash_windows,
    mix,
    lengths_to_offsets,
    concat_ranges,
    unique_per_row,
    row_sums,
    generate_salts,
)
from plumbline.llm.words import split_at_spaces

EMPTY_BIN = np.iinfo(np.uint64).max

_ROUND_BITS = np.uint64(16)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's distinct ``width``-word shingles, and per-text offsets.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text shorter than ``width`` words
    produces one shingle, and a text with no words produces none.
    """
    words = split_at_spaces(pc.ascii_lower(texts))
    counts = words.counts
    # Zero-pad each text to complete short shingles and keep them from spanning two texts.
    starts = lengths_to_offsets(counts + width)
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], counts)] = words.hashes()
    n_shingles = np.maximum(counts - width + 1, counts > 0)
    shingles = hash_windows(padded, range(width))[
        concat_ranges(starts[:-1], n_shingles)
    ]
    return unique_per_row(shingles, lengths_to_offsets(n_shingles))


def set_fingerprints(elements: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """Return an order-independent 128-bit fingerprint of each set."""
    halves = np.column_stack(
        [row_sums(elements, offsets), row_sums(mix(elements), offsets)]
    )
    return [row.tobytes() for row in halves]


def similarity_sketches(
    elements: np.ndarray, offsets: np.ndarray, size: int
) -> np.ndarray:
    """Sketch each set into ``size`` bins. The fraction of equal bins estimates Jaccard similarity.

    Each round hashes every element to a bin and a value. A bin keeps the minimum value from the
    earliest round that hit it, so a sketch is final once no bin is empty, which takes one round
    for large sets. Round ``size + j`` maps all elements to bin j, so even the smallest non-empty
    set fills every bin. The estimate is as concentrated as with independent MinHash functions.
    """
    counts = np.diff(offsets)
    sketches = np.full((len(counts), size), EMPTY_BIN, np.uint64)
    unfilled = np.flatnonzero(counts)
    seeds = generate_salts(2 * size)
    rounds_done = 0
    while len(unfilled):
        rounds = np.arange(rounds_done, min(max(1, 2 * rounds_done), 2 * size))[:, None]
        hashes = mix(
            elements[concat_ranges(offsets[unfilled], counts[unfilled])] ^ seeds[rounds]
        )
        bins = np.where(
            rounds < size, (hashes.view(np.int64) & 0xFFFF) * size >> 16, rounds - size
        )
        values = rounds.astype(np.uint64) << (64 - _ROUND_BITS) | hashes >> _ROUND_BITS
        flat_idx = np.repeat(unfilled * size, counts[unfilled]) + bins
        np.minimum.at(sketches.reshape(-1), flat_idx.ravel(), values.ravel())
        unfilled = unfilled[(sketches[unfilled] == EMPTY_BIN).any(axis=1)]
        rounds_done += len(rounds)
    return sketches


def band_keys(sketches: np.ndarray, n_bands: int) -> np.ndarray:
    """Return a signed 64-bit LSH key per sketch and band, salted to avoid cross-band collisions."""
    weighted = (sketches * generate_salts(sketches.shape[1])).reshape(
        len(sketches), n_bands, -1
    )
    return mix(weighted.sum(axis=2)).view(np.int64)
