"""Extract candidate word spans, including words split up by spaces or punctuation."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from plumbline.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    row_indices,
    row_sums,
)
from plumbline.llm.words import PUNCTUATION, WordSpans, hash_spans, split_normalized

# Longer spans are split into sliding windows of this many bytes with 50% overlap.
FRAGMENT_BYTES = 32


@dataclass(frozen=True)
class Fragments:
    """Byte spans of ``words.data``, where ``word`` is the index of each span's first word."""

    words: WordSpans
    word: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Fragments":
        """Extract words, runs of single letters and runs of words separated only by punctuation."""
        words = split_normalized(texts)
        data = words.data
        starts = words.starts
        ends = words.starts + words.lengths
        is_letter = words.lengths == 1 + (data[starts] >= 0xC0)
        is_punct_gap = (data[ends[:-1]] == PUNCTUATION) & (
            data[starts[1:] - 1] == PUNCTUATION
        )
        joins_next = (is_letter[:-1] & is_letter[1:] | is_punct_gap) & (
            words.remaining()[:-1] > 1
        )
        run_bounds = np.flatnonzero(np.diff(joins_next, prepend=False, append=False))
        word_idx = np.arange(len(starts))
        return cls.between(
            words,
            np.append(word_idx, run_bounds[::2]),
            np.append(word_idx, run_bounds[1::2]),
        )

    @classmethod
    def between(
        cls, words: WordSpans, first: np.ndarray, last: np.ndarray
    ) -> "Fragments":
        """Build spans from word ``first`` through ``last``, splitting long ones into windows."""
        starts = words.starts[first]
        lengths = words.starts[last] + words.lengths[last] - starts
        long_idx = np.flatnonzero(lengths > FRAGMENT_BYTES)
        stride = FRAGMENT_BYTES // 2
        extra_windows = (lengths[long_idx] - 1) // stride - 1
        long_idx = np.repeat(long_idx, extra_windows)
        offsets = stride * concat_ranges(1, extra_windows)
        lengths = np.minimum(
            np.append(lengths, lengths[long_idx] - offsets), FRAGMENT_BYTES
        )
        starts = np.append(starts, starts[long_idx] + offsets)
        return cls(words, np.append(first, first[long_idx]), starts, lengths)

    @property
    def text(self) -> np.ndarray:
        """The index of the text containing each fragment."""
        return row_indices(self.words.counts)[self.word]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each fragment."""
        return hash_spans(self.words.data, self.starts, self.lengths)

    def strings(self, indices: np.ndarray) -> pa.Array:
        """Return the fragments at ``indices`` with separators removed."""
        data = self.words.data[
            concat_ranges(self.starts[indices], self.lengths[indices])
        ]
        is_word_byte = data < PUNCTUATION
        offsets = lengths_to_offsets(
            row_sums(is_word_byte, lengths_to_offsets(self.lengths[indices]))
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data[is_word_byte])]
        return pa.Array.from_buffers(pa.large_binary(), len(indices), buffers)
