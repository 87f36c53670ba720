"""Vectorized word tokenization and hashing, without creating a Python object per word."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from plumbline.llm.arrays import (
    GOLDEN_GAMMA,
    flatten_text_bytes,
    mix,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
)

# Separators are replaced with these sentinel bytes, which never occur in valid UTF-8.
PUNCTUATION, SPACE = 0xFE, 0xFF

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def _make_separator_table(spaces: bytes, punctuation: bytes = b"") -> bytes:
    sentinels = [SPACE] * len(spaces) + [PUNCTUATION] * len(punctuation)
    return bytes.maketrans(spaces + punctuation, bytes(sentinels))


_WHITESPACE_TABLE = _make_separator_table(string.whitespace.encode())
_NON_WORD_TABLE = _make_separator_table(bytes(range(0x21)), string.punctuation.encode())


@dataclass(frozen=True)
class WordSpans:
    """The words of a batch of texts as spans of ``data``; ``offsets`` delimit each text's words."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.lengths)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self.starts))


def split_at_spaces(texts: pa.Array) -> WordSpans:
    """Split texts on ASCII whitespace, without normalization."""
    return _find_words(*_mark_separators(texts, _WHITESPACE_TABLE))


def split_normalized(texts: pa.Array) -> WordSpans:
    """Lowercase texts and split on whitespace and punctuation, including typographic marks."""
    data, offsets = _mark_separators(pc.utf8_lower(texts), _NON_WORD_TABLE)
    lead_idx = np.flatnonzero((data == 0xC2) | (data >> 1 == 0xE2 >> 1))
    # U+0080 to U+00BF take two bytes; U+2000 to U+203F and U+3000 to U+303F take three.
    two_byte = lead_idx[data[lead_idx] == 0xC2]
    three_byte = lead_idx[(data[lead_idx] > 0xC2) & (data[lead_idx + 1] == 0x80)]
    data[
        np.concatenate(
            [two_byte, two_byte + 1, three_byte, three_byte + 1, three_byte + 2]
        )
    ] = PUNCTUATION
    return _find_words(data, offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each full span, computed in 8-byte chunks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    chunks = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_chunks(pos: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix(
            (chunks[pos] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.view(np.uint64) * GOLDEN_GAMMA
        )

    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    n_tail_chunks = (lengths[long_spans] - 1) // 8
    span_idx = np.repeat(long_spans, n_tail_chunks)
    chunk_offsets = 8 * concat_ranges(1, n_tail_chunks)
    tail_hashes = hash_chunks(
        starts[span_idx] + chunk_offsets, lengths[span_idx] - chunk_offsets
    )
    hashes[long_spans] += row_sums(tail_hashes, lengths_to_offsets(n_tail_chunks))
    return hashes


def _mark_separators(
    texts: pa.Array, separator_table: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' bytes and offsets, with separators marked and ``SPACE`` around each text."""
    data, offsets = flatten_text_bytes(texts)
    data = np.frombuffer(data.tobytes().translate(separator_table), np.uint8)
    return np.insert(data, offsets, SPACE), offsets + np.arange(len(offsets))


def _find_words(data: np.ndarray, offsets: np.ndarray) -> WordSpans:
    in_word = data < PUNCTUATION
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = boundaries[::2] + 1
    return WordSpans(
        data,
        starts,
        boundaries[1::2] - boundaries[::2],
        np.searchsorted(starts, offsets),
    )
