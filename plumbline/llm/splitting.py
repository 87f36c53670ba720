"""Pre-tokenization: split texts into the pieces within which a tokenizer applies merges."""

import sys

import numpy as np
import pyarrow as pa
import regex

from plumbline.llm.arrays import flatten_text_bytes, to_list_array

# The pre-tokenization regex of GPT-2 and derived vocabularies, and the contractions it splits off.
GPT2_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


class PatternSplitter:
    """Splits each text into the matches of an arbitrary regex."""

    def __init__(self, pattern: str):
        self._pattern = regex.compile(pattern)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(
            map(self._pattern.findall, texts.to_pylist()), pa.list_(pa.binary())
        )


class Gpt2Splitter:
    """A vectorized ``GPT2_PATTERN`` splitter that avoids creating a Python object per match."""

    def __init__(self):
        code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
        all_chars = code_points.tobytes().decode("utf-32-le", "surrogatepass")
        self._kinds = np.full(len(all_chars), _OTHER, np.uint8)
        for char_class, pattern in {
            _LETTER: r"\p{L}+",
            _NUMBER: r"\p{N}+",
            _SPACE: r"\s+",
        }.items():
            for match in regex.finditer(pattern, all_chars):
                self._kinds[match.start() : match.end()] = char_class

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = flatten_text_bytes(texts)
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        char_offsets = np.flatnonzero(np.append(data >> 6 != 0b10, True))
        is_text_start = np.zeros(len(char_offsets), bool)
        is_text_start[np.searchsorted(char_offsets, offsets)] = True

        piece_offsets = char_offsets[
            self._begins_piece(code_points, is_text_start)
        ].astype(np.int32)
        buffers = [None, pa.py_buffer(piece_offsets), pa.py_buffer(data)]
        pieces = pa.Array.from_buffers(pa.binary(), len(piece_offsets) - 1, buffers)
        return to_list_array(pieces, np.searchsorted(piece_offsets, offsets))

    def _begins_piece(
        self, code_points: np.ndarray, is_text_start: np.ndarray
    ) -> np.ndarray:
        """Flag piece starts: character class changes and the last character of a whitespace run."""
        char_classes = self._kinds[code_points]
        is_piece_start = is_text_start.copy()
        class_changes = (char_classes[:-1] != char_classes[1:]) & ~is_text_start[1:-1]
        is_piece_start[:-2] |= class_changes & (char_classes[:-1] == _SPACE)
        is_piece_start[1:-1] |= class_changes & (code_points[:-1] != ord(" "))

        apostrophes = np.flatnonzero(is_piece_start[:-1] & (code_points == ord("'")))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, start=1):
                matches = matches[~is_text_start[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(letter)]
            is_piece_start[matches + 1], is_piece_start[matches + 1 + len(suffix)] = (
                False,
                True,
            )
        return is_piece_start
