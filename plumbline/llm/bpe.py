"""Byte-level BPE encoding and decoding using the ranks from a ``.tiktoken`` file.

Each slice of texts is pre-tokenized, and its distinct pieces are bucketed by length into padded
matrices. On each iteration, every row merges its leftmost lowest-rank pair and shifts the remaining
tokens left. Rows with no merges left are removed from the working set.
"""

import base64
import hashlib
import heapq
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from plumbline.functions.columns import ColumnOrName, as_column
from plumbline.llm.arrays import (
    HashTable,
    flatten_text_bytes,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
)
from plumbline.llm.batches import SLICE_BYTES, apply_to_texts
from plumbline.llm.splitting import Gpt2Splitter

# A pre-tokenizer that splits each text into a list of pieces.
Splitter = Callable[[pa.Array], pa.ListArray]

# Merging a row is quadratic in its width. Longer pieces use an equivalent heap-based algorithm.
MAX_ROW_BYTES = 512

_WIDTHS = (4, 6, 8, 10, 12, 16, 24, 32, 64, 128, 256, MAX_ROW_BYTES)
# Sentinel used both as row padding and as the rank of a pair that cannot be merged.
_NO_MERGE = np.iinfo(np.int32).max
_DIGEST_TYPE = pa.struct(
    {"n_tokens": "int64", "ids_sha256": "string", "decoded_sha256": "string"}
)


class Tokenizer:
    """A byte-level BPE tokenizer in which each token's id is also its merge rank.

    Uses GPT-2 pre-tokenization unless a custom ``splitter`` is provided.
    """

    def __init__(self, ranks: Mapping[bytes, int], splitter: Splitter | None = None):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("the vocabulary needs a token for every single byte")
        self._split = splitter or Gpt2Splitter()
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)], pa.binary()
        )
        merges = [
            (ranks[token[:i]], ranks[token[i:]], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        ]
        left, right, merged = np.array(merges, np.int32).reshape(-1, 3).T
        self._merges = HashTable(_pack_pair_keys(left, right), merged, _NO_MERGE)
        # Built lazily in the tasks that need it, to avoid serializing it with every task.
        self._ranks: dict[bytes, int] = {}

    @classmethod
    def from_file(cls, path: str, splitter: Splitter | None = None) -> "Tokenizer":
        """Load a file with one base64 token and rank per line. Executors do not need the file."""
        with open(path, "rb") as file:
            entries = [line.split() for line in file if line.strip()]
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, splitter
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. Special token strings are treated as ordinary text."""
        pretokenized = self._split(texts)
        pieces = pretokenized.values.dictionary_encode()
        ids, counts = self._encode_pieces(pieces.dictionary)
        indices = pieces.indices.to_numpy()
        offsets = lengths_to_offsets(counts[indices])[pretokenized.offsets.to_numpy()]
        return to_list_array(
            ids[concat_ranges(lengths_to_offsets(counts)[indices], counts[indices])],
            offsets,
        )

    def encode_verified(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts, raising ``ValueError`` if the ids do not decode back to the exact input."""
        ids = self.encode(texts)
        if not self.decode(ids).equals(texts.cast(pa.binary())):
            raise ValueError("the ids of a text do not decode to that text")
        return ids

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes. Null lists and lists with unknown ids return null."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._tokens)))
        )
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        return pc.if_else(
            ids.is_valid(), pc.binary_join(to_list_array(tokens, offsets), b""), None
        )

    def _encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-piece counts, merging in place in a per-byte id buffer."""
        data, offsets = flatten_text_bytes(pieces)
        ids = self._byte_ids[data]
        starts = offsets[:-1]
        lengths = np.diff(offsets)

        # A piece in the vocabulary maps directly to its id, even if no merge sequence produces it.
        piece_ids = pc.index_in(pieces, self._tokens).fill_null(_NO_MERGE).to_numpy()
        is_token = piece_ids != _NO_MERGE
        ids[np.repeat(is_token, lengths)] = _NO_MERGE
        ids[starts[is_token]] = piece_ids[is_token]

        starts = starts[~is_token]
        lengths = lengths[~is_token]
        buckets = np.searchsorted(_WIDTHS, lengths)
        is_long = lengths > MAX_ROW_BYTES
        for bucket in np.unique(buckets[~is_long]):
            in_bucket = buckets == bucket
            width = _WIDTHS[bucket]
            byte_indices = concat_ranges(starts[in_bucket], lengths[in_bucket])
            valid_mask = np.arange(width) < lengths[in_bucket, None]
            matrix = np.full(valid_mask.shape, _NO_MERGE, np.int32)
            matrix[valid_mask] = ids[byte_indices]
            ids[byte_indices] = self._merge_rows(matrix)[valid_mask]
        for start, length in zip(starts[is_long], lengths[is_long]):
            ids[start : start + length] = self._merge_long(
                data[start : start + length].tobytes()
            )
        return ids[ids != _NO_MERGE], row_sums(ids != _NO_MERGE, offsets)

    def _merge_rows(self, matrix: np.ndarray) -> np.ndarray:
        """Apply BPE merges to each padded row until no mergeable pair remains."""
        result, source_rows = np.full_like(matrix, _NO_MERGE), np.arange(len(matrix))
        ids = np.pad(matrix, [(0, 0), (1, 1)], constant_values=_NO_MERGE)
        ranks = self._rank(ids[:, :-1], ids[:, 1:])
        while len(ids):
            pos = ranks.argmin(axis=1)
            merged = ranks[np.arange(len(ids)), pos]
            active = merged != _NO_MERGE
            result[source_rows[~active], : ids.shape[1] - 2] = ids[~active, 1:-1]
            ids, ranks, source_rows, pos, merged = (
                x[active] for x in (ids, ranks, source_rows, pos, merged)
            )

            in_prefix = np.arange(ranks.shape[1]) < pos[:, None]
            ids = np.where(in_prefix, ids[:, :-1], ids[:, 1:])
            ranks = np.where(in_prefix[:, :-1], ranks[:, :-1], ranks[:, 1:])
            rows = np.arange(len(ids))
            ids[rows, pos] = merged
            ranks[rows, pos - 1] = self._rank(ids[rows, pos - 1], merged)
            ranks[rows, pos] = self._rank(merged, ids[rows, pos + 1])
        return result

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._merges[_pack_pair_keys(left, right).ravel()].reshape(left.shape)

    def _merge_long(self, piece: bytes) -> list[int]:
        """Merge using a heap. Return each token's id at its start byte, with padding elsewhere."""
        if not self._ranks:
            self._ranks = {
                token: rank for rank, token in enumerate(self._tokens.to_pylist())
            }
        size = len(piece)
        ids = self._byte_ids[np.frombuffer(piece, np.uint8)].tolist()
        next_pos = list(range(1, size + 2))
        prev_pos = list(range(-1, size))
        heap = []

        def push_candidate(start: int) -> None:
            if start >= 0 and next_pos[start] < size:
                end = next_pos[next_pos[start]]
                if (rank := self._ranks.get(piece[start:end])) is not None:
                    heapq.heappush(heap, (rank, start, end))

        for start in range(size):
            push_candidate(start)
        while heap:
            rank, start, end = heapq.heappop(heap)
            if ids[start] != _NO_MERGE and next_pos[next_pos[start]] == end:
                ids[start], ids[next_pos[start]] = rank, _NO_MERGE
                next_pos[start], prev_pos[end] = end, start
                push_candidate(prev_pos[start])
                push_candidate(start)
        return ids


def encode_text(
    text: ColumnOrName, tokenizer: Tokenizer, verify: bool = False
) -> Column:
    """Encode text of any length as an array of token ids, which is empty for null or empty text.

    Rows are encoded independently, so duplicates, extra columns and empty tables need no special
    handling. With ``verify``, the task also decodes the ids and fails if the round trip is lossy.
    """
    encode = tokenizer.encode_verified if verify else tokenizer.encode
    # Each distinct piece is merged once per slice, so larger slices avoid repeated work.
    return apply_to_texts(encode, text, "array<int>", slice_bytes=4 * SLICE_BYTES)


def decode_tokens(token_ids: ColumnOrName, tokenizer: Tokenizer) -> Column:
    """Decode an array of token ids to bytes. Return null if it is null or has an unknown id."""

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(tokenizer.decode, batches)

    return arrow_udf(decode_batches, "binary")(as_column(token_ids))


def digest_tokens(token_ids: ColumnOrName, tokenizer: Tokenizer) -> Column:
    """Return an audit struct with ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``.

    Ids are hashed as little-endian uint32. The result is null wherever ``decode_tokens`` returns
    null. When applied directly to ``encode_text``, both UDFs run in the same Python worker.
    """

    def digest_row(ids: pa.ListScalar, decoded: bytes) -> tuple[int, str, str]:
        packed = ids.values.to_numpy().astype("<u4")
        return (
            len(ids),
            hashlib.sha256(packed).hexdigest(),
            hashlib.sha256(decoded).hexdigest(),
        )

    def digest_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = zip(batch, tokenizer.decode(batch).to_pylist())
            digests = [
                None if decoded is None else digest_row(ids, decoded)
                for ids, decoded in rows
            ]
            yield pa.array(digests, _DIGEST_TYPE)

    return arrow_udf(digest_batches, from_arrow_type(_DIGEST_TYPE))(
        as_column(token_ids)
    )


def _pack_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)
