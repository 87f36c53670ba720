"""The gap-weighted subsequence kernel (Lodhi et al., 2002) and an SVM built on it.

String similarity is measured by shared subsequences, each discounted for every byte it skips. An
inserted or deleted character therefore weakens a match instead of breaking it. Subsequences with
large gaps contribute little and are pruned, which keeps the features few enough to enumerate.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa

from plumbline.llm.arrays import (
    HashTable,
    flatten_text_bytes,
    lengths_to_offsets,
    concat_ranges,
    row_indices,
)

ORDERS = (2, 3, 4)
MAX_SKIPPED = 2
DECAY = 0.7

# Pads both ends of each string, so that prefixes and suffixes get their own features.
_BOUNDARY_BYTE = ord(" ")
_SKIP_BITS = np.uint64(MAX_SKIPPED.bit_length())
_STRING_BATCH_SIZE = 256
_MAX_NEWTON_STEPS = 30
_PATTERNS = [
    (0, *offsets)
    for order in ORDERS
    for offsets in combinations(range(1, order + MAX_SKIPPED), order - 1)
]


def iter_subsequence_features(strings: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield L2-normalized sparse feature vectors for the non-empty strings, in batches.

    Each batch holds the string indices and, per feature, its row in the batch, code and weight.
    """
    data, offsets = flatten_text_bytes(strings)
    lengths = np.diff(offsets)
    discounts = DECAY ** np.arange(MAX_SKIPPED + 1)
    for length in np.unique(lengths[lengths > 0]):
        same_length = np.flatnonzero(lengths == length)
        for indices in np.array_split(
            same_length, -(-len(same_length) // _STRING_BATCH_SIZE)
        ):
            byte_matrix = np.full((length + 2, len(indices)), _BOUNDARY_BYTE, np.uint64)
            byte_matrix[1:-1] = data[offsets[indices] + np.arange(length)[:, None]]
            encoded = _encode_subsequences(byte_matrix)
            codes = encoded >> _SKIP_BITS
            is_first = np.ones(encoded.shape, bool)
            is_first[:, 1:] = codes[:, 1:] != codes[:, :-1]

            n_skipped = (encoded - (codes << _SKIP_BITS)).view(np.int64)
            weights = np.bincount(np.cumsum(is_first) - 1, discounts[n_skipped.ravel()])
            rows = np.repeat(np.arange(len(indices)), is_first.sum(axis=1))
            weights /= np.sqrt(np.bincount(rows, weights**2))[rows]
            yield indices, rows, codes[is_first], weights


def _encode_subsequences(byte_matrix: np.ndarray) -> np.ndarray:
    """Bit-pack each subsequence's bytes and skip count. Return one sorted row per input column."""
    encoded = []
    for pattern in _PATTERNS:
        if (n_starts := len(byte_matrix) - pattern[-1]) > 0:
            code = byte_matrix[:n_starts]
            for offset in pattern[1:]:
                code = code << np.uint64(8) | byte_matrix[offset : offset + n_starts]
            encoded.append(
                code << _SKIP_BITS | np.uint64(pattern[-1] + 1 - len(pattern))
            )
    return np.sort(np.ascontiguousarray(np.vstack(encoded).T), axis=1)


class KernelMachine:
    """A kernel SVM whose weighted sum over landmarks is collapsed to one weight per subsequence."""

    def __init__(self, codes: np.ndarray, weights: np.ndarray, bias: float):
        self.codes = np.asarray(codes, np.uint64)
        self.weights = np.asarray(weights, np.float32)
        self.bias, self._weight_of = float(bias), HashTable(self.codes, self.weights, 0)

    def margins(self, strings: pa.Array) -> np.ndarray:
        """Return each string's decision value. The cost is independent of the landmark count."""
        margins = np.full(len(strings), self.bias)
        for indices, rows, codes, weights in iter_subsequence_features(strings):
            margins[indices] += np.bincount(rows, weights * self._weight_of[codes])
        return margins


class Landmarks:
    """Landmark strings for a Nystroem approximation of the kernel (Williams and Seeger, 2001)."""

    def __init__(self, strings: pa.Array):
        batches = [
            (indices[rows], *rest)
            for indices, rows, *rest in iter_subsequence_features(strings)
        ]
        rows, codes, weights = map(np.concatenate, zip(*batches))
        order = np.argsort(codes, kind="stable")
        self._size = len(strings)
        self._owners = rows[order]
        self._weights = weights[order]
        self._codes, self._counts = np.unique(codes, return_counts=True)
        self._features = HashTable(self._codes, np.arange(len(self._codes)), -1)

        eigvals, eigvecs = np.linalg.eigh(self.kernel(strings))
        self._whitening = eigvecs[:, eigvals > 1e-3] / np.sqrt(eigvals[eigvals > 1e-3])

    def kernel(self, strings: pa.Array) -> np.ndarray:
        """Return the kernel matrix between ``strings`` and the landmarks, with values in [0, 1]."""
        kernel = np.zeros((len(strings), self._size), np.float32)
        starts = lengths_to_offsets(self._counts)
        for indices, rows, codes, weights in iter_subsequence_features(strings):
            feature_ids = self._features[codes]
            is_shared = feature_ids >= 0
            shared_ids, columns = np.unique(feature_ids[is_shared], return_inverse=True)
            batch_matrix = np.zeros((len(indices), len(shared_ids)), np.float32)
            batch_matrix[rows[is_shared], columns] = weights[is_shared]
            landmark_matrix = np.zeros((len(shared_ids), self._size), np.float32)
            counts = self._counts[shared_ids]
            entries = concat_ranges(starts[shared_ids], counts)
            landmark_matrix[row_indices(counts), self._owners[entries]] = self._weights[
                entries
            ]
            kernel[indices] = batch_matrix @ landmark_matrix
        return kernel

    def fit(
        self, strings: pa.Array, signs: np.ndarray, costs: np.ndarray
    ) -> KernelMachine:
        """Fit an SVM on Nystroem features, minimizing squared hinge loss with Newton's method.

        ``signs`` are labels of 1 or -1. ``costs`` weight each string's loss against the L2 penalty.
        """
        features = np.pad(self.kernel(strings) @ self._whitening, [(0, 0), (0, 1)])
        features[:, -1], support = 1, np.ones(len(strings), bool)
        for _ in range(_MAX_NEWTON_STEPS):
            scaled = features[support]
            scale = np.sqrt(costs[support])
            scaled *= scale[:, None]
            hessian = scaled.T @ scaled + np.eye(features.shape[1])
            targets = (signs[support] * scale).astype(np.float32)
            solution = np.linalg.solve(hessian, scaled.T @ targets).astype(np.float32)
            prev_support = support
            support = signs * (features @ solution) < 1
            if np.array_equal(prev_support, support):
                break
        contributions = (self._whitening @ solution[:-1])[self._owners] * self._weights
        weights = np.add.reduceat(contributions, lengths_to_offsets(self._counts)[:-1])
        return KernelMachine(self._codes, weights, solution[-1])
