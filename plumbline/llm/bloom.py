"""A size-limited Bloom filter for dropping non-matching hashes before a join."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, expr, shiftright, shiftrightunsigned

# Cap the filter at 32 MiB. Beyond that, extra keys only send more false positives to the join.
MAX_BITS = 2**28

_BITS_PER_KEY, _PROBES = 64, 4
_LOW_32_BITS_MASK = 2**32 - 1


@dataclass(frozen=True)
class BloomFilter:
    """An approximate set of 64-bit hashes, with false positives but no false negatives."""

    bits: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, key: Column) -> "BloomFilter":
        """Build a filter from the hashes in ``key``. Scans ``df`` twice."""
        n_bits = min(MAX_BITS, _BITS_PER_KEY << df.count().bit_length())
        low = key.bitwiseAND(_LOW_32_BITS_MASK)
        high = shiftrightunsigned(key, 32)
        probes = [(low + probe * high) % n_bits for probe in range(_PROBES)]
        words = (
            df.select(explode(array(*probes)).alias("bit"))
            .groupBy(shiftright("bit", 6).alias("word"))
            .agg(expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits"))
            .toArrow()
        )
        bits = np.zeros(n_bits // 64, "<i8")
        bits[words["word"].to_numpy()] = words["bits"].to_numpy()
        return cls(bits.view(np.uint8))

    def select(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be in the set."""
        hashes, indices = hashes.view(np.int64), np.arange(len(hashes))
        for probe in range(_PROBES):
            bit = (hashes + probe * (hashes >> 32)) & (8 * len(self.bits) - 1)
            hits = np.flatnonzero(self.bits[bit >> 3] >> (bit & 7).astype(np.uint8) & 1)
            hashes, indices = hashes[hits], indices[hits]
        return indices
