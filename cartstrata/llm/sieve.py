"""A Bloom filter that drops most non-matching rows before the shuffle for an exact join."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, col, expr

# Fixed size of 32 MB. Beyond about 50 million keys it still works, but with more false positives.
_NUM_WORDS = 1 << 22
_BIT_SHIFTS = (22, 28, 34)
# The filter cannot distinguish keys that share this many low bits.
KEY_BITS = _BIT_SHIFTS[-1] + 6


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter. Keys must be pre-hashed; each sets three bits of one 64-bit word."""

    words: Broadcast

    @classmethod
    def of(cls, df: DataFrame, key: str) -> BloomFilter:
        mask = " | ".join(
            f"shiftleft(1L, int(shiftright({key}, {n}) & 63))" for n in _BIT_SHIFTS
        )
        word_masks = df.groupBy(col(key).bitwiseAND(_NUM_WORDS - 1)).agg(
            bit_or(expr(mask))
        )
        indices, values = (column.to_numpy() for column in word_masks.toArrow().columns)
        words = np.zeros(_NUM_WORDS, np.int64)
        words[indices] = values
        return cls(df.sparkSession.sparkContext.broadcast(words))

    def passes(self, keys: np.ndarray) -> np.ndarray:
        """Test each key for membership, with few false positives and no false negatives."""
        words = self.words.value.take(keys & (_NUM_WORDS - 1))
        is_match = (words >> (keys >> _BIT_SHIFTS[0] & 63) & 1).astype(bool)
        for shift in _BIT_SHIFTS[1:]:
            candidates = np.nonzero(is_match)
            is_match[candidates] = (
                words[candidates] >> (keys[candidates] >> shift & 63) & 1
            )
        return is_match
