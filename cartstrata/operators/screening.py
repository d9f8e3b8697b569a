"""Bloom filtering to rule out rows that cannot match a set of keys, without shuffling them.

The keys are added to a split-block Bloom filter: a broadcast table of at most ``BLOCKS`` rows,
about 8 MB regardless of the key count. It has no false negatives, and a later exact step handles
false positives. Beyond roughly ten million keys it stays correct but becomes less selective.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    xxhash64,
)

from cartstrata.functions.text import quoted

BLOCKS = 1 << 17

_BLOOM_WORDS = [f"_screen_word_{i}" for i in range(4)]
_BLOOM_BLOCK = "_screen_block"


def key_hash(key: Sequence[str]) -> Column:
    return xxhash64(*map(quoted, key))


def bloom_split(
    rows: DataFrame, keys_df: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches in ``keys_df`` and definite non-matches. Null-safe."""
    row_types, key_types = (
        [dtype for _, dtype in df.select(*key).dtypes] for df in (rows, keys_df)
    )
    if row_types != key_types:
        # Equal values of different types have different hashes.
        return rows, rows.limit(0)
    return bloom_split_by_hash(rows, keys_df.select(key_hash(key)), key)


def bloom_split_by_hash(
    rows: DataFrame, hashes_df: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split like :func:`bloom_split`, given a one-column DataFrame of :func:`key_hash` values."""
    block, masks = _bloom_positions(col("hash"))
    word_aggs = [bit_or(mask).alias(word) for word, mask in masks.items()]
    bloom_df = hashes_df.toDF("hash").groupBy(block.alias(_BLOOM_BLOCK)).agg(*word_aggs)

    block, masks = _bloom_positions(key_hash(key))
    bit_checks = (
        col(word).bitwiseAND(mask).eqNullSafe(mask) for word, mask in masks.items()
    )
    might_contain = reduce(and_, bit_checks)
    joined_df = rows.join(broadcast(bloom_df), block == col(_BLOOM_BLOCK), "left")
    return joined_df.where(might_contain).drop(
        _BLOOM_BLOCK, *_BLOOM_WORDS
    ), joined_df.where(~might_contain).drop(_BLOOM_BLOCK, *_BLOOM_WORDS)


def _bloom_positions(hash_col: Column) -> tuple[Column, dict[str, Column]]:
    """Return a hash's block index and its bit mask for each word of that block."""
    offsets = (
        shiftright(hash_col, shift).bitwiseAND(63).cast("int")
        for shift in range(32, 56, 6)
    )
    masks = (
        call_function("shiftleft", lit(1).cast("long"), offset) for offset in offsets
    )
    return hash_col.bitwiseAND(BLOCKS - 1), dict(zip(_BLOOM_WORDS, masks, strict=True))
