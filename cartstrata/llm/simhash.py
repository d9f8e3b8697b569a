"""SimHash with sparse projections: each block is a majority vote of a line's top-ranked words."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

from cartstrata.llm.arrays import (
    sizes_to_offsets,
    distinct,
    is_run_start,
    mix64,
    list_parent_indices,
    concat_ranges,
    generate_seeds,
    segment_sums,
)

BLOCKS = 32
BLOCK_BITS = 56

# Words are selected until they total this many bytes, or this fraction of a shorter line. A block
# built from just a few short words would collide across many unrelated lines.
_QUORUM_BYTES = 22
_QUORUM_RATIO = 0.45
_MIN_QUORUM = 10
_BLOCK_SEEDS = generate_seeds(BLOCKS) | np.uint64(1)
# A word's sort key is rank * _NUM_WORD_SIZES + size.
_NUM_WORD_SIZES = _QUORUM_BYTES // 2 + 1

# Batch sizes small enough for the ranks of all blocks to fit in the CPU cache.
_WORDS_PER_HASH = 1 << 10
_WORDS_PER_SORT = 1 << 12
_LINES_PER_BATCH = 1 << 10

# A 19-comparator sorting network for eight values.
_TOP_K = 8
_SORTING_NETWORK = (
    *((0, 2), (1, 3), (4, 6), (5, 7), (0, 4), (1, 5), (2, 6), (3, 7), (0, 1), (2, 3)),
    *((4, 5), (6, 7), (2, 4), (3, 5), (1, 4), (3, 6), (1, 2), (3, 4), (5, 6)),
)
# A 12-comparator bitonic merge network (Batcher, 1968).
_MERGE_NETWORK = tuple(
    (low, low + step) for step in (4, 2, 1) for low in range(8) if not low & step
)


def simhash(
    hashes: np.ndarray, sizes: np.ndarray, line_offsets: np.ndarray
) -> np.ndarray:
    """Compute each line's block hashes from its distinct words, with the block index in the top bits.

    A word's rank is a hash divided by its size, so it is selected roughly in proportion to its edit
    cost. The eight smallest 32-bit ranks resolve most blocks. The rest fall back to ranking all
    words in 64 bits.
    """
    num_lines = len(line_offsets) - 1
    if not num_lines:
        return np.empty((0, BLOCKS), np.int64)
    packed = hashes >> np.uint64(32) << np.uint64(8) | np.minimum(sizes, 255).view(
        np.uint64
    )
    vocabulary, ids, offsets = _distinct_words(packed, line_offsets)
    # Cap sizes so one long word cannot reach the quorum, or all lines containing it would collide.
    words = mix64(vocabulary)
    sizes = np.minimum(vocabulary.astype(np.uint8), _QUORUM_BYTES // 2)
    counts = np.diff(offsets)
    totals = segment_sums(sizes.astype(np.int64).take(ids), offsets)
    quorum = (
        np.ceil(_QUORUM_RATIO * totals)
        .astype(np.int64)
        .clip(_MIN_QUORUM, _QUORUM_BYTES)
    )
    quorum = np.minimum(quorum, totals).astype(np.int16)

    blocks = np.empty((num_lines, BLOCKS), np.uint64)
    is_unresolved = np.empty((num_lines, BLOCKS), bool)
    rank_table = _build_compact_rank_table(words, sizes)
    order = np.argsort(counts)
    for batch in np.array_split(order, -(-num_lines // _LINES_PER_BATCH)):
        ranks = _select_top_k_ranks(rank_table, ids, offsets[batch], counts[batch])
        results = _compute_block_hashes(
            ranks, quorum[batch].repeat(BLOCKS), np.tile(_BLOCK_SEEDS, len(batch))
        )
        blocks[batch], is_unresolved[batch] = (
            result.reshape(-1, BLOCKS) for result in results
        )

    unresolved = np.flatnonzero(is_unresolved)
    batch_ids = np.cumsum(counts[unresolved // BLOCKS]) // (BLOCKS * _WORDS_PER_SORT)
    for batch in np.split(unresolved, np.flatnonzero(is_run_start(batch_ids)))[1:]:
        line = batch // BLOCKS
        seed = _BLOCK_SEEDS[batch % BLOCKS]
        word_ids = ids[concat_ranges(offsets[line], counts[line])]
        ranks = _wide_ranks(
            words[word_ids] * seed.repeat(counts[line]), sizes[word_ids], counts[line]
        )
        blocks.put(batch, _compute_block_hashes(ranks, quorum[line], seed)[0])
    return (
        blocks.view(np.int64) & (1 << BLOCK_BITS) - 1 | np.arange(BLOCKS) << BLOCK_BITS
    )


def _distinct_words(
    words: np.ndarray, line_offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the vocabulary, each line's distinct word ids, and per-line offsets into those ids."""
    encoded = pa.array(words).dictionary_encode()
    base_keys = len(encoded.dictionary) * np.arange(len(line_offsets))
    base_keys = base_keys.astype(np.min_scalar_type(base_keys[-1]))
    indices = encoded.indices.to_numpy().astype(base_keys.dtype)
    keys = distinct(base_keys[:-1].repeat(np.diff(line_offsets)) + indices)
    offsets = np.searchsorted(keys, base_keys)
    ids = (keys - base_keys[:-1].repeat(np.diff(offsets))).astype(np.int64)
    return encoded.dictionary.to_numpy(), ids, offsets


def _rank_ceiling(dtype: type) -> np.unsignedinteger:
    """Return the bound below which ranks are exact, with headroom for one step of any word's scale."""
    return dtype(np.iinfo(dtype).max - 512 * _NUM_WORD_SIZES)


def _build_compact_rank_table(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute each word's rank per block, clamped just above the ceiling. The last row is padding."""
    sizes = sizes.astype(np.uint32)
    scale = _NUM_WORD_SIZES * (256 // sizes)
    max_ranks = _rank_ceiling(np.uint32) // scale + 1
    rank_table = np.empty((len(words) + 1, BLOCKS), np.uint32)
    rank_table[-1] = _rank_ceiling(np.uint32)
    for start in range(0, len(words), _WORDS_PER_HASH):
        batch = slice(start, start + _WORDS_PER_HASH)
        hashes = _BLOCK_SEEDS[:, None] * words[batch]
        hashes >>= np.uint64(40)
        ranks = hashes.astype(np.uint32)
        np.minimum(ranks, max_ranks[batch], out=ranks)
        ranks *= scale[batch]
        ranks += sizes[batch]
        rank_table[:-1][batch] = ranks.T
    return rank_table


def _select_top_k_ranks(
    rank_table: np.ndarray, ids: np.ndarray, starts: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return the k smallest ranks, one column per (line, block). ``counts`` must be ascending."""
    top_ranks = np.empty((_TOP_K, len(counts), BLOCKS), np.uint32)
    is_batch_start = is_run_start(np.cumsum(counts) // _WORDS_PER_SORT) | is_run_start(
        np.frexp(counts - 1 | 7)[1]
    )
    for low, high in pairwise([*np.flatnonzero(is_batch_start), len(counts)]):
        positions = np.arange(-(-counts[high - 1] // _TOP_K) * _TOP_K).reshape(
            _TOP_K, -1, 1
        )
        word_ids = ids.take(starts[low:high] + positions, mode="clip")
        ranks = rank_table.take(
            np.where(positions < counts[low:high], word_ids, -1), axis=0
        )
        top_ranks[:, low:high] = _select_smallest_eight(ranks)
    return top_ranks.reshape(_TOP_K, -1)


def _select_smallest_eight(runs: np.ndarray) -> np.ndarray:
    """Sort and merge runs of eight to get the smallest eight over the first two axes, in order."""
    rows, scratch = list(runs), np.empty_like(runs[0])
    network = _SORTING_NETWORK
    while True:
        for low, high in network:
            np.minimum(rows[low], rows[high], out=scratch)
            np.maximum(rows[low], rows[high], out=rows[high])
            rows[low], scratch = scratch, rows[low]
        if len(scratch) == 1:
            return np.concatenate(rows)
        num_pairs, num_runs = len(scratch) // 2, (len(scratch) + 1) // 2
        for row, opposite in zip(rows, reversed(rows)):
            np.minimum(row[:num_pairs], opposite[num_runs:], out=row[:num_pairs])
        rows, scratch, network = (
            [row[:num_runs] for row in rows],
            scratch[:num_runs],
            _MERGE_NETWORK,
        )


def _wide_ranks(
    hashes: np.ndarray, sizes: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return enough exact, sorted ranks for any quorum, one column per list of ``counts`` words."""
    sizes = sizes.astype(np.uint64)
    shift = np.uint64(40)
    offsets = sizes_to_offsets(counts)
    list_keys = list_parent_indices(offsets).view(np.uint64) << shift
    ranks = (
        np.sort(
            list_keys | (hashes >> shift) * (256 // sizes) * _NUM_WORD_SIZES + sizes
        )
        ^ list_keys
    )
    positions = np.arange(min(counts.max(), _QUORUM_BYTES))
    return ranks.take(offsets[:-1] + positions[:, None], mode="clip")


def _compute_block_hashes(
    ranks: np.ndarray, quorum: np.ndarray, seed: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each column's block hash, and whether it missed the quorum below the rank ceiling."""
    dtype = ranks.dtype.type
    bytes_needed = quorum.copy()
    word_counts = np.zeros(len(quorum), np.int8)
    for row in ranks:
        if not (is_needed := bytes_needed > 0).any():
            break
        word_counts += is_needed.view(np.int8)
        bytes_needed -= (
            row - row // dtype(_NUM_WORD_SIZES) * dtype(_NUM_WORD_SIZES)
        ).astype(np.int16)
    block_hashes = np.empty(len(quorum), np.uint64)
    is_unresolved = bytes_needed > 0
    for num_words in range(word_counts.min(), word_counts.max() + 1):
        columns = np.flatnonzero(word_counts == num_words)
        top_ranks, salt = ranks[:num_words].take(columns, axis=1), seed.take(columns)
        is_unresolved[columns[top_ranks[-1] >= _rank_ceiling(dtype)]] = True
        # Each vote is a hash of rank * 256 + size.
        votes = (top_ranks // dtype(_NUM_WORD_SIZES)).astype(np.uint64)
        votes *= np.uint64(256 - _NUM_WORD_SIZES)
        votes += top_ranks
        block_hashes[columns] = _bitwise_majority(
            [mix64(vote ^ salt) for vote in votes]
        )
    return block_hashes, is_unresolved


def _bitwise_majority(votes: list[np.ndarray]) -> np.ndarray:
    """Return the bitwise majority of 64-bit votes, using one bitmask per vote count reached.

    A hash of all the votes breaks ties; otherwise the second of two votes would have no effect.
    """
    if len(votes) % 2 == 0:
        votes = [*votes, mix64(sum(votes))]
    majority = len(votes) // 2 + 1
    count_masks = np.zeros((majority + 1, len(votes[0])), np.uint64)
    count_masks[0] = ~count_masks[0]
    for num_votes, vote in enumerate(votes, start=1):
        # Skip counts that are too low to still reach a majority.
        low = max(0, num_votes - majority)
        high = min(num_votes, majority)
        count_masks[low + 1 : high + 1] |= count_masks[low:high] & vote
    return count_masks[-1]
