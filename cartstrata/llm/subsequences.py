"""Vectorized pruning of text pairs by longest common subsequence (LCS).

Texts within ``k`` edits have a common subsequence that is at most ``k`` shorter than the longer
text and stays within a band of ``k`` diagonals. LCS is much cheaper than edit distance: each column
of its DP table is a bit vector, with zeros where the length increases (Crochemore et al., 2001).
Every approximation here can only overestimate the LCS, so no pair within its edit limit is pruned.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from cartstrata.llm.arrays import (
    sizes_to_offsets,
    is_run_start,
    concat_ranges,
    segment_sums,
)

# Characters per 64-bit word; the top bit is reserved for the carry.
_SPAN_BITS = 63
_SPAN_MASK = np.uint64((1 << _SPAN_BITS) - 1)
# Characters whose code points share the low five bits are treated as equal.
_ALPHABET_SIZE = 32
_POPCOUNT_TABLE = np.array([byte.bit_count() for byte in range(256)])
# A batch processes about this many words at once, and stops when too few pairs remain to pay off.
_LOT_WORDS = 1 << 13
_MIN_PAIRS = 6


def least_edits(
    longer: Sequence[str], shorter: Sequence[str], max_edits: np.ndarray
) -> np.ndarray:
    """Return a lower bound on each pair's edit distance, capped at ``max_edits + 1``."""
    batch_starts = np.flatnonzero(
        is_run_start(np.cumsum(max_edits // _SPAN_BITS + 2) // _LOT_WORDS)
    )
    unmatched = np.zeros(len(max_edits), np.int64)
    for batch in map(slice, batch_starts, [*batch_starts[1:], None]):
        unmatched[batch] = _count_unmatched_characters(
            longer[batch], shorter[batch], max_edits[batch]
        )
    return np.minimum(unmatched, max_edits + 1)


def _count_unmatched_characters(
    longer: Sequence[str], shorter: Sequence[str], max_edits: np.ndarray
) -> np.ndarray:
    """Scan the shorter texts span by span, pruning a pair once its count exceeds ``max_edits``."""
    text_ids: dict[str, int] = {}
    long_ids, short_ids = (
        np.array([text_ids.setdefault(text, len(text_ids)) for text in side])
        for side in (longer, shorter)
    )
    symbols, match_masks, span_offsets = _encode(list(text_ids))
    lengths = np.array(list(map(len, text_ids)))
    word_counts = np.diff(span_offsets)[long_ids]
    short_lengths = lengths[short_ids]
    length_diff = lengths[long_ids] - lengths[short_ids]
    band_above, band_below = (
        -(-((max_edits + sign * length_diff) // 2) // _SPAN_BITS) for sign in (-1, 1)
    )
    column_offsets = sizes_to_offsets(word_counts)
    columns = np.full(column_offsets[-1], _SPAN_MASK)

    unmatched = length_diff.copy()
    active = np.flatnonzero(length_diff <= max_edits)
    span = 0
    while len(active) >= _MIN_PAIRS:
        band_start = np.maximum(span - band_above[active], 0)
        band_size = (
            np.minimum(span + band_below[active] + 1, word_counts[active]) - band_start
        )
        cells = concat_ranges(column_offsets[active] + band_start, band_size)
        mask_offsets = _ALPHABET_SIZE * concat_ranges(
            span_offsets[long_ids[active]] + band_start, band_size
        )
        span_symbols = symbols[
            np.repeat(span_offsets[short_ids[active]] + span, band_size)
        ].T.copy()
        columns[cells] = _advance_bit_vectors(
            columns[cells],
            concat_ranges(0, band_size) > 0,
            match_masks,
            mask_offsets,
            span_symbols,
        )

        span += 1
        scanned = np.minimum(_SPAN_BITS * span, short_lengths[active])
        unmatched[active] = _count_set_bits(
            columns, column_offsets[active], scanned + length_diff[active]
        )
        active = active[
            (unmatched[active] <= max_edits[active]) & (scanned < short_lengths[active])
        ]
    return unmatched


def _encode(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each span's symbols, a match mask per (span, symbol), and per-text span offsets."""
    span_counts = [len(text) // _SPAN_BITS + 1 for text in texts]
    padded = "".join(
        text.ljust(_SPAN_BITS * count, "_") for text, count in zip(texts, span_counts)
    )
    codes = np.frombuffer(padded.encode("utf-32-le"), np.uint32).astype(np.uint8)
    symbols = (codes & _ALPHABET_SIZE - 1).reshape(-1, _SPAN_BITS)
    aligned = np.pad(symbols, ((0, 0), (0, 1)), constant_values=_ALPHABET_SIZE)
    match_masks = [
        np.packbits(aligned == symbol, bitorder="little").view("<u8")
        for symbol in range(_ALPHABET_SIZE)
    ]
    return symbols, np.stack(match_masks).T.ravel(), sizes_to_offsets(span_counts)


def _advance_bit_vectors(
    column: np.ndarray,
    takes_carry: np.ndarray,
    match_masks: np.ndarray,
    mask_offsets: np.ndarray,
    symbols: np.ndarray,
) -> np.ndarray:
    """Advance the LCS bit vectors by one step per row of ``symbols``.

    Words flagged in ``takes_carry`` receive the previous word's carry. A carry that would propagate
    through a whole word is dropped, which can only overestimate the LCS length.
    """
    # Shifting by 64 bits yields zero, so no carry propagates from one pair to the next.
    shifts = np.where(takes_carry[1:], _SPAN_BITS, 64).astype(np.uint64)
    total = np.empty_like(column)
    span_mask = np.array(_SPAN_MASK)
    prev_words = total[:-1]
    next_words = total[1:]
    batch_size = 1 + _LOT_WORDS // len(column)
    for start in range(0, len(symbols), batch_size):
        for matches in match_masks.take(
            mask_offsets + symbols[start : start + batch_size]
        ):
            matches &= column
            np.add(column, matches, total)
            next_words += prev_words >> shifts
            column ^= matches
            column |= total
            column &= span_mask
    return column


def _count_set_bits(
    words: np.ndarray, starts: np.ndarray, num_bits: np.ndarray
) -> np.ndarray:
    """Count the set bits among the first ``num_bits`` bits from each word offset in ``starts``."""
    word_counts = num_bits // _SPAN_BITS + 1
    selected = words[concat_ranges(starts, word_counts)]
    offsets = sizes_to_offsets(word_counts)
    selected[offsets[1:] - 1] &= ((1 << num_bits % _SPAN_BITS) - 1).astype(np.uint64)
    return segment_sums(_POPCOUNT_TABLE.take(selected.view(np.uint8)), 8 * offsets)
