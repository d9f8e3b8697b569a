"""Exact edit distance threshold checks that avoid computing the distance where possible."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import pairwise, product
from math import inf
from operator import itemgetter
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from cartstrata.llm.arrays import is_run_start
from cartstrata.llm.subsequences import least_edits

# Number of words to look ahead in each text when realigning after a mismatch.
_MAX_LOOKAHEAD = 4
_SKIP_OFFSETS = sorted(
    product(range(_MAX_LOOKAHEAD), repeat=2), key=lambda skip: (max(skip), -min(skip))
)[1:]
# Up to this length, computing the distance is cheaper than searching for anchors.
_LONG_TEXT_THRESHOLD = 4_000
# Pairs are compared in batches of about this many DP matrix cells, unless there are too few pairs.
_MAX_BATCH_CELLS = 1 << 23
_MIN_BATCH_SIZE = 6
_INITIAL_BATCH_SIZE = 256
# Half a band must have enough bits to count up to _LONG_TEXT_THRESHOLD columns.
_MIN_BAND_WIDTH = 32
# Number of DP matrix columns processed before the band of active rows shifts down.
_STRIP = 256
# Word alignment rarely confirms a pair that needs more than this fraction of its allowed edits.
_ALIGNED_RATIO = 0.7
# Likely matches share a prefix or suffix and differ in length by at most this fraction of the allowed edits.
_CLOSE_RATIO = 0.4
_AFFIX_LENGTH = 8


def is_similar(text: str, other: str, min_similarity: float) -> bool:
    """Return whether ``1 - Levenshtein distance / longer length`` is at least ``min_similarity``."""
    max_edits = max_edit_distance(max(len(text), len(other)), min_similarity)
    if abs(len(text) - len(other)) > max_edits:
        return False
    return (
        _aligns_within_limit(text, other, max_edits)
        or levenshtein(text, other, max_edits) <= max_edits
    )


def are_similar(
    left_texts: Sequence[str], right_texts: Sequence[str], min_similarity: float
) -> np.ndarray:
    """Evaluate :func:`is_similar` for many pairs at once.

    Word alignment confirms most similar pairs, and a common-subsequence lower bound prunes most
    unrelated ones. The remaining pairs are batched by length and compared exactly.
    """
    texts = np.array([left_texts, right_texts], object)
    lengths = np.array(
        [list(map(len, left_texts)), list(map(len, right_texts))], np.int64
    )
    max_lengths = lengths.max(axis=0)
    length_diffs = abs(lengths[0] - lengths[1])
    max_edits = max_edit_distance(max_lengths, min_similarity).astype(np.int64)
    similar = np.zeros(len(max_lengths), bool)

    def check_alignment(indices: np.ndarray) -> None:
        similar[indices] = list(
            map(_aligns_within_limit, *texts[:, indices], max_edits[indices].tolist())
        )

    # Alignment is linear in the text length and pruning is not, so align long texts first.
    # Do the same for likely matches, which pruning would scan in full without rejecting.
    is_candidate = length_diffs <= max_edits
    is_long = max_lengths > _LONG_TEXT_THRESHOLD
    align_first = is_candidate & is_long
    close_indices = np.flatnonzero(length_diffs <= _CLOSE_RATIO * max_edits)
    align_first[close_indices] |= np.fromiter(
        map(_has_common_affix, *texts[:, close_indices]), bool
    )
    check_alignment(np.flatnonzero(align_first))
    pending = np.flatnonzero(is_candidate & ~similar)
    longer_first = np.where(lengths[0] == max_lengths, texts, texts[::-1])
    lower_bounds = least_edits(*longer_first[:, pending], max_edits[pending])
    check_alignment(
        pending[
            (lower_bounds <= _ALIGNED_RATIO * max_edits[pending])
            & ~align_first[pending]
        ]
    )
    pending = pending[(lower_bounds <= max_edits[pending]) & ~similar[pending]]

    is_unbatched = is_long[pending] | (len(pending) < _MIN_BATCH_SIZE)
    for index in pending[is_unbatched]:
        similar[index] = is_similar(
            left_texts[index], right_texts[index], min_similarity
        )
    order = pending[~is_unbatched]
    order = order[np.argsort(max_lengths[order])]
    cumulative_cells = np.cumsum(
        (max_lengths[order] + 64) * (max_edits[order] + _MIN_BAND_WIDTH)
    )
    is_batch_start = is_run_start(cumulative_cells // _MAX_BATCH_CELLS) | is_run_start(
        np.frexp((max_lengths[order] | 63) ** 2)[1]
    )
    for batch in np.split(order, np.flatnonzero(is_batch_start))[1:]:
        distances = _least_distances(*longer_first[:, batch], int(max_edits[batch[-1]]))
        similar[batch] = distances <= max_edits[batch]
    return similar


def similar_pairs(
    texts: pa.Array,
    groups: np.ndarray,
    candidate_mask: np.ndarray,
    min_similarity: float,
) -> Iterator[tuple[int, int]]:
    """Yield similar candidate pairs, skipping pairs whose groups have already been merged.

    Pairs are compared in batches of increasing size, so early merges avoid most comparisons.
    """
    strings = np.array(texts.to_pylist(), object)
    groups = groups.copy()
    lengths = np.array([len(text) for text in strings])
    max_edits = max_edit_distance(np.maximum.outer(lengths, lengths), min_similarity)
    pending = np.argwhere(
        candidate_mask & (abs(lengths[:, None] - lengths) <= max_edits)
    )
    batch_size = max(len(strings), _INITIAL_BATCH_SIZE)
    while len(pending := pending[groups[pending[:, 0]] != groups[pending[:, 1]]]):
        pairs = pending[:batch_size]
        pending = pending[batch_size:]
        batch_size = 4 * batch_size
        for left, right in pairs[are_similar(*strings[pairs.T], min_similarity)]:
            if groups[left] != groups[right]:
                groups[groups == groups[right]] = groups[left]
                yield left, right


def levenshtein(text: str, other: str, limit: float = inf) -> int:
    """Compute the edit distance with one integer bit vector per DP matrix column (Myers, 1999).

    If the distance exceeds ``limit``, some value above ``limit`` is returned: values never decrease
    along a diagonal, so the loop exits as soon as the final cell's diagonal exceeds the limit. Only
    the band of rows reachable by a path within the limit is computed.
    """
    text, other = _strip_common_affixes(text, other)
    length_diff = len(text) - len(other)
    if abs(length_diff) > limit or not (text and other):
        return abs(length_diff)
    limit = int(min(limit, len(text) + len(other)))
    band_margin = (limit - abs(length_diff)) // 2
    code_points = _to_code_point_matrix([text], len(text))
    char_masks = {
        character: _pack_bits(code_points == ord(character)) for character in set(text)
    }
    vert_pos = vert_neg = band_mask = top = top_delta = 0

    def sum_vertical_deltas(row: int) -> int:
        """Return the change in the current column's value from its first row to ``row``."""
        above_mask = (1 << row - top) - 1
        return (
            top_delta
            + (vert_pos & above_mask).bit_count()
            - (vert_neg & above_mask).bit_count()
        )

    for start in range(0, len(other), _STRIP):
        chunk = other[start : start + _STRIP]
        shift = max(0, start + min(0, length_diff) - band_margin) - top
        top, top_delta = top + shift, sum_vertical_deltas(top + shift)
        bottom = min(len(text), start + _STRIP + max(0, length_diff) + band_margin)
        overlap_mask, band_mask = band_mask >> shift, (1 << bottom - top) - 1
        vert_pos, vert_neg = (
            vert_pos >> shift | band_mask ^ overlap_mask,
            vert_neg >> shift,
        )
        band_char_masks = {
            character: char_masks.get(character, 0) >> top & band_mask
            for character in set(chunk)
        }
        for column, character in enumerate(chunk, start=start + 1):
            matches = band_char_masks[character] | vert_neg
            diag_zero = (
                (matches & vert_pos) + vert_pos ^ vert_pos | matches
            ) & band_mask
            horiz_pos = (vert_neg | band_mask ^ (diag_zero | vert_pos)) << 1 | 1
            vert_pos, vert_neg = (
                (vert_pos & diag_zero) << 1 | band_mask ^ (diag_zero | horiz_pos)
            ) & band_mask, horiz_pos & diag_zero
            if (
                column % 16 == 0
                and (row := column + length_diff) > 0
                and column + sum_vertical_deltas(row) > limit
            ):
                return limit + 1
    return min(len(other) + sum_vertical_deltas(len(text)), limit + 1)


def max_edit_distance(
    length: int | np.ndarray, min_similarity: float
) -> float | np.ndarray:
    """Return the largest distance that meets ``min_similarity``, given the longer text's length."""
    return (length * (1 - min_similarity) + 1e-6) // 1


def _least_distances(longer: np.ndarray, shorter: np.ndarray, limit: int) -> np.ndarray:
    """Return each pair's edit distance, or some value above ``limit`` if the distance exceeds it.

    Lengths within a pair must differ by at most ``limit``. This is :func:`levenshtein` restricted
    to the diagonals reachable within the limit (Hyyrö, 2003), with the bands of all pairs packed
    into one integer. The last bit of each band absorbs its carry.
    """
    length_diffs = np.array(
        [len(text) - len(other) for text, other in zip(longer, shorter)]
    )
    band_margins = (limit - length_diffs) // 2
    width = max(1, *map(len, shorter))
    band_width = max(_MIN_BAND_WIDTH, (limit + 9) // 8 * 8)
    # A common suffix doesn't affect the distance, so all matrices can be padded to the same width.
    row_codes = _to_code_point_matrix(
        [" " * margin + text for margin, text in zip(band_margins.tolist(), longer)],
        width + band_width - 1,
    )
    column_codes = _to_code_point_matrix(shorter, width)
    is_match = (
        sliding_window_view(row_codes, band_width, axis=1) == column_codes[..., None]
    )
    bands = (
        np.packbits(is_match, bitorder="little")
        .view(f"V{band_width // 8}")
        .reshape(-1, width)
    )

    bits = np.arange(band_width)
    final_bits = band_margins + length_diffs
    band_mask = _pack_bits(np.tile(bits < band_width - 1, len(final_bits)))
    vert_neg = _pack_bits(bits < band_margins[:, None])
    diag_mask = _pack_bits(bits == final_bits[:, None])
    vert_pos, zero_counts = band_mask ^ vert_neg, 0
    for column in (
        bands.T.copy().view(f"V{len(final_bits) * band_width // 8}").ravel().tolist()
    ):
        matches = int.from_bytes(column, "little") | vert_neg
        diag_zero = ((matches & vert_pos) + vert_pos ^ vert_pos | matches) & band_mask
        horiz_pos = vert_neg | band_mask ^ (diag_zero | vert_pos)
        diag_shifted = diag_zero >> 1 & band_mask
        vert_pos = vert_pos & diag_zero | band_mask ^ (diag_shifted | horiz_pos)
        vert_neg = diag_shifted & horiz_pos
        zero_counts += diag_zero & diag_mask
    # Each pair's count of zero-cost diagonal steps is stored starting at its final cell's bit.
    bit_offsets = final_bits + band_width * np.arange(len(final_bits))
    counter_mask = (1 << width.bit_length()) - 1
    return (
        length_diffs
        + width
        - [zero_counts >> offset & counter_mask for offset in bit_offsets.tolist()]
    )


def _to_code_point_matrix(texts: Sequence[str], width: int) -> np.ndarray:
    """Return one space-padded row of code points per text, in the smallest dtype that fits."""
    padded = "".join(text.ljust(width) for text in texts)
    code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
    return code_points.astype(np.min_scalar_type(code_points.max())).reshape(-1, width)


def _pack_bits(bits: np.ndarray) -> int:
    return int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")


def _strip_common_affixes(text: str, other: str) -> tuple[str, str]:
    """Strip the common prefix and suffix, which don't affect the edit distance."""
    for _ in range(2):
        prefix_length = len(commonprefix([text, other]))
        text = text[prefix_length:][::-1]
        other = other[prefix_length:][::-1]
    return text, other


def _has_common_affix(text: str, other: str) -> bool:
    return (
        text[:_AFFIX_LENGTH] == other[:_AFFIX_LENGTH]
        or text[-_AFFIX_LENGTH:] == other[-_AFFIX_LENGTH:]
    )


def _aligns_within_limit(text: str, other: str, max_edits: float) -> bool:
    """Return whether a word-level alignment proves the distance is at most ``max_edits``."""
    left, right = text.split(" "), other.split(" ")
    if _greedy_alignment_cost(left, right, max_edits) <= max_edits:
        return True
    return (
        len(text) > _LONG_TEXT_THRESHOLD
        and _anchored_alignment_cost(left, right) <= max_edits
    )


def _greedy_alignment_cost(
    left: list[str], right: list[str], limit: float = inf
) -> int:
    """Return the cost of a greedy word-level alignment, an upper bound on the edit distance."""
    i = j = cost = 0
    i_end, j_end = len(left), len(right)
    while i < i_end and j < j_end and cost <= limit:
        if left[i] == right[j]:
            i, j = i + 1, j + 1
            continue
        if left[i + 1 : i + 3] == right[j + 1 : j + 3]:
            cost += max(len(left[i]), len(right[j])) + 1
            i, j = i + 1, j + 1
            continue
        left_bigrams = [
            left[start : start + 2] for start in range(i, i + _MAX_LOOKAHEAD)
        ]
        right_bigrams = [
            right[start : start + 2] for start in range(j, j + _MAX_LOOKAHEAD)
        ]
        a, b = next(
            ((a, b) for a, b in _SKIP_OFFSETS if left_bigrams[a] == right_bigrams[b]),
            (1, 1),
        )
        cost += max(
            _count_characters(left[i : i + a]), _count_characters(right[j : j + b])
        )
        i, j = i + a, j + b
    return cost + _count_characters(left[i:]) + _count_characters(right[j:])


def _anchored_alignment_cost(left: list[str], right: list[str]) -> int:
    """Sum the greedy alignment cost between anchors, so a long insertion can't misalign the rest.

    As in patience diff, the anchors are the longest sequence of trigrams that occur exactly once
    in each text and in the same order.
    """
    left_trigrams = _find_unique_trigrams(left)
    right_trigrams = _find_unique_trigrams(right)
    tails, predecessors = [], {}
    for anchor in (
        (position, right_trigrams[trigram])
        for trigram, position in left_trigrams.items()
        if trigram in right_trigrams
    ):
        length = bisect_left(tails, anchor[1], key=itemgetter(1))
        predecessors[anchor] = tails[length - 1] if length else None
        tails[length : length + 1] = [anchor]

    boundaries = [(len(left), len(right))]
    anchor = tails[-1] if tails else None
    while anchor:
        boundaries.append(anchor)
        anchor = predecessors[anchor]
    segments = pairwise([(0, 0), *reversed(boundaries)])
    return sum(
        _greedy_alignment_cost(left[i:i_end], right[j:j_end])
        for (i, j), (i_end, j_end) in segments
    )


def _find_unique_trigrams(words: list[str]) -> dict[tuple[str, ...], int]:
    """Map each word trigram that occurs exactly once to its position, in text order."""
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    return {
        trigram: position
        for position, trigram in enumerate(trigrams)
        if counts[trigram] == 1
    }


def _count_characters(words: list[str]) -> int:
    return len("".join(words)) + len(words)
