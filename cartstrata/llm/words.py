"""Vectorized tokenization of text batches into byte spans and 64-bit word hashes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartstrata.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    distinct,
    unpack_binary_array,
    mix64,
    concat_ranges,
    segment_sums,
    to_binaries,
)

# Java regex for the characters `Words.of_letters` treats as letters: ASCII letters and digits, plus
# all non-ASCII characters except Latin-1, general and CJK punctuation.
LETTER_PATTERN = (
    r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\xBF\x{2000}-\x{207F}\x{3000}-\x{303F}]"
)

_IS_LETTER = bytes(code >= 128 or chr(code).isalnum() for code in range(256))
_IS_NOT_SPACE = bytes(not bytes([code]).isspace() for code in range(256))
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_PADDING = b" " * 8


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts, stored as byte spans over a shared buffer.

    ``data`` holds the UTF-8 texts, each followed by a newline, and ``offsets`` marks their starts.
    Word ``i`` is ``data[starts[i]:ends[i]]``, and the words of text ``t`` start at ``bounds[t]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> Words:
        """Tokenize texts on ASCII whitespace."""
        data, offsets = _concat_texts(texts)
        return cls._runs(data, offsets, _build_byte_mask(data, _IS_NOT_SPACE))

    @classmethod
    def of_letters(cls, texts: pa.Array) -> Words:
        """Tokenize texts into lowercase runs of letters and digits."""
        data, offsets = _concat_texts(pc.utf8_lower(texts))
        word_mask = _build_byte_mask(data, _IS_LETTER).copy()
        lead_positions = _find_character_positions(data, b"\xc2\xe2\xe3")
        prefixes = data[lead_positions].astype(np.int64) << 8 | data[lead_positions + 1]
        widths = 2 * (data[lead_positions] == 0xC2) + 3 * np.isin(
            prefixes, [0xE280, 0xE281, 0xE380]
        )
        word_mask[concat_ranges(lead_positions, widths)] = False
        return cls._runs(data, offsets, word_mask)

    @classmethod
    def _runs(
        cls, data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray
    ) -> Words:
        edges = np.flatnonzero(np.diff(word_mask, prepend=False))
        return cls(data, offsets, edges[0::2].copy(), edges[1::2].copy())

    @property
    def bounds(self) -> np.ndarray:
        return np.searchsorted(self.starts, self.offsets)

    def places_of(self, characters: bytes) -> np.ndarray:
        return _find_character_positions(self.data, characters)

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def split_at(self, positions: np.ndarray) -> np.ndarray:
        """Split at byte positions and text ends, and return word bounds of non-empty segments."""
        return distinct(
            np.concatenate([self.bounds, np.searchsorted(self.starts, positions)])
        )

    def sentences(self) -> np.ndarray:
        """Return sentence boundaries as word indices.

        A sentence ends at a newline, or at a ``.``, ``!`` or ``?`` not followed by a letter.
        """
        terminators = self.places_of(b".!?\n")
        precedes_letter = _build_byte_mask(self.data[terminators + 1], _IS_LETTER)
        return self.split_at(
            terminators[(self.data[terminators] == ord("\n")) | ~precedes_letter]
        )

    def characters_before(self, positions: np.ndarray) -> np.ndarray:
        """Convert byte positions to code point offsets within their texts."""
        continuations = np.flatnonzero(self.data & 0xC0 == 0x80)
        text_starts = self.offsets[self.text_at(positions)]
        skipped = np.searchsorted(continuations, positions) - np.searchsorted(
            continuations, text_starts
        )
        return positions - text_starts - skipped

    def strings(self, indices: np.ndarray) -> pa.Array:
        sizes = self.ends[indices] - self.starts[indices]
        word_bytes = self.data[concat_ranges(self.starts[indices], sizes)]
        return to_binaries(word_bytes, sizes_to_offsets(sizes)).view(pa.string())

    def hashes(self) -> np.ndarray:
        return self.hash_spans(self.starts, self.ends - self.starts)

    def hash_spans(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Hash byte spans eight bytes at a time."""
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        hashes = mix64(blocks[starts] & _LOW_BYTE_MASKS.take(sizes, mode="clip"))
        long_spans = np.flatnonzero(sizes > 8)
        tail_counts = (sizes[long_spans] - 1) >> 3
        span = np.repeat(long_spans, tail_counts)
        offset = 8 * concat_ranges(1, tail_counts)
        tail = blocks[starts[span] + offset] & _LOW_BYTE_MASKS.take(
            sizes[span] - offset, mode="clip"
        )
        hashes[long_spans] += segment_sums(
            mix64(tail + offset.view(np.uint64) * GOLDEN_GAMMA),
            sizes_to_offsets(tail_counts),
        )
        return hashes + sizes.view(np.uint64) * GOLDEN_GAMMA


def hash_sequences(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return an order-sensitive hash for each sequence of word hashes."""
    positions = concat_ranges(1, np.diff(bounds)).view(np.uint64)
    return segment_sums(mix64(hashes + positions * GOLDEN_GAMMA), bounds)


def hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the n-gram of ``width`` words starting at each word, ignoring text boundaries."""
    ngrams = hashes.copy()
    for shift in range(1, width):
        ngrams *= GOLDEN_GAMMA
        ngrams[:-shift] += hashes[shift:]
    return mix64(ngrams)


def _concat_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = unpack_binary_array(
        pc.binary_join_element_wise(texts, "", "\n"), "u1"
    )
    return np.concatenate([data, np.frombuffer(_PADDING, np.uint8)]), offsets


def _build_byte_mask(data: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(table), bool)


def _find_character_positions(data: np.ndarray, characters: bytes) -> np.ndarray:
    matches = data == characters[0]
    for character in characters[1:]:
        matches |= data == character
    return np.flatnonzero(matches)
