"""Encode whole texts into token ids and sentence boundaries using a ``tokenizers`` file."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable
from itertools import chain
from string import ascii_letters, digits, punctuation

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Encoding, Tokenizer

from cartstrata.llm.arrays import sizes_to_offsets, concat_ranges
from cartstrata.llm.words import Words

# About 60 MB per worker. When the cache is full, the least recently used half is evicted.
WORD_CACHE_SIZE = 1_500_000

_IS_ALPHANUMERIC = np.isin(np.arange(256), list((ascii_letters + digits).encode()))
_IS_PUNCTUATION = np.isin(np.arange(256), list(punctuation.encode()))

# Used to check whether a tokenizer encodes words and trailing punctuation independently of context.
_PROBE_TEXT = (
    "It's 3.5% of\n\n  the WORLD'S naïve\tcafé, (really)!! ΟΔΟΣ. x=1; 文字 end.\n"
)


class Encoder:
    """Encodes texts exactly as the tokenizer does, without adding special tokens.

    Most words in a corpus are repeats, so if the tokenizer is context-independent, each worker
    process caches token ids per word and calls the tokenizer only on cache misses.
    """

    def __init__(self, definition: str, capacity: int = WORD_CACHE_SIZE):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._added = [token.content for token in added_tokens]
        self._capacity = capacity
        self._calls = 0
        self._keys = np.empty(0, np.uint64)
        self._entries = np.empty(0, [("start", "i8"), ("size", "i4"), ("used", "i4")])
        self._ids = np.empty(0, "<u4")

        probe = pa.array([_PROBE_TEXT, " ".join(self._added)])
        self._is_wordwise = np.array_equal(
            self._by_words(probe)[0], self._by_texts(probe)[0]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the flattened token ids, per-text offsets into them, and sentence end offsets."""
        return self._by_words(texts) if self._is_wordwise else self._by_texts(texts)

    def _by_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words = Words.between_spaces(texts)
        sentence_ends = words.ends[words.sentences()[1:] - 1]
        text_splits = np.searchsorted(sentence_ends, words.offsets[1:-1])
        sentence_ends = np.split(words.characters_before(sentence_ends), text_splits)
        encodings = self._tokenizer.encode_batch(
            texts.to_pylist(), add_special_tokens=False
        )
        ids, offsets = _flatten_token_ids(encodings)
        end_offsets = [
            offset
            + np.searchsorted([start for start, _ in encoding.offsets], char_ends)
            for offset, encoding, char_ends in zip(offsets, encodings, sentence_ends)
        ]
        return ids, offsets, np.concatenate(end_offsets)

    def _by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words = Words.between_spaces(texts)
        has_added_tokens = any(
            pc.any(pc.match_substring(texts, token)).as_py() for token in self._added
        )
        pretokens = words if has_added_tokens else _split_trailing_punctuation(words)
        entries, word_ids = self._look_up(pretokens)
        sizes = entries["size"].astype(np.int64)[word_ids]
        ids = self._ids[concat_ranges(entries["start"][word_ids], sizes)]
        offsets = sizes_to_offsets(sizes)
        sentence_ends = np.searchsorted(
            pretokens.starts, words.ends[words.sentences()[1:] - 1]
        )
        return ids, offsets[pretokens.bounds], offsets[sentence_ends]

    def _look_up(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the cache entries for the distinct words, and each word's index into them."""
        if len(self._keys) > self._capacity or len(self._ids) > 8 * self._capacity:
            self._forget()
        word_ids, keys = pd.factorize(words.hashes(), sort=True)
        positions = np.searchsorted(self._keys, keys)
        is_miss = positions == len(self._keys)
        is_miss[~is_miss] = self._keys[positions[~is_miss]] != keys[~is_miss]
        if is_miss.any():
            occurrence = np.empty(len(keys), np.int64)
            occurrence[word_ids] = np.arange(len(word_ids))
            self._remember(
                positions[is_miss],
                keys[is_miss],
                words.strings(occurrence[is_miss]).to_pylist(),
            )
            positions += np.cumsum(is_miss) - is_miss
        self._calls += 1
        self._entries["used"][positions] = self._calls
        return self._entries[positions], word_ids

    def _remember(
        self, positions: np.ndarray, keys: np.ndarray, words: list[str]
    ) -> None:
        encode = self._tokenizer.encode_batch_fast
        batches = (words[start : start + 2048] for start in range(0, len(words), 2048))
        encodings = chain.from_iterable(
            encode(batch, add_special_tokens=False) for batch in batches
        )
        ids, offsets = _flatten_token_ids(encodings)
        entries = np.zeros(len(keys), self._entries.dtype)
        entries["start"], entries["size"] = offsets[:-1] + len(self._ids), np.diff(
            offsets
        )
        self._keys = np.insert(self._keys, positions, keys)
        merged = np.insert(self._entries.view("V16"), positions, entries.view("V16"))
        self._entries = merged.view(entries.dtype)
        self._ids = np.concatenate([self._ids, ids])

    def _forget(self) -> None:
        is_recent = self._entries["used"] > np.median(self._entries["used"])
        self._keys, self._entries = self._keys[is_recent], self._entries[is_recent]
        self._ids = self._ids[
            concat_ranges(self._entries["start"], self._entries["size"])
        ]
        self._entries["start"] = sizes_to_offsets(self._entries["size"])[:-1]


def broadcast_encoder(spark: SparkSession, definition: str) -> Callable[[], Encoder]:
    """Return a getter that lazily creates one encoder per worker process, reused across tasks.

    Workers keep broadcast values between tasks, so the encoder is cached in the broadcast value.
    """
    broadcast = spark.sparkContext.broadcast({"definition": definition})

    def get_encoder() -> Encoder:
        if "encoder" not in broadcast.value:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            broadcast.value["encoder"] = Encoder(broadcast.value["definition"])
        return broadcast.value["encoder"]

    return get_encoder


def _split_trailing_punctuation(words: Words) -> Words:
    """Split up to three trailing punctuation marks after an ASCII letter or digit into a new word."""
    indices = np.flatnonzero(_IS_PUNCTUATION[words.data[words.ends - 1]])
    splits = words.ends[indices] - 1
    for _ in range(2):
        splits -= _IS_PUNCTUATION[words.data[splits - 1]]
    should_split = _IS_ALPHANUMERIC[words.data[splits - 1]]
    indices = indices[should_split]
    splits = splits[should_split]
    starts = np.insert(words.starts, indices + 1, splits)
    ends = np.insert(words.ends, indices, splits)
    return Words(words.data, words.offsets, starts, ends)


def _flatten_token_ids(encodings: Iterable[Encoding]) -> tuple[np.ndarray, np.ndarray]:
    id_lists = [encoding.ids for encoding in encodings]
    return np.fromiter(chain.from_iterable(id_lists), "<u4"), sizes_to_offsets(
        [len(ids) for ids in id_lists]
    )
