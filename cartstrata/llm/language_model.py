"""Score documents with a recurrent language model trained on the corpus itself.

Texts are split on ASCII whitespace, with A-Z lowercased and an end-of-text token appended. The
network predicts *units* (word classes): each of the most frequent words has its own unit, and all
other words are bucketed by word shape. A word's probability within its unit comes from its count in
the full training corpus, so the model assigns a probability to every word, like the unigram baseline.

Each partition trains a replica of the network on its own rows, and the replicas' weights are averaged
after each round (McDonald, Hall and Mann, 2010). Each training document is read once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from cartstrata.llm.arrays import (
    sizes_to_offsets,
    unpack_binary_array,
    is_run_start,
    segment_sums,
    to_binaries,
    to_lists,
)
from cartstrata.llm.batches import Columns, split_batches, map_batches, map_texts
from cartstrata.llm.corpus import is_held_out, read_texts, settle, text_or_empty
from cartstrata.llm.recurrent import RecurrentNetwork
from cartstrata.llm.words import Words
from cartstrata.operators.joins import join_lookup

NUM_FOLDS = 10
SMOOTHING = 0.1

_NUM_WORD_SHAPES = 512


@dataclass(frozen=True)
class LanguageModelConfig:
    """The network ``width``, the number of words with their own unit, and per-round learning rates.

    Counts are broadcast for at most ``broadcast_words`` words; the rest are looked up with a join.
    """

    width: int = 16
    shortlist: int = 1535
    rates: tuple[float, ...] = (0.02, 0.015, 0.01, 0.005)
    broadcast_words: int = 1 << 20


@dataclass(frozen=True)
class _Vocabulary:
    """Training vocabulary. ``frequent`` broadcasts a word index, units and log10 smoothed counts."""

    tokens: int
    kinds: int
    texts: int
    frequent: Broadcast
    shape_units: np.ndarray
    end: int
    masses: np.ndarray

    def encode(self, texts: pa.Array) -> Columns:
        """Return each text's statistics that need no rare-word lookup, its rare words and its units."""
        index, units, log_counts = self.frequent.value
        keys, offsets = _compute_word_keys(texts)
        vocab_indices = index.get_indexer(keys)
        rare_positions = np.flatnonzero(vocab_indices < 0)
        encoded = units.take(vocab_indices)
        encoded[rare_positions] = self.shape_units[
            keys[rare_positions] % _NUM_WORD_SHAPES
        ]
        token_counts = np.diff(offsets) + 1
        rare_offsets = np.searchsorted(rare_positions, offsets)
        return (
            token_counts,
            token_counts - np.diff(rare_offsets) - (self.texts == 0),
            segment_sums(log_counts.take(vocab_indices), offsets)
            + np.log10(self.texts + SMOOTHING),
            to_lists(keys[rare_positions], rare_offsets),
            to_binaries(
                np.insert(encoded, offsets[1:], self.end),
                sizes_to_offsets(token_counts),
            ),
        )


def score_language(
    docs: DataFrame,
    held_out: Column,
    config: LanguageModelConfig = LanguageModelConfig(),
) -> DataFrame:
    """Train on the rows that aren't ``held_out``, then score every row by its log10 probability.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, the smoothed unigram ``base_score``, the model's ``score`` and ``perplexity``.

    A null text is treated as empty, so it has only the end token. Duplicate rows are each counted,
    and rows with a null ``held_out`` are used for training. With no training rows, all units are
    equally likely. Other columns are ignored, and empty input returns no rows.
    """
    docs = docs.select("doc_id", held_out.eqNullSafe(True).alias("held_out"), "text")
    train_docs = docs.where("NOT held_out")
    word_counts = settle(_count_words(train_docs))
    vocabulary = _build_vocabulary(word_counts, train_docs.count(), config)
    encoded_schema = (
        "n_tokens long, n_known long, log_counts double, rare array<long>, units binary"
    )
    encoded = map_texts(docs, vocabulary.encode, encoded_schema, ["doc_id", "held_out"])
    encoded = settle(encoded.withColumn("row", monotonically_increasing_id()))

    network = RecurrentNetwork(vocabulary.masses, vocabulary.end, config.width)
    weights = network.initial_weights()
    for round_index, learning_rate in enumerate(config.rates):
        is_in_round = pmod(xxhash64("doc_id"), lit(len(config.rates))) == round_index
        weights = _train(
            encoded.where(is_in_round & ~col("held_out")),
            network,
            weights,
            learning_rate,
        )

    rare_word_stats = (
        join_lookup(
            encoded.select("row", explode("rare").alias("key")), word_counts, "key"
        )
        .groupBy("row")
        .agg(
            count("count").alias("rare_known"),
            F.sum(log10(coalesce("count", lit(0)) + SMOOTHING)).alias(
                "rare_log_counts"
            ),
        )
    )
    log_counts = col("log_counts") + coalesce("rare_log_counts", lit(0))
    log_normalizer = float(
        np.log10(vocabulary.tokens + SMOOTHING * (vocabulary.kinds + 1))
    )
    score = log_counts + col("log_rates")
    return (
        _score(encoded, network, weights)
        .join(rare_word_stats, "row", "left")
        .select(
            "doc_id",
            "held_out",
            "n_tokens",
            (col("n_known") + coalesce("rare_known", lit(0))).alias("n_known"),
            lit(vocabulary.tokens).cast("long").alias("train_tokens"),
            (log_counts - col("n_tokens") * log_normalizer).alias("base_score"),
            score.alias("score"),
            F.pow(10.0, -score / col("n_tokens")).alias("perplexity"),
        )
    )


def language_scores(spark: SparkSession, location: str) -> DataFrame:
    """Run :func:`score_language` on all documents, holding out a tenth of them."""
    return score_language(read_texts(spark, location), is_held_out(NUM_FOLDS))


def _compute_word_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word to 64 bits. The low bits encode its shape: prefix and any trailing punctuation."""
    words = Words.between_spaces(pc.ascii_lower(texts))
    first, second, last = map(
        words.data.take, (words.starts, words.starts + 1, words.ends - 1)
    )
    # A one-byte word can be followed by any whitespace character, which must not affect its key.
    second[words.ends - words.starts == 1] = ord(" ")
    features = (
        first.astype(np.uint32) << 16
        | second.astype(np.uint32) << 8
        | last * (last < 65)
    )
    shapes = (features * np.uint32(0x9E3779B1)) // ((1 << 32) // _NUM_WORD_SHAPES)
    return words.hashes().view(np.int64) & -_NUM_WORD_SHAPES | shapes, words.bounds


def _count_words(docs: DataFrame) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            keys = np.concatenate(
                [
                    _compute_word_keys(chunk["text"])[0]
                    for chunk in split_batches([batch], "text")
                ]
            )
            keys.sort()
            run_starts = np.flatnonzero(is_run_start(keys))
            yield keys[run_starts], np.diff(run_starts, append=len(keys))

    partial_counts = map_batches(
        docs.select(text_or_empty().alias("text")),
        count_partition,
        "key long, count long",
    )
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


def _build_vocabulary(
    word_counts: DataFrame, num_texts: int, config: LanguageModelConfig
) -> _Vocabulary:
    """Collect a bounded histogram of word counts, then the words in its highest-frequency bins."""
    frequency_bin = floor(8 * log2("count"))
    histogram = word_counts.groupBy(
        pmod("key", lit(_NUM_WORD_SHAPES)), frequency_bin
    ).agg(count("*"), F.sum("count"))
    shapes, bins, distinct_counts, token_counts = (
        column.to_numpy() for column in histogram.toArrow().columns
    )
    cumulative_words = np.cumsum(np.bincount(bins, distinct_counts, 1)[::-1])
    min_bin = int((cumulative_words > config.broadcast_words).sum())
    frequent_words = word_counts.where(frequency_bin >= min_bin).toArrow()
    frequent_words = frequent_words.sort_by(
        [("count", "descending"), ("key", "ascending")]
    )
    keys = frequent_words["key"].to_numpy()
    smoothed_counts = frequent_words["count"].to_numpy() + SMOOTHING

    shortlist_size = min(
        config.shortlist, len(keys), np.iinfo(np.uint16).max - _NUM_WORD_SHAPES
    )
    shape_masses = (
        np.bincount(
            shapes, token_counts + SMOOTHING * distinct_counts, _NUM_WORD_SHAPES
        )
        + SMOOTHING
    )
    shape_masses -= np.bincount(
        keys[:shortlist_size] % _NUM_WORD_SHAPES,
        smoothed_counts[:shortlist_size],
        _NUM_WORD_SHAPES,
    )
    masses = np.concatenate(
        [shape_masses, smoothed_counts[:shortlist_size], [num_texts + SMOOTHING]]
    )
    order = np.argsort(-masses, kind="stable")
    unit_ids = np.argsort(order).astype(np.uint16)
    units = np.concatenate(
        [
            unit_ids[_NUM_WORD_SHAPES:-1],
            unit_ids[keys[shortlist_size:] % _NUM_WORD_SHAPES],
        ]
    )
    # Words that aren't broadcast get index -1, which reads the appended sentinel value.
    lookup_tables = (
        pd.Index(keys),
        np.append(units, np.uint16(0)),
        np.append(np.log10(smoothed_counts), 0),
    )
    return _Vocabulary(
        tokens=int(token_counts.sum()) + num_texts,
        kinds=int(distinct_counts.sum()) + (num_texts > 0),
        texts=num_texts,
        frequent=word_counts.sparkSession.sparkContext.broadcast(lookup_tables),
        shape_units=unit_ids[:_NUM_WORD_SHAPES],
        end=int(unit_ids[-1]),
        masses=masses[order],
    )


def _train(
    encoded: DataFrame,
    network: RecurrentNetwork,
    weights: np.ndarray,
    learning_rate: float,
) -> np.ndarray:
    """Train one replica per partition and average them in Spark, weighted by tokens processed."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        streams = (unpack_binary_array(batch["units"], "u2")[0] for batch in batches)
        local_weights, num_tokens = network.train(weights, streams, learning_rate)
        if num_tokens:
            yield np.arange(len(local_weights)), local_weights, np.full(
                len(local_weights), num_tokens
            )

    replica_weights = map_batches(
        encoded.select("units"), train_partition, "place int, value double, seen long"
    )
    weighted_mean = expr("float(sum(value * seen) / sum(seen)) AS mean")
    averaged = (
        replica_weights.groupBy("place").agg(weighted_mean).toArrow().sort_by("place")
    )
    return averaged["mean"].to_numpy() if len(averaged) else weights


def _score(
    encoded: DataFrame, network: RecurrentNetwork, weights: np.ndarray
) -> DataFrame:
    """Add ``log_rates``: the sum over tokens of log10(unit probability / smoothed unit count)."""
    log_masses = np.log10(network.masses)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_batches(batches, "units", 1 << 23):
            units, offsets = unpack_binary_array(batch["units"], "u2")
            log_probs = network.log_likelihoods(weights, units, offsets) / np.log(10)
            yield *batch.columns[:-1], log_probs - segment_sums(
                log_masses[units], offsets
            )

    doc_stats = encoded.drop("rare", "units")
    schema = doc_stats.withColumn("log_rates", lit(None).cast("double")).schema
    return map_batches(
        encoded.select(*doc_stats.columns, "units"), score_partition, schema
    )
