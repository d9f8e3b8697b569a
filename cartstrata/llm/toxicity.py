"""Toxicity scoring by multiple-instance learning: sentence scores from document-level labels.

A sentence's toxicity probability is the logistic of its summed word weights, and a document is
toxic if any sentence is (noisy-or). Training must attribute each toxic document to some sentence
while scoring all sentences of clean documents low, so the model also learns to locate toxic spans.
A word's weight is the sum of its whole-word and prefix feature weights, so what is learned about a
stem generalises to its other forms.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    first,
    flatten,
    lit,
    log,
    xxhash64,
)

from cartstrata.llm.arrays import (
    sizes_to_offsets,
    distinct,
    list_parent_indices,
    concat_ranges,
    segment_sums,
    to_lists,
)
from cartstrata.llm.batches import Columns, split_batches, map_batches, map_texts
from cartstrata.llm.corpus import (
    is_held_out,
    read_table,
    read_texts,
    settle,
    materialize_compacted,
    shielding_columns,
    text_or_empty,
)
from cartstrata.llm.words import Words
from cartstrata.sources.scratch import create_small_dataframe

NUM_FOLDS = 5
TOXICITY_THRESHOLD = 0.5
MAX_EXAMPLES = 20_000
MAX_FEATURES = 20_000
MAX_OCCURRENCES = 5_000_000

_SHORTEST_STEM, _LONGEST_STEM = 3, 12
_MIN_RATE_RATIO = 8
# About one feature in a million reaches this value by chance.
_MIN_G_STATISTIC = 24
# Logistic intercept: a sentence has even odds of being toxic when its weights sum to -_BIAS.
_BIAS = -3.0
# Noisy-or leak in training: the probability of a toxic label that no feature explains.
_LEAK = 0.005
_SPANS_SCHEMA = "array<struct<start: int, length: int, score: double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """A noisy-or model with non-negative ``weights`` for hashed ``features``."""

    features: np.ndarray
    weights: np.ndarray

    def judge(self, texts: pa.Array) -> Columns:
        """Return each text's toxicity score and the spans of its offending sentences."""
        words = Words.of_letters(texts)
        sentence_offsets = words.sentences()
        word_ids, features, offsets = _extract_word_features(words)
        weights = np.append(self.weights, 0)[
            pd.Index(self.features).get_indexer(features)
        ]
        evidence = segment_sums(
            segment_sums(weights, offsets)[word_ids], sentence_offsets
        )
        hazards = _compute_hazards(evidence)
        text_offsets = np.searchsorted(sentence_offsets, words.bounds)
        scores = -np.expm1(-segment_sums(hazards, text_offsets))
        sentence_scores = -np.expm1(-hazards)

        text_ids = list_parent_indices(text_offsets)
        max_scores = np.zeros(len(texts))
        np.maximum.at(max_scores, text_ids, sentence_scores)
        thresholds = np.where(
            scores >= TOXICITY_THRESHOLD,
            np.minimum(max_scores, TOXICITY_THRESHOLD),
            TOXICITY_THRESHOLD,
        )
        flagged = np.flatnonzero(sentence_scores >= thresholds[text_ids])
        starts = words.characters_before(words.starts[sentence_offsets[flagged]])
        ends = words.characters_before(words.ends[sentence_offsets[flagged + 1] - 1])
        spans = pa.StructArray.from_arrays(
            [starts, ends - starts, sentence_scores[flagged]],
            ["start", "length", "score"],
        )
        return scores, to_lists(spans, np.searchsorted(flagged, text_offsets))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_features: int = MAX_FEATURES,
    max_occurrences: int = MAX_OCCURRENCES,
) -> ToxicityModel:
    """Train a model on the documents that have a ``toxic`` label of 0 or 1 in ``labels``.

    Up to ``max_examples`` labels are sampled by hash, half from each class. Spark selects the
    ``max_features`` features most associated with toxic documents, and only their occurrences are
    collected for fitting. These are capped at ``max_occurrences``, so long texts mean fewer
    examples. Duplicate texts count once, as toxic if any copy is. Null labels and ids are ignored.
    If either class is missing, the model classifies nothing as toxic.
    """
    examples = settle(_sample_examples(docs, labels, max_examples))
    features = _select_features(examples, max_features)
    if not len(features):
        return ToxicityModel(features, np.empty(0))

    def build_bags(texts: pa.Array) -> Columns:
        words = Words.of_letters(texts)
        sentence_offsets = words.sentences()
        word_ids, hashes, offsets = _extract_word_features(words)
        feature_ids = pd.Index(features).get_indexer(hashes)
        counts = segment_sums((feature_ids >= 0).astype(np.int64), offsets)
        occurrences = feature_ids[feature_ids >= 0][
            concat_ranges(sizes_to_offsets(counts)[word_ids], counts[word_ids])
        ]
        word_offsets = sizes_to_offsets(counts[word_ids])
        nonempty_offsets = distinct(word_offsets[sentence_offsets])
        return [
            to_lists(
                to_lists(occurrences, nonempty_offsets),
                np.searchsorted(nonempty_offsets, word_offsets[words.bounds]),
            )
        ]

    bags = map_texts(examples, build_bags, "bag array<array<int>>", ["order", "toxic"])
    bags = (
        _limit_to_budget(materialize_compacted(bags), max_occurrences)
        .toArrow()
        .sort_by("order")
    )
    weights = _fit(
        bags["bag"].combine_chunks(), bags["toxic"].to_numpy(), len(features)
    )
    return ToxicityModel(features[weights > 0], weights[weights > 0])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 and the ``offending`` sentence spans to every row.

    Spans use zero-based code point offsets. They cover each sentence that is toxic on its own, or
    the highest-scoring ones if the text is toxic only in aggregate. Null texts and texts without
    words score 0. Each row is scored independently and in full. Existing columns with either name
    are replaced.
    """
    return map_texts(
        docs, model.judge, f"score double, offending {_SPANS_SCHEMA}", docs.columns
    )


@shielding_columns
def remove_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the rows that score below the toxicity threshold, unchanged."""
    scored = map_texts(
        docs, lambda texts: model.judge(texts)[:1], "_score double", docs.columns
    )
    return scored.where(col("_score") < TOXICITY_THRESHOLD).drop("_score")


def training_labels(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, location, "labels").where(~is_held_out(NUM_FOLDS))


def toxicity_scores(spark: SparkSession, location: str) -> DataFrame:
    """Score all documents with a model trained without the labels of ``held_out`` documents."""
    docs = read_texts(spark, location)
    return score_toxicity(
        docs, train_toxicity(docs, training_labels(spark, location))
    ).select(
        "doc_id",
        is_held_out(NUM_FOLDS).alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.size("offending").alias("n_offending"),
        expr(
            "concat_ws('\\n', transform(offending, s -> substr(text, s.start + 1, s.length)))"
        ).alias("offending_text"),
    )


def _sample_examples(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    valid_labels = labels.selectExpr("doc_id", "int(toxic) != 0 AS toxic").dropna()
    toxic, clean = (
        valid_labels.where(col("toxic") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(limit // 2)
        for label in (True, False)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    labelled = texts.join(broadcast(toxic.union(clean)), "doc_id")
    return labelled.groupBy(xxhash64("text").alias("order")).agg(
        first("text").alias("text"), F.max("toxic").alias("toxic")
    )


def _limit_to_budget(bags: DataFrame, budget: int) -> DataFrame:
    """Greedily select whole examples in hash order, skipping any whose occurrences no longer fit."""
    selected = []
    for sort_key, size in sorted(
        bags.select("order", F.size(flatten("bag"))).collect()
    ):
        if size <= budget:
            selected.append([sort_key])
            budget -= size
    return bags.join(
        broadcast(create_small_dataframe(bags.sparkSession, selected, "order long")),
        "order",
    )


def _select_features(examples: DataFrame, limit: int) -> np.ndarray:
    """Select features strongly overrepresented in toxic documents by the G-test (Dunning, 1993).

    Each distinct word counts once per document, so a stem's count grows with its different forms
    rather than with repetition.
    """

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in split_batches(batches, "text"):
            words = Words.of_letters(chunk["text"])
            word_ids, hashes, offsets = _extract_word_features(words)
            feature_ids, features = pd.factorize(hashes)
            text_ids, word_ids = np.divmod(
                distinct(list_parent_indices(words.bounds) << 32 | word_ids), 1 << 32
            )
            sizes = np.diff(offsets)[word_ids]
            text_ids = np.repeat(text_ids, sizes)
            occurrences = feature_ids[concat_ranges(offsets[word_ids], sizes)]
            is_toxic = chunk["toxic"].to_numpy(zero_copy_only=False)[text_ids]
            distinct_per_text = distinct((text_ids << 32 | occurrences)[is_toxic]) % (
                1 << 32
            )
            groups = occurrences[~is_toxic], occurrences[is_toxic], distinct_per_text
            yield features, *(
                np.bincount(group, minlength=len(features)) for group in groups
            )

    partials = map_batches(
        examples, count_features, "feature long, clean long, toxic long, texts long"
    )
    counts = settle(
        partials.groupBy("feature").sum(*partials.columns[1:]).toDF(*partials.columns)
    )
    total_clean, total_toxic = counts.agg(F.sum("clean"), F.sum("toxic")).first()
    if not (total_clean and total_toxic):
        return np.empty(0, np.int64)

    clean, toxic = col("clean"), col("toxic")
    pooled_rate = (clean + toxic) / (total_clean + total_toxic)
    g_statistic = 2 * sum(
        coalesce(observed * log(observed / total / pooled_rate), lit(0))
        for observed, total in [(clean, total_clean), (toxic, total_toxic)]
    )
    is_overrepresented = toxic / total_toxic > _MIN_RATE_RATIO * clean / total_clean
    significant = counts.where(
        is_overrepresented & (g_statistic > _MIN_G_STATISTIC) & (col("texts") > 1)
    )
    top_features = significant.orderBy(g_statistic.desc(), "feature").limit(limit)
    return np.sort(top_features.toArrow()["feature"].to_numpy())


def _extract_word_features(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's vocabulary id, and the vocabulary's feature hashes with their offsets."""
    word_ids, hashes = pd.factorize(words.hashes())
    occurrence = np.empty(len(hashes), np.int64)
    occurrence[word_ids] = np.arange(len(word_ids))
    starts = words.starts[occurrence]
    sizes = words.ends[occurrence] - words.starts[occurrence]
    counts = np.clip(sizes, _SHORTEST_STEM - 1, _LONGEST_STEM) - _SHORTEST_STEM + 2
    features = words.hash_spans(
        np.repeat(starts, counts), concat_ranges(_SHORTEST_STEM - 1, counts)
    )
    offsets = sizes_to_offsets(counts)
    features[offsets[:-1]] = ~hashes
    return word_ids, features.view(np.int64), offsets


def _compute_hazards(evidence: np.ndarray) -> np.ndarray:
    """Return the negative log-probability that each sentence is clean.

    It is exactly 0 without evidence, so that length alone never makes a text toxic.
    """
    return np.logaddexp(0, evidence + _BIAS) - np.logaddexp(0, _BIAS)


def _fit(
    bags: pa.Array,
    is_toxic: np.ndarray,
    size: int,
    ridge: float = 0.2,
    steps: int = 200,
) -> np.ndarray:
    """Fit non-negative weights with Adam, maximising the ridge-penalised noisy-or likelihood.

    ``bags`` holds the feature ids of each sentence of each document.
    """
    sentences = bags.flatten()
    bag_ids = bags.value_parent_indices().to_numpy()
    sentence_ids = sentences.value_parent_indices().to_numpy()
    feature_ids = sentences.flatten().to_numpy().astype(np.int64)

    weights = np.ones(size)
    moment1 = np.zeros(size)
    moment2 = np.zeros(size)
    for step in range(1, steps + 1):
        evidence = np.bincount(sentence_ids, weights[feature_ids], len(bag_ids))
        bag_hazards = np.minimum(
            np.bincount(bag_ids, _compute_hazards(evidence), len(bags)) + _LEAK, 50
        )
        hazard_grad = np.where(is_toxic, 1 / np.expm1(bag_hazards), -1)[bag_ids]
        evidence_grad = hazard_grad / (1 + np.exp(-evidence - _BIAS))
        gradient = (
            np.bincount(feature_ids, evidence_grad[sentence_ids], size)
            - ridge * weights
        )
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.9 * moment2 + 0.1 * gradient**2
        weights = np.maximum(
            weights + 0.3 * (1 - step / steps) * moment1 / (moment2**0.5 + 1e-8), 0
        )
    return weights
