"""Detect licence notices with a paragraph classifier and confirm them against templates.

A logistic regression classifies each paragraph as a known licence family, another licence
(``unknown``) or ordinary prose. Its features are the word n-grams that the paragraph shares with
any template. It is trained on noisy copies of the templates embedded in corpus paragraphs.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, split, xxhash64

from cartstrata.llm.arrays import distinct, list_parent_indices, segment_sums, to_lists
from cartstrata.llm.batches import Columns, map_texts
from cartstrata.llm.corpus import sample_by_hash, read_texts
from cartstrata.llm.licence_texts import (
    NOTICE_SUFFIXES,
    LEAD_INS,
    HARD_NEGATIVES,
    NOTICE_PREFIXES,
    OTHER_NOTICES,
    TEMPLATES,
)
from cartstrata.llm.words import Words, hash_ngrams

UNKNOWN = "unknown"
MAX_PROSE_EXAMPLES = 2_000
MAX_EXAMPLE_CHARACTERS = 2_000
MIN_PROBABILITY = 0.7
MIN_SIMILARITY = 0.7

_MAX_NGRAM_SIZE = 3
_EXAMPLES_PER_CLASS = 300
_NOTICE_KEYWORD_PATTERN = re.compile(
    "(?i)licen[cs]|copyright|rights|permi[st]|redistribut|domain|propriet"
)
_LEAD_IN_PATTERN = re.compile(
    "^(Licensed|Released|Distributed) under( the terms of)?( the)?"
)
_NOTICES_SCHEMA = """array<struct<start: int, length: int, family: string, probability: double,
    similarity: double, confirmed: boolean>>"""


@dataclass(frozen=True)
class LicenceModel:
    """A trained licence classifier and the templates used to confirm its predictions.

    ``weights`` has one row per entry in ``families`` (including unknown) and a final row for prose.
    Its columns are the ``ngrams`` followed by the bias. Each row of ``templates`` holds one
    template's n-gram weights, which sum to 1, and ``template_classes`` holds its class label.
    """

    families: tuple[str, ...]
    ngrams: pd.Index
    weights: np.ndarray
    templates: np.ndarray
    template_classes: np.ndarray

    def notices(self, texts: pa.Array) -> Columns:
        words = Words.of_letters(texts)
        paragraphs = _split_paragraphs(words)
        features, bounds = _extract_features(words, paragraphs, self.ngrams)
        probs = _softmax(_compute_logits(self.weights, features, bounds))
        matches = np.flatnonzero(probs[-1] < 0.5)
        labels = probs[:-1, matches].argmax(axis=0)
        probability = probs[:-1, matches].max(axis=0)
        labels[probability < MIN_PROBABILITY] = self.families.index(UNKNOWN)
        is_unknown = labels == self.families.index(UNKNOWN)

        similarity = np.zeros(len(matches))
        for i, (paragraph, family) in enumerate(zip(matches, labels)):
            overlap = self.templates[
                :, features[bounds[paragraph] : bounds[paragraph + 1]]
            ].sum(1)
            similarity[i] = (
                overlap[self.template_classes == family].max(initial=0).round(6)
            )
        starts = words.characters_before(words.starts[paragraphs[matches]])
        fields = {
            "start": starts,
            "length": words.characters_before(words.ends[paragraphs[matches + 1] - 1])
            - starts,
            "family": pa.array(self.families).take(labels),
            "probability": np.where(is_unknown, 1 - probs[-1, matches], probability),
            "similarity": similarity,
            "confirmed": similarity >= MIN_SIMILARITY,
        }
        offsets = np.searchsorted(paragraphs[matches], words.bounds)
        return [
            to_lists(
                pa.StructArray.from_arrays(list(fields.values()), list(fields)), offsets
            )
        ]


def train_licence_model(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    max_prose_examples: int = MAX_PROSE_EXAMPLES,
    max_example_characters: int = MAX_EXAMPLE_CHARACTERS,
) -> LicenceModel:
    """Train a classifier for the licence families in ``templates``.

    Negative examples come from one line each of up to ``max_prose_examples`` documents. Lines over
    ``max_example_characters`` contribute a substring of that length, which bounds training cost.
    A quarter of the examples is held out to calibrate the probabilities by temperature scaling
    (Guo et al., 2017). The corpus may be empty, since some negative examples are built in.
    """
    lines = _sample_lines(docs, max_prose_examples, max_example_characters)
    prose = [
        *HARD_NEGATIVES,
        *(line for line in lines if not _NOTICE_KEYWORD_PATTERN.search(line)),
    ]

    template_texts = [text for texts in templates.values() for text in texts]
    words = Words.of_letters(pa.array([*template_texts, *OTHER_NOTICES]))
    ngram_hashes = _iter_ngram_hashes(
        words.hashes(), list_parent_indices(words.bounds), np.arange(len(words.starts))
    )
    ngrams = pd.Index(distinct(np.concatenate([hashes for _, hashes in ngram_hashes])))

    def featurize(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        words = Words.of_letters(pa.array(texts))
        return _extract_features(words, words.bounds, ngrams)

    examples = list(_generate_examples(templates, prose, random.Random(0)))
    held_out = examples[::4]
    del examples[::4]
    texts, labels = zip(*examples)
    weights = _fit(*featurize(texts), np.array(labels), len(ngrams))
    texts, labels = zip(*held_out)
    weights /= _fit_temperature(
        _compute_logits(weights, *featurize(texts)), np.array(labels)
    )

    features, bounds = featurize(template_texts)
    template_weights = np.zeros((len(template_texts), len(ngrams)))
    template_weights[list_parent_indices(bounds), features] = (
        1 / np.diff(bounds)[list_parent_indices(bounds)]
    )
    classes = np.repeat(
        np.arange(len(templates)), [len(texts) for texts in templates.values()]
    )
    return LicenceModel(
        (*templates, UNKNOWN), ngrams, weights, template_weights, classes
    )


def scan_licences(
    docs: DataFrame, model: LicenceModel, keep_cols: Sequence[str] | None = None
) -> DataFrame:
    """Return ``keep_cols`` (all columns by default) plus the ``notices`` found in each row's text.

    A notice is a paragraph that is more likely than not to be about a licence, reported as a
    zero-based span of code points. Its ``family`` is unknown unless one family reaches
    ``MIN_PROBABILITY``. ``similarity`` is the largest fraction of a template's n-grams found in the
    paragraph, across that family's templates, and determines ``confirmed``.

    Each row is scanned independently and in full. Null or empty text has no notices. An existing
    ``notices`` column is overwritten.
    """
    return map_texts(
        docs, model.notices, f"notices {_NOTICES_SCHEMA}", keep_cols or docs.columns
    )


def document_licences(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's licence ``families`` and its top-ranked notice.

    ``family`` is ``none`` if there is no notice. Confirmed notices rank first. A licence grant
    outranks a proprietary notice, because grants often begin with a reservation of rights.
    """
    docs = read_texts(spark, location)
    scanned = scan_licences(docs, train_licence_model(docs), ["doc_id"])
    ranked = "transform(notices, n -> (n.confirmed, n.family != 'proprietary', n.probability, n))"
    return scanned.withColumn("best", expr(f"array_max({ranked}).n")).selectExpr(
        "doc_id",
        "coalesce(best.family, 'none') AS family",
        "best.probability",
        "best.similarity",
        "coalesce(best.confirmed, false) AS confirmed",
        "best.start",
        "best.length",
        "size(notices) AS n_notices",
        "concat_ws(',', sort_array(array_distinct(notices.family))) AS families",
    )


def _sample_lines(docs: DataFrame, sample_size: int, width: int) -> list[str]:
    """Hash-sample one line from each of ``sample_size`` documents, up to ``width`` characters."""
    sample = sample_by_hash(
        docs.select("doc_id", "text"), "doc_id", sample_size
    ).dropna()
    lines = sample.select(
        xxhash64("doc_id").alias("draw"), split("text", "\n").alias("lines")
    )
    sampled_lines = lines.selectExpr(
        "draw", "lines[int(pmod(draw, size(lines)))] AS line"
    )
    start = f"int(1 + pmod(draw, greatest(1, length(line) - {width:d} + 1)))"
    snippets = sampled_lines.selectExpr(f"substr(line, {start}, {width:d})")
    return sorted(snippet for (snippet,) in snippets.collect())


def _split_paragraphs(words: Words) -> np.ndarray:
    """Split at newlines that follow a sentence end or an empty line, ignoring line wraps."""
    newlines = words.places_of(b"\n")
    prev_bytes = words.data[newlines - 1 - (words.data[newlines - 1] == ord("\r"))]
    return words.split_at(newlines[np.isin(prev_bytes, list(b".!?\n"))])


def _iter_ngram_hashes(
    hashes: np.ndarray, paragraph_ids: np.ndarray, positions: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the paragraph ids and hashes of all contiguous word n-grams, one size at a time."""
    yield paragraph_ids, hashes
    for offset in range(1, _MAX_NGRAM_SIZE):
        is_contiguous = positions[offset:] - positions[:-offset] == offset
        starts = np.flatnonzero(
            is_contiguous & (paragraph_ids[offset:] == paragraph_ids[:-offset])
        )
        yield paragraph_ids[starts], hash_ngrams(hashes, offset + 1)[starts]


def _extract_features(
    words: Words, paragraphs: np.ndarray, ngrams: pd.Index
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each paragraph's distinct in-vocabulary n-grams, and their bounds."""
    hashes = words.hashes()
    in_vocab = np.flatnonzero(ngrams.get_indexer(hashes) >= 0)
    flat_indices = []
    for paragraph_ids, ngram_hashes in _iter_ngram_hashes(
        hashes[in_vocab], list_parent_indices(paragraphs)[in_vocab], in_vocab
    ):
        ngram_ids = ngrams.get_indexer(ngram_hashes)
        flat_indices.append((paragraph_ids * len(ngrams) + ngram_ids)[ngram_ids >= 0])
    paragraph_ids, features = np.divmod(
        distinct(np.concatenate(flat_indices)), len(ngrams)
    )
    return features, np.searchsorted(paragraph_ids, np.arange(len(paragraphs)))


def _generate_examples(
    templates: Mapping[str, Sequence[str]], prose: list[str], rng: random.Random
) -> Iterator[tuple[str, int]]:
    tokens = " ".join(prose[len(HARD_NEGATIVES) :]).split() or ["Example"]

    def add_context(text: str) -> str:
        prefix, suffix = (
            rng.choice(["", "", rng.choice(phrases), rng.choice(prose)])
            for phrases in (NOTICE_PREFIXES, NOTICE_SUFFIXES)
        )
        if rng.random() < 0.5:
            text = _LEAD_IN_PATTERN.sub(rng.choice(LEAD_INS), text)
        return f"{prefix} {text} {suffix}"

    def add_noise(text: str) -> str:
        words = text.split()
        for i in rng.sample(range(len(words)), rng.randint(0, len(words) // 8)):
            words[i] = rng.choice(["", rng.choice(tokens)])
        return " ".join(words)

    for label, texts in enumerate(templates.values()):
        for _ in range(_EXAMPLES_PER_CLASS):
            yield add_context(add_noise(rng.choice(texts))), label
    for _ in range(2 * _EXAMPLES_PER_CLASS):
        yield add_context(rng.choice(OTHER_NOTICES).format(rng.choice(tokens))), len(
            templates
        )
    hard_negatives = (
        add_context(rng.choice(HARD_NEGATIVES)) for _ in range(_EXAMPLES_PER_CLASS)
    )
    for text in [*prose, *hard_negatives, *[""] * _EXAMPLES_PER_CLASS]:
        yield text, len(templates) + 1


def _compute_logits(
    weights: np.ndarray, features: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    return np.stack(
        [segment_sums(row.take(features), bounds) + row[-1] for row in weights]
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)


def _fit(
    features: np.ndarray,
    bounds: np.ndarray,
    labels: np.ndarray,
    n_features: int,
    steps: int = 150,
) -> np.ndarray:
    """Fit L2-regularised multinomial logistic regression by gradient descent with momentum."""
    weights, velocity = np.zeros((2, labels.max() + 1, n_features + 1))
    example_ids = list_parent_indices(bounds)
    for _ in range(steps):
        errors = _softmax(_compute_logits(weights, features, bounds))
        errors[labels, np.arange(len(labels))] -= 1
        grads = [
            np.append(np.bincount(features, row[example_ids], n_features), row.sum())
            for row in errors
        ]
        velocity = 0.9 * velocity - np.array(grads) / len(labels) - 1e-4 * weights
        weights = weights + 2 * velocity
    return weights


def _fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search for the temperature that minimises cross-entropy.

    Targets are smoothed as in Platt scaling, so a perfectly accurate model is not overconfident.
    """
    targets = np.full(logits.shape, 1 / len(labels))
    targets[labels, np.arange(len(labels))] = 1
    return min(
        np.geomspace(0.25, 4, 33),
        key=lambda temperature: -(
            targets * np.log(_softmax(logits / temperature) + 1e-300)
        ).sum(),
    )
