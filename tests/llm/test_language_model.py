import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from cartstrata.llm import recurrent
from cartstrata.llm.language_model import (
    LanguageModelConfig,
    language_scores,
    score_language,
)
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, prose

EOS_TOKEN_ID = 3


@pytest.fixture
def network():
    return recurrent.RecurrentNetwork(1 / np.arange(1, 101), EOS_TOKEN_ID, width=4)


@pytest.fixture
def weights(network):
    return np.random.default_rng(1).normal(0, 0.5, len(network.initial_weights()))


def random_token_ids(seed, size):
    return np.append(
        np.random.default_rng(seed).integers(EOS_TOKEN_ID + 1, 100, size - 1),
        EOS_TOKEN_ID,
    )


def test_gradient_matches_finite_differences(network, weights):
    token_ids = np.concatenate(
        [random_token_ids(seed, size) for seed, size in enumerate([5, 7, 12])]
    )
    offsets = np.array([0, 5, 12, 24])
    batch = np.roll(token_ids, 1).reshape(2, 12).T, token_ids.reshape(2, 12).T
    gradient, _ = network.gradient(weights, *batch, np.zeros((4, 2)))
    for seed in range(5):
        delta = 1e-6 * np.random.default_rng(seed).normal(size=len(weights))
        ll_minus, ll_plus = (
            network.log_likelihoods(weights + d, token_ids, offsets)
            for d in (-delta, delta)
        )
        assert (ll_minus - ll_plus).sum() / 2 == pytest.approx(
            gradient @ delta, rel=1e-5
        )


def test_score_is_independent_of_windowing_and_batching(network, weights, monkeypatch):
    sequences = [
        random_token_ids(seed, size) for seed, size in enumerate([1, 300, 41, 2, 41])
    ]
    unbatched = [
        network.log_likelihoods(weights, seq, np.array([0, len(seq)]))[0]
        for seq in sequences
    ]
    monkeypatch.setattr(recurrent, "LANES", 2)
    monkeypatch.setattr(recurrent, "WINDOW_STEPS", 3)
    offsets = np.cumsum([0, *map(len, sequences)])
    assert network.log_likelihoods(
        weights, np.concatenate(sequences), offsets
    ) == pytest.approx(unbatched)


def test_next_token_probabilities_sum_to_one(network, weights):
    def compute_probability(*token_ids):
        sequence = np.array([*token_ids, EOS_TOKEN_ID])
        return math.exp(
            network.log_likelihoods(weights, sequence, np.array([0, len(token_ids)]))[0]
        )

    assert sum(
        compute_probability(9, token_id) for token_id in range(100)
    ) == pytest.approx(compute_probability(9))


def test_counts_match_brute_force_when_vocabulary_exceeds_broadcast_limit(spark):
    rows = [(n, prose(n % 70, n).title()) for n in range(100)] + EDGE_CASE_ROWS
    held_out = col("doc_id").between(60, 99) | (col("doc_id") == -3)
    actual = score_language(
        make_documents(spark, rows), held_out, LanguageModelConfig(broadcast_words=50)
    ).collect()

    tokenized = [
        (doc_id, [*(text or "").encode().lower().split(), None])
        for doc_id, text in rows
    ]
    counts = Counter(
        t
        for doc_id, tokens in tokenized
        if doc_id not in [*range(60, 100), -3]
        for t in tokens
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    assert Counter(
        (r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 4)) for r in actual
    ) == Counter(
        (
            doc_id,
            len(tokens),
            sum(token in counts for token in tokens),
            round(
                sum(
                    math.log10((counts[token] + 0.1) / smoothed_total)
                    for token in tokens
                ),
                4,
            ),
        )
        for doc_id, tokens in tokenized
    )
    assert all(
        row.train_tokens == counts.total() and -math.inf < row.score < 0
        for row in actual
    )


def test_single_letter_word_tokenizes_identically_before_any_whitespace(spark):
    rows = [(1, "a b"), (2, "a\ta\na\x0ba\x0ca\rb a")]
    row = (
        score_language(make_documents(spark, rows), col("doc_id") == 2)
        .where("held_out")
        .first()
    )
    assert (row.n_tokens, row.n_known, row.train_tokens) == (8, 8, 3)
    assert row.base_score == pytest.approx(8 * math.log10(1.1 / 3.4))


def test_model_learns_word_order(spark):
    words = [f"w{n}" for n in range(20)] * 3
    rows = [(n, " ".join(words[n % 20 :])) for n in range(300)]
    rows += [(-1, " ".join(words)), (-2, " ".join(random.Random(0).sample(words, 60)))]
    scores = score_language(make_documents(spark, rows), col("doc_id") < 0).where(
        "held_out"
    )
    shuffled, ordered = sorted(scores.collect())
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert (
        ordered.score > ordered.base_score / 4 and shuffled.score < shuffled.base_score
    )


def test_model_beats_unigram_baseline_on_held_out_documents(spark, test_data):
    scores = language_scores(spark, str(test_data / "sf0.01")).where("held_out")
    assert scores.selectExpr("sum(score - base_score) / sum(n_tokens)").first()[0] > 0.2


def test_handles_empty_training_set(spark):
    (row,) = score_language(make_documents(spark, [(1, "a b")]), lit(True)).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0)
    assert row.base_score == pytest.approx(0) and row.score < 0
    assert score_language(make_documents(spark, []), lit(False)).isEmpty()
