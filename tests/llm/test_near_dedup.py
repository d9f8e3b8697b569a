from collections import Counter
from itertools import combinations

import pytest

from cartstrata.llm import near_dedup
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    mutate_text,
    reference_components,
    nulls_last,
    prose,
    read_texts,
)
from tests.support import to_sorted_tuples


def brute_force_dedup(rows, threshold_pct):
    def get_shingles(text):
        words = (text or "").encode().lower().split()
        return {
            tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))
        }

    shingle_sets = [get_shingles(text) for _, text in rows]

    def is_near_duplicate(i, j):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        return overlap and 100 * overlap >= threshold_pct * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        )

    components = reference_components(
        pair for pair in combinations(range(len(rows)), 2) if is_near_duplicate(*pair)
    )
    for index, (doc_id, _) in enumerate(rows):
        canonical_id = min(
            (rows[member][0] for member in components.get(index, [index])),
            key=nulls_last,
        )
        yield doc_id, len(shingle_sets[index]), canonical_id, doc_id == canonical_id


def make_edge_case_corpus():
    """Build near-threshold variants, a transitive chain, shared boilerplate and boundary cases."""
    base_text = prose(1, 130)
    chain_words = prose(2, 400).split()
    boilerplate = prose(3, 150)
    texts = [mutate_text(base_text, seed, 1 + seed % 4) for seed in range(700)] + [
        base_text
    ] * 50
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)]
    texts += [f"{boilerplate} {prose(seed, 8 + seed % 40)}" for seed in range(100, 400)]
    texts += [
        prose(4, 104),
        prose(4, 89),
        prose(5, 104),
        prose(5, 88),
        "Two words",
        "two\tWORDS",
    ]
    return list(enumerate(texts))


def test_sample_matches_brute_force(spark, sample):
    actual = to_sorted_tuples(near_dedup.near_duplicates(spark, sample))
    assert Counter(actual) == Counter(brute_force_dedup(read_texts(sample), 85))


def test_edge_cases_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "_BLOCK_SHINGLES", 100_000)
    rows = make_edge_case_corpus() + EDGE_CASE_ROWS
    actual = to_sorted_tuples(
        near_dedup.group_near_duplicates(make_documents(spark, rows), 0.85)
    )
    assert Counter(actual) == Counter(brute_force_dedup(rows, 85))


def test_keeps_one_row_per_duplicate_group(spark):
    docs_df = make_documents(
        spark,
        [(9, prose(1, 100)), (8, mutate_text(prose(1, 100), 0, 2)), *EDGE_CASE_ROWS],
    )
    deduped_df = near_dedup.remove_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert Counter(row[0] for row in to_sorted_tuples(deduped_df)) == Counter(
        [8, *(n for n, _ in set(EDGE_CASE_ROWS))]
    )


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert near_dedup.group_near_duplicates(make_documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="threshold"):
        near_dedup.group_near_duplicates(make_documents(spark, []), 0)
