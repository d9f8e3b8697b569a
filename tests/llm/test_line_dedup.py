import random
import re
from collections import Counter
from itertools import combinations
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartstrata.llm import edit_distance, line_dedup
from cartstrata.llm.corpus import with_doc_key
from cartstrata.llm.edit_distance import is_similar, levenshtein, similar_pairs
from cartstrata.sources.scratch import get_shared_folder
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    mutate_text,
    reference_components,
    prose,
)
from tests.support import to_sorted_tuples

lines = st.lists(st.sampled_from(["a", "b", "ab", "éa", "bab"]), max_size=12).map(
    " ".join
)


def reference_edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


@settings(deadline=None, max_examples=500)
@given(lines, lines, st.integers(1, 10))
def test_similarity_matches_reference(left, right, threshold_tenths):
    distance = reference_edit_distance(left, right)
    assert levenshtein(left, right) == distance
    expected = 10 * distance <= (10 - threshold_tenths) * max(len(left), len(right))
    assert is_similar(left, right, threshold_tenths / 10) == expected


@settings(deadline=None, max_examples=300)
@given(st.text("ab ", min_size=17), st.text("ab ", min_size=17), st.integers(-6, 2))
def test_bounded_distance_is_exact_up_to_limit(left, right, slack):
    distance = reference_edit_distance(left, right)
    actual = levenshtein(left, right, distance + slack)
    assert actual == distance or distance + slack < actual < distance


def test_long_lines_with_moved_passages_skip_levenshtein(monkeypatch):
    monkeypatch.delattr(edit_distance, "levenshtein")
    prefix = prose(1, 30_000)
    moved = prose(2, 1_000)
    suffix = prose(3, 30_000)
    revised = f"{prose(4, 50)} {mutate_text(prefix, 0, 300)} {suffix} {moved}"
    assert is_similar(f"{prefix} {moved} {suffix}", revised, 0.8)


@settings(deadline=None)
@given(st.lists(lines, min_size=1, max_size=12))
def test_tile_search_clusters_match_brute_force(texts):
    indices = np.arange(len(texts))
    actual = similar_pairs(pa.array(texts), indices, indices[:, None] < indices, 0.75)
    pairs = combinations(indices, 2)
    expected = ((i, j) for i, j in pairs if is_similar(texts[i], texts[j], 0.75))
    assert reference_components(actual) == reference_components(expected)


@pytest.mark.parametrize("letters", ["ab é", "".join(map(chr, range(0x4E00, 0x4F00)))])
def test_batched_similarity_matches_scalar(letters):
    rng, pairs = random.Random(0), []
    for size in [*range(330), *[0] * 40]:
        left = rng.choices(letters, k=size)
        right = left.copy()
        for position in rng.choices(range(size + 1), k=3):
            num_deleted, num_inserted = (rng.randrange(size // 6 + 1) for _ in range(2))
            right[position : position + num_deleted] = rng.choices(
                letters, k=num_inserted
            )
        pairs.append(("".join(left), "".join(right)))
    for threshold in (0.5, 0.8, 0.95, 1.0):
        expected = [is_similar(left, right, threshold) for left, right in pairs]
        assert edit_distance.are_similar(*zip(*pairs), threshold).tolist() == expected


def test_tile_search_prunes_unrelated_lines_before_scalar_comparison(monkeypatch):
    scalar_spy = Mock(wraps=is_similar)
    monkeypatch.setattr(edit_distance, "is_similar", scalar_spy)
    words = prose(1, 40).split()
    indices = np.arange(100)
    texts = pa.array(
        " ".join(random.Random(seed).sample(words, 40)) for seed in range(100)
    )
    assert not list(similar_pairs(texts, indices, indices[:, None] < indices, 0.8))
    assert scalar_spy.call_count < len(texts)


def test_pair_list_and_tile_strategies_remove_same_lines(spark, monkeypatch):
    texts = [
        mutate_text(prose(n % 3, 30).replace(".", ""), n, 2 + n % 4) for n in range(90)
    ]
    for strategy_cutoff in (0, len(texts)):
        monkeypatch.setattr(line_dedup, "_FEW_OUTSIDERS", strategy_cutoff)
        removed, expected = actual_and_expected_removals(spark, texts, 88)
        assert expected and removed == expected


def test_keeps_first_occurrence(spark):
    boilerplate = "Subscribe to our weekly newsletter for the latest stories, offers and local events"
    docs = make_documents(
        spark,
        [
            (2, f"{boilerplate.upper()}!!\r\n\n---\nOwn words.\nown, WORDS\n"),
            (1, f"Opening.\n{boilerplate}"),
            (3, boilerplate.replace("weekly", "daily")),
            (4, " ".join(reversed(boilerplate.split()))),
        ],
    )
    deduped = line_dedup.remove_repeated_lines(docs)
    assert deduped.columns == [*docs.columns, "lines_kept", "lines_removed"]
    assert [(*row[:2], *row[-2:]) for row in to_sorted_tuples(deduped)] == [
        (1, f"Opening.\n{boilerplate}", 2, 0),
        (2, "\n---\nOwn words.\n", 1, 2),
        (3, "", 0, 1),
        (4, " ".join(reversed(boilerplate.split())), 1, 0),
    ]


def test_clusters_match_brute_force_and_tolerate_word_edits(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_BLOCK_CHARACTERS", 10_000)
    originals = [prose(seed, 12 + seed % 30) for seed in range(100)]
    texts = originals + [mutate_text(text, 0, 1) for text in originals]
    texts += [mutate_text(prose(500, 40), seed, 1 + seed % 5) for seed in range(300)]
    docs = make_documents(spark, enumerate(texts))
    fingerprints = line_dedup.compute_line_fingerprints(with_doc_key(docs)).collect()
    blocking_keys = {row.doc_id: set(row.blocks) for row in fingerprints}
    normalized = [" ".join(re.findall(r"\w+", text)) for text in texts]
    clusters = reference_components(
        (i, j)
        for i, j in combinations(range(len(texts)), 2)
        if blocking_keys[i] & blocking_keys[j]
        and is_similar(normalized[i], normalized[j], 0.9)
    )
    deduped = (
        line_dedup.remove_repeated_lines(docs, 0.9)
        .where("lines_kept = 1")
        .select("doc_id")
    )
    retained_ids = [doc_id for (doc_id,) in to_sorted_tuples(deduped)]
    assert retained_ids == [
        n for n in range(len(texts)) if n == min(clusters.get(n, [n]))
    ]
    assert (
        retained_ids[:100] == list(range(100))
        and sum(100 <= n < 200 for n in retained_ids) <= 5
    )


def actual_and_expected_removals(spark, texts, threshold_pct):
    docs = make_documents(spark, enumerate(texts))
    left, right = (docs.selectExpr(f"doc_id AS {n}_id", f"text AS {n}") for n in "ab")
    max_distance = (
        f"int(greatest(length(a), length(b)) * {100 - threshold_pct} div 100)"
    )
    pairs = left.crossJoin(right).where(
        f"a_id < b_id AND levenshtein(a, b, {max_distance}) >= 0"
    )
    clusters = reference_components(to_sorted_tuples(pairs.select("a_id", "b_id")))
    duplicates = line_dedup.remove_repeated_lines(docs, threshold_pct / 100).where(
        "lines_removed = 1"
    )
    removed = {doc_id for (doc_id,) in to_sorted_tuples(duplicates.select("doc_id"))}
    return removed, {n for n, cluster in clusters.items() if n != min(cluster)}


@pytest.mark.parametrize("percent", [80, 90, 95])
def test_detects_near_duplicates_with_multiple_word_edits(spark, monkeypatch, percent):
    monkeypatch.setattr(line_dedup, "_KEYS_PER_SORT", 1_000)
    originals = [prose(seed, 12 + seed % 49).replace(".", "") for seed in range(120)]
    texts = originals + [
        mutate_text(text, n, 2 + n % 5) for n, text in enumerate(originals)
    ]
    removed, expected = actual_and_expected_removals(spark, texts, percent)
    assert expected and removed <= expected and len(removed) >= 0.99 * len(expected)


def test_short_line_dedup_matches_brute_force(spark):
    originals = [prose(seed, 3)[: 3 + seed % 16].strip() for seed in range(160)]
    mutations = (
        lambda t: f"x{t[1:]}",
        lambda t: f"{t[1:]}é",
        lambda t: f"x{t[1:4]}y{t[4:-1]}z",
    )
    texts = originals + [mutations[n % 3](text) for n, text in enumerate(originals)]
    removed, expected = actual_and_expected_removals(spark, texts, 80)
    assert expected and removed == expected


def test_handles_edge_case_rows_and_empty_table(spark):
    deduped = to_sorted_tuples(
        line_dedup.remove_repeated_lines(make_documents(spark, EDGE_CASE_ROWS))
    )
    assert Counter(row[:2] for row in deduped) == Counter(EDGE_CASE_ROWS)
    assert {row[-1] for row in deduped} == {0}
    assert line_dedup.remove_repeated_lines(make_documents(spark, [])).isEmpty()


def test_deletes_staged_fingerprints_and_lines_before_rewriting_documents(spark):
    shared_dir = Path(get_shared_folder(spark))
    existing_files = set(shared_dir.rglob("*.parquet"))
    docs = make_documents(
        spark, [(1, prose(1, 30)), (2, mutate_text(prose(1, 30), 0, 1))]
    )
    deduped = line_dedup.remove_repeated_lines(docs)
    new_files = set(shared_dir.rglob("*.parquet")) - existing_files
    stored_columns = {name for file in new_files for name in pq.read_schema(file).names}
    assert stored_columns and not stored_columns & {"blocks", "payload"}
    assert to_sorted_tuples(deduped.select("doc_id", "lines_removed")) == [
        (1, 0),
        (2, 1),
    ]


def test_prunes_unrelated_small_vocabulary_lines_before_levenshtein(monkeypatch):
    words = prose(1, 12).split()
    indices = np.arange(60)
    texts = pa.array(
        " ".join(random.Random(seed).choices(words, k=100)) for seed in range(60)
    )
    batch_spy = Mock(wraps=edit_distance._least_distances)
    scalar_spy = Mock(wraps=levenshtein)
    monkeypatch.setattr(edit_distance, "_least_distances", batch_spy)
    monkeypatch.setattr(edit_distance, "levenshtein", scalar_spy)
    assert not list(similar_pairs(texts, indices, indices[:, None] < indices, 0.8))
    assert batch_spy.call_count == 0 and scalar_spy.call_count < 20


def test_packed_fingerprints_preserve_blocking_keys(spark):
    docs = with_doc_key(
        make_documents(
            spark, [(1, f"Short one\n\n{prose(1, 40)}"), (2, None), (3, "a")]
        )
    )
    unpacked, packed = (
        {
            row.node: row.blocks
            for row in line_dedup.compute_line_fingerprints(
                docs, packed=is_packed
            ).collect()
        }
        for is_packed in (False, True)
    )
    assert len(unpacked) == 3
    assert {
        node: np.frombuffer(blocks, "i8").tolist() for node, blocks in packed.items()
    } == unpacked


def test_blocking_keys_are_independent_of_batching():
    def compute_blocking_keys(texts):
        return line_dedup._fingerprint_batch(pa.array(texts), 0.8, False)[1][
            -1
        ].to_pylist()

    texts = [prose(seed, 1 + seed) for seed in range(150)] + [
        " ".join("abcdefghijklmnopqrstuvw")
    ]
    assert compute_blocking_keys(texts) == [
        compute_blocking_keys([text])[0] for text in texts
    ]


@pytest.mark.parametrize("strip", [1, 5, 16])
def test_banded_distance_matches_reference(monkeypatch, strip):
    monkeypatch.setattr(edit_distance, "_STRIP", strip)
    rng = random.Random(strip)
    for _ in range(300):
        parts = ["".join(rng.choices("abc", k=rng.randrange(25))) for _ in range(3)]
        left, right = (
            "".join(rng.choices(parts, k=rng.randrange(5))) for _ in range(2)
        )
        distance = reference_edit_distance(left, right)
        for limit in (distance // 2, distance - 1, distance, distance + 1, 1_000):
            actual = levenshtein(left, right, limit)
            assert actual == distance or limit < actual < distance


def test_lightly_edited_lines_match_without_full_scan(monkeypatch):
    lower_bound_spy = Mock(wraps=edit_distance.least_edits)
    monkeypatch.setattr(edit_distance, "least_edits", lower_bound_spy)
    originals = [prose(seed, 60) for seed in range(50)]
    mutated = [mutate_text(text, seed, 1) for seed, text in enumerate(originals)]
    assert edit_distance.are_similar(originals, mutated, 0.8).all()
    assert sum(len(call.args[0]) for call in lower_bound_spy.call_args_list) == 0


@pytest.mark.parametrize("limit", [0, 1, 7, 30, 31, 38, 39, 90])
def test_batched_banded_distances_match_reference(limit):
    rng = random.Random(limit)
    pairs = [("", ""), ("a" * limit, "")]
    while len(pairs) < 40:
        parts = ["".join(rng.choices("ab 語", k=rng.randrange(40))) for _ in range(3)]
        left, right = (
            "".join(rng.choices(parts, k=rng.randrange(1, 5))) for _ in range(2)
        )
        if 0 <= len(left) - len(right) <= limit:
            pairs.append((left, right))
    actual = edit_distance._least_distances(*np.array(pairs, object).T, limit)
    expected = [min(reference_edit_distance(*pair), limit + 1) for pair in pairs]
    assert actual.clip(max=limit + 1).tolist() == expected


@pytest.mark.parametrize("total", [1, 700 << 20])
def test_finds_shared_blocking_keys_regardless_of_partition_count(spark, total):
    key_mask = (1 << line_dedup.KEY_BITS) - 1
    keys = np.append(
        [0, key_mask], np.random.default_rng(0).integers(1 << 61, size=1_000)
    )
    rows = [(keys[:size].tobytes(),) for size in (1_002, 300, 10, 10, 10)]
    shared_keys = line_dedup._find_shared_keys(
        spark.createDataFrame(rows, "blocks binary"), total
    )
    assert sorted(key for (key,) in shared_keys.collect()) == sorted(
        keys[:300] & key_mask
    )
