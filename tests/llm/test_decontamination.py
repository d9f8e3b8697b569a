import random
from collections import Counter
from hashlib import sha256

import pytest

from cartstrata.llm import decontamination
from cartstrata.sources.scratch import create_small_dataframe
from tests.llm.corpora import EDGE_CASE_ROWS, run_reference_sql, make_documents, prose
from tests.support import assert_same_rows, executed_plan, to_sorted_tuples

TWELVE_WORDS = "one two three four five six seven eight nine ten eleven twelve"
BENCHMARK_ITEMS = [
    (9, TWELVE_WORDS),
    (10, TWELVE_WORDS),
    (2, "Éa b"),
    (2, "Éa b"),
    (3, "?!"),
    (4, None),
    (None, "zz"),
]
CONTAMINATED_DOCS = [
    (1, "(So: ONE, two_three four five\nsix seven eight nine ten eleven.) Fine."),
    (2, "one two three four five six seven eight nine"),
    (3, "Éa B éa b ÉA-b"),
    (4, "- zz top"),
]


@pytest.fixture(scope="module")
def items(spark):
    return create_small_dataframe(spark, BENCHMARK_ITEMS, "item_id long, text string")


def digest(item_ids: str) -> str:
    return sha256(item_ids.encode()).hexdigest()


def test_sample_matches_reference_sql(spark, sample):
    report = decontamination.benchmark_contamination(spark, sample).toArrow()
    assert_same_rows(report, run_reference_sql("benchmark_contamination", sample))
    assert any(report["contaminated"].to_pylist())


def test_report_matches_hand_computed_values(spark, items):
    rows = to_sorted_tuples(
        decontamination.contamination_report(
            make_documents(spark, CONTAMINATED_DOCS + EDGE_CASE_ROWS), items
        )
    )
    assert len(rows) == len(CONTAMINATED_DOCS + EDGE_CASE_ROWS)
    assert (-7, 0, 0, 0, digest(""), False) in rows
    assert [row for row in rows if row[-1]] == [
        (1, 13, 11, 2, digest("10,9"), True),
        (3, 6, 4, 1, digest("2"), True),
        (4, 2, 1, 0, digest(""), True),
    ]


def test_removes_contaminated_spans_or_documents(spark, items):
    docs = make_documents(spark, CONTAMINATED_DOCS + EDGE_CASE_ROWS)
    clean_rows = [CONTAMINATED_DOCS[1], *EDGE_CASE_ROWS]
    redacted_rows = [(1, "(So: Fine."), (3, "éa b "), (4, "- top")]
    for decontaminate, expected in [
        (decontamination.remove_contaminated, clean_rows),
        (decontamination.remove_leaked_spans, clean_rows + redacted_rows),
    ]:
        result = decontaminate(docs, items)
        assert result.columns == docs.columns
        assert Counter(row[:2] for row in to_sorted_tuples(result)) == Counter(expected)


@pytest.mark.parametrize("limit", [0, 10_000], ids=["shuffled", "broadcast"])
def test_detects_contamination_at_end_of_long_text(spark, limit):
    docs = make_documents(spark, [(1, f"{prose(1, 50_000)} {prose(2, 30)}")] * 2)
    items = create_small_dataframe(
        spark, [(7, prose(2, 30))], "item_id long, text string"
    )
    leaks = decontamination.find_contaminated_docs(
        docs, items, max_broadcast_windows=limit
    )
    assert [row[2:] for row in to_sorted_tuples(leaks)] == [
        (list(range(50_000, 50_030)), ["7"])
    ]
    assert "Python" not in executed_plan(leaks) and "Arrow" not in executed_plan(leaks)


@pytest.mark.parametrize("limit", [0, 10_000], ids=["shuffled", "broadcast"])
def test_variable_length_items_match_brute_force(spark, limit):
    rng = random.Random(0)
    texts = [rng.choices("abc", k=size) for size in range(60)]
    items = [rng.choice(texts[20:])[-size:] for size in [*range(3, 14)] * 2]
    expected = []
    for doc_id, text in enumerate(texts):
        hits = [
            (str(item_id), start + offset)
            for item_id, item in enumerate(items)
            for window in (item[i : i + 10] for i in range(max(1, len(item) - 9)))
            for start in range(len(text))
            if text[start : start + len(window)] == window
            for offset in range(len(window))
        ]
        if hits:
            item_ids, positions = zip(*hits)
            expected.append((doc_id, sorted(set(positions)), sorted(set(item_ids))))

    docs = make_documents(spark, enumerate(map(" ".join, texts)))
    benchmark = create_small_dataframe(
        spark, list(enumerate(map(" ".join, items))), "item_id long, text string"
    )
    leaks = decontamination.find_contaminated_docs(
        docs, benchmark, max_broadcast_windows=limit
    )
    assert to_sorted_tuples(leaks.select("doc_id", "hit_words", "item_ids")) == expected


def test_handles_empty_tables(spark, items):
    assert decontamination.contamination_report(
        make_documents(spark, []), items
    ).isEmpty()
    assert (
        decontamination.remove_contaminated(
            make_documents(spark, CONTAMINATED_DOCS), items.limit(0)
        ).count()
        == 4
    )
