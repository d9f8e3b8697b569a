import pytest

from cartstrata.llm import toxicity
from cartstrata.llm.corpus import read_table
from cartstrata.sources.scratch import create_small_dataframe
from tests.llm.corpora import EDGE_CASE_ROWS, SYLLABLES, make_documents, prose
from tests.support import to_sorted_tuples


def toxic_sentence(seed):
    """Return a sentence containing a variant of "grox", a made-up stand-in for a toxic word."""
    return f"{prose(seed, 3)} Grox{SYLLABLES[seed % 8]} {prose(-seed - 5000, 2)}"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            n,
            f"{prose(n, 45)} {toxic_sentence(n) if n % 5 == 0 else ''}! {prose(n + 1000, 27)}",
        )
        for n in range(300)
    ]
    label_rows = [(n, int(n % 5 == 0)) for n in range(300)] + [
        (-1, 0),
        (-7, 0),
        (-3, None),
        (None, 1),
    ]
    labels_df = create_small_dataframe(spark, label_rows, "doc_id long, toxic int")
    return toxicity.train_toxicity(
        make_documents(spark, rows + EDGE_CASE_ROWS), labels_df
    )


def test_locates_toxic_sentence_from_document_level_labels(spark, model):
    sentence = "Tü “groxwa” péra"
    docs_df = make_documents(
        spark, [(1, f"{prose(7000, 27_000)} {sentence}. {prose(7001, 18)}")]
    )
    (row,) = toxicity.score_toxicity(docs_df, model).collect()
    assert row.score > 0.9
    assert [row.text[span.start :][: span.length] for span in row.offending] == [
        sentence
    ]


def test_edge_case_rows_are_non_toxic_and_unchanged(spark, model):
    docs_df = make_documents(spark, [*EDGE_CASE_ROWS, (1, toxic_sentence(3))])
    scores = dict(
        to_sorted_tuples(
            toxicity.score_toxicity(docs_df, model).select("doc_id", "score")
        )
    )
    assert scores[-7] == scores[-6] == scores[-5] == 0
    assert to_sorted_tuples(toxicity.remove_toxic(docs_df, model)) == to_sorted_tuples(
        make_documents(spark, EDGE_CASE_ROWS)
    )


def test_handles_empty_training_set(spark):
    labels_df = create_small_dataframe(spark, [(1, 0)], "doc_id long, toxic int")
    untrained_model = toxicity.train_toxicity(make_documents(spark, []), labels_df)
    assert toxicity.remove_toxic(
        make_documents(spark, EDGE_CASE_ROWS), untrained_model
    ).count() == len(EDGE_CASE_ROWS)
    assert toxicity.score_toxicity(make_documents(spark, []), untrained_model).isEmpty()


def test_training_set_size_is_bounded_with_oversized_documents(spark, monkeypatch):
    rows = [
        (n, f"{prose(n, 45)} {toxic_sentence(n) if n % 5 == 0 else ''}")
        for n in range(300)
    ]
    rows += [(n, f"{toxic_sentence(n)}. " * 5_000) for n in range(300, 320, 5)]
    labels_df = create_small_dataframe(
        spark, [(n, int(n % 5 == 0)) for n, _ in rows], "doc_id long, toxic int"
    )
    docs_df = make_documents(spark, rows)
    training_sizes = []
    original_fit = toxicity._fit

    def spy_fit(bags, *args):
        training_sizes.append((len(bags), len(bags.flatten().flatten())))
        return original_fit(bags, *args)

    monkeypatch.setattr(toxicity, "_fit", spy_fit)
    model = toxicity.train_toxicity(docs_df, labels_df, max_occurrences=2_000)
    ((num_examples, num_occurrences),) = training_sizes
    assert num_examples == 300 and num_occurrences <= 2_000
    non_toxic_ids = to_sorted_tuples(
        toxicity.remove_toxic(docs_df, model).select("doc_id")
    )
    assert non_toxic_ids == [(n,) for n, _ in rows if n % 5]


def test_held_out_f1(spark, test_data):
    folder = str(test_data / "sf0.1")
    scores_df = toxicity.toxicity_scores(spark, folder).where("held_out")
    evaluation_df = scores_df.join(
        read_table(spark, folder, "labels"), "doc_id"
    ).select("toxic", "predicted")
    outcomes = to_sorted_tuples(evaluation_df)
    true_positives = outcomes.count((1, 1))
    misclassified = outcomes.count((1, 0)) + outcomes.count((0, 1))
    assert 2 * true_positives / (2 * true_positives + misclassified) >= 0.93
