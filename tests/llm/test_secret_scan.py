import random
from string import ascii_letters, digits

import pytest
from pyspark.sql.functions import col, lit

from cartstrata.llm import secret_scan
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, prose
from tests.support import assert_same_rows, executed_plan, to_sorted_tuples


def random_line(seed):
    """Generate a random line that contains a fake credential if the seed is even."""
    rng = random.Random(seed)
    api_key = "".join(rng.choices(ascii_letters + digits, k=rng.randint(20, 40)))
    hex_value = rng.randbytes(20).hex()
    placeholder = "_".join(
        rng.sample(["insert", "your", "value", "here", "before", "running"], 4)
    )
    snippets = [
        f"api_key = '{api_key}'",
        f"api_key = '{placeholder}'",
        f"token: {hex_value}",
    ]
    return f"{prose(seed, 5)} {[*snippets, f'commit {hex_value}'][seed % 4]} {prose(-seed, 5)}"


def with_path(docs_df, path=None):
    return docs_df.withColumn("source", lit(path).cast("string"))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    docs_df = with_path(
        make_documents(
            spark, [(n, random_line(n)) for n in range(800)] + EDGE_CASE_ROWS
        ),
        "app.py",
    )
    docs_df.write.parquet(f"{folder}/documents.parquet")
    labelled_df = secret_scan.find_candidates(docs_df).where("doc_id BETWEEN 0 AND 399")
    labelled_df = labelled_df.withColumn("is_secret", col("doc_id") % 2 == 0)
    labelled_df.write.parquet(f"{folder}/findings.parquet")
    return str(folder)


def test_finds_candidate_values_and_offsets(spark):
    # Fake credentials for testing.
    text = f"é\U0001f600 pw=hunter22 {prose(1, 40_000)} db://me:s3cr3t!!@host 'quoted' {'A1' * 9}=="
    candidates = secret_scan.find_candidates(
        with_path(make_documents(spark, [(1, text)] * 2))
    ).collect()
    candidates.sort(key=lambda row: row.start)
    assert [row.value for row in candidates] == [
        "hunter22",
        "s3cr3t!!",
        "quoted",
        "A1" * 9 + "==",
    ]
    for row in candidates:
        assert text[row.start - len(row.before) :].startswith(
            row.before + row.value + row.after
        )


def test_context_window_includes_adjacent_candidates(spark):
    # Fake credentials for testing.
    texts = [
        f"GITHUB_CLIENT_SECRET={'0f' * 16}",
        'é {"api_key": "hunter22"}',
        '"abcdef' * 30,
    ]
    candidates = secret_scan.find_candidates(
        with_path(make_documents(spark, enumerate(texts)))
    ).collect()
    assert len(candidates) == 2 + 2 + 29
    for row in candidates:
        text = texts[row.doc_id]
        end = row.start + len(row.value)
        assert (row.before, row.after) == (text[: row.start][-40:], text[end:][:40])


def test_passwords_containing_at_sign_are_not_split(spark):
    # Fake credentials for testing.
    text = "password=P@ssw0rd123 pwd: Tr0ub4dor@3 pin = @dm1n2024 db://me:s3cr3t!!@host"
    candidates_df = secret_scan.find_candidates(
        with_path(make_documents(spark, [(1, text)]))
    )
    values = [
        value for _, value in to_sorted_tuples(candidates_df.select("start", "value"))
    ]
    assert values == ["P@ssw0rd123", "Tr0ub4dor@3", "@dm1n2024", "s3cr3t!!"]


def test_redaction_masks_only_secrets(spark, corpus):
    labelled_df = spark.read.parquet(f"{corpus}/findings.parquet")
    model = secret_scan.train_secret_model(
        labelled_df, ["insert", "your", "value", "before"]
    )
    lines = [random_line(seed) for seed in range(1000, 1004)]
    text = masked_text = "\U0001f600 " + "\n".join(lines)
    for secret in (lines[0].split("'")[1], lines[2].split("token: ")[1][:40]):
        masked_text = masked_text.replace(secret, secret_scan.MASK)

    def make_docs_df(doc_text):
        return with_path(
            make_documents(
                spark, [(1, doc_text), (1, doc_text), (None, doc_text), *EDGE_CASE_ROWS]
            )
        )

    redacted_df = secret_scan.redact_secrets(make_docs_df(text), model)
    assert_same_rows(redacted_df, make_docs_df(masked_text))
    assert not [
        keyword
        for keyword in ("Python", "Arrow", "UDF")
        if keyword in executed_plan(redacted_df)
    ]
    assert secret_scan.redact_secrets(make_docs_df(text).limit(0), model).isEmpty()


def test_forest_removes_false_positives_from_held_out_lines(spark, corpus):
    findings_df = secret_scan.secret_findings(spark, corpus)
    predictions = dict(to_sorted_tuples(findings_df.select("doc_id", "is_secret")))
    assert sum(predictions[n] == (n % 2 == 0) for n in range(400, 800)) >= 396
    assert set(predictions) == {-4, *range(800)} and not predictions[-4]
    assert not [
        keyword
        for keyword in ("Python", "Arrow", "UDF")
        if keyword in executed_plan(findings_df)
    ]


def test_empty_training_set_classifies_candidates_as_secrets(spark):
    empty_df = with_path(make_documents(spark, []))
    empty_training_df = secret_scan.find_candidates(empty_df).withColumn(
        "is_secret", lit(True)
    )
    model = secret_scan.train_secret_model(
        empty_training_df, secret_scan.find_common_words(empty_df)
    )
    assert secret_scan.classify_candidates(empty_training_df, model).isEmpty()
    candidates_df = secret_scan.find_candidates(
        with_path(make_documents(spark, [(None, random_line(1))]))
    )
    assert to_sorted_tuples(
        secret_scan.classify_candidates(candidates_df, model).select("is_secret")
    ) == [(True,)]
