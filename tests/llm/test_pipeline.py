import pytest
from pyspark.sql.functions import col

import corpus_pipeline
from cartstrata.sources.scratch import materialize, create_small_dataframe
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, prose
from tests.support import to_sorted_tuples

FOOTER, QUESTION = prose(900, 14), prose(901, 15)
# "grox" is a made-up stand-in for a toxic word.
TOXIC_DOCS = [(n, f"{prose(n, 20)} grox {prose(-n, 20)} grox") for n in range(100, 140)]
CLEAN_DOCS = [(n, f"{prose(n + 200, 60)}\n{FOOTER}") for n in range(100)]
DUPLICATE_DOC = (200, CLEAN_DOCS[0][1])
REWRAPPED_DOC = (201, prose(201, 60).replace(". ", ".\n"))
CONTAMINATED_DOC = (202, f"{prose(902, 30)} {QUESTION}")
TYPED_COLUMNS = [
    "bigint(length(text)) AS n_chars",
    "TIMESTAMP '2024-03-10 02:30:00' AS fetched_at",
    "map('tags', array(1.5)) AS `left`",
    "named_struct('at', DATE '2024-01-01') AS cut",
    "CAST(NULL AS string) AS source",
]


def write_corpus(spark, folder, rows):
    labels = [(n, 0) for n, _ in CLEAN_DOCS] + [(n, 1) for n, _ in TOXIC_DOCS[:30]]
    tables = {
        "documents": make_documents(spark, rows).selectExpr("*", *TYPED_COLUMNS),
        "labels": create_small_dataframe(spark, labels, "doc_id long, toxic int"),
        "benchmark": create_small_dataframe(
            spark, [(1, QUESTION)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    folder = write_corpus(
        spark,
        tmp_path,
        [
            *CLEAN_DOCS,
            *TOXIC_DOCS,
            DUPLICATE_DOC,
            REWRAPPED_DOC,
            CONTAMINATED_DOC,
            *EDGE_CASE_ROWS,
        ],
    )
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    dropped_ids = {}
    for name, stage in corpus_pipeline.STAGES:
        stage_input_df = docs_df
        docs_df = materialize(stage(spark, docs_df, folder))
        dropped_df = stage_input_df.select("doc_id").subtract(docs_df.select("doc_id"))
        dropped_ids[name] = [n for (n,) in to_sorted_tuples(dropped_df)]
        assert name == "packing" or docs_df.dtypes == stage_input_df.dtypes
    assert dropped_ids == {
        "toxicity": [n for n, _ in TOXIC_DOCS],
        "line_dedup": [DUPLICATE_DOC[0]],
        "near_dedup": [REWRAPPED_DOC[0]],
        "decontamination": [CONTAMINATED_DOC[0]],
        "packing": [],
    }
    assert to_sorted_tuples(
        stage_input_df.where(col("text").contains(FOOTER)).select("doc_id")
    ) == [(0,)]
    assert stage_input_df.where("NOT n_chars <=> length(text)").isEmpty()


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["empty", "null"])
def test_run_handles_empty_input_and_null_text(spark, tmp_path, rows):
    pieces_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows))
    assert to_sorted_tuples(pieces_df.select("doc_id", "length")) == [
        (doc_id, 1) for doc_id, _ in rows
    ]
