from hashlib import sha256

from cartstrata.llm.exact_dedup import DigestIndex, exact_duplicates, text_digest
from tests.llm.corpora import EDGE_CASE_ROWS, run_reference_sql, make_documents
from tests.support import assert_same_rows, executed_plan, to_sorted_tuples


def test_sample_matches_reference_sql(spark, sample):
    assert_same_rows(
        exact_duplicates(spark, sample), run_reference_sql("exact_duplicates", sample)
    )


def test_deduplicates_new_batches_against_persisted_index(spark, tmp_path):
    index_dir = str(tmp_path / "an index")
    initial_index = DigestIndex(spark, index_dir, expected_texts=60_000_000)
    assert initial_index.add(make_documents(spark, [])).isEmpty()
    initial_index.add(make_documents(spark, [(5, "a b"), (6, "a\t \nb"), (7, "A b")]))
    spark.sql(f"DROP TABLE {initial_index.table}")

    index = DigestIndex(spark, index_dir)
    batch = make_documents(
        spark, [(1, "a  b"), (2, "a b "), (3, "a b\r\n"), (4, "a b")]
    )
    for _ in range(2):
        assert to_sorted_tuples(index.add(batch).drop("text_sha256")) == [
            (1, 5, 1, False),
            (2, 2, 2, True),
            (3, 2, 2, False),
            (4, 4, 1, True),
        ]
        assert to_sorted_tuples(index.entries().select("keep_id")) == [
            (2,),
            (4,),
            (5,),
            (7,),
        ]

    plan = executed_plan(index.unseen(batch.select(text_digest().alias("digest"))))
    assert index.buckets == 20 and "SortMergeJoin" in plan and "LeftAnti" in plan
    assert "Bucketed: true" in plan and plan.count("Exchange") == 1


def test_handles_edge_case_rows(spark, tmp_path):
    rows = to_sorted_tuples(
        DigestIndex(spark, str(tmp_path)).add(make_documents(spark, EDGE_CASE_ROWS))
    )
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert rows[0][:4] == (None, None, 1, True)
    assert rows[2] == (-6, -7, 2, False, sha256(b"").hexdigest())
    assert rows[3] == (-5, -5, 1, True, sha256(b" ").hexdigest())
    assert [row[2] for row in rows if row[0] == -1] == [1, 2, 2]
