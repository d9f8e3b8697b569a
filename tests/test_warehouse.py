import shutil
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr, lit

from cartstrata.operators.joins import skew_join
from cartstrata.sources import scratch
from cartstrata.sources.catalog import run_sql
from cartstrata.sources.scratch import materialize, create_small_dataframe, staged
from cartstrata.sources.warehouse import MissingTableError, Warehouse
from tests.support import executed_plan, to_sorted_tuples


@pytest.fixture
def table(warehouse):
    return warehouse.table("silver", "things")


@pytest.fixture
def rows(spark):
    return lambda *values: create_small_dataframe(
        spark, values, "key string, value int"
    )


def test_unpublished_table_cannot_be_read(table):
    with pytest.raises(MissingTableError):
        table.read()


def test_join_with_unpublished_table_is_optimized_away(table, rows):
    incoming_df = rows(("a", 1))
    unmatched_df = skew_join(
        table.read_or_empty(incoming_df),
        incoming_df,
        "key",
        "left_anti",
        nulls_match=True,
    )
    assert "Join" not in executed_plan(unmatched_df)


def test_replace_returns_row_count_and_preserves_reader_snapshots(table, rows):
    assert table.replace(rows(("a", 1), ("b", 2))) == 2
    snapshot_df = table.read()
    assert table.replace(rows()) == 0
    assert to_sorted_tuples(table.read()) == []
    assert to_sorted_tuples(snapshot_df) == [("a", 1), ("b", 2)]


def test_failed_write_preserves_table_and_leaves_no_orphan_files(
    spark, table, rows, tmp_path
):
    table.replace(rows(("a", 1)))
    failing_df = (
        spark.range(8).coalesce(1).selectExpr("if(id < 7, 'x', raise_error('stop'))")
    )
    with pytest.raises(PySparkException, match="stop"):
        table.replace(failing_df.toDF("key"))
    assert to_sorted_tuples(table.read()) == [("a", 1)]
    assert len(list(tmp_path.rglob("load-*"))) == 1


def test_append_with_same_label_is_idempotent(table, rows):
    for label in ["first", "second"]:
        for attempt in (1, 2):
            assert to_sorted_tuples(
                table.append(rows((label, attempt)), label=label)
            ) == [(label, 1)]
    assert to_sorted_tuples(table.read()) == [("first", 1), ("second", 1)]


def test_compaction_preserves_rows_and_label(table, rows):
    for key in "abc":
        table.append(rows((key, 1)), label=key)
    table.compact()
    assert len(table.read().inputFiles()) == 1 and table.holds("c")
    assert to_sorted_tuples(table.read()) == [("a", 1), ("b", 1), ("c", 1)]


def test_append_rejects_schema_mismatch(table, rows):
    table.append(rows(("a", 1)))
    with pytest.raises(ValueError, match="columns"):
        table.append(rows(("a", 1)).drop("value"))


def test_concurrent_write_conflict_is_detected(warehouse, table, rows):
    concurrent_writer = warehouse.table("silver", "things")
    with pytest.raises(FileExistsError):
        table.replace(
            rows(("slow", 1)),
            check=lambda _: concurrent_writer.replace(rows(("fast", 1))),
        )
    assert to_sorted_tuples(table.read()) == [("fast", 1)]


def test_upsert_rewrites_only_files_with_changed_keys(table, rows):
    table.replace(rows(("a", 1), ("b", 1), (None, 1)).repartitionByRange(3, "key"))
    original_files = set(table.read().inputFiles())
    table.upsert(rows((None, 2), ("c", 2)), ["key"])
    assert len(original_files & set(table.read().inputFiles())) == 2
    table.upsert(rows(("a", 3)), ["key"])
    assert to_sorted_tuples(table.read()) == [(None, 2), ("a", 3), ("b", 1), ("c", 2)]


def test_upsert_writes_only_new_rows_and_changed_files(spark, table):
    existing_df = spark.range(0, 4000, 1, 8).selectExpr(
        "md5(string(id)) AS key", "id AS value"
    )
    table.replace(existing_df)
    original_files = set(table.read().inputFiles())

    table.upsert(existing_df.where("value % 80 = 0"), ["key"])
    assert table.version().rows_written == 0
    new_df = spark.range(4000, 4007).selectExpr("md5(string(id)) AS key", "id AS value")
    table.upsert(new_df.union(existing_df.where("value % 90 = 0")), ["key"])
    assert table.version().rows_written == 7
    assert original_files <= set(table.read().inputFiles())

    table.upsert(existing_df.withColumn("value", expr("nullif(value, 3)")), ["key"])
    assert table.version().rows_written == 500
    assert table.read().selectExpr("count(*)", "count(value)").first() == (4007, 4006)


def test_partitioning_is_preserved_across_appends_deletes_and_compaction(table, rows):
    for batch in [[("a", 1), ("b", 2)], [], [("c", 1), ("d", 1), ("e", 3)]]:
        assert (
            to_sorted_tuples(table.append(rows(*batch), partition_by="value")) == batch
        )
    table.delete([rows(("d", 0), (None, 0)).select("key")])
    table.compact()
    assert to_sorted_tuples(table.read(["1", "3"])) == [("a", 1), ("c", 1), ("e", 3)]
    assert len(table.read(["1"]).inputFiles()) == 1


def test_expire_deletes_obsolete_files_of_target_table_only(warehouse, table, rows):
    other_table = warehouse.table("silver", "others")
    for target in (table, other_table, other_table):
        target.replace(rows(("old", 0)))
    table.replace(rows(("a", 1), ("b", 1), ("c", 1)).repartitionByRange(3, "key"))
    table.upsert(rows(("b", 2)), ["key"])

    assert table.expire().bytes_freed > 0
    assert (
        to_sorted_tuples(table.read())
        == to_sorted_tuples(table.read_storage())
        == [("a", 1), ("b", 2), ("c", 1)]
    )
    assert table.expire() == (0, [])
    assert other_table.read_storage().count() == 2


def test_expire_reports_untracked_loads_without_deleting_them(table, rows, tmp_path):
    table.replace(rows(("a", 1)))
    (load_dir,) = tmp_path.rglob("load-*")
    untracked_dir = shutil.copytree(load_dir, load_dir.with_name("load-of-another-run"))
    assert table.expire() == (0, [f"{table.folder}/{untracked_dir.name}"])
    assert list(untracked_dir.glob("*.parquet"))


def test_sql_reads_latest_table_version(warehouse, table, rows):
    query = "SELECT * FROM silver.things WHERE value > :least"
    table.replace(rows(("a", 1)).withColumn("file_pos", lit(1)))
    assert to_sorted_tuples(run_sql(warehouse, query, {"least": 0})) == [("a", 1)]
    table.append(rows(("b", 2), ("c", 0)).withColumn("file_pos", lit(2)))
    assert to_sorted_tuples(run_sql(warehouse, query, {"least": 0})) == [
        ("a", 1),
        ("b", 2),
    ]


def test_sql_is_isolated_between_warehouses(spark, warehouse, table, rows):
    table.replace(rows(("a", 1)))
    run_sql(warehouse, "SELECT * FROM silver.things")
    with pytest.raises(PySparkException, match="TABLE_OR_VIEW_NOT_FOUND"):
        run_sql(Warehouse(spark), "SELECT * FROM silver.things")


def test_intermediate_results_use_shared_folder(spark, rows):
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(shared_dir in file for file in materialize(rows(("a", 1))).inputFiles())
    original_paths = set(Path(shared_dir).iterdir())
    with staged(rows(("a", 1))) as staged_df:
        assert to_sorted_tuples(staged_df) == [("a", 1)]
    assert set(Path(shared_dir).iterdir()) == original_paths


def test_cluster_requires_shared_folder(spark, monkeypatch):
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "spark.unset.setting")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        scratch.get_shared_folder(spark)
