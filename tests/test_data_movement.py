"""Check that jobs stay within their shuffle and storage size limits."""

import pytest

from cartstrata.models import categories
from cartstrata.models.recommendations import recommend
from cartstrata.operators import screening
from cartstrata.operators.cooccurrence import basket_centrality
from cartstrata.operators.joins import skew_join
from cartstrata.plans.recipes import CurationSpec
from cartstrata.plans.silver import build_silver
from cartstrata.schema import CATEGORY, PERSON_ID, PRODUCT_MEASURES
from cartstrata.sources.scratch import materialize, create_small_dataframe
from tests.support import executed_plan, measure_shuffle_bytes, to_sorted_tuples

ROW_COUNT = 20_000


@pytest.fixture
def wide(spark):
    """Return a DataFrame with about 160 bytes per row."""
    columns = (
        "id AS file_pos",
        "md5(string(id)) AS key",
        "sha2(string(id), 512) AS value",
    )
    return spark.range(0, ROW_COUNT, 1, 4).selectExpr(*columns)


@pytest.fixture
def table(warehouse, wide):
    bronze_table = warehouse.table("bronze", "things")
    bronze_table.replace(wide)
    return bronze_table


def test_delete_does_not_shuffle_retained_rows(spark, table, wide):
    delete_keys_df = wide.where("file_pos % 100 = 0").select("key")
    assert (
        0
        < measure_shuffle_bytes(spark, lambda: table.delete([delete_keys_df]))
        < 20 * ROW_COUNT
    )
    assert to_sorted_tuples(table.read()) == to_sorted_tuples(
        wide.where("file_pos % 100 > 0")
    )


def test_delete_is_exact_with_saturated_filter_or_mismatched_key_type(
    spark, table, wide, monkeypatch
):
    monkeypatch.setattr(screening, "BLOCKS", 1)
    positions_df = create_small_dataframe(spark, [(1,), (None,)], "file_pos int")
    table.delete([wide.where("file_pos % 100 = 0").select("key"), positions_df])
    assert to_sorted_tuples(table.read()) == to_sorted_tuples(
        wide.where("file_pos % 100 > 0 AND file_pos <> 1")
    )


def test_skew_join_has_low_shuffle_overhead(spark, wide):
    keys_df = wide.selectExpr("xxhash64(key) AS key")
    baseline_bytes = measure_shuffle_bytes(
        spark, lambda: keys_df.join(keys_df, "key").count()
    )
    assert (
        0
        < measure_shuffle_bytes(
            spark, lambda: skew_join(keys_df, keys_df, "key").count()
        )
        < 1.25 * baseline_bytes
    )


def test_category_scoring_limits_products_per_task(spark, monkeypatch):
    monkeypatch.setattr(categories, "PRODUCTS_PER_TASK", 2)
    num_tasks = spark.sparkContext.defaultParallelism + 3
    feature_exprs = [f"double(id % 2) AS {name}" for name in PRODUCT_MEASURES]
    products_df = spark.range(2 * num_tasks - 1).selectExpr(
        "string(id) AS product_id", "string(id % 2) AS known_category", *feature_exprs
    )
    predictions_df = categories.predict_categories(products_df, products_df)
    assert f", {num_tasks}), REPARTITION_BY_NUM" in executed_plan(predictions_df)
    assert "SortMergeJoin [measures" in executed_plan(predictions_df)
    assert (
        predictions_df.where("predicted_category = known_category").count()
        == 2 * num_tasks - 1
    )


def test_silver_shuffles_only_candidate_duplicates(spark, warehouse, table, wide):
    duplicate_exprs = (
        f"file_pos + {ROW_COUNT} AS file_pos",
        "if(file_pos < 500, NULL, key) AS key",
        "value",
    )
    table.append(wide.where("file_pos % 100 = 0").selectExpr(*duplicate_exprs))
    specs = {"things": CurationSpec(key=["key"])}
    assert (
        0
        < measure_shuffle_bytes(spark, lambda: build_silver(warehouse, recipes=specs))
        < 30 * ROW_COUNT
    )
    actual = to_sorted_tuples(warehouse.table("silver", "things").read())
    assert len(actual) == ROW_COUNT + 1 and actual == to_sorted_tuples(
        specs["things"].apply(table.read())
    )


def test_stored_ids_are_compressed(warehouse, table):
    assert warehouse.storage.size(table.folder) < 110 * ROW_COUNT


def test_recommendations_are_not_shuffled_as_individual_rows(spark):
    history_df = spark.range(ROW_COUNT).selectExpr(
        f"md5(string(id div 4)) AS {PERSON_ID}",
        f"string(pmod(xxhash64(id), 50) * 4 + id % 4) AS {CATEGORY}",
        "1L AS orders",
    )
    assert (
        0
        < measure_shuffle_bytes(spark, lambda: recommend(history_df, 5).toArrow())
        < 500 * ROW_COUNT
    )


def test_upsert_does_not_shuffle_unchanged_rows(spark, table, wide):
    updates_df = wide.where("file_pos % 100 = 0").selectExpr(
        "file_pos", "key", "'new' AS value"
    )
    assert (
        0
        < measure_shuffle_bytes(spark, lambda: table.upsert(updates_df, ["key"]))
        < 20 * ROW_COUNT
    )
    assert to_sorted_tuples(table.read()) == to_sorted_tuples(
        wide.where("file_pos % 100 > 0").union(updates_df)
    )


def test_intermediate_results_are_compressed_like_tables(warehouse, wide):
    assert (
        0
        < sum(map(warehouse.storage.size, materialize(wide).inputFiles()))
        < 110 * ROW_COUNT
    )


def test_centrality_joins_on_basket_names_only_once(spark):
    basket_name_expr = "array_join(transform(sequence(1, 16), n -> sha2(id div 2 || '-' || n, 512)), '')"
    items_df = spark.range(2_000).selectExpr(
        f"{basket_name_expr} AS basket", "string(id % 50) AS item"
    )
    total_name_bytes = 1_000 * 16 * 128
    assert (
        0
        < measure_shuffle_bytes(spark, lambda: basket_centrality(items_df, 1, 0.85))
        < 4 * total_name_bytes
    )
