"""Test the bronze, silver and gold refresh from CSV exports against hand-computed results."""

import pytest
from pyspark.errors import PySparkException

from cartstrata.dataset import Dataset
from cartstrata.plans import refresh
from cartstrata.plans.bronze import export_paths, ingest_export
from cartstrata.plans.layer_sql import sql_over_layers
from cartstrata.reports.customers import top_spenders_by_state
from cartstrata.schema import MART, MART_INPUTS, MART_TYPES, ORDERS
from cartstrata.sources.warehouse import CommitLog, Warehouse
from tests import small_shop
from tests.support import executed_plan, to_sorted_tuples


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    """Return a fully refreshed, shared warehouse that tests must treat as read-only."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("built")))
    exports = small_shop.write_csv(tmp_path_factory.mktemp("exports"))
    (exports / "raw_orders.csv").rename(exports / "orders 2018.csv")
    refresh.full_refresh(
        spark, str(exports), warehouse.root, {"raw_orders": "orders 2018.csv"}
    )
    return warehouse


@pytest.fixture
def sources(shop_csv):
    return {
        table.name: export_paths(str(shop_csv))[table.name] for table in MART_INPUTS
    }


def overwrite_orders_csv(csv_dir, *records):
    (csv_dir / "raw_orders.csv").write_text(
        "\n".join([",".join(ORDERS.columns), *records])
    )


def test_mart_has_expected_schema_and_rows(built):
    mart_df = built.table("gold", MART).read()
    assert mart_df.dtypes == list(MART_TYPES.items())
    assert to_sorted_tuples(mart_df) == small_shop.EXPECTED_MART


def test_silver_tables_have_expected_counts_and_values(built):
    silver = {name: table.read() for name, table in built.tables("silver").items()}
    assert {name: df.count() for name, df in silver.items()} == small_shop.SILVER_ROWS
    zip_codes = dict(
        silver["raw_customers"]
        .select("customer_id", "customer_zip_code_prefix")
        .collect()
    )
    assert [zip_codes[customer_id] for customer_id in ("c1", "c3", "c4")] == [
        "01310",
        None,
        "30140",
    ]
    assert to_sorted_tuples(silver["raw_sellers"].select("seller_zip_code_prefix")) == [
        ("04001",),
        ("123",),
    ]
    assert to_sorted_tuples(
        silver["raw_reviews"].select("review_score", "review_comment_message")
    ) == [
        (None, None),
        ("5", 'said "ótimo", then\na second line'),
    ]


def test_top_spenders_read_from_materialized_mart(spark, built):
    top_spenders_df = top_spenders_by_state(spark, built.root)
    assert [row.customer_unique_id for row in top_spenders_df.collect()] == [
        "u1",
        "u2",
        "u6",
        "u4",
    ]
    assert all(f"/gold/{MART}/" in file for file in top_spenders_df.inputFiles())
    assert "EqualTo(estado_cliente,SP)" in executed_plan(top_spenders_df)


def test_mart_prunes_unused_columns(spark, sample):
    plan = executed_plan(top_spenders_by_state(spark, sample))
    assert "freight_value" in plan
    assert not [
        name
        for name in ("seller_id", "order_status", "product_weight_g")
        if name in plan
    ]


def test_sql_over_layers_queries_gold_mart(spark, built):
    query = """SELECT customer_unique_id, total_gasto FROM gold.dm_vendas_clientes
              WHERE estado_cliente = 'SP' ORDER BY total_gasto DESC LIMIT 1;"""
    assert to_sorted_tuples(sql_over_layers(spark, built.root, query)) == [("u1", 77.0)]


def test_bronze_report_profiles_stored_strings(spark, shop_csv):
    (shop_csv / "raw_payments.csv").write_text("order_id,payment_sequential\n")
    report = to_sorted_tuples(refresh.bronze_ingest_all(spark, str(shop_csv)))
    assert ("raw_sellers", "seller_zip_code_prefix", 3, 0, 3, 13) in report
    assert ("raw_sellers", "seller_city", 3, 3, 0, 0) in report
    assert not [row for row in report if row[0] == "raw_payments"]


def test_header_only_export_preserves_existing_table(
    warehouse, shop_csv, sources, caplog
):
    ingest_export(warehouse, "raw_orders", sources["raw_orders"])
    overwrite_orders_csv(shop_csv)
    assert (
        ingest_export(warehouse, "raw_orders", sources["raw_orders"]).status
        == "skipped"
    )
    assert "has no rows" in caplog.text
    assert warehouse.table("bronze", "raw_orders").read().count() == 9


def test_missing_export_blocks_downstream_layers(warehouse, sources):
    with pytest.raises(FileNotFoundError):
        refresh.refresh(
            warehouse, sources | {"raw_products": sources["raw_products"] + ".gone"}
        )
    assert len(warehouse.tables("bronze")) == 3
    assert not warehouse.tables("silver")


def test_invalid_timestamp_preserves_silver_and_gold(warehouse, shop_csv, sources):
    refresh.refresh(warehouse, sources)
    overwrite_orders_csv(shop_csv, "o1,c1,created,not a date")
    with pytest.raises(PySparkException, match="not a date"):
        refresh.refresh(warehouse, sources)
    assert Dataset(warehouse.spark, warehouse.root).orders().count() == 8
    assert (
        to_sorted_tuples(warehouse.table("gold", MART).read())
        == small_shop.EXPECTED_MART
    )


def test_resume_completes_interrupted_refresh(spark, warehouse, shop_csv, sources):
    refresh.refresh(warehouse, sources)
    overwrite_orders_csv(shop_csv, "o2,c6,created,2020-01-01")
    original_add = CommitLog.add

    def exit_before_mart_commit(commit_log, entry):
        if "total_gasto" in str(entry):
            raise SystemExit
        original_add(commit_log, entry)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(CommitLog, "add", exit_before_mart_commit)
        refresh.refresh(warehouse, sources)
    assert (
        to_sorted_tuples(warehouse.table("gold", MART).read())
        == small_shop.EXPECTED_MART
    )

    overwrite_orders_csv(shop_csv, "o9,c1,created,2021-01-01")
    load_results = refresh.resume(Warehouse(spark, warehouse.root))
    assert load_results[-1] == ("gold", MART, 1, "loaded")
    assert to_sorted_tuples(warehouse.table("gold", MART).read())[0][:5] == (
        "u5",
        "PR",
        "curitiba",
        1,
        55.0,
    )
    for layer in ("bronze", "silver", "gold"):
        assert {
            table.version().number for table in warehouse.tables(layer).values()
        } == {2}
