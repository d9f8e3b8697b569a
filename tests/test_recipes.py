import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from cartstrata.dataset import Dataset
from cartstrata.plans.recipes import SILVER_SPECS, CurationSpec
from cartstrata.plans.silver import curate_table, silver_orders
from cartstrata.schema import (
    APPROVED_AT,
    CUSTOMERS,
    DELIVERED_AT,
    ESTIMATED_DELIVERY,
    SHIPPED_AT,
    ORDERS,
    PRODUCTS,
    PURCHASED_AT,
)
from tests.support import assert_same_rows, to_sorted_tuples, write_exports


@pytest.mark.parametrize("column", [PURCHASED_AT, APPROVED_AT, DELIVERED_AT])
def test_primary_timestamps_are_validated_before_deduplication(spark, tmp_path, column):
    orders = [{"order_id": "o1"}, {"order_id": "o1", column: "2024-02-30"}]
    with pytest.raises(PySparkException, match=column):
        silver_orders(spark, write_exports(tmp_path, raw_orders=orders))


@pytest.mark.parametrize("column", [SHIPPED_AT, ESTIMATED_DELIVERY])
def test_secondary_timestamps_are_validated_after_deduplication(
    spark, tmp_path, column
):
    orders = [{"order_id": "o1"}, {"order_id": "o1", column: "sem data"}]
    assert (
        silver_orders(spark, write_exports(tmp_path / "a", raw_orders=orders)).count()
        == 1
    )
    with pytest.raises(PySparkException, match=column):
        silver_orders(spark, write_exports(tmp_path / "b", raw_orders=orders[::-1]))


def test_unknown_columns_pass_through_as_strings(spark, sample):
    orders_df = (
        Dataset(spark, sample).bronze(ORDERS).withColumn("promo.end_date", lit(7))
    )
    silver_df = SILVER_SPECS[ORDERS.name].apply(orders_df)
    assert to_sorted_tuples(silver_df.select("`promo.end_date`").distinct()) == [("7",)]


@pytest.mark.parametrize("table", [CUSTOMERS, PRODUCTS], ids=lambda table: table.name)
def test_curation_is_idempotent_and_independent_of_partitioning(spark, odd, table):
    spec = SILVER_SPECS[table.name]
    bronze_df = Dataset(spark, odd).bronze(table)
    assert_same_rows(
        spec.apply(spec.apply(bronze_df.repartition(5))), spec.apply(bronze_df)
    )


def test_transform_runs_before_deduplication(spark, tmp_path):
    payments = [("o1", "1", "debit", "1", "12,90"), ("o1", "1", " CREDIT ", "2", "5")]
    curated_df = curate_table(spark, write_exports(tmp_path, raw_payments=payments))
    assert to_sorted_tuples(curated_df) == [("o1", "1", "credit", "2", 5.0)]


def test_cast_failure_preserves_existing_table(spark, tmp_path, warehouse):
    exports = write_exports(
        tmp_path, raw_payments=[("o1", "1", "debit", "many", "5")] * 2
    )
    curate_table(spark, exports, warehouse.root, recipe=CurationSpec(), name="payments")
    int_cast_spec = CurationSpec(types={"payment_installments": "int"})
    with pytest.raises(PySparkException, match="many"):
        curate_table(
            spark, exports, warehouse.root, recipe=int_cast_spec, name="payments"
        )
    assert warehouse.table("silver", "payments").read().count() == 2


def test_type_map_rejects_unknown_columns(spark, sample):
    with pytest.raises(ValueError, match="payment_vaule"):
        curate_table(
            spark, sample, recipe=CurationSpec(types={"payment_vaule": "double"})
        )
