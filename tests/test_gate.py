import pytest
from pyspark.sql.functions import lit
from cartstrata.quality import keys
from cartstrata.quality.gate import (
    QualityError,
    enforce_quality_checks,
    mart_quality_gate,
)
from cartstrata.quality.profile import preview_rows
from cartstrata.schema import MART, MART_TYPES, PERSON_ID
from cartstrata.sources.scratch import create_small_dataframe
from tests import small_shop
from tests.support import to_sorted_tuples

FIRST = "data_primeira_compra"
LAST = "data_ultima_compra"


@pytest.fixture
def mart(spark):
    ddl = ", ".join(f"{name} {data_type}" for name, data_type in MART_TYPES.items())
    return create_small_dataframe(spark, small_shop.EXPECTED_MART, ddl)


def violations(check_results):
    return {
        result.check_name: result.violations
        for result in check_results
        if not result.passed
    }


@pytest.mark.parametrize(
    ("damage", "expected"),
    [
        (lambda df: df.union(df.limit(1)).union(df.limit(1)), {"key_unique": 2}),
        (
            lambda df: df.replace(["u1", "u2"], None, PERSON_ID),
            {"key_not_null": 2, "key_unique": 1},
        ),
        (
            lambda df: df.withColumns({FIRST: df[LAST], LAST: df[FIRST]}),
            {"date_order": 1},
        ),
        (lambda df: df.drop("cidade_cliente", LAST), {"required_columns": 2}),
    ],
)
def test_quality_error_reports_failed_blocking_checks(mart, damage, expected):
    with pytest.raises(QualityError, match=next(iter(expected))) as exc_info:
        enforce_quality_checks(damage(mart))
    assert violations(exc_info.value.findings) == expected


def test_negative_recency_and_extra_columns_do_not_block(mart):
    modified_df = mart.withColumns(
        {"dias_desde_ultima_compra": lit(-1), "extra": lit(1)}
    )
    assert violations(enforce_quality_checks(modified_df)) == {
        "recency_not_negative": 5
    }


def test_quality_gate_validates_stored_mart(spark, warehouse, mart):
    warehouse.table("gold", MART).replace(mart.drop("total_gasto"))
    with pytest.raises(QualityError, match=r"required_columns \(1\)"):
        mart_quality_gate(spark, warehouse.root)


def test_preview_and_duplicate_key_check_support_silver_layer(spark, sample):
    preview_df = preview_rows(spark, sample, 1, "silver").where(
        "table_name = 'raw_orders'"
    )
    assert preview_df.count() == 8
    assert keys.duplicate_key_rows(spark, sample, layer="silver").isEmpty()
