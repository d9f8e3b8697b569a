"""Check that approximate results are within their stated error bounds."""

import pytest

from cartstrata.plain_sql import plain_sql
from cartstrata.reports import estimates
from tests.support import duckdb_rows, to_sorted_tuples, write_exports


@pytest.fixture(params=["large", "odd", "empty"])
def tables(request, test_data, odd, empty):
    return {"large": str(test_data / "sf0.1"), "odd": odd, "empty": empty}[
        request.param
    ]


def run_exact_query(sql, data_dir, **query_names):
    subqueries = {
        placeholder: f"({plain_sql(name)})" for placeholder, name in query_names.items()
    }
    return to_sorted_tuples(duckdb_rows(sql.format(**subqueries), data_dir))


def test_column_cardinality(spark, tables):
    exact_rows = run_exact_query(
        """SELECT table_name, column_name, count(cell_value), count(DISTINCT cell_value)
           FROM {columns} LEFT JOIN {cells} USING (table_name, column_name) GROUP BY ALL""",
        tables,
        columns="bronze_columns",
        cells="bronze_cells",
    )
    assert to_sorted_tuples(estimates.approx_column_cardinality(spark, tables)) == [
        (*row[:3], pytest.approx(row[3], rel=0.05)) for row in exact_rows
    ]


def test_active_buyers(spark, tables):
    exact_rows = run_exact_query(
        """WITH p AS (SELECT * FROM {purchases} WHERE customer_unique_id IS NOT NULL)
           SELECT m.*, count(*) FILTER (p.purchase_month = m.purchase_month),
                  count(DISTINCT customer_unique_id) FILTER (p.purchase_month = m.purchase_month),
                  count(DISTINCT customer_unique_id)
           FROM (SELECT DISTINCT customer_state, purchase_month FROM p) AS m
           JOIN p ON p.customer_state IS NOT DISTINCT FROM m.customer_state
                 AND date_diff('month', p.purchase_month, m.purchase_month) BETWEEN 0 AND 2
           GROUP BY ALL""",
        tables,
        purchases="purchases",
    )
    assert to_sorted_tuples(estimates.approx_active_buyers(spark, tables)) == [
        (*row[:3], *(pytest.approx(buyer_count, rel=0.05) for buyer_count in row[3:]))
        for row in exact_rows
    ]


def test_stored_sketches_support_longer_windows(spark, tmp_path, warehouse):
    export_dir = write_exports(
        tmp_path,
        raw_customers=[("c1", "u1"), ("c2", "u2")],
        raw_orders=[
            (f"o{i}", f"c{1 + i // 2}", None, f"2024-0{i}-01") for i in (1, 2, 3)
        ]
        + [("o9", "c1", None, "2024-09-01")],
    )
    estimates.approx_active_buyers(spark, export_dir, warehouse.root)
    sketches_df = warehouse.table("gold", estimates.BUYER_SKETCHES).read()
    monthly_counts = to_sorted_tuples(
        sketches_df.select("purchase_month", estimates.trailing_buyers(12))
    )
    assert [buyer_count for _, buyer_count in monthly_counts] == [1, 2, 2, 2]


def test_spend_quantiles(spark, tables):
    sql = "SELECT estado_cliente, list(total_gasto ORDER BY total_gasto) FROM {mart} GROUP BY ALL"
    spends_by_state = dict(run_exact_query(sql, tables, mart="exact_mart"))
    actual = to_sorted_tuples(estimates.approx_spend_quantiles(spark, tables))
    assert len(actual) == 5 * len(spends_by_state)
    for state, percentile, customer_count, spend in actual:
        assert customer_count == len(spends_by_state[state])
        ranks = [
            rank
            for rank, value in enumerate(spends_by_state[state], 1)
            if float(value) == spend
        ]
        assert (
            min(abs(rank - customer_count * percentile / 100) for rank in ranks)
            <= customer_count / 200 + 1
        )


def test_hot_keys(spark, tables):
    exact_rows = run_exact_query(
        """SELECT column_name, cell_value, count(*), (SELECT count(*) FROM raw_order_items)
           FROM {cells}
           WHERE table_name = 'raw_order_items' AND cell_value IS NOT NULL
             AND column_name IN ('product_id', 'seller_id', 'order_id')
           GROUP BY 1, 2""",
        tables,
        cells="bronze_cells",
    )
    actual = {
        row[:2]: row[2:]
        for row in to_sorted_tuples(estimates.approx_hot_keys(spark, tables))
    }
    for column, value, row_count, total in exact_rows:
        if (column, value) in actual:
            assert row_count >= total / 200
            assert actual.pop((column, value)) == (
                pytest.approx(row_count, abs=total / 200),
                total,
            )
        else:
            assert row_count < total / 100
    assert not actual


def test_hot_keys_preserve_empty_and_unicode_strings(spark, tmp_path):
    product_ids = ["", "ção\U0001f600", None]
    export_dir = write_exports(
        tmp_path,
        raw_order_items=[(None, "1", product_id) for product_id in product_ids],
    )
    actual = to_sorted_tuples(estimates.approx_hot_keys(spark, export_dir))
    assert actual == [
        ("product_id", product_id, 1, 3) for product_id in product_ids[:2]
    ]
