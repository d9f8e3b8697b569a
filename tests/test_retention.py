import pytest

from cartstrata.plans import retention
from cartstrata.plans.backfill import mart_quarter_backfill
from cartstrata.plans.refresh import load_audit
from cartstrata.schema import PERSON_ID
from cartstrata.sources import storage
from cartstrata.sources.scratch import create_small_dataframe
from cartstrata.sources.warehouse import Table
from tests.support import to_sorted_tuples, write_exports


@pytest.fixture
def shop(spark, tmp_path, warehouse):
    """Return a warehouse in which every record to erase for one person has an ID containing "gone"."""
    customer_by_order = {
        "gone-o1": "gone-c1",
        "gone-o2": "gone-c2",
        "o3": "shared",
        "o4": "c4",
    }
    exports = write_exports(
        tmp_path / "exports",
        raw_customers=[
            *(
                (customer_id, "gone")
                for customer_id in ("gone-c1", "gone-c2", "shared")
            ),
            ("gone-c2", None),
            ("shared", "u3"),
            ("c4", "u4"),
        ],
        raw_orders=[
            (*ids, None, "2024-01-01")
            for ids in [*customer_by_order.items(), ("gone-o1", "c4")]
        ],
        raw_order_items=[(order_id, "1") for order_id in [*customer_by_order, None]],
        raw_reviews=[("r1", "gone-o2"), ("r2", "o4")],
    )
    load_audit(spark, exports, warehouse.root)
    return warehouse


@pytest.fixture
def leaving(spark):
    return create_small_dataframe(spark, [("gone",), (None,)], f"{PERSON_ID} string")


def test_erasure_retry_removes_all_personal_data_after_failure(spark, shop, leaving):
    mart_quarter_backfill(spark, shop.root, shop.root)
    original_delete = Table.delete

    def fail_on_orders(table, values):
        assert table.name != "silver.raw_orders", "stopped"
        original_delete(table, values)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        AssertionError, match="stopped"
    ):
        patch.setattr(Table, "delete", fail_on_orders)
        retention.erase_persons(shop, leaving)
    retention.erase_persons(shop, leaving)

    stored_rows = {
        table.name: to_sorted_tuples(table.read_storage())
        for table in shop.all_tables()
    }
    assert "gone" not in str(stored_rows)
    assert [row[1] for row in stored_rows["bronze.raw_order_items"]] == [
        "o3",
        "o4",
        None,
    ]
    assert [row[1] for row in stored_rows["gold.dm_vendas_clientes_by_quarter"]] == [
        "u3",
        "u4",
    ]
    assert retention.erase_persons(shop, leaving).where("rows_erased <> 0").isEmpty()


def test_erasure_reports_files_remaining_from_previous_runs(
    spark, shop, leaving, monkeypatch
):
    monkeypatch.setattr(storage, "_own_folders", set())
    with pytest.raises(retention.IncompleteErasureError) as exc_info:
        retention.erase_persons(shop, leaving)
    assert "gone" not in str(
        [to_sorted_tuples(table.read()) for table in shop.all_tables()]
    )
    superseded_paths = [
        row[2] for row in to_sorted_tuples(retention.superseded_paths(spark, shop.root))
    ]
    assert sorted(superseded_paths) == sorted(exc_info.value.paths)
    assert all(map(shop.storage.exists, superseded_paths))
