from datetime import date, datetime
from cartstrata.plans import incremental
from cartstrata.plans.backfill import mart_quarter_backfill, read_snapshot
from cartstrata.plans.refresh import load_audit, resume
from cartstrata.schema import CUSTOMERS, MART, ORDER_UPDATES, ORDERS, PERSON_ID
from cartstrata.sources.scratch import create_small_dataframe
from tests.support import to_sorted_tuples, write_exports

CUSTOMER_ROWS = [(f"c{i}", f"u{i}") for i in range(1, 5)]


def test_merge_customer_batch_keeps_earliest_row(spark, warehouse):
    batches = [
        [(5, "late", "u1", "CEP 01310"), (1, "first", None, None)],
        [
            (2, "early", "u1", "123"),
            (9, "second", None, None),
            (7, "new", "u2", "20040-000"),
        ],
    ]
    table = warehouse.table("silver", "customers")
    for batch_id in (0, 1, 0, 1):
        batch_df = create_small_dataframe(
            spark, [(*row, None, None) for row in batches[batch_id]], CUSTOMERS.ddl
        )
        incremental.merge_customer_batch(table, batch_df, batch_id)
    assert to_sorted_tuples(table.read()) == [
        (1, "first", None, None, None, None, 0, 0),
        (2, "early", "u1", None, None, None, 0, 1),
        (7, "new", "u2", "20040", None, None, 1, 1),
    ]


def test_reassigned_order_moves_spend_to_new_customer(spark, tmp_path):
    updated_at = datetime(2024, 2, 1)
    export_dir = write_exports(
        tmp_path,
        raw_customers=CUSTOMER_ROWS,
        raw_orders=[(f"o{i}", f"c{i}", "created", "2024-01-01") for i in (1, 2, 3)],
        raw_order_items=[("o1", "1", "p1", "s1", None, "10", "1")],
        order_updates=[
            (updated_at, "o1", "c2", "created", "2024-01-01"),
            (updated_at, "o3", "c3", "created", "2024-01-01T00:00:00"),
            (updated_at, "o4", "c4", "created", "2024-01-11"),
        ],
    )
    mart_df = incremental.mart_incremental_refresh(spark, export_dir)
    metrics_df = mart_df.select(
        PERSON_ID, "total_gasto", "dias_desde_ultima_compra", "merge_action"
    )
    assert to_sorted_tuples(metrics_df) == [
        ("u2", 11.0, 10, "refreshed"),
        ("u3", 0.0, 10, "carried"),
        ("u4", 0.0, 0, "inserted"),
    ]


def test_backfill_overwrites_only_requested_quarter(spark, tmp_path, warehouse):
    q1_start = date(2024, 1, 1)
    q2_start = date(2024, 4, 1)
    orders = [
        ("o1", "c1", "delivered", "2024-03-30", None, None, "2024-04-01"),
        ("o2", "c2", "created", "2024-04-09"),
    ]
    initial_dir = write_exports(
        tmp_path / "a", raw_customers=CUSTOMER_ROWS, raw_orders=orders
    )
    mart_quarter_backfill(spark, initial_dir, warehouse.root)
    original_q1_files = read_snapshot(warehouse, q1_start).inputFiles()

    orders.append(("o3", "c3", "created", "2024-01-05"))
    updated_dir = write_exports(
        tmp_path / "b", raw_customers=CUSTOMER_ROWS, raw_orders=orders
    )
    snapshots_df = mart_quarter_backfill(
        spark, updated_dir, warehouse.root, quarters=[q2_start]
    )
    assert read_snapshot(warehouse, q1_start).inputFiles() == original_q1_files
    assert to_sorted_tuples(
        snapshots_df.select("quarter_start", PERSON_ID, "avg_delivery_time_days")
    ) == [
        (q1_start, "u1", None),
        (q2_start, "u1", 2.0),
        (q2_start, "u2", None),
        (q2_start, "u3", None),
    ]
