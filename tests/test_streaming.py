"""Streaming job tests with late and duplicate rows, and failures before the last batch commits."""

from contextlib import contextmanager
from datetime import date, datetime
from uuid import uuid4

import pytest
from pyspark.errors import StreamingQueryException

from cartstrata.dataset import Dataset
from cartstrata.schema import (
    DELIVERED_AT,
    ESTIMATED_DELIVERY,
    ITEMS,
    LANDING_FILES,
    ORDER_UPDATES,
    ORDERS,
    REVIEWS,
)
from cartstrata.sources.warehouse import CommitLog
from cartstrata.streaming.alerts import BadReviewAlerts, delivery_and_review_events
from cartstrata.streaming.base import read_feed
from cartstrata.streaming.ingest import BronzeOrderFiles, SilverItems
from cartstrata.streaming.orders import DailyOrders, OrderStatus
from cartstrata.streaming.totals import CustomerTotals
from tests.support import executed_plan, to_sorted_tuples, write_exports, write_table


class StreamSource:
    def __init__(self, spark, parent_dir, table):
        self.folder = parent_dir / table.name
        self.table = table
        self.folder.mkdir()
        self.stream = read_feed(spark, str(self.folder), table)

    def deliver(self, *rows):
        write_table(self.folder / f"{uuid4().hex}.parquet", self.table, rows)


@contextmanager
def killed_after_next_write():
    original_add = CommitLog.add

    def add_then_fail(commit_log, entry):
        original_add(commit_log, entry)
        raise RuntimeError("killed")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(CommitLog, "add", add_then_fail)
        with pytest.raises(StreamingQueryException, match="killed"):
            yield


def run_with_injected_failures(job, stream, writes):
    """Inject a failure after each of the batch's writes in turn, then run the job to completion."""
    for _ in range(writes):
        with killed_after_next_write():
            job.catch_up(stream)
    job.catch_up(stream)


def item(file_pos, order_id, item_id, product="p1", price="1"):
    values = (order_id, item_id, product, None, None, price)
    return {"file_pos": file_pos, **dict(zip(ITEMS.columns, values))}


def test_running_stream_uses_bounded_batches_with_adaptive_execution(
    spark, tmp_path, warehouse
):
    batch_stats = []

    class SilverItemsSpy(SilverItems):
        def apply(self, batch, label):
            batch_stats.append(
                (batch.count(), "AdaptiveSparkPlan" in executed_plan(batch.distinct()))
            )
            super().apply(batch, label)

    source = StreamSource(spark, tmp_path, ITEMS)
    job = SilverItemsSpy(warehouse)
    source.deliver(item(2, "o1", "1"))
    source.deliver(item(1, "o1", "1"))
    query = job.start(
        read_feed(spark, str(source.folder), ITEMS, 1), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert batch_stats == [(1, True), (1, True)]
    assert [row[0] for row in to_sorted_tuples(job.result())] == [1]


def test_bronze_order_files(spark, tmp_path, warehouse):
    source = StreamSource(spark, tmp_path, LANDING_FILES)
    job = BronzeOrderFiles(warehouse)
    now = datetime(2024, 1, 1)
    source.deliver(
        (1, "orders", now, "order_id\no1\no1"), (2, "reviews", now, "order_id\no2")
    )
    job.catch_up(source.stream)
    source.deliver((3, "orders", now, "x,order_id\n1,NA"), (4, "orders", now, None))
    run_with_injected_failures(job, source.stream, writes=2)

    ingested_df = job.result().select("file_id", "record_no", "order_id")
    assert to_sorted_tuples(ingested_df) == [(1, 1, "o1"), (1, 2, "o1"), (3, 1, None)]
    assert to_sorted_tuples(job.rejected.read().select("file_id", "status")) == [
        (4, "missing")
    ]


def test_silver_items(spark, tmp_path, warehouse):
    source = StreamSource(spark, tmp_path, ITEMS)
    job = SilverItems(warehouse)
    source.deliver(item(5, "o1", "1"), item(6, "o1", "1"), item(2, None, None))
    job.catch_up(source.stream)
    assert [row[0] for row in to_sorted_tuples(job.result())] == [2, 5]
    source.deliver(item(1, "o1", "1"), item(3, None, None), item(4, "o1", "01"))
    run_with_injected_failures(job, source.stream, writes=1)
    assert [row[0] for row in to_sorted_tuples(job.result())] == [1, 2, 4]


def test_stream_can_expire_replaced_files(spark, tmp_path, warehouse):
    source = StreamSource(spark, tmp_path, ITEMS)
    job = SilverItems(warehouse)
    for file_pos in (4, 3, 2, 1):
        source.deliver(item(file_pos, "o1", "1"))
        job.start(source.stream, expire=True).awaitTermination()
    assert [row[0] for row in to_sorted_tuples(job.result())] == [1]
    assert [row[0] for row in to_sorted_tuples(job.items.read_storage())] == [1, 2]


def test_daily_orders_stay_correct_across_compaction(
    spark, tmp_path, warehouse, monkeypatch
):
    monkeypatch.setattr("cartstrata.streaming.base.BATCHES_PER_COMPACTION", 2)
    static_dir = write_exports(
        tmp_path / "static", raw_customers=[("c1", "u1", None, None, "SP")]
    )
    source = StreamSource(spark, tmp_path, ORDERS)
    job = DailyOrders(warehouse, Dataset(spark, static_dir))
    matched = ("o1", "c1", None, "2024-06-01 10:00:00")
    unmatched = ("o2", "c9", None, "2024-06-01")
    source.deliver(
        matched, unmatched, (None, "c1", None, "2024-06-01"), ("o3", "c1", None, "soon")
    )
    job.catch_up(source.stream)
    new_order = ("o4", "c1", None, "2024-06-01")
    late_order = ("o1", "c1", None, "2020-01-01")
    source.deliver(matched, unmatched, new_order, late_order)
    run_with_injected_failures(job, source.stream, writes=3)

    arrivals_df = job.arrivals.read()
    assert (
        len(arrivals_df.inputFiles())
        == arrivals_df.select("week").distinct().count()
        == 2
    )
    assert to_sorted_tuples(job.result()) == [
        (date(2020, 1, 1), "SP", 1, 1),
        (date(2024, 6, 1), None, 1, 2),
        (date(2024, 6, 1), "SP", 2, 3),
    ]


@pytest.mark.parametrize("kind", ["daily", "alerts", "totals"])
def test_late_rows_scan_only_affected_partitions(spark, tmp_path, warehouse, kind):
    days = [f"2024-{month:02d}-10" for month in range(1, 7)]
    orders = [(day, "c1", None, day, None, None, day) for day in days]
    static_dir = write_exports(
        tmp_path / "static", raw_customers=[("c1", "u1")], raw_orders=orders
    )
    source = StreamSource(spark, tmp_path, ITEMS if kind == "totals" else ORDERS)
    rows, stream = orders, source.stream
    if kind == "daily":
        job = DailyOrders(warehouse, Dataset(spark, static_dir))
    elif kind == "alerts":
        job = BadReviewAlerts(warehouse)
        stream = delivery_and_review_events(
            stream, StreamSource(spark, tmp_path, REVIEWS).stream
        )
    else:
        job = CustomerTotals(warehouse, Dataset(spark, static_dir))
        rows = [(day, "1") for day in days]
    source.deliver(*rows)
    job.catch_up(stream)

    # Corrupt all but the first and last weekly partitions, so the job fails unless they are pruned.
    partition_files = sorted(tmp_path.rglob("partition_value=*/*.parquet"))
    assert len(partition_files) == len(days)
    for file in partition_files[1:-1]:
        file.write_bytes(b"made up for the test")
    source.deliver(rows[0], rows[-1])
    job.catch_up(stream)


def test_order_becomes_overdue_without_an_update(spark, tmp_path, warehouse):
    def make_update(day, order_id, status, **overrides):
        values = {
            "order_id": order_id,
            "order_status": status,
            ESTIMATED_DELIVERY: "2024-01-05 09:00:00",
        }
        return {"exported_at": datetime(2024, 1, day, 23), **values, **overrides}

    source = StreamSource(spark, tmp_path, ORDER_UPDATES)
    job = OrderStatus(warehouse)
    delivered_update = make_update(5, "o3", "shipped", **{DELIVERED_AT: "2024-01-04"})
    source.deliver(
        make_update(5, "o1", None), make_update(5, "o2", "canceled"), delivered_update
    )
    job.catch_up(source.stream)
    assert job.result().where("overdue").isEmpty()
    source.deliver(make_update(6, None, None), make_update(1, "o2", "created"))
    run_with_injected_failures(job, source.stream, writes=1)

    assert to_sorted_tuples(job.result().drop("last_exported_at")) == [
        ("o1", None, 1, True),
        ("o2", "canceled", 2, False),
        ("o3", "shipped", 1, False),
    ]


def test_customer_totals_retract_superseded_item(spark, tmp_path, warehouse):
    static_dir = write_exports(
        tmp_path / "static",
        raw_customers=[("c1", "u1"), ("c1", "u2"), ("c3", "u3")],
        raw_orders=[("o1", "c1"), ("o2", "c1"), ("o3", "c3")],
        raw_products=[("p1", "Books"), ("p2", "Toys")],
    )
    source = StreamSource(spark, tmp_path, ITEMS)
    job = CustomerTotals(warehouse, Dataset(spark, static_dir))
    source.deliver(
        item(9, "o1", "1", "p1", "100"), item(2, "o3", None), item(3, "lost", "1")
    )
    job.catch_up(source.stream)
    assert to_sorted_tuples(job.result())[0] == ("u1", 1, 1, 100.0, "books")
    source.deliver(
        item(1, "o1", "1", "p2", "-5"), item(4, "o2", "1", None), item(8, "o3", None)
    )
    run_with_injected_failures(job, source.stream, writes=3)

    assert to_sorted_tuples(job.result()) == [
        ("u1", 2, 2, -4.0, "toys"),
        ("u2", 2, 2, -4.0, "toys"),
        ("u3", 1, 1, 1.0, "books"),
    ]


def test_alerts_fire_once_regardless_of_arrival_order(spark, tmp_path, warehouse):
    def make_delivery(order_id):
        return {"order_id": order_id, DELIVERED_AT: "2024-03-09 12:00:00"}

    def make_review(review_id, order_id, answered_at, score="1"):
        return (review_id, order_id, score, None, None, None, answered_at)

    orders = StreamSource(spark, tmp_path, ORDERS)
    reviews = StreamSource(spark, tmp_path, REVIEWS)
    job = BadReviewAlerts(warehouse)
    events = delivery_and_review_events(orders.stream, reviews.stream)
    review_at_delivery = make_review("together", "o1", "2024-03-09 12:00:00")
    orders.deliver(make_delivery("o1"))
    reviews.deliver(
        review_at_delivery, make_review("review first", "o2", "2024-03-10", "2")
    )
    job.catch_up(events)
    orders.deliver(make_delivery("o1"), make_delivery("o2"))
    reviews.deliver(
        review_at_delivery, make_review("too early", "o1", "2024-03-09 11:59:59")
    )
    run_with_injected_failures(job, events, writes=2)
    reviews.deliver(
        make_review("last moment", "o1", "2024-03-16 12:00:00"),
        make_review("too late", "o1", "2024-03-16 12:00:01"),
        make_review("not bad", "o1", "2024-03-16 12:00:00", "3"),
    )
    job.catch_up(events)

    assert [row[:3] for row in to_sorted_tuples(job.result())] == [
        ("o1", "last moment", 1),
        ("o1", "together", 1),
        ("o2", "review first", 2),
    ]
