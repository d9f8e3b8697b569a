"""Test edge cases of the reports against hand-computed results."""

from datetime import date, datetime

from cartstrata.plans import fact, incremental, star
from cartstrata.reports import backlog, customers, logistics, payments, sales
from tests.support import to_sorted_tuples, write_exports


def item(order, number=1, price="1", product="p1", seller=None, ship_by=None):
    return order, str(number), product, seller, ship_by, price


def make_order(
    order_id,
    purchased_at,
    handed_over=None,
    delivered=None,
    due=None,
    account="c1",
    status=None,
):
    return order_id, account, status, purchased_at, None, handed_over, delivered, due


def make_customer_spend_tables(**spend):
    return {
        "raw_customers": [
            (customer_id, customer_id, None, None, "SP") for customer_id in spend
        ],
        "raw_orders": [
            make_order(customer_id, "2024-01-01", account=customer_id)
            for customer_id in spend
        ],
        "raw_order_items": [
            item(customer_id, price=price)
            for customer_id, price in spend.items()
            if price
        ],
    }


def test_abc_classes_change_at_exactly_80_and_95_percent(run):
    ranked_df = run(
        customers.customer_value_classes,
        **make_customer_spend_tables(a="80", b="15", d="2.5", c="2.5")
    )
    assert [(row[2], row[4]) for row in to_sorted_tuples(ranked_df)] == [
        (1, "A"),
        (2, "B"),
        (3, "C"),
        (4, "C"),
    ]


def test_top_spenders_break_ties_by_id_and_keep_orders_without_items(run):
    top_spenders_df = run(
        customers.top_spenders_by_state,
        **make_customer_spend_tables(b="5", a="5", c="-1", d=None)
    )
    assert [row[:2] for row in top_spenders_df.collect()] == [
        ("a", 5),
        ("b", 5),
        ("d", 0),
        ("c", -1),
    ]


def test_trailing_window_spans_28_calendar_days(run):
    days = ["2024-01-01", "2024-01-28 23:59:59", "2024-01-29"]
    tables = {
        "raw_orders": [make_order(day, day) for day in days],
        "raw_order_items": map(item, days),
    }
    trend_df = run(sales.product_sales_trend, **tables)
    assert [row[-2:] for row in to_sorted_tuples(trend_df)] == [(1, 1), (2, 2), (2, 3)]


def test_previous_month_revenue_is_null_after_a_gap(run):
    days = ["2023-12-31", "2024-01-01", "2024-03-01"]
    report_df = run(
        sales.monthly_category_sales,
        raw_orders=[make_order(day, day) for day in days],
        raw_order_items=[*map(item, days), item(days[1], 2, "3", "unknown")],
        raw_products=[("p1", "toys")],
    )
    toy_rows = to_sorted_tuples(report_df.where("product_category_name = 'toys'"))
    assert [row[-2:] for row in toy_rows] == [(1, None), (0.25, 1), (1, None)]


def test_review_counts_once_per_seller(run):
    deadlines = ["2024-01-02", "2024-01-01 23:59:59"]
    scorecard_df = run(
        sales.seller_scorecard,
        raw_orders=[make_order("o1", "2024-01-01", handed_over="2024-01-02")],
        raw_order_items=[
            item("o1", deadline, seller="s1", ship_by=deadline)
            for deadline in deadlines
        ],
        raw_reviews=[("r1", "o1", "5"), ("r2", "o1", "2"), ("r3", "o1", "6")],
    )
    assert to_sorted_tuples(scorecard_df) == [("s1", None, 2, 1, 2, 1, 2, 3.5)]


def test_delivery_delay_is_measured_in_calendar_days(run):
    delivery_dates = ["2024-01-05 23:59:59", "2024-01-06", "2024-01-12", "2024-01-13"]
    orders = [
        make_order(day, "2024-01-01", delivered=day, due="2024-01-05")
        for day in delivery_dates
    ]
    (monthly_row,) = to_sorted_tuples(
        run(logistics.delivery_performance, raw_orders=orders)
    )
    assert monthly_row[2:] == (4, 4, 3, 8, 5, 12)
    reviews = [(day, day, "3") for day in delivery_dates]
    buckets_df = run(
        logistics.review_score_by_delay, raw_orders=orders, raw_reviews=reviews
    )
    assert dict(row[:2] for row in to_sorted_tuples(buckets_df)) == {
        "on_time": 1,
        "late_week": 2,
        "late_more": 1,
    }


def test_fact_keeps_orders_without_items_and_does_not_join_null_keys(run):
    fact_df = run(
        fact.order_item_fact,
        raw_customers=[("c1", "u1"), ("c1", "u2"), (None, "u3")],
        raw_orders=[("o1", "c1"), ("o2", None), (None, None)],
        raw_order_items=[item("o1", price="2"), item("o1", price="9"), item(None)],
    )
    assert to_sorted_tuples(
        fact_df.select("order_id", "customer_unique_id", "valor_total_item")
    ) == [
        (None, None, 0),
        ("o1", "u1", 2),
        ("o1", "u2", 2),
        ("o2", None, 0),
    ]


def test_status_history_merges_repeated_statuses_and_keeps_last_update_on_tie(run):
    jan_1, jan_2, jan_3 = (datetime(2024, 1, day) for day in (1, 2, 3))
    statuses = [(jan_3, "lost"), (jan_1, "created"), (jan_2, "created"), (jan_3, None)]
    updates = [(timestamp, "o1", None, status) for timestamp, status in statuses]
    assert to_sorted_tuples(
        run(incremental.order_status_history, order_updates=updates)
    ) == [
        ("o1", 1, "created", jan_1, jan_3, False),
        ("o1", 2, None, jan_3, None, True),
    ]


def test_daily_order_backlog(run):
    orders = [
        make_order(
            "slow", "2024-01-01", "2024-01-02", "2024-01-04 23:00:00", due="2024-01-02"
        ),
        make_order(
            "misdated", "2024-01-02", "2023-01-01", "2024-01-05", due="1900-01-01"
        ),
        make_order("same day", "2024-01-06", "2024-01-01", "2024-01-06 18:00:00"),
        make_order("open", "2024-01-07"),
        make_order("cancelled", "2024-02-01", status="canceled"),
    ]
    assert to_sorted_tuples(run(backlog.daily_order_backlog, raw_orders=orders)) == [
        (date(2024, 1, 1), None, 1, 0, 0, 0),
        (date(2024, 1, 2), None, 2, 2, 1, 1),
        (date(2024, 1, 3), None, 2, 2, 2, 2),
        (date(2024, 1, 4), None, 1, 1, 1, 2),
        (date(2024, 1, 7), None, 1, 0, 0, 0),
    ]


def test_payment_method_mix(run):
    payment_rows = [
        ("o1", "1", " Credit ", "2", "1"),
        ("o1", "2", "credit", "x", "2"),
        ("o1", "3", None, None, "1"),
        (None, "1", "debit", "0", "5"),
        (None, "2", "credit", "1", "-5"),
    ]
    orders = [make_order("o1", "2024-01-31")]
    mix_df = run(
        payments.payment_method_mix, raw_orders=orders, raw_payments=payment_rows
    )
    assert to_sorted_tuples(mix_df) == [
        (None, "credit", 1, 0, 0, -5, None, 1),
        (None, "debit", 1, 0, 0, 5, None, 0),
        (date(2024, 1, 1), None, 1, 1, 1, 1, 0.25, None),
        (date(2024, 1, 1), "credit", 2, 1, 1, 3, 0.75, 2),
    ]


def test_surrogate_keys_follow_source_order_and_resolve_to_dimension_rows(
    spark, tmp_path, warehouse
):
    exports = write_exports(
        tmp_path,
        raw_customers=[
            ("c0", None),
            ("c1", "z", None, None, "SP"),
            ("c2", "a"),
            ("c3", "z"),
        ],
        raw_orders=[("o1", "c3", None, "2024-02-28"), ("o2", "c0", None, "2024-03-01")],
        raw_order_items=[item("o1"), item("o2", product=None), item("lost")],
        raw_products=[("p9", "x"), ("p1", " Toys")],
    )
    assert to_sorted_tuples(star.sales_star_schema(spark, exports, warehouse.root)) == [
        ("lost", "1", 0, 2, 0, 0, 1, None, None, "toys", None),
        ("o1", "1", 1, 2, 0, 20240228, 1, None, "SP", "toys", None),
        ("o2", "1", 0, 0, 0, 20240301, 1, None, None, None, None),
    ]
    gold = {
        name: to_sorted_tuples(table.read())
        for name, table in warehouse.tables("gold").items()
    }
    assert [row[0] for row in gold["dim_date"]] == [0, 20240228, 20240229, 20240301]
    assert [row[0] for row in gold["dim_customer"]] == [0, 1, 2]
    assert gold["dim_seller"] == [(0, None, None, None, None)]
