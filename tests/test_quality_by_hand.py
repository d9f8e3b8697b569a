"""Test edge cases of the data quality checks against hand-computed results."""

from collections import Counter
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cartstrata.quality import arrivals, checks, keys, profile, reconciliation, values
from tests.support import to_sorted_tuples, write_exports

FIRST_DAY = date(2024, 1, 1)


def item(order_id, order_item_id, price, product="p1"):
    return order_id, str(order_item_id), product, None, None, price


def make_daily_orders(counts):
    days = [
        str(FIRST_DAY + timedelta(offset))
        for offset, count in counts.items()
        for _ in range(count)
    ]
    return [(f"o{i}", None, None, day) for i, day in enumerate(days)]


@pytest.mark.parametrize("stray", [date(2031, 5, 5), date(1900, 1, 1)])
def test_volume_checks_flag_only_the_outlier_date(run, stray):
    orders = make_daily_orders(
        {**dict.fromkeys(range(70), 100), (stray - FIRST_DAY).days: 1}
    )
    report = to_sorted_tuples(run(arrivals.order_volume_checks, raw_orders=orders))
    assert Counter(row[3] for row in report) == {
        "no_history": 7,
        "usual": 63,
        "stray": 1,
    }
    assert (stray, 1, None, "stray") in report


def test_long_gap_is_fully_flagged_without_affecting_baseline(run):
    counts = dict.fromkeys([*range(35), *range(95, 130)], 100) | {128: 140, 129: 141}
    report = to_sorted_tuples(
        run(arrivals.order_volume_checks, raw_orders=make_daily_orders(counts))
    )
    assert [row[3] for row in report[7:]] == ["usual"] * 28 + ["low"] * 60 + [
        "usual"
    ] * 34 + ["high"]
    assert {row[2] for row in report[7:]} == {100}


def test_rows_that_differ_in_an_undeclared_column_are_not_duplicates(spark, tmp_path):
    exports = write_exports(tmp_path, raw_sellers=[("s1",)] * 3)
    path = tmp_path / "raw_sellers.parquet"
    pq.write_table(
        pq.read_table(path).append_column("a.note", pa.array(["x", "y", "y"])), path
    )
    assert ("raw_sellers", 1, False) in to_sorted_tuples(
        checks.duplicate_row_count(spark, exports)
    )
    report_df = profile.bronze_quality_report(spark, exports).where(
        "column_name = 'a.note'"
    )
    assert to_sorted_tuples(report_df) == [
        ("raw_sellers", "a.note", 5, "string", 3, 0, 1)
    ]


def test_null_keys_count_as_duplicates_but_do_not_match_as_foreign_keys(run):
    items = [
        item(None, 1, "1"),
        item(None, 1, "2"),
        item("o1", 1, "1"),
        item("gone", 1, "1"),
    ]
    tables = {"raw_order_items": items, "raw_orders": [("o1",), (None,)]}
    assert ("raw_order_items", 4, 2, 1, 1, 2) in to_sorted_tuples(
        run(keys.key_integrity_report, **tables)
    )
    assert ("items_orders", 3, 1, 1, 1) in to_sorted_tuples(
        run(keys.referential_integrity, **tables)
    )
    assert ("raw_order_items", 2, False) in to_sorted_tuples(
        run(checks.check_key_not_null, **tables)
    )


def test_dedup_conflicts_count_values_found_only_in_dropped_rows(run):
    sellers = [
        ("s1", None, "itu"),
        ("s1", "01000", "itu"),
        ("s1", "02000", None),
        ("s2", "03000"),
    ]
    conflicts = to_sorted_tuples(run(keys.dedup_conflicts, raw_sellers=sellers))
    assert ("raw_sellers", "seller_zip_code_prefix", 2, 2, 1, 2) in conflicts
    assert ("raw_sellers", "seller_city", 2, 1, 1, 0) in conflicts


def test_payment_reconciliation_has_one_cent_tolerance(run):
    amounts_paid = {"a": "10.01", "b": "9.99", "c": "10.011", "d": "9.989", "f": "1"}
    result = run(
        reconciliation.payment_reconciliation,
        raw_order_items=[item(order_id, 1, "10") for order_id in "abcde"],
        raw_payments=[
            (order_id, "1", None, None, amount)
            for order_id, amount in amounts_paid.items()
        ],
    )
    expected = ["matched", "matched", "overpaid", "underpaid", "no_payment", "no_items"]
    assert [row[-1] for row in to_sorted_tuples(result)] == expected


def test_spend_reconciliation_accounts_for_every_item_row(run):
    prices = [("o1", "1"), ("o1", "2"), ("o2", "4"), ("o3", "8"), ("o4", "16")]
    result = run(
        reconciliation.spend_reconciliation,
        raw_customers=[("c1", "u1"), ("c2", "u1")],
        raw_orders=[("o1", "c1"), ("o2", "c2"), ("o3", "c3")],
        raw_order_items=[item(order_id, 1, price) for order_id, price in prices],
    )
    expected = {
        "in_mart": 1,
        "duplicate": 2,
        "dropped_account": 4,
        "no_customer": 8,
        "no_order": 16,
    }
    assert {row[0]: row[-1] for row in to_sorted_tuples(result)} == expected


def test_outliers_start_at_exactly_ten_times_the_median(run):
    prices = ["1", "1.01", "10", "10", "10", "99.99", "100", "0", "-500"]
    items = [item("o1", i, price) for i, price in enumerate(prices)]
    low_volume_items = [
        item("o2", i, price, "p2") for i, price in enumerate(["1", "1", "1", "500"])
    ]
    outliers_df = run(values.price_outliers, raw_order_items=items + low_volume_items)
    assert [row[3:] for row in to_sorted_tuples(outliers_df)] == [
        (1, 10, 7),
        (100, 10, 7),
    ]


def test_amount_checks_classify_values(run):
    items = [
        item("o1", i, price)
        for i, price in enumerate([None, "1,5", "", "-2", "0", " 3 "])
    ]
    report = to_sorted_tuples(run(values.amount_checks, raw_order_items=items))
    assert ("raw_order_items", "price", 1, 2, 1, 1, 1, -2, 3, 1) in report


def test_order_date_checks_allow_equal_timestamps(run):
    orders = [
        ("o1", None, None, "2024-01-02", "2024-01-02 00:00:00"),
        ("o2", None, None, "2024-01-02", "2024-01-01 23:59:58.5"),
    ]
    violations_df = run(values.order_date_checks, raw_orders=orders)
    assert to_sorted_tuples(violations_df) == [("o2", "approval_before_purchase", 1)]


def test_resent_files_are_detected_per_table(run):
    earlier = datetime(2024, 1, 1)
    later = datetime(2024, 1, 2)
    files = [
        (1, "orders", later, "a"),
        (2, "orders", earlier, "a"),
        (3, "reviews", later, "a"),
    ]
    assert to_sorted_tuples(run(arrivals.resent_files, landing_files=files)) == [
        (1, "orders", later, 2)
    ]
