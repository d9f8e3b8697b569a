"""Test that the query plans of the main jobs avoid unnecessary work."""

import pytest

from cartstrata.dataset import Dataset
from cartstrata.lineage import mart_steps
from cartstrata.plans.backfill import quarter_snapshots
from cartstrata.plans.fact import order_item_fact
from cartstrata.reports.customers import top_spenders_by_state
from tests.support import executed_plan


def find_subplan(df, *substrings):
    """Return the optimized subplan, as text, of the deepest node whose description has all ``substrings``."""
    deepest_match = None
    queue = [df._jdf.queryExecution().optimizedPlan()]
    for node in queue:
        if all(substring in node.simpleString(100) for substring in substrings):
            deepest_match = node
        queue += [node.children().apply(i) for i in range(node.children().size())]
    return deepest_match.toString()


def test_state_filter_is_pushed_below_item_deduplication_and_aggregation(spark, sample):
    top_spenders_df = top_spenders_by_state(spark, sample)
    assert "= SP" in find_subplan(top_spenders_df, "Window", "order_item_id")
    assert "= SP" in find_subplan(top_spenders_df, "Aggregate", "item_total")


@pytest.mark.parametrize("job", [order_item_fact, mart_steps.order_contents])
def test_items_are_deduplicated_once(spark, sample, job):
    lines = executed_plan(job(spark, sample)).splitlines()
    assert sum("Window [" in line and "order_item_id" in line for line in lines) == 1


@pytest.mark.parametrize(
    "job", [mart_steps.order_counts, mart_steps.purchase_spans, mart_steps.recencies]
)
def test_order_metrics_do_not_scan_items(spark, sample, job):
    assert "product_id" not in executed_plan(job(spark, sample))


def test_backfill_aggregates_before_exploding_by_quarter(spark, sample):
    explode_plan = find_subplan(quarter_snapshots(Dataset(spark, sample)), "Generate")
    assert "sum(spend" in explode_plan
