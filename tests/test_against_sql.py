"""Check deterministic jobs against their reference SQL on sample, edge-case and empty tables."""

import pytest
from pyspark.sql import DataFrameWriter

from cartstrata.lineage import cleaning, mart_steps
from cartstrata.plain_sql import plain_sql
from cartstrata.plans import (
    backfill,
    fact,
    incremental,
    landing,
    refresh,
    retention,
    silver,
    star,
)
from cartstrata.quality import (
    arrivals,
    checks,
    gate,
    keys,
    profile,
    reconciliation,
    values,
)
from cartstrata.reports import (
    backlog,
    baskets,
    customers,
    identity,
    logistics,
    payments,
    sales,
)
from tests.support import assert_same_rows, computed_ahead, duckdb_rows, executed_plan

JOBS_WITH_MATCHING_SQL_NAME = [
    arrivals.header_drift,
    arrivals.order_volume_checks,
    arrivals.resent_files,
    backlog.daily_order_backlog,
    baskets.product_centrality,
    baskets.products_bought_together,
    checks.check_date_order,
    checks.check_key_not_null,
    checks.check_key_unique,
    checks.check_non_negative,
    checks.check_required_columns,
    checks.duplicate_row_count,
    checks.null_counts,
    checks.profile_schema,
    cleaning.cleaned_categories,
    cleaning.cleaned_zips,
    cleaning.days_in_transit,
    cleaning.item_totals,
    cleaning.lenient_prices,
    cleaning.lenient_shipping_limits,
    cleaning.orders_typed_by_name,
    cleaning.silver_with_positions,
    cleaning.strict_purchase_times,
    cleaning.surviving_positions,
    cleaning.updates_as_text,
    customers.cohort_retention,
    customers.customer_rfm_scores,
    customers.customer_value_classes,
    customers.location_sales_rollup,
    customers.top_spenders_all_states,
    customers.top_spenders_by_state,
    fact.customer_category_spend,
    fact.order_item_fact,
    gate.mart_quality_gate,
    identity.customer_identity_groups,
    incremental.order_status_history,
    incremental.order_upsert,
    keys.customer_locations,
    keys.dedup_conflicts,
    keys.duplicate_key_counts,
    keys.duplicate_key_rows,
    keys.duplicate_rows,
    keys.key_integrity_report,
    keys.referential_integrity,
    logistics.delivery_performance,
    logistics.order_delivery_days,
    logistics.review_score_by_delay,
    logistics.shipping_distance,
    mart_steps.category_totals,
    mart_steps.delivered_locations,
    mart_steps.delivered_orders,
    mart_steps.delivery_means_by_item,
    mart_steps.delivery_means_by_order,
    mart_steps.favourites,
    mart_steps.item_categories,
    mart_steps.mart_columns,
    mart_steps.mart_residents,
    mart_steps.order_ages,
    mart_steps.order_contents,
    mart_steps.order_counts,
    mart_steps.order_customers,
    mart_steps.overall_top_spenders,
    mart_steps.purchase_spans,
    mart_steps.recencies,
    mart_steps.recency_anchor,
    mart_steps.sales_figures,
    mart_steps.sales_with_delivery,
    mart_steps.sales_with_favourite,
    mart_steps.sales_with_location,
    mart_steps.spend_totals,
    mart_steps.state_customers,
    payments.payment_method_mix,
    profile.bronze_quality_report,
    profile.gold_quality_report,
    profile.layer_quality_report,
    profile.preview_rows,
    profile.silver_quality_report,
    reconciliation.payment_reconciliation,
    reconciliation.spend_reconciliation,
    refresh.load_audit,
    retention.customer_erasure,
    sales.monthly_category_sales,
    sales.product_sales_trend,
    sales.seller_scorecard,
    silver.silver_customers,
    silver.silver_geolocation,
    silver.silver_order_items,
    silver.silver_orders,
    silver.silver_payments,
    silver.silver_products,
    silver.silver_reviews,
    silver.silver_sellers,
    silver.silver_translation,
    silver.typed_order_log,
    star.sales_star_schema,
    values.amount_checks,
    values.geolocation_checks,
    values.order_date_checks,
    values.price_outliers,
]
SQL_NAME_BY_JOB = {job: job.__name__ for job in JOBS_WITH_MATCHING_SQL_NAME} | {
    backfill.mart_quarter_backfill: "quarter_snapshots",
    incremental.mart_incremental_refresh: "updated_mart",
    landing.bronze_land_reviews: "landed_reviews",
    landing.ingest_guard: "landing_decisions",
    landing.required_columns_check: "missing_header_columns",
    landing.strict_order_load: "order_file_verdicts",
    silver.curate_table: "typed_payments",
    silver.silver_all: "silver_row_counts",
}
FORBIDDEN_PLAN_OPERATORS = ("CartesianProduct", "NestedLoopJoin", "EvalPython")

CASES = [
    pytest.param(job, tables, id=f"{job.__name__}-{tables}")
    for job in SQL_NAME_BY_JOB
    # Lineage views are intermediate steps of the other jobs, which run on all three datasets.
    for tables in (
        ["odd"] if ".lineage." in job.__module__ else ["sample", "odd", "empty"]
    )
]


@pytest.fixture(scope="module")
def checked_writes():
    """Check each write's plan for forbidden operators, as a job may return only a table scan."""
    original_write = DataFrameWriter.parquet

    def check_and_write(writer, *args, **kwargs):
        assert_scalable(executed_plan(writer._df))
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", check_and_write)
        yield


def assert_scalable(plan):
    assert not [operator for operator in FORBIDDEN_PLAN_OPERATORS if operator in plan]


@pytest.fixture(scope="module")
def outcome(request, spark, sample, odd, empty, checked_writes):
    data_dirs = {"sample": sample, "odd": odd, "empty": empty}

    def run_case(job, tables):
        result_df = job(spark, data_dirs[tables])
        expected = duckdb_rows(plain_sql(SQL_NAME_BY_JOB[job]), data_dirs[tables])
        return result_df.toArrow(), expected, executed_plan(result_df)

    with computed_ahead(request, run_case) as get_result:
        yield get_result


@pytest.mark.parametrize(("job", "tables"), CASES)
def test_job_matches_reference_sql(outcome, job, tables):
    actual, expected, plan = outcome(job=job, tables=tables)
    assert_same_rows(actual, expected)
    assert_scalable(plan)
    if tables == "odd":
        assert actual.num_rows > 0
