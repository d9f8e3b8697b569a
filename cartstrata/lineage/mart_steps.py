"""The mart's intermediate joins and individual metrics.

When reading exports directly, Spark prunes the columns and aggregates that a metric doesn't need.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cartstrata.dataset import Dataset
from cartstrata.functions.times import elapsed_days
from cartstrata.operators.reshape import decimals_as_doubles
from cartstrata.plans import fact, mart
from cartstrata.reports.customers import (
    CITY,
    FAVOURITE_CATEGORY,
    SPEND,
    STATE,
    top_spenders,
)
from cartstrata.schema import CUSTOMERS, PERSON_ID, PURCHASED_AT

_DELIVERY_TIME_COLUMN = "avg_delivery_time_days"


def order_customers(spark: SparkSession, location: str) -> DataFrame:
    """Join orders to customers. Orders with no matching person are excluded from the mart."""
    return fact.orders_with_customers(Dataset(spark, location))


def order_contents(spark: SparkSession, location: str) -> DataFrame:
    """Left-join orders to their deduplicated items. An order with no items keeps one row."""
    dataset = Dataset(spark, location)
    items = dataset.items().select(
        "order_id", "order_item_id", "product_id", "item_total"
    )
    orders = dataset.orders().select("order_id", PURCHASED_AT)
    return decimals_as_doubles(fact.join_items(dataset, orders, items))


def item_categories(spark: SparkSession, location: str) -> DataFrame:
    """Return each item with the category its spend is attributed to."""
    return decimals_as_doubles(fact.items_with_categories(Dataset(spark, location)))


def delivered_orders(spark: SparkSession, location: str) -> DataFrame:
    """Return the orders eligible for the average delivery time."""
    return Dataset(spark, location).deliveries()


def recency_anchor(spark: SparkSession, location: str) -> DataFrame:
    """Return the latest purchase overall. One future-dated order shifts everyone's recency."""
    return mart.latest_purchase(Dataset(spark, location).orders())


def order_ages(spark: SparkSession, location: str) -> DataFrame:
    """Return each order's age in whole days, relative to the latest purchase overall."""
    orders = Dataset(spark, location).orders()
    orders_with_latest = mart.with_latest_purchase(
        orders.select("order_id", PURCHASED_AT), orders
    )
    return orders_with_latest.withColumn(
        "age_days", elapsed_days(PURCHASED_AT, "latest_purchase")
    )


def mart_residents(spark: SparkSession, location: str) -> DataFrame:
    """Return each person eligible for the mart, with the account and location it would use."""
    return mart.customer_locations(Dataset(spark, location).customers())


def delivered_locations(spark: SparkSession, location: str) -> DataFrame:
    """Return the export's distinct person, city and state combinations, including null persons."""
    customers = Dataset(spark, location).raw(CUSTOMERS)
    return customers.select(PERSON_ID, "customer_city", "customer_state").distinct()


def category_totals(spark: SparkSession, location: str) -> DataFrame:
    """Return the spend per person and category, which determines the favourite category."""
    return decimals_as_doubles(fact.category_spend(Dataset(spark, location)))


def mart_columns(
    spark: SparkSession,
    location: str,
    names: Sequence[str] = (SPEND, FAVOURITE_CATEGORY),
) -> DataFrame:
    """Select the person ID and the given columns from the mart."""
    return mart.published_mart(Dataset(spark, location)).select(PERSON_ID, *names)


def order_counts(spark: SparkSession, location: str) -> DataFrame:
    """Return each person's order count, including cancelled orders."""
    return mart.order_metrics(Dataset(spark, location)).select(
        PERSON_ID, "total_pedidos"
    )


def spend_totals(spark: SparkSession, location: str) -> DataFrame:
    """Return each person's total spend (price plus freight); 0 if their orders have no items."""
    return mart_columns(spark, location, [SPEND])


def purchase_spans(spark: SparkSession, location: str) -> DataFrame:
    """Return each person's earliest and latest valid purchase timestamps."""
    metrics = mart.order_metrics(Dataset(spark, location))
    return metrics.select(PERSON_ID, "data_primeira_compra", "data_ultima_compra")


def recencies(spark: SparkSession, location: str) -> DataFrame:
    """Return each person's recency in days, relative to the latest purchase overall, not today."""
    metrics = mart.order_metrics(Dataset(spark, location))
    return metrics.select(PERSON_ID, "data_ultima_compra", "dias_desde_ultima_compra")


def favourites(spark: SparkSession, location: str) -> DataFrame:
    """Return each person's top category by spend."""
    return mart_columns(spark, location, [FAVOURITE_CATEGORY])


def delivery_means_by_item(spark: SparkSession, location: str) -> DataFrame:
    """Return each person's average delivery days weighted by item count, as in the mart."""
    return mart_columns(spark, location, [_DELIVERY_TIME_COLUMN])


def delivery_means_by_order(spark: SparkSession, location: str) -> DataFrame:
    """Return each person's unweighted average delivery days, to show the effect of large orders."""
    dataset = Dataset(spark, location)
    tables = (
        dataset.orders(),
        dataset.customers(),
        dataset.items(),
        dataset.categories(),
    )
    return mart.build_mart(*tables, delivery_weight="order").select(
        PERSON_ID, _DELIVERY_TIME_COLUMN
    )


def sales_figures(spark: SparkSession, location: str, *extra_cols: str) -> DataFrame:
    """Return each person's order count and spend in their published types, plus ``extra_cols``."""
    return mart_columns(spark, location, ["total_pedidos", SPEND, *extra_cols])


def sales_with_location(spark: SparkSession, location: str) -> DataFrame:
    """Return sales metrics with the state and city they are attributed to."""
    return sales_figures(spark, location, STATE, CITY)


def sales_with_delivery(spark: SparkSession, location: str) -> DataFrame:
    """Return sales metrics with the average delivery time (null if nothing was delivered)."""
    return sales_figures(spark, location, _DELIVERY_TIME_COLUMN)


def sales_with_favourite(spark: SparkSession, location: str) -> DataFrame:
    """Return sales metrics with the favourite category (null if no item has a category)."""
    return sales_figures(spark, location, FAVOURITE_CATEGORY)


def state_customers(spark: SparkSession, location: str, state: str = "SP") -> DataFrame:
    """Return the mart rows used to rank a state's top spenders. The state must match exactly."""
    return mart.published_mart(Dataset(spark, location)).where(col(STATE) == state)


def overall_top_spenders(
    spark: SparkSession, location: str, count: int = 10
) -> DataFrame:
    """Return the top spenders across all states, including those with a misspelt state."""
    return top_spenders(mart.load_mart(Dataset(spark, location)), count)
