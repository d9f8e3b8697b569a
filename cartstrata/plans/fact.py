"""Denormalized fact table of orders, customers, items and products for detailed analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit

from cartstrata.dataset import Dataset
from cartstrata.operators.joins import left_join_many, join_lookup, skew_join
from cartstrata.operators.ordered import OrderedRows
from cartstrata.operators.reshape import decimals_as_doubles
from cartstrata.plans.mart import order_categories, customer_locations
from cartstrata.schema import (
    ACCOUNT_ID,
    CATEGORY,
    DELIVERED_AT,
    ITEMS,
    PERSON_ID,
    PURCHASED_AT,
)
from cartstrata.sources.scratch import materialize


def orders_with_customers(data: Dataset) -> DataFrame:
    """Left-join orders to customers on account ID. An account may match several customers."""
    orders = data.orders().select(
        "order_id", ACCOUNT_ID, "order_status", PURCHASED_AT, DELIVERED_AT
    )
    customers = data.customers().select(
        ACCOUNT_ID, PERSON_ID, "customer_city", "customer_state"
    )
    return left_join_many(orders, customers, ACCOUNT_ID)


def items_with_categories(data: Dataset) -> DataFrame:
    """Add the product category to each item, or null if the product is unknown."""
    return join_lookup(
        data.items().drop("shipping_limit_date"), data.categories(), "product_id"
    )


def join_items(data: Dataset, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Left-join orders to items. Unmatched orders are found without deduplicating the items."""
    source_items = data.kept(ITEMS) if data.warehouse else data.raw(ITEMS)
    return left_join_many(orders, items, "order_id", source_items)


def category_spend(data: Dataset) -> DataFrame:
    """Aggregate ``units`` and exact ``spend`` per customer and non-null category."""
    lines = order_categories(data.items(), data.categories()).where(
        col(CATEGORY).isNotNull()
    )
    account_totals = (
        lines.join(data.orders(), "order_id")
        .groupBy(ACCOUNT_ID, CATEGORY)
        .agg(F.sum("units").alias("units"), F.sum("spend").alias("spend"))
    )
    customers = customer_locations(data.customers())
    return skew_join(account_totals, customers, ACCOUNT_ID).select(
        PERSON_ID, CATEGORY, "units", "spend"
    )


def order_item_fact(spark: SparkSession, location: str) -> DataFrame:
    """Build one typed row per order, customer and item, keeping orders that lack either."""
    data = Dataset(spark, location)
    fact_df = join_items(data, orders_with_customers(data), items_with_categories(data))
    return decimals_as_doubles(fact_df).select(
        "order_id",
        ACCOUNT_ID,
        PERSON_ID,
        "customer_city",
        "customer_state",
        "order_status",
        PURCHASED_AT,
        DELIVERED_AT,
        "order_item_id",
        "product_id",
        "seller_id",
        CATEGORY,
        "price",
        "freight_value",
        coalesce("item_total", lit(0.0)).alias("valor_total_item"),
    )


def customer_category_spend(spark: SparkSession, location: str) -> DataFrame:
    """Rank each customer's categories by spend. Rank 1 is the mart's favourite category."""
    spend_df = materialize(category_spend(Dataset(spark, location)))
    ordered = OrderedRows.of(spend_df, [desc("spend"), CATEGORY], [PERSON_ID])
    ranked_df = ordered.with_row_number("spend_rank").result()
    return decimals_as_doubles(
        ranked_df.withColumn("spend_rank", col("spend_rank").cast("int"))
    )
