"""Customer mart metrics and aggregations.

The mart is defined on orders joined to customers, items and products, but that wide table is never
materialized. Items are aggregated per order and category, then per account, and only the final
metrics are joined to customers. Every step pre-aggregates before its shuffle to avoid data skew
from large orders, top-selling products or wholesale accounts.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    row_number,
    when,
)

from cartstrata.dataset import Dataset
from cartstrata.functions.aggregates import leading, total
from cartstrata.functions.numbers import TOTAL_TYPE, safe_divide
from cartstrata.functions.times import elapsed_days
from cartstrata.operators.joins import join_lookup, skew_join
from cartstrata.schema import (
    ACCOUNT_ID,
    CATEGORY,
    DELIVERED_AT,
    MART,
    MART_TYPES,
    PERSON_ID,
    PURCHASED_AT,
)
from cartstrata.sources.warehouse import GOLD

DeliveryWeight = Literal["item", "order"]


def published_mart(data: Dataset) -> DataFrame:
    """Return the mart in its published schema, read from the warehouse or built from exports."""
    if data.warehouse:
        return data.warehouse.table(GOLD, MART).read()
    return to_published_schema(load_mart(data))


def load_mart(data: Dataset) -> DataFrame:
    """Return the mart with a decimal ``total_gasto``, for reports that sum or compare it."""
    if data.warehouse:
        return published_mart(data).withColumn(
            "total_gasto", col("total_gasto").cast(TOTAL_TYPE)
        )
    return build_mart(data.orders(), data.customers(), data.items(), data.categories())


def build_mart(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    categories: DataFrame,
    delivery_weight: DeliveryWeight = "item",
) -> DataFrame:
    """Build one row per person with an order, from inputs matching the :class:`Dataset` schemas.

    ``customers`` maps each person to a single account, so orders under their other accounts are
    excluded, and a shared account counts toward each of its owners. Order status is ignored.
    """
    lines = order_lines(orders, items, categories)
    metrics = summarise(lines, [ACCOUNT_ID], delivery_weight)
    persons = with_latest_purchase(customer_locations(customers), orders)
    return with_recency(skew_join(metrics, persons, ACCOUNT_ID)).select(*MART_TYPES)


def build_mart_over_accounts(
    orders: DataFrame,
    customers: DataFrame,
    accounts: DataFrame,
    items: DataFrame,
    categories: DataFrame,
    delivery_weight: DeliveryWeight = "order",
) -> DataFrame:
    """Build the mart across all of each person's accounts, adding a count of those with orders."""
    account_owners = accounts.select(ACCOUNT_ID, PERSON_ID).where(
        col(PERSON_ID).isNotNull()
    )
    person_orders = skew_join(orders, account_owners, ACCOUNT_ID)
    metrics = summarise(
        order_lines(person_orders, items, categories), [PERSON_ID], delivery_weight
    )
    account_counts = person_orders.groupBy(PERSON_ID).agg(
        count_distinct(ACCOUNT_ID).cast("int").alias("accounts")
    )
    persons = with_latest_purchase(customer_locations(customers), orders).join(
        account_counts, PERSON_ID
    )
    return with_recency(metrics.join(persons, PERSON_ID)).select(
        *MART_TYPES, "accounts"
    )


def order_categories(items: DataFrame, categories: DataFrame) -> DataFrame:
    """Aggregate ``units`` and ``spend`` per order and category, including the null category."""
    return (
        join_lookup(items.where(col("order_id").isNotNull()), categories, "product_id")
        .groupBy("order_id", CATEGORY)
        .agg(count("*").alias("units"), F.sum("item_total").alias("spend"))
    )


def order_lines(
    orders: DataFrame, items: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return one line per order and category; orders without items get one line with zero units.

    ``is_first_line`` flags one line per order, so orders can be counted without a distinct count.
    The window and the join process one row per category, regardless of an order's item count.
    """
    is_first_line = (
        row_number().over(Window.partitionBy("order_id").orderBy(CATEGORY)) == 1
    )
    lines = order_categories(items, categories).withColumn(
        "is_first_line", is_first_line
    )
    empty_order_defaults = {"units": 0, "spend": 0, "is_first_line": True}
    return orders.join(lines, "order_id", "left").fillna(empty_order_defaults)


def summarise(
    lines: DataFrame, group_by: Sequence[str], delivery_weight: DeliveryWeight = "item"
) -> DataFrame:
    """Aggregate order lines into mart metrics per group, excluding location and recency.

    The average delivery time weights delivered orders either by item count or equally.
    """
    return combine_subtotals(
        category_subtotals(lines, group_by, delivery_weight), group_by
    )


def category_subtotals(
    lines: DataFrame,
    group_by: Sequence[Column | str],
    delivery_weight: DeliveryWeight = "item",
) -> DataFrame:
    """Compute partial aggregates per group and category that roll up to any coarser grain."""
    is_first_line = col("is_first_line")
    weights = {"item": greatest("units", lit(1)), "order": is_first_line.cast("int")}
    delivery_days = col("days")
    weight = weights[delivery_weight]
    return (
        lines.withColumn(
            "days", elapsed_days(PURCHASED_AT, DELIVERED_AT).cast("bigint")
        )
        .groupBy(*group_by, CATEGORY)
        .agg(
            count_if(is_first_line & col("order_id").isNotNull()).alias("orders"),
            F.sum("spend").alias("spend"),
            F.min(PURCHASED_AT).alias("first"),
            F.max(PURCHASED_AT).alias("last"),
            F.sum(delivery_days * weight).alias("days"),
            F.sum(when(delivery_days.isNotNull(), weight)).alias("deliveries"),
        )
    )


def roll_up_subtotals(subtotals: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Roll up category subtotals to a coarser grain."""
    sums = [
        F.sum(name).alias(name) for name in ("orders", "spend", "days", "deliveries")
    ]
    purchase_bounds = F.min("first").alias("first"), F.max("last").alias("last")
    return subtotals.groupBy(*group_by, CATEGORY).agg(*sums, *purchase_bounds)


def combine_subtotals(subtotals: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Compute the final metrics per group. Expects one subtotal row per group and category."""
    return subtotals.groupBy(*group_by).agg(
        F.sum("orders").alias("total_pedidos"),
        F.sum("spend").alias("total_gasto"),
        F.min("first").alias("data_primeira_compra"),
        F.max("last").alias("data_ultima_compra"),
        safe_divide(F.sum("days"), F.sum("deliveries")).alias("avg_delivery_time_days"),
        leading(CATEGORY, by="spend").alias("categoria_mais_comprada"),
    )


def state_spending(data: Dataset, state: str) -> DataFrame:
    """Return spend and top category per person in one state, without aggregating other states."""
    state_filter = col("estado_cliente") == state
    if data.warehouse:
        return load_mart(data).where(state_filter)
    persons = customer_locations(data.customers()).where(state_filter)
    accounts = persons.select(ACCOUNT_ID).distinct()
    orders = skew_join(
        data.orders().select("order_id", ACCOUNT_ID), accounts, ACCOUNT_ID
    )
    # Union with orders so that accounts without items are retained with a spend of 0.
    metrics = (
        join_lookup(data.items_of(orders), data.categories(), "product_id")
        .unionByName(orders, allowMissingColumns=True)
        .groupBy(ACCOUNT_ID, CATEGORY)
        .agg(total("item_total").alias("spend"))
        .groupBy(ACCOUNT_ID)
        .agg(
            F.sum("spend").alias("total_gasto"),
            leading(CATEGORY, by="spend").alias("categoria_mais_comprada"),
        )
    )
    return skew_join(metrics, persons, ACCOUNT_ID)


def order_metrics(data: Dataset) -> DataFrame:
    """Return the mart metrics that need no item data: order count, purchase times and recency."""
    if data.warehouse:
        return published_mart(data)
    orders = data.orders()
    metrics = orders.groupBy(ACCOUNT_ID).agg(
        count("order_id").cast("int").alias("total_pedidos"),
        F.min(PURCHASED_AT).alias("data_primeira_compra"),
        F.max(PURCHASED_AT).alias("data_ultima_compra"),
    )
    persons = with_latest_purchase(customer_locations(data.customers()), orders)
    return with_recency(skew_join(metrics, persons, ACCOUNT_ID))


def customer_locations(customers: DataFrame) -> DataFrame:
    """Select the account and location for each non-null person ID, using mart column names."""
    return customers.where(col(PERSON_ID).isNotNull()).selectExpr(
        PERSON_ID,
        ACCOUNT_ID,
        "customer_state AS estado_cliente",
        "customer_city AS cidade_cliente",
    )


def latest_purchase(orders: DataFrame) -> DataFrame:
    """Return the recency reference timestamp as one row. Includes orders from unknown persons."""
    return orders.agg(F.max(PURCHASED_AT).alias("latest_purchase"))


def with_latest_purchase(df: DataFrame, orders: DataFrame) -> DataFrame:
    return df.withColumn("latest_purchase", latest_purchase(orders).scalar())


def with_recency(persons: DataFrame) -> DataFrame:
    """Add the days between each person's last purchase and the ``latest_purchase`` column."""
    recency_days = elapsed_days("data_ultima_compra", "latest_purchase")
    return persons.withColumn("dias_desde_ultima_compra", recency_days)


def to_published_schema(mart: DataFrame, *extra_columns: str) -> DataFrame:
    """Select and cast the ten published columns in order, followed by any ``extra_columns``."""
    cast_exprs = [
        f"CAST({name} AS {dtype}) AS {name}" for name, dtype in MART_TYPES.items()
    ]
    return mart.selectExpr(*cast_exprs, *extra_columns)
