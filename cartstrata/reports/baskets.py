"""Market basket analysis of products that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct

from cartstrata.dataset import Dataset
from cartstrata.functions.numbers import safe_divide
from cartstrata.operators.cooccurrence import basket_centrality, frequent_pairs
from cartstrata.operators.joins import join_lookup
from cartstrata.schema import ITEMS
from cartstrata.sources.scratch import materialize


def products_bought_together(
    spark: SparkSession, location: str, min_orders: int = 3
) -> DataFrame:
    """Find product pairs that co-occur in at least ``min_orders`` orders, for cross-selling.

    Confidence is the fraction of the first product's orders that also contain the second. Lift is
    the ratio of that confidence to the value expected if the products were independent.
    """
    basket_items = _distinct_order_products(Dataset(spark, location))
    order_counts = basket_items.groupBy("item").count()
    pairs = frequent_pairs(basket_items, min_orders).toDF(
        "product_a", "product_b", "pair_orders"
    )
    pairs = join_lookup(pairs, order_counts.toDF("product_a", "orders_a"), "product_a")
    pairs = join_lookup(pairs, order_counts.toDF("product_b", "orders_b"), "product_b")

    confidence = safe_divide("pair_orders", "orders_a")
    support_b = safe_divide(
        "orders_b", basket_items.agg(count_distinct("basket")).scalar()
    )
    return pairs.select(
        "product_a",
        "product_b",
        "pair_orders",
        "orders_a",
        "orders_b",
        confidence.alias("confidence"),
        safe_divide(confidence, support_b).alias("lift"),
    )


def product_centrality(
    spark: SparkSession, location: str, passes: int = 10, damping: float = 0.85
) -> DataFrame:
    """Rank products by PageRank on the co-purchase graph, to pick anchor products for campaigns."""
    basket_items = _distinct_order_products(Dataset(spark, location))
    return basket_centrality(basket_items, passes, damping).withColumnRenamed(
        "item", "product_id"
    )


def _distinct_order_products(data: Dataset) -> DataFrame:
    """Return the distinct, non-null (order, product) pairs as ``basket`` and ``item``."""
    items = data.kept(ITEMS).selectExpr("order_id AS basket", "product_id AS item")
    return materialize(items.dropna().distinct())
