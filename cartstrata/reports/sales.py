"""Sales by category, product and seller."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, unix_date

from cartstrata.dataset import Dataset
from cartstrata.functions.aggregates import total
from cartstrata.functions.numbers import safe_divide
from cartstrata.functions.times import (
    truncate_to_day,
    month_index,
    truncate_to_month,
    read_time,
)
from cartstrata.operators.joins import join_lookup
from cartstrata.operators.reshape import decimals_as_doubles
from cartstrata.schema import CATEGORY, SHIPPED_AT, PURCHASED_AT, SELLERS, TRANSLATION
from cartstrata.sources.scratch import materialize

TRAILING_DAYS = 28


def monthly_category_sales(spark: SparkSession, location: str) -> DataFrame:
    """Return monthly sales per category, with its English name, share and previous month's revenue.

    Unknown and uncategorised products are grouped under a null category.
    """
    dataset = Dataset(spark, location)
    category_sales = materialize(
        join_lookup(dataset.sales(), dataset.categories(), "product_id")
        .groupBy(truncate_to_month(PURCHASED_AT).alias("sales_month"), CATEGORY)
        .agg(
            count_distinct("order_id").alias("order_count"),
            count("*").alias("units"),
            F.sum("item_total").alias("revenue"),
        )
    )
    translations = dataset.kept(TRANSLATION).selectExpr(
        CATEGORY, "product_category_name_english AS category_english"
    )
    monthly_totals = category_sales.groupBy("sales_month").agg(
        F.sum("revenue").alias("month_revenue")
    )
    # The window runs on aggregated data, so each category partition has one row per month.
    previous_month_window = (
        Window.partitionBy(CATEGORY)
        .orderBy(month_index("sales_month"))
        .rangeBetween(-1, -1)
    )
    report = join_lookup(
        join_lookup(category_sales, monthly_totals, "sales_month"),
        translations,
        CATEGORY,
    ).select(
        "sales_month",
        CATEGORY,
        "category_english",
        "order_count",
        "units",
        "revenue",
        safe_divide("revenue", "month_revenue").alias("month_share"),
        F.max("revenue").over(previous_month_window).alias("previous_revenue"),
    )
    return decimals_as_doubles(report)


def product_sales_trend(spark: SparkSession, location: str) -> DataFrame:
    """Return daily sales per product, with rolling 28-calendar-day units and cumulative revenue."""
    daily_sales = (
        Dataset(spark, location)
        .sales()
        .where(col("product_id").isNotNull())
        .groupBy("product_id", truncate_to_day(PURCHASED_AT).alias("sales_date"))
        .agg(count("*").alias("units"), F.sum("item_total").alias("revenue"))
    )
    # Aggregating first limits skew: even a best-selling product has only one row per day.
    product_window = Window.partitionBy("product_id").orderBy(unix_date("sales_date"))
    trend = daily_sales.withColumns(
        {
            "units_28d": F.sum("units").over(
                product_window.rangeBetween(1 - TRAILING_DAYS, 0)
            ),
            "running_revenue": F.sum("revenue").over(product_window),
        }
    )
    return decimals_as_doubles(trend)


def seller_scorecard(spark: SparkSession, location: str) -> DataFrame:
    """Summarise each seller's sales, units handed to the carrier late, and order reviews."""
    dataset = Dataset(spark, location)
    reviews = dataset.order_reviews()
    orders = (
        dataset.orders()
        .select("order_id", SHIPPED_AT)
        .join(reviews, "order_id", "full")
    )
    is_late = col(SHIPPED_AT) > read_time("shipping_limit_date")

    # Aggregate by order first so each review counts once per seller, even for multi-item orders.
    per_order = (
        join_lookup(
            dataset.items().where(col("seller_id").isNotNull()), orders, "order_id"
        )
        .groupBy("seller_id", "order_id", "reviews", "points")
        .agg(
            count("*").alias("units"),
            F.sum("item_total").alias("revenue"),
            count_if(is_late).alias("late_units"),
        )
    )
    seller_metrics = per_order.groupBy("seller_id").agg(
        F.sum("units").alias("units"),
        count("order_id").alias("order_count"),
        F.sum("revenue").cast("double").alias("revenue"),
        F.sum("late_units").alias("late_units"),
        total("reviews").alias("review_count"),
        safe_divide(F.sum("points"), F.sum("reviews")).alias("avg_review_score"),
    )
    scorecard = seller_metrics.join(dataset.kept(SELLERS), "seller_id", "left")
    return scorecard.select("seller_id", "seller_state", *seller_metrics.columns[1:])
