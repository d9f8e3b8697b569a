"""Logistics reports: delivery times, shipping distances and review scores by delay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, struct, when

from cartstrata.dataset import Dataset, select_valid_coordinates
from cartstrata.functions.geo import great_circle_km
from cartstrata.functions.numbers import safe_divide
from cartstrata.functions.text import five_digit_zip
from cartstrata.functions.times import calendar_days, elapsed_days, truncate_to_month
from cartstrata.operators.joins import join_lookup
from cartstrata.schema import (
    ACCOUNT_ID,
    DELIVERED_AT,
    ESTIMATED_DELIVERY,
    GEOLOCATION,
    ITEMS,
    PURCHASED_AT,
    SELLERS,
)


def order_delivery_days(spark: SparkSession, location: str) -> DataFrame:
    """Return each delivered order's delivery time and delay in days (negative if early)."""
    delivered = Dataset(spark, location).deliveries()
    return delivered.select(
        "order_id",
        "order_status",
        elapsed_days(PURCHASED_AT, DELIVERED_AT).alias("delivery_days"),
        elapsed_days(ESTIMATED_DELIVERY, DELIVERED_AT).alias("days_late"),
    )


def delivery_performance(spark: SparkSession, location: str) -> DataFrame:
    """Summarise delivery times and late deliveries by customer state and purchase month.

    The median and 90th percentile are exact. They are computed from a histogram of whole days,
    which stays small regardless of a state's order volume.
    """
    group_cols = ["customer_state", "purchase_month"]
    histogram = (
        Dataset(spark, location)
        .purchases()
        .withColumn("purchase_month", truncate_to_month(PURCHASED_AT))
        .withColumn("days", elapsed_days(PURCHASED_AT, DELIVERED_AT))
        .groupBy(*group_cols, "days")
        .agg(
            count("*").alias("orders"),
            count("days").alias("deliveries"),
            count_if(calendar_days(ESTIMATED_DELIVERY, DELIVERED_AT) > 0).alias("late"),
        )
    )
    group_window = Window.partitionBy(*group_cols)
    cumulative = histogram.withColumns(
        {
            "reached": F.sum("deliveries").over(group_window.orderBy("days")),
            "size": F.sum("deliveries").over(group_window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(when(col("reached") * 100 >= col("size") * percent, col("days")))

    return cumulative.groupBy(*group_cols).agg(
        F.sum("orders").alias("order_count"),
        F.sum("deliveries").alias("delivered"),
        F.sum("late").alias("late"),
        safe_divide(expr("sum(days * deliveries)"), F.sum("deliveries")).alias(
            "mean_days"
        ),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
    )


def shipping_distance(spark: SparkSession, location: str) -> DataFrame:
    """Compute each item's great-circle distance from the seller's zip to the customer's."""
    dataset = Dataset(spark, location)
    zip_coords = select_valid_coordinates(dataset.kept(GEOLOCATION)).select(
        "zip", struct("lat", "lng")
    )

    # Geocode sellers and accounts first, so the items need two joins instead of five.
    sellers = dataset.kept(SELLERS).selectExpr(
        "seller_id", "seller_zip_code_prefix AS seller_zip"
    )
    origins = join_lookup(
        sellers, zip_coords.toDF("seller_zip", "origin"), "seller_zip"
    )
    accounts = dataset.accounts().select(
        ACCOUNT_ID, five_digit_zip("customer_zip_code_prefix").alias("customer_zip")
    )
    account_coords = join_lookup(
        accounts, zip_coords.toDF("customer_zip", "home"), "customer_zip"
    )
    destinations = join_lookup(
        dataset.orders().select("order_id", ACCOUNT_ID), account_coords, ACCOUNT_ID
    )

    shipments = join_lookup(
        join_lookup(dataset.kept(ITEMS), origins, "seller_id"), destinations, "order_id"
    )
    distance = great_circle_km(
        *map(col, ["origin.lat", "origin.lng", "home.lat", "home.lng"])
    )
    return shipments.select(
        *ITEMS.key, "seller_zip", "customer_zip", distance.alias("distance_km")
    )


def review_score_by_delay(spark: SparkSession, location: str) -> DataFrame:
    """Summarise review scores by delay band, in calendar days past the estimated delivery date."""
    dataset = Dataset(spark, location)
    days_late = calendar_days(ESTIMATED_DELIVERY, DELIVERED_AT)
    delay_band = (
        when(col(DELIVERED_AT).isNull(), "undelivered")
        .when(col(ESTIMATED_DELIVERY).isNull(), "no_estimate")
        .when(days_late <= 0, "on_time")
        .when(days_late <= 7, "late_week")
        .otherwise("late_more")
    )
    order_bands = dataset.orders().select("order_id", delay_band.alias("delay_band"))
    return (
        dataset.order_reviews()
        .join(order_bands, "order_id", "left")
        .fillna({"delay_band": "no_order"})
        .groupBy("delay_band")
        .agg(
            F.sum("reviews").alias("review_count"),
            safe_divide(F.sum("points"), F.sum("reviews")).alias("avg_score"),
            safe_divide(F.sum("low_reviews"), F.sum("reviews")).alias("low_share"),
        )
    )
