"""Checks for parseable but implausible values, and invalid amounts that totals would hide."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, floor, inline, lit, struct

from cartstrata.dataset import Dataset, select_valid_coordinates
from cartstrata.functions.geo import great_circle_km
from cartstrata.functions.numbers import read_number
from cartstrata.functions.times import exact_seconds
from cartstrata.operators.joins import skew_join
from cartstrata.operators.quantiles import middle_values
from cartstrata.operators.reshape import decimals_as_doubles, aggregate_columns
from cartstrata.schema import (
    APPROVED_AT,
    DELIVERED_AT,
    ESTIMATED_DELIVERY,
    GEOLOCATION,
    SHIPPED_AT,
    ITEMS,
    PAYMENTS,
    PURCHASED_AT,
)
from cartstrata.session import map_concurrently
from cartstrata.sources.scratch import materialize

# Rule name -> (event, predecessor) columns. A rule is violated if the event comes first.
SEQUENCE_RULES = {
    "approval_before_purchase": (APPROVED_AT, PURCHASED_AT),
    "carrier_before_approval": (SHIPPED_AT, APPROVED_AT),
    "delivery_before_carrier": (DELIVERED_AT, SHIPPED_AT),
    "delivery_before_purchase": (DELIVERED_AT, PURCHASED_AT),
    "estimate_before_purchase": (ESTIMATED_DELIVERY, PURCHASED_AT),
}

AMOUNT_COLUMNS = {
    ITEMS: ("price", "freight_value"),
    PAYMENTS: ("payment_installments", "payment_value"),
}


def amount_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the null, unparseable, negative, zero and positive values in each string column."""
    parsed_amounts = struct(*(read_number(name).alias(name) for name in columns))

    def build_metrics(name: str) -> dict[str, Column]:
        raw, parsed = col(name), col("numbers")[name]
        return {
            "null_count": count_if(raw.isNull()),
            "unreadable_count": count_if(raw.isNotNull() & parsed.isNull()),
            "negative_count": count_if(parsed < 0),
            "zero_count": count_if(parsed == 0),
            "positive_count": count_if(parsed > 0),
            "min_value": F.min(parsed),
            "max_value": F.max(parsed),
            "total": F.sum(parsed),
        }

    return aggregate_columns(
        df.withColumn("numbers", parsed_amounts), columns, build_metrics
    )


def amount_checks(spark: SparkSession, location: str) -> DataFrame:
    """Count the null, unparseable and negative amounts in deduplicated items and payments."""
    data = Dataset(spark, location)
    report = data.per_table(
        lambda table: amount_summary(data.kept(table), AMOUNT_COLUMNS[table]),
        list(AMOUNT_COLUMNS),
    )
    return decimals_as_doubles(report)


def order_date_checks(spark: SparkSession, location: str) -> DataFrame:
    """List order events timestamped before their predecessor, with the gap in seconds."""
    gaps = [
        struct(
            lit(rule).alias("rule_name"), exact_seconds(event, predecessor).alias("gap")
        )
        for rule, (event, predecessor) in SEQUENCE_RULES.items()
    ]
    return (
        Dataset(spark, location)
        .orders()
        .select("order_id", inline(array(*gaps)))
        .where("gap > 0")
        .select(
            "order_id", "rule_name", floor("gap").cast("bigint").alias("seconds_early")
        )
    )


def price_outliers(
    spark: SparkSession, location: str, factor: int = 10, min_items: int = 5
) -> DataFrame:
    """Find items priced at least ``factor`` times above or below their product's median price.

    This catches missing decimal points. Products with fewer than ``min_items`` positive prices have
    no reliable median and are skipped.
    """
    items = Dataset(spark, location).items().select(*ITEMS.key, "product_id", "price")
    valid_items = materialize(items).where("product_id IS NOT NULL AND price > 0")
    price_stats = middle_values(valid_items, "product_id", "price").where(
        col("count") >= min_items
    )

    # Comparing twice the price with twice the median keeps the arithmetic exact.
    twice_price = 2 * col("price")
    twice_median = col("lower_middle") + col("upper_middle")
    return (
        skew_join(valid_items, price_stats, "product_id")
        .where(
            (twice_price >= twice_median * factor)
            | (twice_price * factor <= twice_median)
        )
        .select(
            *ITEMS.key,
            "product_id",
            col("price").cast("double"),
            (twice_median / 2).cast("double").alias("median_price"),
            col("count").alias("priced_items"),
        )
    )


def geolocation_checks(spark: SparkSession, location: str) -> DataFrame:
    """Compute the distance from each zip prefix's silver point to the median of all its points.

    A sign error in the retained point distorts every shipping distance for that prefix. The offset
    is null when the retained point is invalid but the prefix has other valid points.
    """
    data = Dataset(spark, location)
    points = select_valid_coordinates(data.raw(GEOLOCATION))

    def compute_medians(axis: str) -> DataFrame:
        return middle_values(points, "zip", axis).selectExpr(
            "zip",
            "count AS points",
            f"(lower_middle + upper_middle) / 2 AS median_{axis}",
        )

    latitudes, longitudes = map_concurrently(spark, compute_medians, ["lat", "lng"])
    offset_km = great_circle_km(*map(col, ["lat", "lng", "median_lat", "median_lng"]))
    return (
        latitudes.join(longitudes.drop("points"), "zip")
        .join(select_valid_coordinates(data.kept(GEOLOCATION)), "zip", "left")
        .select(
            "zip",
            "points",
            "median_lat",
            "median_lng",
            offset_km.alias("kept_offset_km"),
        )
    )
