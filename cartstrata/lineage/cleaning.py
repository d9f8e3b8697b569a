"""Row-level output of each cleaning rule, with the row's position in the source export."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from cartstrata.dataset import Dataset, with_item_totals, cast_order_timestamps
from cartstrata.functions.casts import strict_time
from cartstrata.functions.numbers import read_number
from cartstrata.functions.text import clean_category, five_digit_zip
from cartstrata.functions.times import elapsed_days, read_time
from cartstrata.operators.reshape import decimals_as_doubles
from cartstrata.plans.recipes import infer_timestamp_types, cast_columns
from cartstrata.plans.silver import load_silver_table
from cartstrata.schema import (
    CATEGORY,
    CUSTOMERS,
    DELIVERED_AT,
    ITEMS,
    ORDER_UPDATES,
    ORDERS,
    POSITION,
    PRODUCTS,
    PURCHASED_AT,
    SourceTable,
)


def cleaned_zips(spark: SparkSession, location: str) -> DataFrame:
    """Return each raw customer zip code and its cleaned five-digit value."""
    return _select_raw_and_cleaned(
        spark, location, CUSTOMERS, "customer_zip_code_prefix", five_digit_zip
    )


def cleaned_categories(spark: SparkSession, location: str) -> DataFrame:
    """Return each raw product category and the normalized value used to aggregate sales."""
    return _select_raw_and_cleaned(spark, location, PRODUCTS, CATEGORY, clean_category)


def strict_purchase_times(spark: SparkSession, location: str) -> DataFrame:
    """Parse purchase timestamps as silver does, raising on any value that would fail the load."""
    return _select_raw_and_cleaned(spark, location, ORDERS, PURCHASED_AT, strict_time)


def lenient_shipping_limits(spark: SparkSession, location: str) -> DataFrame:
    """Parse shipping limit timestamps as reports do; invalid values become null."""
    return _select_raw_and_cleaned(
        spark, location, ITEMS, "shipping_limit_date", read_time
    )


def lenient_prices(spark: SparkSession, location: str) -> DataFrame:
    """Parse prices as the mart does; invalid values become null."""
    return decimals_as_doubles(
        _select_raw_and_cleaned(spark, location, ITEMS, "price", read_number)
    )


def item_totals(spark: SparkSession, location: str) -> DataFrame:
    """Return the amount each raw item row would contribute to customer spend."""
    items = with_item_totals(Dataset(spark, location).raw(ITEMS))
    return decimals_as_doubles(
        items.select(POSITION, "price", "freight_value", "item_total")
    )


def days_in_transit(spark: SparkSession, location: str) -> DataFrame:
    """Return the whole days from purchase to delivery for each raw order row."""
    orders = cast_order_timestamps(Dataset(spark, location).raw(ORDERS))
    days = elapsed_days(PURCHASED_AT, DELIVERED_AT).alias("days")
    return orders.select(POSITION, PURCHASED_AT, DELIVERED_AT, days)


def orders_typed_by_name(spark: SparkSession, location: str) -> DataFrame:
    """Cast only the order columns inferred as timestamps by name, which excludes approval time."""
    orders = Dataset(spark, location).raw(ORDERS)
    return cast_columns(orders, infer_timestamp_types(orders.columns))


def updates_as_text(spark: SparkSession, location: str) -> DataFrame:
    """Return the update feed as a recipe without a type mapping would store it: all strings."""
    return cast_columns(Dataset(spark, location).raw(ORDER_UPDATES), {})


def surviving_positions(spark: SparkSession, location: str) -> DataFrame:
    """Return the positions of the rows retained after deduplication, for every export."""
    dataset = Dataset(spark, location)
    return dataset.per_table(lambda table: dataset.kept(table).select(POSITION))


def silver_with_positions(
    spark: SparkSession, location: str, table: SourceTable = CUSTOMERS
) -> DataFrame:
    """Return a full silver table, including each row's position in the source export."""
    return load_silver_table(Dataset(spark, location), table)


def _select_raw_and_cleaned(
    spark: SparkSession,
    location: str,
    table: SourceTable,
    col_name: str,
    rule: Callable[[str], Column],
) -> DataFrame:
    raw_df = Dataset(spark, location).raw(table)
    return raw_df.select(
        POSITION, col(col_name).alias("delivered"), rule(col_name).alias("cleaned")
    )
