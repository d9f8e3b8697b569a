"""Read access to the marketplace tables for jobs and reports."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from cartstrata.functions.numbers import item_total, read_number, parse_review_score
from cartstrata.functions.text import clean_category
from cartstrata.functions.times import read_time
from cartstrata.operators.dedup import keep_first
from cartstrata.operators.joins import join_lookup, skew_join
from cartstrata.operators.reshape import union_all
from cartstrata.schema import (
    ACCOUNT_ID,
    CATEGORY,
    CUSTOMERS,
    DELIVERED_AT,
    EXPORTS,
    MAX_BAD_REVIEW_SCORE,
    ITEMS,
    ORDER_TIMES,
    ORDERS,
    PERSON_ID,
    POSITION,
    PRODUCTS,
    PURCHASED_AT,
    REVIEWS,
    SourceTable,
)
from cartstrata.session import map_concurrently
from cartstrata.sources.warehouse import BRONZE, SILVER, Warehouse


class Dataset:
    """Reader for the tables in a warehouse or a directory of ``<table>.parquet`` exports.

    A warehouse is read from its stored layers. A directory of exports is treated as bronze, with
    downstream layers derived on the fly, so the same report runs on either.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        warehouse = Warehouse(spark, location)
        self.warehouse = warehouse if warehouse.is_in_use() else None

    def bronze(self, table: SourceTable) -> DataFrame:
        """Read all source rows and columns, including columns not in the declared schema."""
        if self.warehouse:
            return self.warehouse.table(BRONZE, table.name).read()
        return self.spark.read.parquet(f"{self.location}/{table.name}.parquet")

    def raw(self, table: SourceTable) -> DataFrame:
        """Read all source rows with only the declared columns, avoiding schema inference."""
        if self.warehouse:
            return _select_declared_columns(self.bronze(table), table)
        return self.spark.read.schema(table.ddl).parquet(
            f"{self.location}/{table.name}.parquet"
        )

    def kept(self, table: SourceTable) -> DataFrame:
        """Return the table deduplicated to the first row per natural key."""
        if self.warehouse:
            return _select_declared_columns(
                self.warehouse.table(SILVER, table.name).read(), table
            )
        return keep_first(self.raw(table), table.key)

    def orders(self) -> DataFrame:
        """Return deduplicated orders with their five timestamp columns parsed."""
        return cast_order_timestamps(self.kept(ORDERS)).drop(POSITION)

    def deliveries(self) -> DataFrame:
        """Return orders with a valid delivery timestamp, regardless of order status."""
        return self.orders().where(col(DELIVERED_AT).isNotNull())

    def items(self) -> DataFrame:
        """Return deduplicated items with decimal amounts and their sum, ``item_total``."""
        return with_item_totals(self.kept(ITEMS)).drop(POSITION)

    def items_of(self, orders: DataFrame) -> DataFrame:
        """Join :meth:`items` to ``orders``, which must be unique on ``order_id``.

        The join key is part of the item key, so the join can filter items before deduplication.
        """
        if self.warehouse:
            return skew_join(self.items(), orders, "order_id")
        matched_items = skew_join(self.raw(ITEMS), orders, "order_id")
        return with_item_totals(keep_first(matched_items, ITEMS.key)).drop(POSITION)

    def categories(self) -> DataFrame:
        """Return the normalized category of each product."""
        return self.kept(PRODUCTS).select(
            "product_id", clean_category(CATEGORY).alias(CATEGORY)
        )

    def customers(self) -> DataFrame:
        """Return the first row per person, dropping their other accounts. Account IDs may repeat."""
        return self.kept(CUSTOMERS).drop(POSITION)

    def accounts(self) -> DataFrame:
        """Return the first row for every non-null account ID, which identifies its owner."""
        non_null_accounts = self.raw(CUSTOMERS).where(col(ACCOUNT_ID).isNotNull())
        return keep_first(non_null_accounts, [ACCOUNT_ID]).drop(POSITION)

    def purchases(self) -> DataFrame:
        """Return orders with a valid purchase timestamp, left-joined to the account owner."""
        dated_orders = self.orders().where(col(PURCHASED_AT).isNotNull())
        return join_lookup(dated_orders, self.accounts(), ACCOUNT_ID)

    def buyer_activity(self, period: Column) -> DataFrame:
        """Count ``orders`` per account and purchase ``period`` for accounts with a known owner.

        Aggregating before the join limits each account to one row per period, which bounds skew.
        """
        counts = (
            self.orders().groupBy(ACCOUNT_ID, period.alias("period")).count().dropna()
        )
        owners = self.accounts().where(col(PERSON_ID).isNotNull())
        return counts.withColumnRenamed("count", "orders").join(owners, ACCOUNT_ID)

    def sales(self) -> DataFrame:
        """Return items of orders with a valid purchase timestamp, adding it and the account ID."""
        dated_orders = self.orders().where(col(PURCHASED_AT).isNotNull())
        return skew_join(
            self.items(),
            dated_orders.select("order_id", ACCOUNT_ID, PURCHASED_AT),
            "order_id",
        )

    def order_reviews(self) -> DataFrame:
        """Aggregate valid scores per order into ``reviews``, ``points`` and ``low_reviews``."""
        scores = self.kept(REVIEWS).select(
            "order_id", parse_review_score("review_score").alias("score")
        )
        return (
            scores.where("score IS NOT NULL")
            .groupBy("order_id")
            .agg(
                count("*").alias("reviews"),
                F.sum("score").alias("points"),
                count_if(col("score") <= MAX_BAD_REVIEW_SCORE).alias("low_reviews"),
            )
        )

    def per_table(
        self,
        report: Callable[[SourceTable], DataFrame],
        tables: Sequence[SourceTable] = EXPORTS,
    ) -> DataFrame:
        """Run a report on each table and union the results, with ``table_name`` as first column."""

        def run_report(table: SourceTable) -> DataFrame:
            return report(table).select(lit(table.name).alias("table_name"), "*")

        return union_all(map_concurrently(self.spark, run_report, tables))


def cast_order_timestamps(orders: DataFrame) -> DataFrame:
    """Parse the order timestamp columns that are still strings; invalid values become null."""
    string_cols = [
        name
        for name, dtype in orders.dtypes
        if name in ORDER_TIMES and dtype == "string"
    ]
    return orders.withColumns({name: read_time(name) for name in string_cols})


def with_item_totals(items: DataFrame) -> DataFrame:
    """Cast price and freight to decimal (null if invalid) and add their sum as ``item_total``."""
    typed_items = items.withColumns(
        {name: read_number(name) for name in ("price", "freight_value")}
    )
    return typed_items.withColumn("item_total", item_total("price", "freight_value"))


def select_valid_coordinates(geolocations: DataFrame) -> DataFrame:
    """Select ``zip``, ``lat`` and ``lng`` from geolocation rows with in-range coordinates."""
    return geolocations.select(
        col("geolocation_zip_code_prefix").alias("zip"),
        read_number("geolocation_lat", "double").alias("lat"),
        read_number("geolocation_lng", "double").alias("lng"),
    ).where("abs(lat) <= 90 AND abs(lng) <= 180")


def _select_declared_columns(df: DataFrame, table: SourceTable) -> DataFrame:
    """Select the declared columns that exist, so a missing one fails only the jobs that use it."""
    return df.select(*(name for name in table.types if name in df.columns))
