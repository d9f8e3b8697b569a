"""Sales star schema for BI: an item-level fact with customer, product, seller and date dimensions.

Surrogate keys start at 1 in source order, so appending to an export leaves existing keys unchanged.
Each dimension has an unknown member (key 0, null attributes) for null or orphaned foreign keys.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dayofmonth,
    explode,
    expr,
    month,
    quarter,
    sequence,
    weekday,
    year,
)

from cartstrata.dataset import Dataset
from cartstrata.functions.times import truncate_to_day
from cartstrata.operators.joins import join_lookup
from cartstrata.operators.ordered import OrderedRows
from cartstrata.operators.reshape import decimals_as_doubles
from cartstrata.plans.silver import load_silver_table
from cartstrata.schema import (
    ACCOUNT_ID,
    CATEGORY,
    CUSTOMERS,
    POSITION,
    PRODUCTS,
    PURCHASED_AT,
    SELLERS,
    SourceTable,
)
from cartstrata.session import map_concurrently
from cartstrata.sources.scratch import create_small_dataframe
from cartstrata.sources.warehouse import GOLD, Warehouse

FACT_SALES = "fact_sales"
DIM_DATE = "dim_date"


class Dimension(NamedTuple):
    """A dimension's gold table ``name``, surrogate ``key``, source table and main attribute."""

    name: str
    key: str
    source: SourceTable
    attribute: str


DIM_CUSTOMER = Dimension("dim_customer", "customer_key", CUSTOMERS, "customer_state")
DIM_PRODUCT = Dimension("dim_product", "product_key", PRODUCTS, CATEGORY)
DIM_SELLER = Dimension("dim_seller", "seller_key", SELLERS, "seller_state")
DIMENSIONS = (DIM_CUSTOMER, DIM_PRODUCT, DIM_SELLER)


def publish_star(warehouse: Warehouse, data: Dataset) -> None:
    """Overwrite the four dimensions before the fact table, so new foreign keys always resolve."""

    def publish_dimension(dimension: Dimension) -> None:
        valid_df = load_silver_table(data, dimension.source).dropna(
            subset=list(dimension.source.key)
        )
        members = (
            OrderedRows.of(valid_df, [POSITION]).with_row_number(dimension.key).result()
        )
        dimension_df = _add_unknown_member(
            members.drop(POSITION), f"{dimension.key} bigint"
        )
        warehouse.table(GOLD, dimension.name).replace(dimension_df)

    def add_surrogate_key(df: DataFrame, dimension: Dimension) -> DataFrame:
        dimension_df = warehouse.table(GOLD, dimension.name).read()
        natural_key = dimension.source.key
        return join_lookup(
            df, dimension_df.select(dimension.key, *natural_key), natural_key
        )

    def publish_date_dimension(sales: DataFrame) -> None:
        warehouse.table(GOLD, DIM_DATE).replace(
            _add_unknown_member(_build_date_dimension(sales), "date_key int")
        )

    map_concurrently(warehouse.spark, publish_dimension, DIMENSIONS)
    account_owners = add_surrogate_key(data.accounts(), DIM_CUSTOMER).select(
        ACCOUNT_ID, DIM_CUSTOMER.key
    )
    orders = data.orders().select(
        "order_id", ACCOUNT_ID, _date_key(truncate_to_day(PURCHASED_AT))
    )
    items = join_lookup(
        data.items(), join_lookup(orders, account_owners, ACCOUNT_ID), "order_id"
    )
    foreign_keys = [*(dimension.key for dimension in DIMENSIONS), "date_key"]
    sales = add_surrogate_key(add_surrogate_key(items, DIM_PRODUCT), DIM_SELLER).fillna(
        0, foreign_keys
    )
    warehouse.table(GOLD, FACT_SALES).replace(
        sales.select(
            "order_id", "order_item_id", *foreign_keys, "price", "freight_value"
        ),
        check=publish_date_dimension,
    )


def sales_star_schema(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Publish the star schema and return the fact table with each dimension's main attribute."""
    warehouse = Warehouse(spark, target)
    publish_star(warehouse, Dataset(spark, location))
    enriched_sales = sales = warehouse.table(GOLD, FACT_SALES).read()
    for name, key, _, attribute in DIMENSIONS:
        enriched_sales = join_lookup(
            enriched_sales,
            warehouse.table(GOLD, name).read().select(key, attribute),
            key,
        )
    attributes = [dimension.attribute for dimension in DIMENSIONS]
    return decimals_as_doubles(enriched_sales.select(*sales.columns, *attributes))


def _add_unknown_member(members: DataFrame, key_ddl: str) -> DataFrame:
    unknown_member = create_small_dataframe(members.sparkSession, [(0,)], key_ddl)
    return unknown_member.unionByName(members, allowMissingColumns=True)


def _date_key(calendar_date: Column) -> Column:
    return (
        year(calendar_date) * 10_000
        + month(calendar_date) * 100
        + dayofmonth(calendar_date)
    ).alias("date_key")


def _build_date_dimension(sales: DataFrame) -> DataFrame:
    """Generate one row per calendar date from the first sale through the last."""
    sale_date = expr(
        "make_date(date_key div 10000, date_key div 100 % 100, date_key % 100)"
    )
    date_range = sales.where("date_key > 0").agg(
        sequence(F.min(sale_date), F.max(sale_date)).alias("days")
    )
    calendar_date = col("calendar_date")
    return date_range.select(explode("days").alias("calendar_date")).select(
        _date_key(calendar_date),
        calendar_date,
        year(calendar_date).alias("year"),
        quarter(calendar_date).alias("quarter"),
        month(calendar_date).alias("month"),
        dayofmonth(calendar_date).alias("day_of_month"),
        (weekday(calendar_date) + 1).alias("iso_weekday"),
    )
