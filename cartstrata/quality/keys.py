"""Checks for null keys, duplicate keys, duplicate rows and orphaned foreign keys.

Duplicates are found by counting per key and joining the counts back. Window functions are avoided
because heavily skewed keys are exactly what these checks are meant to find.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    inline,
    isnull,
    lit,
    min_by,
    struct,
)

from cartstrata import schema
from cartstrata.dataset import Dataset
from cartstrata.functions.aggregates import total
from cartstrata.functions.text import quoted
from cartstrata.operators.joins import join_lookup, skew_join
from cartstrata.operators.ordered import OrderedRows
from cartstrata.operators.reshape import data_columns, aggregate_columns
from cartstrata.plans.layers import MARTS_BY_LAYER, read_layer_table
from cartstrata.plans.recipes import clean_categories
from cartstrata.schema import (
    ACCOUNT_ID,
    CATEGORY,
    CUSTOMERS,
    ITEMS,
    PERSON_ID,
    POSITION,
    SourceTable,
)
from cartstrata.sources.scratch import create_small_dataframe
from cartstrata.sources.warehouse import BRONZE


class Relationship(NamedTuple):
    child: SourceTable
    child_column: str
    parent: SourceTable
    parent_column: str


RELATIONSHIPS = {
    "orders_customers": Relationship(schema.ORDERS, ACCOUNT_ID, CUSTOMERS, ACCOUNT_ID),
    "items_orders": Relationship(ITEMS, "order_id", schema.ORDERS, "order_id"),
    "payments_orders": Relationship(
        schema.PAYMENTS, "order_id", schema.ORDERS, "order_id"
    ),
    "reviews_orders": Relationship(
        schema.REVIEWS, "order_id", schema.ORDERS, "order_id"
    ),
    "items_products": Relationship(ITEMS, "product_id", schema.PRODUCTS, "product_id"),
    "items_sellers": Relationship(ITEMS, "seller_id", schema.SELLERS, "seller_id"),
    "products_translation": Relationship(
        schema.PRODUCTS, CATEGORY, schema.TRANSLATION, CATEGORY
    ),
    "sellers_geolocation": Relationship(
        schema.SELLERS,
        "seller_zip_code_prefix",
        schema.GEOLOCATION,
        "geolocation_zip_code_prefix",
    ),
}


def has_null(key: Sequence[str]) -> Column:
    return expr(" OR ".join(f"{quoted(name)} IS NULL" for name in key))


def key_integrity(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row of null and duplicate counts for ``key``. Nulls compare as equal."""
    rows_per_key = col("_copies")
    return (
        df.groupBy(*map(quoted, key))
        .agg(count("*").alias("_copies"))
        .agg(
            total(rows_per_key).alias("row_count"),
            total(rows_per_key, where=has_null(key)).alias("null_key_rows"),
            total(rows_per_key - 1).alias("extra_rows"),
            count_if(rows_per_key > 1).alias("repeated_keys"),
            coalesce(F.max(rows_per_key), lit(0)).alias("max_rows_per_key"),
        )
    )


def find_duplicate_key_rows(
    df: DataFrame, key: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return all rows with a duplicate key, plus ``key_rows``, ``first_pos`` and ``extra_aggs``."""
    counts = df.groupBy(*key).agg(
        count("*").alias("key_rows"), F.min(POSITION).alias("first_pos"), *extra_aggs
    )
    return skew_join(df, counts.where("key_rows > 1"), key, nulls_match=True)


def find_exact_duplicates(df: DataFrame) -> DataFrame:
    """Return rows that match an earlier row in every data column, with that row's ``first_pos``."""
    columns = data_columns(df)
    distinct_rows = df.groupBy(*map(quoted, columns)).agg(
        F.min(POSITION).alias("first_pos"), count("*").alias("_copies")
    )
    duplicates = skew_join(
        df, distinct_rows.where("_copies > 1"), columns, nulls_match=True
    )
    extra_rows = duplicates.where(f"{POSITION} > first_pos")
    return extra_rows.select(POSITION, "first_pos", *map(quoted, columns))


def compare_dropped_duplicates(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Compare rows dropped by keep-first deduplication with those retained, per non-key column."""
    value_columns = [name for name in data_columns(df) if name not in key]
    first_row = min_by(struct(*value_columns), POSITION).alias("kept")
    dropped = find_duplicate_key_rows(df, key, first_row).where(
        f"{POSITION} > first_pos"
    )

    def count_conflicts(name: str) -> Column:
        value = col(name)
        first_value = col("kept")[name]
        return struct(
            count_if(~value.eqNullSafe(first_value)).alias("differing"),
            count_if(value.isNotNull() & first_value.isNull()).alias("lost"),
        ).alias(name)

    per_key = dropped.groupBy(*key).agg(
        count("*").alias("dropped"), *map(count_conflicts, value_columns)
    )
    return aggregate_columns(
        per_key,
        value_columns,
        lambda name: {
            "dropped_rows": total("dropped"),
            "differing_rows": total(f"{name}.differing"),
            "differing_keys": count_if(col(f"{name}.differing") > 0),
            "lost_values": total(f"{name}.lost"),
        },
    )


def key_integrity_report(spark: SparkSession, location: str) -> DataFrame:
    """Count null and duplicate natural keys in every table, before deduplication."""
    data = Dataset(spark, location)
    return data.per_table(lambda table: key_integrity(data.raw(table), table.key))


def dedup_conflicts(spark: SparkSession, location: str) -> DataFrame:
    """Count the conflicting values discarded by keep-first deduplication, per table and column."""
    data = Dataset(spark, location)
    return data.per_table(
        lambda table: compare_dropped_duplicates(data.raw(table), table.key)
    )


def duplicate_rows(
    spark: SparkSession, location: str, table: SourceTable = ITEMS, layer: str = BRONZE
) -> DataFrame:
    """List exact duplicate rows, excluding the first occurrence of each.

    For this and the next two jobs, see :func:`read_layer_table` for what ``layer`` selects.
    """
    return find_exact_duplicates(
        read_layer_table(Dataset(spark, location), layer, table)
    )


def duplicate_key_rows(
    spark: SparkSession,
    location: str,
    table: SourceTable = CUSTOMERS,
    layer: str = BRONZE,
) -> DataFrame:
    """List every row with a duplicate natural key, including the first, for inspection."""
    df = read_layer_table(Dataset(spark, location), layer, table)
    duplicates = find_duplicate_key_rows(
        df, [PERSON_ID] if layer in MARTS_BY_LAYER else table.key
    )
    is_first = (col(POSITION) == col("first_pos")).alias("is_first")
    return duplicates.select(
        POSITION, *map(quoted, data_columns(df)), "key_rows", is_first
    )


def duplicate_key_counts(
    spark: SparkSession, location: str, layer: str = BRONZE
) -> DataFrame:
    """Rank duplicate person IDs by row count, and include their distinct account counts.

    Marts have no account ID column, so their account count is 0.
    """
    customers = read_layer_table(Dataset(spark, location), layer, CUSTOMERS).where(
        col(PERSON_ID).isNotNull()
    )
    account_count = count_distinct(lit(None) if layer in MARTS_BY_LAYER else ACCOUNT_ID)
    counts = customers.groupBy(PERSON_ID).agg(
        count("*").alias("key_rows"), account_count.alias("accounts")
    )
    by_frequency = OrderedRows.of(
        counts.where("key_rows > 1"), [desc("key_rows"), PERSON_ID]
    )
    return by_frequency.with_row_number("frequency_rank").result()


def customer_locations(spark: SparkSession, location: str) -> DataFrame:
    """List each person's distinct locations and flag the one used in the mart."""
    location_key = [PERSON_ID, "customer_city", "customer_state"]
    customers = (
        Dataset(spark, location).raw(CUSTOMERS).where(col(PERSON_ID).isNotNull())
    )
    distinct_locations = customers.groupBy(*location_key).agg(
        F.min(POSITION).alias(POSITION)
    )
    per_person = distinct_locations.groupBy(PERSON_ID).agg(
        count("*").alias("location_count"), F.min(POSITION).alias("first_pos")
    )
    is_first = col(POSITION) == col("first_pos")
    return join_lookup(distinct_locations, per_person, PERSON_ID).select(
        *location_key, "location_count", is_first.alias("is_mart_location")
    )


def referential_integrity(spark: SparkSession, location: str) -> DataFrame:
    """Count orphaned foreign keys for each relationship between silver tables.

    Each table is read once and emits its keys for all of its relationships. A single aggregation
    then matches child and parent keys, which avoids a potentially skewed join.
    """
    data = Dataset(spark, location)
    placeholder_rows = create_small_dataframe(
        spark,
        [(name, None, 0, 0) for name in RELATIONSHIPS],
        "relationship string, value string, children int, parents int",
    )
    key_values = data.per_table(lambda table: _unpivot_keys(data, table)).drop(
        "table_name"
    )
    per_value = (
        key_values.unionByName(placeholder_rows)
        .groupBy("relationship", "value")
        .agg(F.sum("children").alias("children"), F.sum("parents").alias("parents"))
    )
    is_orphan = expr("value IS NOT NULL AND parents = 0")
    return per_value.groupBy("relationship").agg(
        total("children").alias("child_rows"),
        total("children", where=isnull("value")).alias("null_rows"),
        total("children", where=is_orphan).alias("orphan_rows"),
        count_if(is_orphan).alias("orphan_keys"),
    )


def _unpivot_keys(data: Dataset, table: SourceTable) -> DataFrame:
    def build_key_struct(name: str, column: str, is_child: bool) -> Column:
        return struct(
            lit(name).alias("relationship"),
            col(column).alias("value"),
            lit(int(is_child)).alias("children"),
            lit(int(not is_child)).alias("parents"),
        )

    relationships = RELATIONSHIPS.items()
    key_structs = [
        *(
            build_key_struct(name, rel.child_column, True)
            for name, rel in relationships
            if rel.child == table
        ),
        *(
            build_key_struct(name, rel.parent_column, False)
            for name, rel in relationships
            if rel.parent == table
        ),
    ]
    df = data.kept(table)
    if table == schema.PRODUCTS:
        df = clean_categories(df)
    return df.select(inline(array(*key_structs)))
