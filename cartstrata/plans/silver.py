"""Silver layer: bronze tables cleaned, typed and deduplicated by natural key.

Jobs that take a ``location`` write to the warehouse at ``target``, or to a scratch warehouse.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from cartstrata import schema
from cartstrata.dataset import Dataset
from cartstrata.operators.dedup import drop_repeats
from cartstrata.plans.bronze import LoadResult
from cartstrata.plans.recipes import SILVER_SPECS, TYPED_PAYMENTS_SPEC, CurationSpec
from cartstrata.schema import EXPORTS, POSITION, SourceTable
from cartstrata.session import map_concurrently
from cartstrata.sources.scratch import create_small_dataframe
from cartstrata.sources.warehouse import BRONZE, SILVER, Warehouse


def build_silver(
    warehouse: Warehouse,
    names: Iterable[str] | None = None,
    run: str | None = None,
    recipes: Mapping[str, CurationSpec] = SILVER_SPECS,
) -> list[LoadResult]:
    """Curate stored bronze tables, defaulting to all that have a curation spec.

    A table that fails keeps its previous version and does not block the others.
    """

    def curate_and_write(name: str) -> LoadResult:
        silver_df = recipes[name].apply(
            warehouse.table(BRONZE, name).read(), drop_repeats
        )
        return LoadResult(
            SILVER, name, warehouse.table(SILVER, name).replace(silver_df, label=run)
        )

    if names is None:
        names = [name for name in recipes if warehouse.table(BRONZE, name).exists()]
    return map_concurrently(warehouse.spark, curate_and_write, names)


def load_silver_table(data: Dataset, table: SourceTable) -> DataFrame:
    """Return a full silver table, read from the warehouse or built from exports."""
    if data.warehouse:
        return data.warehouse.table(SILVER, table.name).read()
    return SILVER_SPECS[table.name].apply(data.bronze(table))


def silver_all(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Curate and write all nine tables, and report their input, output and dropped row counts."""
    data = Dataset(spark, location)
    warehouse = Warehouse(spark, target)

    def curate_and_write(table: SourceTable) -> tuple[str, int, int, int]:
        bronze_df = data.bronze(table)
        silver_df = SILVER_SPECS[table.name].apply(bronze_df)
        rows_out = warehouse.table(SILVER, table.name).replace(silver_df)
        rows_in = bronze_df.count()
        return table.name, rows_in, rows_out, rows_in - rows_out

    return create_small_dataframe(
        spark,
        map_concurrently(spark, curate_and_write, EXPORTS),
        "table_name string, rows_in bigint, rows_out bigint, rows_dropped bigint",
    )


def curate_table(
    spark: SparkSession,
    location: str,
    target: str | None = None,
    table: SourceTable = schema.PAYMENTS,
    recipe: CurationSpec = TYPED_PAYMENTS_SPEC,
    name: str | None = None,
) -> DataFrame:
    """Apply a curation spec to any table, write the result to silver and return the stored rows.

    Defaults to payments with numeric values. The output table is ``name`` if given, otherwise
    ``<table>_curated``, to avoid overwriting the standard silver table.
    """
    target_table = Warehouse(spark, target).table(
        SILVER, name or f"{table.name}_curated"
    )
    target_table.replace(recipe.apply(Dataset(spark, location).bronze(table)))
    return target_table.read().drop(POSITION)


def typed_order_log(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Write every order row, including duplicates, with all five timestamps strictly cast."""
    spec = CurationSpec(types=dict.fromkeys(schema.ORDER_TIMES, "timestamp_ntz"))
    return curate_table(spark, location, target, schema.ORDERS, spec, "order_log")


def silver_orders(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Deduplicate orders and parse their timestamps. An unparseable timestamp fails the load."""
    return _curate_with_default_spec(spark, location, target, schema.ORDERS)


def silver_customers(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Deduplicate by person, dropping their other accounts. Zip codes are five digits or null."""
    return _curate_with_default_spec(spark, location, target, schema.CUSTOMERS)


def silver_products(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Deduplicate products, trimming and lowercasing their category."""
    return _curate_with_default_spec(spark, location, target, schema.PRODUCTS)


def silver_order_items(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Deduplicate by order and item number to avoid double counting. Amounts remain strings."""
    return _curate_with_default_spec(spark, location, target, schema.ITEMS)


def silver_geolocation(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Keep the first coordinates per zip prefix, without averaging or validating them."""
    return _curate_with_default_spec(spark, location, target, schema.GEOLOCATION)


def silver_payments(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Deduplicate payments by order and payment number."""
    return _curate_with_default_spec(spark, location, target, schema.PAYMENTS)


def silver_reviews(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Deduplicate reviews, even those linked to multiple orders, leaving their text unchanged."""
    return _curate_with_default_spec(spark, location, target, schema.REVIEWS)


def silver_sellers(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Deduplicate sellers, leaving their addresses unchanged."""
    return _curate_with_default_spec(spark, location, target, schema.SELLERS)


def silver_translation(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Deduplicate English translations by exact category name."""
    return _curate_with_default_spec(spark, location, target, schema.TRANSLATION)


def _curate_with_default_spec(
    spark: SparkSession, location: str, target: str | None, table: SourceTable
) -> DataFrame:
    return curate_table(
        spark, location, target, table, SILVER_SPECS[table.name], table.name
    )
