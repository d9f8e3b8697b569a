"""Data retention: expire superseded loads and erase personal data from a warehouse.

The library only deletes files that it wrote in the current run. Superseded files from earlier runs
are listed by :func:`superseded_paths` for the storage owner to remove.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, every, isnotnull, lit

from cartstrata.dataset import Dataset
from cartstrata.operators.dedup import keep_first
from cartstrata.operators.joins import join_lookup, skew_join
from cartstrata.plans.gold import build_gold
from cartstrata.plans.silver import build_silver
from cartstrata.schema import (
    ACCOUNT_ID,
    CUSTOMERS,
    MART,
    MART_INPUTS,
    ORDERS,
    PAYMENTS,
    PERSON_ID,
    REVIEWS,
)
from cartstrata.session import map_concurrently
from cartstrata.sources.scratch import create_small_dataframe, staged
from cartstrata.sources.warehouse import BRONZE, GOLD, SILVER, Table, Warehouse

DORMANT_DAYS = 365

_TABLE_ID_DDL = "layer string, table_name string"


class IncompleteErasureError(RuntimeError):
    """The persons were erased from all tables but may remain in ``paths`` from earlier runs."""

    def __init__(self, paths: list[str], report: DataFrame):
        super().__init__(
            f"Remove {len(paths)} superseded paths to finish, such as {paths[0]}"
        )
        self.paths = paths
        self.report = report


def expire_loads(warehouse: Warehouse, table_names: Iterable[str]) -> DataFrame:
    """Free the replaced loads of tables named like ``silver.raw_orders``. No current row changes.

    Returns per table its ``rows_current``, the ``rows_in_storage`` in all files that are left,
    reachable or not, and the ``bytes_freed``. The counts differ if loads of earlier runs remain.
    """

    def expire_table(name: str) -> tuple:
        table = warehouse.table(*name.split(".", 1))
        bytes_freed = table.expire().bytes_freed
        return (
            *name.split(".", 1),
            table.read().count(),
            table.read_storage().count(),
            bytes_freed,
        )

    ddl = f"{_TABLE_ID_DDL}, rows_current bigint, rows_in_storage bigint, bytes_freed bigint"
    return create_small_dataframe(
        warehouse.spark,
        map_concurrently(warehouse.spark, expire_table, set(table_names)),
        ddl,
    )


def superseded_paths(spark: SparkSession, location: str) -> DataFrame:
    """List warehouse files and directories that no table needs any more, without deleting them.

    In-progress writes are also listed, so call this only when no job is writing.
    """
    warehouse = Warehouse(spark, location)
    rows = [
        (*table.name.split(".", 1), path, warehouse.storage.size(path))
        for table in warehouse.all_tables()
        for path in table.superseded()
    ]
    return create_small_dataframe(
        spark, rows, f"{_TABLE_ID_DDL}, path string, bytes bigint"
    )


def erase_persons(warehouse: Warehouse, persons: DataFrame) -> DataFrame:
    """Delete persons, their accounts and those accounts' orders from every warehouse table.

    A row is deleted if its own person, account or order ID matches. Accounts shared with a retained
    person are kept. Nulls never match, and nothing is recomputed. Returns each table's
    ``rows_before``, ``rows_erased`` and ``rows_after``.

    All superseded loads are then expired. Raises :class:`IncompleteErasureError` if any are from
    earlier runs, because the erasure is incomplete until their owner removes them.
    """
    spark = warehouse.spark
    tables = warehouse.all_tables()
    # Process the tables used to look up IDs last, so a failed erasure can be retried safely.
    lookup_table_names = [
        f"{BRONZE}.{ORDERS.name}",
        f"{SILVER}.{ORDERS.name}",
        f"{BRONZE}.{CUSTOMERS.name}",
    ]
    batches = [[table for table in tables if table.name not in lookup_table_names]]
    batches += [
        [table for table in tables if table.name == name] for name in lookup_table_names
    ]

    with (
        staged(persons.select(PERSON_ID).dropna().distinct()) as person_ids,
        staged(_find_accounts_to_erase(warehouse, person_ids)) as account_ids,
        staged(_find_orders_to_erase(warehouse, account_ids)) as order_ids,
    ):

        def erase_from_table(table: Table) -> tuple:
            df = table.read()
            id_dfs = (person_ids, account_ids, order_ids)
            table.delete([ids for ids in id_dfs if ids.columns[0] in df.columns])
            rows_before = df.count()
            rows_after = table.read().count()
            return (
                *table.name.split(".", 1),
                rows_before,
                rows_before - rows_after,
                rows_after,
            )

        row_counts = [
            row
            for batch in batches
            for row in map_concurrently(spark, erase_from_table, batch)
        ]

    ddl = f"{_TABLE_ID_DDL}, rows_before bigint, rows_erased bigint, rows_after bigint"
    report = create_small_dataframe(spark, row_counts, ddl)
    if remaining_paths := [
        path for table in tables for path in table.expire().paths_left
    ]:
        raise IncompleteErasureError(remaining_paths, report)
    return report


def customer_erasure(
    spark: SparkSession,
    location: str,
    target: str | None = None,
    persons: DataFrame | None = None,
) -> DataFrame:
    """Build each layer's customer-related tables at ``target``, then erase ``persons`` from them.

    Defaults to persons whose last purchase is more than a year old. To erase from an existing
    warehouse without rebuilding it, use :func:`erase_persons`.
    """
    data = Dataset(spark, location)
    warehouse = Warehouse(spark, target)
    map_concurrently(
        spark,
        lambda table: warehouse.table(BRONZE, table.name).replace(data.bronze(table)),
        [*MART_INPUTS, PAYMENTS, REVIEWS],
    )
    build_silver(warehouse)
    build_gold(warehouse)
    if persons is None:
        mart = warehouse.table(GOLD, MART).read()
        persons = mart.where(col("dias_desde_ultima_compra") > DORMANT_DAYS)
    return erase_persons(warehouse, persons)


def _find_accounts_to_erase(warehouse: Warehouse, persons: DataFrame) -> DataFrame:
    account_owners = (
        warehouse.table(BRONZE, CUSTOMERS.name)
        .read()
        .select(ACCOUNT_ID, PERSON_ID)
        .dropna()
    )
    owners_by_account = join_lookup(
        account_owners, persons.withColumn("leaves", lit(True)), PERSON_ID
    ).groupBy(ACCOUNT_ID)
    return (
        owners_by_account.agg(every(isnotnull("leaves")).alias("goes"))
        .where("goes")
        .select(ACCOUNT_ID)
    )


def _find_orders_to_erase(warehouse: Warehouse, account_ids: DataFrame) -> DataFrame:
    silver_table, bronze_table = (
        warehouse.table(layer, ORDERS.name) for layer in (SILVER, BRONZE)
    )
    orders = (
        silver_table.read()
        if silver_table.exists()
        else keep_first(bronze_table.read(), ORDERS.key)
    )
    return (
        skew_join(orders, account_ids, ACCOUNT_ID, "semi").select("order_id").dropna()
    )
