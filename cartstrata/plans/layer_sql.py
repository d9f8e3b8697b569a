"""Run ad hoc SQL queries across the bronze, silver and gold layers."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cartstrata.dataset import Dataset
from cartstrata.plans.gold import build_gold
from cartstrata.plans.silver import load_silver_table
from cartstrata.schema import EXPORTS, MART, SourceTable
from cartstrata.session import run_concurrently
from cartstrata.sources.catalog import run_sql
from cartstrata.sources.warehouse import BRONZE, SILVER, Warehouse

CUSTOMERS_BY_LAYER_SQL = """
SELECT customer_state,
       count_if(layer = 'bronze') AS bronze_rows,
       count_if(layer = 'silver') AS silver_rows,
       count_if(layer = 'gold') AS gold_rows,
       CAST(sum(spend) AS DOUBLE) AS total_gasto
FROM (
    SELECT 'bronze' AS layer, customer_state, 0 AS spend FROM bronze.raw_customers
    UNION ALL
    SELECT 'silver', customer_state, 0 FROM silver.raw_customers
    UNION ALL
    SELECT 'gold', estado_cliente, CAST(total_gasto AS DECIMAL(38, 6)) FROM gold.dm_vendas_clientes
)
GROUP BY customer_state
"""


def sql_over_layers(
    spark: SparkSession, location: str, query: str = CUSTOMERS_BY_LAYER_SQL
) -> DataFrame:
    """Query ``bronze.*``, ``silver.*`` and ``gold.*``; by default, compare customers across layers.

    If ``location`` is an export directory rather than a warehouse, the tables referenced by the
    query are first materialized in a scratch warehouse.
    """
    data = Dataset(spark, location)
    return run_sql(
        data.warehouse or _store_referenced_tables(data, query.lower()), query
    )


def _store_referenced_tables(data: Dataset, query: str) -> Warehouse:
    warehouse = Warehouse(data.spark)

    def materialize_table(table: SourceTable) -> None:
        warehouse.table(BRONZE, table.name).replace(data.bronze(table))
        warehouse.table(SILVER, table.name).replace(load_silver_table(data, table))

    tasks = [
        partial(materialize_table, table) for table in EXPORTS if table.name in query
    ]
    if MART in query:
        tasks.append(partial(build_gold, warehouse, data=data))
    run_concurrently(data.spark, *tasks)
    return warehouse
