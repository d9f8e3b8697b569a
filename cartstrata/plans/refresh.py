"""Run a full refresh of all three layers from the exports, or resume an interrupted one."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cartstrata.operators.reshape import unpivot_columns, union_all
from cartstrata.plans.bronze import LoadResult, build_bronze, export_paths
from cartstrata.plans.gold import build_gold
from cartstrata.plans.silver import build_silver
from cartstrata.quality.profile import text_statistics
from cartstrata.schema import EXPORTS, MART
from cartstrata.sources.scratch import create_small_dataframe
from cartstrata.sources.warehouse import BRONZE, GOLD, Warehouse


def refresh(warehouse: Warehouse, sources: Mapping[str, str]) -> list[LoadResult]:
    """Build bronze from the sources, then silver, then gold, and report each table's row count.

    A layer starts only after its upstream layer completes. The run is recorded in the warehouse
    first and its label is attached to every table it writes, so :func:`resume` can finish it.
    """
    run_log = warehouse.refreshes()
    previous_run = run_log.latest()
    run_log.add(
        {
            "number": previous_run["number"] + 1 if previous_run else 1,
            "sources": dict(sources),
        }
    )
    return resume(warehouse)


def resume(warehouse: Warehouse) -> list[LoadResult]:
    """Resume the latest refresh from persisted state alone, keeping tables it already published."""
    latest_run = warehouse.refreshes().latest()
    if latest_run is None:
        raise LookupError(f"No refresh has been started in {warehouse.root}")
    run_label = f"refresh {latest_run['number']}"
    return [
        *build_bronze(warehouse, latest_run["sources"], run_label),
        *build_silver(warehouse, run=run_label),
        *build_gold(warehouse, run_label),
    ]


def bronze_ingest_all(
    spark: SparkSession,
    source_folder: str,
    target: str | None = None,
    file_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Ingest a folder of nine CSV exports into bronze and profile each stored column."""
    warehouse = Warehouse(spark, target)
    load_results = build_bronze(warehouse, export_paths(source_folder, file_names))
    unpivoted_dfs = [
        unpivot_columns(warehouse.table(BRONZE, name).read()).withColumn(
            "table_name", lit(name)
        )
        for _, name, _, status in load_results
        if status == "loaded"
    ]
    empty_df = create_small_dataframe(
        spark, [], "table_name string, column_name string, cell_value string"
    )
    return text_statistics(union_all([empty_df, *unpivoted_dfs]))


def full_refresh(
    spark: SparkSession,
    source_folder: str,
    target: str | None = None,
    file_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Rebuild the warehouse at ``target`` from a folder of nine CSV exports; return the mart."""
    warehouse = Warehouse(spark, target)
    refresh(warehouse, export_paths(source_folder, file_names))
    return warehouse.table(GOLD, MART).read()


def load_audit(
    spark: SparkSession, source_folder: str, target: str | None = None
) -> DataFrame:
    """Rebuild the warehouse from a folder of nine Parquet exports; return row counts per write."""
    sources = {table.name: f"{source_folder}/{table.name}.parquet" for table in EXPORTS}
    load_results = refresh(Warehouse(spark, target), sources)
    ddl = "layer string, table_name string, rows_written bigint, status string"
    return create_small_dataframe(spark, load_results, ddl)
