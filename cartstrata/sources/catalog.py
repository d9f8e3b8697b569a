"""Query warehouse tables in Spark SQL by qualified name, such as ``gold.dm_vendas_clientes``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from cartstrata.functions.text import quoted
from cartstrata.schema import POSITION
from cartstrata.sources.warehouse import AUDIT, BRONZE, GOLD, SILVER, Table, Warehouse

LAYERS = (BRONZE, SILVER, GOLD, AUDIT)

_MANAGED_VIEW_MARKER = "cartstrata warehouse table"


def register_layers(warehouse: Warehouse, layers: Sequence[str] = LAYERS) -> None:
    """Register a catalog database per layer, with a view of each table's current version.

    The warehouse directory is the only source of truth, so no persistent metastore is needed. Views
    this function created for another warehouse are dropped, so that a query cannot mix the two.
    """
    spark = warehouse.spark
    for layer in layers:
        tables = warehouse.tables(layer)
        if spark.catalog.databaseExists(layer):
            for view in spark.catalog.listTables(layer):
                if view.description == _MANAGED_VIEW_MARKER and view.name not in tables:
                    spark.sql(f"DROP VIEW {quoted(layer)}.{quoted(view.name)}")
        elif tables:
            database_path = f"{warehouse.root}/{layer}/_views".replace("'", r"\'")
            spark.sql(f"CREATE DATABASE {quoted(layer)} LOCATION '{database_path}'")
        for name, table in tables.items():
            view = f"{quoted(layer)}.{quoted(name)} COMMENT '{_MANAGED_VIEW_MARKER}'"
            spark.sql(f"CREATE OR REPLACE VIEW {view} AS {_build_select_sql(table)}")


def run_sql(
    warehouse: Warehouse, query: str, parameters: Mapping[str, object] | None = None
) -> DataFrame:
    """Run a SQL query, with optional ``:name`` parameters, against the current table versions."""
    register_layers(warehouse)
    return warehouse.spark.sql(query, args=dict(parameters or {}))


def _build_select_sql(table: Table) -> str:
    columns = [
        (quoted(name), dtype) for name, dtype in table.read().dtypes if name != POSITION
    ]
    paths = table.version().paths
    if not paths:
        null_columns = ", ".join(
            f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in columns
        )
        return f"SELECT {null_columns} WHERE false"
    path_glob = f"{table.folder}/{{{','.join(paths)}}}"
    return f"SELECT {', '.join(name for name, _ in columns)} FROM parquet.{quoted(path_glob)}"
