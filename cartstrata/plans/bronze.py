"""Bronze layer: raw exports stored unmodified, as strings and in source order."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from cartstrata.functions.text import quoted
from cartstrata.operators.ordered import OrderedRows
from cartstrata.operators.reshape import data_columns
from cartstrata.schema import EXPORTS, POSITION
from cartstrata.session import map_concurrently
from cartstrata.sources.csv_exports import MALFORMED, ExportError, read_export
from cartstrata.sources.warehouse import BRONZE, Warehouse

log = logging.getLogger(__name__)


class LoadResult(NamedTuple):
    """The outcome of loading one table."""

    layer: str
    table_name: str
    rows_written: int
    status: str = "loaded"


def export_paths(
    source_dir: str, file_overrides: Mapping[str, str] | None = None
) -> dict[str, str]:
    """Return the paths of the nine exports: ``<table>.csv`` unless set in ``file_overrides``."""
    names = {table.name: f"{table.name}.csv" for table in EXPORTS} | dict(
        file_overrides or {}
    )
    return {table: f"{source_dir}/{name}" for table, name in names.items()}


def read_source(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV export, or a Parquet export that already has a ``file_pos`` column."""
    return (
        spark.read.parquet(path)
        if path.endswith(".parquet")
        else read_export(spark, path)
    )


def ingest_export(
    warehouse: Warehouse, table_name: str, path: str, run: str | None = None
) -> LoadResult:
    """Overwrite a bronze table with an export.

    An empty export is skipped and the existing table is kept. If the table doesn't exist yet, it is
    created empty so that downstream layers can still be built.
    """
    table = warehouse.table(BRONZE, table_name)
    if table.holds(run):
        rows_written = table.version().rows_written
    else:
        rows_written = table.replace(
            read_source(warehouse.spark, path), label=run, unless_empty=True
        )
    if not rows_written:
        log.warning("%s has no rows and is skipped", path)
    return LoadResult(
        BRONZE, table_name, rows_written, "loaded" if rows_written else "skipped"
    )


def try_ingest_export(warehouse: Warehouse, table_name: str, path: str) -> LoadResult:
    """Call :func:`ingest_export`, reporting a malformed export instead of raising.

    A malformed export leaves the table unchanged.
    """
    try:
        return ingest_export(warehouse, table_name, path)
    except (ExportError, PySparkException) as error:
        if MALFORMED not in str(error):
            raise
        log.warning("%s is refused: %s", path, error)
        return LoadResult(BRONZE, table_name, 0, "malformed")


def read_numbered_records(warehouse: Warehouse, table_name: str) -> DataFrame:
    """Read a bronze table with ``record_no``, each row's 1-based position in the source file."""
    bronze_df = warehouse.table(BRONZE, table_name).read()
    numbered_df = (
        OrderedRows.of(bronze_df, [POSITION]).with_row_number("record_no").result()
    )
    return numbered_df.select("record_no", *map(quoted, data_columns(bronze_df)))


def build_bronze(
    warehouse: Warehouse, sources: Mapping[str, str], run: str | None = None
) -> list[LoadResult]:
    """Ingest all ``sources`` (table name to path). One failure doesn't stop the other loads."""
    return map_concurrently(
        warehouse.spark,
        lambda name: ingest_export(warehouse, name, sources[name], run),
        sources,
    )
