"""A common table reader for listings that support every layer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last

from cartstrata.dataset import Dataset
from cartstrata.operators.ordered import OrderedRows
from cartstrata.plans.mart import published_mart
from cartstrata.plans.silver import load_silver_table
from cartstrata.schema import MART, PERSON_ID, POSITION, REJECTED_MART, SourceTable
from cartstrata.sources.warehouse import AUDIT, BRONZE, GOLD, SILVER, Warehouse

# Layers that contain a mart instead of the nine source tables.
MARTS_BY_LAYER = {GOLD: MART, AUDIT: REJECTED_MART}


def read_layer_table(data: Dataset, layer: str, table: SourceTable) -> DataFrame:
    """Read a ``bronze`` or ``silver`` table, the ``gold`` mart, or the rejected mart in ``audit``.

    Marts have no source order, so ``file_pos`` is a row number ordered by person ID, nulls last.
    """
    if layer == BRONZE:
        return data.bronze(table)
    if layer == SILVER:
        return load_silver_table(data, table)
    if layer == GOLD:
        mart = published_mart(data)
    elif layer == AUDIT:
        mart = Warehouse(data.spark, data.location).table(AUDIT, REJECTED_MART).read()
    else:
        raise ValueError(f"There is no layer called {layer}")
    sort_columns = [
        asc_nulls_last(PERSON_ID),
        *(name for name in mart.columns if name != PERSON_ID),
    ]
    return OrderedRows.of(mart, sort_columns).with_row_number(POSITION).result()
