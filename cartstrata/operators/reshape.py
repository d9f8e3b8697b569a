"""Reshaping helpers for reports: unpivoting, per-column aggregation and unions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from cartstrata.functions.text import quoted
from cartstrata.schema import POSITION


def data_columns(df: DataFrame) -> list[str]:
    """Return all column names except the metadata column that tracks source order."""
    return [name for name in df.columns if name != POSITION]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def unpivot_columns(df: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot string columns into rows of ``id_cols``, ``column_name`` and ``cell_value``."""
    value_cols = [quoted(name) for name in data_columns(df) if name not in id_cols]
    return df.unpivot(list(id_cols), value_cols, "column_name", "cell_value")


def aggregate_columns(
    df: DataFrame,
    columns: Sequence[str],
    build_metrics: Callable[[str], Mapping[str, Column]],
) -> DataFrame:
    """Return one row per given column: ``column_name`` and the aggregates from ``build_metrics``.

    All columns are aggregated in a single pass. An empty input still yields one row per column.
    """
    metric_structs = [
        struct(
            lit(name).alias("column_name"),
            *(expr.alias(metric) for metric, expr in build_metrics(name).items()),
        )
        for name in columns
    ]
    return df.agg(array(*metric_structs).alias("entries")).select(inline("entries"))


def decimals_as_doubles(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double. Apply last, after all exact sums and comparisons."""
    decimal_cols = [
        name for name, data_type in df.dtypes if data_type.startswith("decimal")
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_cols})


def repartition_by_row_count(
    df: DataFrame, key: str, rows_per_partition: int, row_count: int | None = None
) -> DataFrame:
    """Repartition ahead of a fan-out, where Spark would size partitions by the unexpanded input.

    Triggers a count unless ``row_count`` is given.
    """
    num_partitions = (
        1 + (df.count() if row_count is None else row_count) // rows_per_partition
    )
    return df.repartition(
        max(num_partitions, df.sparkSession.sparkContext.defaultParallelism), key
    )
