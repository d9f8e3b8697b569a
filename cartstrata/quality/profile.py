"""Table profiling: schemas, row counts, null counts, duplicate rows and previews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    isnull,
    length,
    lit,
    posexplode,
    sort_array,
    struct,
)

from cartstrata.dataset import Dataset
from cartstrata.functions.aggregates import total
from cartstrata.functions.text import quoted
from cartstrata.operators.reshape import (
    unpivot_columns,
    data_columns,
    aggregate_columns,
    union_all,
)
from cartstrata.plans.layers import MARTS_BY_LAYER, read_layer_table
from cartstrata.plans.mart import published_mart
from cartstrata.plans.recipes import cast_columns
from cartstrata.plans.silver import load_silver_table
from cartstrata.schema import CUSTOMERS, MART, POSITION, SourceTable
from cartstrata.sources.warehouse import BRONZE


def profile(df: DataFrame) -> DataFrame:
    """Return each data column's ordinal, type and null count, plus total and duplicate row counts.

    Identical rows are grouped first, so the table is read and shuffled once for all metrics.
    """
    columns = data_columns(df)
    dtypes = dict(df.dtypes)
    distinct_rows = df.groupBy(*map(quoted, columns)).agg(F.count("*").alias("_copies"))
    row_count = total("_copies")
    duplicate_count = row_count - F.count("*")
    return aggregate_columns(
        distinct_rows,
        columns,
        lambda name: {
            "ordinal": lit(columns.index(name) + 1),
            "data_type": lit(dtypes[name]),
            "row_count": row_count,
            "null_count": total("_copies", where=isnull(quoted(name))),
            "duplicate_rows": duplicate_count,
        },
    )


def text_statistics(cells: DataFrame) -> DataFrame:
    """Compute exact statistics per table and column to detect changes to loaded text."""
    group_key = ["table_name", "column_name"]
    value_counts = cells.groupBy(*group_key, "cell_value").agg(
        F.count("*").alias("copies")
    )
    return value_counts.groupBy(*group_key).agg(
        total("copies").alias("row_count"),
        total("copies", where=isnull("cell_value")).alias("null_count"),
        F.count("cell_value").alias("distinct_count"),
        total(length("cell_value") * col("copies")).alias("char_count"),
    )


def first_rows(df: DataFrame, count: int = 10, order_by: str = POSITION) -> DataFrame:
    """Return the first ``count`` rows ordered by a unique, non-null column, with a ``row_no``.

    Only that column is scanned in full. Parquet statistics let Spark skip most of the other data.
    """
    upper_bound = (
        df.select(order_by).orderBy(order_by).limit(count).agg(F.max(order_by)).scalar()
    )
    head = df.where(col(order_by) <= upper_bound).limit(count)
    sortable_row = struct(order_by, struct("*").alias("row"))
    sorted_rows = head.agg(sort_array(collect_list(sortable_row))["row"].alias("rows"))
    return sorted_rows.select(posexplode("rows")).selectExpr(
        "pos + 1 AS row_no", "col.*"
    )


def bronze_quality_report(spark: SparkSession, location: str) -> DataFrame:
    """Profile every bronze table as ingested."""
    data = Dataset(spark, location)
    return data.per_table(lambda table: profile(data.bronze(table)))


def silver_quality_report(spark: SparkSession, location: str) -> DataFrame:
    """Profile every silver table.

    Null counts include values rejected during cleaning. No duplicate rows are expected.
    """
    data = Dataset(spark, location)
    return data.per_table(lambda table: profile(load_silver_table(data, table)))


def gold_quality_report(spark: SparkSession, location: str) -> DataFrame:
    """Profile the customer mart."""
    mart = published_mart(Dataset(spark, location))
    return profile(mart).select(lit(MART).alias("table_name"), "*")


def layer_quality_report(spark: SparkSession, location: str) -> DataFrame:
    """Union the profiles of all three layers so a column can be traced from bronze to gold."""
    reports = {
        "bronze": bronze_quality_report,
        "silver": silver_quality_report,
        "gold": gold_quality_report,
    }
    return union_all(
        report(spark, location).select(lit(layer).alias("layer"), "*")
        for layer, report in reports.items()
    )


def preview_rows(
    spark: SparkSession, location: str, count: int = 10, layer: str = BRONZE
) -> DataFrame:
    """Return the first rows of every table in a layer as strings, unpivoted to one row per cell.

    Rows are in source order, except in marts, where they are ordered by person ID.
    """
    data = Dataset(spark, location)

    def preview_table(table: SourceTable) -> DataFrame:
        string_df = cast_columns(read_layer_table(data, layer, table), {})
        return unpivot_columns(first_rows(string_df, count), "row_no")

    if layer in MARTS_BY_LAYER:
        return preview_table(CUSTOMERS).select(
            lit(MARTS_BY_LAYER[layer]).alias("table_name"), "*"
        )
    return data.per_table(preview_table)
