"""Standalone checks on all source tables, for monitoring that doesn't need a full profile.

The null and column checks do not shuffle any input rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, lit

from cartstrata.dataset import Dataset
from cartstrata.functions.text import quoted
from cartstrata.operators.reshape import data_columns, aggregate_columns
from cartstrata.quality.gate import find_missing_columns
from cartstrata.quality.keys import has_null, key_integrity
from cartstrata.quality.values import SEQUENCE_RULES, amount_checks
from cartstrata.schema import SourceTable


def profile_schema(spark: SparkSession, location: str) -> DataFrame:
    """Return each column's name and data type, along with its table's row count."""
    data = Dataset(spark, location)

    def describe_table(table: SourceTable) -> DataFrame:
        df = data.bronze(table)
        dtypes = dict(df.dtypes)
        return aggregate_columns(
            df,
            data_columns(df),
            lambda name: {"data_type": lit(dtypes[name]), "row_count": count("*")},
        )

    return data.per_table(describe_table)


def null_counts(spark: SparkSession, location: str) -> DataFrame:
    """Count the nulls in every column."""
    data = Dataset(spark, location)

    def count_nulls(table: SourceTable) -> DataFrame:
        df = data.bronze(table)
        return aggregate_columns(
            df,
            data_columns(df),
            lambda name: {"null_count": count_if(isnull(quoted(name)))},
        )

    return data.per_table(count_nulls)


def check_required_columns(spark: SparkSession, location: str) -> DataFrame:
    """Report each declared column's presence and non-null count. Extra columns are allowed."""
    data = Dataset(spark, location)

    def check_table(table: SourceTable) -> DataFrame:
        df = data.bronze(table)
        missing = find_missing_columns(df, table.columns)

        def build_metrics(name: str) -> dict[str, Column]:
            column = lit(None) if name in missing else col(name)
            return {
                "is_present": lit(name not in missing),
                "filled_rows": count(column),
            }

        return aggregate_columns(df, table.columns, build_metrics)

    return data.per_table(check_table)


def check_key_not_null(spark: SparkSession, location: str) -> DataFrame:
    """Count the rows in each table that have a null in their natural key."""
    data = Dataset(spark, location)
    report = data.per_table(
        lambda table: data.raw(table).agg(
            count_if(has_null(table.key)).alias("null_keys")
        )
    )
    return _to_check_results(report, "null_keys", "table_name")


def check_key_unique(spark: SparkSession, location: str) -> DataFrame:
    """Count each table's duplicates by natural key, excluding the first occurrence."""
    data = Dataset(spark, location)
    report = data.per_table(lambda table: key_integrity(data.raw(table), table.key))
    return _to_check_results(report, "extra_rows", "table_name")


def duplicate_row_count(spark: SparkSession, location: str) -> DataFrame:
    """Count exact duplicates of earlier rows in each table, comparing undeclared columns too."""
    data = Dataset(spark, location)

    def count_duplicates(table: SourceTable) -> DataFrame:
        df = data.bronze(table)
        return key_integrity(df, data_columns(df))

    return _to_check_results(
        data.per_table(count_duplicates), "extra_rows", "table_name"
    )


def check_date_order(spark: SparkSession, location: str) -> DataFrame:
    """Count the deduplicated orders that violate each date sequence rule."""
    violation_counts = [
        count_if(col(event) < col(predecessor)).alias(rule)
        for rule, (event, predecessor) in SEQUENCE_RULES.items()
    ]
    counts = Dataset(spark, location).orders().agg(*violation_counts)
    return _to_check_results(
        counts.unpivot([], None, "rule_name", "orders"), "orders", "rule_name"
    )


def check_non_negative(spark: SparkSession, location: str) -> DataFrame:
    """Count the negative values in each amount column after deduplication."""
    return _to_check_results(
        amount_checks(spark, location), "negative_count", "table_name", "column_name"
    )


def _to_check_results(
    report: DataFrame, count_column: str, *id_columns: str
) -> DataFrame:
    return report.selectExpr(
        *id_columns, f"{count_column} AS violations", f"{count_column} = 0 AS passed"
    )
