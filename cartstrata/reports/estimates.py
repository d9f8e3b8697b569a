"""Approximate reports built on fixed-size sketches that support map-side aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    when,
    xxhash64,
)

from cartstrata.dataset import Dataset
from cartstrata.functions.text import quoted
from cartstrata.functions.times import month_index, truncate_to_month
from cartstrata.operators.reshape import data_columns, aggregate_columns
from cartstrata.plans.mart import load_mart
from cartstrata.schema import ITEMS, PERSON_ID, PURCHASED_AT
from cartstrata.sources.warehouse import GOLD, Warehouse

BUYER_SKETCHES = "monthly_buyer_sketches"

# 2^14 registers give a standard error of about 0.8% in 16 KB.
DISTINCT_PRECISION = 14
# The relative rank error of a percentile is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 2_000
# Keeps the count error for frequent values below 0.1% of the total row count.
TRACKED_VALUES = 4_096


def distinct_sketch(column: str) -> Column:
    """Aggregate a column's non-null values into a HyperLogLog sketch."""
    # Hash the values first, because the sketch would otherwise ignore empty strings.
    hashed = when(isnotnull(quoted(column)), xxhash64(quoted(column)))
    return hll_sketch_agg(hashed, DISTINCT_PRECISION)


def column_cardinality(df: DataFrame) -> DataFrame:
    """Return the exact non-null count and approximate distinct count of each data column."""
    return aggregate_columns(
        df,
        data_columns(df),
        lambda column: {
            "non_null_count": count(quoted(column)),
            "approx_distinct": hll_sketch_estimate(distinct_sketch(column)),
        },
    )


def trailing_buyers(months: int) -> Column:
    """Estimate distinct buyers per state from stored sketches over a rolling window.

    The window spans ``months`` months, up to and including the current row's month.
    """
    trailing_window = (
        Window.partitionBy("customer_state")
        .orderBy(month_index("purchase_month"))
        .rangeBetween(1 - months, 0)
    )
    return hll_sketch_estimate(hll_union_agg("buyers").over(trailing_window))


def approx_column_cardinality(spark: SparkSession, location: str) -> DataFrame:
    """Estimate the cardinality of every bronze column in one scan, without shuffling input rows."""
    dataset = Dataset(spark, location)
    return dataset.per_table(lambda table: column_cardinality(dataset.bronze(table)))


def approx_active_buyers(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Estimate each state's distinct buyers per month and over the trailing three months.

    Writes one sketch per state and month to ``gold.monthly_buyer_sketches``. These can later be
    merged to estimate any longer period or group of states without rereading the orders.
    """
    activity = Dataset(spark, location).buyer_activity(truncate_to_month(PURCHASED_AT))
    sketch_table = Warehouse(spark, target).table(GOLD, BUYER_SKETCHES)
    sketch_table.replace(
        activity.groupBy("customer_state", col("period").alias("purchase_month")).agg(
            F.sum("orders").alias("order_count"),
            distinct_sketch(PERSON_ID).alias("buyers"),
        )
    )
    estimates = {
        "approx_buyers": hll_sketch_estimate("buyers"),
        "approx_buyers_3m": trailing_buyers(3),
    }
    return sketch_table.read().withColumns(estimates).drop("buyers")


def approx_spend_quantiles(
    spark: SparkSession, location: str, percents: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate customer spend percentiles for each state."""
    spend = col("total_gasto").cast("double")
    quantiles = percentile_approx(
        spend, [percent / 100 for percent in percents], RANK_ACCURACY
    )
    per_state = (
        load_mart(Dataset(spark, location))
        .groupBy("estado_cliente")
        .agg(count("*").alias("customers"), quantiles.alias("levels"))
    )
    spend_by_percentile = map_from_arrays(lit(list(percents)), "levels")
    return per_state.select(
        "*", explode(spend_by_percentile).alias("pct", "approx_spend")
    ).select("estado_cliente", "pct", "customers", "approx_spend")


def approx_hot_keys(
    spark: SparkSession,
    location: str,
    columns: Sequence[str] = ("product_id", "seller_id", "order_id"),
) -> DataFrame:
    """Find hot keys in the order items table in one scan.

    Includes every value that occurs in at least 1% of rows, and none that occurs in under 0.5%.
    """
    min_share = 0.0075
    # At most 1 / min_share values can reach the threshold; reserve one extra slot for null.
    k = lit(int(1 / min_share) + 1)

    def build_aggregates(column: str) -> dict[str, Column]:
        top_values = call_function("approx_top_k", col(column), k, lit(TRACKED_VALUES))
        return {"top": top_values, "total_rows": count("*")}

    return (
        aggregate_columns(
            Dataset(spark, location).raw(ITEMS), columns, build_aggregates
        )
        .select(
            "column_name", inline("top").alias("key_value", "approx_rows"), "total_rows"
        )
        .where(
            isnotnull("key_value")
            & (col("approx_rows") >= col("total_rows") * min_share)
        )
    )
