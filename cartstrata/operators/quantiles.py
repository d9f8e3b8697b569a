"""Exact medians for groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from cartstrata.operators.joins import skew_join
from cartstrata.operators.ordered import OrderedRows


def middle_values(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Return each group's ``count``, ``lower_middle`` and ``upper_middle``.

    Null groups and values are ignored. The two middle values are equal for an odd count, and their
    mean is the median. Spark's built-in ``median`` collects all distinct values of a group in one
    task's memory and casts them to double.
    """
    histogram = (
        df.dropna(subset=[group_col, value_col]).groupBy(group_col, value_col).count()
    )
    ordered = OrderedRows.of(histogram, [value_col], group_by=[group_col])
    group_sizes = ordered.result().groupBy(group_col).agg(F.sum("count").alias("size"))
    cumulative_counts = ordered.with_running_sums({"reached": "count"}).result()
    midpoint_offset = 2 * col("reached") - col("size")
    return (
        skew_join(cumulative_counts, group_sizes, group_col)
        .groupBy(group_col)
        .agg(
            F.max("size").alias("count"),
            F.min(when(midpoint_offset >= 0, col(value_col))).alias("lower_middle"),
            F.min(when(midpoint_offset > 0, col(value_col))).alias("upper_middle"),
        )
    )
