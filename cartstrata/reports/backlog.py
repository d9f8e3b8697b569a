"""Daily backlog of open orders.

Orders are not exploded into one row per open day. Each order contributes +1 to a metric on its
start date and -1 on its close date, and running sums over those deltas give the daily backlog. All
windows run over one state's dates, so partition size is bounded by the number of days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_from_unix_date,
    datediff,
    greatest,
    least,
    lit,
    unix_date,
)

from cartstrata.dataset import Dataset
from cartstrata.functions.aggregates import total
from cartstrata.functions.times import truncate_to_day
from cartstrata.schema import DELIVERED_AT, ESTIMATED_DELIVERY, SHIPPED_AT, PURCHASED_AT
from cartstrata.sources.scratch import materialize_with_metrics

_STATE = "customer_state"

# Maps each metric to the date column from which an open order counts toward it.
_METRIC_START_COLUMNS = {
    "open_orders": "bought",
    "with_carrier": "handed_over",
    "overdue": "late_from",
}


def daily_order_backlog(spark: SparkSession, location: str) -> DataFrame:
    """Count open, in-transit and overdue orders per day and customer state.

    An order that isn't cancelled is open from its purchase date until the day before its delivery.
    The report ends at the latest purchase date and omits days with no open orders. ``oldest_days``
    is the age of the oldest open order.
    """
    orders, metrics = materialize_with_metrics(
        Dataset(spark, location)
        .purchases()
        .where(~col("order_status").eqNullSafe("canceled"))
        .groupBy(
            _STATE,
            truncate_to_day(PURCHASED_AT).alias("bought"),
            truncate_to_day(SHIPPED_AT).alias("handed_over"),
            date_add(truncate_to_day(ESTIMATED_DELIVERY), 1).alias("late_from"),
            truncate_to_day(DELIVERED_AT).alias("delivered"),
        )
        .count(),
        end=unix_date(F.max("bought")) + 1,
    )
    end_date = date_from_unix_date(lit(metrics["end"]))
    orders = orders.withColumn("closed", least("delivered", end_date))

    running_window = Window.partitionBy(_STATE).orderBy("day")
    return (
        _changes(orders)
        .unionByName(_oldest_open_purchases(orders), allowMissingColumns=True)
        .groupBy(_STATE, "day")
        .agg(
            *(
                total("change", where=col("figure") == name).alias(name)
                for name in _METRIC_START_COLUMNS
            ),
            F.min("bought").alias("bought"),
        )
        .select(
            col("day").alias("backlog_date"),
            _STATE,
            *(
                F.sum(name).over(running_window).alias(name)
                for name in _METRIC_START_COLUMNS
            ),
            datediff("day", "bought").alias("oldest_days"),
        )
        .where("open_orders > 0")
    )


def _changes(orders: DataFrame) -> DataFrame:
    """Return each metric's deltas: positive when orders start to count, negative when they close."""
    stack_args = ", ".join(
        f"'{name}', {column}" for name, column in _METRIC_START_COLUMNS.items()
    )
    return (
        orders.selectExpr(
            "*", f"stack({len(_METRIC_START_COLUMNS)}, {stack_args}) AS (figure, start)"
        )
        .where("start < closed AND bought < closed")
        .selectExpr(
            _STATE,
            "figure",
            "stack(2, greatest(start, bought), count, closed, -count) AS (day, change)",
        )
    )


def _oldest_open_purchases(orders: DataFrame) -> DataFrame:
    """Return the oldest open order's purchase date for each state and ``day`` with open orders.

    A purchase date is the oldest from when all earlier orders have closed until its own have too.
    """
    purchase_window = Window.partitionBy(_STATE).orderBy("bought")
    preceding_window = purchase_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        orders.groupBy(_STATE, "bought")
        .agg(F.max("closed").alias("closed"))
        .withColumn("since", greatest("bought", F.max("closed").over(preceding_window)))
        .where("since < closed")
        .selectExpr(
            _STATE, "bought", "explode(sequence(since, date_sub(closed, 1))) AS day"
        )
    )
