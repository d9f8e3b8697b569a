"""Streaming jobs that maintain daily order counts and the latest state of each order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, struct, when

from cartstrata.dataset import Dataset, cast_order_timestamps
from cartstrata.functions.times import truncate_to_day
from cartstrata.operators.joins import join_lookup
from cartstrata.schema import (
    ACCOUNT_ID,
    DELIVERED_AT,
    ESTIMATED_DELIVERY,
    POSITION,
    PURCHASED_AT,
)
from cartstrata.sources.scratch import materialize
from cartstrata.sources.warehouse import GOLD, STATE, Warehouse
from cartstrata.streaming.base import (
    WEEK,
    StreamJob,
    epoch_week,
    collect_week_partitions,
)

_DAILY_KEY = ("purchase_date", "customer_state")


class DailyOrders(StreamJob):
    """Counts distinct orders and rows per purchase day and customer state, from streamed orders.

    Customers are read once, when the job is created.
    """

    name = "daily_orders"

    def __init__(self, warehouse: Warehouse, data: Dataset):
        super().__init__(warehouse)
        self.states = materialize(data.accounts().select(ACCOUNT_ID, "customer_state"))
        self.counts = self.table(GOLD, "daily_orders")
        self.arrivals = self.table(STATE, "order_arrivals")

    def apply(self, batch: DataFrame, label: str) -> None:
        orders = (
            cast_order_timestamps(batch)
            .select(
                "order_id",
                ACCOUNT_ID,
                truncate_to_day(PURCHASED_AT).alias("purchase_date"),
            )
            .dropna(subset=["order_id", "purchase_date"])
            .withColumn(WEEK, epoch_week("purchase_date"))
        )
        key = [*_DAILY_KEY, "order_id"]
        batch_counts = (
            join_lookup(orders, self.states, ACCOUNT_ID).groupBy(*key, WEEK).count()
        )
        schema_template = batch_counts.withColumn("is_new", lit(True))
        history = self.arrivals.read_or_empty(
            schema_template, collect_week_partitions(orders)
        )
        seen = history.where("is_new").selectExpr(*key, "false AS is_new")
        flagged = join_lookup(batch_counts, seen, key, nulls_match=True).fillna(
            {"is_new": True}
        )

        increments = (
            self.arrivals.append(flagged, label=label, partition_by=WEEK)
            .groupBy(*_DAILY_KEY)
            .agg(
                count_if("is_new").alias("order_count"),
                F.sum("count").alias("rows_seen"),
            )
        )
        self.counts.merge(increments, _DAILY_KEY, _merge_counts, label=label)

    def result(self) -> DataFrame:
        return self.counts.read()


class OrderStatus(StreamJob):
    """Tracks each order's latest state from the update feed, and flags overdue orders.

    The table stores the due date of each open order. The overdue flag is computed at read time
    against the latest ``exported_at``, so advancing event time requires no rewrites. Updates with
    a null order id still advance event time, and are merged into a single row for that purpose.
    """

    name = "order_status"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.latest = self.table(GOLD, "latest_order_states")

    def apply(self, batch: DataFrame, label: str) -> None:
        is_open = col(DELIVERED_AT).isNull() & ~col("order_status").eqNullSafe(
            "canceled"
        )
        updates = cast_order_timestamps(batch).select(
            "order_id",
            "exported_at",
            POSITION,
            "order_status",
            when(is_open, truncate_to_day(ESTIMATED_DELIVERY)).alias("due_on"),
            lit(1).cast("bigint").alias("updates_seen"),
        )
        self.latest.merge(updates, ["order_id"], _merge_latest_states, label=label)

    def result(self) -> DataFrame:
        states = self.latest.read()
        as_of_date = truncate_to_day(states.agg(F.max("exported_at")).scalar())
        return states.where(col("order_id").isNotNull()).select(
            "order_id",
            "order_status",
            col("exported_at").alias("last_exported_at"),
            "updates_seen",
            coalesce(col("due_on") < as_of_date, lit(False)).alias("overdue"),
        )


def _merge_counts(existing: DataFrame, increments: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("order_count", "rows_seen")]
    return existing.unionByName(increments).groupBy(*_DAILY_KEY).agg(*sums)


def _merge_latest_states(existing: DataFrame, updates: DataFrame) -> DataFrame:
    latest = F.max(struct("exported_at", POSITION, "order_status", "due_on"))
    return (
        existing.unionByName(updates)
        .groupBy("order_id")
        .agg(latest.alias("latest"), F.sum("updates_seen").alias("updates_seen"))
        .select("order_id", "latest.*", "updates_seen")
    )
