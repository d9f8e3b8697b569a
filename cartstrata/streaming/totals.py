"""Incrementally maintain each customer's spend and top category from streamed order items."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from cartstrata.dataset import Dataset, with_item_totals
from cartstrata.functions.aggregates import leading, total
from cartstrata.operators.joins import join_lookup, skew_join
from cartstrata.operators.screening import bloom_split
from cartstrata.plans.mart import customer_locations
from cartstrata.schema import (
    ACCOUNT_ID,
    CATEGORY,
    ITEMS,
    PERSON_ID,
    POSITION,
    PURCHASED_AT,
)
from cartstrata.session import map_concurrently
from cartstrata.sources.scratch import materialize, staged
from cartstrata.sources.warehouse import GOLD, STATE, Warehouse
from cartstrata.streaming.base import (
    WEEK,
    StreamJob,
    epoch_week,
    collect_week_partitions,
)

_ITEM_VALUES = (POSITION, "product_id", "item_total")


class CustomerTotals(StreamJob):
    """Maintains ``gold.customer_totals`` from streamed items. The other tables are read once.

    Each person has a running balance per category. A new item is added to the balance, and any
    item it supersedes is retracted, so historical items never need to be joined again.
    The item change log is partitioned by the order's purchase week.
    """

    name = "customer_totals"

    def __init__(self, warehouse: Warehouse, data: Dataset):
        super().__init__(warehouse)
        week = coalesce(epoch_week(PURCHASED_AT), lit(0))
        orders = materialize(
            data.orders().select("order_id", ACCOUNT_ID, week.alias(WEEK))
        )
        buyers = skew_join(orders, customer_locations(data.customers()), ACCOUNT_ID)
        self.order_weeks = orders.drop(ACCOUNT_ID)
        self.buyers, self.categories = map_concurrently(
            warehouse.spark,
            materialize,
            [buyers.select("order_id", PERSON_ID), data.categories()],
        )
        self.totals = self.table(GOLD, "customer_totals")
        self.items = self.table(STATE, "item_changes")
        self.balances = self.table(STATE, "category_balances")

    def apply(self, batch: DataFrame, label: str) -> None:
        items = with_item_totals(batch).select(*ITEMS.key, *_ITEM_VALUES)
        with staged(skew_join(items, self.order_weeks, "order_id")) as incoming:
            changes = self.items.append(
                self._changes(incoming), label=label, partition_by=WEEK
            )
        with staged(self._entries(changes)) as entries:
            self.balances.merge(entries, [PERSON_ID, CATEGORY], _added, label=label)
            self._update_totals(entries.select(PERSON_ID).distinct(), label)

    def result(self) -> DataFrame:
        return self.totals.read()

    def _update_totals(self, person_ids: DataFrame, label: str) -> None:
        with staged(self._totals_of(person_ids)) as totals:
            self.totals.upsert(totals, [PERSON_ID], label=label)

    def _changes(self, incoming: DataFrame) -> DataFrame:
        """Deduplicate items against the change log, putting any superseded row in ``displaces``."""
        history = self.items.read_or_empty(incoming, collect_week_partitions(incoming))
        # Bloom filter false positives match no incoming item, so they do not affect the result.
        existing, _ = bloom_split(history, incoming, ["order_id"])
        key = [*ITEMS.key, WEEK]

        # The position comes first in the struct, so its minimum is the earliest row.
        item = struct(*_ITEM_VALUES)
        changes = (
            incoming.withColumn("new", item)
            .unionByName(
                existing.select(*key, item.alias("old")), allowMissingColumns=True
            )
            .groupBy(*key)
            .agg(F.min("new").alias("new"), F.min("old").alias("displaces"))
            .where("displaces IS NULL OR new < displaces")
            .select(*key, "new.*", "displaces")
        )
        known_orders = existing.select(
            "order_id", lit(True).alias("is_known_order")
        ).distinct()
        return join_lookup(changes, known_orders, "order_id")

    def _entries(self, changes: DataFrame) -> DataFrame:
        """Compute balance deltas per person and category. New order counts use a null category."""
        additions = changes.selectExpr(
            "order_id", "product_id", "1 AS units", "item_total AS spend"
        )
        retractions = changes.where("displaces IS NOT NULL").selectExpr(
            "order_id",
            "displaces.product_id",
            "-1 AS units",
            "-displaces.item_total AS spend",
        )
        new_orders = changes.where("is_known_order IS NULL").selectExpr(
            "order_id", "1 AS orders"
        )
        order_deltas = (
            join_lookup(
                additions.unionByName(retractions), self.categories, "product_id"
            )
            .unionByName(new_orders, allowMissingColumns=True)
            .groupBy("order_id", CATEGORY)
            .agg(*_sums("units", "spend"), F.max("orders").alias("orders"))
        )
        with_buyers = skew_join(order_deltas, self.buyers, "order_id")
        return with_buyers.groupBy(PERSON_ID, CATEGORY).agg(
            *_sums("units", "spend", "orders")
        )

    def _totals_of(self, person_ids: DataFrame) -> DataFrame:
        # A category whose items were all retracted cannot be the top category.
        eligible_category = when(col("units") > 0, col(CATEGORY))
        return (
            skew_join(self.balances.read(), person_ids, PERSON_ID, "left_semi")
            .groupBy(PERSON_ID)
            .agg(
                F.sum("units").alias("units"),
                F.sum("orders").alias("orders_with_items"),
                F.sum("spend").cast("double").alias("total_gasto"),
                leading(eligible_category, by="spend").alias("categoria_mais_comprada"),
            )
        )


def _added(balances: DataFrame, entries: DataFrame) -> DataFrame:
    grouped = balances.unionByName(entries).groupBy(PERSON_ID, CATEGORY)
    return grouped.agg(*_sums("units", "spend", "orders"))


def _sums(*column_names: str) -> list[Column]:
    return [total(name).alias(name) for name in column_names]
