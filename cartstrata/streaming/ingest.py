"""Streaming ingestion into the bronze and silver layers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cartstrata.operators.dedup import keep_first
from cartstrata.plans.landing import file_outcomes, extract_records, parse_files
from cartstrata.schema import ITEMS, ORDERS
from cartstrata.sources.scratch import staged
from cartstrata.sources.warehouse import AUDIT, BRONZE, SILVER, Warehouse
from cartstrata.streaming.base import StreamJob


class BronzeOrderFiles(StreamJob):
    """Appends the records of each order file in a stream of landing files to bronze exactly once.

    Files that yield no records are logged in ``audit.rejected_order_files`` with the reason.
    """

    name = "bronze_order_files"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.records = self.table(BRONZE, "delivered_orders")
        self.rejected = self.table(AUDIT, "rejected_order_files")

    def apply(self, batch: DataFrame, label: str) -> None:
        with staged(parse_files(batch.where("table_name = 'orders'"))) as parsed_df:
            self.records.append(extract_records(parsed_df, ORDERS.columns), label=label)
            self.rejected.append(
                file_outcomes(parsed_df).where("status <> 'loaded'"), label=label
            )

    def result(self) -> DataFrame:
        return self.records.read().drop("extra_fields")


class SilverItems(StreamJob):
    """Deduplicates order items from a stream with duplicate and out-of-order rows.

    A row from earlier in the export replaces the existing one, however late it arrives.
    """

    name = "silver_items"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.items = self.table(SILVER, "streamed_order_items")

    def apply(self, batch: DataFrame, label: str) -> None:
        def keep_earliest(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
            return keep_first(existing_df.unionByName(incoming_df), ITEMS.key)

        self.items.merge(batch, ITEMS.key, keep_earliest, label=label)

    def result(self) -> DataFrame:
        return self.items.read()
