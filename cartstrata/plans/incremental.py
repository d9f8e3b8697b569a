"""Incremental table updates from batches and change feeds, without a full rebuild."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from cartstrata.dataset import Dataset, cast_order_timestamps
from cartstrata.functions.times import format_timestamp
from cartstrata.operators.dedup import keep_first
from cartstrata.operators.joins import skew_join
from cartstrata.operators.ordered import OrderedRows
from cartstrata.plans.gold import build_gold, publish_mart
from cartstrata.plans.mart import (
    to_published_schema,
    build_mart,
    with_latest_purchase,
    with_recency,
)
from cartstrata.plans.recipes import clean_zips
from cartstrata.schema import (
    ACCOUNT_ID,
    APPROVED_AT,
    CUSTOMERS,
    MART,
    ORDER_UPDATES,
    ORDERS,
    PERSON_ID,
    POSITION,
)
from cartstrata.session import map_concurrently, run_concurrently
from cartstrata.sources.scratch import materialize
from cartstrata.sources.warehouse import GOLD, SILVER, STATE, Table, Warehouse


def merge_customer_batch(table: Table, batch_df: DataFrame, batch_id: int) -> None:
    """Merge a batch of bronze customers into a table with one row per customer.

    An existing row is replaced only by one from earlier in the export, so batches can overlap or
    be replayed. Each row records the batch that first inserted its customer and its source batch.
    """
    batch_col = lit(batch_id)
    incoming_df = clean_zips(batch_df).withColumns(
        {"inserted_batch": batch_col, "source_batch": batch_col}
    )

    def keep_earliest(existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        by_customer = existing_df.unionByName(changes_df).groupBy(*CUSTOMERS.key)
        return by_customer.agg(
            min_by(struct(*changes_df.columns), struct(POSITION, "source_batch"))
            .withField("inserted_batch", F.min("inserted_batch"))
            .alias("row")
        ).select("row.*")

    table.merge(incoming_df, CUSTOMERS.key, keep_earliest)


class CurrentOrders:
    """Applies the change feed to silver orders and incrementally refreshes the mart.

    Updates are merged into the silver table itself, so reports and gold rebuilds see them too.
    Rebuilding silver from a new export discards them.

    Changes go to a write-ahead log and stay pending until the mart is refreshed. Any step can
    therefore be retried after a failure, and several upserts can share one mart refresh.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.orders = warehouse.table(SILVER, ORDERS.name)
        self.pending = warehouse.table(STATE, "pending_order_changes")

    def start(self, data: Dataset) -> None:
        """Prepare silver orders for upserts by adding ``exported_at`` if it is missing.

        If the table doesn't exist, it is initialized from ``data``.
        """
        null_timestamp = lit(None).cast("timestamp_ntz")
        if not self.orders.exists():
            self.orders.replace(
                _cast_to_silver_types(data.kept(ORDERS)).withColumn(
                    "exported_at", null_timestamp
                )
            )
        elif "exported_at" not in self.orders.read().columns:
            self.orders.revise(
                self.orders.read().withColumn("exported_at", null_timestamp)
            )

    def upsert(self, updates: DataFrame) -> DataFrame:
        """Upsert order updates and return the ``order_id`` and ``merge_action`` of those applied.

        Each row stores the version of its update, so an older update never overwrites a newer one,
        regardless of how the feed is batched. Updates with a null order ID are ignored.
        """
        valid_updates = updates.where(col("order_id").isNotNull())
        latest_updates = keep_first(
            valid_updates, ORDERS.key, [desc("exported_at"), desc(POSITION)]
        )
        # Structs compare field by field; nulls are equal to each other and sort first.
        version = struct("exported_at", POSITION)
        values = struct(*ORDERS.columns)
        existing_df = self.orders.read().select(
            "order_id", version.alias("old_age"), values.alias("old")
        )
        action = when(isnull("old"), "inserted").when(values != col("old"), "updated")
        changes = self.pending.append(
            _cast_to_silver_types(latest_updates)
            .join(existing_df, "order_id", "left")
            .where(isnull("old") | (version > col("old_age")))
            .select(
                *latest_updates.columns,
                action.otherwise("unchanged").alias("merge_action"),
                col("old")[ACCOUNT_ID].alias("old_account"),
            )
        )
        # An update replaces the whole row, so columns that exist only in the export become null.
        schema_df = self.orders.read().limit(0)
        upsert_df = changes.select(*latest_updates.columns)
        self.orders.upsert(
            schema_df.unionByName(upsert_df, allowMissingColumns=True), ORDERS.key
        )
        return changes.select("order_id", "merge_action")

    def refresh_mart(self, data: Dataset) -> DataFrame:
        """Apply pending changes to the mart and return it with each customer's ``merge_action``.

        Only customers linked to a changed order, before or after the change, are recomputed. All
        others are carried over with updated recency.
        """
        mart = self.warehouse.table(GOLD, MART)
        previous_mart = mart.read()
        orders = self.orders.read()
        changes = self.pending.read()
        affected_ids, recomputed_df = _recompute_affected_customers(
            data, orders, changes.where("merge_action <> 'unchanged'")
        )
        updated_mart = previous_mart.join(
            affected_ids, PERSON_ID, "left_anti"
        ).unionByName(recomputed_df)
        updated_mart = with_recency(with_latest_purchase(updated_mart, orders))
        publish_mart(self.warehouse, to_published_schema(updated_mart))
        self.pending.replace(changes.limit(0))

        existing_customers = previous_mart.select(
            PERSON_ID, lit("refreshed").alias("merge_action")
        )
        actions = affected_ids.join(existing_customers, PERSON_ID, "left").fillna(
            {"merge_action": "inserted"}
        )
        return (
            mart.read()
            .join(actions, PERSON_ID, "left")
            .fillna({"merge_action": "carried"})
        )


def status_periods(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 status history from order updates, with no overlaps or gaps."""
    valid_updates = updates.where(col("order_id").isNotNull())
    states = keep_first(valid_updates, ORDER_UPDATES.key, [desc(POSITION)])
    states = states.select(
        "order_id", "order_status", col("exported_at").alias("valid_from")
    )
    # Wrap the status in a struct to distinguish a null status from a missing previous row.
    status = struct("order_status")
    return (
        OrderedRows.of(states, ["valid_from"], group_by=["order_id"])
        .with_previous("previous", status)
        .where(~status.eqNullSafe(col("previous")))
        .with_row_number("period_no")
        .with_next("valid_to", col("valid_from"))
        .result()
        .selectExpr(
            "order_id",
            "CAST(period_no AS int) AS period_no",
            "order_status",
            "valid_from",
            "valid_to",
            "valid_to IS NULL AS is_current",
        )
    )


def order_upsert(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Upsert the change feed into the target and return every order with its ``merge_action``.

    If the target has no orders table, it is initialized from ``location``.
    """
    data = Dataset(spark, location)
    current_orders = CurrentOrders(Warehouse(spark, target))
    current_orders.start(data)
    actions = current_orders.upsert(data.raw(ORDER_UPDATES))
    merged_df = cast_order_timestamps(
        current_orders.orders.read().select(*ORDERS.columns)
    )
    return merged_df.join(actions, "order_id", "left").fillna(
        {"merge_action": "unchanged"}
    )


def mart_incremental_refresh(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Refresh the target's mart from the order change feed. The result matches a full rebuild.

    If the target has no mart, it is first built from ``location``.
    """
    data = Dataset(spark, location)
    current_orders = CurrentOrders(Warehouse(spark, target))

    def apply_updates() -> None:
        current_orders.start(data)
        current_orders.upsert(data.raw(ORDER_UPDATES))

    def ensure_mart_exists() -> None:
        if not current_orders.warehouse.table(GOLD, MART).exists():
            build_gold(current_orders.warehouse, data=data)

    run_concurrently(spark, apply_updates, ensure_mart_exists)
    return current_orders.refresh_mart(data)


def order_status_history(spark: SparkSession, location: str) -> DataFrame:
    """Return the validity period of each status for every order in the change feed."""
    return status_periods(Dataset(spark, location).raw(ORDER_UPDATES))


def _cast_to_silver_types(orders: DataFrame) -> DataFrame:
    """Cast to the silver schema, where approval time is a string. Invalid timestamps become null."""
    return cast_order_timestamps(orders).withColumn(
        APPROVED_AT, format_timestamp(APPROVED_AT)
    )


def _recompute_affected_customers(
    data: Dataset, orders: DataFrame, changes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the affected customers' IDs and new mart rows for those who still have an order."""
    accounts = changes.select(
        explode(array("old_account", ACCOUNT_ID)).alias(ACCOUNT_ID)
    ).distinct()
    customers, orders = map_concurrently(
        data.spark,
        lambda df: materialize(skew_join(df, accounts, ACCOUNT_ID, "left_semi")),
        [data.customers(), orders],
    )
    items = data.items_of(orders.select("order_id"))
    mart = build_mart(orders, customers, items, data.categories())
    return customers.select(PERSON_ID), to_published_schema(mart)
