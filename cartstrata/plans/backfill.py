"""Backfill of point-in-time customer mart snapshots as of each quarter end."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_list, explode, when

from cartstrata.dataset import Dataset
from cartstrata.functions.times import truncate_to_quarter
from cartstrata.operators.joins import skew_join
from cartstrata.plans.mart import (
    roll_up_subtotals,
    to_published_schema,
    category_subtotals,
    combine_subtotals,
    order_lines,
    customer_locations,
    with_recency,
)
from cartstrata.schema import ACCOUNT_ID, DELIVERED_AT, MART, MART_TYPES, PURCHASED_AT
from cartstrata.sources.scratch import materialize
from cartstrata.sources.warehouse import GOLD, Warehouse

SNAPSHOTS_TABLE = f"{MART}_by_quarter"
QUARTER = "quarter_start"


def quarter_snapshots(
    data: Dataset, selected_quarters: Collection[date] | None = None
) -> DataFrame:
    """Build a mart snapshot for each quarter with a purchase, using data known by quarter end.

    The tables are joined once for all quarters. Sales are aggregated by purchase and delivery
    quarter, and each subtotal then counts toward its own quarter and every later one.
    """
    orders = data.orders().where(col(PURCHASED_AT).isNotNull())
    quarters = orders.groupBy(truncate_to_quarter(PURCHASED_AT).alias(QUARTER)).agg(
        F.max(PURCHASED_AT).alias("latest_purchase")
    )
    if selected_quarters is not None:
        quarters = quarters.where(col(QUARTER).isin(list(selected_quarters)))
    # Years have four digits, so this table cannot exceed 40,000 rows.
    quarters = materialize(quarters)

    snapshot_quarters = F.filter(
        "quarters", lambda start: start >= col("purchase_quarter")
    )
    is_delivered = col("delivery_quarter") <= col(QUARTER)
    quarter_cols = (
        truncate_to_quarter(PURCHASED_AT).alias("purchase_quarter"),
        truncate_to_quarter(DELIVERED_AT).alias("delivery_quarter"),
    )
    lines = order_lines(orders, data.items(), data.categories())
    subtotals = (
        category_subtotals(lines, [ACCOUNT_ID, *quarter_cols])
        .withColumn("quarters", quarters.agg(collect_list(QUARTER)).scalar())
        .withColumn(QUARTER, explode(snapshot_quarters))
        .withColumns(
            {name: when(is_delivered, col(name)) for name in ("days", "deliveries")}
        )
    )
    group_cols = [QUARTER, ACCOUNT_ID]
    metrics = combine_subtotals(roll_up_subtotals(subtotals, group_cols), group_cols)
    dated_metrics = metrics.join(broadcast(quarters), QUARTER)
    customer_metrics = skew_join(
        dated_metrics, customer_locations(data.customers()), ACCOUNT_ID
    )
    return to_published_schema(with_recency(customer_metrics), QUARTER).select(
        QUARTER, *MART_TYPES
    )


def mart_quarter_backfill(
    spark: SparkSession,
    location: str,
    target: str | None = None,
    quarters: Collection[date] | None = None,
) -> DataFrame:
    """Write one snapshot partition per quarter and return all stored snapshots.

    If ``quarters`` (quarter start dates) is given, only those partitions are overwritten.
    """
    table = Warehouse(spark, target).table(GOLD, SNAPSHOTS_TABLE)
    partition_values = (
        None if quarters is None else {start.isoformat() for start in quarters}
    )
    table.replace_partitions(
        quarter_snapshots(Dataset(spark, location), quarters), QUARTER, partition_values
    )
    return table.read()


def read_snapshot(warehouse: Warehouse, quarter_start: date) -> DataFrame:
    """Read one quarter's snapshot, scanning only its partition."""
    return warehouse.table(GOLD, SNAPSHOTS_TABLE).read([quarter_start.isoformat()])
