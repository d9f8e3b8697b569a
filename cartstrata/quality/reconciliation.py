"""Reconciliation of source item amounts against the customer mart and against payments."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, min_by, when

from cartstrata.dataset import Dataset, with_item_totals
from cartstrata.functions.aggregates import total
from cartstrata.functions.numbers import read_number
from cartstrata.operators.joins import join_lookup
from cartstrata.operators.reshape import decimals_as_doubles
from cartstrata.schema import (
    ACCOUNT_ID,
    CUSTOMERS,
    ITEMS,
    PAYMENTS,
    PERSON_ID,
    POSITION,
)
from cartstrata.sources.scratch import create_small_dataframe

SPEND_OUTCOMES = ("duplicate", "no_order", "in_mart", "dropped_account", "no_customer")
PAYMENT_TOLERANCE = Decimal("0.01")


def spend_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Break down all source item rows and their amounts by outcome.

    The outcomes are ``duplicate`` (removed by deduplication), ``no_order``, ``in_mart``,
    ``dropped_account`` (lost when customers are deduplicated by person) and ``no_customer``.
    """
    data = Dataset(spark, location)
    orders = join_lookup(data.orders(), _account_outcomes(data), ACCOUNT_ID).select(
        "order_id", coalesce("outcome", lit("no_customer")).alias("outcome")
    )
    outcome_totals = (
        _raw_and_deduplicated_totals(with_item_totals(data.raw(ITEMS)))
        .join(orders, "order_id", "left")
        .selectExpr(
            "order_id",
            """stack(2,
                coalesce(outcome, 'no_order'), kept_rows, kept_amount,
                'duplicate', all_rows - kept_rows, all_amount - kept_amount
            ) AS (outcome, item_rows, amount)""",
        )
    )
    placeholder_rows = create_small_dataframe(
        spark, [(name,) for name in SPEND_OUTCOMES], "outcome string"
    )
    return (
        outcome_totals.where("item_rows > 0")
        .unionByName(placeholder_rows, allowMissingColumns=True)
        .groupBy("outcome")
        .agg(
            total("item_rows").alias("item_rows"),
            count("order_id").alias("order_count"),
            total("amount").cast("double").alias("amount"),
        )
    )


def payment_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Compare each order's item total with its payment total, with a tolerance of one cent."""
    data = Dataset(spark, location)
    paid = coalesce(read_number("payment_value"), lit(0)).alias("paid")
    items_and_payments = (
        data.items()
        .select("order_id", "item_total")
        .unionByName(
            data.kept(PAYMENTS).select("order_id", paid), allowMissingColumns=True
        )
    )
    difference = col("difference")
    outcome = (
        when(col("item_count") == 0, "no_items")
        .when(col("payment_count") == 0, "no_payment")
        .when(F.abs(difference) <= PAYMENT_TOLERANCE, "matched")
        .when(difference > 0, "overpaid")
        .otherwise("underpaid")
    )
    orders = (
        items_and_payments.where(col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            count("item_total").alias("item_count"),
            total("item_total").alias("items_total"),
            count("paid").alias("payment_count"),
            total("paid").alias("paid_total"),
        )
        .withColumn("difference", col("paid_total") - col("items_total"))
        .withColumn("outcome", outcome)
    )
    return decimals_as_doubles(orders)


def _raw_and_deduplicated_totals(items: DataFrame) -> DataFrame:
    """Return each order's item row count and amount, before and after deduplication."""
    per_item = items.groupBy(*ITEMS.key).agg(
        count("*").alias("all_rows"),
        F.sum("item_total").alias("all_amount"),
        min_by("item_total", POSITION).alias("kept_amount"),
    )
    sums = [
        F.sum(name).alias(name) for name in ("all_rows", "all_amount", "kept_amount")
    ]
    return per_item.groupBy("order_id").agg(count("*").alias("kept_rows"), *sums)


def _account_outcomes(data: Dataset) -> DataFrame:
    """Label each account with a non-null person ID by whether it is retained in silver."""
    raw_accounts = data.raw(CUSTOMERS).select(
        ACCOUNT_ID, PERSON_ID, lit(False).alias("is_kept")
    )
    silver_accounts = data.customers().select(
        ACCOUNT_ID, PERSON_ID, lit(True).alias("is_kept")
    )
    outcome = when(bool_or("is_kept"), "in_mart").otherwise("dropped_account")
    accounts = raw_accounts.unionByName(silver_accounts).where(
        col(PERSON_ID).isNotNull()
    )
    return accounts.groupBy(ACCOUNT_ID).agg(outcome.alias("outcome"))
