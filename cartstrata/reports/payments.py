"""Payment method reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lower, trim

from cartstrata.dataset import Dataset
from cartstrata.functions.aggregates import total
from cartstrata.functions.numbers import safe_divide, read_number
from cartstrata.functions.times import truncate_to_month
from cartstrata.operators.joins import join_lookup
from cartstrata.schema import PAYMENTS, PURCHASED_AT
from cartstrata.sources.scratch import materialize


def payment_method_mix(spark: SparkSession, location: str) -> DataFrame:
    """Summarise usage, amount, share and mean instalments by purchase month and payment method.

    ``mixed_orders`` counts orders that also used another method. Null is treated as its own
    method, and payments for unknown or undated orders are grouped under a null month. Unparseable
    amounts count as 0.
    """
    dataset = Dataset(spark, location)
    installments = read_number("payment_installments")
    per_order_method = materialize(
        dataset.kept(PAYMENTS)
        .groupBy("order_id", lower(trim("payment_type")).alias("payment_type"))
        .agg(
            count("*").alias("payments"),
            total(read_number("payment_value")).alias("paid"),
            F.sum(installments).alias("installments"),
            count(installments).alias("plans"),
        )
    )
    method_counts = per_order_method.groupBy("order_id").agg(
        count("*").alias("methods")
    )
    order_months = dataset.orders().select(
        "order_id", truncate_to_month(PURCHASED_AT).alias("purchase_month")
    )
    method_mix = materialize(
        join_lookup(
            per_order_method,
            method_counts.join(order_months, "order_id", "left"),
            "order_id",
        )
        .groupBy("purchase_month", "payment_type")
        .agg(
            F.sum("payments").alias("payment_count"),
            count("order_id").alias("order_count"),
            count_if(col("methods") > 1).alias("mixed_orders"),
            F.sum("paid").alias("paid"),
            safe_divide(F.sum("installments"), F.sum("plans")).alias(
                "avg_installments"
            ),
        )
    )
    monthly_totals = method_mix.groupBy("purchase_month").agg(
        F.sum("paid").alias("month_paid")
    )
    return join_lookup(
        method_mix, monthly_totals, "purchase_month", nulls_match=True
    ).select(
        "purchase_month",
        "payment_type",
        "payment_count",
        "order_count",
        "mixed_orders",
        col("paid").cast("double").alias("paid_total"),
        safe_divide("paid", "month_paid").alias("month_share"),
        "avg_installments",
    )
