"""Delivery time prediction from features available at purchase time."""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, isnull, struct, when

from cartstrata.dataset import Dataset
from cartstrata.functions.text import normalize_state_code
from cartstrata.functions.times import truncate_to_day, fractional_days
from cartstrata.models.training import TRAINING_CUTOFF, predict_value
from cartstrata.operators.joins import join_lookup
from cartstrata.schema import DELIVERED_AT, ESTIMATED_DELIVERY, PURCHASED_AT, SELLERS
from cartstrata.sources.scratch import materialize

# Softsign scale: this duration maps to 0.5, and the transform is roughly logarithmic around it.
TYPICAL_DAYS = 10.0
# Smoothing prior: a seller's history outweighs the global mean after this many deliveries.
SELLER_PRIOR_ORDERS = 10


def delivery_days_model(
    spark: SparkSession, location: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Train on orders delivered before ``cutoff`` and score those purchased on or after it.

    Fits a ridge regression on the promised delivery time, the origin and destination states and the
    main seller's relative delay. Orders with bad dates are not filtered out: softsign scales the
    durations to (-1, 1), so the model targets typical deliveries and outliers have little effect.
    """
    orders = materialize(_select_delivered_orders(Dataset(spark, location), cutoff))
    examples = join_lookup(
        orders, _seller_delay_ratios(orders.where("is_training")), "seller_id"
    ).withColumns(
        {
            "no_promise": isnull("promise"),
            "is_local": col("origin") == col("destination"),
        }
    )
    feature_cols = [
        "promise",
        "no_promise",
        "seller_pace",
        "is_local",
        "origin",
        "destination",
    ]
    predictions = predict_value(
        examples.fillna({"promise": 0.0, "seller_pace": 0.0}),
        FeatureHasher(numFeatures=256, inputCols=feature_cols, outputCol="features"),
        penalty=0.0002,
        default=0.5,
    )
    days = expr("predicted / greatest(1 - abs(predicted), 0.01D)") * TYPICAL_DAYS
    return predictions.select("order_id", "actual_days", days.alias("predicted_days"))


def _softsign_days(days: Column) -> Column:
    return days / (F.abs(days) + TYPICAL_DAYS)


def _select_delivered_orders(data: Dataset, cutoff: date) -> DataFrame:
    """Return training and test orders, each with the seller of its most expensive item."""
    main_sellers = (
        data.items()
        .groupBy("order_id")
        .agg(F.max(struct("item_total", "seller_id"))["seller_id"].alias("seller_id"))
    )
    origins = join_lookup(main_sellers, data.kept(SELLERS), "seller_id")
    delivered = data.purchases().dropna(subset=["order_id", DELIVERED_AT])

    actual_days = fractional_days(PURCHASED_AT, DELIVERED_AT)
    promised_days = fractional_days(PURCHASED_AT, ESTIMATED_DELIVERY)
    is_before_cutoff = truncate_to_day(PURCHASED_AT) < cutoff
    return (
        delivered.where(~is_before_cutoff | (truncate_to_day(DELIVERED_AT) < cutoff))
        .join(origins, "order_id", "left")
        .select(
            "order_id",
            "seller_id",
            is_before_cutoff.alias("is_training"),
            actual_days.alias("actual_days"),
            when(is_before_cutoff, _softsign_days(actual_days)).alias("label"),
            when(promised_days > 0, _softsign_days(promised_days)).alias("promise"),
            normalize_state_code("seller_state").alias("origin"),
            normalize_state_code("customer_state").alias("destination"),
        )
    )


def _seller_delay_ratios(training: DataFrame) -> DataFrame:
    """Compute each seller's smoothed mean delay (actual vs. promised) above the global mean."""
    delays = training.selectExpr("seller_id", "label - promise AS delay").dropna()
    excess = col("delay") - delays.agg(avg("delay")).scalar()
    smoothed_excess = F.sum("excess") / (count("*") + SELLER_PRIOR_ORDERS)
    return (
        delays.withColumn("excess", excess)
        .groupBy("seller_id")
        .agg(smoothed_excess.alias("seller_pace"))
    )
