"""Alerts for bad reviews submitted shortly after delivery."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit

from cartstrata.functions.numbers import parse_review_score
from cartstrata.functions.times import read_time
from cartstrata.operators.joins import skew_join
from cartstrata.schema import DELIVERED_AT, MAX_BAD_REVIEW_SCORE
from cartstrata.sources.warehouse import GOLD, STATE, Warehouse
from cartstrata.streaming.base import (
    WEEK,
    StreamJob,
    epoch_week,
    collect_week_partitions,
)

ALERT_PERIOD = timedelta(days=7)


def delivery_and_review_events(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Union deliveries and bad reviews into one stream. Deliveries have a null ``review_id``."""
    deliveries = orders.select("order_id", read_time(DELIVERED_AT).alias("happened_at"))
    bad_reviews = reviews.select(
        "order_id",
        read_time("review_answer_timestamp").alias("happened_at"),
        "review_id",
        parse_review_score("review_score").alias("review_score"),
    ).where(col("review_score") <= MAX_BAD_REVIEW_SCORE)
    return bad_reviews.dropna().unionByName(
        deliveries.dropna(), allowMissingColumns=True
    )


class BadReviewAlerts(StreamJob):
    """Appends one alert per bad review that was answered within a week of its order's delivery.

    The input comes from :func:`delivery_and_review_events`. The two events may arrive in either
    order: the alert is emitted in the batch containing the second. Duplicate events are ignored.
    """

    name = "bad_review_alerts"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.alerts = self.table(GOLD, "bad_review_alerts")
        self.seen = self.table(STATE, "deliveries_and_bad_reviews")

    def apply(self, batch: DataFrame, label: str) -> None:
        events = batch.withColumn(WEEK, epoch_week("happened_at"))
        week_partitions = collect_week_partitions(events, margin=1)
        existing_events = self.seen.read_or_empty(events, week_partitions)
        deduplicated_events = skew_join(
            events.distinct(),
            existing_events,
            events.columns,
            "left_anti",
            nulls_match=True,
        )
        new_events = self.seen.append(
            deduplicated_events, label=label, partition_by=WEEK
        )
        all_events = existing_events.unionByName(new_events)
        self.alerts.append(
            _join_deliveries_to_reviews(new_events, all_events)
            .union(_join_deliveries_to_reviews(all_events, new_events))
            .distinct(),
            label=label,
        )

    def result(self) -> DataFrame:
        return self.alerts.read()


def _join_deliveries_to_reviews(
    delivery_source: DataFrame, review_source: DataFrame
) -> DataFrame:
    """Match deliveries to reviews of the same order answered within ``ALERT_PERIOD``.

    The join key includes the week, so a hot order ID is only joined to events close in time.
    """
    week = col(WEEK)
    deliveries = delivery_source.where("review_id IS NULL").select(
        "order_id",
        col("happened_at").alias("delivered_at"),
        explode(array(week, week + 1)).alias(WEEK),
    )
    reviews = review_source.where("review_id IS NOT NULL")
    review_delay = col("answered_at") - col("delivered_at")
    return (
        skew_join(reviews, deliveries, ["order_id", WEEK])
        .withColumnRenamed("happened_at", "answered_at")
        .where(review_delay.between(lit(timedelta()), lit(ALERT_PERIOD)))
        .select("order_id", "review_id", "review_score", "delivered_at", "answered_at")
    )
