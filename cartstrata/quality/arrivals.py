"""Ingestion checks for duplicate files, header drift and anomalies in daily order volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    dayofweek,
    explode,
    expr,
    lit,
    sequence,
    sha2,
    struct,
    when,
)

from cartstrata.dataset import Dataset
from cartstrata.functions.times import truncate_to_day
from cartstrata.operators.joins import skew_join
from cartstrata.plans.landing import header_differences
from cartstrata.schema import LANDING_FILES, PURCHASED_AT
from cartstrata.sources.scratch import materialize

# A day with orders is active if at least this many other days within NEARBY_DAYS also have orders.
MIN_NEARBY_ACTIVE_DAYS = 3
NEARBY_DAYS = 14


def resent_files(spark: SparkSession, location: str) -> DataFrame:
    """List files that duplicate an earlier file for the same table, with the original's ID.

    Only the content hash is shuffled, not the content itself.
    """
    key = ["table_name", "digest"]
    arrival_order = struct("received_at", "file_id")
    files = Dataset(spark, location).raw(LANDING_FILES).where("content <> ''")
    digests = materialize(
        files.withColumn("digest", sha2("content", 256)).drop("content")
    )
    first_files = digests.groupBy(*key).agg(
        F.min(arrival_order)["file_id"].alias("first_file_id")
    )
    duplicates = skew_join(digests, first_files, key).where("file_id <> first_file_id")
    return duplicates.select("file_id", "table_name", "received_at", "first_file_id")


def header_drift(spark: SparkSession, location: str) -> DataFrame:
    """Report each missing or extra header column with its file count and first/last seen times."""
    differences = header_differences(Dataset(spark, location).raw(LANDING_FILES))
    return differences.groupBy("table_name", "column_name", "difference").agg(
        count("*").alias("files"),
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
    )


def order_volume_checks(
    spark: SparkSession, location: str, weeks: int = 4, tolerance: float = 4.0
) -> DataFrame:
    """Compare each day's order count with the same-weekday mean over the previous ``weeks``.

    Every day in the active date range is listed. Days without orders are treated as missing data,
    so the mean skips them and looks further back. A day is ``low`` or ``high`` if it deviates by
    more than ``tolerance`` times the square root of the expected count (the Poisson standard
    deviation), ``no_history`` if it has no baseline, and ``usual`` otherwise. Days with orders
    outside the range are listed as ``stray`` and do not affect the other verdicts.
    """
    order_dates = (
        Dataset(spark, location)
        .orders()
        .select(truncate_to_day(PURCHASED_AT).alias("purchase_date"))
    )
    daily_counts = materialize(order_dates.dropna().groupBy("purchase_date").count())
    calendar = materialize(_active_date_range(daily_counts))

    # Window partition size is bounded by the number of days, regardless of order volume.
    weekday_window = Window.partitionBy(dayofweek("purchase_date"))
    preceding_window = weekday_window.orderBy("purchase_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    baseline_window = weekday_window.orderBy("filled_before").rangeBetween(-weeks, -1)
    z_score = expr("(coalesce(count, 0) - expected_orders) / sqrt(expected_orders)")
    verdict = (
        when(z_score.isNull(), "no_history")
        .when(z_score < -tolerance, "low")
        .when(z_score > tolerance, "high")
        .otherwise("usual")
    )
    out_of_range = daily_counts.join(calendar, "purchase_date", "anti").withColumn(
        "verdict", lit("stray")
    )
    order_count = coalesce("count", lit(0)).alias("order_count")
    return (
        calendar.join(daily_counts, "purchase_date", "left")
        .withColumn("filled_before", count("count").over(preceding_window))
        .withColumn("expected_orders", avg("count").over(baseline_window))
        .withColumn("verdict", verdict)
        .unionByName(out_of_range, allowMissingColumns=True)
        .select("purchase_date", order_count, "expected_orders", "verdict")
    )


def _active_date_range(daily_counts: DataFrame) -> DataFrame:
    """Return every date from the first to the last active day. Isolated days are not active."""
    day_offset = explode(sequence(lit(-NEARBY_DAYS), lit(NEARBY_DAYS)))
    active_days = (
        daily_counts.withColumn("gap", day_offset)
        .groupBy(date_add("purchase_date", "gap").alias("day"))
        .agg(
            expr("bool_or(gap = 0) AS has_orders"),
            expr("count_if(gap <> 0) AS company"),
        )
        .where(col("has_orders") & (col("company") >= MIN_NEARBY_ACTIVE_DAYS))
    )
    date_range = active_days.agg(sequence(F.min("day"), F.max("day")).alias("days"))
    return date_range.select(explode("days").alias("purchase_date"))
