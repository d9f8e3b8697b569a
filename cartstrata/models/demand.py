"""Daily demand forecasting per product category."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    explode,
    floor,
    get,
    lit,
    struct,
)

from cartstrata.dataset import Dataset
from cartstrata.functions.aggregates import total
from cartstrata.functions.times import truncate_to_day
from cartstrata.models.training import TRAINING_CUTOFF
from cartstrata.operators.joins import skew_join
from cartstrata.schema import CATEGORY, PURCHASED_AT
from cartstrata.sources.scratch import materialize

# Exponential decay factor per week, giving a half-life of about six weeks.
WEEKLY_DECAY = 0.9


def forecast_demand(history: DataFrame, start: date, days: int) -> DataFrame:
    """Forecast daily demand from ``start``, given past ``units`` per category and ``sales_date``.

    A category's weekly level is the exponentially weighted mean of its past weeks, counting days
    without sales as zero. The level is allocated to days using marketplace-wide day-of-week
    seasonality, which is far less noisy than that of a single category.
    """
    weeks_ago = floor((datediff(lit(start), "sales_date") - 1) / 7)
    # Laplace smoothing keeps a short history from giving any weekday a zero share.
    weekday_shares = [
        (total("units", where=F.weekday("sales_date") == weekday) + 1)
        / (total("units") + 7)
        for weekday in range(7)
    ]
    total_weight = (1 - F.pow(lit(WEEKLY_DECAY), F.max(weeks_ago) + 1)) / (
        1 - WEEKLY_DECAY
    )
    marketplace_stats = history.agg(
        struct(array(*weekday_shares).alias("shares"), total_weight.alias("weights"))
    )

    weighted_units = F.sum(col("units") * F.pow(lit(WEEKLY_DECAY), weeks_ago))
    horizon = lit([start + timedelta(days=offset) for offset in range(days)])
    level = col("weighted_units") / col("marketplace.weights")
    share = get("marketplace.shares", F.weekday("sales_date"))
    return (
        history.groupBy(CATEGORY)
        .agg(weighted_units.alias("weighted_units"))
        .withColumn("marketplace", marketplace_stats.scalar())
        .withColumn("sales_date", explode(horizon))
        .select(CATEGORY, "sales_date", (level * share).alias("forecast_units"))
    )


def category_demand_forecast(
    spark: SparkSession, location: str, cutoff: date = TRAINING_CUTOFF, days: int = 28
) -> DataFrame:
    """Return forecast and actual daily units per category, starting at ``cutoff``."""
    data = Dataset(spark, location)
    daily_sales = materialize(
        skew_join(data.sales(), data.categories().dropna(), "product_id")
        .groupBy(CATEGORY, truncate_to_day(PURCHASED_AT).alias("sales_date"))
        .agg(count("*").alias("units"))
    )
    forecast = forecast_demand(
        daily_sales.where(col("sales_date") < cutoff), cutoff, days
    )
    return forecast.join(daily_sales, [CATEGORY, "sales_date"], "left").selectExpr(
        CATEGORY, "sales_date", "coalesce(units, 0) AS actual_units", "forecast_units"
    )
