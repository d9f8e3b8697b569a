"""Recommendations for categories that a customer has not purchased yet."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    every,
    isnotnull,
    struct,
    xxhash64,
)

from cartstrata.dataset import Dataset
from cartstrata.functions.times import truncate_to_day
from cartstrata.models.training import TRAINING_CUTOFF
from cartstrata.operators.dedup import top_per_key
from cartstrata.operators.joins import join_lookup, skew_join
from cartstrata.operators.ordered import OrderedRows
from cartstrata.operators.reshape import repartition_by_row_count
from cartstrata.plans.mart import order_categories
from cartstrata.schema import CATEGORY, PERSON_ID, PURCHASED_AT
from cartstrata.sources.scratch import materialize

# Smoothing term added to each category's buyer count to down-weight low-support co-occurrences.
PRIOR_BUYERS = 5
# Limits on the most-ordered categories used per customer and the neighbours kept per category.
MAX_TOP_CATEGORIES = 8
MAX_NEIGHBOURS = 40
PURCHASES_PER_TASK = 30_000


def recommend(history: DataFrame, picks: int) -> DataFrame:
    """Return each customer's top unpurchased categories, given their ``orders`` per category.

    Uses nearest-neighbour item-to-item collaborative filtering. A category's score is the sum of
    its affinities from the customer's purchased categories, weighted by order count. Ties,
    including unscored categories, are broken by popularity, so every customer gets ``picks``
    recommendations as long as enough categories remain.
    """
    buyer_counts = history.groupBy(CATEGORY).agg(count("*").alias("buyers"))
    by_popularity = OrderedRows.of(
        buyer_counts, [desc("buyers"), CATEGORY]
    ).with_row_number("item")
    categories = materialize(by_popularity.result())
    interactions = materialize(skew_join(history, categories, CATEGORY).drop(CATEGORY))

    # Shuffle neighbours as one array per purchase, and explode only after partitioning by customer.
    neighbours = collect_list(struct("item", "affinity")).alias("neighbours")
    sources = interactions.selectExpr(PERSON_ID, "item AS source", "orders")
    purchases = join_lookup(
        sources,
        _compute_affinities(interactions).groupBy("source").agg(neighbours),
        "source",
    )
    row_number = F.row_number().over(Window.partitionBy(PERSON_ID).orderBy("source"))
    purchases = repartition_by_row_count(
        purchases, PERSON_ID, PURCHASES_PER_TASK, interactions.count()
    )

    scored_item = (
        "struct(n.item AS item, CAST(orders * n.affinity AS decimal(28,12)) AS score)"
    )
    similar_items = f"coalesce(transform(neighbours, n -> {scored_item}), array())"
    # Popularity fallback: the top (purchases + picks) categories include enough unpurchased ones.
    ranks = f"sequence(if(place = 1, 1, place + {picks:d}), place + {picks:d})"
    popular_items = f"transform({ranks}, n -> struct(n AS item, 0 AS score))"
    purchased_items = "array(struct(source AS item, NULL AS score))"
    scores = (
        purchases.withColumn("place", row_number)
        .selectExpr(
            PERSON_ID,
            f"inline(concat({similar_items}, {popular_items}, {purchased_items}))",
        )
        .where(col("item") <= categories.agg(F.max("item")).scalar())
        .groupBy(PERSON_ID, "item")
        .agg(F.sum("score").alias("score"), every(isnotnull("score")).alias("is_new"))
        .where("is_new")
    )
    top_items = top_per_key(
        scores, [PERSON_ID], [desc("score"), "item"], picks, "pick_no"
    )
    return skew_join(top_items, categories, "item").select(
        PERSON_ID, "pick_no", CATEGORY
    )


def category_recommendations(
    spark: SparkSession, location: str, cutoff: date = TRAINING_CUTOFF, picks: int = 5
) -> DataFrame:
    """Recommend unpurchased categories to each customer with a purchase before ``cutoff``."""
    data = Dataset(spark, location)
    history = (
        order_categories(data.items(), data.categories())
        .join(
            data.purchases().where(truncate_to_day(PURCHASED_AT) < cutoff), "order_id"
        )
        .where(col(PERSON_ID).isNotNull() & col(CATEGORY).isNotNull())
        .groupBy(PERSON_ID, CATEGORY)
        .agg(count("*").alias("orders"))
    )
    return recommend(materialize(history), picks)


def _compute_affinities(interactions: DataFrame) -> DataFrame:
    """Compute the ``affinity`` from each ``source`` category to each neighbouring ``item``.

    Among customers with the source as a top category, affinity is the share who also bought the
    item, damped by the item's popularity. Each purchase is paired only with its customer's top
    categories, so the cost is linear in the size of the history.
    """
    order_by = [desc("orders"), xxhash64(PERSON_ID, "item")]
    top_categories = top_per_key(
        interactions, [PERSON_ID], order_by, MAX_TOP_CATEGORIES
    ).selectExpr(PERSON_ID, "item AS source")
    cooccurrences = (
        skew_join(interactions, top_categories, PERSON_ID)
        .groupBy("source", "item", "buyers")
        .count()
    )
    source_counts = top_categories.groupBy("source").agg(count("*").alias("fans"))
    affinity = (
        f"count / (fans + {PRIOR_BUYERS}) / sqrt(buyers + {PRIOR_BUYERS}) AS affinity"
    )
    pairs = skew_join(cooccurrences.where("source <> item"), source_counts, "source")
    scored = pairs.selectExpr("source", "item", affinity)
    return top_per_key(
        scored, ["source"], [desc("affinity"), "item"], MAX_NEIGHBOURS
    ).drop("rank")
