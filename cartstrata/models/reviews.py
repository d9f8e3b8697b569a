"""Low review score prediction from review text and order delivery features."""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    log2,
    lower,
    regexp_extract_all,
    signum,
    trim,
)

from cartstrata.dataset import Dataset
from cartstrata.functions.numbers import parse_review_score
from cartstrata.functions.times import calendar_days, truncate_to_day, read_time
from cartstrata.models.training import TRAINING_CUTOFF, predict_probability
from cartstrata.operators.joins import join_lookup
from cartstrata.schema import (
    DELIVERED_AT,
    ESTIMATED_DELIVERY,
    MAX_BAD_REVIEW_SCORE,
    PURCHASED_AT,
    REVIEWS,
)

NUM_HASH_FEATURES = 1 << 16


def low_review_model(
    spark: SparkSession, location: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Train on reviews before ``cutoff``; predict the probability of a 1 or 2 score for the rest.

    Fits a logistic regression on the words of the title and message, plus tokens for the order's
    delivery features. Feature hashing avoids having to build a vocabulary.
    """
    data = Dataset(spark, location)
    text = lower(concat_ws(" ", "review_comment_title", "review_comment_message"))
    reviews = data.kept(REVIEWS).select(
        "review_id",
        "order_id",
        (parse_review_score("review_score") <= MAX_BAD_REVIEW_SCORE).alias("is_low"),
        (truncate_to_day(read_time("review_creation_date")) < cutoff).alias(
            "is_training"
        ),
        array_distinct(regexp_extract_all(text, lit(r"(?U)\w+|\p{So}"), 0)).alias(
            "words"
        ),
    )
    delivery_tokens = array(
        _day_bucket_token("days late", calendar_days(ESTIMATED_DELIVERY, DELIVERED_AT)),
        _day_bucket_token("days in transit", calendar_days(PURCHASED_AT, DELIVERED_AT)),
        concat_ws(" ", lit("order status"), lower(trim("order_status"))),
    )
    orders = data.orders().select("order_id", delivery_tokens.alias("record"))

    valid_reviews = reviews.dropna(subset=["review_id", "is_low", "is_training"])
    examples = join_lookup(valid_reviews, orders, "order_id").select(
        "review_id",
        "is_low",
        "is_training",
        col("is_low").cast("double").alias("label"),
        concat("words", coalesce("record", lit(["unknown order"]))).alias("terms"),
    )
    hasher = HashingTF(
        numFeatures=NUM_HASH_FEATURES, inputCol="terms", outputCol="features"
    )
    predictions = predict_probability(examples, hasher, penalty=0.01)
    return predictions.selectExpr("review_id", "is_low", "predicted AS probability")


def _day_bucket_token(prefix: str, days: Column) -> Column:
    """Bucket ``days`` on a signed log2 scale and return a token such as "days late 3"."""
    bucket = signum(days) * ceil(log2(F.abs(days) + 1))
    return concat_ws(" ", lit(prefix), bucket.cast("int"))
