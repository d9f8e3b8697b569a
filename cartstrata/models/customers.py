"""Customer segmentation and repeat purchase prediction."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    explode,
    lit,
    log1p,
    stddev_pop,
    when,
)

from cartstrata.dataset import Dataset
from cartstrata.functions.aggregates import total
from cartstrata.functions.times import calendar_days, truncate_to_day
from cartstrata.models.training import TRAINING_CUTOFF, predict_probability
from cartstrata.plans.mart import load_mart
from cartstrata.schema import PERSON_ID, PURCHASED_AT
from cartstrata.session import map_concurrently
from cartstrata.sources.scratch import materialize_with_metrics

PROFILE_MEASURES = {
    "recency_z": "dias_desde_ultima_compra",
    "orders_z": "total_pedidos",
    "spend_z": "total_gasto",
}
STARTS_PER_BATCH = 3
MAX_STARTS = 30


def customer_clusters(
    spark: SparkSession, location: str, clusters: int = 5
) -> DataFrame:
    """Segment customers with k-means on recency, order count and spend (RFM).

    The features are long-tailed, so each is transformed with ln(1 + x) and then standardized.
    """
    mart = load_mart(Dataset(spark, location)).where("data_ultima_compra IS NOT NULL")
    customers = _standardize_features(mart)
    features = array_to_vector(array(*PROFILE_MEASURES))
    points, metrics = materialize_with_metrics(
        customers.groupBy(*PROFILE_MEASURES).count(), points=count("*")
    )
    if metrics["points"] < 2:
        return customers.withColumn("cluster_id", lit(0))
    clusters = min(clusters, metrics["points"])
    model = _fit_clusters(points.withColumn("features", features), clusters)
    return model.transform(customers.withColumn("features", features)).drop("features")


def repeat_purchase_model(
    spark: SparkSession,
    location: str,
    cutoff: date = TRAINING_CUTOFF,
    horizon_days: int = 90,
) -> DataFrame:
    """Predict the probability that each buyer before ``cutoff`` buys again within the horizon.

    The model trains on a snapshot taken one horizon earlier, so all training labels are known by
    the cutoff. ``bought_again`` holds the actual outcome for evaluation.
    """
    activity = Dataset(spark, location).buyer_activity(truncate_to_day(PURCHASED_AT))
    as_of_dates = explode(lit([cutoff - timedelta(days=horizon_days), cutoff]))
    days_before = col("days_before")
    features = {
        "log_orders": total("orders", where=days_before > 0),
        "log_recent_orders": total(
            "orders", where=days_before.between(1, horizon_days)
        ),
        "log_days_since_last": F.min(when(days_before > 0, days_before)),
        "log_days_since_first": F.max(days_before),
    }
    examples = (
        activity.withColumn("as_of", as_of_dates)
        .withColumn("days_before", calendar_days("period", "as_of"))
        .groupBy(PERSON_ID, (col("as_of") < cutoff).alias("is_training"))
        .agg(
            total("orders", where=days_before > 0).alias("prior_orders"),
            bool_or(days_before.between(1 - horizon_days, 0)).alias("bought_again"),
            *(log1p(value).alias(name) for name, value in features.items()),
        )
        .where("prior_orders > 0")
        .withColumn("label", col("bought_again").cast("double"))
    )
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    # The features are highly correlated, so small datasets overfit without strong regularization.
    predictions = predict_probability(examples, assembler, penalty=0.05)
    return predictions.selectExpr(
        PERSON_ID, "prior_orders", "bought_again", "predicted AS probability"
    )


def _standardize_features(mart: DataFrame) -> DataFrame:
    log_exprs = [
        f"log1p(greatest({column}, 0)) AS {name}"
        for name, column in PROFILE_MEASURES.items()
    ]
    customers, moments = materialize_with_metrics(
        mart.selectExpr(PERSON_ID, *log_exprs),
        **{f"mean_{name}": avg(name) for name in PROFILE_MEASURES},
        **{f"spread_{name}": stddev_pop(name) for name in PROFILE_MEASURES},
    )
    for name in PROFILE_MEASURES:
        mean = moments[f"mean_{name}"]
        stddev = moments[f"spread_{name}"]
        # Floating-point error can give a constant column a tiny non-zero standard deviation.
        has_variance = stddev is not None and stddev > 1e-12
        customers = customers.withColumn(
            name, (col(name) - mean) / stddev if has_variance else lit(0.0)
        )
    return customers


def _fit_clusters(points: DataFrame, clusters: int) -> KMeansModel:
    """Fit k-means on distinct points weighted by ``count``, with batches of random restarts.

    Returns the lowest-cost model without empty clusters from the first batch that has one. A single
    initialization can waste a cluster on one outlier.
    """

    def fit(seed: int) -> KMeansModel:
        estimator = KMeans(
            k=clusters, seed=seed, maxIter=100, tol=0.005, weightCol="count"
        )
        return estimator.setPredictionCol("cluster_id").fit(points)

    for first_seed in range(0, MAX_STARTS, STARTS_PER_BATCH):
        seeds = range(first_seed, first_seed + STARTS_PER_BATCH)
        models = map_concurrently(points.sparkSession, fit, seeds)
        for model in sorted(models, key=lambda model: model.summary.trainingCost):
            if sum(size > 0 for size in model.summary.clusterSizes) == clusters:
                return model
    raise RuntimeError(f"No start out of {MAX_STARTS} filled all {clusters} clusters")
