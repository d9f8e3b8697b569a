"""Product category classification from weight, dimensions and photo count."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    log,
    nullif,
    sqrt,
    try_divide,
    var_pop,
)

from cartstrata.dataset import Dataset
from cartstrata.functions.aggregates import leading
from cartstrata.functions.numbers import read_number
from cartstrata.functions.text import clean_category
from cartstrata.operators.joins import skew_join
from cartstrata.operators.reshape import repartition_by_row_count
from cartstrata.schema import CATEGORY, POSITION, PRODUCT_MEASURES, PRODUCTS
from cartstrata.sources.scratch import materialize, materialize_with_metrics

# Variance floor, so a feature that is constant within categories does not get infinite weight.
MIN_VARIANCE = 1e-3
# Grid cell width, in within-category standard deviations.
CELL_WIDTH = 3.0
# Allows for fan-out: each product explodes to one row per cell, then one row per candidate.
PRODUCTS_PER_TASK = 10_000

_GOLDEN_SECTION = 0.618034


def predict_categories(training: DataFrame, products: DataFrame) -> DataFrame:
    """Train on the ``known_category`` labels and add ``predicted_category`` to ``products``.

    Uses Gaussian naive Bayes over all categories, ignoring a product's missing features. Variances
    are pooled so that categories with very few products do not produce overconfident scores.

    The model is stored as two tables, so it scales to any number of categories. Grids over every
    feature subset supply the initial candidates: the most frequent category in each of a product's
    cells. The best candidate's score bounds a search radius, and all categories within that radius
    are scored too.
    """
    profiles, means, stddevs = _compute_category_profiles(training)
    cell = explode(_assign_grid_cells(stddevs)).alias("cell")
    counts = (
        training.select("known_category", cell)
        .groupBy("cell", "known_category")
        .count()
    )
    cell_modes = counts.groupBy("cell").agg(
        leading("known_category", by="count").alias("category")
    )

    profiles = profiles.withColumns(
        {
            f"mean_{name}": coalesce(f"mean_{name}", lit(mean))
            for name, mean in means.items()
        }
    )
    fitted_stddevs = {
        name: stddev for name, stddev in stddevs.items() if means[name] is not None
    }
    score = log("size")
    for name, stddev in fitted_stddevs.items():
        score -= coalesce(
            ((col(name) - col(f"mean_{name}")) / stddev) ** 2 / 2, lit(0.0)
        )
    partitioned = repartition_by_row_count(products, "product_id", PRODUCTS_PER_TASK)
    candidates = skew_join(
        partitioned.select("product_id", *fitted_stddevs, cell), cell_modes, "cell"
    )
    by_product = skew_join(candidates, profiles, "category").groupBy(
        "product_id", *fitted_stddevs
    )
    initial_best = materialize(
        by_product.agg(
            leading("category", by=score).alias("category"), F.max(score).alias("fit")
        )
    )
    scored = initial_best.select("product_id", "category", "fit")
    if fitted_stddevs:
        queries = repartition_by_row_count(
            initial_best.drop("category"), "product_id", PRODUCTS_PER_TASK
        )
        neighbours = _find_candidate_profiles(queries, profiles, fitted_stddevs).where(
            score >= col("fit")
        )
        scored = scored.union(neighbours.select("product_id", "category", score))
    best = scored.groupBy("product_id").agg(
        leading("category", "fit").alias("predicted_category")
    )
    return products.join(best, "product_id", "left")


def missing_category_model(
    spark: SparkSession, location: str, hold_out_one_in: int = 5
) -> DataFrame:
    """Impute missing product categories so that their spend counts toward favourite categories.

    Products whose position is a multiple of ``hold_out_one_in`` are held out from training and
    also predicted, so that accuracy can be measured.
    """
    # Sizes vary multiplicatively, so use a log scale. log(0) is null and is treated as missing.
    products = materialize(
        Dataset(spark, location)
        .kept(PRODUCTS)
        .where(col("product_id").isNotNull())
        .select(
            "product_id",
            nullif(clean_category(CATEGORY), lit("")).alias("known_category"),
            (col(POSITION) % hold_out_one_in == 0).alias("is_held_out"),
            *(log(read_number(name)).alias(name) for name in PRODUCT_MEASURES),
        )
    )
    needs_prediction = col("is_held_out") | isnull("known_category")
    predictions = predict_categories(
        products.where(~needs_prediction), products.where(needs_prediction)
    )
    return predictions.select("product_id", "known_category", "predicted_category")


def _compute_category_profiles(
    training: DataFrame,
) -> tuple[DataFrame, dict[str, float], dict[str, float]]:
    """Return category statistics, plus each feature's mean of category means and pooled stddev."""
    category_aggs = [count("*").alias("size")]
    pooled_aggs = {}
    for name in PRODUCT_MEASURES:
        category_aggs += [
            avg(name).alias(f"mean_{name}"),
            count(name).alias(f"count_{name}"),
            (var_pop(name) * count(name)).alias(f"scatter_{name}"),
        ]
        pooled_aggs[f"mean_{name}"] = avg(f"mean_{name}")
        pooled_aggs[name] = try_divide(F.sum(f"scatter_{name}"), F.sum(f"count_{name}"))
    per_category = training.groupBy(col("known_category").alias("category")).agg(
        *category_aggs
    )
    profiles, pooled = materialize_with_metrics(per_category, **pooled_aggs)
    means = {name: pooled[f"mean_{name}"] for name in PRODUCT_MEASURES}
    stddevs = {
        name: max(pooled[name] or 0.0, MIN_VARIANCE) ** 0.5 for name in PRODUCT_MEASURES
    }
    return profiles, means, stddevs


def _find_candidate_profiles(
    products: DataFrame, profiles: DataFrame, stddevs: dict[str, float]
) -> DataFrame:
    """Join each product to a superset of the profiles that could match or beat its ``fit`` score.

    Beyond the search radius ``reach``, even the largest category scores lower. Each product probes
    a grid over its non-null features with cells at least twice that wide, so two cells per feature
    suffice. Products with no features are skipped, as the largest category is always a candidate.
    """
    max_size = profiles.agg(F.max("size")).first()[0]
    feature_bits = [
        isnotnull(name).cast("int") * (1 << bit) for bit, name in enumerate(stddevs)
    ]
    # Add a tolerance so that rounding errors do not drop ties.
    radius = sqrt(2 * (log(lit(max_size)) - col("fit")) + 1e-6) * (1 + 1e-6)
    queries = (
        products.withColumns({"measures": sum(feature_bits), "reach": radius})
        .withColumn("width", expr("pow(2, greatest(ceil(log2(2 * reach)), 0))"))
        .where("measures > 0")
    )
    # Safe to broadcast: there are few (feature subset, power-of-two width) pairs at any data size.
    grid_index = profiles.crossJoin(
        broadcast(queries.select("measures", "width").distinct())
    )
    for bit, (name, stddev) in enumerate(stddevs.items()):
        low, high = (
            f"floor(({name} / {stddev}D {sign} reach) / width)" for sign in "-+"
        )
        probe_cells = f"explode(coalesce(sequence({low}, {high}), array(0L)))"
        profile_cell = (
            f"getbit(measures, {bit}) * floor(mean_{name} / {stddev}D / width)"
        )
        queries = queries.withColumn(f"place_{name}", expr(probe_cells))
        grid_index = grid_index.withColumn(f"place_{name}", expr(profile_cell))
    cell_keys = [f"place_{name}" for name in stddevs]
    # Force a sort-merge join: Spark would broadcast the products based on their pre-explode size.
    return skew_join(
        queries.hint("merge"), grid_index, ["measures", "width", *cell_keys]
    )


def _assign_grid_cells(stddevs: dict[str, float]) -> Column:
    """Return a product's grid cell ID for each subset of its non-null features.

    The empty subset is a single cell containing all products. Each grid is offset by a different
    fraction of a cell so that cell boundaries do not align.
    """
    subsets = [
        names
        for size in range(len(stddevs))
        for names in combinations(stddevs, size + 1)
    ]
    cells = ["0L"]
    for grid_id, names in enumerate(subsets):
        shift = grid_id * _GOLDEN_SECTION % 1
        coords = [
            f"floor({name} / {CELL_WIDTH * stddevs[name]}D + {shift}D)"
            for name in names
        ]
        has_features = " AND ".join(f"{name} IS NOT NULL" for name in names)
        cells.append(
            f"if({has_features}, xxhash64({grid_id}, {', '.join(coords)}), NULL)"
        )
    return array_compact(expr(f"array({', '.join(cells)})"))
