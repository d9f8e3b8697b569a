"""Test that models beat baselines on held-out data, avoid data leakage, and handle edge-case rows."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from cartstrata.models.categories import missing_category_model, predict_categories
from cartstrata.models.customers import customer_clusters, repeat_purchase_model
from cartstrata.models.delivery import delivery_days_model
from cartstrata.models.demand import category_demand_forecast
from cartstrata.models.recommendations import category_recommendations, recommend
from cartstrata.models.reviews import low_review_model
from cartstrata.models.training import TRAINING_CUTOFF
from cartstrata.plain_sql import plain_sql
from cartstrata.schema import (
    CATEGORY,
    DELIVERED_AT,
    PERSON_ID,
    PRODUCT_MEASURES,
    PURCHASED_AT,
)
from cartstrata.session import map_concurrently
from cartstrata.sources.scratch import create_small_dataframe
from tests.support import (
    assert_same_rows,
    computed_ahead,
    duckdb_rows,
    to_sorted_tuples,
    write_exports,
)

CUTOFF_TIMESTAMP = pd.Timestamp(TRAINING_CUTOFF)

# Prediction column and key columns for each model.
MODEL_OUTPUTS = {
    customer_clusters: ("cluster_id", [PERSON_ID]),
    delivery_days_model: ("predicted_days", ["order_id"]),
    repeat_purchase_model: ("probability", [PERSON_ID]),
    low_review_model: ("probability", ["review_id"]),
    missing_category_model: ("predicted_category", ["product_id"]),
    category_recommendations: (CATEGORY, [PERSON_ID, "pick_no"]),
    category_demand_forecast: ("forecast_units", [CATEGORY, "sales_date"]),
}


@pytest.fixture(scope="module")
def large(test_data):
    return str(test_data / "sf0.1")


@pytest.fixture(scope="module")
def results(spark, large):
    frames = map_concurrently(
        spark, lambda model: to_pandas(model(spark, large)), MODEL_OUTPUTS
    )
    return dict(zip(MODEL_OUTPUTS, frames))


@pytest.fixture(scope="module")
def purchases(large):
    return duckdb_rows(plain_sql("purchases"), large).to_pandas()


@pytest.fixture(scope="module")
def sales(large):
    sql = f"""SELECT {PERSON_ID}, {CATEGORY}, date_trunc('day', {PURCHASED_AT})::TIMESTAMP AS day
              FROM ({plain_sql("typed_items")})
              JOIN ({plain_sql("purchases")}) USING (order_id)
              JOIN ({plain_sql("silver_products")}) USING (product_id)
              WHERE {CATEGORY} IS NOT NULL"""
    return duckdb_rows(sql, large).to_pandas()


@pytest.fixture(scope="module")
def awkward_result(request, spark, odd, empty):
    data_dirs = {"odd": odd, "empty": empty}
    with computed_ahead(
        request, lambda model, tables: to_pandas(model(spark, data_dirs[tables]))
    ) as get_result:
        yield get_result


def to_pandas(df):
    return df.toArrow().to_pandas()


def area_under_roc(labels, scores):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def squared_distances(points, centroids):
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def k_means_cost(points, seed):
    centroids = np.random.default_rng(seed).choice(points, 5, replace=False)
    for _ in range(60):
        assignments = squared_distances(points, centroids).argmin(axis=1)
        centroids = np.array(
            [points[assignments == c].mean(axis=0) for c in np.unique(assignments)]
        )
    return squared_distances(points, centroids).min(axis=1).sum()


@pytest.mark.parametrize("tables", ["odd", "empty"])
@pytest.mark.parametrize("model", MODEL_OUTPUTS)
def test_every_row_gets_one_finite_prediction(awkward_result, model, tables):
    result, (prediction_col, key_cols) = (
        awkward_result(model=model, tables=tables),
        MODEL_OUTPUTS[model],
    )
    assert result.empty == (tables == "empty")
    assert not result.duplicated(key_cols).any()
    assert result[prediction_col].notna().all()
    assert not result[prediction_col].isin([np.inf, -np.inf]).any()


@pytest.mark.parametrize("distinct_points", [1, 2, 5])
def test_cluster_count_is_capped_by_distinct_points(spark, tmp_path, distinct_points):
    days = [1] * 20 + list(range(1, distinct_points + 1))
    exports = write_exports(
        tmp_path,
        raw_customers=[(f"c{i}", f"u{i}") for i in range(len(days))],
        raw_orders=[
            (f"o{i}", f"c{i}", None, f"2024-01-0{day}") for i, day in enumerate(days)
        ],
    )
    result = to_pandas(customer_clusters(spark, exports))
    assert set(result.cluster_id) == set(range(distinct_points))
    assert set(result.orders_z) == set(result.spend_z) == {0.0}


def test_delivery_model_beats_median_baseline(results, purchases):
    result = results[delivery_days_model]
    orders = purchases.dropna(subset=["order_id", DELIVERED_AT])
    train = orders[
        (orders[PURCHASED_AT] < CUTOFF_TIMESTAMP)
        & (orders[DELIVERED_AT] < CUTOFF_TIMESTAMP)
    ]
    median_days = (train[DELIVERED_AT] - train[PURCHASED_AT]).median() / timedelta(
        days=1
    )
    assert set(result.order_id) == set(
        orders[orders[PURCHASED_AT] >= CUTOFF_TIMESTAMP].order_id
    )
    mae = (result.actual_days - result.predicted_days).abs().mean()
    assert mae <= 0.7 * (result.actual_days - median_days).abs().mean()


def test_repeat_purchase_model_features_labels_and_auc(results, purchases):
    result = results[repeat_purchase_model].set_index(PERSON_ID)
    prior_counts = (
        purchases[purchases[PURCHASED_AT] < CUTOFF_TIMESTAMP].groupby(PERSON_ID).size()
    )
    held_out = purchases[
        purchases[PURCHASED_AT].between(
            CUTOFF_TIMESTAMP, CUTOFF_TIMESTAMP + timedelta(90), inclusive="left"
        )
    ]
    assert result.prior_orders.to_dict() == prior_counts.to_dict()
    assert set(result.index[result.bought_again]) == set(held_out[PERSON_ID]) & set(
        prior_counts.index
    )
    assert area_under_roc(result.bought_again, result.probability) >= 0.85


def test_repeat_purchase_model_auc_on_small_dataset(spark, test_data):
    result = to_pandas(repeat_purchase_model(spark, str(test_data / "sf0.01")))
    assert area_under_roc(result.bought_again, result.probability) >= 0.85


def test_low_review_model_auc(results):
    result = results[low_review_model]
    assert area_under_roc(result.is_low, result.probability) >= 0.85


def test_missing_category_model_accuracy(results):
    held_out = results[missing_category_model].dropna(subset=["known_category"])
    assert (held_out.known_category == held_out.predicted_category).mean() >= 0.7


@pytest.mark.parametrize("scatter", [1, 10])
def test_predicted_categories_match_brute_force_naive_bayes(spark, scatter):
    rng = np.random.default_rng(5)
    feature_cols = list(PRODUCT_MEASURES)
    labels = np.where(rng.random(6000) < 1 / 3, 0, rng.integers(1, 500, 6000))
    features = rng.normal(0, scatter, (500, 5))[labels] + rng.normal(0, 1, (6000, 5))
    features[rng.random(features.shape) < 0.15] = np.nan
    features[:5], features[5:20] = np.nan, 50 * features[5:20]
    rows = [
        (
            i,
            f"kind{label:03}",
            *(None if np.isnan(value) else value for value in vector),
        )
        for i, (label, vector) in enumerate(zip(labels, features.tolist()))
    ]
    ddl = "product_id long, known_category string, " + ", ".join(
        f"{c} double" for c in feature_cols
    )
    train_df, test_df = (
        create_small_dataframe(spark, split, ddl)
        for split in (rows[1000:], rows[:1000])
    )
    result = predict_categories(train_df, test_df).select(
        "product_id", "predicted_category"
    )

    by_label = pd.DataFrame(features[1000:]).groupby(labels[1000:])
    means = by_label.mean().fillna(by_label.mean().mean())
    variances = (
        (by_label.var(ddof=0) * by_label.count()).sum() / by_label.count().sum()
    ).to_numpy()
    distances = np.nansum(
        (features[:1000, None] - means.to_numpy()) ** 2 / variances, axis=2
    )
    expected_labels = means.index[
        (np.log(by_label.size().to_numpy()) - distances / 2).argmax(axis=1)
    ]
    assert to_sorted_tuples(result) == [
        (i, f"kind{label:03}") for i, label in enumerate(expected_labels)
    ]


def test_no_category_is_predicted_without_training_products(spark, tmp_path):
    exports = write_exports(tmp_path, raw_products=[("p1", " ", "100")])
    assert to_sorted_tuples(missing_category_model(spark, exports)) == [
        ("p1", None, None)
    ]


def test_recommendations_beat_popularity_baseline(results, sales):
    recommended = (
        results[category_recommendations].groupby(PERSON_ID)[CATEGORY].agg(set)
    )
    history = sales[sales.day < CUTOFF_TIMESTAMP]
    purchased = history.groupby(PERSON_ID)[CATEGORY].agg(set)
    held_out = (
        sales[sales.day >= CUTOFF_TIMESTAMP].groupby(PERSON_ID)[CATEGORY].agg(set)
    )
    assert all(
        len(recommended[person] - seen) == 5 for person, seen in purchased.items()
    )

    popular = (
        history.groupby(CATEGORY)[PERSON_ID]
        .nunique()
        .sort_values(ascending=False)
        .index
    )
    baseline = purchased.map(
        lambda seen: set([category for category in popular if category not in seen][:5])
    )

    def count_hits(recommendations):
        return sum(
            bool(top_k & held_out.get(person, set()))
            for person, top_k in recommendations.items()
        )

    assert count_hits(recommended) >= 1.1 * count_hits(baseline)


def test_recommendation_count_is_capped_by_unpurchased_categories(spark):
    rows = [
        (person, category, 1.0)
        for person in ("abc", "ab", "a", "c")
        for category in person
    ]
    history_df = create_small_dataframe(
        spark, rows, f"{PERSON_ID} string, {CATEGORY} string, orders double"
    )
    assert to_sorted_tuples(
        recommend(history_df, picks=5).where(f"{PERSON_ID} <> 'c'")
    ) == [
        ("a", 1, "b"),
        ("a", 2, "c"),
        ("ab", 1, "c"),
    ]


def test_category_model_scales_to_thousands_of_categories(spark, tmp_path):
    log_features = np.random.default_rng(3).uniform(1, 9, (6000, 5))
    products = [
        (
            f"p{label}-{i}",
            f"kind{label}",
            *(f"{value:.3f}" for value in np.exp(log_vector + i / 200)),
        )
        for label, log_vector in enumerate(log_features)
        for i in range(5)
    ]
    result = to_pandas(
        missing_category_model(spark, write_exports(tmp_path, raw_products=products))
    )
    assert len(result) == 6000
    assert (result.known_category == result.predicted_category).mean() >= 0.99


def test_recommendations_scale_to_thousands_of_categories(spark):
    pairs = [
        (f"u{i}", f"kind{(i + offset) % 6000}")
        for i in range(6000)
        for offset in (0, 1)
    ]
    wholesaler_pairs = [("wholesaler", f"kind{i}") for i in range(3, 6000)]
    rows = [(*row, 1) for row in pairs + wholesaler_pairs]
    history_df = create_small_dataframe(
        spark, rows, f"{PERSON_ID} string, {CATEGORY} string, orders bigint"
    )
    recommended = (
        to_pandas(recommend(history_df, picks=5)).groupby(PERSON_ID)[CATEGORY].agg(set)
    )
    assert recommended.pop("wholesaler") == {"kind0", "kind1", "kind2"}
    assert len(recommended) == 6000 and set(recommended.map(len)) == {5}
    assert recommended["u0"] >= {"kind5999", "kind2"} and not recommended["u0"] & {
        "kind0",
        "kind1",
    }


@pytest.mark.parametrize(
    ("delivered", "days"), [("2024-05-15", 500), ("2022-12-30", -2)]
)
def test_delivery_model_trains_on_long_and_negative_durations(
    spark, tmp_path, delivered, days
):
    orders = [
        ("past", None, None, "2023-01-01", None, None, delivered),
        ("new", None, None, "2024-11-01", None, None, "2024-11-02"),
    ]
    result = delivery_days_model(spark, write_exports(tmp_path, raw_orders=orders))
    assert to_sorted_tuples(result) == [("new", 1.0, pytest.approx(days))]


def test_demand_forecast_beats_seasonal_naive_baseline(results, sales):
    result = results[category_demand_forecast]
    units = sales.groupby([CATEGORY, "day"]).size()
    days = pd.to_datetime(result.sales_date)
    last_week = CUTOFF_TIMESTAMP + pd.to_timedelta(
        (days - CUTOFF_TIMESTAMP).dt.days % 7 - 7, unit="D"
    )
    assert list(result.actual_units) == [
        units.get(key, 0) for key in zip(result[CATEGORY], days)
    ]
    baseline = [units.get(key, 0) for key in zip(result[CATEGORY], last_week)]
    total_abs_error = (result.actual_units - result.forecast_units).abs().sum()
    assert total_abs_error <= 0.85 * (result.actual_units - baseline).abs().sum()


def generate_shop_with_future_data(output_dir, variant):
    """Write synthetic exports in which only the data from the training cutoff on depends on ``variant``."""
    orders, items, reviews = [], [], []
    for i in range(120):
        purchased_at = TRAINING_CUTOFF + timedelta(days=3 * i - 300)
        row_seed = i * variant if purchased_at >= TRAINING_CUTOFF else i
        delivered_at = purchased_at + timedelta(days=1 + row_seed % 2)
        orders.append(
            (
                f"o{i}",
                f"c{i % 50}",
                None,
                str(purchased_at),
                None,
                None,
                str(delivered_at),
            )
        )
        items.append((f"o{i}", "1", f"p{row_seed % 7}"))
        reviews.append(
            (
                f"r{i}",
                None,
                str(1 + row_seed % 5),
                f"word{i % 4}",
                None,
                str(purchased_at),
            )
        )
    orders.append(("extra", f"c{30 + variant}", None, str(TRAINING_CUTOFF)))
    return write_exports(
        output_dir,
        raw_orders=orders,
        raw_order_items=items,
        raw_reviews=reviews,
        raw_customers=[(f"c{i}", f"u{i}") for i in range(50)],
        raw_products=[(f"p{i}", f"category{i}") for i in range(7)],
    )


@pytest.mark.parametrize(
    "model",
    [
        model
        for model in MODEL_OUTPUTS
        if model not in (customer_clusters, missing_category_model)
    ],
)
def test_post_cutoff_data_does_not_leak_into_predictions(spark, tmp_path, model):
    prediction_col, key_cols = MODEL_OUTPUTS[model]
    data_dirs = [
        generate_shop_with_future_data(tmp_path / f"shop{variant}", variant)
        for variant in (1, 2)
    ]
    first_df, second_df = map_concurrently(
        spark, lambda data_dir: model(spark, data_dir), data_dirs
    )
    assert not first_df.isEmpty()
    assert_same_rows(
        first_df.select(*key_cols, prediction_col),
        second_df.select(*key_cols, prediction_col),
    )
