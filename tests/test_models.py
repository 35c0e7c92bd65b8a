"""Test each model's output structure on any dataset and its accuracy on holdout data."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.support import to_multiset, dataset, duckdb_rows
from tillhouse.models import queries
from tillhouse.models.categories import suggest_categories
from tillhouse.models.demand import forecast_demand
from tillhouse.models.queries import HOLDOUT_START
from tillhouse.models.recommendations import recommend_products
from tillhouse.models.repeat_purchase import predict_repeat_purchases
from tillhouse.models.segments import FEATURE_COLUMNS, segment_customers
from tillhouse.operators.duckdb_sql import DELIVERED_ITEMS
from tillhouse.sources.datasets import APRIL, MAY, read_feeds


def split_items_at_holdout(data_dir):
    sql = f"SELECT customer_id, product_id, d FROM ({DELIVERED_ITEMS}) WHERE product_id IS NOT NULL"
    items = duckdb_rows(sql, data_dir)
    return [item for item in items if item[2] < HOLDOUT_START], [
        item for item in items if item[2] >= HOLDOUT_START
    ]


def test_category_predictions_beat_majority_class_baseline(spark, data_dir):
    earliest_products_sql = """
        SELECT product_id, product_description, nullif(lower(trim(product_category)), ''), d FROM products
        WHERE product_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY d, product_category, product_description) = 1"""
    products = duckdb_rows(earliest_products_sql, data_dir)
    train_label_counts = Counter(
        label for _, _, label, day in products if label and day < MAY
    )
    test_set = {
        product: (text or "", label)
        for product, text, label, day in products
        if not (label and day < MAY)
    }
    predictions = queries.predict_product_categories(spark, data_dir).collect()

    assert sorted(product for product, _ in predictions) == sorted(test_set)
    assert {predicted for _, predicted in predictions} <= train_label_counts.keys()
    text_prediction_pairs = {
        (test_set[product][0], predicted) for product, predicted in predictions
    }
    assert len(text_prediction_pairs) == len({text for text, _ in test_set.values()})
    labeled = [
        (predicted, test_set[product][1])
        for product, predicted in predictions
        if test_set[product][1]
    ]
    if len(labeled) >= 50:
        baseline = np.mean(
            [label == train_label_counts.most_common(1)[0][0] for _, label in labeled]
        )
        assert (
            np.mean([predicted == label for predicted, label in labeled])
            >= baseline + 0.15
        )


def test_suggested_category_is_null_without_training_data(spark):
    products = dataset(
        spark, "products", [("P1", "tea", " ", APRIL), ("P2", "tea", "pantry", MAY)]
    )
    assert to_multiset(suggest_categories(products, MAY)) == to_multiset(
        [("P1", None), ("P2", None)]
    )


def test_recommendations_are_complete_and_beat_popularity_baseline(spark, data_dir):
    train_purchases = defaultdict(set)
    holdout_purchases = defaultdict(set)
    for purchases, items in zip(
        (train_purchases, holdout_purchases), split_items_at_holdout(data_dir)
    ):
        for customer, product, _ in items:
            if customer is not None:
                purchases[customer].add(product)
    buyer_counts = Counter(
        product for products in train_purchases.values() for product in products
    )
    popular_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    recommendations = defaultdict(list)
    for row in sorted(queries.product_recommendations(spark, data_dir).collect()):
        recommendations[row.customer_id].append(row)

    assert recommendations.keys() <= train_purchases.keys()
    hits = baseline_hits = 0
    for customer in train_purchases:
        rows = recommendations[customer]
        candidates = [
            product
            for product in popular_products
            if product not in train_purchases[customer]
        ]
        recommended = {row.product_id for row in rows}
        scores = [row.score for row in rows]
        assert [row.place for row in rows] == list(
            range(1, min(10, len(candidates)) + 1)
        )
        assert len(recommended) == len(rows) and recommended <= set(candidates)
        assert all(map(math.isfinite, scores)) and scores == sorted(
            scores, reverse=True
        )
        hits += bool(recommended & holdout_purchases[customer])
        baseline_hits += bool(set(candidates[:10]) & holdout_purchases[customer])
    if len(train_purchases) >= 1000:
        assert hits > baseline_hits


def test_recommendations_are_independent_of_shortlist_size(
    spark, sample_dir, monkeypatch
):
    expected = to_multiset(queries.product_recommendations(spark, sample_dir))
    monkeypatch.setattr("tillhouse.models.recommendations.SHORT_LIST_FACTOR", 1)
    assert to_multiset(queries.product_recommendations(spark, sample_dir)) == expected


def test_segments_have_low_within_cluster_variance(spark, data_dir):
    features_sql = """
        SELECT customer_id, count(*), avg(coalesce(len(basket), 0)), (SELECT max(d) FROM receipts) - max(d)
        FROM receipts WHERE customer_id IS NOT NULL GROUP BY customer_id"""
    rows = queries.customer_segments(spark, data_dir).collect()
    assert to_multiset(row[:-1] for row in rows) == to_multiset(
        duckdb_rows(features_sql, data_dir)
    )
    if len({row[1:-1] for row in rows}) >= 100:
        features = np.log1p([[row[name] for name in FEATURE_COLUMNS] for row in rows])
        features = (features - features.mean(axis=0)) / features.std(axis=0)
        segments = np.array([row.segment for row in rows])
        assert set(segments) == set(range(5))
        centroids = np.array(
            [features[segments == segment].mean(axis=0) for segment in range(5)]
        )
        distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
        assert np.mean(distances.argmin(axis=1) == segments) >= 0.95
        assert ((features - centroids[segments]) ** 2).sum() <= 0.45 * (
            features**2
        ).sum()


def test_customers_with_identical_features_share_a_segment(spark):
    receipts = dataset(
        spark,
        "receipts",
        [(f"C{number}", [(1, "P1")] * 3, None, APRIL) for number in range(7)],
    )
    assert to_multiset(segment_customers(receipts).select("segment")) == {(0,): 7}


def test_repeat_purchase_model_beats_best_constant_baseline(spark, data_dir):
    outcomes_sql = f"""
        SELECT customer_id, count(*) FILTER (d < '{HOLDOUT_START}') AS past, max(d) >= '{HOLDOUT_START}'
        FROM receipts WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING past > 0"""
    ground_truth = sorted(duckdb_rows(outcomes_sql, data_dir))
    rows = sorted(queries.repeat_purchase_model(spark, data_dir).collect())
    assert [row[:2] for row in rows] == [row[:2] for row in ground_truth]
    assert all(0 <= row.probability <= 1 for row in rows)
    if len(rows) >= 1000:
        labels = np.array([row[2] for row in ground_truth], dtype=float)
        assert (
            np.mean((labels - [row.probability for row in rows]) ** 2)
            <= 0.85 * labels.var()
        )


def test_repeat_purchase_probability_defaults_to_half_without_training_data(spark):
    receipts = dataset(spark, "receipts", [("C1", None, None, date(2023, 4, 30))])
    assert to_multiset(
        predict_repeat_purchases(receipts, dataset(spark, "customers", []), MAY)
    ) == to_multiset([("C1", 1, 0.5)])


def test_demand_forecasts_beat_last_week_baseline(spark, data_dir):
    train_items, holdout_items = split_items_at_holdout(data_dir)
    products = {product for _, product, _ in train_items}
    week = timedelta(weeks=1)
    weekly_sales = Counter(
        (product, day - (day - HOLDOUT_START) % week)
        for _, product, day in train_items + holdout_items
    )
    rows = queries.product_demand_forecast(spark, data_dir).collect()
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        (
            product,
            HOLDOUT_START + weeks_ahead * week,
            weekly_sales[product, HOLDOUT_START - week],
        )
        for product in products
        for weeks_ahead in (0, 1)
    )
    assert all(0 <= row.forecast_items < math.inf for row in rows)
    if len(products) >= 500:
        error = sum(abs(row.forecast_items - weekly_sales[row[:2]]) for row in rows)
        assert error <= 0.95 * sum(
            abs(row.last_week_items - weekly_sales[row[:2]]) for row in rows
        )


@pytest.mark.parametrize(
    "model", [forecast_demand, recommend_products, predict_repeat_purchases]
)
def test_holdout_data_does_not_leak_into_predictions(spark, awkward_dir, model):
    feeds = read_feeds(spark, awkward_dir)[
        : 2 if model is predict_repeat_purchases else 1
    ]
    train_feeds = [
        feed.filter(col("d") < HOLDOUT_START).repartition(3) for feed in feeds
    ]
    assert to_multiset(model(*feeds, HOLDOUT_START)) == to_multiset(
        model(*train_feeds, HOLDOUT_START)
    )
