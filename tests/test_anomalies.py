"""Test anomaly detection for delivery volumes, IDs and prices on small, hand-written datasets."""

from datetime import timedelta

from tests.support import to_multiset, dataset
from tillhouse.operators.anomalies import (
    check_delivery_volumes,
    find_malformed_ids,
    find_overpriced_items,
)
from tillhouse.sources.datasets import APRIL


def test_flags_missing_low_and_high_volume_deliveries(spark):
    daily_counts = {**dict.fromkeys(range(21), 10), 8: 0, 9: 3, 10: 20}
    rows = [
        (APRIL + timedelta(days=day),)
        for day, count in daily_counts.items()
        for _ in range(count)
    ]
    result = check_delivery_volumes(spark.createDataFrame(rows, "d date")).collect()
    anomalies = {
        (row.d - APRIL).days: row.verdict for row in result if row.verdict != "normal"
    }
    assert len(result) == 21 and anomalies == {8: "missing", 9: "low", 10: "high"}


def test_only_unknown_ids_with_normalized_match_are_repairable(spark):
    receipts = [
        (customer, [(1, "p1 "), (1, "P2")], None, APRIL)
        for customer in ("c1", "c2", "c3", "C1", None)
    ]
    customers = dataset(
        spark,
        "customers",
        [(customer, "1", APRIL) for customer in ("C1", "C1", "C2", "c2")],
    )
    products = dataset(spark, "products", [("P1", None, None, APRIL)])
    actual = find_malformed_ids(
        dataset(spark, "receipts", receipts), customers, products
    )
    assert to_multiset(actual) == to_multiset(
        [("customer_id", "c1", "C1", 2), ("product_id", "p1 ", "P1", 5)]
    )


def test_price_outlier_detection_requires_minimum_sales(spark):
    prices_by_product = {
        "often": [*[100] * 8, 1999, 2000, -9000, None],
        "seldom": [100, 100, 9000],
        None: [*[1] * 10, 9000],
    }
    rows = [
        (product, price)
        for product, prices in prices_by_product.items()
        for price in prices
    ]
    items = spark.createDataFrame(rows, "product_id string, price int")
    assert to_multiset(find_overpriced_items(items)) == to_multiset(
        [("often", 2000, 100)]
    )
