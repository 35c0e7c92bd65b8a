"""Test pair counts, frequent itemsets and connected components against brute-force results."""

import random
from collections import Counter
from datetime import date
from itertools import combinations

import pytest
from pyspark.sql.functions import col, format_string, lit, sequence, transform

from tests.support import to_multiset, dataset
from tillhouse.operators.components import connected_components
from tillhouse.operators.cooccurrence import count_pairs
from tillhouse.reports import baskets as basket_reports


def random_baskets(seed, count, products, longest):
    rng = random.Random(seed)
    product_ids = [f"P{i}" for i in range(products)]
    baskets = [
        sorted(rng.sample(product_ids, rng.randint(1, longest))) for _ in range(count)
    ]
    return baskets + rng.choices(baskets, k=count // 2)


@pytest.mark.parametrize("threshold", [1, 2, 5, 8])
@pytest.mark.parametrize("short_basket", [0, 8, 100])
def test_pair_counts_are_exact_for_any_short_basket_cutoff(
    spark, threshold, short_basket
):
    baskets = random_baskets(threshold, count=40, products=40, longest=22)
    counts = Counter(pair for basket in baskets for pair in combinations(basket, 2))
    baskets_df = spark.createDataFrame(
        [(basket,) for basket in baskets], "products array<string>"
    )
    expected = [(*pair, count) for pair, count in counts.items() if count >= threshold]
    assert expected and to_multiset(
        count_pairs(baskets_df, threshold, short_basket, tile_side=5)
    ) == to_multiset(expected)


def test_large_baskets_are_counted_without_enumerating_all_pairs(spark):
    """Enumerating all pairs in the four large baskets would produce 20 billion rows."""
    product_ids = transform(
        sequence(lit(0), col("last")), lambda i: format_string("P%06d", i)
    )
    lengths = spark.createDataFrame(
        [(100_000,), (100_001,), (100_002,), (100_002,), (1,)], "last int"
    )
    assert to_multiset(
        count_pairs(lengths.select(product_ids.alias("products")), 5)
    ) == to_multiset([("P000000", "P000001", 5)])


@pytest.mark.parametrize("listed_products", [0, 100])
def test_finds_frequent_itemsets_of_all_sizes(spark, monkeypatch, listed_products):
    monkeypatch.setattr(basket_reports, "MAX_LISTED_PRODUCTS", listed_products)
    baskets = [*random_baskets(3, count=40, products=10, longest=7), ["rare"]]
    counts = Counter(
        itemset
        for basket in baskets
        for size in range(2, 8)
        for itemset in combinations(basket, size)
    )
    expected = [
        (itemset, len(itemset), count)
        for itemset, count in counts.items()
        if count >= 4
    ]
    receipts = [
        (None, [(1, product) for product in basket * 2], None, date(2023, 3, 1))
        for basket in baskets
    ]
    assert max(size for _, size, _ in expected) >= 5
    assert to_multiset(
        basket_reports.find_frequent_itemsets(
            dataset(spark, "receipts", receipts), min_baskets=4
        )
    ) == to_multiset(expected)


def test_connected_components_of_chain_star_and_cycles(spark):
    chain = random.Random(1).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((1999, leaf) for leaf in range(1000, 1100)),
        (5000, 5001),
        (5001, 5000),
        (7, 7),
    ]
    nodes_by_root = {0: range(1, 300), 1000: [*range(1001, 1100), 1999], 5000: [5001]}
    expected = [(node, root) for root, nodes in nodes_by_root.items() for node in nodes]
    assert to_multiset(
        connected_components(spark.createDataFrame(edges, "a int, b int"))
    ) == to_multiset(expected)
