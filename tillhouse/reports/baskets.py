"""Market basket analysis. A basket is the set of products on a receipt; large baskets are never truncated."""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    size,
    sort_array,
)

from tillhouse.operators.components import connected_components
from tillhouse.operators.cooccurrence import (
    PAIR_COLUMNS,
    count_pairs,
    extract_product_sets,
)
from tillhouse.operators.lookup import find_hot_key_hashes_from_counts, join_lookup
from tillhouse.storage import RollingCheckpoint, materialize, materialize_with_count

# Maximum number of frequent product ids to inline in the query plan, so baskets can be pruned without a shuffle.
MAX_LISTED_PRODUCTS = 20_000


def _count_baskets_per_product(baskets: DataFrame) -> DataFrame:
    basket_items = baskets.select(explode("products").alias("product_id"))
    return basket_items.groupBy("product_id").agg(count("*").alias("baskets"))


def _with_basket_counts(pairs: DataFrame, basket_counts: DataFrame) -> DataFrame:
    hot_key_hashes = find_hot_key_hashes_from_counts(
        basket_counts, ["product_id"], "baskets"
    )
    pairs = join_lookup(
        pairs,
        basket_counts.toDF("product_a", "baskets_a"),
        ["product_a"],
        hot=hot_key_hashes,
    )
    return join_lookup(
        pairs,
        basket_counts.toDF("product_b", "baskets_b"),
        ["product_b"],
        hot=hot_key_hashes,
    )


def compute_pair_affinities(receipts: DataFrame, min_baskets: int = 5) -> DataFrame:
    """Compute confidence and lift for product pairs that co-occur in at least ``min_baskets`` baskets."""
    baskets, total_baskets = materialize_with_count(
        extract_product_sets(receipts), "baskets"
    )
    basket_counts = materialize(_count_baskets_per_product(baskets), "basket-counts")
    pair_count, baskets_a, baskets_b = (
        col(name).cast("double") for name in ("together", "baskets_a", "baskets_b")
    )
    return _with_basket_counts(
        count_pairs(baskets, min_baskets), basket_counts
    ).withColumns(
        {
            "confidence": pair_count / baskets_a,
            "lift": pair_count * total_baskets / (baskets_a * baskets_b),
        }
    )


def families(
    receipts: DataFrame, min_baskets: int = 5, min_jaccard: Fraction = Fraction(1, 20)
) -> DataFrame:
    """Return each product with the minimum product id and size of its family (connected component).

    Two products share an edge if they co-occur in at least ``min_baskets`` baskets and the Jaccard
    similarity of their basket sets is at least ``min_jaccard``.
    """
    baskets = materialize(extract_product_sets(receipts), "baskets")
    basket_counts = materialize(_count_baskets_per_product(baskets), "basket-counts")
    union_count = col("baskets_a") + col("baskets_b") - col("together")
    edges = _with_basket_counts(
        count_pairs(baskets, min_baskets), basket_counts
    ).filter(
        col("together") * min_jaccard.denominator >= union_count * min_jaccard.numerator
    )
    components = connected_components(edges.select(*PAIR_COLUMNS)).toDF(
        "product_id", "family_id"
    )
    family_sizes = components.groupBy("family_id").agg(
        (count("*") + 1).alias("family_size")
    )
    family_id = coalesce("family_id", "product_id").alias("family_id")
    members = basket_counts.join(components, "product_id", "left").select(
        "product_id", family_id
    )
    hot_key_hashes = find_hot_key_hashes_from_counts(
        family_sizes, ["family_id"], "family_size"
    )
    return join_lookup(members, family_sizes, ["family_id"], hot=hot_key_hashes).fillna(
        {"family_size": 1}
    )


def _prune_infrequent_products(baskets: DataFrame, min_count: int) -> DataFrame:
    """Drop infrequent products from baskets. This is only an optimization, skipped if there are too many ids to inline."""
    frequent_rows = (
        _count_baskets_per_product(baskets)
        .filter(col("baskets") >= min_count)
        .take(MAX_LISTED_PRODUCTS + 1)
    )
    if len(frequent_rows) > MAX_LISTED_PRODUCTS:
        return baskets
    frequent_ids = [row.product_id for row in frequent_rows]
    pruned_baskets = baskets.select(
        F.filter("products", lambda product: product.isin(frequent_ids)).alias(
            "products"
        )
    )
    return materialize(pruned_baskets.filter(size("products") > 1), "baskets")


def _extend_itemsets(candidates: DataFrame, adjacency_lists: DataFrame) -> DataFrame:
    """Generate one extended itemset per product in ``rest``.

    The new ``rest`` keeps only the later products that form a frequent pair with the added product.
    """
    extensions = candidates.select(
        "product_ids", "rest", "copies", explode("rest").alias("product_a")
    )
    hot_key_hashes = find_hot_key_hashes_from_counts(
        adjacency_lists, ["product_a"], "pairings"
    )
    return join_lookup(
        extensions, adjacency_lists, ["product_a"], hot=hot_key_hashes
    ).select(
        array_append("product_ids", col("product_a")).alias("product_ids"),
        array_intersect("partners", "rest").alias("rest"),
        "copies",
    )


def _deduplicate_candidates(candidates: DataFrame, min_rest: int) -> DataFrame:
    """Keep candidates with at least ``min_rest`` products left to add and deduplicate them, summing ``copies``."""
    extendable = candidates.filter(size("rest") >= min_rest)
    return extendable.groupBy("product_ids", "rest").agg(
        F.sum("copies").alias("copies")
    )


def _mine_larger_itemsets(
    baskets: DataFrame, pairs: DataFrame, min_count: int
) -> Iterator[DataFrame]:
    """Yield the frequent itemsets of size three, then four, and so on, as ``product_ids`` and ``basket_count``.

    Each row of ``candidates`` is an itemset found in ``copies`` baskets; ``rest`` holds the products in those
    baskets that could extend it.
    """
    # Adjacency lists hold only frequent products, so their length is bounded by mean basket size divided by
    # minimum support, regardless of table size.
    adjacency_lists = pairs.groupBy("product_a").agg(
        sort_array(collect_list("product_b")).alias("partners"),
        F.sum("together").alias("pairings"),
    )
    empty_itemsets = baskets.select(
        array().cast("array<string>").alias("product_ids"),
        col("products").alias("rest"),
        lit(1).alias("copies"),
    )
    singletons = _extend_itemsets(
        _deduplicate_candidates(empty_itemsets, min_rest=3), adjacency_lists
    )
    candidates = _extend_itemsets(
        _deduplicate_candidates(singletons, min_rest=2), adjacency_lists
    )
    checkpoint = RollingCheckpoint(baskets.sparkSession, "sets")
    while True:
        candidates, candidate_count = checkpoint.replace(
            _deduplicate_candidates(candidates, min_rest=1)
        )
        if not candidate_count:
            return
        candidates = _extend_itemsets(candidates, adjacency_lists)
        support_counts = candidates.groupBy("product_ids").agg(
            F.sum("copies").alias("basket_count")
        )
        frequent_itemsets = materialize(
            support_counts.filter(col("basket_count") >= min_count), "frequent"
        )
        yield frequent_itemsets
        hot_key_hashes = find_hot_key_hashes_from_counts(
            frequent_itemsets, ["product_ids"], "basket_count"
        )
        candidates = join_lookup(
            candidates, frequent_itemsets, ["product_ids"], "semi", hot=hot_key_hashes
        )


def find_frequent_itemsets(
    receipts: DataFrame,
    min_baskets: int = 20,
    min_support: Fraction = Fraction(1, 1000),
) -> DataFrame:
    """Find all itemsets of two or more products that meet both the ``min_baskets`` count and ``min_support`` fraction.

    Each pass extends itemsets by one product. Only frequent itemsets are extended, and only with products
    that form a frequent pair with every member, so large baskets are pruned early.
    """
    baskets, total_baskets = materialize_with_count(
        extract_product_sets(receipts), "baskets"
    )
    min_count = max(min_baskets, math.ceil(total_baskets * min_support))
    baskets = _prune_infrequent_products(baskets, min_count)
    pairs = materialize(count_pairs(baskets, min_count), "pairs")
    pair_itemsets = pairs.select(
        array(*PAIR_COLUMNS).alias("product_ids"), col("together").alias("basket_count")
    )
    itemsets = reduce(
        DataFrame.union, _mine_larger_itemsets(baskets, pairs, min_count), pair_itemsets
    )
    return itemsets.select(
        "product_ids", size("product_ids").alias("set_size"), "basket_count"
    )
