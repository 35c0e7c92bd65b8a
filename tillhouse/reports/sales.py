"""Sales reports by product and category. Each product's category comes from its earliest record."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count, desc, lit, percentile_approx, row_number

from tillhouse.functions.measures import (
    basket_size,
    combined_totals,
    item_totals,
    total,
)
from tillhouse.operators.clean import clean_transactions, with_integer_score
from tillhouse.operators.dimensions import get_first_categories, get_first_scores
from tillhouse.operators.grouping import repartition_by_keys, split_hot_keys
from tillhouse.operators.lookup import (
    find_hot_key_hashes,
    join_lookup,
    join_size_aware_lookup,
)
from tillhouse.session import fits_broadcast, shuffle_partitions
from tillhouse.tables.catalog import register_views

# The sketch's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000

# Spark SQL. The join keys are non-null, so <=> is equivalent to =, but it forces a separate shuffle per join.
# AQE needs that shuffle to split a skewed key, such as a shared walk-in customer ID, across tasks.
# Customer IDs matching {is_hot} are also salted by product into :ways buckets.
_PURCHASE_COUNTS_SQL = """
    WITH purchases AS (
        SELECT customer_id, product_id, count(*) AS purchase_count,
               IF({is_hot}, pmod(hash(product_id), :ways), 0) AS salt
        FROM transactions
        WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
        GROUP BY customer_id, product_id
    ), scores AS (
        SELECT customer_id, max(struct(-unix_date(d), loyalty_score)).loyalty_score AS loyalty_score,
               explode(sequence(0, IF({is_hot}, :ways - 1, 0))) AS salt
        FROM customers
        GROUP BY customer_id
    ), categories AS (
        SELECT product_id,
               min(struct(d, product_category IS NULL, product_category)).product_category AS product_category
        FROM products
        GROUP BY product_id
    )
    SELECT purchases.customer_id, purchases.product_id, loyalty_score, product_category, purchase_count
    FROM purchases
    LEFT JOIN scores ON purchases.customer_id <=> scores.customer_id AND purchases.salt = scores.salt
    LEFT JOIN categories ON purchases.product_id <=> categories.product_id
"""


def _with_category(
    items: DataFrame, receipts: DataFrame, products: DataFrame
) -> DataFrame:
    """Add ``product_category`` to items derived from ``receipts``; null for a null or unmatched product ID."""
    hot_product_hashes = find_hot_key_hashes(
        clean_transactions(receipts), ["product_id"]
    )
    return join_size_aware_lookup(
        items, get_first_categories(products), ["product_id"], hot=hot_product_hashes
    )


def enrich_items(
    receipts: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return all cleaned items enriched with ``loyalty_score`` and ``product_category``."""
    hot_customer_hashes = find_hot_key_hashes(receipts, ["customer_id"])
    # Join scores before exploding the baskets, while there is still one row per receipt.
    scored_receipts = join_size_aware_lookup(
        receipts, get_first_scores(customers), ["customer_id"], hot=hot_customer_hashes
    )
    return _with_category(
        clean_transactions(scored_receipts, ["loyalty_score"]), receipts, products
    )


def count_purchases(
    receipts: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Count purchases per customer and product, with score and category. Registers the three input views."""
    register_views(
        {
            "transactions": clean_transactions(receipts),
            "customers": with_integer_score(customers),
            "products": products,
        }
    )
    spark = receipts.sparkSession
    hot_hashes = (
        []
        if fits_broadcast(customers)
        else [
            row.hash for row in find_hot_key_hashes(receipts, ["customer_id"]).collect()
        ]
    )
    # Inline the hashes: Spark rejects a list parameter mixing 32-bit and 64-bit integers, and null's hash fits 32 bits.
    is_hot = (
        f"xxhash64(customer_id) IN ({', '.join(f'{value}L' for value in hot_hashes)})"
        if hot_hashes
        else "false"
    )
    return spark.sql(
        _PURCHASE_COUNTS_SQL.format(is_hot=is_hot), {"ways": shuffle_partitions(spark)}
    )


def compute_revenue_rollup(receipts: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate items, distinct buyers and revenue at three grains: ``day`` and category, ``category``, and ``total``.

    Distinct buyer counts are not additive, so each grain keeps one row per buyer until the final count. Each grain
    is derived from the previous one, in bounded-size partitions keyed by customer. Only items with
    hot customer IDs are pre-aggregated before the shuffle.
    """

    def aggregate_by_buyer(
        dfs: list[DataFrame], keys: list[str], measures: list[Column]
    ) -> list[DataFrame]:
        return [df.groupBy(*keys, "customer_id").agg(*measures) for df in dfs]

    def summarize_grain(dfs: list[DataFrame], keys: list[str], grain: str) -> DataFrame:
        combined_df = reduce(DataFrame.union, dfs)
        buyer_count = count("customer_id").alias("buyers")
        return combined_df.groupBy(*keys).agg(
            lit(grain).alias("grain"), buyer_count, *combined_totals()
        )

    day_keys = ["date", "product_category"]
    category_keys = ["product_category"]
    (item_count,) = receipts.agg(total(basket_size())).first()
    receipt_splits = split_hot_keys(receipts, ["customer_id"])
    regular_items, hot_items = (
        _with_category(clean_transactions(df), df, products) for df in receipt_splits
    )
    by_day = aggregate_by_buyer(
        [repartition_by_keys(regular_items, ["customer_id"], item_count), hot_items],
        day_keys,
        item_totals(),
    )
    by_category = aggregate_by_buyer(by_day, category_keys, combined_totals())
    overall = aggregate_by_buyer(by_category, [], combined_totals())
    return (
        summarize_grain(by_day, day_keys, "day")
        .unionByName(
            summarize_grain(by_category, category_keys, "category"),
            allowMissingColumns=True,
        )
        .unionByName(summarize_grain(overall, [], "total"), allowMissingColumns=True)
        .select("grain", *day_keys, "item_count", "buyers", "revenue")
    )


def rank_best_sellers(
    receipts: DataFrame, products: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` products by revenue in each category. Each task emits only its local top N."""
    items = clean_transactions(receipts).filter(col("product_id").isNotNull())
    rank_window = Window.partitionBy("product_category").orderBy(
        desc("revenue"), "product_id"
    )
    return (
        join_lookup(
            items.groupBy("product_id").agg(*item_totals()),
            get_first_categories(products),
            ["product_id"],
        )
        .select(
            "product_category",
            row_number().over(rank_window).alias("place"),
            "product_id",
            "item_count",
            "revenue",
        )
        .filter(col("place") <= top_n)
    )


def estimate_price_quantiles(receipts: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile price per category using mergeable sketches."""
    percentiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = percentile_approx(
        "price", list(percentiles.values()), QUANTILE_ACCURACY
    )
    return (
        _with_category(
            clean_transactions(receipts).filter(col("price").isNotNull()),
            receipts,
            products,
        )
        .groupBy("product_category")
        .agg(count("*").alias("item_count"), quantiles.alias("prices"))
        .withColumns(
            {name: col("prices")[index] for index, name in enumerate(percentiles)}
        )
        .drop("prices")
    )
