"""Report queries over a data directory; see ``sources.datasets`` for the input datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.reports import baskets, customers, sales
from tillhouse.sources.datasets import read_dataset, read_feeds
from tillhouse.storage import scratch_folder
from tillhouse.tables.versioned import VersionedTable


def _read_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "receipts")


def enriched_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a denormalized table of items with loyalty score and product category."""
    table = VersionedTable(spark, f"{scratch_folder(spark, 'reports')}/enriched_items")
    table.replace(sales.enrich_items(*read_feeds(spark, data_dir)))
    return table.load()


def customer_product_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases per customer and product."""
    return sales.count_purchases(*read_feeds(spark, data_dir))


def category_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate items, buyers and revenue by date and category, by category, and overall."""
    return sales.compute_revenue_rollup(
        _read_receipts(spark, data_dir), read_dataset(spark, data_dir, "products")
    )


def top_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue in each category."""
    return sales.rank_best_sellers(
        _read_receipts(spark, data_dir), read_dataset(spark, data_dir, "products")
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper price quantiles per category to help detect price entry errors."""
    return sales.estimate_price_quantiles(
        _read_receipts(spark, data_dir), read_dataset(spark, data_dir, "products")
    )


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and spend per customer, including customers with no purchases."""
    return customers.summarize_customers(
        _read_receipts(spark, data_dir), read_dataset(spark, data_dir, "customers")
    )


def revenue_by_loyalty_at_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by each buyer's loyalty score as of the purchase date."""
    return customers.compute_revenue_by_score(
        _read_receipts(spark, data_dir), read_dataset(spark, data_dir, "customers")
    )


def weekly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention in subsequent weeks for each weekly cohort of new buyers."""
    return customers.compute_cohort_retention(_read_receipts(spark, data_dir))


def approx_active_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per day and per 28-day window."""
    return customers.estimate_active_buyers(_read_receipts(spark, data_dir))


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least five baskets, with confidence and lift."""
    return baskets.compute_pair_affinities(_read_receipts(spark, data_dir))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all itemsets that occur in at least 20 baskets and have at least 0.1% support."""
    return baskets.find_frequent_itemsets(_read_receipts(spark, data_dir))


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into connected components based on basket co-occurrence."""
    return baskets.families(_read_receipts(spark, data_dir))
