"""Cleaning, validation and profiling queries over a data directory; see ``sources.datasets``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import anomalies, backfill, clean, dimensions, profile, quality
from tillhouse.sources.datasets import read_dataset, read_feeds
from tillhouse.storage import scratch_folder

CANDIDATE_KEYS = {
    "time": ["date_of_purchase"],
    "customer_time": ["customer_id", "date_of_purchase"],
    "customer_time_product": ["customer_id", "date_of_purchase", "product_id"],
}


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per item bought."""
    return clean.clean_transactions(read_dataset(spark, data_dir, "receipts"))


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all customer records with the loyalty score cast to an integer."""
    return clean.clean_customers(read_dataset(spark, data_dir, "customers"))


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all product records in the products table's schema."""
    return clean.clean_products(read_dataset(spark, data_dir, "products"))


def cleaning_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count receipts dropped and values nulled by cleaning, per delivery day."""
    return quality.count_cleaning_losses(read_dataset(spark, data_dir, "receipts"))


def quarantine_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and invalid items separately, and return the invalid ones with their failure reasons."""
    validated_df = quality.validate_items(*read_feeds(spark, data_dir))
    _, quarantined_df = quality.write_validated(
        validated_df, f"{scratch_folder(spark, 'validated')}/items"
    )
    return quarantined_df


def dedupe_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated receipts with their first and last delivery day and arrival count."""
    return quality.deduplicate_receipts(read_dataset(spark, data_dir, "receipts"))


def delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lag from purchase to receipt delivery, which determines the lookback window a load needs."""
    return quality.compute_delivery_lags(read_dataset(spark, data_dir, "receipts"))


def delivery_volume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily receipt counts with the baseline to detect missing, truncated or duplicated deliveries."""
    return anomalies.check_delivery_volumes(read_dataset(spark, data_dir, "receipts"))


def repairable_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unknown customer and product IDs that match a known ID after trimming and normalizing case."""
    return anomalies.find_malformed_ids(*read_feeds(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items sold for at least 20 times their product's most common price, likely data entry errors."""
    return anomalies.find_overpriced_items(clean_transactions(spark, data_dir))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count, distinct count and range of each column of the cleaned items."""
    return profile.describe_columns(clean_transactions(spark, data_dir))


def merge_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the uniqueness and completeness of the three candidate merge keys for items."""
    items = clean.clean_transactions(
        read_dataset(spark, data_dir, "receipts"), keep=["d"]
    )
    return profile.describe_keys(items, CANDIDATE_KEYS)


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers, products and purchase timestamps with at least 1% of the items, which would skew a join."""
    return profile.find_hot_keys(
        clean_transactions(spark, data_dir),
        ["customer_id", "product_id", "date_of_purchase"],
    )


def merge_skipped_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items skipped by daily merges on purchase timestamp, classified as harmless resends or lost purchases."""
    return backfill.find_skipped_items(read_dataset(spark, data_dir, "receipts"))


def merge_ignored_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose stored loyalty score is stale because merges are insert-only."""
    return dimensions.find_stale_scores(read_dataset(spark, data_dir, "customers"))


def loyalty_score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's loyalty score history with validity periods (SCD Type 2)."""
    return dimensions.build_score_history(read_dataset(spark, data_dir, "customers"))
