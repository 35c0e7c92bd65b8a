"""The six Parquet datasets that the built-in queries read from a data directory.

``receipts``, ``customers`` and ``products`` hold parsed but uncleaned records, each with its delivery
date ``d``. ``receipt_files``, ``customer_files`` and ``product_files`` are archives of raw files.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

_ARCHIVE_SCHEMA = "path string, line_no bigint, line string"
SCHEMAS = {
    "receipts": (
        "customer_id string, basket array<struct<price:bigint,product_id:string>>, date_of_purchase string, d date"
    ),
    "customers": "customer_id string, loyalty_score string, d date",
    "products": "product_id string, product_description string, product_category string, d date",
    "receipt_files": _ARCHIVE_SCHEMA,
    "customer_files": _ARCHIVE_SCHEMA,
    "product_files": _ARCHIVE_SCHEMA,
}

# Incremental load queries split records at these cutoff dates, and file paths by this partition prefix.
APRIL = date(2023, 4, 1)
MAY = date(2023, 5, 1)
MAY_PARTITION_PREFIX = f"d={MAY:%Y-%m}"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset with its declared schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_feeds(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the receipts, customers and products datasets, in that order."""
    return [
        read_dataset(spark, data_dir, name)
        for name in ("receipts", "customers", "products")
    ]


def read_archives(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the receipt, customer and product file archives, in that order."""
    return [
        read_dataset(spark, data_dir, name)
        for name in ("receipt_files", "customer_files", "product_files")
    ]


def split_deliveries(df: DataFrame, *cutoffs: date) -> list[DataFrame]:
    """Split rows by delivery date: before the first cutoff, between consecutive cutoffs, and on or after the last."""
    delivery_date = col("d")
    middle_splits = [
        df.filter((delivery_date >= start) & (delivery_date < end))
        for start, end in zip(cutoffs, cutoffs[1:])
    ]
    return [
        df.filter(delivery_date < cutoffs[0]),
        *middle_splits,
        df.filter(delivery_date >= cutoffs[-1]),
    ]


def split_archive(
    archive: DataFrame, path_substring: str
) -> tuple[DataFrame, DataFrame]:
    """Split an archive into (non-matching, matching) files by whether the path contains ``path_substring``."""
    is_match = col("path").contains(path_substring)
    return archive.filter(~is_match), archive.filter(is_match)
