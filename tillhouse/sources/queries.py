"""Ingestion and file validation queries over the archives in a data directory; see ``sources.datasets``."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from tillhouse.sources.archive import (
    strip_byte_order_mark,
    restore_to_scratch_folder,
    encode_archive_path,
)
from tillhouse.sources.datasets import read_archives, read_dataset
from tillhouse.sources.feeds import (
    CSV_FILE_PATTERN,
    CUSTOMER_COLUMNS,
    JSON_FILE_PATTERN,
    PRODUCT_COLUMNS,
    receipt_schema,
    with_numeric_prices,
)
from tillhouse.storage import scratch_folder
from tillhouse.tables.exports import export, load

APRIL_AND_RETRIES_PATTERN = r"(d=2023-04-[0-9]{2}|retry)/[^/]*[.]json$"


def _read_archived_lines(
    spark: SparkSession, data_dir: str, name: str, extension: str
) -> DataFrame:
    return strip_byte_order_mark(
        read_dataset(spark, data_dir, name).filter(col("path").endswith(extension))
    )


def _audit_csv_feeds(
    spark: SparkSession,
    data_dir: str,
    audit: Callable[[DataFrame, Sequence[str]], DataFrame],
) -> DataFrame:
    customers = audit(
        _read_archived_lines(spark, data_dir, "customer_files", ".csv"),
        CUSTOMER_COLUMNS,
    )
    products = audit(
        _read_archived_lines(spark, data_dir, "product_files", ".csv"), PRODUCT_COLUMNS
    )
    return customers.select(lit("customers").alias("feed"), "*").union(
        products.select(lit("products"), "*")
    )
