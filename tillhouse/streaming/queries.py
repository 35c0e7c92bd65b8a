"""Run the streaming loads against a data folder; see ``sources.datasets``.

Input arrives in deliveries that each cover whole months. After each delivery, the stream processes the new
data and stops, so every subsequent delivery is handled by a stream that has resumed from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.archive import restore_files
from tillhouse.sources.datasets import (
    APRIL,
    MAY,
    MAY_PARTITION_PREFIX,
    read_dataset,
    split_archive,
    split_deliveries,
)
from tillhouse.storage import scratch_folder
from tillhouse.streaming import loads
from tillhouse.tables.versioned import VersionedTable


def _create_table_and_checkpoint(
    spark: SparkSession, name: str
) -> tuple[VersionedTable, str]:
    base_dir = scratch_folder(spark, "stream")
    return VersionedTable(spark, f"{base_dir}/{name}"), f"{base_dir}/checkpoint"


def _stream_after_each_delivery(
    spark: SparkSession, data_dir: str
) -> Iterator[DataFrame]:
    landing_dir = scratch_folder(spark, "landing")
    receipts = read_dataset(spark, data_dir, "receipts")
    for index, delivery in enumerate(split_deliveries(receipts, APRIL, MAY)):
        delivery.write.parquet(f"{landing_dir}/delivery-{index}")
        yield loads.read_parquet_receipt_stream(spark, landing_dir, receipts.schema)


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each receipt file exactly once and return the appended items."""
    landing_dir = scratch_folder(spark, "landing")
    table, checkpoint = _create_table_and_checkpoint(spark, "transactions")
    for delivery in split_archive(
        read_dataset(spark, data_dir, "receipt_files"), MAY_PARTITION_PREFIX
    ):
        restore_files(delivery, landing_dir)
        loads.append_items(
            loads.read_json_receipt_stream(spark, landing_dir), table, checkpoint
        ).awaitTermination()
    return table.load()


def stream_merge_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items of all distinct receipts, ignoring redelivered duplicates."""
    table, checkpoint = _create_table_and_checkpoint(spark, "transactions")
    for receipts in _stream_after_each_delivery(spark, data_dir):
        loads.merge_receipts(receipts, table, checkpoint).awaitTermination()
    return table.load().drop(loads.RECEIPT_KEY)


def stream_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item counts and revenue per purchase date and category after streaming all deliveries."""
    products = read_dataset(spark, data_dir, "products")
    totals_table, checkpoint = _create_table_and_checkpoint(spark, "category_revenue")
    for receipts in _stream_after_each_delivery(spark, data_dir):
        loads.track_category_revenue(
            receipts, products, totals_table, checkpoint
        ).awaitTermination()
    return totals_table.load()
