"""Streaming ingestion from a landing folder into versioned tables.

Spark may replay a micro-batch after a failure. Every write is tagged with its stream ID and batch number,
and tables skip batches they have already committed, which gives exactly-once semantics. All state is stored
in the tables, so no watermark is needed and late receipts are never dropped. Each stream periodically
compacts and vacuums its table between batches, so maintenance cannot conflict with the stream's own commits.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import base64, col, concat_ws, sha2, struct, to_json, unhex
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillhouse import storage
from tillhouse.functions.casts import text_to_date
from tillhouse.functions.measures import combined_totals, item_totals
from tillhouse.operators.clean import clean_transactions
from tillhouse.operators.dimensions import get_first_categories
from tillhouse.operators.lookup import join_lookup
from tillhouse.operators.quality import RECEIPT_DEDUP_COLUMNS
from tillhouse.sources.feeds import JSON_FILE_PATTERN, receipt_schema
from tillhouse.sources.json_lines import parse_json
from tillhouse.sources.lines import file_stream_options, stream_lines
from tillhouse.tables.commits import BatchId
from tillhouse.tables.maintenance import RETENTION_HOURS, compact, vacuum
from tillhouse.tables.summaries import merge_partial_totals
from tillhouse.tables.versioned import VersionedTable

logger = logging.getLogger(__name__)

# The streams in this module produce the same rows regardless of how files are split into batches.
FILES_PER_BATCH = 10_000
BATCHES_BETWEEN_UPKEEP = 50
RECEIPT_KEY = "receipt_key"


def read_json_receipt_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream receipts from JSON Lines files in ``folder`` and its subfolders."""
    return parse_json(
        stream_lines(spark, folder, JSON_FILE_PATTERN, files_per_batch),
        schema or receipt_schema(),
    )


def read_parquet_receipt_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream decoded receipts from Parquet files in ``folder`` and its subfolders."""
    reader = spark.readStream.schema(schema).options(
        **file_stream_options(files_per_batch)
    )
    return reader.parquet(storage.escape_glob(folder))


def write_batches(
    stream_df: DataFrame,
    write_fn: Callable[[DataFrame, BatchId], object],
    table: VersionedTable,
    checkpoint: str,
    interval: str | None,
    retention_hours: float = RETENTION_HOURS,
) -> StreamingQuery:
    """Write a micro-batch to ``table`` every ``interval``. With no interval, process all available data and stop."""

    def write_batch(batch_df: DataFrame, batch_number: int) -> None:
        # The stream ID is scoped to the checkpoint, so it resets together with the batch numbers.
        stream_id = json.loads(
            storage.read_text(batch_df.sparkSession, f"{checkpoint}/metadata")
        )["id"]
        write_fn(batch_df, BatchId(f"stream-{stream_id}", batch_number))
        if (batch_number + 1) % BATCHES_BETWEEN_UPKEEP == 0:
            compact(table)
            for folder in vacuum(table, retention_hours).left_for_operator:
                logger.warning("%s has expired and can be removed", folder)

    writer = stream_df.writeStream.foreachBatch(write_batch).option(
        "checkpointLocation", checkpoint
    )
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    ).start()


def append_items(
    receipts: DataFrame,
    table: VersionedTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append the cleaned items of every incoming receipt to ``table``."""
    items = clean_transactions(receipts)
    table.create_if_absent(items.schema)
    return write_batches(items, table.append, table, checkpoint, interval)


def _build_keyed_items(receipts: DataFrame) -> DataFrame:
    receipt_json = to_json(
        struct(*RECEIPT_DEDUP_COLUMNS), {"ignoreNullFields": "false"}
    )
    key = concat_ws(
        " ",
        text_to_date(col("date_of_purchase")),
        base64(unhex(sha2(receipt_json, 256))),
    )
    return clean_transactions(
        receipts.select(*RECEIPT_DEDUP_COLUMNS).distinct().withColumn(RECEIPT_KEY, key),
        [RECEIPT_KEY],
    )


def merge_receipts(
    receipts: DataFrame,
    table: VersionedTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Deduplicate receipts and merge their items into ``table``, regardless of how late duplicates arrive.

    The merge key is a SHA-256 hash of the whole receipt. Unlike the purchase timestamp, it is non-null and unique
    to each distinct receipt. It is prefixed with the purchase date, so a batch only scans the files for its dates.
    """

    def merge_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        table.merge(_build_keyed_items(batch_df), RECEIPT_KEY, batch=batch_id)

    table.create_if_absent(_build_keyed_items(receipts).schema)
    return write_batches(receipts, merge_batch, table, checkpoint, interval)


def track_category_revenue(
    receipts: DataFrame,
    products: DataFrame,
    totals_table: VersionedTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain item counts and revenue per purchase date and category. Late receipts update their own date's totals."""
    categories = storage.materialize(get_first_categories(products), "categories")

    def merge_batch_totals(batch_df: DataFrame, batch_id: BatchId) -> None:
        product_totals = batch_df.groupBy("date", "product_id").agg(*item_totals())
        partial_totals = join_lookup(product_totals, categories, ["product_id"]).drop(
            "product_id"
        )
        merge_partial_totals(
            totals_table,
            partial_totals,
            ["date", "product_category"],
            combined_totals(),
            batch_id,
        )

    totals_table.create_if_absent(
        StructType.fromDDL(
            "date date, product_category string, item_count long, revenue long"
        )
    )
    sales = clean_transactions(receipts).select("date", "product_id", "price")
    return write_batches(sales, merge_batch_totals, totals_table, checkpoint, interval)
