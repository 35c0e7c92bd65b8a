"""Data quality checks for duplicate, late and invalid receipts, and for data lost during cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    datediff,
    lit,
    posexplode_outer,
    when,
)

from tillhouse.functions.casts import number_to_int
from tillhouse.functions.measures import basket_size, total
from tillhouse.operators.clean import clean_transactions, with_purchase_date
from tillhouse.operators.lookup import find_hot_key_hashes, join_size_aware_lookup
from tillhouse.session import session_setting
from tillhouse.storage import escape_glob

# Receipts have no ID, so rows are duplicates when these columns match, treating nulls as equal.
RECEIPT_DEDUP_COLUMNS = ("customer_id", "date_of_purchase", "basket")


def deduplicate_receipts(receipts: DataFrame) -> DataFrame:
    """Return one row per receipt, with its first and last delivery day and its number of ``arrivals``."""
    return receipts.groupBy(*RECEIPT_DEDUP_COLUMNS).agg(
        F.min("d").alias("first_d"),
        F.max("d").alias("last_d"),
        count("*").alias("arrivals"),
    )


def compute_delivery_lags(receipts: DataFrame) -> DataFrame:
    """Count receipts and items by delivery day and ``lag_days``, the days from purchase to delivery."""
    return (
        with_purchase_date(receipts)
        .groupBy("d", datediff("d", "date").alias("lag_days"))
        .agg(
            count("*").alias("receipt_count"), total(basket_size()).alias("item_count")
        )
    )


def count_cleaning_losses(receipts: DataFrame) -> DataFrame:
    """Count receipts dropped by flattening and values nulled by failed casts, per delivery day."""
    position = col("place")
    price = col("item.price")
    is_item = position.isNotNull()
    is_invalid_date = col("date_of_purchase").isNotNull() & col("date").isNull()
    return (
        with_purchase_date(receipts)
        .withColumn("lost_date", is_invalid_date)
        .select("d", "lost_date", posexplode_outer("basket").alias("place", "item"))
        .groupBy("d")
        .agg(
            count_if(~is_item | (position == 0)).alias("receipt_count"),
            count_if(~is_item).alias("dropped_receipts"),
            count_if(is_item).alias("item_count"),
            count_if(is_item & price.isNull() & col("item.product_id").isNull()).alias(
                "null_elements"
            ),
            count_if(price.isNotNull() & number_to_int(price).isNull()).alias(
                "lost_prices"
            ),
            count_if(is_item & col("lost_date")).alias("lost_dates"),
        )
    )


def _build_id_lookup(df: DataFrame, key: str, flag_col: str) -> DataFrame:
    return df.select(key).distinct().withColumn(flag_col, lit(True))


def validate_items(
    receipts: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return all cleaned items with comma-separated validation failures in ``reasons`` (empty for valid items)."""
    hot_customers = find_hot_key_hashes(receipts, ["customer_id"])
    hot_products = find_hot_key_hashes(clean_transactions(receipts), ["product_id"])
    customer_ids = _build_id_lookup(customers, "customer_id", "has_customer")
    product_ids = _build_id_lookup(products, "product_id", "has_product")
    # Join customers before flattening, while there is still one row per receipt.
    flagged_receipts = join_size_aware_lookup(
        receipts, customer_ids, ["customer_id"], hot=hot_customers
    )
    items = clean_transactions(flagged_receipts, ["has_customer"])
    items = join_size_aware_lookup(items, product_ids, ["product_id"], hot=hot_products)
    required_cols = {
        "bad_date": "date",
        "bad_price": "price",
        "unknown_customer": "has_customer",
        "unknown_product": "has_product",
    }
    reasons = concat_ws(
        ",",
        *(when(col(name).isNull(), reason) for reason, name in required_cols.items()),
    )
    return items.withColumn("reasons", reasons).drop("has_customer", "has_product")


def write_validated(df: DataFrame, output_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write valid and invalid items to separate tables in one pass, then read both back.

    The tables are ``verdict=accepted`` and ``verdict=quarantined`` under ``output_dir``, which must not exist yet.
    """
    labelled_df = df.withColumn(
        "verdict", when(col("reasons") == "", "accepted").otherwise("quarantined")
    )
    # Spark sorts each task's rows by partition column unless it may open more writers than there are partitions.
    with session_setting(
        df.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", "3"
    ):
        labelled_df.write.partitionBy("verdict").parquet(output_dir)
    written_df = df.sparkSession.read.schema(labelled_df.schema).parquet(
        escape_glob(output_dir)
    )
    is_accepted = col("verdict") == "accepted"
    return written_df.filter(is_accepted).drop("verdict", "reasons"), written_df.filter(
        ~is_accepted
    ).drop("verdict")
