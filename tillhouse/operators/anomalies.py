"""Anomaly detection for well-formed but suspicious deliveries and values. These checks never modify or drop rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    median,
    sequence,
    struct,
    upper,
    weekday,
    when,
)

from tillhouse.functions.text import ascii_trim
from tillhouse.operators.clean import clean_transactions
from tillhouse.operators.lookup import find_hot_key_hashes, join_lookup
from tillhouse.storage import materialize


def check_delivery_volumes(records: DataFrame, tolerance: float = 1.5) -> DataFrame:
    """Classify each day from the first to the last delivery as ``missing``, ``low``, ``normal`` or ``high``.

    A day is normal if its row count is within a factor of ``tolerance`` of ``usual_count``, the median for
    that weekday. Every step after the initial count operates on one row per day.
    """
    volumes = records.groupBy("d").count()
    calendar = volumes.agg(sequence(F.min("d"), F.max("d")).alias("days")).select(
        explode("days").alias("d")
    )
    actual = col("receipt_count")
    expected = col("usual_count")
    status = (
        when(actual == 0, "missing")
        .when(actual * tolerance < expected, "low")
        .when(actual > expected * tolerance, "high")
        .otherwise("normal")
    )
    return (
        calendar.join(volumes, "d", "left")
        .select(
            "d",
            coalesce("count", lit(0)).alias("receipt_count"),
            median("count").over(Window.partitionBy(weekday("d"))).alias("usual_count"),
        )
        .withColumn("verdict", status)
    )


def _find_malformed_ids_for_key(
    items: DataFrame, dimension: DataFrame, key: str
) -> DataFrame:
    candidates = (
        items.groupBy(col(key).alias("found_id"))
        .agg(count("*").alias("item_count"))
        .withColumn("listed_id", upper(ascii_trim(col("found_id"))))
        .filter(col("listed_id") != col("found_id"))
    )
    known_ids = dimension.select(key).distinct()
    unmatched = join_lookup(
        candidates, known_ids.toDF("found_id"), ["found_id"], "anti"
    )
    repairable = join_lookup(
        unmatched, known_ids.toDF("listed_id"), ["listed_id"], "semi"
    )
    return repairable.select(
        lit(key).alias("column_name"), "found_id", "listed_id", "item_count"
    )


def find_malformed_ids(
    receipts: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Find IDs that match their dimension table only after trimming and uppercasing, with their item counts."""
    items = clean_transactions(receipts)
    return _find_malformed_ids_for_key(items, customers, "customer_id").union(
        _find_malformed_ids_for_key(items, products, "product_id")
    )


def compute_modal_prices(items: DataFrame, min_sales: int) -> DataFrame:
    """Return the most frequent positive price per product, breaking ties by lowest price.

    Products with fewer than ``min_sales`` sales at a positive price are excluded.
    """
    modal_price = F.min(struct(-col("count"), "price"))["price"]
    return (
        items.filter(col("product_id").isNotNull() & (col("price") > 0))
        .groupBy("product_id", "price")
        .count()
        .groupBy("product_id")
        .agg(modal_price.alias("usual_price"), F.sum("count").alias("sales"))
        .filter(col("sales") >= min_sales)
        .drop("sales")
    )


def find_overpriced_items(
    items: DataFrame, factor: int = 20, min_sales: int = 10
) -> DataFrame:
    """Return cleaned items priced at least ``factor`` times their product's modal price (``usual_price``)."""
    modal_prices = materialize(compute_modal_prices(items, min_sales), "prices")
    joined = join_lookup(
        items,
        modal_prices,
        ["product_id"],
        "inner",
        hot=find_hot_key_hashes(items, ["product_id"]),
    )
    return joined.filter(col("price") >= col("usual_price").cast("long") * factor)
