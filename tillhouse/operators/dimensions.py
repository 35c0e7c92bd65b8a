"""Customer and product dimensions, deduplicated to one row per key to prevent join fan-out."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, max_by, min_by, struct

from tillhouse.operators.clean import with_integer_score


def get_daily_scores(customers: DataFrame) -> DataFrame:
    """Return the maximum ``loyalty_score`` per customer and delivery date ``d``."""
    return (
        with_integer_score(customers)
        .filter(col("customer_id").isNotNull())
        .groupBy("customer_id", "d")
        .agg(F.max("loyalty_score").alias("loyalty_score"))
    )


def get_first_scores(customers: DataFrame) -> DataFrame:
    """Return each customer's score on their earliest delivery date, as retained by an insert-only table."""
    return (
        get_daily_scores(customers)
        .groupBy("customer_id")
        .agg(min_by("loyalty_score", "d").alias("loyalty_score"))
    )


def find_stale_scores(customers: DataFrame) -> DataFrame:
    """Find customers whose latest score differs from their first, which insert-only merges never update."""
    return (
        get_daily_scores(customers)
        .groupBy("customer_id")
        .agg(
            F.min("d").alias("stored_day"),
            min_by("loyalty_score", "d").alias("stored_score"),
            F.max("d").alias("latest_day"),
            max_by("loyalty_score", "d").alias("latest_score"),
        )
        .filter(~col("stored_score").eqNullSafe(col("latest_score")))
    )


def find_lapsed_customers(
    receipts: DataFrame, customers: DataFrame, since: date
) -> DataFrame:
    """Return the IDs of customers with no receipt or customer record delivered on or after ``since``."""
    events = (
        receipts.select("customer_id", "d")
        .union(customers.select("customer_id", "d"))
        .dropna()
    )
    return (
        events.groupBy("customer_id")
        .agg(F.max("d").alias("d"))
        .filter(col("d") < since)
        .drop("d")
    )


def build_score_history(customers: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of loyalty scores. ``valid_to`` is exclusive, and null for the current row.

    Records are deduplicated to one row per customer and day first, so resent records do not inflate the window.
    """
    window = Window.partitionBy("customer_id").orderBy("d")
    is_new_version = lag("d").over(window).isNull() | ~lag("loyalty_score").over(
        window
    ).eqNullSafe(col("loyalty_score"))
    return (
        get_daily_scores(customers)
        .withColumn("starts", is_new_version)
        .filter("starts")
        .withColumn("valid_to", lead("d").over(window))
        .select(
            "customer_id", col("d").alias("valid_from"), "valid_to", "loyalty_score"
        )
    )


def get_first_product_records(products: DataFrame, *columns: str) -> DataFrame:
    """Return ``d`` and ``columns`` from each product's earliest record, breaking ties by lowest value, nulls last."""
    sort_keys = [
        expr
        for name in columns
        for expr in (col(name).isNull().alias(f"no_{name}"), col(name))
    ]
    return (
        products.filter(col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.min(struct("d", *sort_keys)).alias("first"))
        .select("product_id", "first.d", *(f"first.{name}" for name in columns))
    )


def get_first_categories(products: DataFrame) -> DataFrame:
    """Return ``product_category`` from each product's earliest record, as retained by an insert-only table."""
    return get_first_product_records(products, "product_category").drop("d")
