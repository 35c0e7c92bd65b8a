"""Convert raw records to typed rows. Invalid values become null rather than failing the job or dropping the row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode
from pyspark.sql.types import StringType, StructField

from tillhouse.functions.casts import (
    number_to_int,
    text_to_date,
    text_to_int,
    text_to_number,
)

ITEM_COLUMNS = ("customer_id", "date_of_purchase", "price", "product_id", "date")
_RECEIPT_COLUMNS = ("customer_id", "date_of_purchase", "date")


def with_purchase_date(receipts: DataFrame) -> DataFrame:
    """Add ``date``, the purchase date as recorded by the till. Never falls back to the delivery date."""
    return receipts.withColumn("date", text_to_date(col("date_of_purchase")))


def item_column_name(field_name: str) -> str:
    """Return the column name for a basket field, prefixed with ``item_`` if it collides with a receipt column."""
    return (
        f"item_{field_name}" if field_name.lower() in _RECEIPT_COLUMNS else field_name
    )


def _extract_item_field(field: StructField) -> Column:
    value = col("item")[field.name]
    if field.name != "price":
        return value
    return (
        text_to_number(value).try_cast("int")
        if isinstance(field.dataType, StringType)
        else number_to_int(value)
    )


def clean_transactions(receipts: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Explode baskets into one row per item: customer ID, purchase timestamp, item fields, ``date``, then ``keep``.

    Null and empty baskets produce no rows. A null element produces a row with null item fields.
    """
    item_columns = [
        _extract_item_field(field).alias(item_column_name(field.name))
        for field in receipts.schema["basket"].dataType.elementType
    ]
    return (
        with_purchase_date(receipts)
        .select(*_RECEIPT_COLUMNS, *keep, explode("basket").alias("item"))
        .select("customer_id", "date_of_purchase", *item_columns, "date", *keep)
    )


def with_integer_score(customers: DataFrame) -> DataFrame:
    """Cast ``loyalty_score`` to an integer. Unparseable scores become null."""
    return customers.withColumn(
        "loyalty_score", text_to_int(col("loyalty_score").cast("string"))
    )


def clean_customers(customers: DataFrame) -> DataFrame:
    """Cast ``loyalty_score`` to an integer and drop the delivery date column."""
    return with_integer_score(customers).drop("d")


def clean_products(products: DataFrame) -> DataFrame:
    """Drop the delivery date column, leaving text fields unchanged."""
    return products.drop("d")
