"""Determine which items daily insert-only merges would insert or skip, without replaying them.

Daily merges keyed on the purchase timestamp keep only the items from each key's earliest delivery date.
A single aggregation finds that date for every key, regardless of the length of the backlog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillhouse.functions.measures import basket_size
from tillhouse.operators.clean import clean_transactions
from tillhouse.operators.lookup import find_hot_key_hashes, join_lookup
from tillhouse.storage import materialize

_MERGE_KEY = "date_of_purchase"


def _with_stored_day(receipts: DataFrame, how: str) -> DataFrame:
    """Join ``stored_day`` for the few keys with items delivered on multiple dates. Other keys have no skipped items."""
    conflicting_keys = (
        receipts.filter(col(_MERGE_KEY).isNotNull() & (basket_size() > 0))
        .groupBy(_MERGE_KEY)
        .agg(F.min("d").alias("stored_day"), F.max("d").alias("last_day"))
        .filter(col("stored_day") < col("last_day"))
        .drop("last_day")
    )
    return join_lookup(
        receipts,
        materialize(conflicting_keys, "keys"),
        [_MERGE_KEY],
        how,
        hot=find_hot_key_hashes(receipts, [_MERGE_KEY]),
    )


def get_first_delivered_items(receipts: DataFrame) -> DataFrame:
    """Return the cleaned items that daily merges would insert, with their delivery date as ``loaded_day``."""
    stored_day = col("stored_day")
    first_deliveries = _with_stored_day(receipts, "left").filter(
        stored_day.isNull() | (col("d") == stored_day)
    )
    return clean_transactions(first_deliveries, keep=["d"]).withColumnRenamed(
        "d", "loaded_day"
    )


def find_skipped_items(receipts: DataFrame) -> DataFrame:
    """Return items that daily merges would skip, labelled ``resent`` if they duplicate a stored item, else ``lost``."""
    item_keys = ["customer_id", _MERGE_KEY, "price", "product_id"]
    date_columns = ["d", "stored_day"]
    conflicting_items = clean_transactions(
        _with_stored_day(receipts, "inner"), keep=date_columns
    )
    items = materialize(conflicting_items.select(*item_keys, *date_columns), "items")
    is_stored = col("d") == col("stored_day")
    stored = (
        items.filter(is_stored)
        .select(*item_keys)
        .distinct()
        .withColumn("cause", lit("resent"))
    )
    skipped = items.filter(~is_stored)
    labelled = join_lookup(
        skipped,
        stored,
        item_keys,
        hot=find_hot_key_hashes(skipped, item_keys),
        nulls_match=True,
    )
    return labelled.fillna({"cause": "lost"})
