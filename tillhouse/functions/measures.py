"""Shared measure definitions that keep sales metrics consistent across the library."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, count, lit


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(column), lit(0))


def basket_size() -> Column:
    """Count the elements in a receipt's basket, including nulls; return 0 for a null basket."""
    return coalesce(array_size("basket"), lit(0))


def item_totals() -> list[Column]:
    """Return the ``item_count`` and ``revenue`` aggregates for a group of cleaned items."""
    return [count("*").alias("item_count"), total("price").alias("revenue")]


def combined_totals() -> list[Column]:
    """Return aggregates that roll up pre-aggregated ``item_count`` and ``revenue`` columns."""
    return [total("item_count").alias("item_count"), total("revenue").alias("revenue")]
