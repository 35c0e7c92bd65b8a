"""Weekly product demand forecasting using exponential smoothing, computed in a single aggregation."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, explode, floor, lit


def forecast_demand(
    receipts: DataFrame, cutoff: date, weeks: int = 2, decay: float = 0.8
) -> DataFrame:
    """Forecast weekly items sold per product for ``weeks`` weeks from ``cutoff``, based on delivery date.

    The forecast is the weighted mean of weekly sales since the product's first sale. Each week has ``decay``
    times the weight of the following week. Weeks without sales implicitly count as zero and need no row.
    """
    weeks_ago = floor((datediff(lit(cutoff), "d") - 1) / 7)
    weight_sum = (1 - F.pow(decay, F.max("weeks_ago") + 1)) / (1 - decay)
    week_starts = lit([cutoff + timedelta(weeks=week) for week in range(weeks)])
    return (
        receipts.filter(col("d") < cutoff)
        .select(
            weeks_ago.alias("weeks_ago"),
            explode("basket.product_id").alias("product_id"),
        )
        .filter(col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            count_if(col("weeks_ago") == 0).alias("last_week_items"),
            (F.sum(F.pow(decay, "weeks_ago")) / weight_sum).alias("forecast_items"),
        )
        .select(
            "product_id",
            explode(week_starts).alias("week_start"),
            "last_week_items",
            "forecast_items",
        )
    )
