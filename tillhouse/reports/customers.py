"""Customer activity, purchase frequency and retention reports.

A walk-in card can account for a large share of all receipts. To limit skew, every report pre-aggregates
receipts, so windows and joins process at most one row per customer per day or week.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    date_add,
    datediff,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    last,
    lit,
    sequence,
    struct,
    trunc,
    when,
    xxhash64,
)

from tillhouse.functions.measures import basket_size, combined_totals, item_totals
from tillhouse.operators.clean import clean_transactions, with_purchase_date
from tillhouse.operators.dimensions import get_daily_scores

# 2**14 registers per sketch: a standard error of 0.8% in 8 KB.
HLL_LG_CONFIG_K = 14


def _aggregate_daily_spend(receipts: DataFrame) -> DataFrame:
    return (
        clean_transactions(receipts).groupBy("customer_id", "date").agg(*item_totals())
    )


def _extract_visits(receipts: DataFrame) -> DataFrame:
    """Return the customer id and date of each non-empty receipt, dropping rows where either is null."""
    return (
        with_purchase_date(receipts.filter(basket_size() > 0))
        .select("customer_id", "date")
        .dropna()
    )


def summarize_customers(receipts: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute recency, frequency and spend for every buyer and every customer ``listed`` in ``customers``."""
    has_customer_id = col("customer_id").isNotNull()
    gap_days = datediff(
        "date", lag("date").over(Window.partitionBy("customer_id").orderBy("date"))
    )
    buyer_metrics = (
        _aggregate_daily_spend(receipts.filter(has_customer_id))
        .withColumn("gap", gap_days)
        .groupBy("customer_id")
        .agg(
            *combined_totals(),
            count("date").alias("shopping_days"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.max("gap").alias("longest_gap_days"),
        )
    )
    listed_ids = (
        customers.filter(has_customer_id)
        .select("customer_id")
        .distinct()
        .withColumn("listed", lit(True))
    )
    return listed_ids.join(buyer_metrics, "customer_id", "full").fillna(
        {"listed": False, "item_count": 0, "revenue": 0, "shopping_days": 0}
    )


def compute_revenue_by_score(receipts: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate item count, buyer count and revenue by the buyer's loyalty score as of the purchase date.

    The as-of join unions scores with purchases and forward-fills the score per customer, so its cost
    scales with the sum of the row counts rather than their product, as it would in a range join.
    """
    # Wrap the score in a struct so that a null score still overrides the previous one in the forward fill.
    score_struct = struct("loyalty_score").alias("record")
    scores = get_daily_scores(customers).select(
        "customer_id", col("d").alias("date"), score_struct
    )
    forward_fill_window = (
        Window.partitionBy("customer_id")
        .orderBy(asc_nulls_first("date"), col("record").isNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        _aggregate_daily_spend(receipts)
        .unionByName(scores, allowMissingColumns=True)
        .withColumn(
            "loyalty_score",
            last("record", ignorenulls=True).over(forward_fill_window)["loyalty_score"],
        )
        .filter(col("record").isNull())
        .groupBy("customer_id", "loyalty_score")
        .agg(*combined_totals())
        .groupBy("loyalty_score")
        .agg(*combined_totals(), count("customer_id").alias("buyers"))
        .select("loyalty_score", "item_count", "buyers", "revenue")
    )


def compute_cohort_retention(receipts: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts defined by first purchase week. Weeks start on Monday."""
    week_offset = (datediff("week", "cohort_week") / 7).cast("int")
    return (
        _extract_visits(receipts)
        .select("customer_id", trunc("date", "week").alias("week"))
        .distinct()
        .withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_week", week_offset.alias("weeks_later"))
        .agg(count("*").alias("buyers"))
        .withColumn(
            "cohort_size", F.max("buyers").over(Window.partitionBy("cohort_week"))
        )
        .withColumn("retention", col("buyers") / col("cohort_size"))
    )


def estimate_active_buyers(receipts: DataFrame, window_days: int = 28) -> DataFrame:
    """Estimate distinct buyers for each date and for the rolling window of ``window_days`` ending on it.

    Each receipt is aggregated into one daily HyperLogLog sketch; only the sketches are replicated across windows.
    """
    is_window_end = col("ahead") == 0
    return (
        _extract_visits(receipts)
        .groupBy("date")
        .agg(hll_sketch_agg(xxhash64("customer_id"), HLL_LG_CONFIG_K).alias("sketch"))
        .withColumn("ahead", explode(sequence(lit(0), lit(window_days - 1))))
        .groupBy(date_add("date", "ahead").alias("date"))
        .agg(
            F.max(when(is_window_end, hll_sketch_estimate("sketch"))).alias(
                "buyers_day"
            ),
            hll_sketch_estimate(hll_union_agg("sketch")).alias(
                f"buyers_{window_days}_days"
            ),
        )
        .filter(col("buyers_day").isNotNull())
    )
