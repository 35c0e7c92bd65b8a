"""Customer segmentation by purchase frequency, basket size and recency."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    datediff,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from tillhouse.functions.measures import basket_size
from tillhouse.storage import materialize_with_count

FEATURE_COLUMNS = ("receipt_count", "mean_basket_size", "idle_days")


def compute_customer_features(receipts: DataFrame) -> DataFrame:
    """Compute each customer's receipt count, mean basket size and days inactive as of the latest delivery date."""
    latest_date = receipts.agg(F.max("d")).scalar()
    return (
        receipts.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            count("*").alias("receipt_count"),
            avg(basket_size()).alias("mean_basket_size"),
            F.max("d").alias("seen"),
        )
        .withColumn("idle_days", datediff(latest_date, "seen"))
        .drop("seen")
    )


def _standardize_features(features: DataFrame) -> Column:
    """Log-transform the features and scale them to zero mean and unit variance so that none dominates."""
    log_cols = [log1p(name) for name in FEATURE_COLUMNS]
    stats = features.agg(
        *(
            struct(avg(col), stddev_pop(col), F.min(col) < F.max(col))
            for col in log_cols
        )
    ).first()
    scaled = [
        (col - mean) / stddev if has_variance else lit(0.0)
        for col, (mean, stddev, has_variance) in zip(log_cols, stats)
    ]
    return array_to_vector(array(*scaled))


def segment_customers(
    receipts: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster all customers with k-means and return their features and assigned ``segment``."""
    features, customer_count = materialize_with_count(
        compute_customer_features(receipts), "habits"
    )
    if not customer_count:
        return features.withColumn("segment", lit(0))
    training_data = features.withColumn("features", _standardize_features(features))
    model = KMeans(
        k=num_segments, seed=seed, maxIter=50, tol=0.01, predictionCol="segment"
    ).fit(training_data)
    return model.transform(training_data).drop("features")
