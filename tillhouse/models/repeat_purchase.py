"""Repeat purchase prediction, used to identify customers at risk of churn.

The model is trained on customer snapshots taken one horizon before the cutoff, labelled by whether a
purchase followed. It then scores the snapshots taken at the cutoff.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    exp,
    explode,
    lit,
    log1p,
    min_by,
    when,
)

from tillhouse.functions.measures import total
from tillhouse.operators.clean import with_integer_score
from tillhouse.operators.grouping import aggregate_by_key
from tillhouse.storage import materialize

# Expected range of loyalty scores. Out-of-range scores are treated as missing.
LOWEST_SCORE, HIGHEST_SCORE = 1, 10


def _build_customer_snapshots(
    receipts: DataFrame, customers: DataFrame, as_of_dates: list[date], horizon: int
) -> DataFrame:
    """Build point-in-time features and the ``returned`` label for each buyer and ``as_of`` date."""
    visits = receipts.select("customer_id", "d", lit(1).alias("receipts"))
    scores = with_integer_score(customers).select("customer_id", "d", "loyalty_score")
    events = visits.unionByName(scores, allowMissingColumns=True).dropna(
        subset="customer_id"
    )
    return aggregate_by_key(
        events,
        ["customer_id"],
        events.count(),
        lambda df: _aggregate_snapshots(df, as_of_dates, horizon),
    )


def _aggregate_snapshots(
    events: DataFrame, as_of_dates: list[date], horizon: int
) -> DataFrame:
    days_ago = datediff("as_of", "d")
    score = col("loyalty_score")
    is_visit = col("receipts").isNotNull()
    is_past = days_ago > 0
    snapshots = (
        events.groupBy("customer_id", "d")
        .agg(F.sum("receipts").alias("receipts"), F.max(score).alias("loyalty_score"))
        .withColumn("as_of", explode(lit(as_of_dates)))
        .groupBy("customer_id", "as_of")
        .agg(
            total(when(is_past, col("receipts"))).alias("past_receipts"),
            count_if(is_visit & is_past).alias("visits"),
            count_if(is_visit & is_past & (days_ago <= horizon)).alias("recent_visits"),
            F.min(when(is_visit & is_past, days_ago)).alias("idle"),
            F.max(when(is_past, days_ago)).alias("known_for"),
            min_by(
                score,
                when(is_past & score.between(LOWEST_SCORE, HIGHEST_SCORE), days_ago),
            ).alias("score"),
            bool_or(is_visit & ~is_past).cast("double").alias("returned"),
        )
        .filter(col("past_receipts") > 0)
    )
    purchase_rate = col("past_receipts") / col("known_for")
    log_missed_visits = log1p(
        col("idle") * col("visits") / (col("known_for") - col("idle") + horizon)
    )
    features = array(
        *map(log1p, ("visits", "recent_visits", "idle", "known_for")),
        1 - exp(-purchase_rate * horizon),
        log_missed_visits,
        log_missed_visits**2,
        coalesce("score", lit(0)),
        col("score").isNull().cast("double"),
    )
    return snapshots.select(
        "customer_id", "as_of", "past_receipts", "returned", features.alias("features")
    )


def _fit_logistic_regression(training_data: DataFrame) -> Column:
    """Fit a logistic regression and return it as a column expression, or a smoothed rate if all labels are equal."""
    row_count, positive_count = training_data.agg(count("*"), total("returned")).first()
    if positive_count in (0, row_count):
        return lit((positive_count + 1) / (row_count + 2))
    estimator = LogisticRegression(
        labelCol="returned", regParam=0.001, maxIter=30, tol=1e-4
    )
    model = estimator.fit(
        training_data.withColumn("features", array_to_vector("features"))
    )
    terms = (
        col("features")[index] * weight
        for index, weight in enumerate(model.coefficients.toArray().tolist())
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def predict_repeat_purchases(
    receipts: DataFrame, customers: DataFrame, cutoff: date, horizon: int = 14
) -> DataFrame:
    """Predict the ``probability`` of a purchase within ``horizon`` days for customers who bought before ``cutoff``."""
    before_cutoff = col("d") < cutoff
    training_date = cutoff - timedelta(days=horizon)
    snapshots = _build_customer_snapshots(
        receipts.filter(before_cutoff),
        customers.filter(before_cutoff),
        [training_date, cutoff],
        horizon,
    )
    snapshots = materialize(snapshots, "customer-states")
    probability = _fit_logistic_regression(
        snapshots.filter(col("as_of") == training_date)
    ).alias("probability")
    return snapshots.filter(col("as_of") == cutoff).select(
        "customer_id", "past_receipts", probability
    )
