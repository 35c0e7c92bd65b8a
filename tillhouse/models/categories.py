"""Predict product categories from descriptions with a bag-of-words naive Bayes classifier.

The model is a table of word weights that is joined rather than collected, so the vocabulary size is unbounded.
Weights are integers, which makes their sums order-independent and gives identical texts identical predictions.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    log,
    lower,
    nullif,
    regexp_extract_all,
    size,
    struct,
    when,
)

from tillhouse.functions.text import ascii_trim
from tillhouse.operators.dimensions import get_first_product_records
from tillhouse.operators.lookup import (
    find_hot_key_hashes_from_counts,
    find_hot_key_hashes,
    join_lookup,
)
from tillhouse.storage import materialize

SMOOTHING = 0.5


def _log_weight(ratio: Column) -> Column:
    return (log(ratio) * 1_000_000).cast("long")


def _tokenise(text: Column) -> Column:
    return array_distinct(
        regexp_extract_all(
            lower(coalesce(text, lit(""))), lit(r"[\p{L}\p{M}\p{N}]+"), 0
        )
    )


def classify(examples: DataFrame, products: DataFrame) -> DataFrame:
    """Train on ``label`` and ``words``, then predict the most likely label for each ``product_id`` from its ``words``.

    Only labels seen with at least one of the product's words are candidates. Products with no in-vocabulary words
    fall back to the most frequent label.
    """
    counts = (
        examples.select("label", explode("words").alias("word"))
        .groupBy("word", "label")
        .count()
    )
    weights = materialize(
        counts.withColumn("weight", _log_weight(1 + col("count") / SMOOTHING)),
        "weights",
    )
    vocabulary = weights.select("word").distinct()
    labels = examples.groupBy("label").agg(
        count("*").alias("examples"), F.sum(size("words")).alias("label_words")
    )
    labels = materialize(labels, "labels")
    majority_label = (
        labels.orderBy(desc("examples"), "label").limit(1).select("label").scalar()
    )

    words = products.select("product_id", explode("words").alias("word"))
    hot_hashes = find_hot_key_hashes(words, ["word"])
    known_words = join_lookup(words, vocabulary, ["word"], "semi", hot=hot_hashes)
    evidence = (
        join_lookup(words, weights, ["word"], "inner", hot=hot_hashes)
        .groupBy("product_id", "label")
        .agg(F.sum("weight").alias("evidence"))
        .join(
            known_words.groupBy("product_id").agg(count("*").alias("known_words")),
            "product_id",
        )
    )
    # Score every in-vocabulary word as unseen for the label; the evidence term corrects for those that were seen.
    vocabulary_size = vocabulary.agg(count("*") + 1).scalar()
    unseen_weight = _log_weight(
        SMOOTHING / (col("label_words") + SMOOTHING * vocabulary_size)
    )
    log_likelihood = (
        _log_weight(col("examples"))
        + col("known_words") * unseen_weight
        + col("evidence")
    )
    best_labels = (
        join_lookup(
            evidence,
            labels,
            ["label"],
            hot=find_hot_key_hashes_from_counts(labels, ["label"], "examples"),
        )
        .withColumn("cost", -log_likelihood)
        .groupBy("product_id")
        .agg(F.min(struct("cost", "label"))["label"].alias("label"))
    )
    predictions = products.select("product_id").join(best_labels, "product_id", "left")
    return predictions.select(
        "product_id", coalesce("label", majority_label).alias("predicted_category")
    )


def suggest_categories(products: DataFrame, cutoff: date) -> DataFrame:
    """Predict a category for each product first seen on or after ``cutoff``, or first seen without a category."""
    catalogue = get_first_product_records(
        products, "product_category", "product_description"
    ).select(
        "product_id",
        when(
            col("d") < cutoff,
            nullif(lower(ascii_trim(col("product_category"))), lit("")),
        ).alias("label"),
        _tokenise(col("product_description")).alias("words"),
    )
    catalogue = materialize(catalogue, "catalogue")
    return classify(
        catalogue.filter(col("label").isNotNull()),
        catalogue.filter(col("label").isNull()),
    )
