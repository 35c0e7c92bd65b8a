"""Test the quality classifier on held-out labels. Edge-case texts are synthetic."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.support import (
    assert_clashing_columns_preserved,
    table_rows,
    with_clashing_columns,
)
from tillhouse.llm.datasets import read_table
from tillhouse.llm.frames import materialise
from tillhouse.llm.logistic import fit, sigmoid
from tillhouse.llm.quality import (
    CoTrainingConfig,
    co_train,
    build_document_views,
    score_quality,
)
from tillhouse.llm.queries import quality_scores

DOC_SCHEMA = "doc_id long, text string, source string, lang string"
LABEL_SCHEMA = "doc_id long, quality int"


def test_logistic_regression_recovers_weights():
    rng = np.random.default_rng(16)
    features = rng.normal(size=(20_000, 2))
    model = fit(features, rng.random(20_000) < sigmoid(features @ [2, -1] + 0.5))
    assert [*model.weights, model.bias] == pytest.approx([2, -1, 0.5], abs=0.1)


def test_held_out_accuracy_and_calibration(spark, sample_dir):
    docs, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    scored = {
        row.doc_id: row
        for row in score_quality(docs, labels.filter("doc_id % 2 = 0")).collect()
    }
    held_out = [
        (scored[doc_id], label)
        for doc_id, label in table_rows(sample_dir, "labels", "doc_id", "quality")
        if doc_id % 2
    ]
    assert np.mean([row.keep for row, label in held_out if label]) >= 0.98
    assert np.mean([row.keep for row, label in held_out if not label]) <= 0.15
    assert (
        np.mean([(row.quality_score - label) ** 2 for row, label in held_out]) <= 0.03
    )


def test_co_training_updates_both_views_within_pseudo_label_limit(spark, sample_dir):
    docs, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    views = materialise(build_document_views(docs, labels, ["source"]), "views")
    baseline, co_trained = (
        co_train(
            views, CoTrainingConfig(num_rounds, max_labelled=150, max_pseudo_labels=90)
        )
        for num_rounds in (0, 2)
    )
    assert baseline.pseudo_labels == {"content": 0, "page": 0}
    assert (
        min(co_trained.pseudo_labels.values()) > 45
        and sum(co_trained.pseudo_labels.values()) <= 180
    )
    assert not any(
        np.allclose(baseline.views[view].weights, co_trained.views[view].weights)
        for view in baseline.views
    )


def test_query_scores_every_document(spark, small_dir):
    predictions = {
        row.doc_id: row.keep for row in quality_scores(spark, small_dir).collect()
    }
    assert predictions.keys() == {
        doc_id for (doc_id,) in table_rows(small_dir, "documents", "doc_id")
    }
    assert (
        np.mean(
            [
                predictions[doc_id] == label
                for doc_id, label in table_rows(
                    small_dir, "labels", "doc_id", "quality"
                )
            ]
        )
        >= 0.97
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_edge_case_rows_and_labels(spark):
    high_quality = [
        (doc_id, f"A plain sentence, number {doc_id}, stands here.", "web", None)
        for doc_id in range(20)
    ]
    low_quality = [
        (doc_id, "BUY!!! $$$ " * (doc_id - 15), None, "en") for doc_id in range(20, 40)
    ]
    edge_cases = [
        (40, None),
        (41, " \n"),
        (None, "Another plain sentence stands here."),
        (42, "BUY!!! $$$ " * 100_000),
    ]
    rows = (
        high_quality
        + low_quality
        + high_quality[:1]
        + [(*row, None, None) for row in edge_cases]
    )
    labels = [(doc_id, int(doc_id < 20)) for doc_id in range(40)]
    labels += [(0, 1), (0, 0), (1, 0), (None, 0), (42, 7), (2, None)]
    docs = with_clashing_columns(spark.createDataFrame(rows, DOC_SCHEMA)).withColumn(
        "keep", lit("old")
    )
    actual = score_quality(docs, spark.createDataFrame(labels, LABEL_SCHEMA)).collect()
    assert_clashing_columns_preserved(actual)
    assert len(actual) == len(rows) and {row.doc_id for row in actual if row.keep} == {
        *range(20),
        None,
    }
    assert [row.quality_score for row in actual if row.doc_id in (40, 41)] == [0, 0]


def test_empty_labels_and_empty_documents(spark):
    docs = spark.createDataFrame([(1, "word", None, None)], DOC_SCHEMA)
    labels = spark.createDataFrame([], LABEL_SCHEMA)
    assert score_quality(docs, labels, metadata=[]).select(
        "quality_score", "keep"
    ).collect() == [(0.5, True)]
    assert score_quality(docs.limit(0), labels).collect() == []
