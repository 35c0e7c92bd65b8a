"""Semi-supervised document quality classifier using co-training (Blum and Mitchell, 1998).

A single pass extracts two small feature vectors per document, a content view and a page view; later passes read
only those features. In each round, both classifiers score every unlabelled document, and a sample of each one's
high-confidence predictions becomes pseudo-labels for the other. The views are calibrated on held-out
ground-truth labels, and a final regression over their log odds produces the combined score.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    coalesce,
    col,
    inline,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm.arrays import text_slices
from tillhouse.llm.frames import (
    DOC_KEY,
    as_column,
    doc_key,
    materialise,
    deterministic_uniform,
    unwrap_rows,
    to_utf8_bytes,
    join_on_doc_key,
    workspace,
    wrap_rows,
)
from tillhouse.llm.logistic import (
    NUM_FOLDS,
    LinearModel,
    calibrate,
    fit_calibrated,
    sigmoid,
)
from tillhouse.llm.quality_views import (
    CONTENT_WIDTH,
    FEATURE_DTYPE,
    PAGE_WIDTH,
    FeatureExtractor,
)
from tillhouse.operators.lookup import join_lookup

VIEW_WIDTHS = {"content": CONTENT_WIDTH, "page": PAGE_WIDTH}
SCORE_COLUMNS = ["content_score", "page_score", "quality_score"]
_TEXT_BYTES_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training settings.

    Training uses at most ``max_labelled`` ground-truth labels and adds up to ``max_pseudo_labels`` in each of
    ``exchanges`` rounds. These limits bound the data collected to the driver. ``confidence`` is the minimum
    calibrated probability for a view to assign a pseudo-label.
    """

    exchanges: int = 2
    confidence: float = 0.95
    max_labelled: int = 10_000
    max_pseudo_labels: int = 4_000


@dataclass(frozen=True)
class QualityModel:
    """Calibrated per-view classifiers, the combined model, and the number of pseudo-labels used for each view."""

    views: dict[str, LinearModel]
    combined: LinearModel
    pseudo_labels: dict[str, int]


def _to_feature_matrix(vectors: pa.Array | pa.ChunkedArray, view: str) -> np.ndarray:
    return (
        np.frombuffer(b"".join(vectors.to_pylist()), FEATURE_DTYPE)
        .reshape(-1, VIEW_WIDTHS[view])
        .astype(float)
    )


def _metadata_hashes(metadata: Sequence[Column | str]) -> Column:
    hashes = (
        xxhash64(lit(index), as_column(value)) for index, value in enumerate(metadata)
    )
    return array(*hashes).cast("array<long>")


def build_document_views(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[Column | str],
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> DataFrame:
    """Return ``DOC_KEY``, ``content``, ``page`` and ``label`` (null if unknown) for each non-blank document."""

    @arrow_udf("content binary, page binary")
    def extract_views(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        extractor = FeatureExtractor()
        for batch_texts, batch_hashes in batches:
            for rows in text_slices(batch_texts, _TEXT_BYTES_PER_BATCH):
                texts = batch_texts[rows].to_pylist()
                hashes = np.array(batch_hashes[rows].to_pylist(), np.int64)
                views = extractor.content(texts), extractor.page(texts, hashes)
                yield pa.StructArray.from_arrays(
                    [[row.tobytes() for row in view] for view in views],
                    list(VIEW_WIDTHS),
                )

    hashes = _metadata_hashes(metadata)
    label = as_column(label_column).try_cast("double")
    non_blank_docs = docs.filter(as_column(text_column).rlike(r"\S"))
    views = non_blank_docs.select(
        *doc_key(id_column, text_column, hashes),
        extract_views(to_utf8_bytes(text_column), hashes).alias("view"),
    )
    labels_by_doc = labels.filter(label.isin(0, 1)).groupBy(
        as_column(id_column).cast("long").alias("doc_id")
    )
    majority_labels = labels_by_doc.agg(
        when(avg(label) != 0.5, F.round(avg(label))).alias("label")
    )
    return join_lookup(views.select(*DOC_KEY, "view.*"), majority_labels, ["doc_id"])


def _with_scores(views: DataFrame, model: QualityModel) -> DataFrame:
    @arrow_udf(", ".join(f"{name} double" for name in SCORE_COLUMNS))
    def predict_scores(content: pa.Array, page: pa.Array) -> pa.Array:
        margins = [
            model.views[view].margins(_to_feature_matrix(vectors, view))
            for view, vectors in zip(VIEW_WIDTHS, (content, page))
        ]
        margins.append(model.combined.margins(np.column_stack(margins)))
        return pa.StructArray.from_arrays([*map(sigmoid, margins)], SCORE_COLUMNS)

    # Mark the UDF as nondeterministic so the optimiser does not duplicate it for each filter on the scores.
    scored = views.withColumn(
        "scores", predict_scores.asNondeterministic()(*VIEW_WIDTHS)
    )
    return scored.select(*views.columns, "scores.*")


def _uniform_sample(df: DataFrame, size: int, draw: Column) -> pa.Table:
    """Collect a uniform sample of up to ``size`` distinct rows, prefiltering so only about that many are shuffled."""
    candidates = df.withColumn("draw", draw).filter(
        col("draw") * df.count() < 1.25 * size + 25
    )
    return candidates.distinct().orderBy("draw", *df.columns).limit(size).toArrow()


def _select_pseudo_labels(
    views: DataFrame, model: QualityModel, settings: CoTrainingConfig, round_index: int
) -> pa.Table:
    """Sample pseudo-labels where one view is confident and the other (``student``) does not confidently disagree."""

    def build_pseudo_label(teacher: str, student: str) -> Column:
        threshold = settings.confidence
        teacher_score = col(f"{teacher}_score")
        student_score = col(f"{student}_score")
        label = when(
            (teacher_score >= threshold) & (student_score > 1 - threshold), 1.0
        ).when((teacher_score <= 1 - threshold) & (student_score < threshold), 0.0)
        return struct(
            lit(student).alias("student"),
            label.alias("label"),
            col(student).alias("features"),
        )

    unlabelled = _with_scores(views.filter(col("label").isNull()), model)
    pseudo_labels = unlabelled.select(
        inline(
            array(
                build_pseudo_label("content", "page"),
                build_pseudo_label("page", "content"),
            )
        )
    ).dropna()
    return _uniform_sample(
        pseudo_labels,
        settings.max_pseudo_labels,
        deterministic_uniform(lit(round_index), "features"),
    )


def _fit_views(
    labelled: pa.Table, pseudo_labels_by_view: dict[str, dict[bytes, float]]
) -> QualityModel:
    labels = labelled["label"].to_numpy()
    folds = labelled["fold"].to_numpy()
    view_models = {}
    held_out_margins = []
    for view, pseudo_labels in pseudo_labels_by_view.items():
        features = np.vstack(
            [
                _to_feature_matrix(labelled[view], view),
                _to_feature_matrix(pa.array(list(pseudo_labels), pa.binary()), view),
            ]
        )
        all_labels = np.append(labels, list(pseudo_labels.values()))
        all_folds = np.append(folds, [-1] * len(pseudo_labels))
        view_models[view], margins = fit_calibrated(features, all_labels, all_folds)
        held_out_margins.append(margins)
    counts = {
        view: len(pseudo_labels)
        for view, pseudo_labels in pseudo_labels_by_view.items()
    }
    return QualityModel(
        view_models, calibrate(np.column_stack(held_out_margins), labels), counts
    )


def co_train(
    views: DataFrame, settings: CoTrainingConfig = CoTrainingConfig()
) -> QualityModel:
    """Fit a model on the output of ``build_document_views``. Materialise it first, as it is read several times."""
    # Assign folds by content hash so that duplicates cannot leak between training and held-out data.
    fold = pmod(xxhash64("content"), lit(NUM_FOLDS)).alias("fold")
    labelled_views = views.filter(col("label").isNotNull()).select(
        *VIEW_WIDTHS, "label", fold
    )
    labelled = _uniform_sample(
        labelled_views, settings.max_labelled, deterministic_uniform(*VIEW_WIDTHS)
    )

    pseudo_labels_by_view = {view: {} for view in VIEW_WIDTHS}
    model = _fit_views(labelled, pseudo_labels_by_view)
    for round_index in range(settings.exchanges):
        pseudo_labels = _select_pseudo_labels(
            views, model, settings, round_index
        ).to_pylist()
        if not pseudo_labels:
            break
        for row in pseudo_labels:
            pseudo_labels_by_view[row["student"]][row["features"]] = row["label"]
        model = _fit_views(labelled, pseudo_labels_by_view)
    return model


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    metadata: Sequence[Column | str] = ("source", "lang"),
    threshold: float = 0.5,
    settings: CoTrainingConfig = CoTrainingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> DataFrame:
    """Score every row of ``docs``, adding or replacing ``SCORE_COLUMNS`` and ``keep``.

    Each score is the probability that the document is good, and ``keep`` is true when ``quality_score`` is at
    least ``threshold``. ``labels`` marks ids as good (1) or bad (0); other labels and null ids are ignored.
    Multiple labels for an id are resolved by majority vote, and a tie leaves it unlabelled. ``metadata`` lists
    the categorical columns of the page view, with null treated as its own category.

    Null or blank text scores 0. With no labels, all other documents score 0.5; with labels from only one class,
    scores are biased towards that class. Duplicate rows get the same scores and are deduplicated for training.
    """
    with workspace(docs.sparkSession, "quality") as work:
        views = work.table(
            build_document_views(
                docs, labels, metadata, id_column, text_column, label_column
            )
        )
        scored = _with_scores(views, co_train(views, settings))
        scores = materialise(
            scored.select(*DOC_KEY, *SCORE_COLUMNS).dropDuplicates(DOC_KEY), "quality"
        )

    rows = join_on_doc_key(
        wrap_rows(docs, *doc_key(id_column, text_column, _metadata_hashes(metadata))),
        scores,
    )
    outputs = {name: coalesce(name, lit(0.0)) for name in SCORE_COLUMNS}
    return unwrap_rows(rows, {**outputs, "keep": outputs["quality_score"] >= threshold})
