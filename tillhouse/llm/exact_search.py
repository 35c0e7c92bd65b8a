"""Exact top-k search by inner product: tiled matrix products, partial selection per tile, and a merge tree.

The result does not depend on how rows are sharded, so the corpus is packed as it is read and never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.llm.frames import workspace
from tillhouse.llm.vectors import (
    Hits,
    search_top_k,
    limit_matrices_per_file,
    select_vectors,
    pack_matrices,
    iter_query_passes,
    unpack_matrix,
)

_SCORES_PER_BATCH = 1 << 21
_MAX_SCORE = (1 << 63) - 1


def _quantise(matrix: np.ndarray, scale: float) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.nan_to_num(np.floor(scale * matrix))


def _exceeds_double_precision(matrix: np.ndarray) -> np.ndarray:
    """Flag rows whose integer values are too large for an exact inner product in double precision."""
    return np.abs(matrix).max(axis=1, initial=0) > math.isqrt(
        (1 << 53) // max(matrix.shape[1], 1)
    )


def _arbitrary_precision_products(queries: np.ndarray, shard: np.ndarray) -> np.ndarray:
    to_python_int = np.frompyfunc(int, 1, 1)
    return np.clip(
        to_python_int(queries) @ to_python_int(shard).T, -_MAX_SCORE, _MAX_SCORE
    )


def _integer_products(
    queries: np.ndarray, shard: np.ndarray, large_rows: np.ndarray
) -> np.ndarray:
    with np.errstate(over="ignore", invalid="ignore"):
        scores = (queries @ shard.T).astype(np.int64)
    if (large_queries := _exceeds_double_precision(queries)).any():
        scores[large_queries] = _arbitrary_precision_products(
            queries[large_queries], shard
        )
    if large_rows.any():
        scores[:, large_rows] = _arbitrary_precision_products(
            queries, shard[large_rows]
        )
    return scores


def _top_k_mask(scores: np.ndarray, excluded: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of each row's ``k`` highest scores without a full sort. Ties go to the leftmost column."""
    if scores.shape[1] <= k:
        return ~excluded
    scores[excluded] = -np.inf if scores.dtype.kind == "f" else -_MAX_SCORE - 1
    kth_score = np.partition(scores, -k, axis=1)[:, [-k]]
    selected = scores >= kth_score
    if len(tied_rows := np.flatnonzero(selected.sum(axis=1) > k)):
        above = scores[tied_rows] > kth_score[tied_rows]
        tied = scores[tied_rows] == kth_score[tied_rows]
        selected[tied_rows] = above | (
            tied & (tied.cumsum(axis=1) <= k - above.sum(axis=1, keepdims=True))
        )
    return selected & ~excluded


def top_inner_products(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    *,
    scale: float | None = None,
    shard_rows: int = 8192,
    block_rows: int = 4096,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    With ``scale``, each component x is quantised to floor(scale * x) and scores are exact integers, clamped to
    the 64-bit range. Otherwise scores are doubles. Ties go to the smaller id.

    Rows with a null id, a null vector, or a null or non-finite component are skipped. A query is compared only with
    vectors of the same dimension, excluding rows with its own id; all candidates are returned if there are fewer
    than ``k``. Duplicate corpus rows are separate candidates, while queries are deduplicated by id, keeping the
    minimum vector. Other columns are ignored. Reduce ``shard_rows`` and ``block_rows`` for very high dimensions.
    """
    if min(k, shard_rows, block_rows) < 1:
        raise ValueError("k, shard_rows and block_rows must be positive")

    def search_tile(tile: dict) -> Iterator[Hits]:
        (ids, shard), (query_ids, block) = unpack_matrix(tile), unpack_matrix(
            tile, "query_ids", "queries"
        )
        if scale is not None:
            shard = _quantise(shard, scale)
            block = _quantise(block, scale)
        large_rows = _exceeds_double_precision(shard)
        batch_size = max(1, _SCORES_PER_BATCH // len(ids))
        for start in range(0, len(block), batch_size):
            batch_ids = query_ids[start : start + batch_size]
            batch = block[start : start + batch_size]
            scores = (
                np.nan_to_num(batch @ shard.T)
                if scale is None
                else _integer_products(batch, shard, large_rows)
            )
            query_idx, row_idx = np.nonzero(
                _top_k_mask(scores, batch_ids[:, None] == ids, k)
            )
            yield batch_ids[query_idx], -scores[query_idx, row_idx], ids[row_idx]

    with workspace(corpus.sparkSession, "search") as scratch:
        with limit_matrices_per_file(corpus.sparkSession):
            shards = scratch.table(
                pack_matrices(
                    select_vectors(corpus, id_column, vector_column), shard_rows
                )
            )
        passes = iter_query_passes(
            scratch, select_vectors(queries, id_column, vector_column), block_rows, k
        )
        top_k = search_top_k(
            passes, shards, search_tile, k, "double" if scale is None else "long"
        )
    return top_k.select(
        "query_id", "rank", col("id").alias("vec_id"), (-col("cost")).alias("score")
    )
