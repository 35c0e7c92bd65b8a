"""Approximate nearest neighbour search: one HNSW graph per shard, searched in tiles and merged per query.

The index is a DataFrame with one row per shard, so it can be written as Parquet and searched many times.
Every valid row is indexed. Identical vectors in a shard share one node, so duplicates cannot fill neighbour lists.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import exists

from tillhouse.llm.arrays import positions_in_runs
from tillhouse.llm.frames import materialise, workspace
from tillhouse.llm.small_world import BATCH_SIZE, NO_NODE, HnswGraph
from tillhouse.llm.vectors import (
    Hits,
    search_top_k,
    repartition_and_pack,
    limit_matrices_per_file,
    select_vectors,
    iter_query_passes,
    unpack_matrix,
)

# ``matrix`` has one row per node, ``node_sizes`` holds the number of ``ids`` mapped to each node, and
# ``neighbours`` stores the graph's layers, bottom first, as one flat array of int32 node ids.
INDEX_SCHEMA = (
    "lane int, width int, ids binary, matrix binary, "
    "node_sizes binary, links long, layer_sizes array<long>, neighbours binary"
)


def _build_index_row(
    shard: pa.RecordBatch, ids: np.ndarray, matrix: np.ndarray, links: int, beam: int
) -> pa.RecordBatch:
    unique_vectors, inverse = np.unique(matrix, axis=0, return_inverse=True)
    permutation = np.random.default_rng(0).permutation(len(unique_vectors))
    nodes = permutation[inverse.ravel()]
    graph = HnswGraph.build(unique_vectors[np.argsort(permutation)], links, beam)
    return pa.record_batch(
        {
            "lane": shard["lane"],
            "width": shard["width"],
            "ids": [ids[np.argsort(nodes, kind="stable")].tobytes()],
            "matrix": [graph.points.tobytes()],
            "node_sizes": [np.bincount(nodes).astype(np.int32).tobytes()],
            "links": [links],
            "layer_sizes": [graph.layer_sizes],
            "neighbours": [graph.neighbours.tobytes()],
        }
    )


def build_index(
    corpus: DataFrame,
    *,
    links: int = 16,
    beam: int = 64,
    shard_rows: int = 8192,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Index ``corpus`` in shards of about ``shard_rows`` rows, with ``links`` neighbours per node and layer.

    A row is skipped if its id is null, or its vector is null, zero, empty, or has a null or non-finite
    component. Duplicate rows are all indexed, and other columns are ignored. The index depends only on the
    rows, not on how they are partitioned.
    """
    if links < 2 or min(beam, shard_rows) < 1:
        raise ValueError(
            "a graph needs at least two links per node, a beam of one and a row per shard"
        )

    def index_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for idx in range(len(batch)):
                shard = batch[idx : idx + 1]
                ids, matrix = unpack_matrix(shard.to_pylist()[0])
                if (is_nonzero := matrix.any(axis=1)).any():
                    yield _build_index_row(
                        shard, ids[is_nonzero], matrix[is_nonzero], links, beam
                    )

    shards = repartition_and_pack(
        select_vectors(corpus, id_column, vector_column), corpus.count(), shard_rows
    )
    with limit_matrices_per_file(corpus.sparkSession):
        return materialise(shards.mapInArrow(index_shards, INDEX_SCHEMA), "graph-index")


def _search_tile(tile: dict, k: int, beam: int) -> Iterator[Hits]:
    (ids, points), (query_ids, block) = unpack_matrix(tile), unpack_matrix(
        tile, "query_ids", "queries"
    )
    graph = HnswGraph(
        points,
        tile["links"],
        tile["layer_sizes"],
        np.frombuffer(tile["neighbours"], np.int32),
    )
    node_sizes = np.frombuffer(tile["node_sizes"], np.int32)
    sorted_ids = np.sort(ids)
    node_starts = np.cumsum(node_sizes) - node_sizes

    for start in range(0, len(block), BATCH_SIZE):
        batch_ids = query_ids[start : start + BATCH_SIZE]
        queries = block[start : start + BATCH_SIZE]
        candidates = graph.search(queries, beam)
        query_idx = np.nonzero(candidates != NO_NODE)[0]
        node_idx = candidates[candidates != NO_NODE]
        # Sum left to right so that floating-point rounding is identical on every machine.
        distances = np.sqrt(
            np.cumsum(np.square(points[node_idx] - queries[query_idx]), axis=1)[:, -1]
        )

        n_self_matches = np.searchsorted(
            sorted_ids, batch_ids, "right"
        ) - np.searchsorted(sorted_ids, batch_ids)
        hit_counts = np.minimum(node_sizes[node_idx], k + n_self_matches[query_idx])
        hit_ids = ids[
            np.repeat(node_starts[node_idx], hit_counts) + positions_in_runs(hit_counts)
        ]
        hit_query_ids = np.repeat(batch_ids[query_idx], hit_counts)
        distances = np.repeat(distances, hit_counts)
        is_not_self = hit_ids != hit_query_ids
        yield hit_query_ids[is_not_self], distances[is_not_self], hit_ids[is_not_self]


def nearest_neighbours(
    queries: DataFrame,
    index: DataFrame,
    k: int,
    *,
    beam: int = 128,
    block_rows: int = 4096,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each query's approximate ``k`` nearest rows: ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    The score is the exact Euclidean distance in double precision, and ties go to the smaller id. A wider ``beam``
    improves recall. Queries are filtered by the same rules as ``build_index`` and deduplicated by id, keeping the
    minimum vector. A query is compared only with vectors of the same dimension, excluding rows with its own id;
    all candidates are returned if there are fewer than ``k``.
    """
    if min(k, block_rows) < 1:
        raise ValueError("k and block_rows must be positive")
    nonzero_queries = select_vectors(queries, id_column, vector_column).filter(
        exists("vector", lambda x: x != 0)
    )
    with workspace(index.sparkSession, "search") as scratch:
        passes = iter_query_passes(scratch, nonzero_queries, block_rows, k)
        top_k = search_top_k(
            passes,
            index,
            lambda tile: _search_tile(tile, k, max(beam, 2 * k)),
            k,
            "double",
        )
    return top_k.toDF("query_id", "rank", "vec_id", "score")
