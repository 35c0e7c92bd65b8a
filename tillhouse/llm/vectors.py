"""Shared helpers for both vector searches: packing rows into matrices, pairing matrices and merging top-k lists.

A tile pairs one query block with one corpus shard. Shards are materialised once and not shuffled again.
Queries are broadcast in size-bounded passes, so neither memory use nor shuffle files grow with the number of
queries. Each task merges the top-k lists of all its tiles before the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    flatten,
    forall,
    lit,
    octet_length,
    pmod,
    posexplode,
    sort_array,
    spark_partition_id,
    xxhash64,
)

from tillhouse.functions.text import column
from tillhouse.llm.arrays import build_list_array, positions_in_runs, run_starts
from tillhouse.llm.frames import Workspace, materialise_union
from tillhouse.session import session_setting

# Number of top-k lists per query combined in one step of the tree merge.
MERGE_FAN_IN = 32
# Memory budget for one pass's queries and their top-k lists. An oversized block gets its own pass.
PASS_BYTES = 32 << 20
_MATRICES_PER_FILE = 4

# Parallel arrays of query id, cost and corpus id for each hit. Lower cost is better.
Hits = tuple[np.ndarray, np.ndarray, np.ndarray]
TileSearch = Callable[[dict], Iterator[Hits]]


def select_vectors(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Select ``id`` and ``vector``, dropping rows where either is null. Components are not cast until packing."""
    vectors = df.select(
        column(id_column).cast("long").alias("id"),
        column(vector_column).alias("vector"),
    )
    return vectors.filter(col("id").isNotNull() & col("vector").isNotNull())


def _pack_finite_vectors(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one row packing the all-finite vectors into a float64 matrix, or nothing if there are none."""
    rows = pa.concat_batches(batches)
    components = (
        rows["vector"]
        .flatten()
        .cast(pa.float64(), safe=False)
        .to_numpy(zero_copy_only=False)
    )
    matrix = components.reshape(len(rows), rows["width"][0].as_py())
    if (is_finite := np.isfinite(matrix).all(axis=1)).any():
        packed = {
            "ids": [rows["id"].to_numpy()[is_finite].tobytes()],
            "matrix": [matrix[is_finite].tobytes()],
        }
        yield pa.record_batch(
            {"lane": rows["lane"][:1], "width": rows["width"][:1], **packed}
        )


def pack_matrices(vectors: DataFrame, max_rows: int) -> DataFrame:
    """Pack ``vectors`` without a shuffle into one row per matrix: ``lane``, ``width``, ``ids`` and ``matrix``.

    ``lane`` is the source partition id. Each matrix holds vectors of the same dimension, sorted by id.
    Vectors with a null or non-finite component are dropped.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_rows, current_width = [], 0, None
        for batch in filter(len, batches):
            starts = run_starts(batch["width"].to_numpy()).tolist()
            for start, end in zip(starts, [*starts[1:], len(batch)]):
                width = batch["width"][start]
                while start < end:
                    if buffer and (width != current_width or buffered_rows == max_rows):
                        yield from _pack_finite_vectors(buffer)
                        buffer, buffered_rows = [], 0
                    buffer.append(
                        batch[start : min(end, start + max_rows - buffered_rows)]
                    )
                    current_width = width
                    buffered_rows = buffered_rows + len(buffer[-1])
                    start = start + len(buffer[-1])
        if buffer:
            yield from _pack_finite_vectors(buffer)

    return (
        vectors.withColumns({"lane": spark_partition_id(), "width": F.size("vector")})
        .sortWithinPartitions("width", "id", "vector")
        .mapInArrow(pack_partition, "lane int, width int, ids binary, matrix binary")
    )


def repartition_and_pack(
    vectors: DataFrame, count: int, rows_per_matrix: int
) -> DataFrame:
    """Hash-partition about ``count`` vectors by id, regardless of input partitioning, and pack each partition.

    A partition that exceeds twice its target size because of duplicate ids is split into multiple matrices.
    """
    num_partitions = max(1, math.ceil(count / rows_per_matrix))
    partitioned = vectors.repartitionById(
        num_partitions, pmod(xxhash64("id"), lit(num_partitions)).cast("int")
    )
    return pack_matrices(partitioned, 2 * rows_per_matrix)


def limit_matrices_per_file(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap the rows per file. Parquet would otherwise buffer 100 matrices before checking their size."""
    return session_setting(
        spark, "spark.sql.files.maxRecordsPerFile", str(_MATRICES_PER_FILE)
    )


def unpack_matrix(
    tile: dict, ids: str = "ids", matrix: str = "matrix"
) -> tuple[np.ndarray, np.ndarray]:
    vector_ids = np.frombuffer(tile[ids], np.int64)
    return vector_ids, np.frombuffer(tile[matrix]).reshape(
        -1 if tile["width"] else len(vector_ids), tile["width"]
    )


def iter_query_passes(
    work: Workspace, queries: DataFrame, block_rows: int, k: int
) -> Iterator[DataFrame]:
    """Yield query blocks in passes of at most ``PASS_BYTES``, keeping only the minimum finite vector per id."""
    finite = queries.filter(
        forall("vector", lambda value: F.abs(value.cast("double")) < math.inf)
    )
    distinct = finite.groupBy("id").agg(F.min("vector").alias("vector"))
    blocks = repartition_and_pack(distinct, queries.count(), block_rows).toDF(
        "block", "width", "query_ids", "queries"
    )
    # Each hit stores three values, each the same size as an id.
    size = octet_length("query_ids").cast("long") * (1 + 3 * k) + octet_length(
        "queries"
    )
    blocks = work.table(blocks.withColumn("bytes", size))
    sizes = blocks.groupBy("block").agg(F.sum("bytes").alias("bytes"))
    last_block, max_block_bytes = sizes.agg(F.max("block"), F.max("bytes")).first()
    blocks_per_pass = max(1, PASS_BYTES // (max_block_bytes or PASS_BYTES))
    for first_block in range(0, (last_block or 0) + 1, blocks_per_pass):
        yield blocks.filter(
            col("block").between(first_block, first_block + blocks_per_pass - 1)
        ).drop("bytes")


def _top_k_hits(hits: list[Hits], k: int) -> Hits:
    """Return the top ``k`` hits for each query, ordered by query, cost and id."""
    query_ids, costs, ids = map(np.concatenate, zip(*hits))
    order = np.lexsort((ids, costs, query_ids))
    top_k = order[
        positions_in_runs(np.diff(run_starts(query_ids[order]), append=len(order))) < k
    ]
    return query_ids[top_k], costs[top_k], ids[top_k]


def search_pass(
    blocks: DataFrame, shards: DataFrame, search: TileSearch, k: int, cost_type: str
) -> DataFrame:
    """Search each shard with the ``blocks`` of matching width, returning ``hits`` per ``query_id`` and ``task``."""

    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hits_by_block: dict[int, list[Hits]] = {}
        for batch in batches:
            for position in range(len(batch)):
                [tile] = batch[position : position + 1].to_pylist()
                hits_by_block[tile["block"]] = [
                    _top_k_hits(
                        [*hits_by_block.get(tile["block"], []), *search(tile)], k
                    )
                ]
        for [(query_ids, costs, ids)] in hits_by_block.values():
            starts = run_starts(query_ids)
            hits = pa.StructArray.from_arrays([costs, ids], ["cost", "id"])
            hit_lists = build_list_array(hits, np.diff(starts, append=len(ids)))
            yield pa.record_batch({"query_id": query_ids[starts], "hits": hit_lists})

    tiles = shards.join(broadcast(blocks), "width")
    hit_lists = tiles.mapInArrow(
        search_tiles, f"query_id long, hits array<struct<cost:{cost_type},id:long>>"
    )
    return hit_lists.withColumn("task", spark_partition_id())


def _tree_merge_hits(hit_lists: DataFrame, num_tasks: int, k: int) -> DataFrame:
    merged = F.slice(sort_array(flatten(collect_list("hits"))), 1, k).alias("hits")
    while num_tasks > MERGE_FAN_IN:
        num_tasks = math.ceil(num_tasks / MERGE_FAN_IN)
        hit_lists = hit_lists.groupBy(
            "query_id", (col("task") % num_tasks).alias("task")
        ).agg(merged)
    ranked = (
        hit_lists.groupBy("query_id")
        .agg(merged)
        .select("query_id", posexplode("hits").alias("place", "hit"))
    )
    return ranked.select(
        "query_id", (col("place") + 1).alias("rank"), "hit.id", "hit.cost"
    )


def search_top_k(
    passes: Iterator[DataFrame],
    shards: DataFrame,
    search: TileSearch,
    k: int,
    cost_type: str,
) -> DataFrame:
    """Search the materialised ``shards`` one pass at a time, returning ``query_id``, ``rank``, ``id`` and ``cost``.

    Each pass is written before the next starts, so losing an executor only requires recomputing the current pass.
    """
    num_tasks = (
        shards.select(spark_partition_id().alias("task")).agg(F.max("task")).first()[0]
        or 0
    ) + 1
    results = (
        _tree_merge_hits(
            search_pass(blocks, shards, search, k, cost_type), num_tasks, k
        )
        for blocks in passes
    )
    return materialise_union(shards.sparkSession, results, "neighbours")
