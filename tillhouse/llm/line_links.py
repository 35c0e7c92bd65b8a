"""Verify candidates by edit similarity, producing edges that connect the similar lines in each candidate set.

Candidate sets (``family``) with the same representative, their minimum node id, form a cluster (``circle``). A line
is shuffled once per cluster, however many of the cluster's sets contain it, and each task processes whole clusters.
Tasks emit only edges that merge two components, so rejected pairs produce no rows or downstream work.

A cluster too large for one tile is split across several, with the representative replicated to each. This resolves
large groups of near-duplicates. If a candidate set still spans several components, the lines outside its largest
component are compared with the whole set in additional tiles.

As the corpus grows, each line falls into more clusters by chance. Clusters are therefore processed in enough rounds
to keep the number of line copies per round below the total line count. Each round's files are freed before the next.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    max_by,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tillhouse.llm.arrays import (
    code_points,
    run_starts,
    slices_by_size,
    union_components,
)
from tillhouse.llm.edit_distance import batch_within_edits
from tillhouse.llm.frames import Workspace, workspace
from tillhouse.llm.link_groups import find_component_roots
from tillhouse.operators.lookup import find_hot_key_hashes_from_counts, join_lookup

# Maximum bytes in each half of a tile. A fixed per-line overhead also bounds the number of lines.
CHUNK_BYTES = 2 << 20
_BYTES_PER_LINE = 1024
# A round may always hold this many line copies, however small the corpus is.
COPIES_IN_ANY_TURN = 1 << 19
_TILE_BYTES_AT_ONCE = 12 << 20
_CHARACTERS_PER_BATCH = 1 << 16
_PAIRS_PER_BATCH = 1 << 15
_MAX_CACHED_PAIRS = 1 << 18


def _allowed_edits(
    longer_length: np.ndarray | int, min_similarity: float
) -> np.ndarray:
    return np.floor((1 - min_similarity) * longer_length + 1e-9).astype(int)


def _character_counts(lines: list[str]) -> np.ndarray:
    char_bins = code_points("".join(lines)) & 63
    row_offsets = np.repeat(np.arange(len(lines)) * 64, [*map(len, lines)])
    return (
        np.bincount(row_offsets + char_bins, minlength=64 * len(lines))
        .astype(np.int32)
        .reshape(-1, 64)
    )


class _LineComponents:
    """Union-find over distinct lines. Components are merged when two of their lines are verified as similar."""

    def __init__(
        self, texts: list[str], component_ids: np.ndarray, min_similarity: float
    ):
        self._texts = texts
        self._lengths = np.array([*map(len, texts)])
        self._allowed = _allowed_edits(self._lengths, min_similarity)
        batches = slices_by_size(self._lengths, _CHARACTERS_PER_BATCH)
        self._counts = np.vstack([_character_counts(texts[batch]) for batch in batches])
        self._names, self._parts = np.unique(component_ids, return_inverse=True)
        self._roots = np.arange(len(self._names))
        self._tried = set()

    def are_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._roots[self._parts[left]] != self._roots[self._parts[right]]

    def open_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the pairs in different components whose lengths allow a match, each encoded as one integer."""
        max_edits = np.maximum(self._allowed[left], self._allowed[right])
        is_candidate = self.are_apart(left, right) & (
            np.abs(self._lengths[left] - self._lengths[right]) <= max_edits
        )
        return (np.minimum(left, right) * len(self._texts) + np.maximum(left, right))[
            is_candidate
        ]

    def join_similar(self, pair_keys: np.ndarray) -> None:
        pair_keys = np.sort(pair_keys)
        pairs = np.stack(np.divmod(pair_keys[run_starts(pair_keys)], len(self._texts)))
        weights = self._lengths[pairs[0]] + _TILE_BYTES_AT_ONCE // _PAIRS_PER_BATCH
        for batch in slices_by_size(weights, _TILE_BYTES_AT_ONCE):
            candidates = self._untried(self._alike_in_characters(pairs[:, batch]))
            texts_by_side = (
                [self._texts[index] for index in side] for side in candidates.tolist()
            )
            is_similar = batch_within_edits(
                *texts_by_side, self._allowed[candidates].max(axis=0)
            )
            union_components(self._roots, self._parts[candidates[:, is_similar]])

    def links(self) -> pa.RecordBatch:
        is_merged = self._roots != np.arange(len(self._roots))
        return pa.record_batch(
            {
                "node": self._names[is_merged],
                "root": self._names[self._roots[is_merged]],
            }
        )

    def _alike_in_characters(self, pairs: np.ndarray) -> np.ndarray:
        """Keep the unconnected pairs whose character counts allow a match.

        One edit fixes at most one extra and one missing character, which gives a lower bound on edit distance.
        """
        left, right = pairs
        count_diff = np.abs(self._counts[left] - self._counts[right]).sum(axis=1)
        min_edits = (
            count_diff + np.abs(self._lengths[left] - self._lengths[right])
        ) // 2
        return pairs[
            :,
            (min_edits <= self._allowed[pairs].max(axis=0))
            & self.are_apart(left, right),
        ]

    def _untried(self, pairs: np.ndarray) -> np.ndarray:
        """Return the pairs not yet compared and add them to the cache.

        Lines that share a passage appear together in many candidate sets. Evicting a pair only costs another comparison.
        """
        if len(self._tried) > _MAX_CACHED_PAIRS:
            self._tried.clear()
        pair_keys = (pairs[0] * len(self._texts) + pairs[1]).tolist()
        is_new = np.array([key not in self._tried for key in pair_keys], bool)
        self._tried.update(pair_keys)
        return pairs[:, is_new]


def _tile_starts(tiles: pa.Table) -> np.ndarray:
    return run_starts(tiles["circle"].to_numpy(), tiles["tile"].to_numpy())


def _iter_complete_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer = []
    for batch in filter(len, batches):
        buffer.append(batch)
        if sum(buffered.nbytes for buffered in buffer) >= _TILE_BYTES_AT_ONCE:
            tiles = pa.Table.from_batches(buffer)
            if last_tile_start := _tile_starts(tiles)[-1]:
                yield tiles[:last_tile_start]
                buffer = tiles[last_tile_start:].to_batches()
    if buffer:
        yield pa.Table.from_batches(buffer)


def _find_similarity_edges(tiles: pa.Table, min_similarity: float) -> pa.RecordBatch:
    """Compare each line with the first line of its candidate sets, then with the rest only if still unconnected."""
    _, first_indices, line_indices = np.unique(
        tiles["node"].to_numpy(), return_index=True, return_inverse=True
    )
    texts = tiles["line"].take(first_indices).to_numpy().tolist()
    components = _LineComponents(
        texts, tiles["part"].to_numpy()[first_indices], min_similarity
    )
    row_indices = np.repeat(
        np.arange(len(tiles)), pc.list_value_length(tiles["families"]).to_numpy()
    )
    set_ids = pc.list_flatten(tiles["families"]).to_numpy()
    tile_ids = _tile_starts(tiles).searchsorted(row_indices, "right")
    order = np.lexsort([set_ids, tile_ids])
    members = line_indices[row_indices[order]]
    starts = run_starts(set_ids[order], tile_ids[order])
    sizes = np.diff(starts, append=len(members))
    representatives = np.repeat(members[starts], sizes)
    ends = np.repeat(starts + sizes, sizes)
    components.join_similar(components.open_pairs(representatives, members))

    is_unmatched = components.are_apart(representatives, members)
    unmatched_first = np.argsort(2 * ends - is_unmatched, kind="stable")
    members = members[unmatched_first]
    left = np.flatnonzero(is_unmatched[unmatched_first])
    pending_pairs, offset = left[:0], 1
    while len(left := left[left + offset < ends[left]]):
        pending_pairs = np.append(
            pending_pairs, components.open_pairs(members[left], members[left + offset])
        )
        # Flush early: near-duplicates merge within a few comparisons, so their remaining pairs can be skipped.
        if offset in (1, 4, 16) or len(pending_pairs) >= _PAIRS_PER_BATCH:
            components.join_similar(pending_pairs)
            pending_pairs = pending_pairs[:0]
        offset += 1
    components.join_similar(pending_pairs)
    return components.links()


def _find_tile_edges(lines_df: DataFrame, min_similarity: float) -> DataFrame:
    """Return (``node``, ``root``) edges between components with similar lines in the same tile and candidate set."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles in _iter_complete_tiles(batches):
            yield _find_similarity_edges(tiles, min_similarity)

    return (
        lines_df.select("circle", "tile", "families", "part", "node", "line")
        .repartition("circle", "tile")
        .sortWithinPartitions("circle", "tile", "node")
        .mapInArrow(find_edges, "node long, root long")
    )


def _repair_tiles(
    work: Workspace, members_df: DataFrame, edges_df: DataFrame
) -> DataFrame:
    """Build tiles that pair each line outside a candidate set's largest component with every line in that set."""
    component, num_chunks, num_unmatched_chunks = map(
        col, ["part", "chunks", "stray_chunks"]
    )
    lines_df = members_df.select("node", "line").distinct()
    members_df = join_lookup(
        members_df, find_component_roots(work, edges_df), ["node"]
    ).withColumn("part", coalesce("root", "node"))
    members_df = work.table(
        members_df.select(
            explode("families").alias("family"), "node", "weight", component
        )
    )

    components_df = members_df.groupBy("family", component).agg(
        F.sum("weight").alias("weight")
    )
    tile_plans_df = components_df.groupBy("family").agg(
        max_by(component, "weight").alias("largest"),
        ceil(F.sum("weight") / CHUNK_BYTES).alias("chunks"),
        ceil((F.sum("weight") - F.max("weight")) / CHUNK_BYTES).alias("stray_chunks"),
    )
    tile_plans_df = work.table(tile_plans_df.filter(num_unmatched_chunks > 0))
    members_df = join_lookup(
        members_df,
        tile_plans_df,
        ["family"],
        "inner",
        hot=find_hot_key_hashes_from_counts(tile_plans_df, ["family"], "chunks"),
    )
    members_df = join_lookup(members_df, lines_df, ["node"])

    chunk_id, unmatched_chunk_id = (
        pmod(xxhash64("node"), count) for count in (num_chunks, num_unmatched_chunks)
    )
    member_tiles = sequence(chunk_id, num_unmatched_chunks * num_chunks - 1, num_chunks)
    unmatched_tiles = sequence(
        unmatched_chunk_id * num_chunks, (unmatched_chunk_id + 1) * num_chunks - 1
    )
    in_largest_component = component == col("largest")
    tile_ids = when(in_largest_component, member_tiles).otherwise(
        array_union(member_tiles, unmatched_tiles)
    )
    members_df = members_df.withColumns(
        {"circle": col("family"), "families": array("family")}
    )
    return members_df.withColumn("tile", explode(tile_ids))


def _find_cluster_edges(
    work: Workspace, members_df: DataFrame, lines_df: DataFrame, min_similarity: float
) -> DataFrame:
    """Find the edges within complete clusters. ``members_df`` has ``circle``, ``node`` and ``families`` columns."""
    node, num_chunks = col("node"), col("chunks")
    # Each line belongs to a bounded number of candidate sets, so this join has no hot keys.
    members_df = members_df.join(lines_df.hint("merge"), "node")
    members_df = work.table(
        members_df.withColumn("weight", octet_length("line") + _BYTES_PER_LINE)
    )

    cluster_sizes_df = members_df.groupBy("circle").agg(
        ceil(F.sum("weight") / CHUNK_BYTES).alias("chunks")
    )
    large_clusters_df, large_cluster_count = work.counted(
        cluster_sizes_df.filter(num_chunks > 1)
    )
    tiles_df = members_df.withColumns({"part": node, "tile": lit(0)})
    if not large_cluster_count:
        return _find_tile_edges(tiles_df, min_similarity)

    tiles_df = join_lookup(
        tiles_df,
        large_clusters_df,
        ["circle"],
        hot=find_hot_key_hashes_from_counts(large_clusters_df, ["circle"], "chunks"),
    )
    num_tiles = coalesce(num_chunks, lit(1))
    assigned_tile = array(pmod(xxhash64(node), num_tiles))
    all_tiles = sequence(lit(0), num_tiles - 1)
    salted_df = tiles_df.withColumn(
        "tile", explode(when(node == col("circle"), all_tiles).otherwise(assigned_tile))
    )
    edges_df = work.table(_find_tile_edges(salted_df, min_similarity))
    return edges_df.union(
        _find_tile_edges(
            _repair_tiles(work, tiles_df.filter(num_chunks > 1), edges_df),
            min_similarity,
        )
    )


def find_verified_edges(
    work: Workspace,
    members_df: DataFrame,
    lines_df: DataFrame,
    min_similarity: float,
    circles: DataFrame | None = None,
) -> DataFrame:
    """Return (``node``, ``root``) edges with the same connectivity as all similar pairs within each candidate set.

    ``members_df`` has ``family`` and ``node``. ``lines_df`` has one row per ``node``, with its normalised ``line``.
    ``circles`` adds candidate sets that are already grouped into clusters, as ``circle``, ``node`` and ``families``.
    """
    representatives_df = members_df.groupBy("family").agg(
        F.min("node").alias("circle"), F.count("*").alias("size")
    )
    representatives_df, membership_count = work.counted(representatives_df, "size")
    members_df = join_lookup(
        members_df,
        representatives_df,
        ["family"],
        hot=find_hot_key_hashes_from_counts(representatives_df, ["family"], "size"),
    )
    members_df = members_df.groupBy("circle", "node").agg(
        collect_list("family").alias("families")
    )
    if circles is not None:
        members_df, membership_count = (
            members_df.unionByName(circles),
            membership_count + circles.count(),
        )
    num_rounds = 1 + membership_count // max(lines_df.count(), COPIES_IN_ANY_TURN)

    def find_round_edges(round_index: int) -> DataFrame:
        round_members_df = members_df.filter(
            pmod(xxhash64("circle"), lit(num_rounds)) == round_index
        )
        with workspace(lines_df.sparkSession, "circles") as temp_work:
            return work.table(
                _find_cluster_edges(
                    temp_work, round_members_df, lines_df, min_similarity
                )
            )

    return reduce(DataFrame.union, map(find_round_edges, range(num_rounds)))
