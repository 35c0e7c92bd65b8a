"""Build a spanning forest of fingerprints within a given Hamming distance, using the Gray-order index.

Fingerprints are range-partitioned by Gray rank at quantile boundaries, which keeps partitions balanced under
skew. Each task indexes one range, probes it with its own members and with fingerprints routed from other
ranges, and emits only the edges that connect separate components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, percentile_approx, shiftrightunsigned

from tillhouse.llm.arrays import build_list_array, union_components
from tillhouse.llm.gray_index import (
    FOLDS,
    GrayIndex,
    RangeRouter,
    gray_rank,
    most_aligned_between,
)

# Target number of fingerprints indexed per task.
RANGE_SIZE = 100_000
_SIGN_BIT = np.uint64(1 << 63)


def _compute_range_boundaries(fingerprints: DataFrame, n_ranges: int) -> np.ndarray:
    """Return bit-aligned Gray ranks that split ``fingerprints`` roughly evenly. Collects one value per range."""
    if n_ranges < 2:
        return np.empty(0, np.uint64)
    ranks = fingerprints.select(col("fingerprint").alias("rank"))
    rank = col("rank")
    for shift in FOLDS:
        ranks = ranks.select(
            rank.bitwiseXOR(shiftrightunsigned(rank, shift)).alias("rank")
        )
    midpoints = [(range_id + 0.5) / n_ranges for range_id in range(n_ranges)]
    signed = ranks.select(
        percentile_approx(
            rank.bitwiseXOR(-(1 << 63)), midpoints, max(1000, 10 * n_ranges)
        )
    ).first()[0]
    quantiles = np.array(signed, np.int64).view(np.uint64) ^ _SIGN_BIT
    return np.unique(most_aligned_between(quantiles[:-1], quantiles[1:]))


def _pack_by_range(
    fingerprints: np.ndarray, range_ids: np.ndarray, visiting: bool
) -> pa.RecordBatch:
    unique_ids, sizes = np.unique(range_ids, return_counts=True)
    packed = build_list_array(fingerprints[np.argsort(range_ids)].view(np.int64), sizes)
    return pa.record_batch(
        {
            "range": unique_ids,
            "visiting": np.full(len(unique_ids), visiting),
            "fingerprints": packed,
        }
    )


def _unpack_ranges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, bool, np.ndarray]]:
    for batch in batches:
        for range_id, is_probe, packed in zip(*batch.columns):
            yield range_id.as_py(), is_probe.as_py(), packed.values.to_numpy().view(
                np.uint64
            )


def _build_spanning_forest(
    index: GrayIndex, members: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each range member's connected-component root (its lowest index) and edges spanning those components."""
    roots = np.arange(len(members))
    edges = []
    pending = [np.empty((2, 0), np.int64)]
    n_pending = 0
    for pairs in index.search(members, max_distance, skipped=roots + 1):
        pending.append(np.stack(pairs))
        n_pending += len(pairs[0])
        if n_pending > len(members):
            edges.append(union_components(roots, np.hstack(pending)))
            pending, n_pending = pending[:1], 0
    edges.append(union_components(roots, np.hstack(pending)))
    return roots, np.hstack(edges)


def _build_edge_batch(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"left": left.view(np.int64), "right": right.view(np.int64)})


def find_near_duplicate_edges(
    fingerprints: DataFrame, n_ranges: int, max_distance: int
) -> DataFrame:
    """Return ``left``/``right`` edges within ``max_distance`` giving the same connected components as all such pairs.

    The values of ``fingerprint`` must be distinct.
    """
    router = RangeRouter(_compute_range_boundaries(fingerprints, n_ranges))

    def route_to_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = batch["fingerprint"].to_numpy().view(np.uint64)
            yield _pack_by_range(codes, router.home(codes), visiting=False)
            yield _pack_by_range(*router.visits(codes, max_distance), visiting=True)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexed_range_id = None
        for (range_id, is_probe), chunks in groupby(
            _unpack_ranges(batches), key=lambda chunk: chunk[:2]
        ):
            if not is_probe:
                members = np.concatenate([codes for *_, codes in chunks])
                members = members[np.argsort(gray_rank(members))]
                indexed_range_id = range_id
                index = GrayIndex(members)
                roots, (left, right) = _build_spanning_forest(
                    index, members, max_distance
                )
                yield _build_edge_batch(members[left], members[right])
            elif range_id == indexed_range_id:
                for *_, probes in chunks:
                    for probe_idx, member_idx in index.search(probes, max_distance):
                        unique_idx = np.unique(
                            probe_idx * len(members) + roots[member_idx],
                            return_index=True,
                        )[1]
                        yield _build_edge_batch(
                            probes[probe_idx[unique_idx]],
                            members[member_idx[unique_idx]],
                        )

    return (
        fingerprints.mapInArrow(
            route_to_ranges, "range long, visiting boolean, fingerprints array<long>"
        )
        .repartitionById(max(n_ranges, 1), col("range").cast("int"))
        .sortWithinPartitions("range", "visiting")
        .mapInArrow(search_partition, "left long, right long")
    )
