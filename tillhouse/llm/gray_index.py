"""A hierarchical index for Hamming-distance search over Gray order (based on Tang et al., EDBT 2015).

Neighbours in Gray order share most of their bits. Each node covers a contiguous run and stores the bits common
to that run that no ancestor stores. A search accumulates the Hamming distance as it descends, so it compares
shared bits once per subtree and prunes the subtree as soon as the distance exceeds the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from tillhouse.llm.arrays import ALL_BITS

FOLDS = (1, 2, 4, 8, 16, 32)
_FRONTIER_SIZE = 1 << 15


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the position of each 64-bit code in the reflected Gray sequence."""
    for shift in FOLDS:
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


def most_aligned_between(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Return the integer in ``(low, high]`` with the most trailing zero bits."""
    diff_mask = low ^ high
    for shift in FOLDS:
        diff_mask = diff_mask | (diff_mask >> np.uint64(shift))
    return high & ~(diff_mask >> np.uint64(1))


class GrayIndex:
    """An index of distinct ``patterns``, which must be sorted by Gray rank. Only bits set in ``masks`` are compared."""

    def __init__(self, patterns: np.ndarray, masks: np.ndarray | None = None):
        ranks = gray_rank(patterns)
        levels = [np.array([[0, len(patterns)]])]
        while len(runs := levels[-1][levels[-1][:, 1] - levels[-1][:, 0] > 1]):
            start, end = runs.T
            middle = np.searchsorted(
                ranks, most_aligned_between(ranks[start], ranks[end - 1])
            )
            levels.append(np.stack([start, middle, middle, end], axis=1).reshape(-1, 2))

        self._start, self._end = np.concatenate(levels).T.copy()
        is_internal = self._end - self._start > 1
        self._child = np.where(is_internal, 2 * np.cumsum(is_internal) - 1, 0)
        self._pattern = patterns[self._start]
        self._mask = (
            np.full(len(is_internal), ALL_BITS, np.uint64)
            if masks is None
            else masks[self._start]
        )
        for level_start, level_end in reversed(
            list(pairwise(np.cumsum([0, *map(len, levels)])))
        ):
            self._factor_out(
                level_start + np.flatnonzero(is_internal[level_start:level_end])
            )

    def _factor_out(self, parents: np.ndarray) -> None:
        """Move the bits common to both children up into their parent."""
        left = self._child[parents]
        right = self._child[parents] + 1
        shared = (
            self._mask[left]
            & self._mask[right]
            & ~(self._pattern[left] ^ self._pattern[right])
        )
        self._mask[parents] = shared
        self._mask[left] &= ~shared
        self._mask[right] &= ~shared

    def search(
        self, queries: np.ndarray, max_distance: int, skipped: np.ndarray | None = None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all (query, pattern) index pairs within ``max_distance`` bits, in batches of bounded size.

        ``skipped`` gives the number of leading patterns to ignore for each query.
        """
        stack = [
            (
                np.arange(len(queries)),
                np.zeros(len(queries), np.int64),
                np.zeros(len(queries), np.uint8),
            )
        ]
        while stack:
            query, node, dist = frontier = stack.pop()
            if len(query) > _FRONTIER_SIZE:
                stack += zip(*(np.array_split(part, 2) for part in frontier))
                continue
            dist = dist + np.bitwise_count(
                (queries[query] ^ self._pattern[node]) & self._mask[node]
            )
            is_candidate = dist <= max_distance
            child = self._child[node]
            if skipped is not None:
                is_candidate &= self._end[node] > skipped[query]
            if len(leaves := np.flatnonzero(is_candidate & (child == 0))):
                yield query[leaves], self._start[node[leaves]]
            if len(parents := np.flatnonzero(is_candidate & (child > 0))):
                left = child[parents]
                stack.append(
                    (
                        np.tile(query[parents], 2),
                        np.concatenate([left, left + 1]),
                        np.tile(dist[parents], 2),
                    )
                )


class RangeRouter:
    """Top-level index that routes a fingerprint to the Gray-order ranges that may contain its neighbours.

    ``boundaries`` holds the starting rank of every range after the first. Each range consists of a few aligned
    blocks of ranks, and all codes in a block share a bit prefix.
    """

    def __init__(self, boundaries: np.ndarray):
        self._cuts = boundaries
        blocks = []
        for range_id, (start, end) in enumerate(
            pairwise([0, *boundaries.tolist(), 1 << 64])
        ):
            while start < end:
                length = min(
                    start & -start or 1 << 64, 1 << (end - start).bit_length() - 1
                )
                blocks.append((start ^ start >> 1, -length & ALL_BITS, range_id))
                start += length
        patterns, masks, range_ids = np.array(blocks, np.uint64).T
        self._index = GrayIndex(patterns, masks)
        self._range_of_block = range_ids.astype(np.int64)

    def home(self, fingerprints: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._cuts, gray_rank(fingerprints), side="right")

    def visits(
        self, fingerprints: np.ndarray, max_distance: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each (fingerprint, range) to probe. Probing only later ranges finds each cross-range pair once."""
        own_range = self.home(fingerprints)
        n_ranges = len(self._cuts) + 1
        probe_keys = [np.empty(0, np.int64)]
        for query, block in self._index.search(fingerprints, max_distance):
            target_range = self._range_of_block[block]
            probe_keys.append(
                (query * n_ranges + target_range)[target_range > own_range[query]]
            )
        query, target_range = np.divmod(np.unique(np.concatenate(probe_keys)), n_ranges)
        return fingerprints[query], target_range
