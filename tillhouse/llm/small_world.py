"""Hierarchical navigable small world (HNSW) graph for one shard (Malkov and Yashunin, 2018), stored in flat arrays.

Nodes are numbered from the highest level down, so layer ``l`` holds the first ``layer_sizes[l]`` nodes and
node 0 is the entry point. Each layer is a matrix with one adjacency list per node, padded with ``NO_NODE``.
Searches and insertions are batched so that NumPy can vectorise the inner loops.
"""

from __future__ import annotations

import numpy as np

from tillhouse.llm.arrays import positions_in_runs

NO_NODE = -1
BATCH_SIZE = 256
_MAX_DISTANCE = np.finfo(np.float64).max
# Distances are computed in chunks small enough to fit in the CPU cache.
_COMPONENTS_PER_BATCH = 15_000


class HnswGraph:
    """HNSW index with up to ``links`` neighbours per node, or twice as many in the bottom layer.

    The bottom layer has an extra slot linking each node to the next. This ring keeps every node reachable.
    """

    def __init__(
        self,
        points: np.ndarray,
        links: int,
        layer_sizes: list[int],
        neighbours: np.ndarray | None = None,
    ):
        widths = [2 * links + 1] + [links] * (len(layer_sizes) - 1)
        ends = np.cumsum(np.multiply(layer_sizes, widths))
        self.points = points
        self.links = links
        self.layer_sizes = layer_sizes
        self.neighbours = (
            np.full(ends[-1], NO_NODE, np.int32) if neighbours is None else neighbours
        )
        self._layers = [
            flat.reshape(-1, width)
            for flat, width in zip(np.split(self.neighbours, ends[:-1]), widths)
        ]

    @classmethod
    def build(cls, points: np.ndarray, links: int, beam_width: int) -> HnswGraph:
        """Build a graph by inserting ``points`` in growing batches. Points must be distinct and in random order."""
        layer_sizes = [len(points)]
        while layer_sizes[-1] >= 2 * links:
            layer_sizes.append(layer_sizes[-1] // links)
        graph = cls(points, links, layer_sizes)
        inserted = 1
        with np.errstate(over="ignore", invalid="ignore"):
            while inserted < len(points):
                end = min(len(points), inserted + min(BATCH_SIZE, 1 + inserted // 4))
                graph._insert(np.arange(inserted, end), beam_width)
                inserted = end
        graph._layers[0][:, -1] = np.roll(np.arange(len(points)), -1)
        ring = graph._layers[0][:, -1:]
        selected = graph._layers[0][:, :-1]
        selected[selected == ring] = NO_NODE
        return graph

    def search(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Return the ``beam_width`` approximate nearest neighbours of each query, nearest first."""
        entry_points = np.zeros(len(queries), np.int32)
        with np.errstate(over="ignore", invalid="ignore"):
            for layer in self._layers[:0:-1]:
                entry_points = self._search_layer(layer, queries, entry_points, 1)[:, 0]
            return self._search_layer(
                self._layers[0], queries, entry_points, beam_width
            )

    def _squared_distances(self, origins: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        offsets = self.points.take(nodes, axis=0)
        offsets -= origins
        return np.minimum(np.einsum("...i,...i->...", offsets, offsets), _MAX_DISTANCE)

    def _distances_from(
        self, queries: np.ndarray, query_indices: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        distances = np.empty(len(nodes))
        step = 1 + _COMPONENTS_PER_BATCH // queries.shape[1]
        for start in range(0, len(nodes), step):
            chunk = slice(start, start + step)
            distances[chunk] = self._squared_distances(
                queries.take(query_indices[chunk], axis=0), nodes[chunk]
            )
        return distances

    def _search_layer(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ) -> np.ndarray:
        """Run a best-first search, expanding each query's nearest unexpanded node until none is left in its beam."""
        shape = (len(queries), beam_width)
        active = np.arange(len(queries))
        beam = np.full(shape, NO_NODE, np.int32)
        distances = np.full(shape, np.inf)
        unexpanded = np.zeros(shape, bool)
        beam[:, 0], distances[:, 0], unexpanded[:, 0] = (
            entry_points,
            self._squared_distances(queries, entry_points),
            True,
        )
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[active, entry_points] = visited[:, NO_NODE] = True
        # After flattening, NO_NODE indexes the sentinel column at the end of the previous row.
        visited = visited.ravel()

        while len(active):
            beam_index = unexpanded[active].argmax(axis=1)
            unexpanded[active, beam_index] = False
            candidates = layer[beam[active, beam_index]]
            flat_indices = active[:, None] * (len(layer) + 1) + candidates
            unvisited = np.flatnonzero(~visited[flat_indices])
            visited[flat_indices.take(unvisited)] = True
            candidate_distances = np.full(candidates.shape, np.inf)
            candidate_distances.put(
                unvisited,
                self._distances_from(
                    queries,
                    active[unvisited // candidates.shape[1]],
                    candidates.take(unvisited),
                ),
            )

            is_closer = candidate_distances < distances[active, -1:]
            candidate_distances[~is_closer] = np.inf
            improved = is_closer.any(axis=1)
            rows = active[improved]
            nearest = np.argsort(
                np.hstack([distances[rows], candidate_distances[improved]]),
                axis=1,
                kind="stable",
            )[:, :beam_width]
            nearest = nearest + np.arange(len(rows))[:, None] * (
                beam_width + candidates.shape[1]
            )
            for current, added in (
                (distances, candidate_distances),
                (beam, candidates),
                (unexpanded, is_closer),
            ):
                current[rows] = np.hstack([current[rows], added[improved]]).take(
                    nearest
                )
            active = active[unexpanded[active].any(axis=1)]
        return beam

    def _insert(self, nodes: np.ndarray, beam_width: int) -> None:
        points = self.points[nodes]
        entry_points = np.zeros(len(nodes), np.int32)
        for layer in [*self._layers[:0:-1], self._layers[0][:, :-1]]:
            in_layer = nodes < len(layer)
            candidates = self._search_layer(
                layer, points, entry_points, beam_width if in_layer.any() else 1
            )
            entry_points = candidates[:, 0]
            if in_layer.any():
                selected = self._spread_out(
                    nodes[in_layer], candidates[in_layer], self.links
                )
                layer[nodes[in_layer], : self.links] = selected
                self._link_back(
                    layer,
                    nodes[in_layer][np.nonzero(selected != NO_NODE)[0]],
                    selected[selected != NO_NODE],
                )

    def _spread_out(
        self, nodes: np.ndarray, candidates: np.ndarray, max_neighbours: int
    ) -> np.ndarray:
        """Select up to ``max_neighbours`` neighbours per node, nearest first, using the HNSW selection heuristic.

        A candidate is pruned if it is closer to an already selected neighbour than to the node itself.
        """
        offsets = self.points[candidates] - self.points[nodes, None]
        dot_products = offsets @ offsets.transpose(0, 2, 1)
        remaining_distances = np.where(
            candidates == NO_NODE,
            np.inf,
            np.minimum(dot_products.diagonal(0, 1, 2), _MAX_DISTANCE),
        )
        rows = np.arange(len(nodes))
        selected = np.full((len(nodes), max_neighbours), NO_NODE, np.int32)
        for slot in range(max_neighbours):
            nearest = remaining_distances.argmin(axis=1)
            distance = remaining_distances[rows, nearest]
            selected[:, slot] = np.where(
                distance < np.inf, candidates[rows, nearest], NO_NODE
            )
            remaining_distances[2 * dot_products[rows, nearest] > distance[:, None]] = (
                np.inf
            )
            remaining_distances[rows, nearest] = np.inf
        return selected

    def _link_back(
        self, layer: np.ndarray, sources: np.ndarray, targets: np.ndarray
    ) -> None:
        """Add reverse edges from each target to its nearest new sources, pruning adjacency lists that overflow."""
        width = layer.shape[1]
        sources = sources[
            np.lexsort(
                (self._squared_distances(self.points[targets], sources), targets)
            )
        ]
        nodes, counts = np.unique(targets, return_counts=True)
        ranks = positions_in_runs(counts)
        target_indices = np.repeat(np.arange(len(nodes)), counts)
        new_neighbours = np.full(
            (len(nodes), min(counts.max(), width)), NO_NODE, np.int32
        )
        new_neighbours[target_indices[ranks < width], ranks[ranks < width]] = sources[
            ranks < width
        ]

        candidates = np.sort(np.hstack([layer[nodes], new_neighbours]), axis=1)[:, ::-1]
        layer[nodes] = candidates[:, :width]
        overflow_rows = np.flatnonzero(candidates[:, width] != NO_NODE)
        for start in range(0, len(overflow_rows), BATCH_SIZE):
            rows = overflow_rows[start : start + BATCH_SIZE]
            layer[nodes[rows]] = self._spread_out(nodes[rows], candidates[rows], width)
