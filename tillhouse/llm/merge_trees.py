"""Apply byte-pair encoding (BPE) merges using a segment tree over the ranks of adjacent pairs.

Each piece of text is a linked list of symbols. Leaf ``i`` of its tree holds ``rank * width + i`` for the pair that
starts at symbol ``i``, and each internal node holds the minimum of its children. The root is thus the leftmost pair
with the lowest rank. A merge updates three leaves and their ancestors, so a piece of n bytes costs O(n log n).

``width`` is a power of two greater than the piece's length. The last slot is always empty and acts as a sentinel
before the first.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np

from tillhouse.llm.arrays import positions_in_runs

_EMPTY = -1
# With fewer pieces of the same width than this, merging them one at a time is faster than vectorising.
_MIN_VECTORISED_BATCH_SIZE = 16
_SLOTS_PER_BATCH = 1 << 16


class MergeTable:
    """BPE merge rules.

    ``merges`` has one (left id, right id, merged id) row per rank, and ``byte_ids`` maps each byte to its token id.
    """

    def __init__(self, byte_ids: np.ndarray, merges: np.ndarray):
        self._byte_ids = byte_ids
        self._merged = merges[:, 2].copy()
        self._no_rank = len(merges)
        pair_keys = merges[:, 0] << 32 | merges[:, 1]
        order = np.argsort(pair_keys)
        self._pairs, self._ranks = np.append(
            pair_keys[order], np.iinfo(np.int64).max
        ), np.append(order, self._no_rank)

    def encode(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all ``pieces`` and the token count of each piece."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        symbols = self._byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        starts = np.cumsum(lengths) - lengths
        widths = 1 << np.frexp(lengths)[1].astype(np.int64)
        for width in np.unique(widths[lengths > 1]).tolist():
            indices = np.flatnonzero(widths == width)
            batch_size = max(4 * _MIN_VECTORISED_BATCH_SIZE, _SLOTS_PER_BATCH // width)
            for batch in np.split(indices, range(batch_size, len(indices), batch_size)):
                row = np.repeat(np.arange(len(batch)), lengths[batch])
                slot = positions_in_runs(lengths[batch])
                symbol_indices, grid = starts[batch][row] + slot, np.full(
                    (len(batch), width), _EMPTY
                )
                grid[row, slot] = symbols[symbol_indices]
                if len(batch) >= _MIN_VECTORISED_BATCH_SIZE:
                    self._merge_in_step(grid)
                else:
                    grid[:] = [self._merge_alone(piece) for piece in grid.tolist()]
                symbols[symbol_indices] = grid[row, slot]
        is_token = symbols != _EMPTY
        piece_indices = np.repeat(np.arange(len(pieces)), lengths)
        return symbols[is_token], np.bincount(
            piece_indices[is_token], minlength=len(pieces)
        )

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left << 32 | right
        indices = np.searchsorted(self._pairs, pair_keys)
        return np.where(
            self._pairs[indices] == pair_keys, self._ranks[indices], self._no_rank
        )

    def _merge_in_step(self, grid: np.ndarray) -> None:
        """Merge each row of ``grid`` in place. Each iteration merges the root pair of every unfinished tree."""
        num_rows, width = grid.shape
        slots = np.arange(width)
        rows = np.arange(num_rows)
        next_slots = np.tile((slots + 1) % width, (num_rows, 1))
        prev_slots = np.tile((slots - 1) % width, (num_rows, 1))
        trees = np.zeros((num_rows, 2 * width), np.int64)
        trees[:, width:] = self._rank(grid, np.roll(grid, -1, axis=1)) * width + slots
        level, nodes = width, trees.ravel()
        while level := level // 2:
            children = trees[:, 2 * level : 4 * level]
            trees[:, level : 2 * level] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )

        while len(rows := rows[trees[rows, 1] < self._no_rank * width]):
            rank, slot = np.divmod(trees[rows, 1], width)
            right_slot = next_slots[rows, slot]
            predecessor = prev_slots[rows, slot]
            merged_ids = self._merged[rank]
            successor = next_slots[rows, right_slot]
            grid[rows, slot], grid[rows, right_slot] = merged_ids, _EMPTY
            next_slots[rows, slot], prev_slots[rows, successor] = successor, slot

            changed_slots = np.stack([predecessor, slot, right_slot])
            ranks = np.full(changed_slots.shape, self._no_rank)
            ranks[0], ranks[1] = self._rank(
                grid[rows, predecessor], merged_ids
            ), self._rank(merged_ids, grid[rows, successor])
            tree_offsets = rows * 2 * width
            node = changed_slots + width
            nodes[tree_offsets + node] = ranks * width + changed_slots
            for _ in range(width.bit_length() - 1):
                node >>= 1
                left_child = tree_offsets + 2 * node
                nodes[tree_offsets + node] = np.minimum(
                    nodes[left_child], nodes[left_child + 1]
                )

    @cached_property
    def _rank_of_pair(self) -> dict[int, int]:
        return dict(zip(self._pairs.tolist(), self._ranks.tolist()))

    def _merge_alone(self, symbols: list[int]) -> list[int]:
        width = len(symbols)
        rank_by_pair = self._rank_of_pair
        no_rank = self._no_rank
        next_slots = [*range(1, width), 0]
        prev_slots = [width - 1, *range(width - 1)]

        def compute_leaf(slot: int) -> int:
            return (
                rank_by_pair.get(
                    symbols[slot] << 32 | symbols[next_slots[slot]], no_rank
                )
                * width
                + slot
            )

        tree = [0] * width + [compute_leaf(slot) for slot in range(width)]
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        while tree[1] < no_rank * width:
            rank, slot = divmod(tree[1], width)
            right_slot = next_slots[slot]
            symbols[slot], symbols[right_slot] = self._merged.item(rank), _EMPTY
            next_slots[slot], prev_slots[next_slots[right_slot]] = (
                next_slots[right_slot],
                slot,
            )
            for changed_slot in (prev_slots[slot], slot, right_slot):
                node = changed_slot + width
                min_value = compute_leaf(changed_slot)
                while node and tree[node] != min_value:
                    tree[node] = min_value
                    node, min_value = node >> 1, min(min_value, tree[node ^ 1])
        return symbols
