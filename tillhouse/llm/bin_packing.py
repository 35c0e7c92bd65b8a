"""Best-fit-decreasing bin packing over a histogram of sizes.

Items of equal size are interchangeable, and their best-fit bin stays the same until it runs out of capacity.
They are therefore placed in bulk, so runtime scales with the number of distinct sizes and bins, not items.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple


class Bin(NamedTuple):
    room: int
    number: int


class Placement(NamedTuple):
    """Assignment of the items of a given ``size`` with indices in ``[first, end)`` to ``bin``."""

    size: int
    first: int
    end: int
    bin: int


class _Node(NamedTuple):
    left: _Node | None
    bin: Bin
    right: _Node | None
    height: int


def _height(node: _Node | None) -> int:
    return node.height if node else 0


def _make_node(left: _Node | None, key: Bin, right: _Node | None) -> _Node:
    return _Node(left, key, right, 1 + max(_height(left), _height(right)))


def _rebalance(left: _Node | None, key: Bin, right: _Node | None) -> _Node:
    if _height(left) > _height(right) + 1:
        outer, pivot, inner, _ = left
        if _height(outer) >= _height(inner):
            return _make_node(outer, pivot, _make_node(inner, key, right))
        return _make_node(
            _make_node(outer, pivot, inner.left),
            inner.bin,
            _make_node(inner.right, key, right),
        )
    if _height(right) > _height(left) + 1:
        inner, pivot, outer, _ = right
        if _height(outer) >= _height(inner):
            return _make_node(_make_node(left, key, inner), pivot, outer)
        return _make_node(
            _make_node(left, key, inner.left),
            inner.bin,
            _make_node(inner.right, pivot, outer),
        )
    return _make_node(left, key, right)


def _insert(node: _Node | None, key: Bin) -> _Node:
    if node is None:
        return _make_node(None, key, None)
    if key < node.bin:
        return _rebalance(_insert(node.left, key), node.bin, node.right)
    return _rebalance(node.left, node.bin, _insert(node.right, key))


def _find_max(node: _Node) -> Bin:
    return _find_max(node.right) if node.right else node.bin


def _delete(node: _Node, key: Bin) -> _Node | None:
    if key < node.bin:
        return _rebalance(_delete(node.left, key), node.bin, node.right)
    if key > node.bin:
        return _rebalance(node.left, node.bin, _delete(node.right, key))
    if node.left is None:
        return node.right
    predecessor = _find_max(node.left)
    return _rebalance(_delete(node.left, predecessor), predecessor, node.right)


class BinTree:
    """AVL tree of bins, ordered by remaining capacity and then by bin number."""

    def __init__(self):
        self._root, self._count = None, 0

    @property
    def height(self) -> int:
        return _height(self._root)

    def open(self, capacity: int) -> Bin:
        new_bin = Bin(capacity, self._count)
        self._root, self._count = _insert(self._root, new_bin), self._count + 1
        return new_bin

    def fill(self, target_bin: Bin, amount: int) -> None:
        self._root = _insert(
            _delete(self._root, target_bin),
            Bin(target_bin.room - amount, target_bin.number),
        )

    def tightest(self, size: int) -> Bin | None:
        """Return the bin with the least remaining capacity that fits ``size``, or None if no bin does."""
        node, best = self._root, None
        while node:
            node, best = (
                (node.left, node.bin) if node.bin.room >= size else (node.right, best)
            )
        return best

    def emptiest(self) -> Bin:
        return self.tightest(_find_max(self._root).room)


def best_fit_decreasing(
    counts: Mapping[int, int], capacity: int, num_bins: int | None = None
) -> Iterator[Placement]:
    """Pack ``counts[size]`` items of each positive size, largest first, each into its best-fit bin.

    An item that fits in no bin opens a new one, even if it is larger than ``capacity``. If ``num_bins`` is set,
    it overfills the least-loaded bin instead.
    """
    tree = BinTree()
    for _ in range(num_bins or 0):
        tree.open(capacity)
    for size, count in sorted(counts.items(), reverse=True):
        num_placed = 0
        while num_placed < count:
            target_bin = tree.tightest(size) or (
                tree.emptiest() if num_bins else tree.open(capacity)
            )
            num_to_place = min(count - num_placed, max(1, target_bin.room // size))
            tree.fill(target_bin, num_to_place * size)
            yield Placement(
                size, num_placed, num_placed + num_to_place, target_bin.number
            )
            num_placed += num_to_place


def balanced_capacity(counts: Mapping[int, int], num_bins: int) -> int:
    """Return the average load of the bins that remain once each item larger than that average has its own bin."""
    total = sum(size * count for size, count in counts.items())
    for size, count in sorted(counts.items(), reverse=True):
        if size * num_bins <= total:
            break
        total = total - size * count
        num_bins = num_bins - count
    return total // num_bins
