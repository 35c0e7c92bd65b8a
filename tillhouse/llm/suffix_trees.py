"""Minimizer-based suffix sampling and per-group suffix trees.

Each window of words selects one anchor: the start of its ``max_prefix_words``-word n-gram with the smallest hash
(a minimizer; Grabowski and Raniszewski, 2017). Identical windows select the same relative position, so a tree of
only the anchored suffixes still contains every window-length repeat. Adjacent windows usually share an anchor, so
each suffix is shuffled once, with a short text segment that covers all of its windows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc

from tillhouse.llm.arrays import WordSequence, mix64

_SHORT_PREFIX_BITS = 40
_POSITION_MASK = np.uint64(0xFFFFFFFF)


def max_prefix_words(window: int) -> int:
    """Return the maximum prefix length for partitioning suffixes: a power of two, at most half a window (minimum 1)."""
    return 1 << max(1, window // 2).bit_length() - 1


def prefix_bits(window: int) -> list[int]:
    """Return how many leading bits of a suffix's code depend only on its first 1, 2, 4, ... words."""
    doublings = max_prefix_words(window).bit_length() - 1
    return [
        _SHORT_PREFIX_BITS * level // doublings for level in range(1, doublings + 1)
    ] + [64]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while step := min(covered, width - covered):
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def sample_suffixes(texts: list[bytes], window: int) -> dict[str, np.ndarray]:
    """Return the anchored suffixes of ``texts`` in columnar form.

    Each suffix comes from the text at index ``owner`` and covers ``windows`` consecutive windows. The first window
    starts at word ``first``, ``lead`` words before the anchor. ``offset`` and ``length`` give the windows' byte range.
    """
    words = WordSequence(texts)
    prefix_length = max_prefix_words(window)
    levels = [words.hashes]
    while (half := 1 << len(levels) - 1) < prefix_length:
        levels.append(mix64(levels[-1][:-half]) + levels[-1][half:])

    sort_keys = (levels[-1] & ~_POSITION_MASK) | np.arange(
        len(levels[-1]), dtype=np.uint64
    )
    minimizers = (
        _sliding_minimum(sort_keys, window - prefix_length + 1) & _POSITION_MASK
    )
    starts = np.flatnonzero(
        words.owners[: len(minimizers)] == words.owners[window - 1 :]
    )
    minimizers = minimizers[starts].view(np.int64)
    runs = np.flatnonzero(np.diff(minimizers, prepend=-1))
    anchors = minimizers[runs]
    first_words = starts[runs]
    window_counts = np.diff(runs, append=len(starts))

    codes = np.zeros(len(anchors), np.uint64)
    bits = prefix_bits(window)
    for hashes, start_bit, end_bit in zip(levels, [0, *bits], bits):
        codes |= (
            mix64(hashes[anchors])
            >> np.uint64(64 - end_bit + start_bit)
            << np.uint64(64 - end_bit)
        )
    text_indices = words.owners[first_words]
    return {
        "owner": text_indices,
        "code": codes.view(np.int64),
        "first": (first_words - words.first_words[text_indices]).astype(np.int32),
        "lead": (anchors - first_words).astype(np.int32),
        "windows": window_counts.astype(np.int32),
        "offset": (words.starts[first_words] - words.text_offsets[text_indices]).astype(
            np.int32
        ),
        "length": (
            words.ends[first_words + window_counts + window - 2]
            - words.starts[first_words]
        ).astype(np.int32),
    }


class SuffixTree:
    """Compressed trie over the rows of ``paths``, stored as sorted leaves and a longest common prefix (LCP) array.

    An internal node of depth d is a maximal run of leaves with a common prefix of length d or more.
    """

    def __init__(self, paths: np.ndarray):
        terminated = np.hstack(
            [paths, np.arange(len(paths), dtype=paths.dtype)[:, None]]
        )
        leaves = np.argsort(
            terminated.view(f"S{terminated.shape[1] * terminated.itemsize}").ravel()
        )
        sorted_paths = terminated[leaves]
        self._parting_depths = np.append(
            -1, (sorted_paths[1:] != sorted_paths[:-1]).argmax(axis=1)
        )
        self._leaf_of_row = np.argsort(leaves)

    def nodes_at(self, depth: int) -> np.ndarray:
        """Return the id of each row's shallowest node at ``depth`` or deeper: a leaf, unless the prefix is shared."""
        return (np.cumsum(self._parting_depths < depth) - 1)[self._leaf_of_row]


def find_repeated_windows(
    segments: pa.Array,
    doc_ids: np.ndarray,
    anchor_offsets: np.ndarray,
    window_counts: np.ndarray,
    window: int,
) -> np.ndarray:
    """Return a mask of the windows in each segment that also occur in a segment with a smaller document id.

    Windows starting ``lookback`` words before their anchors match if they share an internal node at depth
    ``window - lookback`` and their preceding ``lookback`` words also match. A second tree, over the words before
    the anchors, checks the latter. Both trees are built on the actual words rather than hashes.
    """
    words = pc.ascii_split_whitespace(
        segments.cast(pa.large_binary()).view(pa.large_string())
    )
    symbols = words.flatten().dictionary_encode().indices.to_numpy()
    anchors = words.offsets.to_numpy()[:-1] + anchor_offsets
    max_lookback = window - max_prefix_words(window)
    # A path may extend into an adjacent segment, but it is never queried past its own segment's boundary.
    forward_tree = SuffixTree(
        symbols.take(anchors[:, None] + np.arange(window), mode="clip")
    )
    backward_tree = SuffixTree(
        symbols.take(anchors[:, None] - 1 - np.arange(max_lookback), mode="clip")
    )

    is_repeated = np.zeros((len(segments), max_lookback + 1), bool)
    for lookback in range(max_lookback + 1):
        rows = np.flatnonzero(
            (lookback <= anchor_offsets) & (lookback > anchor_offsets - window_counts)
        )
        node_pairs = (
            forward_tree.nodes_at(window - lookback)[rows] * len(segments)
            + backward_tree.nodes_at(lookback)[rows]
        )
        unique_pairs, pair_indices = np.unique(node_pairs, return_inverse=True)
        min_ids = np.full(len(unique_pairs), np.iinfo(np.int64).max)
        np.minimum.at(min_ids, pair_indices, doc_ids[rows])
        is_repeated[rows, anchor_offsets[rows] - lookback] = (
            doc_ids[rows] > min_ids[pair_indices]
        )
    return is_repeated
