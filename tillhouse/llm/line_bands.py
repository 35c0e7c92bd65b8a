"""Generate candidate sets of similar lines using MinHash LSH over character shingles.

A few edits can flip many SimHash bits while leaving most of a line's shingles unchanged. Each band samples some
of the shingles, and all lines that match in any one band form a candidate set (``family``), with no size limit.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyarrow import compute as pc
from pyspark.sql import DataFrame

from tillhouse.llm.arrays import (
    ALL_BITS,
    code_points,
    build_list_array,
    mix64,
    pack_by_bucket,
    run_starts,
    text_slices,
    unpack_arrays,
)
from tillhouse.llm.frames import Workspace, workspace
from tillhouse.session import shuffle_partitions


class BandConfig(NamedTuple):
    """LSH settings: ``count`` bands of ``rows`` MinHash values over shingles of ``width`` characters.

    Applies to pairs whose longer line has between ``shortest`` and ``longest`` characters. If ``cells`` > 1, each
    line is divided into that many cells, and matching shingles must also be within about one cell of each other.
    """

    shortest: int
    longest: float
    width: int
    rows: int
    count: int
    cells: int = 1


# Long shingles tolerate inserted, deleted or replaced words. Only short shingles tolerate scattered typos, but
# unrelated lines share many of them, so their positions are compared too. Each pass is joined separately, which
# halves the shuffle files that exist at once.
LSH_PASSES = (
    (
        BandConfig(1, 12, 2, 4, 96),
        BandConfig(13, 24, 3, 4, 128),
        BandConfig(25, math.inf, 12, 3, 20),
        BandConfig(49, 96, 4, 3, 48, 12),
    ),
    (BandConfig(25, 48, 4, 3, 64, 4), BandConfig(97, math.inf, 8, 2, 32, 16)),
)
ENTRY_SCHEMA = "bucket int, keys binary, offsets binary, sizes binary, base long"
LINES_PER_BUCKET = 16_000
# Candidate sets of up to this many lines are emitted as pairs, which need no second round of comparisons.
SMALL_CANDIDATE_SET_SIZE = 4
# The digest can be any integer that uniquely identifies a line.
_ENTRY_DTYPE = np.dtype([("key", "<u4"), ("digest", "<u8"), ("size", "u1")])
_SIZES_PER_DOUBLING = 16
_TEXT_BYTES_PER_BATCH = 1 << 22
_SHINGLES_PER_BATCH = 1 << 16
# NumPy scans a row for its minimum in blocks of this many values, and handles the remainder one value at a time.
_ROW_STEP = 32
_CACHE_LINE_BYTES = 64
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _cache_aligned_copy(values: np.ndarray) -> np.ndarray:
    """Return a cache-aligned uint32 copy, so that no SIMD instruction straddles two cache lines."""
    buffer = np.empty(values.size + _CACHE_LINE_BYTES, np.uint32)
    aligned = buffer[-buffer.ctypes.data % _CACHE_LINE_BYTES // buffer.itemsize :][
        : values.size
    ].reshape(values.shape)
    aligned[:] = values
    return aligned


def _hash_shingles(
    data: np.ndarray, starts: np.ndarray, shingle_counts: np.ndarray, width: int
) -> np.ndarray:
    """Return one row of shingle hashes per line, with the low byte of each hash left as zero.

    Each row is padded with its first hash, which does not affect the minimum.
    """
    padded_length = shingle_counts[0] + -shingle_counts[0] % _ROW_STEP
    min_count = shingle_counts[-1]
    characters = sliding_window_view(data, padded_length + width + 8)[starts]
    windows = np.ndarray(
        (len(starts), padded_length + width),
        "<u8",
        characters,
        strides=characters.strides,
    )
    hashes = np.zeros((len(starts), padded_length), np.uint64)
    scratch = np.empty((len(starts), padded_length), np.uint64)
    for offset in range(0, width, 8):
        scratch[:] = windows[:, offset : offset + padded_length]
        if width < offset + 8:
            scratch &= np.uint64(ALL_BITS >> 8 * (offset + 8 - width))
        hashes ^= scratch
        hashes *= _HASH_MULTIPLIER
        hashes ^= np.right_shift(hashes, np.uint64(29), out=scratch)
    hashes *= _HASH_MULTIPLIER
    hashes = _cache_aligned_copy(np.right_shift(hashes, np.uint64(32), out=scratch))
    np.copyto(
        hashes[:, min_count:],
        hashes[:, :1].copy(),
        where=np.arange(min_count, padded_length) >= shingle_counts[:, None],
    )
    return np.left_shift(hashes, 8, out=hashes)


def _minhash(hashes: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Compute MinHash signatures as the minimum product of each multiplier with each row of ``hashes``."""
    signatures = np.empty((len(multipliers), len(hashes)), np.uint32)
    row_starts = np.arange(0, hashes.size, hashes.shape[1])
    hashes, permuted = hashes.ravel(), _cache_aligned_copy(hashes.ravel())
    for row, multiplier in zip(signatures, multipliers):
        np.minimum.reduceat(
            np.multiply(hashes, multiplier, out=permuted), row_starts, out=row
        )
    return signatures


def _positional_minhash(
    hashes: np.ndarray,
    multipliers: np.ndarray,
    shingle_counts: np.ndarray,
    num_cells: int,
) -> np.ndarray:
    """Compute ``_minhash`` signatures, storing the cell where each minimum first occurs in its low byte."""
    positions = np.empty((len(multipliers), len(hashes)), np.intp)
    permuted = _cache_aligned_copy(hashes)
    for row, multiplier in zip(positions, multipliers):
        np.multiply(hashes, multiplier, out=permuted).argmin(axis=1, out=row)
    signatures = (
        hashes.take(positions + np.arange(0, hashes.size, hashes.shape[1]))
        * multipliers[:, None]
    )
    # Each hash function uses different cell boundaries.
    return (
        signatures
        | (
            (positions * (256 / shingle_counts)).astype(np.uint32) * num_cells
            + (multipliers[:, None] >> 24)
        )
        >> 8
    )


def _band_keys(
    data: np.ndarray, starts: np.ndarray, shingle_counts: np.ndarray, config: BandConfig
) -> np.ndarray:
    """Return one column of band keys per line. Lines begin at ``starts`` and must be sorted longest first."""
    multipliers = (
        mix64(np.arange(config.rows * config.count, dtype=np.uint64)).astype(np.uint32)
        | 1
    )
    keys = np.empty((config.count, len(shingle_counts)), np.uint64)
    offset = 0
    while offset < len(shingle_counts):
        batch = slice(
            offset, offset + max(1, _SHINGLES_PER_BATCH // shingle_counts[offset])
        )
        hashes = _hash_shingles(
            data, starts[batch], shingle_counts[batch], config.width
        )
        if config.cells > 1:
            signatures = _positional_minhash(
                hashes, multipliers, shingle_counts[batch], config.cells
            )
        else:
            signatures = _minhash(hashes, multipliers)
        band_rows = signatures.reshape(config.rows, config.count, -1)
        keys[:, batch], offset = (
            mix64(
                reduce(
                    lambda acc, row: (acc + row) * _HASH_MULTIPLIER,
                    band_rows,
                    np.uint64(0),
                )
            ),
            batch.stop,
        )
    return keys


def compute_band_entries(
    lines: list[str],
    nodes: np.ndarray,
    configs: Iterable[BandConfig],
    min_similarity: float,
    num_buckets: int,
) -> Iterator[pa.RecordBatch]:
    """Yield the band entries of distinct, normalised, non-blank lines, packed into one row per bucket.

    Each line gets the bands for its own length and for any longer line it could be similar to. The ids in ``nodes``
    must be close enough together to be stored as 16-bit offsets from their minimum.
    """
    lengths = np.array([*map(len, lines)])
    band_results = []
    # Pad each line with a space at both ends so that a matching prefix or suffix counts. The extra trailing spaces
    # allow a full row to be read for the last line.
    spans = lengths + 2
    longest_first = np.argsort(-lengths)
    padded = "  ".join(["", *lines, " " * (spans.max() + 2 * _ROW_STEP)])
    data = code_points(padded)[1:].astype(np.uint8)
    starts = np.cumsum(spans) - spans
    for config in configs:
        is_eligible = (
            (lengths >= int(config.shortest * min_similarity))
            & (lengths <= config.longest)
            & (spans >= config.width)
        )
        if len(indices := longest_first[is_eligible[longest_first]]):
            band_results.append(
                (
                    _band_keys(
                        data, starts[indices], spans[indices] - config.width + 1, config
                    ),
                    indices,
                )
            )
    if not band_results:
        return

    def repeat_per_key(values: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [np.tile(values[indices], len(keys)) for keys, indices in band_results]
        )

    hashes = np.concatenate([keys.ravel() for keys, _ in band_results])
    base = nodes.min()
    offsets = repeat_per_key((nodes - base).astype(np.uint16))
    sizes = repeat_per_key(
        np.minimum(np.log2(lengths) * _SIZES_PER_DOUBLING, 255).astype(np.uint8)
    )
    packed = pack_by_bucket(
        hashes, num_buckets, keys=hashes.astype(np.uint32), offsets=offsets, sizes=sizes
    )
    yield packed.append_column("base", pa.array(np.full(len(packed), base)))


def _build_entries_df(
    lines_df: DataFrame,
    configs: tuple[BandConfig, ...],
    min_similarity: float,
    num_buckets: int,
) -> DataFrame:
    def compute_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in text_slices(batch["line"], _TEXT_BYTES_PER_BATCH)
        ):
            nodes = chunk["node"].to_numpy()
            texts = chunk["line"].to_numpy(zero_copy_only=False).tolist()
            for start, end in pairwise([*run_starts(nodes >> 16), len(nodes)]):
                yield from compute_band_entries(
                    texts[start:end],
                    nodes[start:end],
                    configs,
                    min_similarity,
                    num_buckets,
                )

    return lines_df.select("node", "line").mapInArrow(compute_entries, ENTRY_SCHEMA)


def _filter_colliding_entries(bucket: pa.Table) -> np.ndarray:
    """Return the entries whose band key occurs more than once."""
    keys = unpack_arrays(bucket["keys"], np.uint32)
    sorted_keys = np.sort(
        keys.astype(np.uint64) << np.uint64(32) | np.arange(len(keys), dtype=np.uint64)
    )
    matches_next = np.diff(sorted_keys >> np.uint64(32)) == 0
    indices = sorted_keys[
        np.append(matches_next, False) | np.append(False, matches_next)
    ].astype(np.uint32)
    row_indices = np.cumsum(pc.binary_length(bucket["sizes"]).to_numpy()).searchsorted(
        indices, "right"
    )
    entries = np.empty(len(indices), _ENTRY_DTYPE)
    entries["key"], entries["size"] = (
        keys[indices],
        unpack_arrays(bucket["sizes"], np.uint8)[indices],
    )
    entries["digest"] = (
        bucket["base"].to_numpy()[row_indices]
        + unpack_arrays(bucket["offsets"], np.uint16)[indices]
    )
    return entries


def _build_candidate_sets(entries: np.ndarray, min_similarity: float) -> pa.RecordBatch:
    """Group lines into candidate sets by band key, splitting wherever a length gap rules out a match.

    Sets with identical members get the same ``family`` id. A small set is expanded into one set for each pair whose
    lengths allow a match.
    """
    entries = entries.take(
        np.lexsort([entries[name] for name in ("digest", "size", "key")])
    )
    entries = entries.take(run_starts(entries["key"], entries["digest"]))

    max_size_gap = (
        1 - math.log2(min_similarity) * _SIZES_PER_DOUBLING
        if min_similarity
        else math.inf
    )
    starts = run_starts(
        entries["key"],
        np.cumsum(np.diff(entries["size"].astype(int), prepend=0) > max_size_gap),
    )
    counts = np.diff(starts, append=len(entries))
    digests = entries["digest"]
    hashes = mix64(digests)
    ends = np.repeat(starts + counts, counts)
    sizes = entries["size"].astype(int)
    is_large = np.repeat(counts > SMALL_CANDIDATE_SET_SIZE, counts)
    members = [digests[is_large]]
    set_ids = [np.repeat(np.add.reduceat(hashes, starts), counts)[is_large]]
    left = np.flatnonzero(~is_large)
    for offset in range(1, SMALL_CANDIDATE_SET_SIZE):
        left = left[left + offset < ends[left]]
        eligible = left[sizes[left + offset] - sizes[left] <= max_size_gap]
        members += [digests[eligible], digests[eligible + offset]]
        set_ids += [hashes[eligible] + hashes[eligible + offset]] * 2
    return pa.record_batch(
        {
            "digest": np.hstack(members).view(np.int64),
            "family": np.hstack(set_ids).view(np.int64),
        }
    )


def _build_memberships(
    entries_df: DataFrame, min_similarity: float, num_buckets: int
) -> DataFrame:
    """Return each candidate set's members with the set's minimum node id, packed into buckets by node.

    A task holds one bucket in memory at a time.
    """

    def join_bucket(bucket: pa.Table) -> pa.Table:
        nodes, set_ids = (
            column.to_numpy()
            for column in _build_candidate_sets(
                _filter_colliding_entries(bucket), min_similarity
            ).columns
        )
        unique_set_ids, set_indices = np.unique(set_ids, return_inverse=True)
        min_nodes = np.full(len(unique_set_ids), np.iinfo(np.int64).max)
        np.minimum.at(min_nodes, set_indices, nodes)
        hashes = mix64(nodes.view(np.uint64))
        return pa.table(
            pack_by_bucket(
                hashes,
                num_buckets,
                circles=min_nodes[set_indices],
                nodes=nodes,
                families=set_ids,
            )
        )

    return entries_df.groupBy("bucket").applyInArrow(
        join_bucket, "bucket int, circles binary, nodes binary, families binary"
    )


def _deduplicate_memberships(bucket: pa.Table) -> pa.Table:
    """Deduplicate memberships, since near-duplicates collide in most bands and yield the same set each time."""
    cluster_ids, nodes, set_ids = (
        unpack_arrays(bucket[name], np.int64)
        for name in ("circles", "nodes", "families")
    )
    order = np.lexsort([set_ids, nodes, cluster_ids])
    order = order[run_starts(cluster_ids[order], nodes[order], set_ids[order])]
    starts = run_starts(cluster_ids[order], nodes[order])
    set_id_lists = build_list_array(set_ids[order], np.diff(starts, append=len(order)))
    return pa.table(
        {
            "circle": cluster_ids[order[starts]],
            "node": nodes[order[starts]],
            "families": set_id_lists,
        }
    )


def find_candidate_clusters(
    work: Workspace, lines_df: DataFrame, line_count: int, min_similarity: float
) -> DataFrame:
    """Find candidate clusters in a DataFrame with ``node`` and ``line`` columns.

    Each output row lists the candidate sets (``families``) that contain ``node`` and whose minimum node id is
    ``circle``, the cluster id.
    """
    # Each batch of lines writes a row to every bucket, so add buckets for parallelism only while they stay well filled.
    buckets_for_parallelism = min(
        4 * shuffle_partitions(lines_df.sparkSession),
        1 + 4 * line_count // LINES_PER_BUCKET,
    )
    num_buckets = max(buckets_for_parallelism, line_count // LINES_PER_BUCKET)
    pass_dfs = [
        _build_memberships(
            _build_entries_df(lines_df, configs, min_similarity, num_buckets),
            min_similarity,
            num_buckets,
        )
        for configs in LSH_PASSES
    ]
    with workspace(lines_df.sparkSession, "bands") as temp_work:
        memberships_by_bucket = reduce(
            DataFrame.union, map(temp_work.table, pass_dfs)
        ).groupBy("bucket")
        return work.table(
            memberships_by_bucket.applyInArrow(
                _deduplicate_memberships, "circle long, node long, families array<long>"
            )
        )
