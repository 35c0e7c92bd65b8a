"""Hamming-distance self-join of 64-bit fingerprints using pigeonhole blocking.

With the bits split into d + 1 blocks, two fingerprints within Hamming distance d match on at least one block, and
also on one of d + 1 blocks of the remaining bits. Spark shuffles packed fingerprints into buckets keyed on the first
block, or on several for a very large table. Each task then subdivides its buckets by further blocks until random
collisions are rare.

The join returns candidate sets (``family``) instead of pairs: any two fingerprints within the distance share at least
one set. An oversized bucket becomes a single candidate set, which avoids quadratic work.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc
from pyspark.sql import DataFrame

from tillhouse.llm.arrays import (
    mix64,
    pack_by_bucket,
    run_starts,
    coalesce_batches,
    text_slices,
    union_components,
    unpack_arrays,
)

# Limits on the fingerprints buffered per task and on the run length for all-pairs comparison.
BUFFERED_FINGERPRINTS = 1 << 19
LONGEST_RUN = 32
_BUCKET_BITS, _SPARE_BITS = 16, 3
_BUCKETS_PER_BUFFER = 32


def block_masks(distance: int, min_bits: int, fixed_mask: int = 0) -> list[int]:
    """Build blocking masks with at least ``min_bits`` bits set, where possible.

    Fingerprints within ``distance`` that match on ``fixed_mask`` also match on at least one returned mask.
    """
    free_bits = [bit for bit in range(64) if not fixed_mask >> bit & 1]
    if fixed_mask.bit_count() >= min_bits or len(free_bits) <= distance:
        return [fixed_mask]
    blocks = (
        sum(1 << bit for bit in free_bits[block :: distance + 1])
        for block in range(distance + 1)
    )
    return [
        mask
        for block in blocks
        for mask in block_masks(distance, min_bits, fixed_mask | block)
    ]


def _find_candidate_sets(
    fingerprints: np.ndarray, masks: list[int], distance: int
) -> pa.RecordBatch:
    """Return fingerprints with a candidate match under any mask, labelled by their connected component's minimum."""
    fingerprints = np.sort(fingerprints)
    roots = np.arange(len(fingerprints))
    for mask in map(np.uint64, masks):
        order = np.argsort(fingerprints & mask)
        ordered = fingerprints[order]
        run_lengths = np.diff(run_starts(ordered & mask), append=len(order))
        run_ends = np.repeat(np.cumsum(run_lengths), run_lengths)
        is_oversized = np.repeat(run_lengths > LONGEST_RUN, run_lengths)
        left = np.arange(len(order))
        pairs = [(left[is_oversized], run_ends[is_oversized] - 1)]
        left = left[~is_oversized]
        offset = 1
        while len(left := left[left + offset < run_ends[left]]):
            matched = left[
                np.bitwise_count(ordered[left] ^ ordered[left + offset]) <= distance
            ]
            pairs.append((matched, matched + offset))
            offset += 1
        union_components(roots, order[np.hstack(pairs)])
    has_candidate = np.bincount(roots)[roots] > 1
    return _build_candidate_batch(
        fingerprints[has_candidate], fingerprints[roots[has_candidate]]
    )


def _build_candidate_batch(
    fingerprints: np.ndarray, families: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {"fingerprint": fingerprints.view(np.int64), "family": families.view(np.int64)}
    )


class _BucketJoin:
    """Self-joins each bucket of one block in bounded memory. Fingerprints must arrive sorted by bucket."""

    def __init__(self, mask: int, distance: int, min_bits: int):
        self._distance = distance
        self._finer_masks = block_masks(distance, min_bits, mask)
        self._held = np.empty(0, np.uint64)
        self._buckets = np.empty(0, np.int64)
        self._overflowing = None

    def add(
        self, fingerprints: np.ndarray, buckets: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        if self._overflowing is not None:
            bucket, candidate_set_id = self._overflowing
            is_overflow = buckets == bucket
            yield _build_candidate_batch(
                fingerprints[is_overflow], np.full(is_overflow.sum(), candidate_set_id)
            )
            fingerprints = fingerprints[~is_overflow]
            buckets = buckets[~is_overflow]
        self._held, self._buckets = np.append(self._held, fingerprints), np.append(
            self._buckets, buckets
        )
        if len(self._held) > BUFFERED_FINGERPRINTS:
            last_bucket_start = run_starts(self._buckets)[-1]
            yield _find_candidate_sets(
                self._held[:last_bucket_start], self._finer_masks, self._distance
            )
            fingerprints = self._held[last_bucket_start:]
            buckets = self._buckets[last_bucket_start:]
            self._held, self._buckets = fingerprints[:0], buckets[:0]
            self._overflowing = (
                (buckets[0], fingerprints[0])
                if len(buckets) > BUFFERED_FINGERPRINTS
                else None
            )
            yield from self.add(fingerprints, buckets)

    def finish(self) -> pa.RecordBatch:
        return _find_candidate_sets(self._held, self._finer_masks, self._distance)


def _split_batches_by_block(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for packed in (
        batch[rows]
        for batch in batches
        for rows in text_slices(batch["codes"], BUFFERED_FINGERPRINTS)
    ):
        for start, end in pairwise(
            [*run_starts(packed["block"].to_numpy()), len(packed)]
        ):
            yield packed[start:end]


def find_hamming_candidates(
    fingerprints: DataFrame, count: int, distance: int
) -> DataFrame:
    """Return ``fingerprint`` and its candidate set id, ``family``, for a table of ``count`` distinct fingerprints.

    A fingerprint belongs to at most one candidate set per block, and is omitted if it has no candidate match.
    """
    masks = block_masks(distance, max(1, count.bit_length() - _BUCKET_BITS))
    bucket_count = 1 + count * _BUCKETS_PER_BUFFER // BUFFERED_FINGERPRINTS

    def pack_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches, BUFFERED_FINGERPRINTS):
            codes = batch["fingerprint"].to_numpy().view(np.uint64)
            for block, mask in enumerate(map(np.uint64, masks)):
                packed = pack_by_bucket(mix64(codes & mask), bucket_count, codes=codes)
                yield packed.append_column(
                    "block", pa.array(np.full(len(packed), block, np.int32))
                )

    def join_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, block_batches in groupby(
            _split_batches_by_block(batches), lambda packed: packed["block"][0].as_py()
        ):
            bucket_join = _BucketJoin(
                masks[block], distance, count.bit_length() + _SPARE_BITS
            )
            for packed in block_batches:
                codes = unpack_arrays(packed["codes"], np.uint64)
                sizes = pc.binary_length(packed["codes"]).to_numpy() // codes.itemsize
                yield from bucket_join.add(
                    codes, np.repeat(packed["bucket"].to_numpy(), sizes)
                )
            yield bucket_join.finish()

    return (
        fingerprints.select("fingerprint")
        .mapInArrow(pack_fingerprints, "bucket int, codes binary, block int")
        .repartition("block", "bucket")
        .sortWithinPartitions("block", "bucket")
        .mapInArrow(join_buckets, "fingerprint long, family long")
    )
