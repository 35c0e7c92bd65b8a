"""NumPy and Arrow building blocks for the work inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc

ALL_BITS = (1 << 64) - 1
_LOW_BIT_OF_EACH_BYTE = np.uint64(0x0101010101010101)
_MAX_BYTE_VALUE = 255


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut rows into runs that pass ``limit`` by no more than their last row."""
    cuts = run_starts((np.cumsum(sizes) - sizes) // limit).tolist()
    return (slice(start, end) for start, end in pairwise([*cuts, len(sizes)]))


def text_slices(texts: pa.Array, limit: int) -> Iterator[slice]:
    return slices_by_size(pc.binary_length(texts).to_numpy() + 1, limit)


def iter_text_chunks(batches: Iterable[pa.Array], limit: int) -> Iterator[list[bytes]]:
    """The texts of Arrow batches as lists of about ``limit`` bytes, which bounds a task's working memory."""
    for texts in batches:
        for rows in text_slices(texts, limit):
            yield texts[rows].to_pylist()


def build_list_array(values, lengths) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Where each run of rows that agree in all ``columns`` begins."""
    begins = np.zeros(len(columns[0]), bool)
    begins[:1] = True
    for values in columns:
        begins[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(begins)


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """``[2, 3]`` gives ``[0, 1, 0, 1, 2]``."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers, with the published constants of SplitMix64."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    values ^= values >> np.uint64(31)
    return values


def pack_by_bucket(
    hashes: np.ndarray, buckets: int, **columns: np.ndarray
) -> pa.RecordBatch:
    """A row for each ``bucket`` that ``hashes`` fall into, with its values of each of ``columns`` as bytes."""
    homes = ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(
        np.min_scalar_type(buckets)
    )
    order = np.argsort(homes, kind="stable")
    starts = run_starts(homes.take(order))
    packs = {"bucket": homes[order[starts]].astype(np.int32)}
    for name, values in columns.items():
        buffers = (np.append(starts, len(order)) * values.itemsize).astype(
            np.int32
        ), values.take(order)
        packs[name] = pa.Array.from_buffers(
            pa.binary(), len(starts), [None, *map(pa.py_buffer, buffers)]
        )
    return pa.record_batch(packs)


def unpack_arrays(packs: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(packs.to_numpy(zero_copy_only=False)), dtype)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], rows: int
) -> Iterator[pa.Table]:
    """Tables that pass ``rows`` by no more than their last batch."""
    held, count = [], 0
    for batch in batches:
        held.append(batch)
        count += len(batch)
        if count >= rows:
            yield pa.Table.from_batches(held)
            held, count = [], 0
    if held:
        yield pa.Table.from_batches(held)


def sliding_byte_windows(data: bytes, width: int) -> np.ndarray:
    """For every position of ``data``, the ``width`` bytes from there as one number, with zeros past the end."""
    return np.ndarray(len(data), f"<u{width}", data + bytes(width), strides=(1,))


def code_points(text: str) -> np.ndarray:
    """The characters of ``text`` as numbers of the smallest type that holds them all."""
    try:
        return np.frombuffer(text.encode("latin-1"), np.uint8)
    except UnicodeEncodeError:
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        return codes.astype(np.min_scalar_type(codes.max()))


def word_bounds(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of bytes other than ASCII white space begins and ends."""
    values = np.frombuffer(data, np.uint8)
    in_word = np.zeros(len(values) + 2, bool)
    in_word[1:-1] = (values != 32) & ((values < 9) | (values > 13))
    edges = np.flatnonzero(in_word[1:] != in_word[:-1])
    return edges[::2], edges[1::2]


class WordSequence:
    """The words of several texts, in one sequence.

    ``hashes`` look at a word's length and its first and last eight bytes. Equal words agree in them, which
    is enough to sample and to count, but not to prove that two words are equal.
    """

    def __init__(self, texts: list[bytes]):
        data = b" ".join(texts)
        self.text_offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
        self.starts, self.ends = word_bounds(data)
        self.first_words = np.searchsorted(self.starts, self.text_offsets)
        self.owners = np.repeat(np.arange(len(texts)), np.diff(self.first_words))

        lengths = self.ends - self.starts
        numbers = sliding_byte_windows(data, 8)
        taken = np.minimum(lengths, 8)
        spare_bits = (64 - 8 * taken).astype(np.uint64)
        heads = numbers[self.starts] << spare_bits
        tails = numbers[self.ends - taken] << spare_bits
        self.hashes = mix64(mix64(heads + lengths.astype(np.uint64)) ^ tails)


def majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each run of ``counts`` hashes, the bits that are set in over half of them; zero for an empty run.

    One 64-bit addition tallies eight bit positions, a byte each, over blocks too short to overflow a byte.
    """
    majorities = np.zeros(len(counts), np.uint64)
    filled = counts > 0
    if not filled.any():
        return majorities
    blocks = -(-counts // _MAX_BYTE_VALUE)
    block_starts = np.repeat(
        np.cumsum(counts) - counts, blocks
    ) + _MAX_BYTE_VALUE * positions_in_runs(blocks)
    lanes = [
        np.add.reduceat(
            (hashes >> np.uint64(bit)) & _LOW_BIT_OF_EACH_BYTE, block_starts
        )
        for bit in range(8)
    ]
    tallies = np.stack([lane.view(np.uint8) for lane in lanes], axis=1).reshape(-1, 64)
    totals = np.add.reduceat(
        tallies, (np.cumsum(blocks) - blocks)[filled], dtype=np.int32
    )
    majorities[filled] = np.packbits(
        totals > counts[filled, None] // 2, bitorder="little"
    ).view(np.uint64)
    return majorities


def union_components(roots: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Join the two rows of ``pairs`` in ``roots``, where each position holds the least of its component.

    Returns the pairs that joined two components, which form no cycle.
    """
    joining = [pairs[:, :0]]
    while (pairs := pairs[:, roots[pairs[0]] != roots[pairs[1]]]).size:
        low = np.minimum(*roots[pairs])
        high = np.maximum(*roots[pairs])
        np.minimum.at(roots, high, low)
        hooked = np.flatnonzero(roots[high] == low)
        joining.append(pairs[:, hooked[np.unique(high[hooked], return_index=True)[1]]])
        while not np.array_equal(jumped := roots[roots], roots):
            roots[:] = jumped
    return np.hstack(joining)
