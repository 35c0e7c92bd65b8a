"""Byte-level BPE encoding and decoding, as column functions that need no shuffle.

Each task pre-tokenizes its texts into pieces, applies BPE merges to uncached pieces using segment trees, and stores
their token ids in a bounded cache. The vocabulary is serialised with the tasks; its size is bounded by its file.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyarrow import compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tillhouse.llm.arrays import build_list_array, slices_by_size, iter_text_chunks
from tillhouse.llm.frames import as_column, to_utf8_bytes
from tillhouse.llm.merge_trees import MergeTable

MAX_CACHED_PIECES = 400_000
_TEXT_BYTES_PER_BATCH = 1 << 20
_IDS_PER_BATCH = 1 << 20

# Letters and numbers added after Unicode 16. The tokenizers library treats them as symbols.
_NEWER_THAN_UNICODE_16 = (
    "0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF "
    "10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 "
    "16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 "
    "1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 "
    "1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479"
)


def _build_pretokenizer_pattern() -> regex.Pattern:
    """Compile the byte-level BPE split pattern. Listing A-Z and 0-9 first is only a fast path for ASCII."""
    excluded = re.sub(
        r"(\w+) ?", lambda match: chr(int(match[1], 16)), _NEWER_THAN_UNICODE_16
    )
    letter = rf"[a-zA-Z[\p{{L}}--[{excluded}]]]"
    number = rf"[0-9[\p{{N}}--[{excluded}]]]"
    pattern = rf"'s|'t|'re|'ve|'m|'ll|'d| ?{letter}+| ?{number}+| ?[^\s{letter}{number}]+|\s+(?!\S)|\s+"
    return regex.compile(pattern, regex.VERSION1)


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: printable bytes to themselves, the rest to U+0100 onwards."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    fallback_codes = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in printable else next(fallback_codes)) for byte in range(256)
    ]


def _validate_byte_level_bpe(spec: dict, path: str) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_settings = [
        spec.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(model.get, model_options),
        *(
            token.get(option)
            for token in spec["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type", "BPE") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_settings)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """A BPE vocabulary. ``spellings`` maps each token id to its bytes, with a trailing empty entry for unknown ids."""

    merges: MergeTable
    spellings: pa.Array
    added_tokens: dict[str, int]

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Load a local JSON file in the tokenizers library's format. Truncation and padding are ignored."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_byte_level_bpe(spec, path)
        vocab = spec["model"]["vocab"]
        byte_chars = _bytes_to_unicode()
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in spec["model"]["merges"]
        )
        merges = np.array(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs],
            np.int64,
        )
        added = {token["content"]: token["id"] for token in spec["added_tokens"]}

        to_byte = {ord(char): byte for byte, char in enumerate(byte_chars)}
        token_bytes = [b""] * (max((vocab | added).values()) + 2)
        for token, token_id in (vocab | added).items():
            token_bytes[token_id] = (
                token.encode()
                if token in added
                else token.translate(to_byte).encode("latin-1")
            )
        byte_ids = np.array([vocab[char] for char in byte_chars], np.int64)
        return cls(
            MergeTable(byte_ids, merges.reshape(-1, 3)), pa.array(token_bytes), added
        )


class _Encoder:
    """Per-task encoder. The cache maps each piece to its token ids, packed as int32."""

    def __init__(self, merges: MergeTable, added_tokens: dict[str, int]):
        self._merges = merges
        self._pattern = _build_pretokenizer_pattern()
        self._added = {
            token: np.int32(token_id).tobytes()
            for token, token_id in added_tokens.items()
        }
        longest_first = "|".join(
            map(re.escape, sorted(added_tokens, key=len, reverse=True))
        )
        self._added_pattern = re.compile(f"({longest_first or '(?!)'})")
        self._cache = dict(self._added)

    def _pieces(self, text: str) -> list[str]:
        pieces = []
        for part in self._added_pattern.split(text):
            pieces += (
                [part]
                if part in self._added
                else self._pattern.findall(part, concurrent=False)
            )
        return pieces

    def _learn(self, pieces: list[str]) -> None:
        ids, counts = self._merges.encode([piece.encode() for piece in pieces])
        packed = ids.astype(np.int32).tobytes()
        end_offsets = (4 * np.cumsum(counts)).tolist()
        self._cache.update(
            zip(
                pieces,
                (packed[start:end] for start, end in pairwise([0, *end_offsets])),
            )
        )

    def encode(self, texts: list[bytes]) -> pa.ListArray:
        if len(self._cache) > MAX_CACHED_PIECES:
            self._cache = dict(self._added)
        pieces_per_text = [
            self._pieces(text.decode(errors="replace")) for text in texts
        ]
        self._learn(list(set().union(*pieces_per_text).difference(self._cache)))
        packed = [
            b"".join(map(self._cache.__getitem__, pieces)) for pieces in pieces_per_text
        ]
        return build_list_array(
            np.frombuffer(b"".join(packed), np.int32), [len(ids) // 4 for ids in packed]
        )


def _decode_batch(batch: pa.ListArray, token_bytes: pa.Array) -> pa.Array:
    lengths = pc.list_value_length(batch).fill_null(0).to_numpy()
    unknown_id = len(token_bytes) - 1
    texts = []
    for rows in slices_by_size(lengths, _IDS_PER_BATCH):
        ids = batch[rows].flatten().fill_null(unknown_id).to_numpy()
        tokens = token_bytes.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        joined = pc.binary_join(
            build_list_array(tokens, lengths[rows]), b""
        ).to_pylist()
        texts += (text.decode(errors="replace") for text in joined)
    return pa.array(texts, pa.string())


def _encode_batches(
    batches: Iterator[pa.Array], vocabulary: Vocabulary
) -> Iterator[pa.ListArray]:
    return map(
        _Encoder(vocabulary.merges, vocabulary.added_tokens).encode,
        iter_text_chunks(batches, _TEXT_BYTES_PER_BATCH),
    )


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode text of any length as an array of int token ids. Null and empty texts give an empty array.

    No special tokens are added, but any that appear literally in the text map to their ids. Among pairs of equal
    rank, the leftmost merges first. Each row is encoded independently of other rows and columns.
    """

    @arrow_udf("array<int>")
    def bpe_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from _encode_batches(batches, vocabulary)

    # Mark the UDF nondeterministic so the optimiser does not re-evaluate it for every reference to its result.
    return bpe_encode.asNondeterministic()(to_utf8_bytes(text))


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to text, including special tokens. A null array gives an empty string.

    Null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """

    @arrow_udf("string")
    def bpe_decode(batch: pa.Array) -> pa.Array:
        return _decode_batch(batch, vocabulary.spellings)

    return bpe_decode(as_column(ids))


def encode_and_decode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Return a struct of the ``ids`` from ``encode`` and their ``decoded`` text, using one Python worker per task."""

    @arrow_udf("ids array<int>, decoded string")
    def bpe_round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in _encode_batches(batches, vocabulary):
            yield pa.StructArray.from_arrays(
                [ids, _decode_batch(ids, vocabulary.spellings)], ["ids", "decoded"]
            )

    return bpe_round_trip.asNondeterministic()(to_utf8_bytes(text))
