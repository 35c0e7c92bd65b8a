"""Feature extraction for the two co-training views, each a short dense vector per document.

The content view holds lexical features. The page view holds only metadata and layout features.
Both are computed over the full text.
"""

from __future__ import annotations

import string

import numpy as np

from tillhouse.llm.arrays import WordSequence, mix64, sliding_byte_windows, run_starts

FEATURE_DTYPE = np.float16
_WORD_BUCKETS = 64
_PAIR_BUCKETS = 128
_METADATA_BUCKETS = 64
_SENTENCE_ENDS = (b".", b"!", b"?", b'"')
_CHARACTER_CLASSES = [
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    ".,;:",
    "!?",
    "|/\\<>[]{}=_",
    "#$%&*+@^~",
]
CONTENT_WIDTH = _WORD_BUCKETS + _PAIR_BUCKETS + 6
PAGE_WIDTH = _METADATA_BUCKETS + len(_CHARACTER_CLASSES) + 7


def _sqrt_frequencies(
    text_indices: np.ndarray, buckets: np.ndarray, num_texts: int, width: int
) -> np.ndarray:
    counts = np.bincount(
        text_indices * width + buckets, minlength=num_texts * width
    ).reshape(num_texts, width)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _repetition_features(
    text_indices: np.ndarray, hashes: np.ndarray, num_texts: int
) -> list[np.ndarray]:
    """Return each text's duplicate hash ratio and the square root of the probability that two of its hashes match."""
    keys = np.sort(text_indices << 40 | (hashes >> np.uint64(24)).view(np.int64))
    starts = run_starts(keys)
    run_text_indices = keys[starts] >> 40
    counts = np.diff(starts, append=len(keys))
    total = np.maximum(np.bincount(run_text_indices, counts, num_texts), 1)
    duplicates = np.bincount(run_text_indices, counts - 1, num_texts)
    equal_pairs = np.bincount(run_text_indices, counts * (counts - 1), num_texts)
    return [duplicates / total, np.sqrt(equal_pairs) / total]


class FeatureExtractor:
    """Extracts content and page features. Lookup tables are built once per task."""

    def __init__(self):
        self._pair_buckets = (
            mix64(np.arange(1 << 16, dtype=np.uint64)) % np.uint64(_PAIR_BUCKETS)
        ).astype(np.uint8)
        self._typography = np.array(
            [
                [chr(byte) in char_class for char_class in _CHARACTER_CLASSES]
                for byte in range(256)
            ],
            float,
        )

    def content(self, texts: list[bytes]) -> np.ndarray:
        """Extract hashed word and byte-bigram frequencies, word and word-bigram repetition, and word lengths."""
        words, num_texts = WordSequence(texts), len(texts)
        text_indices = words.owners
        lengths = words.ends - words.starts
        word_counts = np.maximum(np.diff(words.first_words), 1)
        word_buckets = (words.hashes % np.uint64(_WORD_BUCKETS)).view(np.int64)
        is_same_text = text_indices[1:] == text_indices[:-1]
        bigram_hashes = (mix64(words.hashes[:-1]) + words.hashes[1:])[is_same_text]
        return np.column_stack(
            [
                _sqrt_frequencies(text_indices, word_buckets, num_texts, _WORD_BUCKETS),
                np.sqrt([self._pair_shares(text) for text in texts]),
                *_repetition_features(text_indices, words.hashes, num_texts),
                *_repetition_features(
                    text_indices[1:][is_same_text], bigram_hashes, num_texts
                ),
                np.log1p(np.bincount(text_indices, lengths, num_texts) / word_counts),
                np.bincount(text_indices, lengths <= 3, num_texts) / word_counts,
            ]
        ).astype(FEATURE_DTYPE)

    def page(self, texts: list[bytes], metadata_hashes: np.ndarray) -> np.ndarray:
        """Extract metadata, character class, size and line features. ``metadata_hashes`` has one row per text."""
        metadata = np.zeros((len(texts), _METADATA_BUCKETS))
        np.put_along_axis(metadata, metadata_hashes % _METADATA_BUCKETS, 1, axis=1)
        byte_freqs = [
            np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            / max(len(text), 1)
            for text in texts
        ]
        layout = [self._layout(text) for text in texts]
        return np.column_stack(
            [metadata, np.sqrt(byte_freqs @ self._typography), layout]
        ).astype(FEATURE_DTYPE)

    def _pair_shares(self, text: bytes) -> np.ndarray:
        buckets = self._pair_buckets.take(sliding_byte_windows(text, 2))
        return np.bincount(buckets, minlength=_PAIR_BUCKETS) / max(len(text), 1)

    @staticmethod
    def _layout(text: bytes) -> list[float]:
        lines = [line for line in map(bytes.strip, text.split(b"\n")) if line] or [b""]
        lengths = [*map(len, lines)]
        return [
            *np.log1p([len(text), len(lines), len(text) / len(lines), max(lengths)])
            / 10,
            sum(length < 30 for length in lengths) / len(lines),
            sum(line.endswith(_SENTENCE_ENDS) for line in lines) / len(lines),
            len(set(lines)) / len(lines),
        ]
