"""Exact substring deduplication across documents, using prefix-partitioned suffix trees.

1. Sample suffixes from each text (see ``suffix_trees``), as positions plus a hash code of their leading words.
2. Drop suffixes whose longest prefix occurs in only one document, since they cannot be duplicates.
3. Extend any prefix shared by too many suffixes, from 1 word to 2, 4 and so on. Hash-partition the resulting
   prefixes into groups that fit in a task's memory.
4. Build the subtree for each group in one task. Its deep internal nodes identify the repeated windows.
5. Merge each document's overlapping windows into maximal repeats and remove them from its text.

A prefix that is still hot at full length, such as one from a passage quoted by a third of the corpus, is salted
across several groups. Each group resolves its local duplicates and emits a 128-bit digest for the first occurrence
of each window, which is used to deduplicate across groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    col,
    collect_set,
    count,
    explode,
    inline,
    lit,
    pmod,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from tillhouse.llm.arrays import text_slices, word_bounds
from tillhouse.llm.frames import (
    DOC_KEY,
    Workspace,
    bind,
    doc_key,
    select_keyed_texts,
    materialise,
    unwrap_rows,
    to_utf8_bytes,
    join_on_doc_key,
    workspace,
    wrap_rows,
)
from tillhouse.llm.suffix_trees import (
    prefix_bits,
    find_repeated_windows,
    sample_suffixes,
)
from tillhouse.operators.lookup import find_hot_key_hashes_from_counts, join_lookup

# Each group is sized for at least this many prefixes, to keep the groups balanced.
_PREFIXES_PER_GROUP = 8
_TEXT_BYTES_PER_BATCH = 1 << 18
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_DEDUP_RESULT_TYPE = pa.struct(
    {
        "text": pa.binary(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "repeats": pa.list_(_SPAN_TYPE),
    }
)


def _extract_suffixes(texts: DataFrame, window: int) -> DataFrame:
    def sample_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch["text"], _TEXT_BYTES_PER_BATCH):
                columns = sample_suffixes(batch["text"][rows].to_pylist(), window)
                text_indices = columns.pop("owner")
                yield pa.record_batch(
                    {name: batch[name][rows].take(text_indices) for name in DOC_KEY}
                    | columns
                )

    schema = "doc_id long, doc_digest long, code long, first int, lead int, windows int, offset int, length int"
    return texts.mapInArrow(sample_batches, schema)


def _find_shared_prefixes(
    work: Workspace, suffixes: DataFrame, window: int, limit: int
) -> tuple[DataFrame, int]:
    """Return the prefix codes that occur in multiple documents, and their total suffix count.

    Each ``code`` is assigned its shortest ``prefix`` with at most ``limit`` suffixes, falling back to its longest.
    """
    codes = suffixes.groupBy("code").agg(
        count("*").alias("suffixes"),
        (F.min("doc_id") < F.max("doc_id")).alias("is_shared"),
    )
    codes, total = work.counted(codes.filter("is_shared").drop("is_shared"), "suffixes")

    prefix_hashes = [
        xxhash64(lit(bits), shiftrightunsigned("code", 64 - bits))
        for bits in prefix_bits(window)
    ]
    by_prefix = codes.select(
        explode(array(*prefix_hashes)).alias("prefix"), "suffixes"
    ).groupBy("prefix")
    hot_prefixes = work.table(
        by_prefix.agg(F.sum("suffixes").alias("size")).filter(col("size") > limit)
    )
    hot_hashes = find_hot_key_hashes_from_counts(hot_prefixes, ["prefix"], "size")
    codes = codes.withColumn("prefix", prefix_hashes[0])
    for longer_prefix in prefix_hashes[1:]:
        prefix = when(col("size").isNull(), col("prefix")).otherwise(longer_prefix)
        codes = join_lookup(codes, hot_prefixes, ["prefix"], hot=hot_hashes).select(
            "code", "suffixes", prefix.alias("prefix")
        )
    return work.table(codes), total


def partition_segments(
    work: Workspace, texts: DataFrame, window: int, group_size: int
) -> DataFrame:
    """Return candidate duplicate suffixes, each with its ``group`` and its ``segment`` of the binary ``text``."""
    suffixes = work.table(_extract_suffixes(texts, window))
    limit = math.ceil(group_size / _PREFIXES_PER_GROUP)
    codes, total = _find_shared_prefixes(work, suffixes, window, limit)
    shared = join_lookup(
        suffixes,
        codes,
        ["code"],
        "inner",
        hot=find_hot_key_hashes_from_counts(codes, ["code"], "suffixes"),
    )

    num_salts = ceil(col("suffixes") / limit)
    salt = pmod(xxhash64(*DOC_KEY, "first"), num_salts)
    group = pmod(xxhash64("prefix", salt), lit(max(1, math.ceil(total / group_size))))
    suffix = struct(
        group.alias("group"),
        (num_salts > 1).alias("split"),
        "first",
        "lead",
        "windows",
        "offset",
        "length",
    )
    candidates = work.table(
        shared.groupBy(*DOC_KEY).agg(collect_set(suffix).alias("wanted"))
    )

    def extract_segments(text: Column) -> Column:
        return transform(
            "wanted",
            lambda x: x.withField("segment", text.substr(x.offset + 1, x["length"])),
        )

    segments = join_on_doc_key(texts, candidates, "inner").select(
        *DOC_KEY, inline(bind(col("text"), extract_segments))
    )
    return segments.drop("offset", "length")


def _search_subtree(group: pa.Table, window: int) -> Iterator[pa.RecordBatch]:
    """Yield a group's runs of repeated windows, then the unresolved windows of its salted prefixes."""
    doc_ids, digests, first_words, anchor_offsets, window_counts = (
        group[name].to_numpy() for name in [*DOC_KEY, "first", "lead", "windows"]
    )
    segments = group["segment"].combine_chunks()
    is_repeated = find_repeated_windows(
        segments, doc_ids, anchor_offsets, window_counts, window
    )

    def build_spans(
        rows: np.ndarray,
        start: np.ndarray,
        last: np.ndarray,
        unresolved_digests: pa.Array,
    ) -> pa.RecordBatch:
        columns = [
            doc_ids[rows],
            digests[rows],
            first_words[rows] + start,
            first_words[rows] + last + window,
            unresolved_digests,
        ]
        return pa.record_batch(columns, names=[*DOC_KEY, "start", "end", "open_digest"])

    rows, boundaries = np.nonzero(
        np.diff(is_repeated, axis=1, prepend=False, append=False)
    )
    yield build_spans(
        rows[::2],
        boundaries[::2],
        boundaries[1::2] - 1,
        pa.nulls(len(rows) // 2, pa.binary()),
    )

    is_valid = np.arange(is_repeated.shape[1]) < window_counts[:, None]
    rows, starts = np.nonzero(
        is_valid & ~is_repeated & group["split"].to_numpy()[:, None]
    )
    unresolved_digests = []
    tokenised_row = None
    words = []
    for row, start in zip(rows.tolist(), starts.tolist()):
        if row != tokenised_row:
            tokenised_row = row
            words = segments[row].as_py().split()
        unresolved_digests.append(
            xxh3_128_digest(b" ".join(words[start : start + window]))
        )
    yield build_spans(rows, starts, starts, pa.array(unresolved_digests, pa.binary()))


def _deduplicate_suffixes(
    batches: Iterator[pa.RecordBatch], group_size: int
) -> pa.Table:
    """Collect a group's batches into one table, deduplicating whenever the buffer exceeds its limit.

    Duplicate documents produce identical rows, which prefix partitioning cannot separate.
    """
    tables = []
    buffered_rows = 0
    limit = 2 * group_size
    for batch in batches:
        tables.append(pa.table(batch))
        buffered_rows += len(batch)
        if buffered_rows > limit:
            tables = [
                pa.concat_tables(tables)
                .group_by(batch.schema.names, use_threads=False)
                .aggregate([])
            ]
            buffered_rows = len(tables[0])
            limit = max(limit, 2 * buffered_rows)
    return pa.concat_tables(tables)


def _find_repeated_spans(
    work: Workspace, texts: DataFrame, window: int, group_size: int
) -> DataFrame:
    """Return the repeated word ``spans`` of each document that has any. Spans are sorted but may overlap."""

    def search_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _search_subtree(_deduplicate_suffixes(batches, group_size), window)

    groups = partition_segments(work, texts, window, group_size).groupBy("group")
    schema = "doc_id long, doc_digest long, start long, end long, open_digest binary"
    results = work.table(groups.applyInArrow(search_group, schema))
    is_unresolved = col("open_digest").isNotNull()

    is_later = col("doc_id") > F.min("doc_id").over(Window.partitionBy("open_digest"))
    cross_group_repeats = (
        results.filter(is_unresolved)
        .withColumn("is_later", is_later)
        .filter("is_later")
        .drop("is_later")
    )
    spans = sort_array(collect_set(struct("start", "end"))).alias("spans")
    return (
        results.filter(~is_unresolved)
        .union(cross_group_repeats)
        .groupBy(*DOC_KEY)
        .agg(spans)
    )


def _remove_spans(text: bytes, spans: pa.StructArray | None) -> dict:
    word_starts, word_ends = word_bounds(text)
    if spans is None:
        return {
            "text": text,
            "n_words": len(word_starts),
            "n_removed": 0,
            "repeats": [],
        }
    starts, ends = (field.to_numpy() for field in spans.flatten())
    max_ends = np.maximum.accumulate(ends)
    gaps = np.flatnonzero(starts[1:] > max_ends[:-1])
    starts = starts[np.append(0, gaps + 1)]
    ends = max_ends[np.append(gaps, -1)]

    byte_starts = word_starts[starts]
    byte_ends = np.append(word_starts, len(text))[ends]
    if ends[-1] == len(word_starts):
        byte_starts[-1] = word_ends[starts[-1] - 1] if starts[-1] else 0
    return {
        "text": b"".join(
            text[start:end]
            for start, end in zip([0, *byte_ends], [*byte_starts, len(text)])
        ),
        "n_words": len(word_starts),
        "n_removed": int((ends - starts).sum()),
        "repeats": list(zip(starts.tolist(), ends.tolist())),
    }


def remove_repeated_passages(
    docs: DataFrame,
    *,
    window: int = 50,
    group_size: int = 20_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id, keeping all rows.

    Words are split on ASCII whitespace and matched exactly against the original input. The ``n_words``,
    ``n_removed`` and ``repeats`` columns are added or replaced; ``repeats`` lists the maximal removed spans as
    end-exclusive word offsets into the input. Each span is removed with its trailing whitespace, and also its
    leading whitespace if it ends the text. The remaining text is unchanged.

    Repeats within a document, or between rows with the same id, are kept. Rows with a null id are excluded from
    matching. A null text stays null and has zero words. Duplicate rows get identical results. Each task holds
    about ``group_size`` suffixes in memory, at roughly 2 kB each.
    """
    if window < 1 or group_size < 1:
        raise ValueError("window and group_size must be positive")
    texts = (
        select_keyed_texts(docs, id_column, text_column)
        .dropna()
        .withColumn("text", to_utf8_bytes("text"))
    )
    with workspace(docs.sparkSession, "passages") as work:
        spans = materialise(
            _find_repeated_spans(work, texts, window, group_size), "passages"
        )

    @arrow_udf(
        "text binary, n_words long, n_removed long, repeats array<struct<start:long,end:long>>"
    )
    def remove_repeats(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, span_lists in batches:
            for rows in text_slices(texts, 8 * _TEXT_BYTES_PER_BATCH):
                yield pa.array(
                    [
                        _remove_spans(text.as_py(), doc_spans.values)
                        for text, doc_spans in zip(texts[rows], span_lists[rows])
                    ],
                    _DEDUP_RESULT_TYPE,
                )

    text = col("row")[text_column]
    result = col("cut")
    rows = join_on_doc_key(wrap_rows(docs, *doc_key(id_column, text_column)), spans)
    outputs = {name: result[name] for name in ("n_words", "n_removed", "repeats")}
    cleaned_text = when(text.isNotNull(), result["text"].cast("string"))
    return unwrap_rows(
        rows.withColumn("cut", remove_repeats(to_utf8_bytes(text), "spans")),
        {text_column: cleaned_text, **outputs},
    )
