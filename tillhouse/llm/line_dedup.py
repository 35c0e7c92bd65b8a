"""Remove exact and near-duplicate lines across a corpus.

1. Normalise each line and compute a SimHash of its distinct four-byte shingles.
2. Deduplicate identical lines, keeping the first occurrence. This starts within each batch, before any shuffle, so
   boilerplate does not create hot keys. The distinct lines are assigned ids and materialised for all later steps.
3. Generate candidate sets by joining on MinHash bands and on pigeonhole blocks of the SimHash.
4. Verify candidates by edit similarity alone, then group the resulting edges into connected components.
5. Rebuild each document from its list of line numbers to remove.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    rank,
    row_number,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm.arrays import (
    ALL_BITS,
    majority_bits,
    mix64,
    sliding_byte_windows,
    positions_in_runs,
    run_starts,
    iter_text_chunks,
    text_slices,
)
from tillhouse.llm.frames import (
    DOC_KEY,
    Workspace,
    bind,
    doc_key,
    min_by_doc_key,
    select_keyed_texts,
    materialise,
    unwrap_rows,
    to_utf8_bytes,
    join_on_doc_key,
    workspace,
    wrap_rows,
)
from tillhouse.llm.line_bands import find_candidate_clusters
from tillhouse.llm.line_links import find_verified_edges
from tillhouse.llm.link_groups import find_component_roots
from tillhouse.llm.pigeonhole import find_hamming_candidates
from tillhouse.operators.lookup import find_hot_key_hashes_from_counts, join_lookup
from tillhouse.session import session_setting

_TEXT_BYTES_PER_BATCH = 1 << 16
_MAX_CACHED_LINES = 1 << 18
# Control, space and punctuation characters of Latin-1, General Punctuation and CJK.
_NON_ASCII_PUNCTUATION = re.compile(
    r"[\x80-\xbf\u2000-\u206f\u3000-\u3003\u3008-\u301f]"
)
_LATIN1_CASEFOLD_TABLE = _NON_ASCII_PUNCTUATION.sub(
    " ", bytes(range(256)).decode("latin-1").lower()
).encode("latin-1")
_ASCII_SEPARATORS = bytes(
    byte for byte in range(128) if not chr(byte).isalnum() and chr(byte) != "\n"
)
_SEPARATORS_TO_SPACES = bytes.maketrans(
    _ASCII_SEPARATORS, b" " * len(_ASCII_SEPARATORS)
)


def _casefold_text(text: bytes) -> bytes:
    if text.isascii():
        return text.lower()
    normalised = unicodedata.normalize("NFKC", text.decode(errors="replace"))
    try:
        return (
            normalised.encode("latin-1")
            .translate(_LATIN1_CASEFOLD_TABLE)
            .decode("latin-1")
            .replace("ß", "ss")
            .encode()
        )
    except UnicodeEncodeError:
        return _NON_ASCII_PUNCTUATION.sub(" ", normalised.casefold()).encode()


def normalise_lines(texts: list[bytes]) -> list[bytes]:
    """Split ``texts`` into case-folded NFKC lines, collapsing each run of punctuation and whitespace to one space."""
    data = np.frombuffer(
        b"\n".join(map(_casefold_text, texts)).translate(_SEPARATORS_TO_SPACES),
        np.uint8,
    )
    is_space = data == ord(" ")
    is_repeated_space = is_space & np.roll(is_space, 1)
    return [line.strip() for line in data[~is_repeated_space].tobytes().split(b"\n")]


def line_fingerprints(lines: list[bytes]) -> np.ndarray:
    """Compute the SimHash of each line, padded with a space at both ends.

    Each distinct shingle counts once per line, so frequent words do not dominate.
    """
    spans = np.fromiter(map(len, lines), np.int64, len(lines)) + 1
    line_keys = np.arange(len(lines) + 1, dtype=np.uint64) << np.uint64(32)
    shingles = (
        np.repeat(line_keys[:-1], spans)
        | sliding_byte_windows(b" ".join([b"", *lines, b""]), 4)[:-1]
    )
    ends = np.cumsum(spans)
    shingles[ends - 1] = shingles[ends - np.minimum(spans, 2)] = ALL_BITS
    shingles.sort()
    shingles = shingles[run_starts(shingles)][:-1]
    return majority_bits(
        mix64(shingles & np.uint64(0xFFFFFFFF)),
        np.diff(np.searchsorted(shingles, line_keys)),
    )


def _build_line_batch(docs: pa.RecordBatch, seen: set[bytes]) -> pa.RecordBatch:
    """Return one row per non-blank line. The text and fingerprint are null for lines already in ``seen``."""
    line_counts, lines, fingerprints = [], [], []
    for chunk in iter_text_chunks([docs["text"]], _TEXT_BYTES_PER_BATCH):
        line_counts += (text.count(b"\n") + 1 for text in chunk)
        chunk_start = len(lines)
        for line in normalise_lines(chunk):
            lines.append(None if line and line in seen else line)
            seen.add(line)
        if new_lines := [*filter(None, lines[chunk_start:])]:
            fingerprints += line_fingerprints(new_lines).view(np.int64).tolist()
    doc_indices = np.repeat(np.arange(len(docs)), line_counts)
    fingerprint_iter = iter(fingerprints)
    columns = {
        **{name: docs[name].take(doc_indices) for name in DOC_KEY},
        "line_no": positions_in_runs(np.array(line_counts)).astype(np.int32),
        "fingerprint": pa.array(
            [next(fingerprint_iter) if line else None for line in lines], pa.int64()
        ),
        "line": pa.array(lines, pa.binary()).view(pa.string()),
    }
    return pa.record_batch(columns).filter([line != b"" for line in lines])


def _extract_line_occurrences(texts_df: DataFrame) -> DataFrame:
    """Return one row per non-blank line. ``line`` is the normalised text on its first occurrence, otherwise null."""

    def extract_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            index_by_key = {
                key: index
                for index, key in enumerate(
                    zip(*(batch[name].to_pylist() for name in DOC_KEY))
                )
            }
            docs = batch.take([*index_by_key.values()]).sort_by(
                [(name, "ascending") for name in DOC_KEY]
            )
            seen = set()
            for rows in text_slices(docs["text"], 16 * _TEXT_BYTES_PER_BATCH):
                if len(seen) > _MAX_CACHED_LINES:
                    seen.clear()
                yield _build_line_batch(docs[rows], seen)

    schema = "doc_id long, doc_digest long, line_no int, fingerprint long, line string"
    lines_df = texts_df.withColumn("text", to_utf8_bytes("text")).mapInArrow(
        extract_lines, schema
    )
    # Known duplicates have no fingerprint, so partition them by a hash of their position to avoid skew.
    lines_df = lines_df.withColumn(
        "fingerprint", coalesce("fingerprint", xxhash64(*DOC_KEY, "line_no"))
    )
    dedup_window = Window.partitionBy("fingerprint", "line").orderBy(
        asc_nulls_last("doc_id"), "doc_digest", "line_no"
    )
    lines_df = lines_df.withColumns(
        {"rank": rank().over(dedup_window), "number": row_number().over(dedup_window)}
    )
    # Tied rows are the same line of the same document, read from duplicate input rows. Keep only one.
    lines_df = lines_df.filter(col("rank") == col("number"))
    return lines_df.select(
        *DOC_KEY,
        "line_no",
        "fingerprint",
        when(col("rank") == 1, col("line")).alias("line"),
    )


def _find_simhash_candidates(
    work: Workspace,
    lines_df: DataFrame,
    fingerprints_df: DataFrame,
    fingerprint_count: int,
    max_distance: int,
) -> DataFrame:
    """Return ``family`` and ``node`` for lines whose fingerprint equals or is close to another line's."""
    candidates_df = find_hamming_candidates(
        fingerprints_df, fingerprint_count, max_distance
    )
    collisions_df = fingerprints_df.filter(col("alike") > 1)
    set_ids = collect_set("family")
    sets_by_fingerprint = candidates_df.unionByName(
        collisions_df, allowMissingColumns=True
    ).groupBy("fingerprint")
    sets_by_fingerprint = work.table(
        sets_by_fingerprint.agg(
            when(size(set_ids) > 0, set_ids)
            .otherwise(array("fingerprint"))
            .alias("by_bits"),
            coalesce(F.max("alike"), lit(1)).alias("alike"),
        )
    )
    hot_key_hashes = find_hot_key_hashes_from_counts(
        sets_by_fingerprint, ["fingerprint"], "alike"
    )
    members_df = join_lookup(
        lines_df.select("fingerprint", "node"),
        sets_by_fingerprint,
        ["fingerprint"],
        "inner",
        hot=hot_key_hashes,
    )
    return work.table(members_df.select(explode("by_bits").alias("family"), "node"))


def _find_later_duplicates(
    work: Workspace, lines_df: DataFrame, roots_df: DataFrame
) -> DataFrame:
    components_df = roots_df.union(
        roots_df.select(col("root").alias("node"), "root").distinct()
    )
    members_df = work.table(
        lines_df.select(*DOC_KEY, "line_no", "node").join(
            components_df.hint("merge"), "node"
        )
    )
    first_occurrences_df = members_df.groupBy("root").agg(
        min_by_doc_key("line_no", "node")["node"].alias("node")
    )
    return join_lookup(
        members_df, first_occurrences_df.select("node"), ["node"], "anti"
    )


def _find_duplicate_line_numbers(
    work: Workspace, texts_df: DataFrame, max_distance: int, min_similarity: float
) -> DataFrame:
    extra_columns = {
        "node": monotonically_increasing_id(),
        "repeats": col("line").isNull(),
    }
    # This table stays on disk during every later shuffle, so stronger compression is worth the cost.
    with session_setting(
        texts_df.sparkSession, "spark.sql.parquet.compression.codec", "zstd"
    ):
        occurrences_df = work.table(
            _extract_line_occurrences(texts_df).withColumns(extra_columns)
        )
    lines_df = occurrences_df.filter(~col("repeats"))

    fingerprints_df, fingerprint_count = work.counted(
        lines_df.groupBy("fingerprint").agg(count("*").alias("alike"))
    )
    members_df = _find_simhash_candidates(
        work, lines_df, fingerprints_df, fingerprint_count, max_distance
    )
    clusters_df = find_candidate_clusters(
        work, lines_df, fingerprint_count, min_similarity
    )
    edges_df = find_verified_edges(
        work, members_df, lines_df.select("node", "line"), min_similarity, clusters_df
    )
    near_duplicates_df = _find_later_duplicates(
        work, lines_df, find_component_roots(work, edges_df)
    )

    duplicates_df = (
        occurrences_df.filter("repeats")
        .select(*DOC_KEY, "line_no")
        .union(near_duplicates_df.select(*DOC_KEY, "line_no"))
    )
    return (
        duplicates_df.repartition(*DOC_KEY)
        .groupBy(*DOC_KEY)
        .agg(collect_list("line_no").alias("lost"))
    )


def remove_repeated_lines(
    docs: DataFrame,
    *,
    max_distance: int = 3,
    min_similarity: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return every row of ``docs`` with duplicate lines removed, adding or replacing ``n_lines`` and ``n_removed``.

    Text is split on line feeds. Two lines match if, after normalisation, 1 - edit distance / longer length is at
    least ``min_similarity``. Each connected component of matches keeps the original text of its first line, ordered
    by document id and then position. Duplicates within a document are removed too. Null ids sort last, and a hash
    of the text breaks ties between documents with the same id.

    Lines are compared if they share a MinHash band, and always if their fingerprints differ in at most
    ``max_distance`` bits. The bands are deterministic but approximate: they can miss a pair with many edits spread
    across all its words.

    Lines containing only punctuation and whitespace are always kept. Null text stays null and has no lines; a
    document whose lines are all removed gets an empty string. Rows with the same id and text are treated as one
    document and all get the same result.
    """
    if not 0 <= max_distance < 8 or not 0 <= min_similarity <= 1:
        raise ValueError(
            "max_distance must be from 0 to 7, and min_similarity from 0 to 1"
        )
    texts_df = select_keyed_texts(docs, id_column, text_column).filter(
        col("text").isNotNull()
    )
    with workspace(docs.sparkSession, "lines") as work:
        duplicates_df = materialise(
            _find_duplicate_line_numbers(work, texts_df, max_distance, min_similarity),
            "lines",
        )

    joined_df = join_on_doc_key(
        wrap_rows(docs, *doc_key(id_column, text_column)), duplicates_df
    )
    joined_df = joined_df.withColumn("lines", split(col("row")[text_column], "\n"))
    removed_line_numbers = coalesce("lost", array().cast("array<int>"))
    joined_df = joined_df.withColumn(
        "kept",
        array_except(sequence(lit(0), array_size("lines") - 1), removed_line_numbers),
    )

    def rebuild_text(lines: Column) -> Column:
        return array_join(transform("kept", lambda line_no: lines[line_no]), "\n")

    line_count, kept_count = (
        coalesce(array_size(name), lit(0)).cast("long") for name in ("lines", "kept")
    )
    text = bind(col("lines"), rebuild_text)
    return unwrap_rows(
        joined_df,
        {
            text_column: text,
            "n_lines": line_count,
            "n_removed": line_count - kept_count,
        },
    )
