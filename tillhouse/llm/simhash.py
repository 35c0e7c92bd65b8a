"""Near-duplicate document detection using SimHash and a Gray-order index.

Fingerprints are deduplicated first, so any number of exact copies takes a single index entry. The distinct
fingerprints are matched through the index (see ``hamming_join`` and ``gray_index``), which returns a spanning
forest rather than all pairs. A connected components step then merges the per-task forests.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, min_by, to_json, xxhash64
from xxhash import xxh64_intdigest

from tillhouse.llm.arrays import majority_bits, iter_text_chunks
from tillhouse.llm.frames import (
    DOC_KEY,
    Workspace,
    doc_key,
    min_by_doc_key,
    materialise,
    unwrap_rows,
    to_utf8_bytes,
    join_on_doc_key,
    workspace,
    wrap_rows,
)
from tillhouse.llm.hamming_join import RANGE_SIZE, find_near_duplicate_edges
from tillhouse.llm.link_groups import find_component_roots
from tillhouse.operators.lookup import find_hot_key_hashes, join_lookup

HASH_SEED = 42
_TEXT_BYTES_PER_BATCH = 1 << 19


def _shingle_hashes(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    return np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), np.uint64
    )


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text's word shingles, including duplicates, after ASCII lower-casing.

    A text shorter than ``shingle_words`` words forms a single shingle. Nulls and texts with no words hash to zero.
    """

    @arrow_udf("long")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_chunks(batches, _TEXT_BYTES_PER_BATCH):
            hashes = [_shingle_hashes(text, shingle_words) for text in texts]
            yield pa.array(
                majority_bits(
                    np.concatenate(hashes), np.array([*map(len, hashes)])
                ).view(np.int64)
            )

    return simhash(to_utf8_bytes(text))


def _group_documents(
    work: Workspace,
    docs: DataFrame,
    id_column: str,
    text_column: str,
    shingle_words: int,
    max_distance: int,
    range_size: int,
) -> DataFrame:
    """Return each row's ``DOC_KEY``, ``fingerprint`` and ``group`` (its component's representative fingerprint)."""
    if shingle_words < 1 or max_distance < 0 or range_size < 1:
        raise ValueError(
            "shingle_words and range_size must be positive, and max_distance must not be negative"
        )
    hashed = work.table(
        docs.select(
            *doc_key(id_column, text_column),
            fingerprint(text_column, shingle_words).alias("fingerprint"),
        )
    )
    distinct, count = work.counted(hashed.select("fingerprint").distinct())
    edges = find_near_duplicate_edges(
        distinct, math.ceil(count / range_size), max_distance
    )
    roots = find_component_roots(work, edges).withColumnRenamed("node", "fingerprint")
    with_roots = join_lookup(
        hashed, roots, ["fingerprint"], hot=find_hot_key_hashes(hashed, ["fingerprint"])
    )
    return with_roots.select(
        *hashed.columns, coalesce("root", "fingerprint").alias("group")
    )


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    range_size: int = RANGE_SIZE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the minimum id in
    the connected component. Null and empty texts have fingerprint zero and are matched normally. Rows with a null
    id are also matched but never supply the component id, so a component with only null ids has a null id.
    Duplicate rows are preserved, and other columns are ignored. Each task indexes about ``range_size`` fingerprints.
    """
    with workspace(docs.sparkSession, "simhash") as work:
        grouped = work.table(
            _group_documents(
                work,
                docs,
                id_column,
                text_column,
                shingle_words,
                max_distance,
                range_size,
            )
        )
        min_ids = grouped.groupBy("group").agg(
            F.min("doc_id").alias("least"), F.count("*").alias("rows")
        )
        duplicate_groups = work.table(min_ids.filter(col("rows") > 1).drop("rows"))
        labelled = join_lookup(
            grouped,
            duplicate_groups,
            ["group"],
            hot=find_hot_key_hashes(grouped, ["group"]),
        )
        component_id = coalesce("least", "doc_id").alias("component_id")
        return materialise(
            labelled.select("doc_id", "fingerprint", component_id), "simhash"
        )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    range_size: int = RANGE_SIZE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group found by ``near_duplicate_groups``.

    The row with the smallest id is kept, with nulls sorted last. Ties on id are broken by content hash.
    """
    with workspace(docs.sparkSession, "simhash") as work:
        grouped = _group_documents(
            work, docs, id_column, text_column, shingle_words, max_distance, range_size
        )
        key_counts = grouped.groupBy("group", *DOC_KEY).agg(F.count("*").alias("rows"))
        canonical_keys = materialise(
            key_counts.groupBy("group")
            .agg(min_by_doc_key("rows").alias("kept"))
            .select("kept.*"),
            "simhash",
        )

    rows = join_on_doc_key(
        wrap_rows(docs, *doc_key(id_column, text_column)), canonical_keys, "inner"
    )
    is_duplicate = col("rows") > 1
    if canonical_keys.filter(is_duplicate).isEmpty():
        return unwrap_rows(rows)
    deduplicated = (
        rows.filter(is_duplicate)
        .groupBy(*DOC_KEY)
        .agg(min_by("row", xxhash64(to_json("row"))).alias("row"))
    )
    return unwrap_rows(
        rows.filter(~is_duplicate).select("row").union(deduplicated.select("row"))
    )
