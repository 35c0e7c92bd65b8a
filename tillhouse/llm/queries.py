"""Predefined corpus queries over the ``documents``, ``labels`` and ``embeddings`` tables in a data directory."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
    xxhash64,
)

from tillhouse.llm import bpe
from tillhouse.llm.datasets import (
    MIX_FRACTION,
    load_default_vocabulary,
    read_table,
    training_marginals,
)
from tillhouse.llm.exact_search import top_inner_products
from tillhouse.llm.frames import materialise, to_utf8_bytes
from tillhouse.llm.graph_search import build_index, nearest_neighbours
from tillhouse.llm.line_dedup import remove_repeated_lines
from tillhouse.llm.mixing import infer_topic, mix, word_count
from tillhouse.llm.quality import SCORE_COLUMNS, score_quality
from tillhouse.llm.secret_scan import DETECTORS, scan_secrets
from tillhouse.llm.sharding import assign_shards, assign_slots
from tillhouse.llm.simhash import near_duplicate_groups
from tillhouse.llm.substring_dedup import remove_repeated_passages


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 other vectors by inner product for every 50th vector, quantising to steps of 1/256."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_inner_products(
        vectors.filter(col("vec_id") % 50 == 0), vectors, 5, scale=256
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 10 approximate nearest neighbours for every 100th vector using the small-world graph index."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors.filter(col("vec_id") % 100 == 0), build_index(vectors), 10
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a training mix targeting half the corpus's words, with each document's sampling probability."""
    profiles = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        "lang",
        infer_topic("text").alias("topic"),
        word_count("text").alias("n_tokens"),
        xxhash64("text").alias("digest"),
    )
    profiles = materialise(profiles, "profiles")
    sampled = mix(
        profiles,
        training_marginals("topic"),
        "n_tokens",
        MIX_FRACTION,
        identity=["doc_id", "digest"],
    )
    return sampled.drop("digest")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's content, page and combined quality probabilities, and its ``keep`` flag."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return score_quality(docs, labels).select("doc_id", *SCORE_COLUMNS, "keep")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    return remove_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans, with counts of likely live secrets and copied examples.

    Each source is treated as an owner and each document as a repository. ``base_sha256`` covers only the spans
    from non-tentative detectors, so it is independent of the rest of the corpus.
    """
    base_kinds = [detector.kind for detector in DETECTORS if not detector.tentative]

    def filter_spans(field: str, *values: str) -> Column:
        return F.filter("spans", lambda span: span[field].isin(*values))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans("kind", kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans("kind", *base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        *(
            size(filter_spans("verdict", verdict)).cast("long").alias(f"n_{verdict}")
            for verdict in ("live", "example")
        ),
        format_spans(filter_spans("verdict", "live")).alias("live_spans"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""

    @arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def compute_digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            ids = [
                token_ids.values.to_numpy().astype("<u4")
                for token_ids in batch.field("ids")
            ]
            texts = [text.as_buffer() for text in batch.field("decoded")]
            hashes = (
                [sha256(content).hexdigest() for content in contents]
                for contents in (ids, texts)
            )
            yield pa.StructArray.from_arrays(
                [[*map(len, ids)], *hashes],
                ["n_tokens", "ids_sha256", "decoded_sha256"],
            )

    round_trip = bpe.encode_and_decode("text", load_default_vocabulary())
    doc_digests = read_table(spark, data_dir, "documents").select(
        "doc_id", compute_digests(round_trip).alias("digests")
    )
    return doc_digests.select("doc_id", "digests.*")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents, returning word counts and a digest of the remaining text."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), window=50
    )
    normalised_text = trim(regexp_replace("text", r"\s(?:\s+|(?<! ))", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(to_utf8_bytes(normalised_text), 256).alias("kept_sha256"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shards balanced by byte size. Identical texts share a shard."""
    sizes = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(to_utf8_bytes("text")).cast("long") + 1).alias("size"),
        crc32(to_utf8_bytes("text")).alias("text_crc32"),
        xxhash64(to_utf8_bytes("text")).alias("digest"),
    )
    sharded = assign_shards(materialise(sizes, "sizes"), "size", "digest", shards=8)
    return assign_slots(sharded, ["doc_id", "digest"]).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its connected component (Hamming distance <= 2)."""
    groups = near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))
