"""Insert-only merge, independent of the table format.

A source row is inserted unless its key already exists in the target. Existing rows are never updated. Keys need
not be unique: all items of a new receipt share one timestamp and all are inserted. Null keys never match.

The source is evaluated exactly once regardless of table size, so it may be expensive or non-deterministic. If the
target's keys are small enough to broadcast, the merge is a single pass. Otherwise the source is materialized and
the key columns are compared first. This shuffles each key at most once per task and splits the source's keys into
existing and new. The source is then filtered using the smaller set. That set can often be broadcast, so source rows
are not shuffled and keep their arrival order. If it cannot, a Bloom filter of it is broadcast instead, and only the
rows that pass the filter are shuffled for the exact comparison.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    count_if,
    lit,
    pmod,
    shiftright,
    when,
)

from tillhouse import storage
from tillhouse.functions.measures import total
from tillhouse.functions.text import column, quote_identifier
from tillhouse.operators.alignment import align_columns, validate_merge_keys
from tillhouse.operators.lookup import (
    find_hot_key_hashes_from_counts,
    join_lookup,
    key_hash,
    keys_fit_broadcast,
    raw_size,
)
from tillhouse.session import broadcast_limit, estimated_bytes, fits_broadcast

# Prefilter the target to a small source's keys when the target is more than this many times larger.
PREFILTER_RATIO = 10
_WORD_BYTES = 8
_COPIES = "offered_copies"
_IS_STORED = "key_is_stored"


@dataclass(frozen=True)
class PreparedMerge:
    """Rows to insert and source metrics. ``source_rows`` is available once ``new_rows`` is written, if not sooner."""

    new_rows: DataFrame
    counts: Observation

    @property
    def source_rows(self) -> int:
        return self.counts.get["source_rows"]


def has_null_key(keys: Sequence[str]) -> Column:
    """Return whether any key column is null, in which case the row never matches."""
    return reduce(operator.or_, (column(key).isNull() for key in keys))


def _select_target_keys(target: DataFrame, keys: Sequence[str]) -> DataFrame:
    return target.select(*map(column, keys)).filter(~has_null_key(keys))


def compare_keys(
    source: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per ``source`` key, with its source row count and whether it exists in ``target``.

    Only key columns are read. A large target is prefiltered against a small source to avoid shuffling all of it.
    """
    source_keys = source.select(*map(column, keys))
    target_keys = _select_target_keys(target, keys)
    if fits_broadcast(source_keys) and estimated_bytes(
        target_keys
    ) > PREFILTER_RATIO * estimated_bytes(source_keys):
        target_keys = join_lookup(target_keys, source_keys.distinct(), keys, "semi")
    return (
        source_keys.withColumn(_COPIES, lit(1))
        .union(target_keys.withColumn(_COPIES, lit(0)))
        .groupBy(*map(column, keys))
        .agg(F.sum(_COPIES).alias(_COPIES), (F.min(_COPIES) == 0).alias(_IS_STORED))
        .filter(col(_COPIES) > 0)
    )


def prepare_broadcast_merge(
    source: DataFrame, target: DataFrame, keys: Sequence[str]
) -> PreparedMerge:
    """Prepare a merge using a broadcast anti join. The target's keys must satisfy ``keys_fit_broadcast``."""
    target_keys = _select_target_keys(target, keys).distinct().alias("stored")
    observation = Observation()
    observed_df = source.observe(observation, count("*").alias("source_rows")).alias(
        "offered"
    )
    conditions = [
        col(f"offered.{quote_identifier(key)}")
        == col(f"stored.{quote_identifier(key)}")
        for key in keys
    ]
    return PreparedMerge(
        observed_df.join(broadcast(target_keys), conditions, "anti"), observation
    )


def _split_by_bloom_filter(
    source: DataFrame, filter_keys: DataFrame, keys: Sequence[str], num_words: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``source`` into rows that may match ``filter_keys`` and rows that definitely do not.

    The Bloom filter has ``num_words`` 64-bit words.
    """
    word_index = pmod(shiftright(key_hash(keys), 12), lit(num_words))
    one = lit(1).cast("long")
    bit_positions = (
        shiftright(key_hash(keys), shift).bitwiseAND(63).cast("int") for shift in (0, 6)
    )
    mask = reduce(
        lambda acc, bit: acc.bitwiseOR(bit),
        (call_function("shiftleft", one, pos) for pos in bit_positions),
    )
    bloom_filter = broadcast(
        filter_keys.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    return source.join(bloom_filter, might_contain, "semi"), source.join(
        bloom_filter, might_contain, "anti"
    )


def prepare_prefiltered_merge(
    source: DataFrame, target: DataFrame, keys: Sequence[str], scratch_dir: str
) -> PreparedMerge:
    """Prepare a merge of an already materialized source into a target of any size.

    The key comparison is written to ``scratch_dir``, which must not exist yet. The result reads from it lazily.
    """
    in_target = col(_IS_STORED)
    row_count = col(_COPIES)
    observation = Observation()
    comparison_df = compare_keys(source, target, keys).observe(
        observation,
        count_if(in_target).alias("stored_keys"),
        count_if(~in_target).alias("new_keys"),
        total(when(in_target, raw_size(keys))).alias("stored_bytes"),
        total(when(~in_target, raw_size(keys))).alias("new_bytes"),
        total(row_count).alias("source_rows"),
    )
    # Write existing and new keys to separate partitions so the planner sees the actual size of each set.
    comparison_df.write.partitionBy(_IS_STORED).parquet(scratch_dir)
    metrics = observation.get

    def read_keys(partition_value: str) -> DataFrame:
        path = f"{storage.escape_glob(scratch_dir)}/{_IS_STORED}={partition_value}"
        return source.sparkSession.read.schema(
            comparison_df.drop(_IS_STORED).schema
        ).parquet(path)

    if not metrics["stored_keys"]:
        return PreparedMerge(source, observation)
    if not metrics["new_keys"]:
        return PreparedMerge(source.limit(0), observation)
    hot_hashes = find_hot_key_hashes_from_counts(read_keys("*"), keys, _COPIES)
    smaller_side = "stored" if metrics["stored_keys"] <= metrics["new_keys"] else "new"
    filter_keys, how = (
        (read_keys("true"), "anti")
        if smaller_side == "stored"
        else (read_keys("false"), "semi")
    )
    options = {"hot": hot_hashes, "nulls_match": smaller_side == "new"}
    num_words = min(
        metrics[f"{smaller_side}_keys"],
        broadcast_limit(source.sparkSession) // _WORD_BYTES,
    )
    # Equal values of different types hash differently, so a Bloom filter of widened keys would give false negatives.
    is_widened = (
        source.select(*map(column, keys)).dtypes
        != filter_keys.select(*map(column, keys)).dtypes
    )
    if fits_broadcast(filter_keys) or num_words < 1 or is_widened:
        return PreparedMerge(
            join_lookup(source, filter_keys, keys, how, **options), observation
        )
    candidate_df, unmatched_df = _split_by_bloom_filter(
        source, filter_keys, keys, num_words
    )
    new_rows = join_lookup(
        candidate_df,
        filter_keys,
        keys,
        how,
        raw_bytes=metrics[f"{smaller_side}_bytes"],
        **options,
    )
    return PreparedMerge(
        new_rows.union(unmatched_df) if smaller_side == "stored" else new_rows,
        observation,
    )


def _can_broadcast_keys(target: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether the target's keys are small enough to broadcast.

    The planner tends to underestimate, so the keys are measured unless its estimate already exceeds the limit.
    """
    spark = target.sparkSession
    target_keys = _select_target_keys(target, keys)
    if not keys_fit_broadcast(spark, estimated_bytes(target_keys)):
        return False
    return keys_fit_broadcast(spark, target_keys.agg(total(raw_size(keys))).first()[0])


def insert_only(
    target: DataFrame,
    source: DataFrame,
    keys: str | Sequence[str],
    allow_new_columns: bool = False,
) -> DataFrame:
    """Return the ``source`` rows to insert into ``target``, ready to append in any table format."""
    merge_keys = validate_merge_keys(keys, source.schema, target.schema)
    aligned_df = align_columns(source, target.schema, allow_new_columns)
    if _can_broadcast_keys(target, merge_keys):
        return prepare_broadcast_merge(aligned_df, target, merge_keys).new_rows
    scratch_dir = storage.scratch_folder(source.sparkSession, "merge")
    materialized_df = storage.write_and_read(aligned_df, f"{scratch_dir}/source")
    return prepare_prefiltered_merge(
        materialized_df, target, merge_keys, f"{scratch_dir}/keys"
    ).new_rows
