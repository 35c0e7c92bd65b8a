"""Skew-tolerant joins between a large table and a lookup table with few rows per key.

The lookup is broadcast only if it fits Spark's broadcast threshold. Otherwise both sides are shuffled,
and skew is handled in two ways: known hot keys are salted, and adaptive query execution (AQE) splits
any remaining oversized partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    BinaryType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tillhouse.functions.measures import total
from tillhouse.functions.text import column
from tillhouse.session import (
    broadcast_limit,
    estimated_bytes,
    fits_broadcast,
    has_deterministic_order,
    shuffle_partitions,
)
from tillhouse.storage import materialize

# A key is hot if it accounts for at least 1 / MAX_HOT_KEYS of the rows, which also caps the number of hot keys.
MAX_HOT_KEYS = 200
# Spark's broadcast threshold assumes compressed bytes. Keys are measured uncompressed and before deduplication.
RAW_BYTES_PER_LIMIT_BYTE = 4
# Fixed overhead per value, in addition to its string length.
VALUE_BYTES = 8
_SALT, _LOOKUP_SALT = "_salt", "_lookup_salt"
_HASHABLE_TYPES = (
    NumericType,
    StringType,
    BinaryType,
    DateType,
    TimestampType,
    TimestampNTZType,
)


def key_hash(keys: Sequence[str]) -> Column:
    return xxhash64(*map(column, keys))


def raw_size(columns: Sequence[str]) -> Column:
    """Return the uncompressed size of ``columns`` in each row, in bytes."""
    return sum(
        coalesce(octet_length(column(name).cast("string")), lit(0)) + VALUE_BYTES
        for name in columns
    )


def keys_fit_broadcast(spark: SparkSession, raw_bytes: float) -> bool:
    return raw_bytes <= RAW_BYTES_PER_LIMIT_BYTE * broadcast_limit(spark)


def find_hot_key_hashes(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``hash`` of each hot key, including null, using a fixed-size sketch. Reads only the key columns."""
    top_hashes = expr(f"approx_top_k(hash, {MAX_HOT_KEYS}, {10 * MAX_HOT_KEYS})")
    return (
        df.select(key_hash(keys).alias("hash"))
        .agg(count("*").alias("row_count"), top_hashes.alias("commonest"))
        .select("row_count", inline("commonest").alias("hash", "copies"))
        .filter(col("copies") * MAX_HOT_KEYS >= col("row_count"))
        .select("hash")
    )


def find_hot_key_hashes_from_counts(
    counts_df: DataFrame, keys: Sequence[str], count_col: str
) -> DataFrame:
    """Like ``find_hot_key_hashes``, but take the top keys by ``count_col`` from precomputed per-key counts."""
    return (
        counts_df.orderBy(desc(count_col))
        .limit(MAX_HOT_KEYS)
        .select(key_hash(keys).alias("hash"))
    )


def _salt_hot_keys(
    df: DataFrame, row_is_hot: Column, lookup_df: DataFrame, lookup_is_hot: Column
) -> tuple[DataFrame, DataFrame]:
    """Salt rows with hot keys and replicate each hot lookup row once per salt value.

    Salts must be deterministic across task retries. Directly after a scan, the salt hashes the row's position, which
    spreads even adjacent duplicates. After a shuffle, it hashes the partition ID and the row's hashable columns.
    """
    num_salts = shuffle_partitions(df.sparkSession)
    hash_cols = [
        column(field.name)
        for field in df.schema
        if isinstance(field.dataType, _HASHABLE_TYPES)
    ]
    salt_inputs = (
        [monotonically_increasing_id()]
        if has_deterministic_order(df)
        else [spark_partition_id(), *hash_cols]
    )
    salt = when(row_is_hot, pmod(F.hash(*salt_inputs), lit(num_salts))).otherwise(0)
    all_salts = sequence(lit(0), when(lookup_is_hot, num_salts - 1).otherwise(0))
    return df.withColumn(_SALT, salt), lookup_df.withColumn(
        _LOOKUP_SALT, explode(all_salts)
    )


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    hot: DataFrame | None = None,
    nulls_match: bool = False,
    raw_bytes: int | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` on ``keys``; ``how`` is ``left``, ``inner``, ``semi`` or ``anti``.

    ``hot`` holds the key hashes to salt, from ``find_hot_key_hashes`` or ``find_hot_key_hashes_from_counts``. It is
    evaluated only if the lookup is too large to broadcast, and it affects partitioning, never the join result.

    ``raw_bytes`` is the lookup's measured ``raw_size``. If the size per shuffle partition is small enough to
    broadcast, a shuffle hash join is used, which avoids sorting ``df``.
    """
    spark = df.sparkSession
    is_measured = raw_bytes is not None
    aliases = [f"_lookup_key_{i}" for i in range(len(keys))]
    lookup_df = lookup_df.withColumnsRenamed(dict(zip(keys, aliases)))
    left_keys = list(map(column, keys))
    lookup_keys = list(map(col, aliases))
    conditions = [
        left.eqNullSafe(right) if nulls_match else left == right
        for left, right in zip(left_keys, lookup_keys)
    ]
    if (
        keys_fit_broadcast(spark, raw_bytes)
        if is_measured
        else fits_broadcast(lookup_df)
    ):
        return df.join(broadcast(lookup_df), conditions, how).drop(*aliases)
    if is_measured and keys_fit_broadcast(spark, raw_bytes / shuffle_partitions(spark)):
        lookup_df = lookup_df.hint("shuffle_hash")
    elif how == "inner" or estimated_bytes(lookup_df) <= broadcast_limit(spark):
        # Force a sort-merge join: Spark's estimates ignore explode and empty columns, so it could broadcast anyway.
        lookup_df = lookup_df.hint("merge")

    # AQE splits a skewed partition only if both sides come directly from a shuffle, which a lookup
    # that was just grouped by the join key does not. Also joining on the hash forces that shuffle.
    # Equal values of different types hash differently, so both sides are hashed using the same types.
    key_fields = df.select(*left_keys).schema
    left_hash = key_hash(keys)
    lookup_hash = xxhash64(
        *(key.try_cast(field.dataType) for key, field in zip(lookup_keys, key_fields))
    )
    conditions.insert(0, left_hash == lookup_hash)
    hot_hashes = [] if hot is None else [row.hash for row in hot.take(MAX_HOT_KEYS)]
    if hot_hashes:
        df, lookup_df = _salt_hot_keys(
            df, left_hash.isin(hot_hashes), lookup_df, lookup_hash.isin(hot_hashes)
        )
        conditions.append(col(_SALT) == col(_LOOKUP_SALT))
    return df.join(lookup_df, conditions, how).drop(_SALT, _LOOKUP_SALT, *aliases)


def join_size_aware_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Run ``join_lookup``, first materializing and measuring the lookup if it may be too large to broadcast.

    Use this when ``df`` has far more rows than ``lookup_df``.
    """
    if fits_broadcast(lookup_df):
        return join_lookup(df, lookup_df, keys, how)
    observation = Observation()
    materialized_df = materialize(
        lookup_df.observe(
            observation, total(raw_size(lookup_df.columns)).alias("bytes")
        ),
        "lookup",
    )
    return join_lookup(
        df, materialized_df, keys, how, hot=hot, raw_bytes=observation.get["bytes"]
    )
