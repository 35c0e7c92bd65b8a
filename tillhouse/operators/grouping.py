"""High-cardinality aggregation with per-task memory that does not grow with the table.

Spark partially aggregates each input task in a hash table. When most keys are unique, that table is as large as the
task's input and spills without reducing the shuffle. Rows are therefore repartitioned before aggregation, with a
partition count that scales with the row count. Only hot keys, which would overload a single task, are still
partially aggregated before the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tillhouse.functions.text import column
from tillhouse.operators.lookup import find_hot_key_hashes, key_hash
from tillhouse.session import shuffle_partitions

ROWS_PER_TASK = 250_000
# Spark sorts shuffle output above this many partitions, so tasks grow to MAX_ROWS_PER_TASK before more are added.
UNSORTED_PARTITIONS = 200
MAX_ROWS_PER_TASK = 4_000_000


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition so that grouping by ``keys``, or a superset of them, needs no further shuffle.

    ``row_count`` is the approximate size of ``df`` and determines the number of partitions.
    """
    desired_partitions = min(math.ceil(row_count / ROWS_PER_TASK), UNSORTED_PARTITIONS)
    num_partitions = max(
        shuffle_partitions(df.sparkSession),
        desired_partitions,
        math.ceil(row_count / MAX_ROWS_PER_TASK),
    )
    return df.repartition(num_partitions, *map(column, keys))


def split_hot_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with non-hot keys and rows with hot keys, in that order."""
    is_hot = key_hash(keys).isin(
        [row.hash for row in find_hot_key_hashes(df, keys).collect()]
    )
    return df.filter(~is_hot), df.filter(is_hot)


def aggregate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    row_count: int,
    aggregate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Compute ``aggregate(df)`` with bounded task sizes. No group may span more than one value of ``keys``."""
    non_hot_df, hot_df = split_hot_keys(df, keys)
    return aggregate(repartition_by_keys(non_hot_df, keys, row_count)).union(
        aggregate(hot_df)
    )
