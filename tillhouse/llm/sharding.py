"""Assign groups of rows to shards with best-fit-decreasing bin packing, never splitting a group.

Spark computes each group's size, sorts the groups by size and assigns row numbers within each size. Only the size
histogram is collected to the driver. Sizes are rounded up to ``SIZE_BITS`` significant bits, which wastes at most
0.003% and bounds the histogram at 32,768 entries per doubling of the largest group, regardless of the group count.
Packing the histogram maps row number ranges to shards, and that plan is joined back to the groups and their rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from tillhouse.llm.bin_packing import Placement, best_fit_decreasing, balanced_capacity
from tillhouse.llm.frames import (
    as_column,
    materialise,
    unwrap_rows,
    workspace,
    wrap_rows,
)
from tillhouse.operators.lookup import find_hot_key_hashes_from_counts, join_lookup

SIZE_BITS = 16
# Row numbers are bucketed into blocks of this size so that groups can be matched to placements with an equi-join.
_BLOCK = 1024


def _round_up_size(size: Column) -> Column:
    step = F.pow(2.0, greatest(length(F.bin(size)) - SIZE_BITS, lit(0))).cast("long")
    return size + pmod(-size, step)


def _range_partition_and_sort(df: DataFrame, *order_by: str) -> DataFrame:
    return df.orderBy(*order_by).withColumns(
        {"range": spark_partition_id(), "place": monotonically_increasing_id()}
    )


def _compute_row_number_offsets(sorted_df: DataFrame, key: str) -> DataFrame:
    """Compute the offsets that convert ``place`` to a zero-based row number within each ``key``.

    ``sorted_df`` must be the materialised output of ``_range_partition_and_sort``. The result has one row per key
    and range partition, so a key that spans many partitions is never shuffled into a single one.
    """
    runs = sorted_df.groupBy(key, "range").agg(
        count("*").alias("length"), F.max("place").alias("last")
    )
    running_count = F.sum("length").over(Window.partitionBy(key).orderBy("range"))
    return runs.select(key, "range", (running_count - 1 - col("last")).alias("shift"))


def _with_row_numbers(sorted_df: DataFrame, offsets: DataFrame, key: str) -> DataFrame:
    with_offsets = join_lookup(sorted_df, offsets, [key, "range"], nulls_match=True)
    return with_offsets.withColumn("number", col("place") + col("shift"))


def _plan_by_block(spark: SparkSession, placements: list[Placement]) -> DataFrame:
    columns = {
        name: pa.array([getattr(p, name) for p in placements], pa.int64())
        for name in Placement._fields
    }
    blocks = sequence(floor(col("first") / _BLOCK), floor((col("end") - 1) / _BLOCK))
    return spark.createDataFrame(pa.table(columns)).withColumn("block", explode(blocks))


def assign_shards(
    docs: DataFrame,
    size: Column | str,
    group: Column | str,
    *,
    capacity: int | None = None,
    shards: int | None = None,
) -> DataFrame:
    """Add or replace a zero-based ``shard`` column, keeping rows with the same ``group`` in the same shard.

    Pass ``capacity`` to use as few shards of that size as best fit allows; an oversized group gets its own shard.
    Alternatively, pass ``shards`` for a fixed number of balanced shards: the capacity is then the average shard
    size, and a group that fits nowhere goes to the least-loaded shard. If there are fewer groups than shards, the
    trailing shards are empty.

    Null is treated as a regular group. Null and negative sizes count as 0, but the minimum group size is 1.
    Duplicate rows are all counted. Ties are broken by hash for equal-sized groups and by index for bins with equal
    free capacity, so the result does not depend on partitioning. Empty input produces empty output.
    """
    if (capacity is None) == (shards is None) or (capacity or shards or 0) < 1:
        raise ValueError(
            "give either a positive capacity or a positive number of shards"
        )
    spark = docs.sparkSession
    row_number = col("number")
    row_size = greatest(as_column(size).cast("long"), lit(0))
    rows = wrap_rows(
        docs, xxhash64(as_column(group)).alias("group"), row_size.alias("size")
    )
    groups = rows.groupBy("group").agg(
        _round_up_size(greatest(F.sum("size"), lit(1))).alias("size"),
        count("*").alias("rows"),
    )
    with workspace(spark, "shards") as work:
        groups = work.table(_range_partition_and_sort(groups, "size", "group"))
        counts = dict(groups.groupBy("size").count().collect())
        placements = best_fit_decreasing(
            counts, capacity or balanced_capacity(counts, shards), shards
        )
        plan = work.table(_plan_by_block(spark, list(placements)))

        numbered = _with_row_numbers(
            groups, work.table(_compute_row_number_offsets(groups, "size")), "size"
        )
        matched = join_lookup(
            numbered.withColumn("block", floor(row_number / _BLOCK)),
            plan,
            ["size", "block"],
            "inner",
        )
        matched = matched.filter(
            (row_number >= col("first")) & (row_number < col("end"))
        )
        assignments = materialise(
            matched.select("group", "rows", col("bin").cast("int").alias("shard")),
            "shards",
        )

    sharded = join_lookup(
        rows,
        assignments,
        ["group"],
        hot=find_hot_key_hashes_from_counts(assignments, ["group"], "rows"),
    )
    return unwrap_rows(sharded, {"shard": "shard"})


def assign_slots(sharded: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add or replace ``slot``, the consecutive zero-based row number within each ``shard``, sorted by ``order_by``.

    Nulls sort first, and tied rows get adjacent slots. A shard, or even a run of ties, can span multiple tasks.
    """
    names = [f"order_{i}" for i in range(len(order_by))]
    sort_keys = (as_column(value).alias(name) for name, value in zip(names, order_by))
    with workspace(sharded.sparkSession, "slots") as work:
        rows = work.table(
            wrap_rows(
                sharded,
                col("shard"),
                *sort_keys,
                monotonically_increasing_id().alias("tie"),
            )
        )
        sorted_df = materialise(
            _range_partition_and_sort(rows, "shard", *names, "tie").drop(*names, "tie"),
            "slots",
        )
    offsets = materialise(_compute_row_number_offsets(sorted_df, "shard"), "slots")
    return unwrap_rows(
        _with_row_numbers(sorted_df, offsets, "shard"), {"slot": "number"}
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by ``shard``. Large shards are written by multiple tasks."""
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
