"""Test sharding against an item-by-item best-fit-decreasing reference implementation."""

import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when

from tests.llm.support import (
    assert_clashing_columns_preserved,
    table_rows,
    create_texts_df,
    with_clashing_columns,
)
from tests.support import to_multiset, session_conf
from tillhouse.llm.bin_packing import BinTree, best_fit_decreasing, balanced_capacity
from tillhouse.llm.queries import balanced_shards
from tillhouse.llm.sharding import assign_shards, assign_slots, write_shards

SIZES = st.lists(st.integers(1, 30) | st.integers(1, 300), max_size=120)


def reference_bin_loads(sizes, capacity):
    loads = []
    for size in sorted(sizes, reverse=True):
        candidate_bins = [
            bin_id for bin_id, load in enumerate(loads) if load + size <= capacity
        ]
        if candidate_bins:
            loads[max(candidate_bins, key=loads.__getitem__)] += size
        else:
            loads.append(size)
    return dict(enumerate(loads))


def get_bin_loads(placements):
    loads = Counter()
    for size, start, end, bin_id in placements:
        loads[bin_id] += size * (end - start)
    return loads


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@settings(deadline=None, database=None)
@given(SIZES, st.integers(1, 200))
def test_batched_packing_matches_per_item_reference(sizes, capacity):
    assert get_bin_loads(
        best_fit_decreasing(Counter(sizes), capacity)
    ) == reference_bin_loads(sizes, capacity)


@settings(deadline=None, database=None)
@given(SIZES, st.integers(1, 9))
def test_fixed_bin_count_limits_imbalance_to_largest_item(sizes, num_bins):
    loads = get_bin_loads(
        best_fit_decreasing(
            Counter(sizes), balanced_capacity(Counter(sizes), num_bins), num_bins
        )
    )
    loads = [loads[bin_id] for bin_id in range(num_bins)]
    assert sum(loads) == sum(sizes) and max(loads) - min(loads) <= max(sizes, default=0)


def test_bin_tree_stays_balanced():
    tree = BinTree()
    for capacity in range(4000):
        tree.open(capacity)
    for size in range(2000, 4000):
        tree.fill(tree.tightest(size), size)
    assert tree.height <= 16 and tree.emptiest().room == 1999


def test_query_balances_shards_without_splitting_groups(spark, sample_dir):
    texts = dict(table_rows(sample_dir, "documents", "doc_id", "text"))
    rows = balanced_shards(spark, sample_dir).collect()
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "bytes")
        for doc_id, text in texts.items()
    ]
    assert to_multiset(row[:4] for row in rows) == to_multiset(expected)
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )
    loads = [sum(row.size for row in rows if row.shard == shard) for shard in range(8)]
    assert max(loads) - min(loads) < 0.001 * max(loads)
    assert_contiguous_slots(rows)


def test_query_handles_null_empty_and_long_texts(spark, tmp_path):
    rows = [(1, None), (None, ""), (2, "é" * 500_000), (3, "a"), (3, "a")]
    create_texts_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    actual = balanced_shards(spark, str(tmp_path)).select(
        "doc_id", "size", "shard", "slot"
    )
    assert to_multiset(actual) == to_multiset(
        [
            (2, 1_000_001, 0, 0),
            (3, 2, 1, 0),
            (3, 2, 1, 1),
            (None, 1, 2, 0),
            (1, 1, 2, 1),
        ]
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_fixed_capacity_shards_match_reference_packing(spark, tmp_path):
    rows = [(str(i), 3 if i % 3 else i % 50) for i in range(4000)]
    rows += [(None, 2500)] * 2 + [("unsized", None), ("negative", -4)]
    docs = with_clashing_columns(spark.createDataFrame(rows, "host string, bytes int"))
    docs = docs.withColumn("SHARD", lit("old"))
    with session_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_shards(
            assign_shards(docs, "bytes", "host", capacity=3001),
            str(tmp_path / "shards"),
        )
    actual = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert_clashing_columns_preserved(actual)
    assert to_multiset(row[:2] for row in actual) == to_multiset(rows)

    group_sizes, loads = Counter(), Counter()
    for row in actual:
        group_sizes[row.host, row.shard] += max(row.bytes or 0, 0)
    for (_, shard), size in group_sizes.items():
        loads[shard] += max(size, 1)
    assert len(group_sizes) == 4003
    assert loads == reference_bin_loads(
        [max(size, 1) for size in group_sizes.values()], 3001
    )


def test_slot_assignment_spreads_duplicate_rows_across_tasks(spark):
    df = with_clashing_columns(
        spark.range(3000).select(when(col("id") % 3 == 0, 1).alias("shard"))
    )
    with session_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result = assign_slots(df, ["place"])
    assert len(result.inputFiles()) >= 8
    assert_clashing_columns_preserved(result.collect())
    assert_contiguous_slots(result.collect())


def test_accepts_empty_input_and_rejects_conflicting_options(spark):
    empty_df = create_texts_df(spark, [])
    assert (
        assign_slots(
            assign_shards(empty_df, "doc_id", "text", shards=8), ["doc_id"]
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="either"):
        assign_shards(empty_df, "doc_id", "text", shards=8, capacity=10)
