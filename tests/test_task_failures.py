"""Tests for writes in which every task fails once after producing its rows and is then retried."""

import pytest
from pyspark.sql.functions import least, lit

from tests.support import to_multiset, fail_first_attempt, session_conf
from tillhouse.sources.archive import strip_byte_order_mark, restore_files
from tillhouse.sources.datasets import read_dataset
from tillhouse.sources.lines import number_lines, read_lines
from tillhouse.storage import materialize_with_count
from tillhouse.tables.versioned import VersionedTable


def test_materialize_writes_and_counts_rows_exactly_once(spark):
    result_df, count = materialize_with_count(
        fail_first_attempt(spark.range(0, 30_000, numPartitions=2)), "numbers"
    )
    assert count == result_df.count() == result_df.distinct().count() == 30_000


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"], ids=["broadcast", "salted"])
def test_merge_inserts_and_counts_rows_exactly_once(spark, tmp_path, broadcast_limit):
    table = VersionedTable(spark, str(tmp_path / "table"))
    table.merge(fail_first_attempt(spark.range(0, 1000, numPartitions=2)), "id")
    source_df = spark.range(0, 30_000, numPartitions=2).select(
        least("id", lit(20_000)).alias("id")
    )
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        commit = table.merge(fail_first_attempt(source_df), "id")
    assert (commit.source_rows, commit.inserted_rows, commit.table_rows) == (
        30_000,
        29_000,
        30_000,
    )
    assert to_multiset(table.load()) == to_multiset(source_df)


def test_archive_restore_is_idempotent(spark, awkward_dir, tmp_path):
    archive_df = read_dataset(spark, awkward_dir, "customer_files")
    for source_df in (archive_df, fail_first_attempt(archive_df)):
        restore_files(source_df, str(tmp_path), lines_per_piece=10)
    assert to_multiset(number_lines(read_lines(spark, str(tmp_path)))) == to_multiset(
        strip_byte_order_mark(archive_df)
    )
