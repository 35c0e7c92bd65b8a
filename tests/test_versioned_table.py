"""Tests for table versioning, commits and maintenance."""

from datetime import datetime, timedelta, timezone
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    format_string,
    input_file_name,
    lit,
    lpad,
    raise_error,
    when,
)

from tests.support import to_multiset, final_plan, session_conf
from tillhouse import storage
from tillhouse.operators.alignment import MergeValidationError
from tillhouse.operators.lookup import join_lookup
from tillhouse.operators.merge import insert_only
from tillhouse.session import estimated_bytes
from tillhouse.tables.commits import (
    BatchId,
    Commit,
    ConcurrentCommit,
    VersionUnavailable,
)
from tillhouse.tables.differences import diff_versions
from tillhouse.tables.maintenance import (
    VacuumReport,
    compact,
    list_data_files,
    list_expired_folders,
    list_tombstoned_folders,
    vacuum,
)
from tillhouse.tables.rewrites import erase, merge_newer
from tillhouse.tables.summaries import refresh_product_totals
from tillhouse.tables.versioned import TableReplacedError, VersionedTable


class FakeClock:
    def __init__(self):
        self.time = datetime(2023, 6, 1, tzinfo=timezone.utc)

    def __call__(self):
        return self.time

    def advance(self, hours):
        self.time += timedelta(hours=hours)


@pytest.fixture
def clock():
    return FakeClock()


@pytest.fixture
def table(spark, tmp_path, clock):
    return VersionedTable(spark, str(tmp_path / "k=v" / "table [1]"), clock)


@pytest.fixture
def ids(spark):
    return lambda *values: spark.createDataFrame(
        [(value,) for value in values], "id int"
    ).coalesce(1)


@pytest.fixture
def too_large_to_broadcast(spark):
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(params=["small", "large"])
def any_table_size(request):
    if request.param == "large":
        request.getfixturevalue("too_large_to_broadcast")


def values(df):
    return sorted(
        (row.id for row in df.collect()), key=lambda value: (value is None, value)
    )


@pytest.mark.usefixtures("any_table_size")
def test_merge_inserts_new_and_null_keys_and_retains_versions(table, ids):
    assert not table.exists()
    table.merge(ids(1, 1, None), "id")
    commit = table.merge(ids(1, 2, 2, None), "id")
    assert (
        commit.version,
        commit.source_rows,
        commit.inserted_rows,
        commit.table_rows,
    ) == (1, 4, 3, 6)
    assert values(table.load(0)) == [1, 1, None]
    assert values(table.load()) == [1, 1, 2, 2, None, None]
    assert values(table.changes(0)) == [2, 2, None]
    assert values(table.changes(1)) == []


@pytest.mark.usefixtures("any_table_size")
def test_noop_merge_commits_without_adding_data_files(table, ids):
    first = table.merge(ids(1), "id")
    second = table.merge(ids(1), "id")
    assert (second.version, second.inserted_rows) == (1, 0)
    assert (
        second.folders
        == first.folders
        == storage.list_child_names(table.spark, table.data_path())
    )


@pytest.mark.usefixtures("any_table_size")
def test_rejected_rows_are_quarantined_per_version(table, ids):
    table.merge(ids(1, None), "id", null_keys="reject")
    table.merge(ids(1, 2), "id", null_keys="reject")
    table.merge(ids(None, None), "id", null_keys="reject")
    assert values(table.load()) == [1, 2]
    assert [values(table.rejected(version)) for version in range(3)] == [
        [None],
        [],
        [None, None],
    ]


def test_schema_evolution_is_enabled_per_merge(table, ids):
    table.merge(ids(1), "id")
    table.merge(ids(2).withColumn("quantity", lit(3)), "id", allow_new_columns=True)
    with pytest.raises(MergeValidationError):
        table.merge(ids(3).withColumn("brand", lit("own")), "id")
    table.merge(ids(4), "id")
    assert table.load(0).columns == ["id"]
    assert to_multiset(table.load()) == to_multiset([(1, None), (2, 3), (4, None)])


def test_replace_overwrites_rows_and_schema_when_reading_from_same_table(table, ids):
    table.replace(ids(1, 2))
    table.replace(
        table.load().select(col("id").cast("string").alias("code")).filter("code = '2'")
    )
    assert to_multiset(table.load()) == to_multiset([("2",)])
    assert values(table.load(0)) == [1, 2]
    with pytest.raises(TableReplacedError):
        table.changes(0)


@pytest.mark.usefixtures("any_table_size")
def test_merge_handles_nondeterministic_source(spark, table, ids):
    table.replace(ids(*range(9)).select(col("id").cast("long")))
    source_df = spark.range(10).select(
        expr("IF(id < 9, id, unix_micros(current_timestamp()))").alias("id")
    )
    assert insert_only(table.load(), source_df, "id").count() == 1
    commit = table.merge(source_df, "id")
    assert (commit.version, commit.source_rows, commit.inserted_rows) == (1, 10, 1)


@pytest.mark.usefixtures("too_large_to_broadcast")
def test_merge_prunes_files_by_date(spark, table):
    def make_times_df(*texts):
        return spark.createDataFrame(
            [(text,) for text in texts], "time string"
        ).coalesce(1)

    table.replace(
        spark.range(1, 10, numPartitions=9).select(
            format_string("2023-03-0%d 10:00", "id").alias("time")
        )
    )
    table.merge(make_times_df("unknown", "2000-01-01 00:00", None), "time")
    files = {
        row.time: row.file
        for row in table.load(0).withColumn("file", input_file_name()).collect()
    }
    for day in range(3, 9):
        Path(unquote(urlparse(files[f"2023-03-0{day} 10:00"]).path)).write_text(
            "made-up damage that fails any read"
        )

    known = ["2023-03-01 10:00", "2023-03-09 10:00", "unknown", "2000-01-01 00:00"]
    new = ["2023-03-02 11:00", "", None]
    table.merge(make_times_df(*known, *new), "time")
    assert to_multiset(table.changes(1).select("time")) == to_multiset(
        [text] for text in new
    )


def test_key_broadcast_uses_measured_size_instead_of_planner_estimate(spark, table):
    keys_df = spark.range(0, 20_000, numPartitions=1).select(
        lpad(col("id").cast("string"), 200, "0").alias("key")
    )
    wide_df = keys_df.withColumns(
        {f"empty{i}": lit(None).cast("string") for i in range(30)}
    )
    first = table.merge(wide_df, "key")
    assert (
        first.text_bytes["key"] == 4_000_000
        and estimated_bytes(table.load().select("key")) < 100_000
    )
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        assert "Broadcast" not in final_plan(
            join_lookup(keys_df, table.load().select("key"), ["key"], "anti")
        )
        assert not any(
            first.new_folder in file
            for file in insert_only(table.load(), wide_df, "key").inputFiles()
        )
        assert table.merge(wide_df, "key").inserted_rows == 0
    assert "_days" in storage.list_child_names(spark, table.data_path(first.new_folder))


@pytest.mark.usefixtures("any_table_size")
def test_upsert_rewrites_only_folders_with_stale_rows(spark, table):
    def make_scores_df(*rows):
        return spark.createDataFrame(rows, "id int, score int, day int").coalesce(1)

    first = merge_newer(table, make_scores_df((1, 5, 2), (None, 9, 9)), "id", "day")
    merge_newer(table, make_scores_df((2, 1, 1), (3, 1, None), (4, 1, 1)), "id", "day")
    source_df = make_scores_df(
        (1, 9, 2), (1, 8, 1), (2, None, 2), (3, 2, 1), (3, 3, 1), (4, 7, None)
    )
    last = merge_newer(table, source_df, "id", "day")
    assert (last.folders, last.table_rows) == ([first.new_folder, last.new_folder], 4)
    assert to_multiset(table.load(version_column="v")) == to_multiset(
        [(1, 5, 2, 0), (2, None, 2, 2), (3, 3, 1, 2), (4, 1, 1, 1)]
    )
    assert to_multiset(table.load(1).select("score")) == {(5,): 1, (1,): 3}
    with pytest.raises(TableReplacedError):
        table.changes(1)


@pytest.mark.usefixtures("any_table_size")
def test_erase_purges_id_from_all_files(spark, table, ids):
    table.replace(ids(1, 2).withColumn("time", lit(0)))
    table.replace(ids(3).withColumn("time", lit(0)))
    table.merge(
        spark.createDataFrame([(1, 5), (2, 6), (1, None)], "id int, time int"),
        "time",
        null_keys="reject",
    )
    for _ in range(2):
        commit, purge_report = erase(table, ids(1, None))
        assert (
            values(table.load()),
            commit.table_rows,
            purge_report.left_for_operator,
        ) == ([2, 3], 2, [])
    recursive_reader = spark.read.options(
        recursiveFileLookup=True, pathGlobFilter="*.parquet"
    )
    assert values(recursive_reader.parquet(storage.escape_glob(table.path))) == [2, 3]
    assert values(table.load(1)) == [3]
    for read in (table.load, table.rejected):
        with pytest.raises(VersionUnavailable, match="version 2"):
            read(2)


def test_erase_in_new_process_tombstones_versions_and_reports_folders(
    table, ids, new_process
):
    old_folder = table.data_path(table.replace(ids(1, 2)).new_folder)
    new_process()
    assert erase(table, ids(1), keep_rows=True).purged == VacuumReport([], [old_folder])
    assert (values(table.load()), list_tombstoned_folders(table)) == (
        [2, None],
        [old_folder],
    )
    with pytest.raises(VersionUnavailable, match="version 0"):
        table.load(0)


def test_expired_version_raises_descriptive_error_in_new_process(
    table, ids, clock, new_process
):
    old_folder = table.data_path(table.replace(ids(1)).new_folder)
    table.replace(ids(2))
    clock.advance(169)
    for _ in range(2):
        new_process()
        assert vacuum(table) == VacuumReport([], [old_folder])
    assert storage.exists(table.spark, old_folder)
    for operation in (table.load, table.restore):
        with pytest.raises(VersionUnavailable, match="version 0 .* vacuumed"):
            operation(0)


@pytest.mark.usefixtures("too_large_to_broadcast")
def test_merge_cleans_up_temporary_files(spark, table, ids):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    table.merge(ids(1), "id")
    before = storage.list_child_names(spark, checkpoint_dir)
    table.merge(ids(1, 2), "id")
    assert storage.list_child_names(spark, checkpoint_dir) == before


def test_restore_reverts_rows_and_schema_and_allows_batch_replay(table, ids, clock):
    table.append(ids(1), BatchId("tills", 0))
    table.replace(ids(2).withColumn("note", lit("wrong")), BatchId("tills", 1))
    assert table.restore(0).version == 2
    assert to_multiset(table.load()) == to_multiset([(1,)])
    with pytest.raises(TableReplacedError):
        table.changes(1)

    table.append(ids(3), BatchId("tills", 1))
    clock.advance(200)
    assert len(vacuum(table).removed) == 1
    assert values(table.load()) == [1, 3]
    with pytest.raises(VersionUnavailable, match="version 1 .* vacuumed"):
        table.restore(1)


def test_diff_counts_duplicates_and_skips_shared_folders(table, ids):
    table.replace(ids(1, 1, None))
    table.append(ids(2))
    table.replace(ids(1, 2, 3).withColumn("note", when(col("id") == 3, "new")))
    assert len(diff_versions(table, 0, 1).inputFiles()) == 1
    assert to_multiset(diff_versions(table, 1, 0)) == to_multiset([(2, -1)])
    assert to_multiset(diff_versions(table, 1)) == to_multiset(
        [(1, None, -1), (None, None, -1), (3, "new", 1)]
    )


def test_missing_table_or_version_raises_descriptive_error(table, ids):
    with pytest.raises(VersionUnavailable, match="holds no versioned table"):
        table.load()
    table.replace(ids())
    assert values(table.load()) == []
    for version in (-1, 1):
        with pytest.raises(VersionUnavailable, match=f"has no version {version}"):
            table.load(version)


def test_uncommitted_and_failed_writes_are_invisible(table, ids):
    table.replace(ids(1))
    table.stage_append(ids(2))
    with pytest.raises(Exception, match="till exploded"):
        table.append(
            ids(3).select(
                when(col("id") == 3, raise_error("till exploded"))
                .otherwise(0)
                .alias("id")
            )
        )
    assert table.append(ids(4)).version == 1
    assert values(table.load()) == [1, 4]


def test_concurrent_commit_fails_without_modifying_table(table, ids):
    table.replace(ids(1))
    first = table.stage_merge(ids(2), "id")
    second = table.stage_merge(ids(2), "id")
    table.commit(first)
    with pytest.raises(ConcurrentCommit):
        table.commit(second)
    assert values(table.load()) == [1, 2]


def test_batch_writes_are_idempotent_across_intervening_commits(table, ids):
    table.append(ids(1), BatchId("tills", 0))
    table.append(ids(2), BatchId("web", 0))
    compact(table)
    table.append(ids(1), BatchId("tills", 0))
    table.merge(ids(None), "id", batch=BatchId("tills", 0))
    table.replace(ids(9), BatchId("web", 0))
    assert (table.snapshot().version, values(table.load())) == (2, [1, 2])


def test_history_returns_latest_twenty_commits_with_monotonic_timestamps(
    table, ids, clock
):
    schema = ids().schema
    table.create_if_absent(schema)
    for version in range(1, 35):
        clock.advance(-1)
        table.commit(Commit(version, "MERGE", schema.json(), read_version=version - 1))
        assert table.log.length() == version + 1
    history = table.history().collect()
    assert [row.version for row in history] == list(range(34, 14, -1))
    assert len({row.committed_at for row in history}) == 1


def test_compaction_rewrites_only_small_files_and_preserves_row_versions(
    spark, table, ids
):
    large_commit = table.replace(
        spark.range(0, 50_000, numPartitions=1).select(F.hash("id").alias("id"))
    )
    for value in (1, 1, 2):
        table.append(ids(value))
    before = to_multiset(table.load(version_column="version"))
    commit = compact(table, target_file_bytes=100_000)
    assert commit.folders == [large_commit.new_folder, commit.new_folder]
    assert (
        list_data_files(table, 3).count(),
        list_data_files(table).count(),
        commit.table_rows,
    ) == (4, 2, 50_003)
    assert to_multiset(table.load(version_column="version")) == before
    assert values(table.changes(0)) == [1, 1, 2]


def test_maintenance_succeeds_on_table_without_data_files(table, ids):
    table.create_if_absent(ids().schema)
    assert (compact(table).version, vacuum(table, 0)) == (1, VacuumReport([], []))
    assert table.merge(ids(1), "id").table_rows == 1


def test_vacuum_measures_retention_from_replacement_time(table, ids, clock):
    table.replace(ids(1))
    clock.advance(1000)
    table.replace(ids(2))
    clock.advance(168)
    assert vacuum(table) == VacuumReport([], [])
    assert values(table.load(0)) == [1]

    clock.advance(1)
    (removed_folder,) = vacuum(table).removed
    assert not storage.exists(table.spark, removed_folder)
    with pytest.raises(VersionUnavailable, match="version 0 .* vacuumed"):
        table.load(0)
    assert values(table.load()) == [2]
    assert vacuum(table) == VacuumReport([], [])


def test_vacuum_removes_stale_staged_folders_but_keeps_recent_and_unmanaged_ones(
    table, ids, clock
):
    table.replace(ids(1))
    stale_write = table.stage_append(ids(2))
    clock.advance(200)
    recent_write = table.stage_append(ids(3))
    storage.create_text(
        table.spark, table.data_path("notes/keep.txt"), "not the table's"
    )
    assert vacuum(table) == VacuumReport([table.data_path(stale_write.new_folder)], [])
    with pytest.raises(VersionUnavailable):
        table.commit(stale_write)
    table.commit(recent_write)
    assert values(table.load()) == [1, 3]


def test_vacuum_reports_folders_from_previous_runs_without_deleting_them(table, ids):
    table.replace(ids(1))
    old_folder = table.data_path("20200101T000000Z-earlier")
    Path(old_folder.removeprefix("file:")).mkdir()
    assert vacuum(table) == VacuumReport([], [old_folder])
    assert list_expired_folders(table) == [old_folder]


def test_product_totals_refresh_incrementally_and_rebuild_after_replace(
    spark, table, tmp_path
):
    def make_items_df(*rows):
        return spark.createDataFrame(rows, "product_id string, price int")

    summary = VersionedTable(spark, str(tmp_path / "summary"))
    table.append(make_items_df(("P1", 5)))
    refresh_product_totals(table, summary)
    table.append(make_items_df(("P1", 7), (None, None)))
    table.append(make_items_df(("P2", 1)))
    compact(table)
    assert refresh_product_totals(table, summary) == refresh_product_totals(
        table, summary, version=1
    )
    assert to_multiset(summary.load()) == to_multiset(
        [("P1", 2, 12, 1), (None, 1, 0, 1), ("P2", 1, 1, 2)]
    )
    table.replace(make_items_df(("P3", 2)))
    refresh_product_totals(table, summary)
    assert to_multiset(summary.load()) == to_multiset([("P3", 1, 2, 4)])
