"""Tests for streaming loads with small micro-batches, late-arriving files and failures."""

import os

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import assert_matches_sql, to_multiset, session_conf, write_files
from tillhouse.sources.datasets import read_dataset
from tillhouse.streaming import duckdb_sql, loads
from tillhouse.tables.versioned import VersionedTable

RECEIPT = '{"basket": [{"product_id": "P1", "price": 5}]}\n'


class FailAfterCommitSink(VersionedTable):
    """Sink that fails after committing a batch to the table, before the checkpoint marks it complete."""

    def commit(self, staged):
        commit = super().commit(staged)
        if commit.version == 2:
            raise InterruptedError("stopped after the commit")
        return commit


@pytest.fixture
def receipts(spark, awkward_dir, tmp_path):
    receipts_df = read_dataset(spark, awkward_dir, "receipts")
    receipts_df.repartition(4).write.parquet(str(tmp_path / "landing"))
    return loads.read_parquet_receipt_stream(
        spark, str(tmp_path / "landing"), receipts_df.schema, files_per_batch=1
    )


def run_with_a_replayed_batch(spark, tmp_path, start_query):
    path = str(tmp_path / "table")
    checkpoint = str(tmp_path / "checkpoint")
    with pytest.raises(StreamingQueryException, match="stopped after the commit"):
        start_query(FailAfterCommitSink(spark, path), checkpoint).awaitTermination()
    start_query(VersionedTable(spark, path), checkpoint).awaitTermination()
    return VersionedTable(spark, path).load()


def test_append_is_idempotent_on_batch_replay(spark, tmp_path):
    landing = write_files(
        tmp_path / "landing", {f"d={day}/a.json": RECEIPT for day in range(3)}
    )
    stream = loads.read_json_receipt_stream(spark, landing, files_per_batch=1)
    assert (
        run_with_a_replayed_batch(
            spark, tmp_path, lambda *sink: loads.append_items(stream, *sink)
        ).count()
        == 3
    )


def test_merge_is_idempotent_on_batch_replay(spark, receipts, awkward_dir, tmp_path):
    result_df = run_with_a_replayed_batch(
        spark, tmp_path, lambda *sink: loads.merge_receipts(receipts, *sink)
    )
    assert_matches_sql(
        result_df.drop(loads.RECEIPT_KEY), duckdb_sql.DEDUPLICATED_ITEMS, awkward_dir
    )


def test_aggregation_is_idempotent_on_batch_replay(
    spark, receipts, awkward_dir, tmp_path
):
    products_df = read_dataset(spark, awkward_dir, "products")
    totals_df = run_with_a_replayed_batch(
        spark,
        tmp_path,
        lambda *sink: loads.track_category_revenue(receipts, products_df, *sink),
    )
    assert_matches_sql(totals_df, duckdb_sql.REVENUE_BY_DATE_AND_CATEGORY, awkward_dir)


@pytest.mark.parametrize("start", [loads.append_items, loads.merge_receipts])
def test_periodic_compaction_bounds_folder_count(spark, tmp_path, monkeypatch, start):
    monkeypatch.setattr(loads, "BATCHES_BETWEEN_UPKEEP", 2)
    files = {f"{price}.json": RECEIPT.replace("5", str(price)) for price in range(5)}
    stream = loads.read_json_receipt_stream(
        spark, write_files(tmp_path / "landing", files), files_per_batch=1
    )
    table = VersionedTable(spark, str(tmp_path / "table"))
    start(stream, table, str(tmp_path / "state")).awaitTermination()
    assert (
        max(
            len(table.snapshot(version).folders)
            for version in range(table.log.length())
        )
        == 3
    )
    assert to_multiset(table.load().select("price")) == to_multiset(
        [price] for price in range(5)
    )


def test_streaming_merge_into_large_table_prunes_files_by_date(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "table"))

    def ingest_file(name, *days):
        lines = "".join(
            RECEIPT.replace("{", f'{{"date_of_purchase": "2023-3-{day}", ', 1)
            for day in days
        )
        stream = loads.read_json_receipt_stream(
            spark, write_files(tmp_path / "landing", {f"{name}.json": lines})
        )
        with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            loads.merge_receipts(
                stream, table, str(tmp_path / "checkpoint")
            ).awaitTermination()
        return table.snapshot()

    first = ingest_file("a", 1)
    ingest_file("b", 2)
    for file in (tmp_path / "table" / "data" / first.new_folder).glob("*.parquet"):
        file.write_text("made-up damage that fails any read")
    assert ingest_file("c", 2, 3).inserted_rows == 1


def test_ingests_file_with_old_modification_time(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "table"))
    landing = write_files(tmp_path / "landing", {"new.json": RECEIPT})
    stream = loads.read_json_receipt_stream(spark, landing)
    query = loads.append_items(stream, table, str(tmp_path / "checkpoint"), "1 second")
    try:
        query.processAllAvailable()
        write_files(tmp_path, {"old.json": RECEIPT})
        os.utime(tmp_path / "old.json", (0, 0))
        (tmp_path / "old.json").rename(tmp_path / "landing" / "old.json")
        query.processAllAvailable()
    finally:
        query.stop()
    assert table.load().count() == 2


def test_new_checkpoint_is_treated_as_new_writer(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "table"))
    for chain in ("north", "south"):
        stream = loads.read_json_receipt_stream(
            spark, write_files(tmp_path / chain, {"a.json": RECEIPT})
        )
        loads.append_items(
            stream, table, str(tmp_path / f"{chain}-checkpoint")
        ).awaitTermination()
    assert to_multiset(table.load().select("price")) == {(5,): 2}
