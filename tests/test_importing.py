"""Tests for file ingestion. The malformed lines in these tests are synthetic."""

import json

import pytest
from pyspark.sql.types import StructType

from tests.support import to_multiset, session_conf, write_files
from tillhouse.sources.archive import strip_byte_order_mark, restore_files
from tillhouse.sources.datasets import SCHEMAS, read_dataset
from tillhouse.sources.feeds import CSV_FILE_PATTERN, parse_receipts
from tillhouse.sources.lines import number_lines, read_lines


@pytest.mark.parametrize("lines_per_piece", [7, 1000])
def test_archive_round_trips_through_restored_files(
    spark, awkward_dir, tmp_path, lines_per_piece
):
    archive = read_dataset(spark, awkward_dir, "product_files")
    restore_files(archive, str(tmp_path / "a b%41"), lines_per_piece)
    with session_conf(spark, {"spark.sql.files.maxPartitionBytes": "20000"}):
        assert to_multiset(
            number_lines(read_lines(spark, str(tmp_path / "a b%41")))
        ) == to_multiset(strip_byte_order_mark(archive))


def test_restore_prevents_path_traversal_and_preserves_unusual_paths(spark, tmp_path):
    paths = [
        "a/../../outside.csv",
        f"{tmp_path}/absolute.csv",
        "a//b.csv",
        "_late/.a.csv",
        "10:30.csv",
    ]
    archive = spark.createDataFrame(
        [(path, 1, "id") for path in paths], SCHEMAS["customer_files"]
    )
    restore_files(archive, str(tmp_path / "landing"))
    assert [child.name for child in tmp_path.iterdir()] == ["landing"]
    assert to_multiset(
        number_lines(read_lines(spark, str(tmp_path / "landing")))
    ) == to_multiset(archive)


def test_parse_receipts_preserves_all_extra_fields_and_tolerates_malformed_baskets(
    spark, tmp_path
):
    extra_fields = {f"field{number}": "x" for number in range(2001)}
    lines = [
        '{"basket": [{"price": 1, "Price": 2, "quantity": 3}]}',
        '{"basket": [7, {"quantity": 0.5, "gift": {"to": "you"}}]}',
        '{"basket": "none"}',
        '{"basket": [{"cut": 1}',
        json.dumps({"basket": [extra_fields]}),
    ]
    lines_df = read_lines(spark, write_files(tmp_path, {"a.json": "\n".join(lines)}))
    baskets = [
        row.basket
        for row in parse_receipts(
            lines_df, StructType.fromDDL("quantity long")
        ).collect()
    ]
    assert baskets == [
        [("1", None, 3, {"Price": "2"})],
        [None, (None, None, None, {"quantity": "0.5", "gift": '{"to":"you"}'})],
        None,
        None,
        [(None, None, None, extra_fields)],
    ]
