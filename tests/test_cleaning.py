"""Test data cleaning and table profiling on datasets small enough to verify by hand."""

import json
from datetime import date

from pyspark.sql.types import StructType

from tests.support import to_multiset, dataset, duckdb_rows
from tillhouse.operators.backfill import get_first_delivered_items, find_skipped_items
from tillhouse.operators.clean import clean_transactions
from tillhouse.operators.duckdb_sql import CLEANED_ITEMS
from tillhouse.operators.profile import describe_tables
from tillhouse.operators.quality import validate_items, write_validated
from tillhouse.plans.queries import profile_tables
from tillhouse.sources.datasets import read_feeds
from tillhouse.tables.versioned import VersionedTable


def test_flattens_baskets_and_sets_invalid_values_to_null(spark):
    delivery_date = date(2023, 3, 9)
    receipts = [
        (
            "C1",
            [(5, "P1"), (5, "P1"), None],
            "2023-03-01 20:00:00.000001",
            delivery_date,
        ),
        ("c2 ", [(2**31, "P2")], "yesterday", delivery_date),
        ("C3", [], "2023-03-01", delivery_date),
        ("C4", None, "2023-03-01", delivery_date),
    ]
    items = clean_transactions(dataset(spark, "receipts", receipts))
    assert items.schema.simpleString() == (
        "struct<customer_id:string,date_of_purchase:string,price:int,product_id:string,date:date>"
    )
    assert to_multiset(items) == {
        ("C1", "2023-03-01 20:00:00.000001", 5, "P1", date(2023, 3, 1)): 2,
        ("C1", "2023-03-01 20:00:00.000001", None, None, date(2023, 3, 1)): 1,
        ("c2 ", "yesterday", None, "P2", None): 1,
    }


def test_every_item_is_accepted_or_quarantined(spark, awkward_dir, tmp_path):
    feeds = read_feeds(spark, awkward_dir)
    accepted, quarantined = write_validated(
        validate_items(*feeds), str(tmp_path / "items")
    )
    assert to_multiset(accepted) + to_multiset(
        quarantined.drop("reasons")
    ) == to_multiset(clean_transactions(feeds[0]))
    assert accepted.dropna().count() == accepted.count() > 0


def test_backfill_matches_incremental_daily_merges(spark, tmp_path):
    days = [date(2023, 3, day) for day in (1, 2, 3)]
    receipts = dataset(
        spark,
        "receipts",
        [
            ("C1", [], "claimed by no empty basket", days[0]),
            ("C1", [(1, "P1")], "claimed by no empty basket", days[1]),
            *((None, [(2, "P2"), None], "resent", day) for day in days),
            *(("C2", [(3, "P3")], None, day) for day in days),
            ("C3", [(4, "P4")], "resent", days[2]),
        ],
    )
    table = VersionedTable(spark, str(tmp_path / "table"))
    for day in days:
        table.merge(
            clean_transactions(receipts.filter(receipts.d == day), ["d"]),
            "date_of_purchase",
        )
    assert to_multiset(get_first_delivered_items(receipts)) == to_multiset(table.load())
    assert to_multiset(find_skipped_items(receipts).select("cause")) == {
        ("resent",): 4,
        ("lost",): 1,
    }


def test_table_profiles(spark, data_dir):
    profiles = {row.dataset: row for row in profile_tables(spark, data_dir).collect()}
    sources = {
        "transactions": f"({CLEANED_ITEMS})",
        "customers": "customers",
        "products": "products",
    }
    for name, source in sources.items():
        assert [(profiles[name].row_count,)] == duckdb_rows(
            f"SELECT count(*) FROM {source}", data_dir
        )
        assert (
            StructType.fromJson(json.loads(profiles[name].schema_json))
            == spark.table(name).schema
        )
        assert profiles[name].is_temporary
    assert profiles["customers"].column_list == "customer_id:string,loyalty_score:int"


def test_profiles_all_catalog_tables_by_default(spark):
    session = spark.newSession()
    assert describe_tables(session).count() == 0
    session.range(3).createOrReplaceTempView("numbers")
    assert to_multiset(describe_tables(session).drop("schema_json")) == to_multiset(
        [("numbers", 3, True, "id:bigint")]
    )
