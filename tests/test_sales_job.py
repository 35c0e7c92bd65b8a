"""End-to-end tests for the sales job on a small set of input files."""

import json
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from tests.support import to_multiset, write_files
from tillhouse.cli import (
    build_argument_parser,
    execute_command,
    main,
    discover_queries,
    run_query,
)
from tillhouse.plans.config import FeedConfig, JobConfig
from tillhouse.plans.sales_job import ingest_new_receipts, run_sales_job
from tillhouse.plans.store import PlainExport, SalesStore
from tillhouse.streaming import loads
from tillhouse.tables.versioned import VersionedTable


def make_receipt_json(customer_id, purchase_time, **extra_item_fields):
    item = {"product_id": "P1", "price": 5, **extra_item_fields}
    return (
        json.dumps(
            {
                "customer_id": customer_id,
                "basket": [item],
                "date_of_purchase": purchase_time,
            }
        )
        + "\n"
    )


def get_inserted_counts(result):
    return [report.commit.inserted_rows for report in result.tables.values()]


@pytest.fixture
def config(tmp_path):
    files = {
        "transactions/d=2023-03-01/a.json": make_receipt_json(
            "C1", "2023-03-02 08:00:00"
        )
        + make_receipt_json("C2", None),
        "transactions/notes.txt": "not a receipt\n",
        "customers.csv": "customer_id,loyalty_score\r\nC1,7\r\nC2,gold\r\nC3\r\n",
        "products.csv": "product_id,product_description,product_category\r\nP1,tea,pantry\r\n",
    }
    base_dir = write_files(tmp_path, files)
    paths = {
        "transactions": "transactions",
        "customers": "customers.csv",
        "products": "products.csv",
    }
    return JobConfig(
        {name: FeedConfig(f"{base_dir}/{path}") for name, path in paths.items()},
        f"{base_dir}/store",
    )


def test_first_run_writes_tables_and_profiles_and_returns_query_result(spark, config):
    result = run_sales_job(spark, config)
    assert to_multiset(result.answer) == to_multiset(
        [
            ("C1", "2023-03-02 08:00:00", 5, "P1", None, None, date(2023, 3, 2)),
            ("C2", None, 5, "P1", None, None, None),
        ]
    )
    assert to_multiset(spark.table("customers")) == to_multiset(
        [("C1", 7, None), ("C2", None, None)]
    )
    assert to_multiset(spark.table("delivered_customers")) == to_multiset(
        spark.table("customers")
    )
    assert to_multiset(spark.table("products")) == to_multiset(
        [("P1", "tea", "pantry", None)]
    )
    (profile_path,) = Path(config.store, "customers", "profiles").glob("*.json")
    schema = spark.table("customers").schema.jsonValue()
    assert json.loads(profile_path.read_text()) == {
        "version": 0,
        "row_count": 2,
        "schema": schema,
        "malformed_lines": 1,
    }


def test_rerun_inserts_only_null_key_rows_unless_rejected(spark, config):
    assert get_inserted_counts(run_sales_job(spark, config)) == [2, 2, 1]
    assert get_inserted_counts(run_sales_job(spark, config)) == [1, 0, 0]
    result = run_sales_job(spark, replace(config, null_keys="reject"))
    assert get_inserted_counts(result) == [0, 0, 0]
    assert [commit.operation for commit in result.tables["products"].history] == [
        "MERGE",
        "MERGE",
        "WRITE",
    ]


def test_declared_basket_field_becomes_column_without_data_loss(
    spark, config, tmp_path
):
    run_sales_job(spark, replace(config, item_fields=""))
    late_receipts = make_receipt_json(
        "C4", "2023-05-01", quantity=2, date=1
    ) + make_receipt_json("C5", "2023-05-02", quantity=0.5, gift=True)
    write_files(
        tmp_path, {"transactions/_late/b.json": late_receipts + "made-up broken line\n"}
    )
    result_df = run_sales_job(
        spark, replace(config, item_fields="date bigint, quantity int")
    ).answer
    assert result_df.dtypes[-2:] == [("item_date", "bigint"), ("quantity", "int")]
    actual = (
        result_df.filter("date >= '2023-05-01'")
        .orderBy("date")
        .select("quantity", "further_fields")
        .collect()
    )
    assert actual == [(2, None), (None, {"quantity": "0.5", "gift": "true"})]
    profile = json.loads(
        max(
            Path(config.store, "transactions", "profiles").glob("[0-9]*.json")
        ).read_text()
    )
    assert (
        profile["row_count"],
        profile["corrupt_lines"],
        profile["mistyped_values"],
    ) == (4, 1, 1)


def test_csv_columns_match_case_sensitively_across_runs_and_extras_are_preserved(
    spark, config, tmp_path
):
    config = replace(config, sql="SELECT * FROM products ORDER BY 1")
    extra_columns = [f"c{number}" for number in range(2001)]
    write_files(
        tmp_path,
        {
            "products.csv": f"product_id,Brand,{','.join(extra_columns)}\nP1,OLD,{','.join(extra_columns)}\n"
        },
    )
    assert "brand" not in run_sales_job(spark, config).answer.columns
    write_files(tmp_path, {"products.csv": "product_id,brand\nP2,new\n"})
    actual = (
        run_sales_job(spark, config).answer.select("brand", "further_fields").collect()
    )
    assert actual == [
        (None, {"Brand": "OLD", **dict(zip(extra_columns, extra_columns))}),
        ("new", None),
    ]


def test_each_run_replaces_plain_export_across_processes(
    spark, config, tmp_path, new_process, capsys
):
    exports = {"customers": PlainExport("csv", str(tmp_path / "out"))}
    config = replace(
        config, exports=exports, sql="SELECT customer_id, loyalty_score FROM customers"
    )
    previous_export = run_sales_job(spark, config).exports["customers"]
    new_process()
    write_files(tmp_path, {"customers.csv": "customer_id,loyalty_score\nC1,9\n"})
    assert to_multiset(run_sales_job(spark, config).answer) == to_multiset([("C1", 9)])
    execute_command(
        spark, config, build_argument_parser().parse_args(["expired", "sales_job.json"])
    )
    assert capsys.readouterr().out == f"{tmp_path}/out/{previous_export.folders[0]}\n"


def test_ingest_merges_files_from_all_folders_in_one_commit(
    spark, config, tmp_path, monkeypatch
):
    monkeypatch.setattr(loads, "FILES_PER_BATCH", 2)
    folders = ["d=1", "d=2", "_late", "d=1/.held, [too]"]
    write_files(
        tmp_path,
        {
            f"transactions/{folder}/a.json": make_receipt_json(folder, "2023-05-01")
            for folder in folders
        },
    )
    ingest_new_receipts(spark, config).awaitTermination()
    table = SalesStore(spark, config.store).tables["transactions"]
    assert (table.snapshot().version, table.load().count()) == (1, 6)


def test_ingest_reads_only_new_files_and_loads_their_fields(spark, config, tmp_path):
    ingest_new_receipts(spark, config).awaitTermination()
    late_receipts = make_receipt_json(
        "C4", "2023-05-01", quantity=2
    ) + make_receipt_json("C1", "2023-03-02 08:00:00")
    write_files(tmp_path, {"transactions/b.json": late_receipts})
    for _ in range(2):
        execute_command(
            spark,
            config,
            build_argument_parser().parse_args(["ingest", "sales_job.json"]),
        )
    table = SalesStore(spark, config.store).tables["transactions"]
    assert [
        (row.source_rows, row.inserted_rows) for row in table.history().collect()
    ] == [(2, 1), (2, 2), (0, 0)]
    assert to_multiset(table.load().select("customer_id", "quantity")) == to_multiset(
        [("C1", None), ("C2", None), ("C4", 2)]
    )


def test_ingest_periodically_compacts_table(spark, config, tmp_path, monkeypatch):
    monkeypatch.setattr(loads, "BATCHES_BETWEEN_UPKEEP", 2)
    config = replace(config, retention_hours=0)
    ingest_new_receipts(spark, config).awaitTermination()
    write_files(
        tmp_path, {"transactions/b.json": make_receipt_json("C4", "2023-05-01")}
    )
    ingest_new_receipts(spark, config).awaitTermination()
    assert len(list(Path(config.store, "transactions", "data").rglob("*.parquet"))) == 1
    assert SalesStore(spark, config.store).tables["transactions"].load().count() == 3


def test_full_refresh_applies_updates_ignored_by_merge(spark, config, tmp_path):
    config = replace(
        config, sql="SELECT loyalty_score FROM customers WHERE customer_id = 'C1'"
    )
    run_sales_job(spark, config)
    write_files(tmp_path, {"customers.csv": "customer_id,loyalty_score\nC1,9\n"})
    assert to_multiset(run_sales_job(spark, config).answer) == to_multiset([(7,)])
    assert to_multiset(
        run_sales_job(spark, config, full_refresh=True).answer
    ) == to_multiset([(9,)])


def test_retry_completes_run_interrupted_between_commits(spark, config, monkeypatch):
    run_sales_job(spark, config, run_number=1)
    original_commit = VersionedTable.commit

    def fail_on_customers_commit(table, staged):
        if table.path.endswith("customers"):
            raise InterruptedError
        return original_commit(table, staged)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedTable, "commit", fail_on_customers_commit)
        run_sales_job(spark, config, run_number=2)
    result = run_sales_job(spark, config, run_number=2)
    assert [report.commit.version for report in result.tables.values()] == [1, 1, 1]
    assert result.answer.count() == 3


@pytest.mark.parametrize(
    ("change", "error"),
    [({"path": "absent"}, FileNotFoundError), ({"keys": ["sku"]}, ValueError)],
)
def test_error_in_one_feed_prevents_all_commits(spark, config, change, error):
    feeds = {**config.feeds, "products": replace(config.feeds["products"], **change)}
    with pytest.raises(error):
        run_sales_job(spark, replace(config, feeds=feeds))
    assert not any(
        table.exists() for table in SalesStore(spark, config.store).tables.values()
    )


def test_example_config_parses_and_invalid_configs_are_rejected():
    config_json = (
        Path(__file__).parents[1] / "examples" / "sales_job.json"
    ).read_text()
    assert JobConfig.from_json(config_json).retention_hours == 168
    with pytest.raises(ValueError, match="retention_days"):
        JobConfig.from_json(config_json.replace("retention_hours", "retention_days"))
    with pytest.raises(ValueError, match="null_keys must be"):
        JobConfig.from_json(config_json.replace('"insert"', '"drop"'))
    with pytest.raises(ValueError, match="feeds must be exactly"):
        JobConfig.from_json('{"store": "somewhere"}')


def test_cli_commands(spark, config, capsys):
    def run_cli(command, *args):
        execute_command(
            spark,
            config,
            build_argument_parser().parse_args([command, "sales_job.json", *args]),
        )
        return capsys.readouterr().out

    assert "2023-03-02 08:00:00" in run_cli("run")
    assert "TEA" in run_cli("sql", "SELECT upper(product_description) FROM products")
    assert "customer_id:string,loyalty_score:int" in run_cli("profile")
    assert "version 1" in run_cli("compact", "products")
    assert "COMPACT" in run_cli("history", "products")
    assert "version 2" in run_cli("restore", "products", "0")
    assert run_cli("expired") == ""
    assert "version 1 of customers" in run_cli("erase", config.feeds["customers"].path)
    assert "C1" not in run_cli(
        "sql",
        "SELECT customer_id FROM transactions UNION SELECT customer_id FROM customers",
    )


def test_builtin_queries_are_listed_and_exported(spark, sample_dir, tmp_path, capsys):
    main(["queries"])
    assert "One typed row per item bought." in capsys.readouterr().out
    output_dir = str(tmp_path / "result")
    run_query(
        spark,
        build_argument_parser().parse_args(
            ["query", "preview_transactions", sample_dir, "--output", output_dir]
        ),
    )
    assert spark.read.parquet(output_dir).count() == 20


def test_every_builtin_query_is_documented():
    docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [name for name in discover_queries() if f"| `{name}` |" not in docs] == []
