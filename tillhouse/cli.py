"""Command-line interface for the sales job, table maintenance and built-in queries."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import queries as model_queries
from tillhouse.operators import queries as operator_queries
from tillhouse.operators.profile import describe_tables
from tillhouse.plans import queries as plan_queries
from tillhouse.plans.config import JobConfig
from tillhouse.plans.sales_job import ingest_new_receipts, run_sales_job
from tillhouse.plans.store import TABLE_NAMES
from tillhouse.reports import queries as report_queries
from tillhouse.session import SessionSettings, start_session
from tillhouse.sources import queries as source_queries
from tillhouse.sources.importing import import_data
from tillhouse.streaming import queries as stream_queries
from tillhouse.tables import queries as table_queries
from tillhouse.tables.catalog import register_views
from tillhouse.tables.commits import ConcurrentCommit, VersionUnavailable
from tillhouse.tables.exports import export, list_superseded_folders
from tillhouse.tables.formats import PLAIN_FORMATS
from tillhouse.tables.maintenance import (
    compact,
    list_expired_folders,
    list_tombstoned_folders,
)

_QUERY_MODULES = (
    plan_queries,
    source_queries,
    operator_queries,
    table_queries,
    stream_queries,
    report_queries,
    model_queries,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each registered ``queries`` module, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def build_argument_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="Load and query the sales tables."
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def add_store_command(name: str, help_text: str) -> argparse.ArgumentParser:
        subparser = commands.add_parser(name, help=help_text, description=help_text)
        subparser.add_argument("config", type=Path, help="the job's JSON configuration")
        return subparser

    run = add_store_command(
        "run",
        "import, clean and store the feeds, then show the configured statement's answer",
    )
    run.add_argument(
        "--run-number",
        type=int,
        help="rises from run to run; repeat it to finish a run that stopped",
    )
    run.add_argument(
        "--full-refresh",
        action="store_true",
        help="replace the tables instead of merging",
    )
    ingest = add_store_command(
        "ingest", "merge only the receipt files that no earlier ingest has taken"
    )
    ingest.add_argument(
        "--interval", help='keep watching the folder, for example every "10 minutes"'
    )
    add_store_command("sql", "run a statement over the stored tables").add_argument(
        "statement"
    )
    add_store_command("profile", "show the row count and columns of each stored table")
    add_store_command("history", "show a table's newest commits").add_argument(
        "table", choices=TABLE_NAMES
    )
    add_store_command(
        "compact", "rewrite a table's small files into fewer"
    ).add_argument("table", choices=TABLE_NAMES)
    restore = add_store_command(
        "restore", "make an earlier version of a table the latest again"
    )
    restore.add_argument("table", choices=TABLE_NAMES)
    restore.add_argument("version", type=int)
    add_store_command(
        "expired",
        "list the folders that no readable version and no current export needs",
    )
    erase = add_store_command(
        "erase",
        "erase customers from the tables and their history, keeping anonymous sales",
    )
    erase.add_argument(
        "ids", help="a CSV or JSON-lines file or folder with the column customer_id"
    )

    commands.add_parser(
        "queries", help="list the ready-made queries and what each is for"
    )
    query = commands.add_parser(
        "query", help="run a ready-made query over a data folder"
    )
    query.add_argument("name", choices=discover_queries(), metavar="name")
    query.add_argument("data_dir", help="the folder with the six Parquet datasets")
    query.add_argument(
        "--output",
        help="where to export the whole result; without it, the first rows are shown",
    )
    query.add_argument("--format", choices=PLAIN_FORMATS, default="parquet")
    return parser


def execute_command(
    spark: SparkSession, config: JobConfig, args: argparse.Namespace
) -> None:
    """Execute a subcommand against the configured store."""
    store = config.open_store(spark)
    if getattr(args, "table", None) in store.exports:
        raise ValueError(f"{args.table} is a plain export and has no versions")
    match args.command:
        case "run":
            result = run_sales_job(
                spark,
                config,
                run_number=args.run_number,
                full_refresh=args.full_refresh,
            )
            result.answer.show(truncate=False)
        case "ingest":
            ingest_new_receipts(spark, config, args.interval).awaitTermination()
        case "sql":
            store.sql(args.statement).show(truncate=False)
        case "profile":
            register_views(store.load())
            describe_tables(spark, TABLE_NAMES).select(
                "dataset", "row_count", "column_list"
            ).show(truncate=False)
        case "history":
            store.tables[args.table].history().show(truncate=False)
        case "compact":
            print(f"committed version {compact(store.tables[args.table]).version}")
        case "restore":
            print(
                f"committed version {store.tables[args.table].restore(args.version).version}"
            )
        case "expired":
            for table in store.tables.values():
                for folder in sorted(
                    {
                        *list_expired_folders(table, config.retention_hours),
                        *list_tombstoned_folders(table),
                    }
                ):
                    print(folder)
            for target in store.exports.values():
                for folder in list_superseded_folders(spark, target.path):
                    print(folder)
        case "erase":
            ids_df = import_data(spark, args.ids, schema="customer_id string").select(
                "customer_id"
            )
            for name, (commit, purge_report) in store.erase_customers(ids_df).items():
                print(f"committed version {commit.version} of {name}")
                for folder in purge_report.left_for_operator:
                    print(f"still to be removed: {folder}")


def run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a built-in query, then export its result or show the first rows."""
    result_df = discover_queries()[args.name](spark, args.data_dir)
    if args.output:
        export(result_df, args.output, args.format)
    else:
        result_df.show(truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    args = build_argument_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    try:
        if args.command == "queries":
            for name, function in discover_queries().items():
                print(f"{name:32}{inspect.getdoc(function).splitlines()[0]}")
        elif args.command == "query":
            with start_session(SessionSettings()) as spark:
                run_query(spark, args)
        else:
            config = JobConfig.from_json(args.config.read_text(encoding="utf-8"))
            with start_session(config.spark) as spark:
                execute_command(spark, config, args)
    except AnalysisException as error:
        raise SystemExit(f"tillhouse: {str(error).splitlines()[0]}") from None
    except (
        ConcurrentCommit,
        FileExistsError,
        FileNotFoundError,
        ValueError,
        VersionUnavailable,
    ) as error:
        raise SystemExit(f"tillhouse: {error}") from None
