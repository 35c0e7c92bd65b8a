"""Storage for the three sales tables, which share a root folder and are written and queried together."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.clean import (
    clean_customers,
    clean_products,
    clean_transactions,
)
from tillhouse.session import run_concurrently
from tillhouse.storage import temporary_folder, write_and_read
from tillhouse.tables.catalog import register_views
from tillhouse.tables.commits import BatchId, Commit
from tillhouse.tables.exports import ExportRecord, export, load
from tillhouse.tables.formats import get_format_options
from tillhouse.tables.rewrites import ErasureResult, erase
from tillhouse.tables.versioned import VersionedTable, utc_now

Feeds = Mapping[str, DataFrame]

# Default merge key for each table, listed in commit order.
MERGE_KEYS = {
    "transactions": ("date_of_purchase",),
    "customers": ("customer_id",),
    "products": ("product_id",),
}
TABLE_NAMES = tuple(MERGE_KEYS)
_CLEANERS = {
    "transactions": clean_transactions,
    "customers": clean_customers,
    "products": clean_products,
}


def clean_feeds(feeds: Feeds) -> dict[str, DataFrame]:
    """Clean the raw feeds, which are keyed by target table name."""
    return {name: _CLEANERS[name](df) for name, df in feeds.items()}


def _make_batch_id(run_number: int | None) -> BatchId | None:
    return None if run_number is None else BatchId("sales_job", run_number)


@dataclass(frozen=True)
class PlainExport:
    """The output format and path of a table exported as plain files instead of stored as a versioned table."""

    format: str
    path: str

    def __post_init__(self) -> None:
        get_format_options(self.format)


class SalesStore:
    """Stages all table writes concurrently before committing, so a failed write leaves every table unchanged.

    A run can still be interrupted between commits. Retry it with the same ``run_number``: tables that
    already committed that run skip it, and the others apply it.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Mapping[str, Sequence[str]] = MERGE_KEYS,
        exports: Mapping[str, PlainExport] | None = None,
        clock: Callable[[], datetime] = utc_now,
    ):
        self.spark = spark
        self.keys = keys
        self.exports = exports or {}
        versioned_names = (name for name in TABLE_NAMES if name not in self.exports)
        self.tables = {
            name: VersionedTable(spark, f"{folder}/{name}", clock)
            for name in versioned_names
        }

    def stage_merge(
        self, feeds: Feeds, run_number: int | None = None, **merge_options
    ) -> dict[str, Commit]:
        """Write each table's new rows without committing them."""

        def stage_table(name: str) -> Commit:
            return self.tables[name].stage_merge(
                feeds[name],
                self.keys[name],
                allow_new_columns=True,
                batch=_make_batch_id(run_number),
                **merge_options,
            )

        return run_concurrently(self.spark, stage_table, feeds)

    def commit(self, staged_commits: Mapping[str, Commit]) -> dict[str, Commit]:
        """Commit staged writes sequentially, one table at a time."""
        return {
            name: self.tables[name].commit(staged_commit)
            for name, staged_commit in staged_commits.items()
        }

    def merge(
        self, feeds: Feeds, run_number: int | None = None, **merge_options
    ) -> dict[str, Commit]:
        """Run an insert-only merge with schema evolution on each table, creating the table if absent."""
        return self.commit(self.stage_merge(feeds, run_number, **merge_options))

    def replace(self, feeds: Feeds, run_number: int | None = None) -> dict[str, Commit]:
        """Overwrite each table's data and schema. Previous versions stay readable until vacuumed."""

        def stage_table(name: str) -> Commit:
            return self.tables[name].stage_replace(
                feeds[name], _make_batch_id(run_number)
            )

        return self.commit(run_concurrently(self.spark, stage_table, feeds))

    def export(self, feeds: Feeds) -> dict[str, ExportRecord]:
        """Overwrite each plain export with the feed of the same name."""

        def export_table(name: str) -> ExportRecord:
            return export(
                feeds[name], self.exports[name].path, self.exports[name].format
            )

        return run_concurrently(self.spark, export_table, self.exports)

    def erase_customers(self, ids: DataFrame) -> dict[str, ErasureResult]:
        """Delete the customers in the ``customer_id`` column of ``ids`` and anonymize their transactions."""
        keep_rows_by_table = {"transactions": True, "customers": False}
        if not keep_rows_by_table.keys() <= self.tables.keys():
            raise ValueError(
                "only versioned tables can be erased from; a plain export changes with its next run"
            )
        with temporary_folder(self.spark, "erase") as temp_dir:
            ids = write_and_read(ids.select("customer_id"), f"{temp_dir}/ids")
            return {
                name: erase(self.tables[name], ids, keep_rows=keep)
                for name, keep in keep_rows_by_table.items()
            }

    def load(self) -> dict[str, DataFrame]:
        """Load the latest version or export of each table, keyed by table name."""
        exported_dfs = {
            name: load(self.spark, target.path, target.format)
            for name, target in self.exports.items()
        }
        return {
            name: table.load() for name, table in self.tables.items()
        } | exported_dfs

    def sql(
        self, statement: str, parameters: Mapping[str, object] | None = None
    ) -> DataFrame:
        """Register the latest tables as views and run a statement, binding ``parameters`` to ``:name`` markers."""
        register_views(self.load())
        return self.spark.sql(statement, dict(parameters or {}))
