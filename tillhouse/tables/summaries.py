"""Summary tables that are refreshed incrementally, without rescanning the source table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import combined_totals, item_totals
from tillhouse.tables.commits import BatchId, Commit, VersionUnavailable
from tillhouse.tables.versioned import TableReplacedError, VersionedTable

_SOURCE_VERSION = "transactions_version"


def merge_partial_totals(
    summary: VersionedTable,
    increment_df: DataFrame,
    keys: Sequence[str],
    agg_exprs: Sequence[Column],
    batch: BatchId,
) -> Commit:
    """Merge partial aggregates into the stored totals, committing the totals and the batch ID atomically."""
    partials_df = (
        summary.load().unionByName(increment_df) if summary.exists() else increment_df
    )
    return summary.replace(partials_df.groupBy(*keys).agg(*agg_exprs), batch)


def _aggregate_product_totals(items_df: DataFrame) -> DataFrame:
    return items_df.groupBy("product_id").agg(
        *item_totals(), F.max("version").alias("last_version")
    )


def refresh_product_totals(
    transactions: VersionedTable, summary: VersionedTable, version: int | None = None
) -> Commit:
    """Refresh per-product totals to ``version`` of the transactions, using the rows added since the last refresh.

    An already processed version is a no-op. Falls back to a full rebuild if the transactions were
    replaced or the changes have been vacuumed.
    """
    batch = BatchId(_SOURCE_VERSION, transactions.snapshot(version).version)
    latest_commit = summary.log.latest()
    if latest_commit and latest_commit.includes(batch):
        return latest_commit
    try:
        changes_df = (
            transactions.changes(
                latest_commit.last_batches[_SOURCE_VERSION], batch.number
            )
            if latest_commit
            else None
        )
    except (TableReplacedError, VersionUnavailable):
        changes_df = None
    if changes_df is None:
        return summary.replace(
            _aggregate_product_totals(transactions.load(batch.number, "version")), batch
        )
    agg_exprs = [*combined_totals(), F.max("last_version").alias("last_version")]
    return merge_partial_totals(
        summary, _aggregate_product_totals(changes_df), ["product_id"], agg_exprs, batch
    )
