"""Row-level diffs between two table versions, regardless of the operations committed between them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import (
    BinaryType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tillhouse.functions.text import column
from tillhouse.operators.alignment import align_columns
from tillhouse.operators.grouping import aggregate_by_key
from tillhouse.tables.commits import Commit
from tillhouse.tables.versioned import ADDED_VERSION_COLUMN, VersionedTable

# For these types, values that are equal in a groupBy always have the same hash.
_HASHABLE_TYPES = (
    IntegralType,
    DecimalType,
    BinaryType,
    DateType,
    TimestampType,
    TimestampNTZType,
)


def _choose_shuffle_keys(schema: StructType, merge_key: str | None) -> list[str]:
    """Choose hashable shuffle keys, preferring the merge key: its rows are adjacent and similar, so compress well."""
    candidates = [
        field.name
        for field in schema
        if field.dataType == StringType() or isinstance(field.dataType, _HASHABLE_TYPES)
    ]
    return [
        name for name in candidates if name in (merge_key or "").split(",")
    ] or candidates


def diff_versions(
    table: VersionedTable, from_version: int, to_version: int | None = None
) -> DataFrame:
    """Return rows whose count differs between two versions, with the change in ``copies_added`` (negative if removed).

    Unlike ``VersionedTable.changes``, this works across an overwrite or a restore. Folders shared by both versions
    are not read. Columns missing from one version are filled with nulls; conflicting types raise an error.
    """
    old_commit = table.snapshot(from_version)
    new_commit = table.snapshot(to_version)

    def read_unshared_folders(commit: Commit, other_commit: Commit) -> DataFrame:
        folders = set(commit.folders) - set(other_commit.folders)
        table.require_folders(folders, commit.version)
        return table.read_folders(sorted(folders), commit.schema).drop(
            ADDED_VERSION_COLUMN
        )

    def compute_net_changes(df: DataFrame) -> DataFrame:
        net_counts = df.groupBy(*map(column, removed_df.columns)).agg(
            F.sum("copies_added").alias("copies_added")
        )
        return net_counts.filter(col("copies_added") != 0)

    removed_df = align_columns(
        read_unshared_folders(old_commit, new_commit),
        new_commit.schema,
        allow_new_columns=True,
    )
    added_df = align_columns(
        read_unshared_folders(new_commit, old_commit), removed_df.schema
    )
    changes_df = added_df.withColumn("copies_added", lit(1)).union(
        removed_df.withColumn("copies_added", lit(-1))
    )
    keys = _choose_shuffle_keys(
        removed_df.schema, new_commit.merge_key or old_commit.merge_key
    )
    return (
        aggregate_by_key(changes_df, keys, changes_df.count(), compute_net_changes)
        if keys
        else compute_net_changes(changes_df)
    )
