"""Versioned table maintenance: small-file compaction and vacuuming of unreferenced files."""

from __future__ import annotations

import math
from collections.abc import Sequence
from contextlib import suppress
from dataclasses import dataclass, field
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, lit, split_part

from tillhouse import storage
from tillhouse.tables.commits import Commit, VersionUnavailable
from tillhouse.tables.versioned import FOLDER_TIME_FORMAT, VersionedTable

RETENTION_HOURS = 168
TARGET_FILE_BYTES = 256 * 2**20


def list_data_files(table: VersionedTable, version: int | None = None) -> DataFrame:
    """Return the ``folder``, ``path`` and ``length`` of a version's data files without opening them."""
    paths = [
        storage.escape_glob(table.data_path(folder))
        for folder in table.snapshot(version).folders
    ]
    files_df = table.spark.read.format("binaryFile").load(paths)
    return files_df.select(
        split_part("path", lit("/"), lit(-2)).alias("folder"), "path", "length"
    )


def compact(
    table: VersionedTable, target_file_bytes: int = TARGET_FILE_BYTES
) -> Commit:
    """Compact small files and commit the result as a new version with the same rows.

    Only folders whose average file size is below half the target are rewritten, so the cost scales with
    the small writes since the last compaction rather than with the table size.
    """
    base = table.snapshot()
    folders, total_bytes, file_count = (
        list_data_files(table, base.version)
        .groupBy("folder")
        .agg(F.sum("length").alias("size"), count("*").alias("files"))
        .filter(col("size") < col("files") * target_file_bytes / 2)
        .agg(collect_list("folder"), F.sum("size"), F.sum("files"))
        .first()
    )
    if not folders or file_count == 1:
        folders, total_bytes = [], 1
    compacted_df = table.read_folders(folders, base.schema).coalesce(
        math.ceil(total_bytes / target_file_bytes)
    )
    return table.commit(table.stage_rewrite("COMPACT", base, folders, compacted_df))


def written_at(folder: str) -> datetime | None:
    """Data folders are named after their time; a folder with any other name is not the table's."""
    try:
        return datetime.strptime(folder.partition("-")[0], FOLDER_TIME_FORMAT).replace(
            tzinfo=timezone.utc
        )
    except ValueError:
        return None


def list_expired_folders(
    table: VersionedTable, retention_hours: float = RETENTION_HOURS
) -> list[str]:
    """List data folders not referenced by any version that was current during the retention period.

    This includes replaced data and orphaned files from failed writes. Uncommitted folders within the
    retention period are never expired, because they may belong to a write in progress.
    """
    if retention_hours < 0:
        raise ValueError("the retention cannot be negative")
    cutoff = table.now() - timedelta(hours=retention_hours)
    commit = table.snapshot()
    data_folders = filter(
        written_at, storage.list_child_names(table.spark, table.data_path())
    )
    unreferenced = {name for name in data_folders if written_at(name) < cutoff} - set(
        commit.folders
    )
    while (
        unreferenced
        and commit.read_version is not None
        and commit.committed_at >= cutoff
    ):
        commit = table.snapshot(commit.read_version)
        unreferenced -= set(commit.folders)
    return [table.data_path(folder) for folder in sorted(unreferenced)]


@dataclass(frozen=True)
class VacuumReport:
    """Expired folders, split into those deleted and those from earlier runs that need manual cleanup."""

    removed: list[str]
    left_for_operator: list[str]
    removed_files: int = field(default=0, compare=False)


def expire_folders(table: VersionedTable, folder_paths: Sequence[str]) -> VacuumReport:
    """Make folders unreadable to all processes: delete those written by this run and tombstone the rest.

    The library never deletes data from an earlier run. Tombstoned folders are safe to delete with external storage tools.
    """
    spark = table.spark
    removed = []
    tombstoned = []
    removed_files = 0
    for folder in folder_paths:
        file_count = sum(
            name.endswith(".parquet")
            for name in storage.list_child_names(spark, folder)
        )
        if storage.remove_if_claimed(spark, folder):
            removed.append(folder)
            removed_files += file_count
        else:
            tombstoned.append(folder)
            if not storage.exists(spark, table.expiry_mark(folder)):
                storage.create_text(spark, table.expiry_mark(folder), "")
    return VacuumReport(removed, tombstoned, removed_files)


def list_tombstoned_folders(table: VersionedTable) -> list[str]:
    """List folders tombstoned by ``expire_folders`` that have not been deleted yet."""
    return [
        parent + name
        for parent in (table.data_path(), table.quarantine_path())
        for name in storage.list_child_names(table.spark, table.expiry_mark(parent))
        if storage.exists(table.spark, parent + name)
    ]


def vacuum(
    table: VersionedTable, retention_hours: float = RETENTION_HOURS
) -> VacuumReport:
    """Expire the folders from ``list_expired_folders``. Reading an affected version then raises an error naming it."""
    return expire_folders(table, list_expired_folders(table, retention_hours))


def find_oldest_readable_version(table: VersionedTable) -> int:
    latest = table.snapshot()
    for version in range(latest.version):
        with suppress(VersionUnavailable):
            table.require_folders(
                set(table.snapshot(version).folders) - set(latest.folders), version
            )
            return version
    return latest.version
