"""A versioned table backed by plain Parquet folders.

Each write goes to a new folder under ``<table>/data`` and becomes visible when a commit record lists
it. Nothing is ever overwritten, so a write that fails at any point leaves the table unchanged, and
earlier versions stay readable. Run one writer per table on stores without an atomic rename.
"""

from __future__ import annotations

import dataclasses
import math
import uuid
from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from typing import Literal

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if, lit, octet_length
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tillhouse import storage
from tillhouse.functions.measures import total
from tillhouse.functions.text import column
from tillhouse.operators.alignment import (
    MergeValidationError,
    align_columns,
    validate_merge_keys,
)
from tillhouse.operators.lookup import VALUE_BYTES, keys_fit_broadcast
from tillhouse.operators.merge import (
    has_null_key,
    prepare_prefiltered_merge,
    prepare_broadcast_merge,
)
from tillhouse.tables.commits import (
    HISTORY_LENGTH,
    BatchId,
    Commit,
    CommitLog,
    VersionUnavailable,
)
from tillhouse.tables.day_index import read_keys_pruned_by_day

ADDED_VERSION_COLUMN = "_added_in"
FOLDER_TIME_FORMAT = "%Y%m%dT%H%M%SZ"
_FIXED_WIDTH_TYPES = (
    NumericType,
    BooleanType,
    DateType,
    TimestampType,
    TimestampNTZType,
)


def utc_now() -> datetime:
    return datetime.now(timezone.utc)


def _estimate_key_bytes(commit: Commit, keys: Sequence[str]) -> float:
    """Return an upper bound on the uncompressed size of a version's keys, based on its write metrics."""
    fields = {field.name.lower(): field for field in commit.schema}
    total_bytes = len(keys) * commit.table_rows * VALUE_BYTES
    for field in (fields[key.lower()] for key in keys if commit.table_rows):
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES):
            total_bytes += commit.text_bytes.get(field.name, math.inf)
    return total_bytes


def _accumulate_text_bytes(base: Commit, added_bytes: dict[str, int]) -> dict[str, int]:
    missing_stats = (
        set(base.schema.names) - set(base.text_bytes) if base.table_rows else set()
    )
    return {
        name: size + base.text_bytes.get(name, 0)
        for name, size in added_bytes.items()
        if name not in missing_stats
    }


class TableReplacedError(ValueError):
    """Raised when rows were replaced or deleted in a version range, so inserts alone do not describe the changes."""


class VersionedTable:
    """A stateless handle to the table at ``path``, which may not exist yet.

    ``replace``, ``append`` and ``merge`` write and commit. Their ``stage_`` variants only write, and
    return a record to pass to ``commit``. All are idempotent per ``batch``: if it has already been
    applied, they do nothing and return the latest commit.
    """

    def __init__(
        self, spark: SparkSession, path: str, clock: Callable[[], datetime] = utc_now
    ):
        self.spark = spark
        self.path = storage.qualify(spark, path)
        self.log = CommitLog(spark, self.path)
        self._clock = clock

    def now(self) -> datetime:
        return self._clock().astimezone(timezone.utc)

    def data_path(self, folder: str = "") -> str:
        return f"{self.path}/data/{folder}"

    def quarantine_path(self, folder: str = "") -> str:
        return f"{self.path}/quarantine/{folder}"

    def expiry_mark(self, folder_path: str) -> str:
        """Return the path of the tombstone file that marks a data or quarantine folder as unreadable."""
        return f"{self.path}/expired{folder_path.removeprefix(self.path)}"

    def exists(self) -> bool:
        """Return whether the path contains a versioned table. Plain files do not count."""
        return self.log.has(0)

    def snapshot(self, version: int | None = None) -> Commit:
        """Return the commit record for ``version``, defaulting to the latest."""
        commit = self.log.latest() if version is None else self.log.read(version)
        if commit is None:
            raise VersionUnavailable(f"{self.path} holds no versioned table")
        return commit

    def history(self, limit: int = HISTORY_LENGTH) -> DataFrame:
        """Return the commit history, newest first, with source, inserted and rejected row counts."""
        self.snapshot()
        return self.log.history(limit)

    def load(
        self, version: int | None = None, version_column: str | None = None
    ) -> DataFrame:
        """Read the table as of ``version``; ``version_column`` adds the version that inserted each row."""
        latest = self.snapshot()
        commit = latest if version is None else self.snapshot(version)
        self.require_folders(set(commit.folders) - set(latest.folders), commit.version)
        df = self.read_folders(commit.folders, commit.schema)
        return (
            df.withColumnRenamed(ADDED_VERSION_COLUMN, version_column)
            if version_column
            else df.drop(ADDED_VERSION_COLUMN)
        )

    def changes(
        self,
        after: int,
        end_version: int | None = None,
        version_column: str = "version",
    ) -> DataFrame:
        """Return rows inserted between ``after`` (exclusive) and ``end_version`` (inclusive), reading only their files."""
        self.snapshot(after)
        end_commit = self.snapshot(end_version)
        folders = []
        for commit in map(self.snapshot, range(after + 1, end_commit.version + 1)):
            if commit.operation in ("WRITE", "RESTORE", "UPDATE", "ERASE"):
                raise TableReplacedError(
                    f"version {commit.version} replaced rows of {self.path}; load it afresh"
                )
            if commit.inserted_rows:
                self.require_folders({commit.new_folder}, commit.version)
                folders.append(commit.new_folder)
        return self.read_folders(folders, end_commit.schema).withColumnRenamed(
            ADDED_VERSION_COLUMN, version_column
        )

    def rejected(self, version: int) -> DataFrame:
        """Return the rows quarantined for null keys by the merge at ``version``."""
        commit = self.snapshot(version)
        paths = (
            [self.quarantine_path(commit.new_folder)] if commit.rejected_rows else []
        )
        self._require(paths, version)
        return self.spark.read.schema(commit.schema).parquet(
            *map(storage.escape_glob, paths)
        )

    def read_folders(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        """Read data folders with ``schema`` plus ``ADDED_VERSION_COLUMN``; columns missing from older files are null."""
        paths = [storage.escape_glob(self.data_path(folder)) for folder in folders]
        return self.spark.read.schema(
            StructType([*schema]).add(ADDED_VERSION_COLUMN, "long")
        ).parquet(*paths)

    def require_folders(self, folders: set[str], version: int) -> None:
        """Raise ``VersionUnavailable`` for ``version`` if any of these data folders was deleted or tombstoned."""
        self._require([*map(self.data_path, folders)], version)

    def _require(self, paths: Sequence[str], version: int) -> None:
        spark = self.spark
        if any(
            not storage.exists(spark, path)
            or storage.exists(spark, self.expiry_mark(path))
            for path in paths
        ):
            raise VersionUnavailable(
                f"the data of version {version} of {self.path} has been vacuumed"
            )

    def create_if_absent(self, schema: StructType) -> None:
        """Commit an empty first version if the table does not exist, so it can be read before any rows arrive."""
        if not self.exists():
            self.commit(
                Commit(
                    version=0, operation="WRITE", schema_json=schema.toNullable().json()
                )
            )

    def replace(self, df: DataFrame, batch: BatchId | None = None) -> Commit:
        """Stage and commit an overwrite; see ``stage_replace``."""
        return self.commit(self.stage_replace(df, batch))

    def append(self, df: DataFrame, batch: BatchId | None = None) -> Commit:
        """Stage and commit an append; see ``stage_append``."""
        return self.commit(self.stage_append(df, batch))

    def merge(
        self, df: DataFrame, keys: str | Sequence[str] | None, **options
    ) -> Commit:
        """Stage and commit an insert-only merge; see ``stage_merge`` for the options."""
        return self.commit(self.stage_merge(df, keys, **options))

    def restore(self, version: int) -> Commit:
        """Roll back to the data and schema of ``version`` with a new metadata-only commit.

        Rolled-back versions stay readable until vacuumed, and their batches can be reapplied.
        """
        target = self.snapshot(version)
        latest = self.snapshot()
        self.require_folders(set(target.folders), version)
        return self.commit(
            Commit(
                version=latest.version + 1,
                operation="RESTORE",
                read_version=latest.version,
                schema_json=target.schema_json,
                table_rows=target.table_rows,
                folders=target.folders,
                last_batches=target.last_batches,
            )
        )

    def stage_replace(self, df: DataFrame, batch: BatchId | None = None) -> Commit:
        """Stage a write that creates the table or overwrites both its data and its schema."""
        base = self.log.latest()
        if base and base.includes(batch):
            return base
        return self._stage("WRITE", base, df, batch)

    def stage_append(self, df: DataFrame, batch: BatchId | None = None) -> Commit:
        """Stage a write that creates the table or appends all rows to it."""
        base = self.log.latest()
        if base is None:
            return self._stage("WRITE", base, df, batch)
        if base.includes(batch):
            return base
        return self._stage("APPEND", base, align_columns(df, base.schema), batch)

    def stage_merge(
        self,
        df: DataFrame,
        keys: str | Sequence[str] | None,
        *,
        null_keys: Literal["insert", "reject"] = "insert",
        allow_new_columns: bool = False,
        batch: BatchId | None = None,
    ) -> Commit:
        """Stage a write that creates the table or inserts rows with unmatched keys; see ``operators.merge``.

        Null keys never match, so by default those rows are inserted on every run. With
        ``null_keys="reject"`` they are quarantined instead, and a rerun inserts nothing.
        For large tables, files are pruned to those that share a key date with ``df``; see ``day_index``.
        """
        base = self.log.latest()
        key_names = validate_merge_keys(
            keys, df.schema, *([base.schema] if base else [])
        )
        if null_keys not in ("insert", "reject"):
            raise MergeValidationError(
                f"null_keys must be 'insert' or 'reject', not {null_keys!r}"
            )
        if base and base.includes(batch):
            return base

        is_rejected = has_null_key(key_names) if null_keys == "reject" else None
        source_df = (
            df if base is None else align_columns(df, base.schema, allow_new_columns)
        )
        exceeds_broadcast_limit = base is not None and not keys_fit_broadcast(
            self.spark, _estimate_key_bytes(base, key_names)
        )
        with storage.temporary_folder(self.spark, "merge") as temp_dir:
            if exceeds_broadcast_limit or is_rejected is not None:
                source_df = storage.write_and_read(source_df, f"{temp_dir}/source")
            if base is None:
                staged = self._stage("WRITE", base, source_df, batch, is_rejected)
            else:
                if exceeds_broadcast_limit:
                    source_keys_df = source_df.select(*map(column, key_names))
                    target_keys_df = read_keys_pruned_by_day(
                        source_keys_df, self.data_path(), base.folders, temp_dir
                    )
                    merge = prepare_prefiltered_merge(
                        source_df, target_keys_df, key_names, f"{temp_dir}/keys"
                    )
                else:
                    merge = prepare_broadcast_merge(
                        source_df,
                        self.read_folders(base.folders, base.schema),
                        key_names,
                    )
                staged = self._stage("MERGE", base, merge.new_rows, batch, is_rejected)
                staged = dataclasses.replace(
                    staged, merge_key=",".join(key_names), source_rows=merge.source_rows
                )
            if staged.rejected_rows:
                storage.claim_folder(
                    self.spark, self.quarantine_path(staged.new_folder)
                )
                source_df.filter(is_rejected).write.parquet(
                    self.quarantine_path(staged.new_folder)
                )
        return staged

    def stage_rewrite(
        self,
        operation: str,
        base: Commit,
        folders: Sequence[str],
        df: DataFrame,
        row_count_delta: int = 0,
    ) -> Commit:
        """Stage a write that replaces ``folders`` in ``base`` with ``df``, which must include ``ADDED_VERSION_COLUMN``."""
        staged = self._stage(operation, base, df, None, keep_versions=True)
        replaced_folders = set(folders)
        return dataclasses.replace(
            staged,
            inserted_rows=max(row_count_delta, 0),
            table_rows=base.table_rows + row_count_delta,
            folders=[
                folder for folder in staged.folders if folder not in replaced_folders
            ],
            text_bytes=staged.text_bytes if operation == "UPDATE" else base.text_bytes,
        )

    def commit(self, staged: Commit) -> Commit:
        """Commit a staged write as the next version. Commit timestamps never decrease, even if the clock moves back."""
        if staged.committed_at is not None:
            return staged
        self.require_folders({staged.new_folder} & set(staged.folders), staged.version)
        previous_timestamps = (
            []
            if staged.read_version is None
            else [self.snapshot(staged.read_version).committed_at]
        )
        commit = dataclasses.replace(
            staged, committed_at=max([self.now(), *previous_timestamps])
        )
        self.log.add(commit)
        return commit

    def _stage(
        self,
        operation: str,
        base: Commit | None,
        df: DataFrame,
        batch: BatchId | None,
        is_rejected: Column | None = None,
        keep_versions: bool = False,
    ) -> Commit:
        """Write the rows that are not rejected to a new folder.

        Metrics are observed in the final stage of the write, so they need no separate job and Spark
        does not double-count retried tasks.
        """
        version = base.version + 1 if base else 0
        folder = f"{self.now():{FOLDER_TIME_FORMAT}}-{uuid.uuid4().hex}"
        is_rejected = lit(False) if is_rejected is None else is_rejected
        text_columns = [
            field.name
            for field in df.schema
            if isinstance(field.dataType, (StringType, BinaryType))
        ]
        observation = Observation()
        inserted_df = df.observe(
            observation,
            count("*").alias("source_rows"),
            count_if(~is_rejected).alias("inserted_rows"),
            count_if(is_rejected).alias("rejected_rows"),
            *(
                total(octet_length(column(name))).alias(f"bytes_{index}")
                for index, name in enumerate(text_columns)
            ),
        ).filter(~is_rejected)
        if not keep_versions:
            inserted_df = inserted_df.withColumn(
                ADDED_VERSION_COLUMN, lit(version).cast("long")
            )
        storage.claim_folder(self.spark, self.data_path(folder))
        inserted_df.write.parquet(self.data_path(folder))

        metrics = observation.get
        is_overwrite = operation == "WRITE"
        added_bytes = {
            name: metrics.pop(f"bytes_{index}")
            for index, name in enumerate(text_columns)
        }
        folders = [] if is_overwrite else list(base.folders)
        if is_overwrite or metrics["inserted_rows"]:
            folders.append(folder)
        else:
            storage.remove_if_claimed(self.spark, self.data_path(folder))
        return Commit(
            version=version,
            operation=operation,
            read_version=base.version if base else None,
            table_rows=metrics["inserted_rows"]
            + (0 if is_overwrite else base.table_rows),
            schema_json=inserted_df.drop(ADDED_VERSION_COLUMN)
            .schema.toNullable()
            .json(),
            new_folder=folder,
            folders=folders,
            last_batches={
                **(base.last_batches if base else {}),
                **dict([batch] if batch else []),
            },
            text_bytes=(
                added_bytes
                if is_overwrite
                else _accumulate_text_bytes(base, added_bytes)
            ),
            **metrics,
        )
