"""Table commit log: one small JSON record per version, stored in ``<table>/commits``."""

from __future__ import annotations

import json
from bisect import bisect_left
from dataclasses import asdict, dataclass, field
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc
from pyspark.sql.types import StructType

from tillhouse import storage

HISTORY_LENGTH = 20
_HISTORY_SCHEMA = """
    version bigint, operation string, read_version bigint, merge_key string, source_rows bigint,
    inserted_rows bigint, rejected_rows bigint, table_rows bigint, committed_at timestamp
"""


class VersionUnavailable(LookupError):
    """The table or version was never committed, or its data has been vacuumed."""


class ConcurrentCommit(RuntimeError):
    """Another writer committed this version first. The write was not applied and must be staged again."""


class BatchId(NamedTuple):
    """Idempotency key for a write. Batch numbers must be strictly increasing for each writer."""

    writer: str
    number: int


@dataclass(frozen=True)
class Commit:
    """Metadata for one version. ``folders`` and ``schema_json`` define a full snapshot, so reads need no other record.

    ``text_bytes`` is an upper bound on the size in bytes of each string or binary column across the whole table.
    """

    version: int
    operation: str
    schema_json: str
    read_version: int | None = None
    merge_key: str | None = None
    source_rows: int = 0
    inserted_rows: int = 0
    rejected_rows: int = 0
    table_rows: int = 0
    new_folder: str | None = None
    folders: list[str] = field(default_factory=list)
    last_batches: dict[str, int] = field(default_factory=dict)
    text_bytes: dict[str, int] = field(default_factory=dict)
    committed_at: datetime | None = None

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(json.loads(self.schema_json))

    def includes(self, batch_id: BatchId | None) -> bool:
        """Return whether ``batch_id`` has already been applied as of this version."""
        if batch_id is None or batch_id.writer not in self.last_batches:
            return False
        return batch_id.number <= self.last_batches[batch_id.writer]


class CommitLog:
    """Reads and appends a table's commit records. A write becomes visible only when its record is added."""

    def __init__(self, spark: SparkSession, table_path: str):
        self.spark = spark
        self.table_path = table_path

    def _record_path(self, version: int) -> str:
        return f"{self.table_path}/commits/{version:012d}.json"

    def has(self, version: int) -> bool:
        return storage.exists(self.spark, self._record_path(version))

    def read(self, version: int) -> Commit:
        try:
            record = json.loads(
                storage.read_text(self.spark, self._record_path(version))
            )
        except FileNotFoundError:
            raise VersionUnavailable(
                f"{self.table_path} has no version {version}"
            ) from None
        return Commit(
            **{**record, "committed_at": datetime.fromisoformat(record["committed_at"])}
        )

    def length(self) -> int:
        """Return the number of versions. They are contiguous, so an exponential search avoids listing the folder."""
        upper_bound = 1
        while self.has(upper_bound - 1):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound - 1),
            True,
            lo=upper_bound // 2,
            key=lambda version: not self.has(version),
        )

    def latest(self) -> Commit | None:
        version_count = self.length()
        return self.read(version_count - 1) if version_count else None

    def newest_versions(self, limit: int = HISTORY_LENGTH) -> range:
        return range(self.length())[::-1][:limit]

    def history(self, limit: int = HISTORY_LENGTH) -> DataFrame:
        paths = [
            storage.escape_glob(self._record_path(version))
            for version in self.newest_versions(limit)
        ]
        return (
            self.spark.read.schema(_HISTORY_SCHEMA)
            .json(paths)
            .orderBy(desc("version"))
            .limit(limit)
        )

    def add(self, commit: Commit) -> None:
        """Write a commit record. Raise ``ConcurrentCommit`` if its version is already committed."""
        record = json.dumps(asdict(commit), default=datetime.isoformat)
        try:
            storage.create_text(self.spark, self._record_path(commit.version), record)
        except FileExistsError:
            raise ConcurrentCommit(
                f"version {commit.version} of {self.table_path} is already taken"
            ) from None
