"""The sales job's JSON configuration; ``examples/sales_job.json`` shows every setting."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import SparkSession

from tillhouse import storage
from tillhouse.plans.store import MERGE_KEYS, TABLE_NAMES, PlainExport, SalesStore
from tillhouse.session import SessionSettings
from tillhouse.tables.maintenance import RETENTION_HOURS
from tillhouse.tables.versioned import utc_now


@dataclass(frozen=True)
class FeedConfig:
    """Landing path and ingestion settings for a feed.

    ``pattern`` selects files by relative path and defaults to all files with the feed's extension. ``columns`` lists
    extra CSV columns to add to the table once they appear in a header; the default is the product brand.
    """

    path: str
    pattern: str | None = None
    keys: Sequence[str] | None = None
    columns: Sequence[str] | None = None


@dataclass(frozen=True)
class JobConfig:
    """The job's input feeds, storage location and post-load query.

    ``item_fields`` declares the basket fields, besides price and product, to extract into columns. All other input
    fields are kept in the ``further_fields`` map. ``null_keys`` controls whether merges ``insert`` or ``reject`` rows
    with a null key. Tables listed in ``exports`` are written as plain exports and overwritten on each run.
    """

    feeds: Mapping[str, FeedConfig]
    store: str
    sql: str = "SELECT * FROM transactions"
    item_fields: str = "quantity bigint"
    exports: Mapping[str, PlainExport] = field(default_factory=dict)
    null_keys: str = "insert"
    retention_hours: float = RETENTION_HOURS
    spark: SessionSettings = field(default_factory=SessionSettings)

    def __post_init__(self) -> None:
        if set(self.feeds) != set(TABLE_NAMES):
            raise ValueError(
                f"feeds must be exactly {list(TABLE_NAMES)}, not {list(self.feeds)}"
            )
        if not set(self.exports) <= set(TABLE_NAMES):
            raise ValueError(
                f"exports must be among {list(TABLE_NAMES)}, not {list(self.exports)}"
            )
        if self.null_keys not in ("insert", "reject"):
            raise ValueError(
                f"null_keys must be 'insert' or 'reject', not {self.null_keys!r}"
            )
        if self.retention_hours < 0:
            raise ValueError("retention_hours cannot be negative")

    @property
    def merge_keys(self) -> dict[str, Sequence[str]]:
        return {
            name: MERGE_KEYS[name] if feed.keys is None else feed.keys
            for name, feed in self.feeds.items()
        }

    def open_store(
        self, spark: SparkSession, clock: Callable[[], datetime] = utc_now
    ) -> SalesStore:
        return SalesStore(spark, self.store, self.merge_keys, self.exports, clock)

    @classmethod
    def from_json(cls, text: str) -> JobConfig:
        """Parse a JSON configuration. Missing required settings and unknown settings raise ``ValueError``."""
        settings = json.loads(text)
        try:
            feeds = {
                name: FeedConfig(**feed)
                for name, feed in settings.get("feeds", {}).items()
            }
            exports = {
                name: PlainExport(**target)
                for name, target in settings.get("exports", {}).items()
            }
            session_settings = SessionSettings(**settings.get("spark", {}))
            return cls(
                **{
                    **settings,
                    "feeds": feeds,
                    "exports": exports,
                    "spark": session_settings,
                }
            )
        except (AttributeError, TypeError) as error:
            raise ValueError(f"invalid job configuration: {error}") from None

    @classmethod
    def from_file(cls, spark: SparkSession, path: str) -> JobConfig:
        """Read a configuration from any file system that Spark can access."""
        return cls.from_json(storage.read_text(spark, path))
