"""The sales job: ingest and clean the three feeds, merge them by key, and run a SQL statement."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    count,
    flatten,
    map_keys,
    transform,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillhouse import storage
from tillhouse.functions.measures import total
from tillhouse.operators.clean import clean_transactions
from tillhouse.plans.config import JobConfig
from tillhouse.plans.store import TABLE_NAMES, Feeds, clean_feeds
from tillhouse.session import run_concurrently
from tillhouse.sources import feeds
from tillhouse.sources.csv_files import parse_csv
from tillhouse.sources.json_lines import CORRUPT_RECORD
from tillhouse.sources.lines import read_lines, stream_lines
from tillhouse.streaming.loads import write_batches
from tillhouse.tables.catalog import register_views
from tillhouse.tables.commits import BatchId, Commit
from tillhouse.tables.exports import ExportRecord, list_superseded_folders
from tillhouse.tables.maintenance import VacuumReport, vacuum
from tillhouse.tables.versioned import VersionedTable, utc_now

logger = logging.getLogger(__name__)

_CSV_COLUMNS = {"customers": feeds.CUSTOMER_COLUMNS, "products": feeds.PRODUCT_COLUMNS}
_OPTIONAL_CSV_COLUMNS = {"customers": (), "products": ("brand",)}


@dataclass(frozen=True)
class TableReport:
    """The outcome of a run for one table. ``history`` lists commits newest first."""

    commit: Commit
    history: list[Commit]
    vacuum: VacuumReport


@dataclass(frozen=True)
class JobResult:
    """The outcome for each versioned table and plain export. ``answer`` is the lazily evaluated SQL result."""

    tables: dict[str, TableReport]
    exports: dict[str, ExportRecord]
    answer: DataFrame


def _parse_item_schema(config: JobConfig) -> StructType:
    return (
        StructType.fromDDL(config.item_fields) if config.item_fields else StructType()
    )


def _parse_receipts(
    lines: DataFrame, config: JobConfig, observation: Observation
) -> DataFrame:
    item_schema = _parse_item_schema(config)
    extra_keys = flatten(
        transform(
            array_compact(f"basket.{feeds.EXTRA_FIELDS_COLUMN}"),
            lambda extras: map_keys(extras),
        )
    )
    # Compute this in a separate column: a lambda inside observe() is sent back with its last value, which can
    # point into a reused buffer and crash the JVM.
    type_mismatch_count = array_size(
        F.filter(extra_keys, lambda name: name.isin(item_schema.names))
    )
    return (
        feeds.parse_receipts(lines, item_schema)
        .withColumn("mistyped", type_mismatch_count)
        .observe(
            observation,
            count(CORRUPT_RECORD).alias("corrupt_lines"),
            total("mistyped").alias("mistyped_values"),
        )
        .drop("mistyped")
    )


def import_feeds(
    spark: SparkSession, config: JobConfig, observations: dict[str, Observation]
) -> dict[str, DataFrame]:
    """Read the raw records of the three feeds. A missing path raises an error.

    Each feed's entry in ``observations`` collects parse error counts when the feed is first evaluated.
    """

    def import_feed(name: str) -> DataFrame:
        feed = config.feeds[name]
        if name not in _CSV_COLUMNS:
            return _parse_receipts(
                read_lines(spark, feed.path, feed.pattern or feeds.JSON_FILE_PATTERN),
                config,
                observations[name],
            )
        return parse_csv(
            read_lines(spark, feed.path, feed.pattern or feeds.CSV_FILE_PATTERN),
            _CSV_COLUMNS[name],
            optional_columns=(
                _OPTIONAL_CSV_COLUMNS[name] if feed.columns is None else feed.columns
            ),
            rest_column=feeds.EXTRA_FIELDS_COLUMN,
            losses=observations[name],
        )

    return run_concurrently(spark, import_feed, TABLE_NAMES)


def _log_losses(target_path: str, observation: Observation | None) -> dict[str, int]:
    error_counts = observation.get if observation else {}
    if any(error_counts.values()):
        logger.warning("the input to %s had %s", target_path, error_counts)
    return error_counts


def _record_profile(
    table: VersionedTable,
    commit: Commit,
    cleaned_df: DataFrame,
    observation: Observation | None,
) -> None:
    """Save the cleaned feed's row count, schema and parse error counts with the table. All counts come from the write."""
    path = f"{table.path}/profiles/{commit.version:012d}.json"
    if not storage.exists(table.spark, path):
        profile = {
            "version": commit.version,
            "row_count": commit.source_rows,
            "schema": cleaned_df.schema.jsonValue(),
        }
        storage.create_text(
            table.spark,
            path,
            json.dumps(profile | _log_losses(table.path, observation)),
        )


def _log_commit(name: str, commit: Commit) -> None:
    counts = f"{commit.source_rows} rows offered, {commit.inserted_rows} inserted"
    logger.info(
        "%s version %d at %s: %s, %s",
        name,
        commit.version,
        commit.committed_at,
        commit.operation,
        counts,
    )


def _build_table_report(
    name: str, table: VersionedTable, commit: Commit, retention_hours: float
) -> TableReport:
    history = [table.snapshot(version) for version in table.log.newest_versions()]
    for entry in history:
        _log_commit(name, entry)
    vacuum_report = vacuum(table, retention_hours)
    for folder in vacuum_report.left_for_operator:
        logger.warning("%s has expired and can be removed", folder)
    return TableReport(commit, history, vacuum_report)


def run_sales_job(
    spark: SparkSession,
    config: JobConfig | str,
    *,
    run_number: int | None = None,
    full_refresh: bool = False,
    records: Feeds | None = None,
    clock: Callable[[], datetime] = utc_now,
) -> JobResult:
    """Run the job once, given a ``JobConfig`` or the path to a JSON config file.

    Each table is created if absent; otherwise only rows with new keys are inserted. ``full_refresh``
    overwrites the tables instead. A strictly increasing ``run_number`` makes writes idempotent, so an
    interrupted run can be retried without duplicating rows. Pass already parsed ``records`` to use
    them instead of reading the feed files.
    """
    if isinstance(config, str):
        config = JobConfig.from_file(spark, config)
    store = config.open_store(spark, clock)
    observations = {}
    if records is None:
        observations = {name: Observation() for name in TABLE_NAMES}
        records = import_feeds(spark, config, observations)
    cleaned_feeds = clean_feeds(records)
    register_views({f"delivered_{name}": df for name, df in cleaned_feeds.items()})

    versioned_feeds = {name: cleaned_feeds[name] for name in store.tables}
    next_versions = {name: table.log.length() for name, table in store.tables.items()}
    if full_refresh:
        commits = store.replace(versioned_feeds, run_number)
    else:
        commits = store.merge(versioned_feeds, run_number, null_keys=config.null_keys)
    export_records = store.export(cleaned_feeds)

    reports = {}
    for name, commit in commits.items():
        # A table that had already committed this run did not read its feed, so no metrics were collected.
        observation = (
            observations.get(name) if commit.version == next_versions[name] else None
        )
        _record_profile(store.tables[name], commit, cleaned_feeds[name], observation)
        reports[name] = _build_table_report(
            name, store.tables[name], commit, config.retention_hours
        )
    for name, target in store.exports.items():
        _log_losses(target.path, observations.get(name))
        for folder in list_superseded_folders(spark, target.path):
            logger.warning("%s has been superseded and can be removed", folder)
    return JobResult(reports, export_records, store.sql(config.sql))


def ingest_new_receipts(
    spark: SparkSession, config: JobConfig, interval: str | None = None
) -> StreamingQuery:
    """Incrementally merge receipt files that no earlier call has processed into ``transactions``.

    Unlike ``run_sales_job``, which parses the full history on every run, this parses only new files. They are
    merged in a single batch: if they were split, a later batch would drop items whose purchase timestamp an
    earlier batch had stored. Files must be immutable once landed. Set ``interval`` to keep polling for new files.
    """
    if "transactions" in config.exports:
        raise ValueError(
            "an ingest merges, so transactions must be a versioned table and not a plain export"
        )
    feed = config.feeds["transactions"]
    table = config.open_store(spark).tables["transactions"]
    merge_options = {"null_keys": config.null_keys, "allow_new_columns": True}

    def merge_batch(lines: DataFrame, batch_id: BatchId) -> None:
        if table.snapshot().includes(batch_id):
            return
        observation = Observation()
        items = clean_transactions(_parse_receipts(lines, config, observation))
        commit = table.merge(
            items, config.merge_keys["transactions"], batch=batch_id, **merge_options
        )
        _record_profile(table, commit, items, observation)
        _log_commit("transactions", commit)

    new_lines = stream_lines(
        spark, feed.path, feed.pattern or feeds.JSON_FILE_PATTERN, files_per_batch=None
    )
    table.create_if_absent(
        clean_transactions(
            feeds.parse_receipts(new_lines, _parse_item_schema(config))
        ).schema
    )
    checkpoint_path = f"{table.path}/ingest_checkpoint"
    return write_batches(
        new_lines, merge_batch, table, checkpoint_path, interval, config.retention_hours
    )
