"""A unified export and load API for all storage formats.

A plain export never overwrites files. It writes a new ``generation=...`` subfolder, then commits a small manifest
under ``_exports`` that lists the export's current folders; ``load`` reads the latest manifest. As a result, any
process can rerun an export, a failed export has no visible effect, and an export can use its own data as input.
Superseded generations are deleted only if this run wrote them. ``list_superseded_folders`` returns the rest.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit, substring_index
from pyspark.sql.types import StructType

from tillhouse import storage
from tillhouse.functions.text import column
from tillhouse.operators.alignment import align_columns
from tillhouse.tables.commits import Commit
from tillhouse.tables.formats import get_format_options, create_plain_writer, read_plain
from tillhouse.tables.versioned import VersionedTable

VERSIONED = "versioned"
_RECORDS, _GENERATION = "_exports", "generation"


@dataclass(frozen=True)
class ExportRecord:
    """Manifest for one version of a plain export, numbered from 1. ``folders`` are relative to the export's path."""

    number: int
    file_format: str
    schema_json: str
    row_count: int
    folders: list[str]
    partitioned_by: str | None = None

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(json.loads(self.schema_json))


def get_latest_export(spark: SparkSession, path: str) -> ExportRecord | None:
    names = [
        name
        for name in storage.list_child_names(spark, f"{path}/{_RECORDS}")
        if not name.startswith(".")
    ]
    return (
        ExportRecord(
            **json.loads(storage.read_text(spark, f"{path}/{_RECORDS}/{names[-1]}"))
        )
        if names
        else None
    )


def list_superseded_folders(spark: SparkSession, path: str) -> list[str]:
    """List the older generation folders that the latest export no longer references."""
    record = get_latest_export(spark, path)
    if record is None:
        return []
    latest_prefix = f"{_GENERATION}={record.number:012d}"
    active_generations = {folder.partition("/")[0] for folder in record.folders}
    older_generations = (
        name
        for name in storage.list_child_names(spark, path)
        if f"{_GENERATION}=" < name < latest_prefix
    )
    return [
        f"{path}/{name}" for name in older_generations if name not in active_generations
    ]


def _get_export_to_replace(spark: SparkSession, path: str) -> ExportRecord | None:
    """Return the current export, if any. Reject a folder with other data, which ``load`` would no longer return."""
    if VersionedTable(spark, path).exists():
        raise ValueError(
            f"{path} holds a versioned table; a plain export cannot take its place"
        )
    previous = get_latest_export(spark, path)
    names = storage.list_child_names(spark, path)
    if previous is None and not all(
        name == _RECORDS or name.startswith(f"{_GENERATION}=") for name in names
    ):
        raise FileExistsError(
            f"{path} holds files that are no export and is left as it is; export to a new folder"
        )
    return previous


def _write_generation(
    df: DataFrame, path: str, file_format: str, partition_by: str | None = None
) -> ExportRecord:
    """Write ``df`` to a new generation folder and return an uncommitted manifest covering only that generation."""
    spark = df.sparkSession
    observation = Observation()
    # Rebalancing writes a small partition as one file and splits a skewed one across many tasks.
    output_df = df.hint("rebalance", column(partition_by)) if partition_by else df
    writer = create_plain_writer(
        output_df.observe(observation, count("*").alias("rows")), file_format
    )
    previous = _get_export_to_replace(spark, path)
    export_number = previous.number + 1 if previous else 1
    generation = f"{_GENERATION}={export_number:012d}-{uuid.uuid4().hex}"
    storage.claim_folder(spark, f"{path}/{generation}")
    writer.save(f"{path}/{generation}", partitionBy=partition_by)

    partitions = (
        f"{generation}/{name}"
        for name in storage.list_child_names(spark, f"{path}/{generation}")
        if "=" in name
    )
    folders = list(partitions) if partition_by else [generation]
    return ExportRecord(
        export_number,
        file_format,
        df.schema.toNullable().json(),
        observation.get["rows"],
        folders,
        partition_by,
    )


def _commit_export(
    spark: SparkSession, path: str, record: ExportRecord
) -> ExportRecord:
    storage.create_text(
        spark,
        f"{path}/{_RECORDS}/{record.number:012d}.json",
        json.dumps(asdict(record)),
    )
    for folder in list_superseded_folders(spark, path):
        storage.remove_if_claimed(spark, folder)
    return record


def export(
    df: DataFrame,
    path: str,
    file_format: str = VERSIONED,
    keys: str | Sequence[str] | None = None,
    **merge_options,
) -> Commit | ExportRecord:
    """Create or merge into a versioned table, or write ``df`` as a plain export that replaces any previous one."""
    if file_format == VERSIONED:
        return VersionedTable(df.sparkSession, path).merge(df, keys, **merge_options)
    get_format_options(file_format)
    if keys or merge_options:
        raise ValueError(
            f"a {file_format} export replaces the one before and cannot merge"
        )
    return _commit_export(
        df.sparkSession, path, _write_generation(df, path, file_format)
    )


def export_partitions(df: DataFrame, path: str, partition_by: str) -> ExportRecord:
    """Export ``df`` as Parquet partitioned by the ``partition_by`` column, replacing any previous export."""
    return _commit_export(
        df.sparkSession, path, _write_generation(df, path, "parquet", partition_by)
    )


def append_to_partitions(new_df: DataFrame, path: str) -> ExportRecord:
    """Append ``new_df`` by rewriting the affected partitions. Other partitions are neither read nor written."""
    spark = new_df.sparkSession
    previous = get_latest_export(new_df.sparkSession, path)
    if previous is None or previous.partitioned_by is None:
        raise FileNotFoundError(f"{path} holds no partitioned export")
    staged = _write_generation(
        align_columns(new_df, previous.schema), path, "parquet", previous.partitioned_by
    )
    affected_partitions = {folder.partition("/")[2] for folder in staged.folders}
    folders_to_rewrite = [
        folder
        for folder in previous.folders
        if folder.partition("/")[2] in affected_partitions
    ]
    if folders_to_rewrite:
        existing_df = _read_partitions(
            spark, path, replace(previous, folders=folders_to_rewrite)
        ).drop(_GENERATION)
        generation = staged.folders[0].partition("/")[0]
        existing_df.write.mode("append").parquet(
            f"{path}/{generation}", partitionBy=previous.partitioned_by
        )
    folders = sorted({*previous.folders, *staged.folders} - {*folders_to_rewrite})
    return _commit_export(
        spark,
        path,
        replace(
            staged, folders=folders, row_count=previous.row_count + staged.row_count
        ),
    )


def _read_partitions(spark: SparkSession, path: str, record: ExportRecord) -> DataFrame:
    folders = [f"{path}/{folder}" for folder in record.folders]
    schema = record.schema.add(_GENERATION, "string")
    return read_plain(spark, folders, "parquet", schema, basePath=path).select(
        *map(column, schema.names)
    )


def load(
    spark: SparkSession,
    path: str,
    file_format: str = VERSIONED,
    schema: StructType | str | None = None,
    number_column: str | None = None,
) -> DataFrame:
    """Read the output of ``export`` with its original schema, or any other folder of ``file_format`` files.

    For other folders, the schema is inferred from all files unless ``schema`` is given. For an export,
    ``number_column`` names an extra column holding the export number or table version that wrote each row.
    """
    if file_format == VERSIONED:
        return VersionedTable(spark, path).load(version_column=number_column)
    get_format_options(file_format)
    if not storage.exists(spark, path):
        raise FileNotFoundError(f"{path} does not exist")
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    record = get_latest_export(spark, path)
    if record is None:
        return read_plain(spark, [path], file_format, schema)
    if record.file_format != file_format:
        raise ValueError(
            f"{path} was last exported as {record.file_format}, not as {file_format}"
        )

    if record.partitioned_by:
        df = _read_partitions(spark, path, record)
        export_number = substring_index(_GENERATION, "-", 1)
    else:
        df = read_plain(
            spark,
            [f"{path}/{folder}" for folder in record.folders],
            file_format,
            record.schema,
        )
        export_number = lit(record.number)
    columns = [
        column(field.name).cast(field.dataType)
        for field in (schema or record.schema).toNullable()
    ]
    return df.select(
        *columns,
        *([export_number.cast("long").alias(number_column)] if number_column else []),
    )
