"""Copy-on-write upserts and erasure. Only folders that contain affected rows are rewritten."""

from __future__ import annotations

import dataclasses
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, split_part, struct, when

from tillhouse import storage
from tillhouse.functions.text import column
from tillhouse.operators.alignment import align_columns, validate_merge_keys
from tillhouse.operators.lookup import find_hot_key_hashes, join_lookup
from tillhouse.operators.merge import has_null_key
from tillhouse.tables.commits import Commit
from tillhouse.tables.maintenance import VacuumReport, expire_folders, written_at
from tillhouse.tables.versioned import ADDED_VERSION_COLUMN, VersionedTable

_FOLDER = "_folder"
_OFFERED = "_offered"
_IS_ERASED = "_is_erased"


def _folder() -> Column:
    return split_part("_metadata.file_path", lit("/"), lit(-2)).alias(_FOLDER)


def _count_matches_per_folder(
    target_df: DataFrame, keys_df: DataFrame
) -> dict[str, int]:
    """Count the rows in each folder that match ``keys_df``. Collects one count per folder to the driver."""
    with_folder_df = target_df.select(*map(column, keys_df.columns), _folder())
    matched_df = join_lookup(
        with_folder_df,
        keys_df,
        keys_df.columns,
        "semi",
        hot=find_hot_key_hashes(with_folder_df, keys_df.columns),
    )
    return dict(matched_df.groupBy(_FOLDER).count().collect())


def _get_latest_per_key(df: DataFrame, keys: Sequence[str], newer_by: str) -> DataFrame:
    value_columns = df.drop(*keys, newer_by).columns
    latest_record = F.max(struct(*map(column, [newer_by, *value_columns]))).alias(
        _OFFERED
    )
    latest_df = (
        df.filter(~has_null_key(keys)).groupBy(*map(column, keys)).agg(latest_record)
    )
    return latest_df.select(*map(column, keys), f"{_OFFERED}.*").select(
        *map(column, df.columns)
    )


def merge_newer(
    table: VersionedTable, df: DataFrame, keys: str | Sequence[str], newer_by: str
) -> Commit:
    """Upsert one row per key: insert new keys, and update existing ones when the source ``newer_by`` is greater.

    Late or replayed batches therefore never overwrite newer data. The batch is deduplicated to the greatest row
    per key, ordered by ``newer_by`` and then the other columns, with nulls lowest. Rows with a null key are
    ignored. Inserts and updates are committed as one version, which is recorded on each changed row.
    """
    base = table.log.latest()
    key_names = validate_merge_keys(keys, df.schema, *([base.schema] if base else []))
    if base is None:
        return table.replace(_get_latest_per_key(df, key_names, newer_by))

    key_columns = [*map(column, key_names)]
    target_df = table.read_folders(base.folders, base.schema)
    observation = Observation()
    with storage.temporary_folder(table.spark, "update") as temp_dir:
        source_df = _get_latest_per_key(
            align_columns(df, base.schema), key_names, newer_by
        )
        source_df = storage.write_and_read(
            source_df.observe(observation, count("*").alias("rows")),
            f"{temp_dir}/offered",
        )
        source_times_df = source_df.select(
            *key_columns, column(newer_by).alias(_OFFERED)
        )
        matched_df = join_lookup(
            target_df.select(*key_columns, column(newer_by)),
            source_times_df,
            key_names,
            "inner",
        )
        up_to_date_df = matched_df.filter(
            col(_OFFERED).isNull() | (column(newer_by) >= col(_OFFERED))
        ).select(*key_columns)
        changes_df = storage.write_and_read(
            join_lookup(source_df, up_to_date_df, key_names, "anti"),
            f"{temp_dir}/changes",
        )

        changed_keys_df = changes_df.select(*key_columns)
        match_counts = _count_matches_per_folder(target_df, changed_keys_df)
        unchanged_df = join_lookup(
            table.read_folders([*match_counts], base.schema),
            changed_keys_df,
            key_names,
            "anti",
        )
        rewritten_df = unchanged_df.union(
            changes_df.withColumn(
                ADDED_VERSION_COLUMN, lit(base.version + 1).cast("long")
            )
        )
        staged = table.stage_rewrite(
            "UPDATE",
            base,
            [*match_counts],
            rewritten_df,
            changes_df.count() - sum(match_counts.values()),
        )
    return table.commit(
        dataclasses.replace(
            staged, merge_key=",".join(key_names), source_rows=observation.get["rows"]
        )
    )


class ErasureResult(NamedTuple):
    """Result of an erasure. Physical deletion is complete only once the ``purged.left_for_operator`` folders are removed."""

    commit: Commit
    purged: VacuumReport


def _find_matching_quarantine_paths(
    table: VersionedTable, ids_df: DataFrame
) -> list[str]:
    paths = [
        table.quarantine_path(name)
        for name in storage.list_child_names(table.spark, table.quarantine_path())
    ]
    rejected_df = table.spark.read.schema(ids_df.schema).parquet(
        *map(storage.escape_glob, paths)
    )
    return (
        [*map(table.quarantine_path, _count_matches_per_folder(rejected_df, ids_df))]
        if paths
        else []
    )


def erase(
    table: VersionedTable, ids_df: DataFrame, *, keep_rows: bool = False
) -> ErasureResult:
    """Delete, in one commit, the rows that match the single-column ``ids_df`` on the column of the same name.

    With ``keep_rows``, matching values are set to null instead. All data folders not referenced by the new version
    then expire immediately, regardless of retention, as do quarantine folders that contain any of the IDs.
    """
    (id_column,), base = ids_df.columns, table.snapshot()
    validate_merge_keys(id_column, base.schema)
    with storage.temporary_folder(table.spark, "erase") as temp_dir:
        ids_df = storage.write_and_read(
            ids_df.filter(column(id_column).isNotNull()).distinct(), f"{temp_dir}/ids"
        )
        match_counts = _count_matches_per_folder(
            table.read_folders(base.folders, base.schema), ids_df
        )
        df = table.read_folders([*match_counts], base.schema)
        flagged_df = join_lookup(
            df,
            ids_df.withColumn(_IS_ERASED, lit(True)),
            [id_column],
            hot=find_hot_key_hashes(df, [id_column]),
        )
        is_retained = col(_IS_ERASED).isNull()
        retained_df = (
            flagged_df.withColumn(id_column, when(is_retained, column(id_column)))
            if keep_rows
            else flagged_df.filter(is_retained)
        )
        row_count_delta = 0 if keep_rows else -sum(match_counts.values())
        commit = table.commit(
            table.stage_rewrite(
                "ERASE",
                base,
                [*match_counts],
                retained_df.drop(_IS_ERASED),
                row_count_delta,
            )
        )
        quarantine_paths = _find_matching_quarantine_paths(table, ids_df)

    unreferenced = set(
        filter(written_at, storage.list_child_names(table.spark, table.data_path()))
    ) - set(commit.folders)
    return ErasureResult(
        commit,
        expire_folders(
            table, [*map(table.data_path, sorted(unreferenced)), *quarantine_paths]
        ),
    )
