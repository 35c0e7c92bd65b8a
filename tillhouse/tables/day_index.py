"""Day-based file pruning, so that a merge only scans the data files that may contain its batch's keys.

A key's day is its date value or the date prefix of its string form. It depends only on the key, so equal keys
map to the same day even for late or dirty data; keys without a date map to the empty string. Each data folder has
a small index of the days in each file, built lazily by the first merge that needs it and deleted with the folder.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, substring, substring_index, when
from pyspark.sql.types import DateType, StringType, StructType, TimestampNTZType

from tillhouse import storage
from tillhouse.functions.text import column
from tillhouse.operators.lookup import join_lookup
from tillhouse.operators.merge import has_null_key
from tillhouse.session import fits_broadcast, run_concurrently

# TimestampType is excluded because its date depends on the session time zone.
_DATE_LIKE_TYPES = (StringType, DateType, TimestampNTZType)
_KEY_DAY_COLUMN = "_key_day"


def _extract_key_day(key_schema: StructType) -> Column:
    key_strings = [
        column(field.name).cast("string")
        for field in key_schema
        if isinstance(field.dataType, _DATE_LIKE_TYPES)
    ]
    prefixes = [substring(key_string, 1, 10) for key_string in key_strings]
    return concat_ws(
        " ", *(when(prefix.rlike(r"^\d{4}-\d\d-\d\d"), prefix) for prefix in prefixes)
    ).alias(_KEY_DAY_COLUMN)


def _read_parquet(
    spark: SparkSession, schema: StructType | str, paths: Sequence[str]
) -> DataFrame:
    return spark.read.schema(schema).parquet(*map(storage.escape_glob, paths))


def _get_or_create_index(
    spark: SparkSession, folder: str, key_schema: StructType
) -> str:
    """Return the path of a folder's index, building it if needed. A retry after a failure only adds duplicate rows."""
    index_path = f"{folder}/_days/{hashlib.sha256(key_schema.simpleString().encode()).hexdigest()[:16]}"
    if not storage.exists(spark, f"{index_path}/_SUCCESS"):
        relative_path = substring_index("_metadata.file_path", "/", -2).alias("file")
        keys = _read_parquet(spark, key_schema, [folder]).filter(
            ~has_null_key(key_schema.names)
        )
        keys.select(relative_path, _extract_key_day(key_schema)).distinct().write.mode(
            "append"
        ).parquet(index_path)
    return index_path


def read_keys_pruned_by_day(
    source_keys: DataFrame, data_path: str, folders: Sequence[str], work_folder: str
) -> DataFrame:
    """Return a superset of the target keys that match ``source_keys``, reading only files with matching days."""
    spark = source_keys.sparkSession
    key_schema = source_keys.schema.toNullable()
    days = (
        source_keys.filter(~has_null_key(key_schema.names))
        .select(_extract_key_day(key_schema))
        .distinct()
    )
    days = storage.write_and_read(days, f"{work_folder}/days")
    index_paths = run_concurrently(
        spark,
        lambda folder: _get_or_create_index(spark, f"{data_path}{folder}", key_schema),
        folders,
    )
    index_entries = _read_parquet(
        spark, f"file string, {_KEY_DAY_COLUMN} string", list(index_paths.values())
    )

    # Safe to collect: Spark would hold at least this many file names on the driver to scan the table.
    files = (
        join_lookup(index_entries, days, [_KEY_DAY_COLUMN], "semi")
        .select("file")
        .distinct()
        .collect()
    )
    target_keys = _read_parquet(
        spark, key_schema, [f"{data_path}{row.file}" for row in files]
    )
    if not fits_broadcast(days):
        return target_keys
    return join_lookup(
        target_keys.select("*", _extract_key_day(key_schema)),
        days,
        [_KEY_DAY_COLUMN],
        "semi",
    ).drop(_KEY_DAY_COLUMN)
