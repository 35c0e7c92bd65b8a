"""Read source files as a DataFrame of lines, the shared input of the CSV and JSON readers.

Folders are scanned recursively, including those starting with ``.`` or ``_``. Spark cannot open files with such
names: a selected CSV or JSON file raises an error naming it, and any other is skipped as a
marker or temporary file. A leading byte order mark is stripped from each file's first line.

Paths are decoded and part files merged only under folders written by ``archive.restore_files``.
"""

from __future__ import annotations

import re
from pathlib import PurePosixPath

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    struct,
    substr,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from tillhouse import storage
from tillhouse.operators.lookup import join_lookup

# Names in a restored folder are percent-encoded, so these markers cannot collide with an archived name.
RESTORED_MARKER = "_%restored"
PIECE_MARK = "%piece"
EMPTY_MARK = "%none"
PART_NUMBER_DIGITS = 19
_HIDDEN_PATH_PATTERN = r"(?s)(^|/)(\.[^/]*|_[^/=]*)\Z"
_DATA_FILE_PATTERN = r"(?i)\.(csv|json)(\.gz|\.bz2|\.zst)?\Z"
# Hadoop's default local file system cannot build a checksum path for a file name containing a colon.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def _percent_decode(text: Column) -> Column:
    return url_decode(replace(text, lit("+"), lit("%2B")))


def _decode_archive_path(restored_path: Column) -> Column:
    return _percent_decode(
        regexp_replace(restored_path, rf"{PIECE_MARK}\d+\z|{EMPTY_MARK}", "")
    )


def _get_relative_path(folder_uri: str, is_restored: bool) -> Column:
    """Return the input file's path relative to ``folder_uri``.

    Spark evaluates this for every row, so ordinary paths bypass the regular expression.
    """
    relative_path = substr(
        col("_metadata.file_path"), lit(len(folder_uri.rstrip("/")) + 2)
    )
    decoded_path = _percent_decode(relative_path)
    return when(
        relative_path.contains("%"),
        _decode_archive_path(decoded_path) if is_restored else decoded_path,
    ).otherwise(relative_path)


def _is_restored(spark: SparkSession, folder: str) -> bool:
    """Check ``folder`` and its ancestors for the restore marker.

    The caller may lack access to the ancestors, so only call this when a name contains a percent sign.
    """
    uri_prefix, path = re.fullmatch(r"(?s)([^:]+:(?://[^/]*)?)(.*)", folder).groups()
    candidates = [PurePosixPath(path), *PurePosixPath(path).parents]
    return any(
        storage.exists(spark, f"{uri_prefix}{candidate / RESTORED_MARKER}")
        for candidate in candidates
    )


def _check_no_hidden_files(
    spark: SparkSession, folder: str, files: list[str], pattern: str | None
) -> None:
    hidden_files = [
        name
        for name in files
        if re.search(_HIDDEN_PATH_PATTERN, name) and re.search(_DATA_FILE_PATTERN, name)
    ]
    if hidden_files and pattern is not None:
        java_pattern = spark._jvm.java.util.regex.Pattern.compile(pattern)
        hidden_files = [
            name for name in hidden_files if java_pattern.matcher(name).find()
        ]
    if hidden_files:
        raise ValueError(
            f"Spark cannot open {hidden_files[:20]} in {folder}; rename them, or leave them out with a pattern"
        )


def _scan(
    spark: SparkSession,
    reader: DataFrameReader | DataStreamReader,
    path: str,
    pattern: str | None,
) -> DataFrame:
    """Scan a file or folder tree. ``pattern`` filters on file metadata, so non-matching files are never opened."""
    if not storage.exists(spark, path):
        raise FileNotFoundError(f"{path} does not exist")
    root = storage.qualify(spark, path)
    is_folder, (parent, _, name) = storage.is_folder(spark, root), root.rpartition("/")
    folder, listings = (
        (root, storage.walk(spark, root)) if is_folder else (parent, [([], [name])])
    )

    hidden_folders = []
    may_be_restored = not is_folder and storage.exists(
        spark, f"{root}{PIECE_MARK}{1:0{PART_NUMBER_DIGITS}d}"
    )
    for subfolders, files in listings:
        hidden_folders += (
            subfolder
            for subfolder in subfolders
            if re.search(_HIDDEN_PATH_PATTERN, subfolder)
        )
        _check_no_hidden_files(spark, folder, files, pattern)
        may_be_restored |= any("%" in file for file in files)
        if any(":" in file for file in files):
            reader = reader.options(**_NO_CHECKSUM_OPTIONS)

    is_restored, glob = may_be_restored and _is_restored(
        spark, folder
    ), storage.escape_glob(root)
    if is_restored and not is_folder:
        glob += f"{{,{PIECE_MARK}*}}"
    elif hidden_folders and isinstance(reader, DataStreamReader):
        # A streaming reader accepts only one glob, and escapes are not preserved inside braces.
        glob += (
            "{"
            + "".join(
                ",/" + re.sub(r"[\\*\[\]{},]", "?", subfolder)
                for subfolder in hidden_folders
            )
            + "}"
        )
    elif hidden_folders:
        glob = [
            glob,
            *(
                f"{glob}/{storage.escape_glob(subfolder)}"
                for subfolder in hidden_folders
            ),
        ]
    files = reader.option("recursiveFileLookup", True).load(glob)
    files = files.withColumn(
        "path", _get_relative_path(storage.as_uri(spark, folder), is_restored)
    )
    return files if pattern is None else files.filter(col("path").rlike(pattern))


def list_files(spark: SparkSession, path: str, pattern: str | None = None) -> DataFrame:
    """List the relative ``path`` of each file or part file matching ``pattern``, without opening any files."""
    return _scan(spark, spark.read.format("binaryFile"), path, pattern).select("path")


def list_all_files(spark: SparkSession, folder: str) -> DataFrame:
    """List files like ``list_files``, but include the empty and hidden files that Spark readers skip."""
    paths = [
        path
        for _, files in storage.walk(spark, folder)
        for path in files
        if path != RESTORED_MARKER
    ]
    files = spark.createDataFrame(pa.table({"path": pa.array(paths, pa.string())}))
    is_restored = any("%" in path for path in paths) and _is_restored(
        spark, storage.qualify(spark, folder)
    )
    return (
        files.withColumn("path", _decode_archive_path(col("path")))
        if is_restored
        else files
    )


def read_lines(spark: SparkSession, path: str, pattern: str | None = None) -> DataFrame:
    """Return ``path``, ``position`` and ``line`` for every line of the selected files.

    ``position`` is only a sort key within one file and scan; ``number_lines`` converts it to a line number.
    """
    position = struct(
        "_metadata.file_name",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("row"),
    )
    text_df = _scan(
        spark, spark.read.format("text").option("lineSep", "\n"), path, pattern
    )
    return text_df.select(
        "path", position.alias("position"), col("value").alias("line")
    )


def stream_lines(
    spark: SparkSession, folder: str, pattern: str | None, files_per_batch: int | None
) -> DataFrame:
    """Return a streaming DataFrame of ``path`` and ``line`` for files that land in ``folder``.

    Hidden subfolders created while the stream is running are only picked up after a restart.
    """
    reader = spark.readStream.format("text").options(
        lineSep="\n", **file_stream_options(files_per_batch)
    )
    return _scan(spark, reader, folder, pattern).select(
        "path", col("value").alias("line")
    )


def file_stream_options(files_per_batch: int | None) -> dict[str, str]:
    """Return file stream options that also pick up files copied in with an old modification time.

    If ``files_per_batch`` is None, all available files are processed in one micro-batch.
    """
    rate_limit_options = (
        {} if files_per_batch is None else {"maxFilesPerTrigger": str(files_per_batch)}
    )
    return {"maxFileAge": "36500d", "recursiveFileLookup": "true", **rate_limit_options}


def number_lines(lines: DataFrame) -> DataFrame:
    """Convert the output of ``read_lines`` to ``path``, ``line_no`` (1-based) and ``line``.

    Lines are numbered locally within each file block; only the per-block counts go through a cumulative sum.
    """
    block_keys = ["path", "file_name", "file_block_start"]
    materialized_lines = storage.materialize(
        lines.select("path", "position.*", "line"), "lines"
    )
    cumulative_window = Window.partitionBy("path").orderBy(
        "file_name", "file_block_start"
    )
    block_offsets = (
        materialized_lines.groupBy(*block_keys)
        .agg(count("*").alias("length"), F.max("row").alias("last_row"))
        .select(
            *block_keys,
            (F.sum("length").over(cumulative_window) - col("last_row")).alias("shift"),
        )
    )
    return join_lookup(materialized_lines, block_offsets, block_keys).select(
        "path", (col("row") + col("shift")).alias("line_no"), "line"
    )
