"""Restore archived source files so they can be replayed through the standard ingestion path.

An archive is a table of ``path``, ``line_no`` and ``line``, as produced by ``lines.number_lines``.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from urllib.parse import quote

import pyarrow as pa
from pyarrow.compute import run_end_encode
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, floor, lit, lpad, substr, when, xxhash64

from tillhouse import storage
from tillhouse.functions.text import BYTE_ORDER_MARK
from tillhouse.session import register_pickle_by_value
from tillhouse.sources.lines import (
    EMPTY_MARK,
    PART_NUMBER_DIGITS,
    PIECE_MARK,
    RESTORED_MARKER,
)

register_pickle_by_value(__name__)

LINES_PER_PART = 100_000


def strip_byte_order_mark(archive: DataFrame) -> DataFrame:
    """Strip the leading byte order mark (BOM), if any, from each file's first line, as a file reader would."""
    line = col("line")
    has_bom = (col("line_no") == 1) & line.startswith(BYTE_ORDER_MARK)
    return archive.withColumn(
        "line", when(has_bom, substr(line, lit(2))).otherwise(line)
    )


def _encode_path_segment(segment: str, is_file: bool) -> str:
    segment = segment.replace("%", "%25").replace(":", "%3A")
    if segment in (".", "..") or (is_file and segment.startswith((".", "_"))):
        return f"%{ord(segment[0]):X}{segment[1:]}"
    return segment or EMPTY_MARK


def encode_archive_path(path: str) -> str:
    """Encode an archived path as a path relative to the restore folder. Ordinary paths are unchanged.

    Segments that Spark cannot open or that allow path traversal are percent-encoded; ``read_lines`` decodes them.
    """
    *folders, file_name = path.split("/")
    return "/".join(
        [
            *(_encode_path_segment(folder, is_file=False) for folder in folders),
            _encode_path_segment(file_name, is_file=True),
        ]
    )


def _iter_file_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Yield the ``name`` and concatenated ``content`` for each run of rows with the same name in a batch."""
    for batch in batches:
        runs = run_end_encode(batch["name"])
        run_ends = runs.run_ends.to_pylist()
        for name, start, end in zip(runs.values.to_pylist(), [0, *run_ends], run_ends):
            yield name, b"".join(
                batch["content"][start:end].to_numpy(zero_copy_only=False)
            )


def _write_files(
    folder_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Stream rows sorted by ``name`` (path plus part number) to files and yield the names written.

    Spark's built-in writers do not support custom file names.
    """
    file_system, root = FileSystem.from_uri(folder_uri)
    for name, chunks in groupby(_iter_file_chunks(batches), key=lambda chunk: chunk[0]):
        path = name[:-PART_NUMBER_DIGITS]
        part_number = name[-PART_NUMBER_DIGITS:]
        target_path = f"{root}/{encode_archive_path(path)}{PIECE_MARK + part_number if int(part_number) else ''}"
        parent = target_path.rpartition("/")[0]
        temp_path = f"{parent}/.{uuid.uuid4().hex}"
        file_system.create_dir(parent)
        with file_system.open_output_stream(temp_path, compression=None) as stream:
            for _, content in chunks:
                stream.write(content)
        file_system.move(temp_path, target_path)
        yield pa.record_batch({"name": [name]})


def restore_files(
    archive: DataFrame, folder: str, lines_per_piece: int = LINES_PER_PART
) -> None:
    """Restore the archived files under ``folder``.

    Large files are split into parts written by multiple tasks. Each part is written to a temporary file and
    renamed when complete, so a failed or retried task never exposes a partial file to readers.
    """
    spark = archive.sparkSession
    if not storage.exists(spark, f"{folder}/{RESTORED_MARKER}"):
        storage.create_text(spark, f"{folder}/{RESTORED_MARKER}", "")
    folder_uri = quote(
        re.sub(r"^s3[an]:", "s3:", storage.qualify(spark, folder)), safe="/:@"
    )
    part_number = floor((col("line_no") - 1) / lines_per_piece)
    part_name = concat(
        "path", lpad(part_number.cast("string"), PART_NUMBER_DIGITS, "0")
    )
    # The reader strips one BOM from every part, so prepend one to each part after the first to preserve its content.
    bom_prefix = when(
        (part_number > 0) & (col("line_no") == part_number * lines_per_piece + 1),
        BYTE_ORDER_MARK,
    ).otherwise("")
    (
        archive.select(part_name.alias("name"), "line_no", "line")
        .repartition("name")
        .sortWithinPartitions(xxhash64("name"), "name", "line_no")
        .select(
            "name",
            concat(bom_prefix, "line", lit("\n")).cast("binary").alias("content"),
        )
        .mapInArrow(partial(_write_files, folder_uri), "name string")
        .write.format("noop")
        .mode("append")
        .save()
    )


def restore_to_scratch_folder(archive: DataFrame) -> str:
    """Restore an archive into a new scratch folder and return its path."""
    folder = storage.scratch_folder(archive.sparkSession, "landing")
    restore_files(archive, folder)
    return folder
