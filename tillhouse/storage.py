"""Utilities for small files and scratch folders on any Hadoop-compatible file system.

The library never deletes data written by another process or an earlier run. A folder can only be
deleted after it is registered with ``claim_folder``, which fails if the path already exists.
"""

from __future__ import annotations

import re
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if, lit

_claimed_folders: set[str] = set()
_lock = threading.Lock()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def as_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute URI, percent-encoded to match Spark's file metadata."""
    return _resolve_hadoop_path(spark, qualify(spark, path))[1].toUri().toString()


def escape_glob(path: str) -> str:
    """Escape glob characters in ``path`` so that Spark's readers treat it literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isDirectory(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the direct children of ``folder``, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def walk(spark: SparkSession, folder: str) -> Iterator[tuple[list[str], list[str]]]:
    """Yield the relative paths of the subfolders and files at each level under ``folder``, including hidden ones.

    Each level is listed and filtered in the JVM, since one Py4J call per entry would be slow.
    """
    file_system, hadoop_path = _resolve_hadoop_path(spark, qualify(spark, folder))
    collections, iterators, predicates, transformers = (
        getattr(spark._jvm, f"org.apache.commons.collections4.{kind}Utils")
        for kind in ("Collection", "Iterator", "Predicate", "Transformer")
    )
    is_dir = predicates.invokerPredicate("isDirectory")
    get_path = transformers.invokerTransformer("getPath")
    join = getattr(spark._jvm, "org.apache.hadoop.util.StringUtils").join
    prefix_length = len(hadoop_path.toString().rstrip("/")) + 1

    def relativize(paths) -> list[str]:
        return [path[prefix_length:] for path in join("\0", paths).split("\0") if path]

    level = hadoop_path
    while entries := iterators.toList(
        iterators.arrayIterator(file_system.listStatus(level))
    ):
        folders = collections.collect(collections.select(entries, is_dir), get_path)
        yield relativize(folders), relativize(
            collections.collect(collections.selectRejected(entries, is_dir), get_path)
        )
        level = iterators.toArray(folders.iterator(), hadoop_path.getClass())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file, such as a configuration file or a commit record."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        raise FileNotFoundError(f"{path} does not exist")
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. Raise ``FileExistsError`` if ``path`` already exists."""
    folder, _, name = path.rpartition("/")
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    _, temp_path = _resolve_hadoop_path(spark, f"{folder}/.{name}.{uuid.uuid4().hex}")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    with _lock:
        if file_system.exists(hadoop_path) or not file_system.rename(
            temp_path, hadoop_path
        ):
            file_system.delete(temp_path, False)
            raise FileExistsError(f"{path} already exists")


def claim_folder(spark: SparkSession, folder: str) -> None:
    """Register an unused path as owned by this run, allowing the run to delete it later."""
    if exists(spark, folder):
        raise FileExistsError(f"{folder} already exists")
    _claimed_folders.add(qualify(spark, folder))


def remove_if_claimed(spark: SparkSession, folder: str) -> bool:
    """Delete ``folder`` if this run claimed it. Otherwise leave it untouched and return False."""
    qualified_path = qualify(spark, folder)
    if qualified_path not in _claimed_folders:
        return False
    file_system, hadoop_path = _resolve_hadoop_path(spark, qualified_path)
    file_system.delete(hadoop_path, True)
    _claimed_folders.discard(qualified_path)
    return True


def _register_exit_cleanup(spark: SparkSession, new_folder: str) -> str:
    file_system, hadoop_path = _resolve_hadoop_path(spark, new_folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return file_system.makeQualified(hadoop_path).toString()


def _get_shared_folder(spark: SparkSession) -> str:
    context = spark.sparkContext
    with _lock:
        folder = (
            spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
        )
        if folder:
            return folder
        if not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        context.setCheckpointDir(
            _register_exit_cleanup(
                spark, f"file:{tempfile.mkdtemp(prefix='tillhouse-')}"
            )
        )
        return context.getCheckpointDir()


def _generate_shared_path(spark: SparkSession, label: str) -> str:
    return f"{_get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A new, empty folder under ``spark.checkpoint.dir`` that lasts until the application ends."""
    return _register_exit_cleanup(spark, _generate_shared_path(spark, label))


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a scratch path that is deleted when the block exits, so long-running streams do not accumulate files."""
    folder = _generate_shared_path(spark, label)
    claim_folder(spark, folder)
    try:
        yield folder
    finally:
        remove_if_claimed(spark, folder)


def write_and_read(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to a new Parquet folder and return a DataFrame that reads from it."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Compute ``rows`` once, write them to shared storage and read them back.

    The stored copy survives executor loss, truncates the lineage and gives the planner accurate size
    statistics, so a join broadcasts it only if it is actually small.
    """
    return write_and_read(rows, f"{scratch_folder(rows.sparkSession, label)}/rows")


def _observe_row_count(
    rows: DataFrame, condition: Column | None
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    return (
        rows.observe(
            observation,
            count_if(lit(True) if condition is None else condition).alias("rows"),
        ),
        observation,
    )


def materialize_with_count(
    rows: DataFrame, label: str, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and also return how many match ``condition``, counted during the write."""
    rows, observation = _observe_row_count(rows, condition)
    return materialize(rows, label), observation.get["rows"]


class RollingCheckpoint:
    """Checkpoints the state of an iterative computation to shared storage, retaining only the latest checkpoint."""

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._folder = scratch_folder(spark, label)
        self._copies = 0

    def replace(
        self, rows: DataFrame, condition: Column | None = None
    ) -> tuple[DataFrame, int]:
        """Checkpoint ``rows`` like ``materialize_with_count``. The previously returned DataFrame becomes unreadable."""
        rows, observation = _observe_row_count(rows, condition)
        self._copies += 1
        claim_folder(self._spark, f"{self._folder}/{self._copies}")
        checkpointed_df = write_and_read(rows, f"{self._folder}/{self._copies}")
        remove_if_claimed(self._spark, f"{self._folder}/{self._copies - 1}")
        return checkpointed_df, observation.get["rows"]
