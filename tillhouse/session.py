"""Spark session setup, query plan size estimates and concurrent job execution."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Key = TypeVar("Key")
Result = TypeVar("Result")

# These settings do not affect results; the library also works with an externally created session.
DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Parsing costs far more than opening a file, so pack input partitions by size rather than file count.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_ORDER_PRESERVING_NODES = {
    "LogicalRelation",
    "Range",
    "Project",
    "Filter",
    "Generate",
    "Union",
}


@dataclass(frozen=True)
class SessionSettings:
    """Spark session configuration. Omit ``master`` to use the value from ``spark-submit``."""

    app_name: str = "tillhouse"
    master: str | None = None
    log_level: str | None = None
    conf: Mapping[str, str] = field(default_factory=dict)


def start_session(settings: SessionSettings) -> SparkSession:
    """Get or create a Spark session using ``DEFAULT_CONF``, with overrides from ``settings.conf``."""
    builder = SparkSession.builder.appName(settings.app_name).config(
        map={**DEFAULT_CONF, **settings.conf}
    )
    if settings.master:
        builder = builder.master(settings.master)
    spark = builder.getOrCreate()
    if settings.log_level:
        spark.sparkContext.setLogLevel(settings.log_level)
    return spark


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions by value so executors do not need the library installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark config value for jobs run inside the ``with`` block."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def broadcast_limit(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are off."""
    return spark._jconf.autoBroadcastJoinThreshold()


def _get_plan_size_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df`` without triggering a job."""
    return _get_plan_size_bytes(df._jdf.queryExecution().optimizedPlan())


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` and every leaf relation in its plan are within ``broadcast_limit``.

    The optimizer's output estimate alone can be far too low: it apportions a file's size across columns by type,
    which underestimates the only populated column of a wide, sparse table.
    """
    plan = df._jdf.queryExecution().optimizedPlan()
    limit = broadcast_limit(df.sparkSession)
    leaves = plan.collectLeaves()
    return all(
        _get_plan_size_bytes(node) <= limit
        for node in [plan, *map(leaves.apply, range(leaves.size()))]
    )


def has_deterministic_order(df: DataFrame) -> bool:
    """Return whether row order is stable across task retries, as it is after a scan but not after a shuffle."""
    stack = [df._jdf.queryExecution().optimizedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() not in _ORDER_PRESERVING_NODES:
            return False
        children = node.children()
        stack += map(children.apply, range(children.size()))
    return True


def run_concurrently(
    spark: SparkSession, func: Callable[[Key], Result], keys: Iterable[Key]
) -> dict[Key, Result]:
    """Call ``func`` for each key concurrently, so small jobs can use task slots that a large job leaves idle.

    Waits for all calls to finish before returning or raising the first exception.
    """
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = {
            key: pool.submit(inheritable_thread_target(spark)(func), key)
            for key in keys
        }
    return {key: future.result() for key, future in futures.items()}
