"""Helpers shared by the tests."""

from __future__ import annotations

from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.datasets import SCHEMAS


def _to_hashable(value):
    if isinstance(value, dict):
        return _to_hashable(list(value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(_to_hashable, value))
    return float(f"{value:.12g}") if isinstance(value, float) else value


def to_multiset(rows) -> Counter:
    """Convert a DataFrame or an iterable of rows to a multiset of plain tuples."""
    return Counter(
        map(_to_hashable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def _connect(data_dir: str, **config: str):
    connection = duckdb.connect(config=config)
    for path in Path(data_dir).glob("*.parquet"):
        connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection


def duckdb_result(statement: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    connection = _connect(data_dir)
    relation = connection.sql(statement)
    return list(relation.columns), relation.fetchall()


def duckdb_rows(statement: str, data_dir: str) -> list[tuple]:
    return duckdb_result(statement, data_dir)[1]


def assert_matches_sql(result: DataFrame, statement: str, data_dir: str) -> None:
    columns, rows = duckdb_result(statement, data_dir)
    assert result.columns == columns
    actual = to_multiset(result)
    expected = to_multiset(rows)
    unexpected = list((actual - expected).items())[:5]
    missing = list((expected - actual).items())[:5]
    assert not unexpected and not missing, f"surplus: {unexpected}, missing: {missing}"


def count_differing_rows(result_dir: Path, statement: str, data_dir: str) -> int:
    """Count distinct rows whose frequency differs between a Parquet directory and a SQL result. Can spill to disk."""
    connection = _connect(
        data_dir, memory_limit="10GB", temp_directory=str(result_dir.parent / "spill")
    )
    actual = connection.sql(f"SELECT * FROM '{result_dir}/*.parquet'")
    column_exprs = ", ".join(
        f'round("{name}", 6)' if str(dtype) == "DOUBLE" else f'"{name}"'
        for name, dtype in zip(actual.columns, actual.types)
    )
    return connection.sql(f"""SELECT count(*) FROM (
            SELECT 1 FROM (SELECT hash({column_exprs}) AS digest, 1 AS side FROM '{result_dir}/*.parquet'
                           UNION ALL SELECT hash({column_exprs}), -1 FROM ({statement}))
            GROUP BY digest HAVING sum(side) <> 0)""").fetchall()[0][0]


def write_files(directory: Path, files: dict[str, str]) -> str:
    for name, text in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(text.encode())
    return str(directory)


def dataset(spark: SparkSession, name: str, rows) -> DataFrame:
    return spark.createDataFrame(rows, SCHEMAS[name])


@contextmanager
def session_conf(spark: SparkSession, settings: dict[str, str]):
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def fail_first_attempt(rows: DataFrame) -> DataFrame:
    """Return the rows unchanged, making each task fail on its first attempt after emitting its output."""

    def inject_failure(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    return rows.mapInArrow(inject_failure, rows.schema)


def final_plan(rows: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def query_name(value) -> str:
    """Return a pytest parameter ID: the name of a query function, or an empty string for SQL text."""
    return getattr(value, "__name__", "")
