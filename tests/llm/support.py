"""Shared helpers for the corpus tests. All generated text is synthetic."""

from __future__ import annotations

import random
import string
from collections.abc import Callable, Sequence
from itertools import combinations

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally, plus two that require quoting.
CLASHING_NAMES = [
    "row",
    "doc_digest",
    "group",
    "size",
    "rows",
    "lines",
    "kept",
    "spans",
    "cut",
    "draw",
    "value_0",
    "fingerprint",
    "range",
    "place",
    "tie",
    "owner",
    "label",
    "id",
    "vector",
    "lane",
    "_salt",
    "_lookup_key_0",
    "a.b",
    "back`tick",
]


def random_words(rng: random.Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8)))
        for _ in range(num_words)
    ]


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(random_words(rng, num_words))


def create_texts_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(lit("mine").alias(name) for name in CLASHING_NAMES if name not in df.columns),
    )


def assert_clashing_columns_preserved(rows: Sequence) -> None:
    assert rows and all(row[name] == "mine" for row in rows for name in CLASHING_NAMES)


def table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def brute_force_components(
    items: Sequence, has_edge: Callable[[object, object], bool]
) -> list[int]:
    """Return the smallest index in each item's connected component, found by comparing all pairs."""
    roots = list(range(len(items)))
    for left, right in combinations(range(len(items)), 2):
        if roots[left] != roots[right] and has_edge(items[left], items[right]):
            low, high = sorted((roots[left], roots[right]))
            roots = [low if root == high else root for root in roots]
    return roots
