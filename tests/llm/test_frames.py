"""Test the DataFrame utilities shared by all corpus operators."""

import re

import pytest
from pyspark.sql.functions import length, lit

from tests.llm.support import create_texts_df
from tests.support import to_multiset, final_plan
from tests.test_task_failures import fail_first_attempt
from tillhouse import storage
from tillhouse.llm.frames import (
    doc_key,
    materialise,
    unwrap_rows,
    join_on_doc_key,
    workspace,
    wrap_rows,
)


@pytest.mark.usefixtures("without_broadcasts")
def test_join_on_doc_key_matches_rows_without_shuffling_unused_text(spark):
    docs = materialise(
        create_texts_df(spark, [(1, "a"), (1, "bb"), (None, "ccc"), (2, None)]), "docs"
    )
    lengths_df = materialise(
        docs.select(*doc_key("doc_id", "text"), length("text").alias("length")),
        "findings",
    )
    joined_df = join_on_doc_key(
        wrap_rows(docs.withColumn("N", lit("old")), *doc_key("doc_id", "text")),
        lengths_df,
    )
    result_df = unwrap_rows(joined_df, {"n": "length", "more": lit(0)})
    assert result_df.columns == ["doc_id", "text", "n", "more"]
    assert to_multiset(result_df.select("doc_id", "n")) == to_multiset(
        [(1, 1), (1, 2), (None, 3), (2, None)]
    )
    assert not re.search(
        r"Project \[[^\n]*(?<!xxhash64\()text#",
        final_plan(result_df.select("doc_id", "n")),
    )


def test_workspace_counts_retried_tasks_once_and_cleans_up(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    cleanup_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    initial_state = storage.list_child_names(spark, checkpoint_dir), spark.conf.get(
        cleanup_key
    )
    with workspace(spark, "test") as ws:
        df, total = ws.counted(
            fail_first_attempt(spark.range(100).repartition(3)), "id"
        )
        assert (df.count(), total) == (100, 4950)
    assert (
        storage.list_child_names(spark, checkpoint_dir),
        spark.conf.get(cleanup_key),
    ) == initial_state
