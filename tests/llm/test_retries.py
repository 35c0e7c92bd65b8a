"""Test that every corpus query returns the same rows when its input is repartitioned and each read task fails once."""

import pytest

from tests.support import to_multiset, fail_first_attempt, query_name
from tillhouse.llm import queries
from tillhouse.llm.datasets import read_table


@pytest.fixture(scope="module")
def split_dir(spark, small_dir, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("split")
    for name in ("documents", "labels", "embeddings"):
        read_table(spark, small_dir, name).repartition(3).write.parquet(
            str(output_dir / f"{name}.parquet")
        )
    return str(output_dir)


@pytest.mark.parametrize(
    "query",
    [
        queries.exact_top_k,
        queries.approximate_neighbours,
        queries.source_mix,
        queries.quality_scores,
        queries.line_dedup,
        queries.secret_scan,
        queries.bpe_round_trip,
        queries.substring_dedup,
        queries.balanced_shards,
        queries.simhash_groups,
    ],
    ids=query_name,
)
def test_results_are_unchanged_by_task_retries_and_repartitioning(
    spark, small_dir, split_dir, monkeypatch, query
):
    expected = to_multiset(query(spark, small_dir))
    monkeypatch.setattr(
        queries, "read_table", lambda *args: fail_first_attempt(read_table(*args))
    )
    assert expected and to_multiset(query(spark, split_dir)) == expected
