"""Test exact and approximate vector search against brute-force pairwise scoring."""

import math
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import table_rows, with_clashing_columns
from tests.support import assert_matches_sql, to_multiset, final_plan
from tillhouse.llm import duckdb_sql, vectors
from tillhouse.llm.exact_search import top_inner_products
from tillhouse.llm.frames import workspace
from tillhouse.llm.graph_search import build_index, nearest_neighbours
from tillhouse.llm.queries import approximate_neighbours, exact_top_k
from tillhouse.llm.small_world import NO_NODE, HnswGraph

INVALID_VECTOR_ROWS = [
    (90, None),
    (91, [1.0, None]),
    (92, [math.nan, 1.0]),
    (93, [1.0, -math.inf]),
    (None, [1.0, 1.0]),
]


def create_vectors_df(spark, rows):
    ids, embeddings = zip(*rows) if rows else ((), ())
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(embeddings, pa.list_(pa.float64())),
    }
    return with_clashing_columns(spark.createDataFrame(pa.table(columns)))


def brute_force_top_k(queries, corpus, k, cost_fn):
    min_query_by_id = dict(sorted(queries, reverse=True))
    for query_id, query in min_query_by_id.items():
        hits = [
            (cost_fn(query, vector), vec_id)
            for vec_id, vector in corpus
            if vec_id != query_id and len(vector) == len(query)
        ]
        yield from (
            (query_id, rank, vec_id, cost)
            for rank, (cost, vec_id) in enumerate(sorted(hits)[:k], 1)
        )


def distance(left, right):
    total = 0.0
    for x, y in zip(left, right):
        total += (x - y) * (x - y)
    return math.sqrt(total)


def make_tied_rows():
    rng = random.Random(3)
    rows = [
        (vec_id, [rng.choice([-1.5, -0.001, 0.3, 2.0]) for _ in range(2)])
        for vec_id in range(60)
    ]
    return [
        *rows,
        *[rows[7]] * 30,
        (8, [9.0, 9.0]),
        (70, [1.0, 2.0, 3.0]),
        (71, [3.0, 2.0, 1.0]),
        (72, [5.0]),
    ]


def test_exact_query_matches_reference_sql(spark, sample_dir):
    result = exact_top_k(spark, sample_dir)
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_matches_sql(result, duckdb_sql.TOP_INNER_PRODUCTS, sample_dir)


def test_passes_cover_each_query_once_within_byte_limit(spark, monkeypatch):
    monkeypatch.setattr(vectors, "PASS_BYTES", 12_000)
    df = create_vectors_df(
        spark, [(vec_id, [1.0] * (2 + 20 * (vec_id % 2))) for vec_id in range(200)]
    )
    with workspace(spark, "passes") as work:
        passes = vectors.iter_query_passes(
            work, vectors.select_vectors(df, "vec_id", "embedding"), 20, 1
        )
        passes = [blocks.collect() for blocks in passes]
    assert len(passes) > 2
    assert all(
        sum(len(block.queries + block.query_ids) for block in blocks) <= 12_000
        for blocks in passes
    )
    query_ids = np.frombuffer(
        b"".join(block.query_ids for blocks in passes for block in blocks), np.int64
    )
    assert sorted(query_ids) == list(range(200))


def test_search_pass_avoids_shuffle_and_emits_one_hit_list_per_query_per_task(spark):
    def score_all_pairs(tile):
        query_ids, ids = np.meshgrid(
            np.frombuffer(tile["query_ids"], np.int64),
            np.frombuffer(tile["ids"], np.int64),
        )
        yield query_ids.ravel(), -ids.ravel(), ids.ravel()

    df = create_vectors_df(spark, [(vec_id, [1.0]) for vec_id in range(50)]).coalesce(1)
    vectors_df = vectors.select_vectors(df, "vec_id", "embedding")
    with workspace(spark, "passes") as work:
        [blocks] = vectors.iter_query_passes(work, vectors_df, 20, 2)
        hits_df = vectors.search_pass(
            blocks, vectors.pack_matrices(vectors_df, 7), score_all_pairs, 2, "long"
        )
        plan = final_plan(hits_df)
        assert (
            "ShuffleQueryStage" not in plan
            and "Cartesian" not in plan
            and "NestedLoop" not in plan
        )
        assert to_multiset(hits_df.select("query_id", "hits.id")) == to_multiset(
            (query_id, [49, 48]) for query_id in range(50)
        )


@pytest.mark.parametrize(
    "pass_bytes", [1, vectors.PASS_BYTES], ids=["a pass per block", "one pass"]
)
def test_integer_scores_are_exact_across_tiles_ties_and_merge_levels(
    spark, monkeypatch, pass_bytes
):
    monkeypatch.setattr(vectors, "PASS_BYTES", pass_bytes)
    monkeypatch.setattr(vectors, "MERGE_FAN_IN", 3)
    rows = [
        *make_tied_rows(),
        (80, [0.0, 0.0]),
        (81, [1e7 + 0.004, 3.0]),
        (82, [1e7, -1.0]),
        (83, [-1e300, 1e30]),
    ]
    rows += [(84, []), (85, [])]

    def compute_quantized_cost(left, right):
        inner_product = sum(
            math.floor(256 * x) * math.floor(256 * y) for x, y in zip(left, right)
        )
        return -max(1 - 2**63, min(2**63 - 1, inner_product))

    df = create_vectors_df(spark, rows + INVALID_VECTOR_ROWS)
    actual = top_inner_products(df, df, 4, scale=256, shard_rows=10, block_rows=40)
    assert to_multiset(actual) == to_multiset(
        (*hit, -cost)
        for *hit, cost in brute_force_top_k(rows, rows, 4, compute_quantized_cost)
    )


def test_unscaled_scores_are_doubles(spark):
    corpus = create_vectors_df(
        spark, [(1, [0.5, 0.25]), (2, [-1.0, 0.5]), (3, [0.5, 0.25])]
    )
    actual = top_inner_products(create_vectors_df(spark, [(9, [1.0, 1.0])]), corpus, 2)
    assert to_multiset(actual) == to_multiset([(9, 1, 1, 0.75), (9, 2, 3, 0.75)])


def test_approximate_query_has_high_recall_and_exact_distances(spark, sample_dir):
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    rows = table_rows(data_dir, "embeddings", "vec_id", "embedding")
    expected = list(
        brute_force_top_k(
            [row for row in rows if row[0] % 100 == 0], rows, 10, distance
        )
    )
    actual = approximate_neighbours(spark, data_dir).collect()
    assert to_multiset(row[:2] for row in actual) == to_multiset(
        row[:2] for row in expected
    )
    assert len(
        {(row[0], *row[2:]) for row in actual}
        & {(row[0], *row[2:]) for row in expected}
    ) >= 0.97 * len(expected)


@pytest.mark.parametrize("spread", [1.0, 1e-4], ids=["even", "a third nearly equal"])
def test_single_hnsw_graph_recall(spread):
    points = np.random.default_rng(4).normal(size=(2400, 48))
    points[::3] = points[0] + spread * points[::3]
    graph = HnswGraph.build(points, 16, 64)
    actual = graph.search(points[:100], 64)[:, :10]
    expected = np.argsort(np.square(points[:100, None] - points).sum(axis=2), axis=1)[
        :, :10
    ]
    assert graph.layer_sizes == [2400, 150, 9]
    assert (
        graph.neighbours.shape == (2400 * 33 + 159 * 16,)
        and graph.neighbours.min() == NO_NODE
    )
    assert (
        sum(
            len({*actual_ids} & {*expected_ids})
            for actual_ids, expected_ids in zip(actual, expected)
        )
        >= 950
    )


@pytest.mark.parametrize(
    "pass_bytes", [1, vectors.PASS_BYTES], ids=["a pass per block", "one pass"]
)
def test_graph_search_handles_edge_cases_across_shards(spark, monkeypatch, pass_bytes):
    monkeypatch.setattr(vectors, "PASS_BYTES", pass_bytes)
    df = create_vectors_df(
        spark, [*make_tied_rows(), *INVALID_VECTOR_ROWS, (80, [0.0, -0.0]), (81, [])]
    )
    index = build_index(df, shard_rows=20)
    assert sum(len(row.ids) // 8 for row in index.collect()) == len(make_tied_rows())
    actual = nearest_neighbours(df, index, 5, block_rows=40)
    assert to_multiset(actual) == to_multiset(
        brute_force_top_k(make_tied_rows(), make_tied_rows(), 5, distance)
    )


def test_returns_no_rows_for_empty_input_or_no_candidates(spark):
    empty_df = create_vectors_df(spark, [])
    single_row_df = create_vectors_df(spark, [(1, [1.0])])
    for queries, corpus in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
        (single_row_df, create_vectors_df(spark, INVALID_VECTOR_ROWS)),
    ):
        assert top_inner_products(queries, corpus, 3).collect() == []
        assert nearest_neighbours(queries, build_index(corpus), 3).collect() == []
