"""Test that raking meets the target marginals and that sampling follows the raked probabilities."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from tests.llm.support import (
    assert_clashing_columns_preserved,
    table_rows,
    with_clashing_columns,
)
from tests.support import to_multiset, final_plan
from tillhouse.llm import mixing
from tillhouse.llm.mixing import (
    Marginal,
    draw_sample,
    infer_topic,
    mix,
    rake,
    word_count,
)
from tillhouse.llm.queries import source_mix

TARGET_SHARES = [
    {"web": 2, "books": 1, None: 1},
    {"en": 0.5, "fr": 0.5},
    {"news": 0.3, "code": 0.7},
]
MARGINALS = [
    Marginal(name, shares)
    for name, shares in zip(("source", "lang", "topic"), TARGET_SHARES)
]


@pytest.fixture(scope="module")
def docs(spark):
    """Return a corpus skewed towards one source, with language and topic correlated with source."""
    rng, rows = random.Random(5), []
    for doc_id in range(20_000):
        source = rng.choices(["web", "books", None, "spam"], [12, 4, 3, 1])[0]
        lang = "en" if rng.random() < (0.8 if source == "web" else 0.4) else "fr"
        topic = "news" if rng.random() < (0.7 if lang == "en" else 0.3) else "code"
        rows.append(
            {
                "doc_id": doc_id,
                "source": source,
                "lang": lang,
                "topic": topic,
                "n": rng.randint(1, 99),
            }
        )
    return spark.createDataFrame(pa.Table.from_pylist(rows)).checkpoint()


@pytest.fixture(scope="module")
def cells(docs):
    return rake(docs, MARGINALS, "n", 0.2)


def expected_tokens(cells, marginal_index):
    totals = Counter()
    for cell in cells.collect():
        totals[cell[marginal_index]] += cell.tokens * cell.probability
    return totals


def test_raking_satisfies_all_marginals(cells):
    token_budget = 0.2 * sum(cell.tokens for cell in cells.collect())
    for marginal_index, shares in enumerate(TARGET_SHARES):
        targets = {
            value: token_budget * share / sum(shares.values())
            for value, share in shares.items()
        }
        assert dict(+expected_tokens(cells, marginal_index)) == pytest.approx(
            targets, rel=1e-3
        )


def test_sample_meets_targets_and_is_independent_of_partitioning(docs, cells):
    sample_df = draw_sample(with_clashing_columns(docs), MARGINALS, cells)
    assert not re.search("Python|Pandas|Arrow|Exchange hash", final_plan(sample_df))
    rows = sample_df.collect()
    assert_clashing_columns_preserved(rows)
    for marginal_index, marginal in enumerate(MARGINALS):
        for value, tokens in expected_tokens(cells, marginal_index).items():
            assert sum(
                row.n for row in rows if row[marginal.value] == value
            ) == pytest.approx(tokens, rel=0.08)
    same_seed_df, other_seed_df = (
        draw_sample(docs.repartition(3), MARGINALS, cells, seed=seed).select("doc_id")
        for seed in (0, 1)
    )
    assert (
        to_multiset([row.doc_id] for row in rows)
        == to_multiset(same_seed_df)
        != to_multiset(other_seed_df)
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_distributed_raking_matches_single_task_raking(docs, monkeypatch):
    single_task_df = rake(docs, MARGINALS[:2], "n", 0.2, max_sweeps=2)
    monkeypatch.setattr(mixing, "CELLS_PER_TASK", 0)
    assert to_multiset(
        rake(docs, MARGINALS[:2], "n", 0.2, max_sweeps=2)
    ) == to_multiset(single_task_df)


def test_undersized_stratum_is_fully_sampled_and_invalid_counts_are_zero(spark):
    rows = [
        ("big", 900),
        ("big", None),
        ("big", -7),
        ("small", 50),
        ("small", 50),
        ("silent", 0),
        (None, None),
    ]
    docs = spark.createDataFrame(rows, "source string, n int")
    cells = rake(docs, [Marginal("source", exponent=0)], "n", 0.9)
    assert to_multiset(cells) == to_multiset(
        [
            ("big", 3, 900, 0.5),
            ("small", 2, 100, 1.0),
            ("silent", 1, 0, 0.0),
            (None, 1, 0, 0.0),
        ]
    )
    sample_df = draw_sample(docs, [Marginal("source")], cells, identity=["n"]).where(
        "source = 'small'"
    )
    assert to_multiset(sample_df) == {("small", 50, 1.0): 2}


def test_word_count_and_topic_inference_use_full_text(spark):
    texts = [
        None,
        "",
        " a\tb\x0bc\xa0d ",
        "word " * 100_000 + "LICENSE",
        "price, phone",
    ]
    result_df = spark.createDataFrame([(text,) for text in texts], "t string").select(
        word_count("t"), infer_topic("t")
    )
    assert result_df.collect() == [
        (0, "general"),
        (0, "general"),
        (3, "general"),
        (100_001, "legal"),
        (2, "contact"),
    ]


def test_query_upweights_rare_languages(spark, sample_dir):
    probabilities = {}
    for row in source_mix(spark, sample_dir).collect():
        probabilities.setdefault(row.lang, []).append(row.probability)
    langs_by_count = [
        lang
        for (lang,), _ in Counter(
            table_rows(sample_dir, "documents", "lang")
        ).most_common()
    ]
    assert max(probabilities[langs_by_count[0]]) < max(
        probabilities[langs_by_count[-1]]
    )
    assert (
        0.4
        < sum(map(len, probabilities.values()))
        / len(table_rows(sample_dir, "documents", "lang"))
        < 0.6
    )


def test_empty_input_and_invalid_settings(docs):
    assert mix(docs.limit(0), MARGINALS, "n", 0.5).collect() == []
    with pytest.raises(ValueError, match="fraction"):
        rake(docs, MARGINALS, "n", 1.5)
    with pytest.raises(ValueError, match="negative"):
        Marginal("source", {"web": -1})
