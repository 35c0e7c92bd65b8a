"""Test substring deduplication against a reference that indexes every word window. The texts are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    assert_clashing_columns_preserved,
    random_text,
    create_texts_df,
    with_clashing_columns,
)
from tests.support import assert_matches_sql, to_multiset
from tillhouse.llm import duckdb_sql
from tillhouse.llm.frames import select_keyed_texts, to_utf8_bytes, workspace
from tillhouse.llm.queries import substring_dedup
from tillhouse.llm.substring_dedup import partition_segments, remove_repeated_passages


def split(text):
    return tuple((text or "").encode().split())


def reference_dedup(rows, window):
    min_id_by_ngram = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        words = split(text)
        for start in range(len(words) - window + 1):
            min_id_by_ngram.setdefault(words[start : start + window], doc_id)
    for doc_id, text in rows:
        words, removed_positions = split(text), set()
        for start in range(len(words) - window + 1):
            if (
                doc_id is not None
                and min_id_by_ngram[words[start : start + window]] < doc_id
            ):
                removed_positions.update(range(start, start + window))
        yield doc_id, [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ], len(words), len(removed_positions)


def assert_matches_reference(actual, rows, window):
    expected = to_multiset(reference_dedup(rows, window))
    assert (
        to_multiset(
            (row.doc_id, split(row.text), row.n_words, row.n_removed) for row in actual
        )
        == expected
    )
    for row in actual:
        assert sum(end - start for start, end in row.repeats) == row.n_removed
        assert all(
            span.end < next_span.start
            for span, next_span in zip(row.repeats, row.repeats[1:])
        )


def make_shared_passage_rows():
    """Generate documents where a third share a passage and the rest share a phrase too short to be deduplicated."""
    rng = random.Random(14)
    passage = random_text(rng, 70)
    phrase = random_text(rng, 45)
    return [
        (
            doc_id,
            f"{random_text(rng, rng.randrange(40))} {phrase if doc_id % 3 else passage}\n{random_text(rng, 30)}",
        )
        for doc_id in rng.sample(range(240), 240)
    ]


def test_query_matches_reference_sql(spark, small_dir):
    assert_matches_sql(
        substring_dedup(spark, small_dir),
        duckdb_sql.WORDS_AFTER_SUBSTRING_DEDUP,
        small_dir,
    )


@pytest.mark.parametrize(("window", "group_size"), [(1, 500), (7, 20_000), (9, 100)])
def test_matches_reference_on_small_vocabulary(spark, window, group_size):
    rng = random.Random(window)
    vocabulary = ["a", "prefix--Xsuffix--", "prefix--Ysuffix--"]
    rows = [
        (doc_id, " ".join(rng.choices(vocabulary, k=rng.randrange(90))))
        for doc_id in range(80)
    ]
    actual = remove_repeated_passages(
        create_texts_df(spark, rows), window=window, group_size=group_size
    ).collect()
    assert_matches_reference(actual, rows, window)


@pytest.mark.usefixtures("without_broadcasts")
def test_matches_reference_on_shared_passage_and_edge_cases(spark):
    rng = random.Random(15)
    long_text = random_text(rng, 60_000)
    short_text = random_text(rng, 50)
    rows = make_shared_passage_rows() + [
        (300, None),
        (301, ""),
        (302, " \n"),
        (None, short_text),
        (303, f"{short_text} {short_text}"),
        (303, f"é {short_text}"),
        (None, f"b {short_text}"),
        (304, long_text),
        (305, long_text[90_000:92_000].replace(" ", "\t\r\n")),
        (306, "la " * 60),
        (307, "la " * 49),
        *[(308, "la " * 80)] * 20,
    ]
    actual = remove_repeated_passages(
        with_clashing_columns(create_texts_df(spark, rows)), group_size=80
    ).collect()
    assert_clashing_columns_preserved(actual)
    assert_matches_reference(actual, rows, 50)
    assert [row.text for row in actual if row.doc_id == 300] == [None]


def test_group_size_is_bounded_with_skewed_prefix(spark):
    texts = select_keyed_texts(
        create_texts_df(spark, make_shared_passage_rows()), "doc_id", "text"
    ).withColumn("text", to_utf8_bytes("text"))
    with workspace(spark, "test") as work:
        group_sizes = partition_segments(work, texts, 50, 24).groupBy("group").count()
        assert 0 < group_sizes.agg(F.max("count")).first()[0] < 60


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [
        (1, "a b c"),
        (2, " x\n\na  b c \ty\r\n"),
        (3, "z \n a b c\n"),
        (4, " a b c "),
    ]
    actual = remove_repeated_passages(create_texts_df(spark, rows), window=3).select(
        "text", "repeats"
    )
    assert to_multiset(actual) == to_multiset(
        [("a b c", []), (" x\n\ny\r\n", [(1, 4)]), ("z", [(1, 4)]), ("", [(0, 3)])]
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(create_texts_df(spark, [])).collect() == []
