"""Test SimHash grouping against brute-force pairwise comparison. The texts are synthetic."""

import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.support import (
    assert_clashing_columns_preserved,
    brute_force_components,
    random_text,
    table_rows,
    create_texts_df,
    with_clashing_columns,
)
from tests.support import to_multiset
from tillhouse.llm import link_groups
from tillhouse.llm.frames import workspace
from tillhouse.llm.gray_index import GrayIndex, gray_rank
from tillhouse.llm.hamming_join import find_near_duplicate_edges
from tillhouse.llm.queries import simhash_groups
from tillhouse.llm.simhash import drop_near_duplicates, near_duplicate_groups


def reference_fingerprint(text):
    tokens = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [
            " ".join(tokens[start : start + 3])
            for start in range(max(len(tokens) - 2, 1))
        ]
        if tokens
        else []
    )
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def are_near(left, right):
    return (left ^ right).bit_count() <= 2


def reference_groups(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    roots = brute_force_components(fingerprints, are_near)
    root_id_pairs = [
        (root, doc_id) for root, (doc_id, _) in zip(roots, rows) if doc_id is not None
    ]
    min_id_by_root = dict(sorted(root_id_pairs, reverse=True))
    return [
        (doc_id, fingerprint, min_id_by_root.get(root))
        for (doc_id, _), fingerprint, root in zip(rows, fingerprints, roots)
    ]


def make_chained_fingerprints(count):
    """Generate fingerprints by random walks of 1-3 bit flips, producing long chains, near misses and dense clusters."""
    rng = random.Random(1)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 3)))
        fingerprints.append(
            rng.choice(fingerprints[-5:]) ^ flip_mask
            if rng.random() < 0.95
            else rng.getrandbits(64)
        )
    return np.array(sorted(set(fingerprints)), np.uint64)


def make_edge_case_rows():
    rng = random.Random(2)
    long_text = random_text(rng, 20_000)
    short_text = random_text(rng, 40)
    return [
        (1, None),
        (2, ""),
        (3, " \t\x0b\n"),
        (4, "One"),
        (5, "one"),
        (6, "two\twords"),
        (7, "ÉTÉ"),
        (8, "été"),
        (9, long_text),
        (10, long_text.upper() + " end"),
        (None, short_text),
        (11, short_text),
        (11, short_text),
        (11, "same id, other text"),
        (None, "no id at all"),
        (-5, "nul\x00 and\xa0no break"),
    ]


@pytest.mark.parametrize("distance", [0, 2, 5])
def test_gray_index_matches_brute_force_hamming_search(distance):
    codes = make_chained_fingerprints(1500)
    codes = codes[np.argsort(gray_rank(codes))]
    actual = sorted(
        pair
        for batch in GrayIndex(codes).search(codes, distance)
        for pair in zip(*batch)
    )
    assert actual == list(
        zip(*np.nonzero(np.bitwise_count(codes[:, None] ^ codes) <= distance))
    )


def test_adjacent_gray_codes_differ_by_one_bit():
    codes = np.argsort(gray_rank(np.arange(256, dtype=np.uint64)))
    assert set(np.bitwise_count(codes[1:] ^ codes[:-1])) == {1}


def test_edges_preserve_connectivity_across_ranges(spark):
    codes = make_chained_fingerprints(700)
    signed_codes = codes.view(np.int64).tolist()
    rows = find_near_duplicate_edges(
        spark.createDataFrame([(code,) for code in signed_codes], "fingerprint long"),
        23,
        2,
    ).collect()
    assert all(are_near(row.left % 2**64, row.right % 2**64) for row in rows)
    edges = set(map(tuple, rows))
    actual = brute_force_components(
        signed_codes, lambda *edge: edge in edges or edge[::-1] in edges
    )
    assert actual == brute_force_components(codes.tolist(), are_near)


def test_components_merge_across_contracted_edge_batches(spark, monkeypatch):
    monkeypatch.setattr(link_groups, "LINKS_AT_ONCE", 40)
    rng = random.Random(18)
    edges = {(rng.randrange(200), rng.randrange(200)) for _ in range(150)}
    with workspace(spark, "test") as work:
        actual = link_groups.find_component_roots(
            work, spark.createDataFrame([*edges], "one long, other long").repartition(6)
        )
    expected_roots = brute_force_components(
        range(200), lambda *edge: edge in edges or edge[::-1] in edges
    )
    assert to_multiset(actual) == to_multiset(
        (node, root) for node, root in enumerate(expected_roots) if node != root
    )


def test_query_matches_brute_force(spark, small_dir):
    expected = reference_groups(table_rows(small_dir, "documents", "doc_id", "text"))
    assert any(doc_id != component for doc_id, _, component in expected)
    assert to_multiset(simhash_groups(spark, small_dir)) == to_multiset(
        (doc_id, f"{fingerprint:016x}", component)
        for doc_id, fingerprint, component in expected
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_groups_match_reference_on_edge_cases(spark):
    actual = near_duplicate_groups(
        with_clashing_columns(create_texts_df(spark, make_edge_case_rows())),
        range_size=3,
    ).collect()
    assert to_multiset(
        (doc_id, fingerprint % 2**64, component)
        for doc_id, fingerprint, component in actual
    ) == to_multiset(reference_groups(make_edge_case_rows()))


def test_deduplication_keeps_one_row_per_group(spark):
    deduplicated = drop_near_duplicates(
        with_clashing_columns(create_texts_df(spark, make_edge_case_rows()))
    ).collect()
    assert_clashing_columns_preserved(deduplicated)
    assert to_multiset([row.doc_id] for row in deduplicated) == to_multiset(
        [doc_id] for doc_id in (1, 4, 6, 7, 8, 9, 11, 11, None, -5)
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(create_texts_df(spark, [])).collect() == []
