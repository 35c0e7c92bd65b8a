"""Test line deduplication against a brute-force all-pairs reference. Texts and their typos are synthetic."""

import random
from functools import cache
from itertools import combinations
from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, udf, xxhash64

from tests.llm.support import (
    assert_clashing_columns_preserved,
    brute_force_components,
    random_text,
    table_rows,
    create_texts_df,
    with_clashing_columns,
)
from tests.support import to_multiset, session_conf
from tillhouse.llm import edit_distance, frames, line_bands, line_links, pigeonhole
from tillhouse.llm.edit_distance import batch_within_edits, within_edits
from tillhouse.llm.frames import workspace
from tillhouse.llm.line_dedup import normalise_lines, remove_repeated_lines
from tillhouse.llm.link_groups import find_component_roots
from tillhouse.llm.queries import line_dedup


def plain_distance(left, right):
    previous = list(range(len(right) + 1))
    for row, left_char in enumerate(left, 1):
        current = [row]
        for column, right_char in enumerate(right):
            current.append(
                min(
                    previous[column] + (left_char != right_char),
                    previous[column + 1] + 1,
                    current[-1] + 1,
                )
            )
        previous = current
    return previous[-1]


@cache
def letter_counts(line):
    return np.bincount([ord(char) % 128 for char in line], minlength=128)


def are_linked(left, right):
    """Match lines on edit similarity only. An edit changes length by at most 1 and character counts by at most 2."""
    max_edits = max(len(left), len(right)) // 5
    if (
        abs(len(left) - len(right)) > max_edits
        or np.abs(letter_counts(left) - letter_counts(right)).sum() > 2 * max_edits
    ):
        return False
    return within_edits(left, right, max_edits)


def reference_dedup(rows):
    """Return the expected rows and the number of lines removed by fuzzy matching only. Assumes unique IDs."""
    normalised = {
        line: normalise_lines([line.encode()])[0]
        for _, text in rows
        for line in text.split("\n")
    }
    distinct_lines = sorted(set(normalised.values()) - {b""})
    roots = dict(
        zip(
            distinct_lines,
            brute_force_components(
                [line.decode() for line in distinct_lines], are_linked
            ),
        )
    )
    seen_roots, result = set(), []
    for doc_id, text in sorted(rows):
        lines, retained_lines = text.split("\n"), []
        for line in lines:
            if not normalised[line] or roots[normalised[line]] not in seen_roots:
                retained_lines.append(line)
                seen_roots.add(roots.get(normalised[line]))
        result.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return result, len(distinct_lines) - len(set(roots.values()))


def make_near_duplicate_rows():
    """Build rows from cumulative edits of three base lines, plus lines with shared n-grams at different positions."""
    rng = random.Random(10)
    lines = [random_text(rng, 150) for _ in range(3)]
    for _ in range(240):
        line = rng.choice(lines)
        position = rng.randrange(700)
        lines.append(line[:position] + rng.choice("xyzé") + line[position + 1 :])
    lines += [
        " ".join(["aa"] * count + ["bb"] * (90 - count))
        for count in [*range(2, 60, 3), *range(78, 88)]
    ]
    rng.shuffle(lines)
    return [
        (start, "\n".join(lines[start : start + 4]))
        for start in range(0, len(lines), 4)
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.text("abé", max_size=70),
    st.text("abé", max_size=70),
    st.text("abcd", max_size=30),
    st.integers(1, 80),
)
def test_within_edits_matches_reference_distance(
    left, right, shared, columns_per_block
):
    left = left + shared + left[:3]
    right = shared[:5] + right + shared
    distance = plain_distance(left, right)
    with patch.object(edit_distance, "COLUMNS_AT_ONCE", columns_per_block):
        assert within_edits(left, right, distance) and not within_edits(
            left, right, distance - 1
        )


def test_batch_within_edits_matches_reference_distance():
    rng = random.Random(18)
    lefts = ["".join(rng.choices("ab é語", k=rng.randrange(190))) for _ in range(300)]
    rights = [
        "".join(rng.choice([char] * 9 + ["", "c", char + "a"]) for char in left)
        for left in lefts
    ]
    distances = np.array([*map(plain_distance, lefts, rights)])
    assert (
        batch_within_edits(lefts, rights, distances).all()
        and not batch_within_edits(lefts, rights, distances - 1).any()
    )


def test_batch_within_edits_handles_scattered_edits_without_scalar_fallback():
    rng = random.Random(24)
    alphabets = ["ab", "abcdefg \0", "aé語😀 "] * 40
    lefts = [
        "".join(rng.choices(alphabet, k=rng.randrange(150))) for alphabet in alphabets
    ]
    rights = [
        "".join(rng.choice([char] * 6 + ["", "c", char + "a"]) for char in left)
        for left in lefts
    ]
    rights = [
        rng.choice([right, right[20:] + "z" * 9, "z" * 20 + right[:-9], right[::-1]])
        for right in rights
    ]
    distances = np.array([*map(plain_distance, lefts, rights)])
    with patch.object(edit_distance, "within_edits", side_effect=AssertionError):
        for margin in (-9, -2, -1, 0, 1, 40):
            assert (
                batch_within_edits(lefts, rights, distances + margin) == (margin >= 0)
            ).all()


def test_single_short_edited_span_skips_alignment():
    line = random_text(random.Random(21), 200)
    variants = [
        line[:position] + "###" + line[position + 2 :] for position in range(0, 600, 10)
    ]
    with patch.object(edit_distance, "within_edits", side_effect=AssertionError):
        assert batch_within_edits([line] * 60, variants, np.full(60, 3)).all()
    assert not batch_within_edits([line] * 60, variants, np.full(60, 2)).any()


def test_distinguishes_long_lines_with_same_small_vocabulary():
    rng = random.Random(17)
    left, right = (
        " ".join(rng.choices(["alpha", "beta", "gamma", "omicron"], k=20_000))
        for _ in range(2)
    )
    assert not within_edits(left, right, len(left) // 5)
    assert within_edits(left, left[:9000] + "x" * 300 + left[9000:], 300)


def test_normalisation():
    texts = [" Hello,  WORLD!\r\n--\n", "«Straße» ＡＢ—c"]
    assert normalise_lines([text.encode() for text in texts]) == [
        b"hello world",
        b"",
        b"",
        b"strasse ab c",
    ]


def test_normalisation_is_independent_of_next_line_unicode_script():
    for code_point in range(128, 256):
        line = f"A{chr(code_point)}b É{chr(code_point)}"
        assert (
            normalise_lines([line.encode()])
            == normalise_lines([f"{line}\n語".encode()])[:1]
        )


@pytest.mark.parametrize("least_bits", [1, 20, 40])
def test_three_bit_flips_leave_at_least_one_block_unchanged(least_bits):
    rng = random.Random(11)
    masks = pigeonhole.block_masks(3, least_bits)
    assert min(mask.bit_count() for mask in masks) >= least_bits
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 3))
        assert any(not mask & flipped_bits for mask in masks)


@pytest.mark.parametrize(
    ("buffered", "longest_run"), [(10_000, 32), (20, 3)], ids=["roomy", "crowded"]
)
def test_similar_fingerprints_share_a_candidate_set(
    spark, monkeypatch, buffered, longest_run
):
    monkeypatch.setattr(pigeonhole, "BUFFERED_FINGERPRINTS", buffered)
    monkeypatch.setattr(pigeonhole, "LONGEST_RUN", longest_run)
    rng = random.Random(12)
    isolated = {rng.getrandbits(63) for _ in range(200)}
    fingerprints = isolated | {
        sum(1 << bit for bit in rng.sample(range(63), rng.randrange(5)))
        for _ in range(400)
    }
    df = spark.createDataFrame(
        [(fingerprint,) for fingerprint in fingerprints], "fingerprint long"
    )
    set_ids = {fingerprint: set() for fingerprint in fingerprints}
    with session_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "16"}):
        for fingerprint, set_id in pigeonhole.find_hamming_candidates(
            df, 10**7, 3
        ).collect():
            set_ids[fingerprint].add(set_id)
    assert not any(set_ids[fingerprint] for fingerprint in isolated)
    similar_pairs = [
        (left, right)
        for left, right in combinations(fingerprints, 2)
        if (left ^ right).bit_count() <= 3
    ]
    assert similar_pairs and all(
        set_ids[left] & set_ids[right] for left, right in similar_pairs
    )


def test_query_matches_brute_force(spark, small_dir):
    expected, _ = reference_dedup(table_rows(small_dir, "documents", "doc_id", "text"))
    assert to_multiset(line_dedup(spark, small_dir)) == to_multiset(expected)


@pytest.mark.parametrize("chunk_bytes", [4 << 20, 5000], ids=["whole", "in chunks"])
def test_near_duplicate_removal_matches_brute_force(spark, monkeypatch, chunk_bytes):
    monkeypatch.setattr(line_links, "CHUNK_BYTES", chunk_bytes)
    expected, fuzzy_removals = reference_dedup(make_near_duplicate_rows())
    assert 100 < fuzzy_removals < 265
    assert to_multiset(
        remove_repeated_lines(create_texts_df(spark, make_near_duplicate_rows()))
    ) == to_multiset(expected)


def test_dedup_matches_brute_force_across_line_lengths(spark):
    rng, lines = random.Random(19), []
    for length in [6, 11, 13, 22, 26, 45, 50, 90, 100, 300, 1500] * 3:
        typo_base, trim_base, rewrite_base, mismatch_base = (
            random_text(rng, length)[: length - 1] + "s" for _ in range(4)
        )
        position = rng.randrange(length)
        max_edits = length // 5
        lines += [
            typo_base,
            typo_base[:position] + "é" + typo_base[position + 1 :],
            trim_base,
            trim_base[max_edits:],
        ]
        lines += [
            rewrite_base,
            rewrite_base[:-max_edits] + "0" * max_edits,
            mismatch_base,
            mismatch_base[: -max_edits - 1] + "0" * (max_edits + 1),
        ]
    rows = list(enumerate(lines))
    expected, fuzzy_removals = reference_dedup(rows)
    assert 90 <= fuzzy_removals <= 99
    assert to_multiset(
        remove_repeated_lines(create_texts_df(spark, rows))
    ) == to_multiset(expected)


@pytest.mark.parametrize("chunk_bytes", [4 << 20, 3000], ids=["whole", "in chunks"])
def test_links_similar_lines_that_do_not_match_set_representative(
    spark, monkeypatch, chunk_bytes
):
    monkeypatch.setattr(line_links, "CHUNK_BYTES", chunk_bytes)
    rng = random.Random(20)
    originals = [random_text(rng, 20) for _ in range(8)]
    texts = originals + [f"{line} x" for line in originals]
    lines_df = spark.createDataFrame(
        list(enumerate(texts)), "node long, line string"
    ).coalesce(1)
    with workspace(spark, "lines") as ws:
        edges_df = line_links.find_verified_edges(
            ws, lines_df.selectExpr("0L AS family", "node"), lines_df, 0.8
        )
        assert to_multiset(
            find_component_roots(ws, edges_df).select("node", "root")
        ) == to_multiset((node + 8, node) for node in range(8))


def test_false_positive_candidates_do_not_trigger_repair_pass(spark):
    rng = random.Random(22)
    texts = [random_text(rng, 20) for _ in range(40)]
    lines_df = spark.createDataFrame(
        list(enumerate([*texts, f"{texts[7]} x"])), "node long, line string"
    )
    candidate_sets = [*combinations(range(40), 2), (3, 7, 40)]
    rows = [
        (set_id, node) for set_id, nodes in enumerate(candidate_sets) for node in nodes
    ]
    members_df = spark.createDataFrame(rows, "family long, node long")
    with workspace(spark, "lines") as ws, patch.object(
        line_links, "_repair_tiles", side_effect=AssertionError
    ):
        assert to_multiset(
            line_links.find_verified_edges(ws, members_df, lines_df, 0.8)
        ) == to_multiset([(40, 7)])


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize(
    "chunk_bytes", [4 << 20, 12_000], ids=["whole", "some in chunks"]
)
def test_overlapping_candidate_sets_only_link_pairs_within_a_set(
    spark, monkeypatch, chunk_bytes
):
    monkeypatch.setattr(line_links, "CHUNK_BYTES", chunk_bytes)
    rng = random.Random(23)
    texts = [random_text(rng, 8) for _ in range(25)]
    for _ in range(125):
        line = rng.choice(texts)
        position = rng.randrange(30)
        texts.append(line[:position] + random_text(rng, 1) + line[position + 4 :])
    candidate_sets = [
        rng.sample(range(150), size) for size in [2, 3, 5, 9] * 15 + [30, 45]
    ]
    candidate_pairs = {
        frozenset(pair) for nodes in candidate_sets for pair in combinations(nodes, 2)
    }

    def has_edge(left, right):
        return {left, right} in candidate_pairs and are_linked(
            texts[left], texts[right]
        )

    expected = [
        (node, root)
        for node, root in enumerate(brute_force_components(list(range(150)), has_edge))
        if node != root
    ]
    lines_df = spark.createDataFrame(list(enumerate(texts)), "node long, line string")
    rows = [
        (set_id, node) for set_id, nodes in enumerate(candidate_sets) for node in nodes
    ]
    with workspace(spark, "lines") as ws:
        edges_df = line_links.find_verified_edges(
            ws, spark.createDataFrame(rows, "family long, node long"), lines_df, 0.8
        )
        assert len(expected) > 10 and to_multiset(
            find_component_roots(ws, edges_df).select("node", "root")
        ) == to_multiset(expected)


@pytest.mark.usefixtures("without_broadcasts")
def test_oversized_candidate_set_is_verified_without_rescanning_lines(
    spark, monkeypatch
):
    monkeypatch.setattr(line_links, "CHUNK_BYTES", 3000)
    rng = random.Random(27)
    read_count = spark.sparkContext.accumulator(0)
    texts = [random_text(rng, 20) for _ in range(40)]
    texts[5] = f"{texts[2]} x"

    @udf("string")
    def read_and_count(node):
        read_count.add(1)
        return texts[node]

    lines_df = spark.range(len(texts)).select(
        col("id").alias("node"), read_and_count("id").alias("line")
    )
    members_df = spark.range(6).selectExpr("0L AS family", "id AS node")
    with workspace(spark, "lines") as ws:
        assert set(
            map(
                tuple,
                line_links.find_verified_edges(ws, members_df, lines_df, 0.8).collect(),
            )
        ) == {(5, 2)}
    assert read_count.value == len(texts)


def test_peak_storage_is_bounded_for_lines_in_many_candidate_sets(spark, monkeypatch):
    monkeypatch.setattr(line_links, "COPIES_IN_ANY_TURN", 10)
    rng = random.Random(28)
    row_counts = {}
    stored_totals = []
    original_write = frames.write_and_read
    texts = [
        f"{line}{suffix}"
        for line in [random_text(rng, 20) for _ in range(60)]
        for suffix in ("", " x")
    ]
    rows = [
        (first_node, node)
        for first_node in range(118)
        for node in range(first_node, first_node + 3)
    ]

    def write_and_track(df, path):
        written_df = original_write(df, path)
        if "line" in written_df.columns:
            row_counts[Path(urlparse(path).path)] = written_df.count()
            stored_totals.append(
                sum(
                    count
                    for directory, count in row_counts.items()
                    if directory.exists()
                )
            )
        return written_df

    monkeypatch.setattr(frames, "write_and_read", write_and_track)
    lines_df = spark.createDataFrame(list(enumerate(texts)), "node long, line string")
    with workspace(spark, "lines") as ws:
        edges_df = line_links.find_verified_edges(
            ws, spark.createDataFrame(rows, "family long, node long"), lines_df, 0.8
        )
        assert set(map(tuple, edges_df.collect())) == {
            (node + 1, node) for node in range(0, 120, 2)
        }
    assert sum(row_counts.values()) == len(rows) and 0 < max(stored_totals) < 1.5 * len(
        texts
    )


def test_fingerprints_are_shuffled_in_packed_batches(spark, monkeypatch):
    input_df = spark.range(0, 20_000, 1, 4).select(xxhash64("id").alias("fingerprint"))
    observation = Observation()
    original_repartition = type(input_df).repartition
    monkeypatch.setattr(
        type(input_df),
        "repartition",
        lambda df, *keys: original_repartition(
            df.observe(observation, F.count("*")), *keys
        ),
    )
    input_df = input_df.union(spark.createDataFrame([(8,), (15,)], input_df.schema))
    assert set(
        map(tuple, pigeonhole.find_hamming_candidates(input_df, 20_002, 3).collect())
    ) == {(8, 8), (15, 8)}
    assert 0 < sum(observation.get.values()) < 1000


def test_rebatching_never_splits_a_tile(monkeypatch):
    monkeypatch.setattr(line_links, "_TILE_BYTES_AT_ONCE", 100)
    group_ids = [1] * 3 + [2] * 20 + [3] * 9
    table = pa.table({"circle": group_ids, "tile": [0] * 28 + [1] * 4})
    chunks = list(line_links._iter_complete_tiles(iter(table.to_batches(5))))
    assert pa.concat_tables(chunks) == table and [*map(len, chunks)] == [3, 20, 5, 4]


def test_small_lsh_bucket_expands_to_length_compatible_pairs():
    entries = np.array(
        [(7, 1, 100), (7, 2, 105), (7, 3, 110), (7, 4, 111), (8, 5, 100)],
        line_bands._ENTRY_DTYPE,
    )
    candidate_sets = {}
    for row in line_bands._build_candidate_sets(entries, 0.8).to_pylist():
        candidate_sets.setdefault(row["family"], []).append(row["digest"])
    assert sorted(map(sorted, candidate_sets.values())) == [
        [1, 2],
        [2, 3],
        [2, 4],
        [3, 4],
    ]


@pytest.mark.usefixtures("without_broadcasts")
def test_edge_case_rows(spark):
    long_line = random_text(random.Random(13), 60_000)
    rows = [
        (None, "Menu\nonly here"),
        (1, None),
        (2, ""),
        (3, "MENU!\r\n\n}\nmenu\nx"),
        (3, "MENU!\r\n\n}\nmenu\nx"),
        (4, "}\nmenu\ny\n"),
        (5, "menu"),
        (5, "z"),
        (6, long_line),
        (7, f"{long_line[:5000]}?q{long_line[5000:]}\nlast"),
    ]
    actual = remove_repeated_lines(
        with_clashing_columns(create_texts_df(spark, rows))
    ).collect()
    assert_clashing_columns_preserved(actual)
    assert to_multiset(
        (*row[:2], row.n_lines, row.n_removed) for row in actual
    ) == to_multiset(
        [
            (None, "only here", 2, 1),
            (1, None, 0, 0),
            (2, "", 1, 0),
            *[(3, "MENU!\r\n\n}\nx", 5, 1)] * 2,
            (4, "}\ny\n", 4, 1),
            (5, "", 1, 1),
            (5, "z", 1, 0),
            (6, long_line, 1, 0),
            (7, "last", 2, 1),
        ]
    )


def test_documents_are_scanned_once_for_line_extraction_and_once_for_rebuild(spark):
    rows = make_near_duplicate_rows()[:12]
    read_count = spark.sparkContext.accumulator(0)

    def count_reads(batches):
        for batch in batches:
            read_count.add(len(batch))
            yield batch

    docs = create_texts_df(spark, rows)
    assert to_multiset(
        remove_repeated_lines(docs.mapInArrow(count_reads, docs.schema))
    ) == to_multiset(reference_dedup(rows)[0])
    assert read_count.value == 2 * len(rows)


@pytest.mark.parametrize("batch_rows", ["1", "100"], ids=["apart", "together"])
def test_keeps_first_occurrence_regardless_of_batch_size(spark, batch_rows):
    rows = [
        (None, "menu\nend"),
        (9, "Menu\nfoot"),
        *[(4, "MENU\nfoot\nmenu")] * 2,
        (7, "end\n\nend"),
    ]
    expected = [
        (None, "", 2, 2),
        (9, "", 2, 2),
        *[(4, "MENU\nfoot", 3, 1)] * 2,
        (7, "end\n", 3, 1),
    ]
    with session_conf(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    ):
        assert to_multiset(
            remove_repeated_lines(create_texts_df(spark, rows).coalesce(1))
        ) == to_multiset(expected)


def test_band_entries_use_seven_bytes_and_are_independent_of_other_lines():
    rng = random.Random(25)
    band_configs = [config for lsh_pass in line_bands.LSH_PASSES for config in lsh_pass]
    lines = [
        "".join(rng.choices("abcdé語", k=length))
        for length in [1, 12, 20, 30, 60, 97, 98, 400, 70_000]
    ]

    def pack_entries(lines):
        (batch,) = line_bands.compute_band_entries(
            lines, np.arange(len(lines)), band_configs, 0.8, 1
        )
        return [batch[name][0].as_py() for name in ("keys", "offsets", "sizes")]

    per_line_keys = b"".join(pack_entries([line])[0] for line in lines)
    batch_buffers = pack_entries(lines)
    assert sorted(np.frombuffer(per_line_keys, np.uint32)) == sorted(
        np.frombuffer(batch_buffers[0], np.uint32)
    )
    assert sum(map(len, batch_buffers)) == 7 * len(per_line_keys) // 4


def test_batch_within_edits_is_exact_for_long_lines():
    rng = random.Random(26)
    for length in (600, 680, 720, 800, 1400):
        left = "".join(rng.choices("abcdefg ", k=length))
        right = "".join(rng.choice([char] * 5 + ["", "x", char + "y"]) for char in left)
        distance = plain_distance(left, right)
        assert batch_within_edits(
            [left] * 2, [right] * 2, np.array([distance - 1, distance])
        ).tolist() == [False, True]


def test_empty_input(spark):
    assert remove_repeated_lines(create_texts_df(spark, [])).collect() == []
