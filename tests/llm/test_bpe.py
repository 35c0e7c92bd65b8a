"""Test BPE encoding and decoding against the tokenizers library. Edge-case texts are synthetic."""

import os
import random
import struct
from hashlib import sha256

import pytest
from tokenizers import Tokenizer

from tests.llm.support import table_rows, create_texts_df, with_clashing_columns
from tests.support import to_multiset, final_plan
from tillhouse.llm import bpe
from tillhouse.llm.datasets import VOCABULARY_FILE, load_default_vocabulary
from tillhouse.llm.queries import bpe_round_trip

TEXT_FRAGMENTS = [
    *" \t\n\r\x00\x1c\x85\xa0'sdé9½!=東🧺",
    "  ",
    "'ll",
    "'S",
    "the",
    "aaa",
    "<|endoftext|>",
    "<|endoftext",
    chr(0x301),
    chr(0x2028),
    chr(0xFEFF),
    chr(0x88F),
    chr(0x323B0),
]


@pytest.fixture(scope="module")
def vocabulary():
    return load_default_vocabulary()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def test_query_matches_reference_tokenizer_and_encodes_once(spark, small_dir, library):
    def build_expected_row(doc_id, text):
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False).encode()
        return (
            doc_id,
            len(ids),
            sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(),
            sha256(decoded).hexdigest(),
        )

    result_df = bpe_round_trip(spark, small_dir)
    assert to_multiset(result_df) == to_multiset(
        build_expected_row(*row)
        for row in table_rows(small_dir, "documents", "doc_id", "text")
    )
    plan = final_plan(result_df)
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_edge_case_texts_match_reference_tokenizer_and_round_trip(
    spark, vocabulary, library
):
    rng = random.Random(7)
    texts = ["".join(rng.choices(TEXT_FRAGMENTS, k=30)) for _ in range(1500)]
    texts += [
        "".join(
            chr(rng.randrange(0xE000, 0x34000)) + chr(rng.randrange(0xD800))
            for _ in range(5000)
        )
    ]
    texts += [char * length for char in "a= " for length in range(130)]
    texts += [None, "".join(rng.choices("abcdé", k=30_000)), "long text " * 150_000]
    df = with_clashing_columns(create_texts_df(spark, [(None, text) for text in texts]))
    encoded_df = df.select("text", bpe.encode("text", vocabulary).alias("ids"))
    actual = encoded_df.withColumn("decoded", bpe.decode("ids", vocabulary)).collect()
    assert len(actual) == len(texts)
    for text, ids, decoded in actual:
        assert (ids, decoded) == (
            library.encode(text or "", add_special_tokens=False).ids,
            text or "",
        )


def test_decoding_invalid_utf8_and_unknown_ids_matches_reference_tokenizer(
    spark, vocabulary, library
):
    rng = random.Random(8)
    id_lists = [
        [rng.choice([rng.randrange(256), rng.randrange(51_000)]) for _ in range(9)]
        for _ in range(300)
    ]
    df = spark.createDataFrame(
        [(ids,) for ids in [*id_lists, None, [], [None, -1, 64]]], "ids array<long>"
    ).coalesce(1)
    actual = [row[0] for row in df.select(bpe.decode("ids", vocabulary)).collect()]
    assert actual == [
        *library.decode_batch(id_lists, skip_special_tokens=False),
        "",
        "",
        "a",
    ]


def test_batched_merges_match_individual_merges(vocabulary):
    rng = random.Random(9)
    pretokens = [
        "".join(rng.choices("aeth ", k=rng.randrange(40))).encode() for _ in range(600)
    ]
    ids, counts = vocabulary.merges.encode(pretokens)
    individual_ids = [
        vocabulary.merges.encode([pretoken])[0].tolist() for pretoken in pretokens
    ]
    assert (ids.tolist(), counts.tolist()) == (
        sum(individual_ids, []),
        [*map(len, individual_ids)],
    )


def test_empty_input(spark, vocabulary):
    assert (
        create_texts_df(spark, [])
        .select(bpe.decode(bpe.encode("text", vocabulary), vocabulary))
        .collect()
        == []
    )


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        bpe.Vocabulary.load(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
