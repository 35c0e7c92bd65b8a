"""Test secret scanning against a Python regex reference. All credentials here are fake."""

import random
import re
from hashlib import sha256

import pytest

from tests.llm.support import table_rows, with_clashing_columns
from tests.support import to_multiset
from tillhouse.llm.queries import secret_scan
from tillhouse.llm.secret_scan import scan_secrets

DOC_SCHEMA = "doc_id long, source string, text string"
REFERENCE_DETECTORS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}
TEXT_FRAGMENTS = [
    "token",
    "PassWord",
    "api_key",
    "secret",
    "=",
    ":",
    " ",
    '"',
    "'",
    "AKIA",
    "Q7ZT4M9",
    "0a1b2c3d",
    "é",
    "🔑",
    "\n",
    "-",
]


def reference_scan(doc_id, text):
    spans = sorted(
        (match.start(), detector_index, match.end(), kind)
        for detector_index, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_DETECTORS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, end, kind in spans
    )
    return (
        doc_id,
        *(sum(span[3] == kind for span in spans) for kind in REFERENCE_DETECTORS),
        sha256(serialized_spans.encode()).hexdigest(),
    )


def assert_base_spans(spark, data_dir, required_kinds):
    actual = secret_scan(spark, data_dir).collect()
    expected = [
        reference_scan(*row)
        for row in table_rows(data_dir, "documents", "doc_id", "text")
    ]
    assert all(any(row[f"n_{kind}"] for row in actual) for kind in required_kinds)
    assert to_multiset(row[:5] for row in actual) == to_multiset(expected)
    for row in actual:
        base_spans = ",".join(
            span
            for span in row.spans.split(",")
            if span.partition(":")[0] in REFERENCE_DETECTORS
        )
        assert sha256(base_spans.encode()).hexdigest() == row.base_sha256


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    assert_base_spans(spark, sample_dir, ["assign", "hex"])


@pytest.mark.usefixtures("without_broadcasts")
def test_query_matches_reference_on_edge_cases(spark, tmp_path):
    rng = random.Random(6)
    texts = ["".join(rng.choices(TEXT_FRAGMENTS, k=300)) for _ in range(200)]
    texts += [
        None,
        "",
        "token=secret:q8w7e6r5t4y3",
        "🔑token=AKIAQ7ZT4M9Q7ZT4M9",
        "f" * 200_000,
    ]
    texts += ["é 0123456789abcdef " * 5000]
    rows = [(doc_id, None, text) for doc_id, text in enumerate(texts)]
    rows += [rows[0], (0, "other", texts[0]), (0, "a", texts[1]), (None, "a", texts[2])]
    spark.createDataFrame(rows, DOC_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_base_spans(spark, str(tmp_path), REFERENCE_DETECTORS)


def test_owner_count_distinguishes_examples_from_live_credentials(spark):
    shared_secret = "Zx81Qm27Lk93Vb45Np06Rt7y"
    private_secret = "Hj52Wd90Fs14Gc68Ka37Ue2i"
    forked_secret = "token=q8w7e6r5t4y3"
    rows = [
        (doc_id, f"owner{doc_id}", f"password=u1i2o3p4a5s6 {shared_secret}")
        for doc_id in range(3)
    ]
    rows += [
        (doc_id, "one", f"{private_secret} https://me:t9r8e7w6q5@host")
        for doc_id in range(10, 30)
    ]
    rows += [
        (doc_id, "one" if doc_id % 2 else None, forked_secret)
        for doc_id in range(30, 40)
    ]
    rows += [
        (40, "one", "secret: your_secret_here"),
        (41, "one", f"token={private_secret}x"),
    ] * 2
    spans_by_doc = dict(
        to_multiset(
            scan_secrets(with_clashing_columns(spark.createDataFrame(rows, DOC_SCHEMA)))
        ).keys()
    )
    assert spans_by_doc[0] == (("assign", 0, 21, "example", 3, 3),)
    assert spans_by_doc[10] == (
        ("opaque", 0, 24, "live", 20, 1),
        ("url", 36, 46, "live", 20, 1),
    )
    assert spans_by_doc[30] == (("assign", 0, 18, "example", 10, 2),)
    assert spans_by_doc[40] == (("assign", 0, 24, "placeholder", 1, 1),)
    assert spans_by_doc[41] == (("assign", 0, 31, "live", 1, 1),)


def test_assignment_span_includes_keyword_but_min_length_applies_to_value(spark):
    rows = [(1, "one", "🔑 Token : '0a1b2c3d4e5f6071' password=q8w7e6r5t4y")]
    (result,) = scan_secrets(spark.createDataFrame(rows, DOC_SCHEMA)).collect()
    assert [span[:3] for span in result.spans] == [("assign", 2, 27), ("hex", 11, 27)]


def test_empty_input_returns_no_rows(spark):
    assert scan_secrets(spark.createDataFrame([], DOC_SCHEMA)).collect() == []
