"""Small edge-case datasets for tests. All data, including the malformed lines, is synthetic."""

from __future__ import annotations

import json
import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_TEXT, _DAY = pa.string(), pa.date32()
_BASKET_TYPE = pa.list_(pa.struct({"price": pa.int64(), "product_id": _TEXT}))
_ARCHIVE_SCHEMA = {"path": _TEXT, "line_no": pa.int64(), "line": _TEXT}
_DATASET_SCHEMAS = {
    "receipts": {
        "customer_id": _TEXT,
        "basket": _BASKET_TYPE,
        "date_of_purchase": _TEXT,
        "d": _DAY,
    },
    "customers": {"customer_id": _TEXT, "loyalty_score": _TEXT, "d": _DAY},
    "products": {
        "product_id": _TEXT,
        "product_description": _TEXT,
        "product_category": _TEXT,
        "d": _DAY,
    },
    "receipt_files": _ARCHIVE_SCHEMA,
    "customer_files": _ARCHIVE_SCHEMA,
    "product_files": _ARCHIVE_SCHEMA,
}

CUSTOMER_IDS = [
    None,
    "",
    "c1",
    "C1 ",
    "Ｃ1",
    "🧺",
    *(f"C{number}" for number in range(1, 12)),
]
PRODUCT_IDS = [
    None,
    "",
    "p1",
    "P1 ",
    "Ｐ1",
    "🧺",
    *(f"P{number}" for number in range(1, 8)),
]
PRICES = [None, 0, -5, 120, 999, 2**31 - 1, 2**31, -(2**31), -(2**31) - 1, 2**63 - 1]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    " ",
    "unknown",
    "2023",
    "2023-4",
    "2023-04 x",
    "2023-04-",
    "2023-02-30",
    "2023-13-01",
    "0000-01-01",
    "1500-03-01",
    "2023-4-5T",
    "\t2023-04-05 1\n2 ",
    "2023-04-05\t10:00",
    "2023-04-05x",
    "+2023-04-05",
    "12023-04-05",
    "05/04/2023 10:00",
    "2023-04-05T23:59:59-11:00",
    "2000-01-01 00:00:00.000000",
    "２０２３-04-05",
    "\x002023-04-05",
]
SCORES = [
    None,
    "",
    "3",
    "7",
    " 4 ",
    "+6",
    "08",
    "3.",
    "11.5",
    "-0.5",
    ".5",
    "1e1",
    "5,0",
    "７",
    "99999999999",
    "9\n",
]
CATEGORIES = [None, "", "pantry", "Pantry", "pantry ", "cellar", "Ｚ", "🧺"]
DESCRIPTIONS = [
    None,
    "",
    " ",
    " padded\t",
    "a,b",
    'say "hi"',
    '"',
    '""',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "cr\rlf\r\n",
    "\r",
    "#hash",
    "null",
    "\\N",
    "nul\x00",
    "﻿bom",
    "crème 🧺",
    "long " * 3000,
]

EDGE_CASE_JSON_LINES = [
    "",
    "  \t",
    "\r",
    "}",
    "{",
    "null",
    "7",
    '"text"',
    "[]",
    '[{"customer_id":"C1"}]',
    "till offline",
    "\x01",
    "{}",
    ' { "customer_id" : "C1" } \r',
    '{"customer_id":"C1"} junk',
    '{"customer_id":"C1"}{"customer_id":"C2"}',
    '{"customer_id":"C1"},{"customer_id":"C2"}',
    '{"customer_id":"C1"}]}',
    "{'customer_id':'C1'}",
    '{"customer_id":"C1","basket":[{"price":3}',
    '{"price":3}],"date_of_purchase":"2023-04-01"}',
    '{"basket":[{"price":void}],"customer_id":"C1"}',
    '{"note":"bad \\q escape"}',
    '{"till":01}',
    '{"customer_id":"C1",\r"basket":[{"price":"12.9","product_id":"P\\u00e9"},null,{}]}',
    '{"basket":"none","customer_id":"C2"}',
    '{"basket":{"price":1},"customer_id":"C3"}',
    '{"basket":[]}',
    '{"basket":[{"price":1e2,"quantity":2.0},{"price":"NaN","quantity":"3"},{"price":"1d","quantity":4}]}',
    '{"basket":[{"price":2147483647.9,"quantity":9223372036854775808},{"price":-2147483648.9},{"price":true}]}',
    '{"basket":[{"price":-0.5,"Price":9,"date":"x","a.b":{"c":[[1,2.5],[]]},"gift":{}}]}',
    '{"payment":{"card":{"issuer":{"bank":{"code":[{"digits":[1,null]}]}}}},"coupon":null}',
    '{"mixed":{"inner":1}}',
    '{"mixed":[{"inner":1}]}',
]
EDGE_CASE_CSV_LINES = [
    "",
    "\r",
    " \t",
    "{id}",
    "{id};5",
    "{id},",
    "{id},,",
    "{id},,,",
    ",",
    ",,",
    '"",""',
    '"{id}","5"',
    '{id},"5,0"',
    '{id},"open, to the end',
    '{id},"a \\"b\\", c",pantry',
    '{id},"ends in \\\\",pantry',
    '{id},6" nail,pantry',
    '{id}, "not, quoted"',
    "{id}, 4 ",
    "{id},in\rside,pantry",
    "#{id},5",
    "{id},crème 🧺,pantry,own\r\r",
    '{id},"' + 'long, \\"text\\" ' * 4000 + '",pantry',
]


def write_datasets(output_dir: Path, **rows_by_dataset: list[tuple]) -> str:
    """Write all six datasets as Parquet files. Omitted datasets are written with no rows."""
    for name, columns in _DATASET_SCHEMAS.items():
        records = [dict(zip(columns, row)) for row in rows_by_dataset.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(columns)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _random_date(rng: random.Random) -> date:
    return date(2023, 3, 1) + timedelta(days=rng.randrange(0, 92, 3))


def _random_receipt(rng: random.Random) -> tuple:
    num_items = rng.randint(1, 14)
    items = [
        {"price": rng.choice(PRICES), "product_id": rng.choice(PRODUCT_IDS)}
        for _ in range(num_items)
    ]
    basket = rng.choice([None, [], [None], [None, *items], items, items, items])
    use_edge_case = rng.random() < 0.4
    timestamp = (
        rng.choice(EDGE_CASE_TIMESTAMPS)
        if use_edge_case
        else f"{_random_date(rng)} 1{rng.randrange(4)}:00:00"
    )
    return rng.choice(CUSTOMER_IDS), basket, timestamp


def _build_archive_rows(files: dict[str, list[str]], rng: random.Random) -> list[tuple]:
    rows = [
        (path, line_no, line)
        for path, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    return rng.sample(rows, len(rows))


def _generate_receipt_archive(rng: random.Random) -> list[tuple]:
    def generate_lines() -> list[str]:
        valid_lines = [
            json.dumps(dict(zip(_DATASET_SCHEMAS["receipts"], _random_receipt(rng))))
            for _ in range(25)
        ]
        return rng.sample(
            valid_lines + EDGE_CASE_JSON_LINES,
            len(valid_lines) + len(EDGE_CASE_JSON_LINES),
        )

    paths = [
        "t/d=2023-03-05/a.json",
        "t/d=2023-04-02/a.json",
        "t/d=2023-04-02/retry/a b+c%20[1]{é}.json",
        "t/d=2023-05-09/a.json",
        "t/d=2023-05-09/retry/a.json",
        "top.json",
        "t/d=2023-05-09/a.json.tmp",
        "t/manual/a.JSON",
        "t/json_export/tills.csv",
        "t/flags/READY",
        "t/flags/ends.",
        "t/_late/retry/.a.json",
        "t/d=2023-05-09/10:30.json",
    ]
    return _build_archive_rows(
        {
            **{path: generate_lines() for path in paths},
            "t/blank/a.json": [" "],
            "t/flags/..keep": [""],
        },
        rng,
    )


def _generate_csv_archive(
    headers: list[str], ids: list[str | None], rng: random.Random
) -> list[tuple]:
    files = {
        "f/blank.csv": ["", "\r"],
        "f/only_header.csv": [headers[0]],
        "f/old/a.csv.bak": [headers[0], "X,1"],
    }
    for month in ("04", "05"):
        for index, header in enumerate(headers):
            line_ending = rng.choice(["", "\r"])
            lines = [
                line.replace("{id}", rng.choice(ids) or f"N{month}")
                for line in EDGE_CASE_CSV_LINES
            ]
            lines = [*[""] * index, header, *lines, header]
            files[f"f/d=2023-{month}-0{index + 1}/a.csv"] = [
                line + line_ending for line in lines
            ]
    files["f/_late/10:30.csv"] = files["f/d=2023-04-01/a.csv"]
    files["f/marked.csv"] = [
        "\N{BYTE ORDER MARK}" + headers[0],
        *files["f/d=2023-04-01/a.csv"][4:9],
    ]
    return _build_archive_rows(files, rng)


def write_edge_case_datasets(output_dir: Path) -> str:
    rng = random.Random(11)
    receipts = [_random_receipt(rng) for _ in range(400)]
    long_basket = [{"price": 1, "product_id": f"P{number}"} for number in range(1, 90)]
    receipts += [("C1", rng.sample(long_basket, 45), "2023-04-05") for _ in range(8)]
    receipts += rng.choices(receipts, k=120)
    customer_headers = [
        "customer_id,loyalty_score",
        '"loyalty_score","customer_id"',
        "customer_id,Loyalty_Score",
    ]
    product_headers = [
        "product_id,product_description,product_category",
        "product_id,product_category,product_description",
        "product_id,product_description,product_category,brand",
        "product_id,brand",
        "product_id,Brand",
    ]
    return write_datasets(
        output_dir,
        receipts=[(*receipt, _random_date(rng)) for receipt in receipts],
        customers=[
            (
                rng.choice([*CUSTOMER_IDS[:-2], "idle"]),
                rng.choice(SCORES),
                _random_date(rng),
            )
            for _ in range(150)
        ],
        products=[
            (
                rng.choice(PRODUCT_IDS[:-1]),
                description,
                rng.choice(CATEGORIES),
                _random_date(rng),
            )
            for description in DESCRIPTIONS * 4
        ]
        + [(None, None, None, date(2023, 5, 2))],
        receipt_files=_generate_receipt_archive(rng),
        customer_files=_generate_csv_archive(customer_headers, CUSTOMER_IDS, rng),
        product_files=_generate_csv_archive(product_headers, PRODUCT_IDS, rng),
    )
