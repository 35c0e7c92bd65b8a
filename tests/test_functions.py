"""Test column expressions against hand-computed values and Python's standard parsers."""

import csv
import io
import posixpath
from datetime import date

import pytest
from pyspark.sql.functions import col

from tests.support import session_conf
from tillhouse.functions import casts, text


def evaluate(spark, function, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function(col("value"))).collect()]


def assert_outputs(spark, function, cases, data_type="string"):
    assert dict(zip(cases, evaluate(spark, function, cases, data_type))) == cases


@pytest.fixture(
    params=[("true", "UTC"), ("false", "Pacific/Kiritimati")], ids=["ansi", "legacy"]
)
def any_session(spark, request):
    with session_conf(
        spark,
        dict(
            zip(["spark.sql.ansi.enabled", "spark.sql.session.timeZone"], request.param)
        ),
    ):
        yield spark


def test_text_to_date(any_session):
    april_fifth = [
        "2023-04-05",
        "2023-4-5",
        " 2023-04-05\t",
        "2023-04-05 99:99",
        "2023-04-05T23:59:59-11:00",
        "2023-4-5T",
    ]
    invalid = [
        None,
        "",
        "soon",
        "2023-02-29",
        "2023-00",
        "2023-04 x",
        "2023-04-",
        "2023-04-005",
        "5/4/2023",
    ]
    accepted_by_spark_cast = [
        "+2023-04-05",
        "12023-04-05",
        "\x002023-04-05",
        "0000-01-01",
    ]
    cases = {
        "2023": date(2023, 1, 1),
        "2023-4 ": date(2023, 4, 1),
        "2024-02-29": date(2024, 2, 29),
    }
    cases |= dict.fromkeys(april_fifth, date(2023, 4, 5)) | dict.fromkeys(
        invalid + accepted_by_spark_cast
    )
    assert_outputs(any_session, casts.text_to_date, cases)


def test_text_to_int(any_session):
    cases = {
        " 4 ": 4,
        "+6": 6,
        "08": 8,
        "3.": 3,
        "11.5": 11,
        "-0.5": 0,
        "0" * 40 + "7": 7,
        "-2147483648.9": -(2**31),
    }
    cases |= dict.fromkeys(
        [None, "", ".5", "1e1", "5,0", "７", "2147483648", "4 4", "\xa04", "--1"]
    )
    assert_outputs(any_session, casts.text_to_int, cases)


def test_text_to_number(any_session):
    cases = {"12": 12.0, "-1.5": -1.5, "1e2": 100.0, ".5": 0.5}
    assert_outputs(
        any_session,
        casts.text_to_number,
        cases | dict.fromkeys([None, "", "void", "NaN", "Infinity", "1d"]),
    )


def test_number_to_int_truncates_toward_zero_and_returns_null_on_overflow(any_session):
    double_cases = {
        11.9: 11,
        -11.9: -11,
        2**31 - 0.5: 2**31 - 1,
        -(2**31) - 0.5: -(2**31),
        2.0**31: None,
        1e300: None,
    }
    assert_outputs(any_session, casts.number_to_int, double_cases, "double")
    long_cases = {
        2**31 - 1: 2**31 - 1,
        -(2**31): -(2**31),
        2**31: None,
        -(2**31) - 1: None,
        None: None,
    }
    assert_outputs(any_session, casts.number_to_int, long_cases, "long")


def test_file_extension_matches_python_splitext(spark):
    paths = [
        "a.csv",
        "a.b/c",
        "a/b.json.tmp",
        "a/.hidden",
        "a/..x",
        "a/.x.y",
        "a/b.",
        "a/b..c",
        "a/b.JSON",
        "a/",
    ]
    assert_outputs(
        spark,
        text.file_extension,
        {path: posixpath.splitext(path)[1][1:] for path in paths},
    )


def test_parent_folders(spark):
    assert_outputs(
        spark,
        text.parent_folders,
        {"a.csv": [], "a/b/c.csv": ["a", "a/b"], "/a//b": ["", "/a", "/a/"]},
    )
