"""Readers and writers that round-trip data through Spark's built-in file formats.

Round trips are lossless with two exceptions: CSV reads empty strings back as null, and XML replaces invalid
characters with U+FFFD. Text-based formats store nested values as JSON and binary values as base64. The ``text``
format writes one line per row, with tab-separated, percent-escaped values.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    base64,
    coalesce,
    concat_ws,
    from_json,
    get,
    lit,
    nullif,
    regexp_replace,
    replace,
    split,
    to_json,
    unbase64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from tillhouse import storage
from tillhouse.functions.text import BYTE_ORDER_MARK, column

PLAIN_FORMATS = {
    "parquet": {"mergeSchema": "true"},
    "orc": {"mergeSchema": "true"},
    "json": {},
    "csv": {
        "header": "true",
        "escape": '"',
        "lineSep": "\n",
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    "xml": {"rowTag": "row", "ignoreSurroundingSpaces": "false"},
    "text": {"lineSep": "\n"},
}
_FLAT_FORMATS = ("csv", "xml", "text")
_NESTED_TYPES = (ArrayType, MapType, StructType)
_TEXT_ESCAPES = {
    "%": "%25",
    "\t": "%09",
    "\n": "%0A",
    "\r": "%0D",
    BYTE_ORDER_MARK: "%EF%BB%BF",
}
_TEXT_NULL = "%null"
_FORBIDDEN_IN_XML = r"[\x00-\x08\x0b\x0c\x0e-\x1f\x{fffe}\x{ffff}]"


def get_format_options(file_format: str) -> dict[str, str]:
    if file_format not in PLAIN_FORMATS:
        raise ValueError(
            f"unsupported format {file_format!r}; expected 'versioned' or one of {[*PLAIN_FORMATS]}"
        )
    return PLAIN_FORMATS[file_format]


def _replace_all(text: Column, replacements: Iterable[tuple[str, str]]) -> Column:
    return reduce(lambda acc, pair: replace(acc, *map(lit, pair)), replacements, text)


def _serialize_field(field: StructField, file_format: str) -> Column:
    value = column(field.name)
    if isinstance(field.dataType, BinaryType):
        return base64(value)
    if isinstance(field.dataType, _NESTED_TYPES):
        value = to_json(value)
    if file_format == "xml" and isinstance(
        field.dataType, (StringType, *_NESTED_TYPES)
    ):
        return regexp_replace(value, _FORBIDDEN_IN_XML, "\N{REPLACEMENT CHARACTER}")
    return value


def _to_flat_field(field: StructField) -> StructField:
    stored_as_string = isinstance(field.dataType, (BinaryType, *_NESTED_TYPES))
    return StructField(field.name, StringType() if stored_as_string else field.dataType)


def _deserialize_field(value: Column, field: StructField) -> Column:
    if isinstance(field.dataType, BinaryType):
        return unbase64(value)
    if isinstance(field.dataType, _NESTED_TYPES):
        return from_json(value, field.dataType)
    return value.cast(field.dataType)


def _encode_text_line(values: Iterable[Column]) -> Column:
    escaped_values = (
        _replace_all(value.cast("string"), _TEXT_ESCAPES.items()) for value in values
    )
    return concat_ws(
        "\t", *(coalesce(value, lit(_TEXT_NULL)) for value in escaped_values)
    )


def _decode_text_value(place: int) -> Column:
    replacements = [
        (escape, character) for character, escape in reversed(_TEXT_ESCAPES.items())
    ]
    return _replace_all(nullif(get("parts", place), lit(_TEXT_NULL)), replacements)


def create_plain_writer(df: DataFrame, file_format: str) -> DataFrameWriter:
    """Create a writer for ``df`` whose output round-trips through ``read_plain``."""
    options = get_format_options(file_format)
    if file_format in _FLAT_FORMATS:
        df = df.select(
            *(
                _serialize_field(field, file_format).alias(field.name)
                for field in df.schema
            )
        )
    if file_format == "text":
        df = df.select(_encode_text_line(map(column, df.columns)).alias("value"))
    writer = df.write.options(**options).format(file_format)
    # An unquoted null in a single-column CSV would be a blank line, which readers skip.
    return (
        writer.option("quoteAll", len(df.columns) == 1)
        if file_format == "csv"
        else writer
    )


def read_plain(
    spark: SparkSession,
    folders: Sequence[str],
    file_format: str,
    schema: StructType | None,
    **options: str,
) -> DataFrame:
    """Read files written with ``create_plain_writer``. If ``schema`` is None, infer it from all files."""
    paths = [*map(storage.escape_glob, folders)]
    options = get_format_options(file_format) | options
    if schema is None or file_format not in _FLAT_FORMATS:
        return spark.read.load(paths, file_format, schema, **options)
    if file_format == "text":
        df = spark.read.load(paths, "text", "value string", **options).select(
            split("value", "\t").alias("parts")
        )
        values = map(_decode_text_value, range(len(schema)))
    else:
        df = spark.read.load(
            paths, file_format, StructType([*map(_to_flat_field, schema)]), **options
        )
        values = map(column, schema.names)
    return df.select(
        *(
            _deserialize_field(value, field).alias(field.name)
            for value, field in zip(values, schema)
        )
    )
