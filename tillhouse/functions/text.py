"""String helpers for whitespace, column names and file paths."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    btrim,
    col,
    lit,
    regexp_count,
    regexp_extract,
    split,
    substring_index,
    transform,
)

# The six ASCII whitespace characters, exactly the set that \s matches in Spark regular expressions.
ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal ``name``, even if it contains dots or backticks."""
    return col(quote_identifier(name))


def disambiguate_column_names(
    names: Sequence[str], reserved_names: Sequence[str] = ()
) -> list[str]:
    """Append underscores to names that collide case-insensitively with an earlier or reserved name."""
    seen = {name.lower() for name in reserved_names}
    unique_names = []
    for candidate in names:
        while candidate.lower() in seen:
            candidate += "_"
        seen.add(candidate.lower())
        unique_names.append(candidate)
    return unique_names


def ascii_trim(text: Column) -> Column:
    return btrim(text, lit(ASCII_WHITESPACE))


def is_blank(text: Column) -> Column:
    """Check whether ``text`` is empty or contains only whitespace.

    Blank strings sort before ``!``, so most lines short-circuit on their first byte and skip the regex.
    """
    return (text < "!") & ~text.rlike(r"\S")


def file_extension(path: Column) -> Column:
    """Extract the text after the last dot in a file name, ignoring leading dots; empty if there is none."""
    return regexp_extract(substring_index(path, "/", -1), r"(?s)^\.*+.+\.([^.]*)\z", 1)


def parent_folders(path: Column) -> Column:
    """Return all ancestor folders of a file, e.g. ``a`` and ``a/b`` for ``a/b/c.csv``."""
    slashes = array_repeat(lit("/"), regexp_count(path, lit("/")))
    return transform(
        slashes,
        lambda _, depth: array_join(F.slice(split(path, "/"), 1, depth + 1), "/"),
    )
