"""Safe casts that return null for invalid values, regardless of the session's ANSI mode or time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, regexp_extract, when

# Spark's casts accept formats that point-of-sale systems never emit (signed and seven-digit years,
# "NaN", "1d"), so strings are validated against these patterns before casting.
_DATE_PATTERN = r"^\s*(?!0000)\d{4}(?:-\d\d?-\d\d?[ T]|(?:-\d\d?){0,2}\s*\z)"
_NUMBER_PATTERN = r"^\s*[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*\z"
_INTEGER_PART_PATTERN = r"^\s*([+-]?\d++)(?:\.\d*+)?\s*\z"


def text_to_date(text: Column) -> Column:
    """Parse ``yyyy[-m[-d]]`` as a date, ignoring any time that follows the day after a space or ``T``."""
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def text_to_number(text: Column) -> Column:
    """Parse a decimal number with an optional exponent as a double."""
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def text_to_int(text: Column) -> Column:
    """Parse ``[sign]digits[.[digits]]`` as a 32-bit integer, truncating the fractional part."""
    return nullif(regexp_extract(text, _INTEGER_PART_PATTERN, 1), lit("")).try_cast(
        "int"
    )


def number_to_int(number: Column) -> Column:
    """Truncate toward zero to a signed 32-bit integer, returning null on overflow instead of wrapping."""
    return when((number > -(2**31) - 1) & (number < 2**31), number.try_cast("int"))
