"""Strict parsers for string fields in feeds. Invalid input returns null instead of raising.

Spark's casts are too permissive: they accept `1e3`, `2024-1-5`, `yes` and zone offsets, so each
parser validates the format first. Leading and trailing spaces are ignored; other whitespace is not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import length, rtrim, substring, trim, when
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    NumericType,
    TimestampNTZType,
)

NUMBER_PATTERN = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++) *\z"
TIMESTAMP_PATTERN = (
    r"\A *(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"(?:[ T](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?)? *\z"
)


def is_number(text: Column) -> Column:
    return text.rlike(NUMBER_PATTERN)


def parse_number(text: Column, data_type: NumericType) -> Column:
    """Parse a number, rounding half away from zero to the type's scale; return null on overflow.

    Integers are parsed as decimals first, because a direct cast would not round 4.5 to 5.
    """
    decimal_type = (
        data_type if isinstance(data_type, DecimalType) else DecimalType(19, 0)
    )
    return when(is_number(text), trim(text).try_cast(decimal_type).try_cast(data_type))


def read_time(text: Column) -> Column:
    """Parse a valid date (year 1 or later) with an optional time of up to microsecond precision."""
    return when(text.rlike(TIMESTAMP_PATTERN), trim(text).try_cast(TimestampNTZType()))


def parse_boolean(text: Column) -> Column:
    """Parse `true` or `false`, case-insensitively."""
    return when(text.rlike(r"(?i)\A *(?:true|false) *\z"), text.try_cast(BooleanType()))


def parse_value(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, NumericType):
        return parse_number(text, data_type)
    if isinstance(data_type, TimestampNTZType):
        return read_time(text)
    if isinstance(data_type, BooleanType):
        return parse_boolean(text)
    return text


def char_count(text: Column) -> Column:
    """Count code points, excluding trailing spaces, for length limit checks."""
    return length(rtrim(text))


def trim_excess_padding(text: Column, max_length: int) -> Column:
    """Truncate to `max_length` if only trailing spaces exceed it; otherwise leave unchanged."""
    return when(
        char_count(text) <= max_length, substring(text, 1, max_length)
    ).otherwise(text)
