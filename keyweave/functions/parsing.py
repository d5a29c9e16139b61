"""Strict string parsers that return null for invalid input instead of raising.

A plain cast is too lenient for validation: it trims whitespace and accepts ``2024-3-1`` or ``Infinity``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"[+-]?[0-9]+"
DECIMAL_PATTERN = r" *(NaN|[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?) *"
ISO_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def parse_int(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a 32-bit integer."""
    return _cast_if_matches(text, INTEGER_PATTERN, "int")


def parse_long(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a 64-bit integer."""
    return _cast_if_matches(text, INTEGER_PATTERN, "bigint")


def parse_double(text: Column) -> Column:
    """Parse ``NaN`` or a decimal number with an optional exponent. Surrounding spaces are allowed."""
    return _cast_if_matches(text, DECIMAL_PATTERN, "double")


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in strict ``yyyy-MM-dd`` format."""
    return _cast_if_matches(text, ISO_DATE_PATTERN, "date")
