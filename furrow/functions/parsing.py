"""Strict string parsing. Values that are invalid for the target type become null.

Each value is validated against a regex before casting: a cast alone would accept ``NaN``,
``1d`` or ``2020-1``, and incurs exception overhead for every invalid value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    regexp_extract,
    rint,
    schema_of_variant,
    when,
)

from furrow.functions.columns import ColumnOrName, as_column

_INTEGER_PATTERN = r"\A\s*[+-]?\d+\s*\z"
_DECIMAL_PATTERN = r"\A\s*[+-]?(?:\d++\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\s*\z"
_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
_RANGE_PATTERN = r"(?<!\d)(\d++)\s*-\s*(\d+)"


def _cast_if_matches(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    text = as_column(text)
    return when(text.rlike(pattern), text.try_cast(data_type))


def parse_integer(text: ColumnOrName, data_type: str = "int") -> Column:
    """Parse an integer, allowing an optional sign and surrounding whitespace."""
    return _cast_if_matches(text, _INTEGER_PATTERN, data_type)


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a finite decimal number as a double."""
    text = as_column(text)
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def parse_whole(text: ColumnOrName) -> Column:
    """Parse a whole number in any notation (``12``, ``12.0``, ``1.2E1``) as a bigint."""
    number = parse_decimal(text)
    integer_value = when(number == rint(number), number.try_cast("bigint"))
    return coalesce(parse_integer(text, "bigint"), integer_value)


def json_text(value: ColumnOrName) -> Column:
    """Cast a variant to string, leaving strings unchanged and formatting whole numbers as integers."""
    value = as_column(value)
    text = value.cast("string")
    integer_text = when(
        schema_of_variant(value) == "DOUBLE", parse_whole(text).cast("string")
    )
    return coalesce(integer_text, text)


def parse_date(text: ColumnOrName) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format."""
    return _cast_if_matches(text, _ISO_DATE_PATTERN, "date")


def parse_as(text: ColumnOrName, data_type: str) -> Column:
    """Parse ``text`` as the given Spark data type."""
    if data_type in ("int", "bigint"):
        return parse_integer(text, data_type)
    if data_type == "double":
        return parse_decimal(text)
    if data_type == "date":
        return parse_date(text)
    return as_column(text).try_cast(data_type)


def parse_range(text: ColumnOrName) -> tuple[Column, Column]:
    """Extract the bounds of the first range in a string such as ``20 - 75 HP``."""
    low, high = (
        parse_integer(regexp_extract(text, _RANGE_PATTERN, group)) for group in (1, 2)
    )
    return low, high
