"""Parse strings into typed values.

Spark casts accept values that the grouper formats do not (exponents, `NaN`, dates without a day),
so input is validated with a regex first. Invalid input returns null regardless of ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
    LongType,
    StringType,
)

from claimloom.functions.columns import ColumnOrName, as_column

PAYMENT_TYPE = DecimalType(12, 2)
WEIGHT_TYPE = DecimalType(12, 4)

_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_NUMBER_PATTERN = r"\A-?[0-9]+(?:\.[0-9]+)?\z"
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_PADDED_INTEGER_PATTERN = r"\A\s*[+-]?[0-9]+\s*\z"
_CANONICAL_INTEGER_PATTERN = r"\A(?:0|-?[1-9][0-9]*)\z"


def try_parse(text: ColumnOrName, data_type: DataType) -> Column:
    """Parse a list item or record field as `data_type`; return null if malformed or out of range.

    Numbers consist of an optional minus sign and ASCII digits, with an optional fractional part
    for non-integer types. Excess decimal places are rounded half up. Dates must be `yyyy-MM-dd`.
    """
    text = as_column(text)
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, IntegralType):
        return _cast_if_matching(text, _INTEGER_PATTERN, data_type)
    if isinstance(data_type, DecimalType):
        return _cast_if_matching(text, _NUMBER_PATTERN, data_type)
    if isinstance(data_type, FractionalType):
        number = text.try_cast(data_type)
        return when(text.rlike(_NUMBER_PATTERN) & is_finite(number), number)
    if isinstance(data_type, DateType):
        return _cast_if_matching(text, _DATE_PATTERN, data_type)
    raise ValueError(f"records cannot hold values of type {data_type.simpleString()}")


def parse_padded_integer(text: Column, data_type: IntegralType) -> Column:
    """Parse an integer, allowing the sign and whitespace padding found in source system codes."""
    return _cast_if_matching(text, _PADDED_INTEGER_PATTERN, data_type)


def parse_line_number(key: ColumnOrName) -> Column:
    """Parse a canonical integer line key; return null for `007`, `+7`, ` 7` and non-numeric input.

    Joining on the result is equivalent to joining on the string, with a smaller join key to
    shuffle and sort.
    """
    return _cast_if_matching(as_column(key), _CANONICAL_INTEGER_PATTERN, LongType())


def is_finite(number: Column) -> Column:
    """Return whether a float is neither infinite nor NaN. Spark orders NaN above infinity."""
    return F.abs(number) < float("inf")


def _cast_if_matching(text: Column, pattern: str, data_type: DataType) -> Column:
    return when(text.rlike(pattern), text.try_cast(data_type))
