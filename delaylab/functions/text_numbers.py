"""Strict parsing of numeric strings. Spark's built-in casts also accept padding and suffixes."""

from pyspark.sql import Column
from pyspark.sql.functions import when
from pyspark.sql.types import DataType, IntegralType, StringType

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def is_decimal(text: Column) -> Column:
    """Check whether the text is a decimal number with optional sign, fraction and exponent."""
    return text.rlike(_DECIMAL_PATTERN)


def try_parse_as(text: Column, data_type: DataType) -> Column:
    """Parse the text as ``data_type``, returning null if it is invalid.

    Integers must contain only an optional sign and ASCII digits, and be within the type's range.
    """
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, IntegralType):
        return when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))
    return text.try_cast(data_type)
