"""Parse carrier lists and normalize inconsistently formatted categorical values."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    sort_array,
    split,
    transform,
    translate,
    trim,
)


def parse_carrier_names(carrier_list: Column) -> Column:
    """Split a comma-separated list into distinct, trimmed, non-empty carrier names."""
    names = transform(split(carrier_list, ","), lambda name: trim(name))
    return array_remove(array_distinct(names), "")


def normalize_carrier_list(carrier_list: Column) -> Column:
    """Sort the names from :func:`parse_carrier_names` by code point and join them with commas."""
    return array_join(sort_array(parse_carrier_names(carrier_list)), ",")


def normalize_airport_code(code: Column) -> Column:
    """Trim the airport code and uppercase its ASCII letters."""
    return translate(trim(code), ascii_lowercase, ascii_uppercase)
