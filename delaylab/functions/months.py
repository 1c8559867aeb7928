"""Date arithmetic on ``YYYY/MM`` labels and timestamps, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    format_string,
    substring,
    unix_seconds,
    when,
)

_MONTH_LABEL = r"\A[0-9]{4}/(?:0[1-9]|1[0-2])\z"
_SECONDS_PER_DAY = 24 * 60 * 60


def is_month_label(label: Column) -> Column:
    """Check for an exact ``YYYY/MM`` match (ASCII digits, month 01-12); null input returns null."""
    return label.rlike(_MONTH_LABEL)


def label_year(label: Column) -> Column:
    """Extract the year from a well-formed label."""
    return substring(label, 1, 4).try_cast("int")


def label_month(label: Column) -> Column:
    """Extract the month (1-12) from a well-formed label."""
    return substring(label, 6, 2).try_cast("int")


def month_number(year: Column, month: Column) -> Column:
    """Return months since January of year 0, so consecutive months differ by one across years."""
    return year * 12 + month - 1


def label_to_number(label: Column) -> Column:
    """Convert a well-formed label to its :func:`month_number`."""
    return month_number(label_year(label), label_month(label))


def number_to_label(month_index: Column) -> Column:
    """Format a :func:`month_number` as a ``YYYY/MM`` label."""
    return format_string("%04d/%02d", floor(month_index / 12), month_index % 12 + 1)


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def months_since(label: Column, date: Column) -> Column:
    """Count calendar months from ``label`` to ``date``, returning null for a malformed label."""
    elapsed_months = month_number(F.year(date), F.month(date)) - label_to_number(label)
    return when(is_month_label(label), elapsed_months)
