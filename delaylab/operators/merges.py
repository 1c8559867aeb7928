"""Compute the rows to upsert when merging new data into a table with one row per key.

Each function returns one row per incoming key with its ``outcome``, so write volume scales with
the incoming data rather than the target table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from delaylab.functions.columns import null_default

OUTCOME = "outcome"

_STORED = "_stored"


def compute_upserts(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the full incoming rows, each marked ``inserted``, ``updated`` or ``unchanged``."""
    value_columns = _get_value_columns(incoming, keys)
    outcome = (
        when(col(_STORED).isNull(), "inserted")
        .when(col(_STORED) == struct(*value_columns), "unchanged")
        .otherwise("updated")
    )
    return _join_stored(stored, incoming, keys).select(
        *incoming.columns, outcome.alias(OUTCOME)
    )


def merge_increments(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the incoming sums to the stored totals, marking each row ``inserted`` or ``updated``."""
    sums = [
        (col(name) + null_default(col(_STORED)[name], 0)).alias(name)
        for name in _get_value_columns(incoming, keys)
    ]
    outcome = when(col(_STORED).isNull(), "inserted").otherwise("updated")
    return _join_stored(stored, incoming, keys).select(
        *keys, *sums, outcome.alias(OUTCOME)
    )


def _get_value_columns(incoming: DataFrame, keys: Sequence[str]) -> list[str]:
    return [name for name in incoming.columns if name not in keys]


def _join_stored(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    stored_values = stored.select(
        *keys, struct(*_get_value_columns(incoming, keys)).alias(_STORED)
    )
    return incoming.join(stored_values, list(keys), "left")
