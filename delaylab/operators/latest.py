"""Deduplicate to the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by, struct


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values per key, compared left to right.

    This uses an aggregation instead of a window, so each task shuffles one row per key regardless
    of skew, and it works on streaming DataFrames.
    """
    value_columns = [name for name in df.columns if name not in keys]
    latest = max_by(struct(*value_columns), struct(*order_by)).alias("newest")
    return df.groupBy(*keys).agg(latest).select(*keys, "newest.*").select(*df.columns)
