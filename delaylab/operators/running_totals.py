"""Exact running totals over groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from delaylab.workspace import materialize

# Up to this many rows, sorting a group in one task is cheaper than range partitioning it.
SINGLE_TASK_ROWS = 500_000

RANGE_ID = "_range"


def with_range_id(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition the rows by ``order_by`` and add the partition ID as ``RANGE_ID``.

    Equal keys share a partition. Boundaries are sampled, so they can differ between evaluations.
    """
    return df.repartitionByRange(*order_by).withColumn(RANGE_ID, spark_partition_id())


def running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    measures: Sequence[str],
    largest_group: int | None = None,
) -> DataFrame:
    """Add each measure's cumulative sum within the group as ``<measure>_so_far``.

    The sum includes the current row and all rows tied with it. Group keys and measures must not be
    null. Tied rows go to the same task, so pre-aggregate heavily repeated sort keys to avoid skew.

    A plain window processes each group in one task, so it is used only if the caller passes a small
    ``largest_group`` row count. Otherwise the rows are range-partitioned, each range is summed
    independently, and only one subtotal per range is combined across the group.
    """
    if largest_group is not None and largest_group <= SINGLE_TASK_ROWS:
        cumulative_window = Window.partitionBy(*group_by).orderBy(*order_by)
        return df.withColumns(
            {f"{m}_so_far": F.sum(m).over(cumulative_window) for m in measures}
        )

    partitioned_df = materialize(with_range_id(df, [*group_by, *order_by]), "ranges")
    partition_window = Window.partitionBy(*group_by, RANGE_ID).orderBy(*order_by)
    return partitioned_df.join(
        _compute_range_offsets(partitioned_df, group_by, measures),
        [*group_by, RANGE_ID],
    ).select(
        *df.columns,
        *[
            (col(f"{m}_offset") + F.sum(m).over(partition_window)).alias(f"{m}_so_far")
            for m in measures
        ],
    )


def _compute_range_offsets(
    partitioned_df: DataFrame, group_by: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum each measure over the preceding ranges, per group and range."""
    subtotals = partitioned_df.groupBy(*group_by, RANGE_ID).agg(
        *[F.sum(m).alias(m) for m in measures]
    )
    cumulative_window = Window.partitionBy(*group_by).orderBy(RANGE_ID)
    offsets = [
        (F.sum(m).over(cumulative_window) - col(m)).alias(f"{m}_offset")
        for m in measures
    ]
    return subtotals.select(*group_by, RANGE_ID, *offsets)
