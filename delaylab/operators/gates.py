"""Row counts and data quality checks that fail a job with too few rows for meaningful results."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, inline, lit, struct, when

from delaylab.functions.columns import sum_or_zero
from delaylab.operators.features import LABEL
from delaylab.sources.tables import create_local_table

# An analysis needs at least this many reports before cleaning.
MIN_RAW_ROWS = 1000


class RowCountError(ValueError):
    """Raised when a stage has fewer rows than its required minimum."""

    def __init__(self, stage: str, n_rows: int, min_rows: int):
        super().__init__(
            f"Stage '{stage}' has {n_rows} rows but needs at least {min_rows}"
        )
        self.stage = stage
        self.n_rows = n_rows
        self.minimum = min_rows


def check_row_count(stage: str, n_rows: int, min_rows: int = 1) -> None:
    """Raise :class:`RowCountError` if a precomputed row count is strictly below ``min_rows``."""
    if n_rows < min_rows:
        raise RowCountError(stage, n_rows, min_rows)


def count_rows(df: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Return the exact row count ``n``, overall or per group."""
    return df.groupBy(*group_by).agg(count("*").alias("n"))


def require_min_rows(
    df: DataFrame, min_rows: int = MIN_RAW_ROWS, stage: str = "raw"
) -> DataFrame:
    """Return ``df``, or raise if it has fewer than ``min_rows`` rows.

    The scan stops as soon as enough rows are found.
    """
    check_row_count(stage, len(df.select(lit(True)).take(min_rows)), min_rows)
    return df


def require_nonempty(df: DataFrame, stage: str = "train") -> DataFrame:
    """Return ``df``, or raise if it is empty."""
    return require_min_rows(df, 1, stage)


def build_row_count_report(
    row_counts: DataFrame,
    stage_conditions: Mapping[str, Column],
    min_rows_by_stage: Mapping[str, int],
    enforce: bool = False,
) -> DataFrame:
    """Count the total and delayed rows matching each stage's condition, and check its minimum.

    Each row of ``row_counts`` represents ``n`` rows. A stage's minimum defaults to one row. If
    ``enforce`` is set, the first failing stage raises :class:`RowCountError`.
    """

    def count_where(condition: Column) -> Column:
        return sum_or_zero(when(condition, col("n")))

    stage_structs = [
        struct(
            lit(stage).alias("stage"),
            count_where(stage_condition).alias("n_rows"),
            count_where(stage_condition & (col(LABEL) == 1)).alias("delayed_rows"),
            lit(min_rows_by_stage.get(stage, 1)).cast("long").alias("minimum"),
        )
        for stage, stage_condition in stage_conditions.items()
    ]
    report = (
        row_counts.agg(array(*stage_structs).alias("stages"))
        .select(inline("stages"))
        .withColumn("passed", col("n_rows") >= col("minimum"))
    )
    if not enforce:
        return report
    results = report.collect()
    for result in results:
        check_row_count(result.stage, result.n_rows, result.minimum)
    return create_local_table(row_counts.sparkSession, results, report.schema.toDDL())
