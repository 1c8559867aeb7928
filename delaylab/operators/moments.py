"""Standard deviation and range of a column, computed by merging partial aggregates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    greatest,
    lit,
    regr_sxy,
    sqrt,
    stddev_samp,
    struct,
    var_pop,
    when,
)


def summary(feature: Column, value: Column) -> Column:
    """Aggregate a group into a struct of mergeable statistics. Values must not be null."""
    return _summary_struct(
        feature, avg(value), var_pop(value), F.min(value), F.max(value)
    )


def constant_summary(feature: Column, value: Column) -> Column:
    """Build the :func:`summary` of a group in which every row equals ``value``."""
    constant = value.cast("double")
    return _summary_struct(feature, constant, lit(0.0), constant, constant)


def deviation(col_name: str) -> Column:
    """Compute the sample standard deviation, or exactly 0 for fewer than two distinct values."""
    return when(F.min(col_name) < F.max(col_name), stddev_samp(col_name)).otherwise(0.0)


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """Merge summaries into ``n_rows``, ``std_dev``, ``min_value`` and ``max_value`` per feature.

    Each input row has ``n_rows`` and a ``summary``. ``std_dev`` matches :func:`deviation`.
    """
    n, mean = col("n_rows"), col("mean")
    total_rows = F.sum(n)
    min_value = F.min("low")
    max_value = F.max("high")
    sum_sq_within = F.sum(n * col("variance"))
    # Sum of n * (mean - overall mean)^2, in a form that avoids catastrophic cancellation.
    sum_sq_between = regr_sxy(n * mean, mean) - F.sum(n * mean) / total_rows * regr_sxy(
        n, mean
    )
    variance = greatest(sum_sq_within + sum_sq_between, lit(0.0)) / (total_rows - 1)
    return (
        summaries.select(n, "summary.*")
        .groupBy("feature")
        .agg(
            total_rows.alias("n_rows"),
            when(min_value < max_value, sqrt(variance)).otherwise(0.0).alias("std_dev"),
            min_value.alias("min_value"),
            max_value.alias("max_value"),
        )
    )


def _summary_struct(
    feature: Column,
    mean: Column,
    variance: Column,
    min_value: Column,
    max_value: Column,
) -> Column:
    fields = {
        "feature": feature,
        "mean": mean,
        "variance": variance,
        "low": min_value,
        "high": max_value,
    }
    return struct(*[value.alias(field) for field, value in fields.items()])
