"""Exact checks of numeric features for target leakage and year-over-year drift."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    covar_pop,
    explode,
    inline_outer,
    lit,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from delaylab.operators.cuts import (
    IS_SECOND,
    VALUE,
    CumulativeCount,
    find_best_thresholds,
    find_max_accuracy_thresholds,
)


def target_leak_audit(
    df: DataFrame, features: Sequence[str], label: str, target: str
) -> DataFrame:
    """Return each feature's best threshold rule for ``label`` and correlation with ``target``."""
    feature_values = df.unpivot([label], list(features), "feature", VALUE)
    thresholds = find_max_accuracy_thresholds(feature_values, label, ["feature"])
    return thresholds.join(compute_correlations(df, features, target), "feature")


def compute_correlations(
    df: DataFrame, features: Sequence[str], target: str
) -> DataFrame:
    """Return each feature's Pearson ``correlation`` with ``target``; null if either is constant."""
    correlation_structs = [
        struct(
            lit(name).alias("feature"), _correlation(name, target).alias("correlation")
        )
        for name in features
    ]
    return df.agg(array(*correlation_structs).alias("rows")).select(
        inline_outer("rows")
    )


def compute_yearly_drift(
    df: DataFrame, features: Sequence[str], year: str
) -> DataFrame:
    """Compute each feature's exact Kolmogorov-Smirnov ``distance`` between consecutive years.

    A year is reported only if both it and the previous calendar year have rows.
    """

    def cdf_distance(previous: CumulativeCount, current: CumulativeCount) -> Column:
        return F.abs(try_divide(*previous) - try_divide(*current))

    def assign_year_samples(values_df: DataFrame) -> DataFrame:
        """Assign each row to its own year's second sample and the next year's first sample."""
        exploded = values_df.withColumn(
            IS_SECOND, explode(array(lit(True), lit(False)))
        )
        return exploded.withColumn(year, col(year) + (~col(IS_SECOND)).cast("int"))

    feature_values = df.unpivot([year], list(features), "feature", VALUE)
    return find_best_thresholds(
        feature_values, assign_year_samples, ["feature", year], cdf_distance
    ).select(
        "feature",
        year,
        col("second_total").alias("n_rows"),
        col("first_total").alias("previous_rows"),
        col("score").alias("distance"),
    )


def _correlation(x: str, y: str) -> Column:
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(both_vary, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)))
