"""Find the threshold that best separates two numeric samples without a full sort.

Evaluating every value as a threshold requires cumulative counts in sorted order. Instead, the
first pass counts rows in narrow bins using map-side aggregation. These counts give the exact score
at each bin's upper edge and an upper bound on any score within the bin. The second pass sorts only
the values in bins whose upper bound reaches the best score found, so the result is exact.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    floor,
    greatest,
    lit,
    log2,
    min_by,
    signum,
    struct,
    when,
)

from delaylab.functions.columns import null_default, sum_or_zero
from delaylab.operators.lookup import lookup_bytes, plan_lookup_joins
from delaylab.operators.running_totals import running_totals
from delaylab.workspace import materialize, collect_aggregates

VALUE = "value"
IS_SECOND = "is_second"

# Each bin has a relative width of 0.13%. The full double range needs at most 2.2 million bins.
BINS_PER_OCTAVE = 512
_EXPONENT_LOWER_BOUND = -1075
_BIN = "band"
_SAMPLES = ("first", "second")


class CumulativeCount(NamedTuple):
    """A sample's row count at or ``below`` a threshold, and its ``total`` row count."""

    below: Column
    total: Column


ScoreFunction = Callable[[CumulativeCount, CumulativeCount], Column]


def find_best_thresholds(
    df: DataFrame,
    assign_samples: Callable[[DataFrame], DataFrame],
    group_by: Sequence[str],
    score_fn: ScoreFunction,
) -> DataFrame:
    """Return the ``value`` with the highest ``score`` per group; ties go to the smallest value.

    ``df`` must have a finite ``value``, a few dimension columns and no nulls. From those columns,
    ``assign_samples`` derives the ``group_by`` columns and the ``is_second`` sample flag. It may
    replicate a row across groups, since it is applied to pre-aggregated counts where possible.

    ``score_fn`` scores the cumulative counts of the two samples. It must be convex in their
    ``below`` counts, such as a weighted sum or its absolute value. Groups with a null score are
    omitted. The result also includes each group's ``first_total`` and ``second_total``.
    """
    keys = (*group_by, _BIN)
    binned = df.withColumn(_BIN, _bin_index(col(VALUE)))
    bin_counts = binned.groupBy(*binned.drop(VALUE).columns).agg(
        count("*").alias("n"), F.min(VALUE).alias("low"), F.max(VALUE).alias("high")
    )
    candidate_bins = materialize(
        _find_candidate_bins(assign_samples(bin_counts), group_by, score_fn), "bands"
    )
    bin_stats = collect_aggregates(
        candidate_bins,
        bytes=lookup_bytes(concat_ws(" ", *keys)),
        most=F.max("most_values"),
    )

    candidate_bins = candidate_bins.drop("most_values")
    assigned = assign_samples(binned).withColumn("n", lit(1))
    (join,) = plan_lookup_joins(assigned, {keys: bin_stats.bytes})
    value_counts = (
        join(assigned, candidate_bins)
        .groupBy(*candidate_bins.columns, VALUE)
        .agg(*_sample_count_aggs())
    )
    cumulative_counts = running_totals(
        value_counts, keys, [VALUE], _SAMPLES, largest_group=bin_stats.most or 0
    )
    score = _score_threshold(
        score_fn, *[col(f"{s}_before") + col(f"{s}_so_far") for s in _SAMPLES]
    )
    return cumulative_counts.groupBy(*group_by, "first_total", "second_total").agg(
        min_by(VALUE, struct(-score, VALUE)).alias(VALUE), F.max(score).alias("score")
    )


def find_max_accuracy_thresholds(
    df: DataFrame, label: str, group_by: Sequence[str]
) -> DataFrame:
    """Return the most accurate ``threshold`` per group, predicting 1 for values strictly above it.

    Every observed ``value`` is a candidate. The result includes the rule's ``correct_rows`` and
    ``accuracy``.
    """

    def assign_by_label(values_df: DataFrame) -> DataFrame:
        return values_df.withColumn(IS_SECOND, col(label) == 1)

    def count_correct(negatives: CumulativeCount, positives: CumulativeCount) -> Column:
        return negatives.below + positives.total - positives.below

    return find_best_thresholds(
        df.select(*group_by, label, VALUE), assign_by_label, group_by, count_correct
    ).select(
        *group_by,
        col(VALUE).alias("threshold"),
        col("score").alias("correct_rows"),
        (col("score") / (col("first_total") + col("second_total"))).alias("accuracy"),
    )


def _bin_index(value: Column) -> Column:
    """Return a log-scale bin index that is monotonically non-decreasing in ``value``."""
    magnitude = (log2(F.abs(value)) - _EXPONENT_LOWER_BOUND) * BINS_PER_OCTAVE
    return null_default(floor(signum(value) * magnitude), 0)


def _sample_count_aggs() -> list[Column]:
    conditions = {"first": ~col(IS_SECOND), "second": col(IS_SECOND)}
    return [
        sum_or_zero(when(condition, col("n"))).alias(s)
        for s, condition in conditions.items()
    ]


def _score_threshold(
    score_fn: ScoreFunction, first_below: Column, second_below: Column
) -> Column:
    first_total = col("first_total")
    second_total = col("second_total")
    return score_fn(
        CumulativeCount(first_below, first_total),
        CumulativeCount(second_below, second_total),
    )


def _find_candidate_bins(
    bin_counts: DataFrame, group_by: Sequence[str], score_fn: ScoreFunction
) -> DataFrame:
    """Return bins that may contain a group's best threshold, with each sample's preceding count."""
    max_distinct_values = when(F.min("low") == F.max("high"), 1).otherwise(F.sum("n"))
    group_window = Window.partitionBy(*group_by)
    cumulative_counts = (
        bin_counts.repartition(*group_by)
        .groupBy(*group_by, _BIN)
        .agg(*_sample_count_aggs(), max_distinct_values.alias("most_values"))
        .withColumns(
            {f"{s}_after": F.sum(s).over(group_window.orderBy(_BIN)) for s in _SAMPLES}
        )
        .withColumns({f"{s}_total": F.sum(s).over(group_window) for s in _SAMPLES})
        .withColumns({f"{s}_before": col(f"{s}_after") - col(s) for s in _SAMPLES})
    )
    first_bounds, second_bounds = (
        [col(f"{s}_before"), col(f"{s}_after")] for s in _SAMPLES
    )
    score_upper_bound = greatest(
        *[_score_threshold(score_fn, x, y) for x in first_bounds for y in second_bounds]
    )
    bin_edge_score = _score_threshold(score_fn, col("first_after"), col("second_after"))
    return (
        cumulative_counts.withColumn("best", F.max(bin_edge_score).over(group_window))
        .filter(score_upper_bound >= col("best"))
        .drop("best", *_SAMPLES, "first_after", "second_after")
    )
