"""Metrics for a classifier's predicted probability of class 1, regardless of the predicted class.

Only rows with a label of 0 or 1 and a probability in [0, 1] are included.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    floor,
    least,
    lit,
    rint,
    sequence,
    try_divide,
    when,
)

from delaylab.functions.columns import sum_or_zero
from delaylab.operators.cuts import VALUE, find_max_accuracy_thresholds
from delaylab.operators.metrics import CLASSES, precision_recall_f1
from delaylab.operators.running_totals import RANGE_ID, with_range_id

PROBABILITY = "probability"


def roc_auc(
    predictions: DataFrame, label_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact ROC AUC per group, or null if a class is missing. Ties count as 0.5.

    Each positive forms a concordant pair with every lower-scored negative, so cumulative counts
    give the number of pairs without generating them. Counts accumulate within range partitions of
    the distinct probabilities and then across them, so no single task processes a whole group.
    """
    total_pairs = col("positives").cast("double") * col("negatives")
    class_counts = _count_classes(
        _filter_valid_scores(predictions, label_col), label_col, [*by, PROBABILITY]
    )
    partitioned_df = with_range_id(class_counts, [*by, PROBABILITY]).withColumn(
        "wins", total_pairs / 2
    )
    per_range = _sum_concordant_pairs(
        partitioned_df, [*by, RANGE_ID], order_by=PROBABILITY
    )
    per_group = _sum_concordant_pairs(per_range, by, order_by=RANGE_ID)
    return per_group.withColumn("auc", try_divide("wins", total_pairs)).drop("wins")


def sweep_thresholds(
    predictions: DataFrame, label_col: str, by: Sequence[str] = (), step_pct: int = 5
) -> DataFrame:
    """Compute confusion counts and scores at thresholds from 0% to 100% in steps of ``step_pct``.

    A row is predicted positive if its probability is strictly above the threshold. Rows are first
    aggregated by the lowest threshold they do not exceed, so only those few counts are exploded.
    """
    if step_pct <= 0 or 100 % step_pct:
        raise ValueError(f"The step must divide 100, but is {step_pct}")
    probability = col(PROBABILITY)
    nearest_pct = rint(probability * 100 / step_pct).cast("int") * step_pct
    ceiling_pct = when(
        probability > nearest_pct / 100, nearest_pct + step_pct
    ).otherwise(nearest_pct)
    binned_df = _filter_valid_scores(predictions, label_col).withColumn(
        "ceiling_pct", ceiling_pct
    )
    thresholds = sequence(lit(0), lit(100), lit(step_pct))
    is_predicted_positive = col("threshold_pct") < col("ceiling_pct")
    fp, fn, tp = col("fp"), col("fn"), col("tp")
    return (
        _count_classes(binned_df, label_col, [*by, "ceiling_pct"])
        .withColumn("threshold_pct", explode(thresholds))
        .groupBy(*by, "threshold_pct")
        .agg(
            sum_or_zero(when(~is_predicted_positive, col("negatives"))).alias("tn"),
            sum_or_zero(when(is_predicted_positive, col("negatives"))).alias("fp"),
            sum_or_zero(when(~is_predicted_positive, col("positives"))).alias("fn"),
            sum_or_zero(when(is_predicted_positive, col("positives"))).alias("tp"),
        )
        .select("*", *precision_recall_f1(tp, tp + fp, tp + fn))
    )


def find_best_threshold(
    predictions: DataFrame, label_col: str, by: Sequence[str]
) -> DataFrame:
    """Find the observed probability above which predicting 1 maximizes accuracy, per group."""
    values = _filter_valid_scores(predictions, label_col).withColumnRenamed(
        PROBABILITY, VALUE
    )
    return find_max_accuracy_thresholds(values, label_col, by)


def compute_calibration(
    predictions: DataFrame, label_col: str, by: Sequence[str] = (), num_bins: int = 10
) -> DataFrame:
    """Compute the mean predicted probability, observed positive rate and Brier score per bin."""
    probability = col(PROBABILITY)
    bin_index = (
        least(floor(probability * num_bins), lit(num_bins - 1)).cast("int").alias("bin")
    )
    error = probability - col(label_col)
    return (
        _filter_valid_scores(predictions, label_col)
        .groupBy(*by, bin_index)
        .agg(
            count("*").alias("n_rows"),
            avg(probability).alias("mean_probability"),
            avg(label_col).alias("delayed_share"),
            avg(error * error).alias("brier"),
        )
    )


def _filter_valid_scores(predictions: DataFrame, label_col: str) -> DataFrame:
    return predictions.filter(
        col(label_col).isin(*CLASSES) & col(PROBABILITY).between(0, 1)
    )


def _count_classes(df: DataFrame, label_col: str, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        count_if(col(label_col) == 1).alias("positives"),
        count_if(col(label_col) == 0).alias("negatives"),
    )


def _sum_concordant_pairs(
    bucket_counts: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Merge ordered buckets, adding cross-bucket concordant pairs to the per-bucket ``wins``."""
    cumulative_window = Window.partitionBy(*keys).orderBy(order_by)
    preceding_negatives = F.sum("negatives").over(cumulative_window) - col("negatives")
    return (
        bucket_counts.withColumn(
            "wins", col("wins") + col("positives").cast("double") * preceding_negatives
        )
        .groupBy(*keys)
        .agg(*[F.sum(name).alias(name) for name in ("positives", "negatives", "wins")])
    )
