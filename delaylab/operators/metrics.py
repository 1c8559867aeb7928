"""Evaluation metrics for classification and regression.

Each metric takes a predictions DataFrame and optional grouping columns ``by``, such as the model.
Classification metrics build on :func:`count_class_pairs`, so the input is scanned once and only a
few counts per task are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_set,
    count,
    count_if,
    explode,
    inline_outer,
    isnan,
    lit,
    min_by,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    when,
)

from delaylab.functions.columns import sum_or_zero
from delaylab.functions.ratios import divide_or_zero

PREDICTION = "prediction"
CLASSES = (0, 1)

_SCORES = ("precision", "recall", "f1")


def is_valid_classification(label_col: str, classes: Sequence[int] = CLASSES) -> Column:
    """Return whether both the label and the prediction are in ``classes``."""
    return col(label_col).isin(*classes) & col(PREDICTION).isin(*classes)


def is_valid_regression(label_col: str) -> Column:
    """Return whether both the label and the prediction are finite numbers."""
    return (F.abs(label_col) < float("inf")) & (F.abs(PREDICTION) < float("inf"))


def precision_recall_f1(
    tp: Column, n_predicted: Column, n_actual: Column
) -> list[Column]:
    """Compute precision, recall and F1 from a class's counts. Undefined scores are 0."""
    precision = divide_or_zero(tp, n_predicted)
    recall = divide_or_zero(tp, n_actual)
    f1 = divide_or_zero(2 * tp, n_predicted + n_actual)
    return [precision.alias("precision"), recall.alias("recall"), f1.alias("f1")]


def prediction_audit(
    predictions: DataFrame,
    label_col: str,
    context_cols: Sequence[str] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select the ``keep`` columns, ``actual``, ``predicted``, ``correct`` and ``context_cols``.

    NaN predictions become null, and ``correct`` is null if the label or the prediction is null.
    """
    predicted = when(~isnan(PREDICTION), col(PREDICTION))
    return predictions.select(
        *keep,
        col(label_col).alias("actual"),
        predicted.alias("predicted"),
        (col(label_col) == predicted).alias("correct"),
        *context_cols,
    )


def count_class_pairs(
    predictions: DataFrame,
    label_col: str,
    classes: Sequence[int] = CLASSES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the row count ``n`` for each observed (``actual``, ``predicted``) class pair."""
    actual = col(label_col).cast("int").alias("actual")
    predicted = col(PREDICTION).cast("int").alias("predicted")
    valid_df = predictions.filter(is_valid_classification(label_col, classes))
    return valid_df.groupBy(*by, actual, predicted).agg(count("*").alias("n"))


def confusion_matrix(
    predictions: DataFrame,
    label_col: str,
    classes: Sequence[int] = CLASSES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per ``actual`` class with ``predicted_<class>`` counts. Empty cells are 0."""
    rows = [
        struct(
            lit(actual).alias("actual"),
            *[
                _confusion_count(actual, predicted).alias(f"predicted_{predicted}")
                for predicted in classes
            ],
        )
        for actual in classes
    ]
    return _aggregate_to_rows(
        count_class_pairs(predictions, label_col, classes, by), by, rows
    )


def binary_metrics(
    predictions: DataFrame, label_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute confusion counts, accuracy and positive-class precision, recall and F1 per group."""
    cells = {
        "tn": _confusion_count(0, 0),
        "fp": _confusion_count(0, 1),
        "fn": _confusion_count(1, 0),
        "tp": _confusion_count(1, 1),
    }
    tn, fp, fn, tp = map(col, cells)
    return (
        count_class_pairs(predictions, label_col, by=by)
        .groupBy(*by)
        .agg(*[cell.alias(name) for name, cell in cells.items()])
        .select(
            "*",
            divide_or_zero(tn + tp, tn + fp + fn + tp).alias("accuracy"),
            *precision_recall_f1(tp, tp + fp, tp + fn),
        )
    )


def class_metrics(
    predictions: DataFrame,
    label_col: str,
    classes: Sequence[int] = CLASSES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute precision, recall, F1 and support per class (``row_name``), even if it has no rows."""
    rows = []
    for class_label in classes:
        support = _count_where(col("actual") == class_label)
        n_predicted = _count_where(col("predicted") == class_label)
        scores = precision_recall_f1(
            _confusion_count(class_label, class_label), n_predicted, support
        )
        rows.append(
            struct(_row_name(str(class_label)), *scores, support.alias("support"))
        )
    return _aggregate_to_rows(
        count_class_pairs(predictions, label_col, classes, by), by, rows
    )


def macro_average(metrics: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the unweighted mean of each score from :func:`class_metrics`."""
    return _summary_row(metrics, by, "macro avg", [avg(score) for score in _SCORES])


def weighted_average(metrics: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the support-weighted mean of each score from :func:`class_metrics`."""
    return _summary_row(
        metrics,
        by,
        "weighted avg",
        [_support_weighted_mean(score) for score in _SCORES],
    )


def classification_report(
    predictions: DataFrame,
    label_col: str,
    digits: int | None = 2,
    classes: Sequence[int] = CLASSES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per class, plus ``accuracy``, ``macro avg`` and ``weighted avg`` rows.

    Accuracy is reported in the ``f1`` column of its row. Scores are rounded to ``digits`` decimals
    for display, or left unrounded if ``digits`` is None.
    """
    per_class = class_metrics(predictions, label_col, classes, by)
    # Support-weighted recall equals overall accuracy.
    accuracy_scores = [lit(0.0), lit(0.0), _support_weighted_mean("recall")]
    report = (
        per_class.unionByName(_summary_row(per_class, by, "accuracy", accuracy_scores))
        .unionByName(macro_average(per_class, by))
        .unionByName(weighted_average(per_class, by))
    )
    if digits is None:
        return report
    return report.withColumns({score: F.round(score, digits) for score in _SCORES})


def accuracy(
    predictions: DataFrame, label_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute accuracy over the valid rows, returning one metric row per group."""
    is_correct = (col(label_col) == col(PREDICTION)).cast("double")
    is_valid = is_valid_classification(label_col)
    return _aggregate_metric(
        predictions, by, "accuracy", is_valid, avg(when(is_valid, is_correct))
    )


def rmse(predictions: DataFrame, label_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute root mean squared error over the valid rows, returning one metric row per group."""
    is_valid = is_valid_regression(label_col)
    error = when(is_valid, _residual(label_col))
    return _aggregate_metric(
        predictions, by, "rmse", is_valid, _root_mean_square(error)
    )


def regression_errors(
    predictions: DataFrame, label_col: str, id_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the means, RMSE, MAE and the ID with the largest absolute error per group.

    Ties are broken by the smallest ID.
    """
    abs_error = F.abs(_residual(label_col))
    return (
        predictions.filter(is_valid_regression(label_col))
        .groupBy(*by)
        .agg(
            count("*").alias("n_rows"),
            avg(label_col).alias("mean_actual"),
            avg(PREDICTION).alias("mean_predicted"),
            _root_mean_square(abs_error).alias("rmse"),
            avg(abs_error).alias("mae"),
            min_by(id_col, struct(-abs_error, id_col)).alias(f"worst_{id_col}"),
        )
    )


def compute_model_agreement(
    predictions: DataFrame, label_col: str, model_col: str, id_col: str
) -> DataFrame:
    """Compare each pair of models on the records that both classified, ignoring duplicate rows.

    Records are first counted by prediction pattern, an array with one entry per model. Models are
    then compared within each distinct pattern, which avoids generating pairs for every record.
    """
    model_result = struct(
        col(model_col).alias("model"),
        col(PREDICTION).cast("int").alias("predicted"),
        (col(label_col) == col(PREDICTION)).alias("right"),
    )
    pattern_counts = (
        predictions.filter(is_valid_classification(label_col))
        .groupBy(id_col)
        .agg(sort_array(collect_set(model_result)).alias("verdicts"))
        .groupBy("verdicts")
        .agg(count("*").alias("n"))
    )
    remaining_results = F.slice("verdicts", col("position") + 2, size("verdicts"))
    model_pairs = pattern_counts.select(
        "*", posexplode("verdicts").alias("position", "a")
    ).select("n", "a", explode(remaining_results).alias("b"))
    a_correct = col("a.right")
    b_correct = col("b.right")
    return model_pairs.groupBy(
        col("a.model").alias("model_a"), col("b.model").alias("model_b")
    ).agg(
        F.sum("n").alias("shared_cases"),
        _count_where(col("a.predicted") == col("b.predicted")).alias("same_prediction"),
        _count_where(a_correct & b_correct).alias("both_right"),
        _count_where(a_correct & ~b_correct).alias("only_a_right"),
        _count_where(~a_correct & b_correct).alias("only_b_right"),
        _count_where(~a_correct & ~b_correct).alias("both_wrong"),
    )


def _count_where(condition: Column) -> Column:
    return sum_or_zero(when(condition, col("n")))


def _confusion_count(actual: int, predicted: int) -> Column:
    return _count_where((col("actual") == actual) & (col("predicted") == predicted))


def _aggregate_to_rows(
    pair_counts: DataFrame, by: Sequence[str], rows: Sequence[Column]
) -> DataFrame:
    return (
        pair_counts.groupBy(*by)
        .agg(array(*rows).alias("rows"))
        .select(*by, inline_outer("rows"))
    )


def _row_name(name: str) -> Column:
    return lit(name).alias("row_name")


def _support_weighted_mean(score_col: str) -> Column:
    return divide_or_zero(F.sum(col(score_col) * col("support")), F.sum("support"))


def _summary_row(
    metrics: DataFrame, by: Sequence[str], name: str, scores: Sequence[Column]
) -> DataFrame:
    score_aggs = [
        value.alias(score) for score, value in zip(_SCORES, scores, strict=True)
    ]
    return metrics.groupBy(*by).agg(
        _row_name(name), *score_aggs, F.sum("support").alias("support")
    )


def _residual(label_col: str) -> Column:
    return col(PREDICTION).cast("double") - col(label_col)


def _root_mean_square(error: Column) -> Column:
    return sqrt(avg(error * error))


def _aggregate_metric(
    predictions: DataFrame,
    by: Sequence[str],
    metric_name: str,
    is_valid: Column,
    metric_agg: Column,
) -> DataFrame:
    """Return ``metric``, ``logged_rows``, ``scored_rows`` and ``value`` (null if no valid rows)."""
    return predictions.groupBy(*by).agg(
        lit(metric_name).alias("metric"),
        count("*").alias("logged_rows"),
        count_if(is_valid).alias("scored_rows"),
        metric_agg.alias("value"),
    )
