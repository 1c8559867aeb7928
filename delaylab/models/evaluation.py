"""Evaluate every model in a fitted pipeline on held-out data."""

from collections.abc import Sequence
from dataclasses import dataclass
from math import sqrt

from pyspark.ml import PipelineModel
from pyspark.ml.classification import ClassificationModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, asc_nulls_last, col, count, inline, lit, struct

from delaylab.functions.columns import sum_or_zero
from delaylab.models.learners import get_fitted_models, score
from delaylab.operators import metrics
from delaylab.operators.features import CATEGORIES
from delaylab.operators.gates import require_nonempty
from delaylab.operators.sampling import limit_rows
from delaylab.workspace import materialize, collect_aggregates

MODEL = "model"
ACTUAL = "actual"
IS_CLASSIFIER = "is_classifier"


def score_held_out(
    pipeline: PipelineModel, test: DataFrame, keep: Sequence[str]
) -> DataFrame:
    """Score the test set and materialize the ``keep`` columns, labels and model outputs.

    Rows that cannot be scored are dropped. Raises :class:`RowCountError` if none remain.
    """
    models = get_fitted_models(pipeline).values()
    columns = [*keep, *(model.getLabelCol() for model in models)]
    columns += [
        m.getProbabilityCol() for m in models if isinstance(m, ClassificationModel)
    ]
    columns += [model.getPredictionCol() for model in models]
    scored = score(pipeline, test).select(*dict.fromkeys(columns))
    return require_nonempty(materialize(scored, "scored"), "scored")


def predictions_by_model(
    pipeline: PipelineModel, scored: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per scored row and ``model``, with ``actual`` and ``prediction``."""
    outputs = [
        struct(
            lit(name).alias(MODEL),
            lit(isinstance(model, ClassificationModel)).alias(IS_CLASSIFIER),
            col(model.getLabelCol()).cast("double").alias(ACTUAL),
            col(model.getPredictionCol()).cast("double").alias(metrics.PREDICTION),
        )
        for name, model in get_fitted_models(pipeline).items()
    ]
    return scored.select(*keep, inline(array(*outputs)))


def losses_over_all_rows(pipeline: PipelineModel, test: DataFrame) -> dict[str, float]:
    """Return each model's error rate or RMSE over all rows of a non-empty test set.

    Rows that cannot be scored count as misclassified (classifiers) or as a prediction of zero
    (regressors), so losses are comparable across pipelines with different vocabularies.
    """
    models = get_fitted_models(pipeline)
    classifiers = {
        name for name, model in models.items() if isinstance(model, ClassificationModel)
    }
    baseline_aggs, reduction_aggs = {}, {}
    for name, model in models.items():
        actual = col(model.getLabelCol())
        predicted = col(model.getPredictionCol())
        unscored_loss = lit(1.0) if name in classifiers else actual**2
        baseline_aggs[name] = F.sum(unscored_loss)
        reduction_aggs[name] = sum_or_zero(unscored_loss - (predicted - actual) ** 2)
    baseline = collect_aggregates(test, n_rows=count("*"), **baseline_aggs)
    reduction = collect_aggregates(score(pipeline, test), **reduction_aggs)
    losses = {
        name: max(baseline[name] - reduction[name], 0) / baseline.n_rows
        for name in models
    }
    return {
        name: loss if name in classifiers else sqrt(loss)
        for name, loss in losses.items()
    }


@dataclass(frozen=True)
class Evaluation:
    """Reports on the :func:`predictions_by_model` output for a test set keyed by ``ids``."""

    predictions: DataFrame
    ids: Sequence[str] = ()

    def scoreboard(self) -> DataFrame:
        """Return each model's ``metric`` (accuracy or rmse), ``scored_rows`` and ``value``."""
        classifiers = metrics.accuracy(self._classified, ACTUAL, by=[MODEL])
        regressors = metrics.rmse(self._measured, ACTUAL, by=[MODEL])
        return classifiers.unionByName(regressors).drop("logged_rows")

    def summary(self) -> DataFrame:
        """Return each model's ``scored_rows`` with confusion counts and accuracy, or ``rmse``."""
        count_cols = ["tn", "fp", "fn", "tp"]
        classifiers = metrics.binary_metrics(
            self._classified, ACTUAL, by=[MODEL]
        ).select(
            MODEL,
            sum(map(col, count_cols)).alias("scored_rows"),
            *count_cols,
            "accuracy"
        )
        regressors = metrics.rmse(self._measured, ACTUAL, by=[MODEL]).select(
            MODEL, "scored_rows", col("value").alias("rmse")
        )
        return classifiers.unionByName(regressors, allowMissingColumns=True)

    def confusion_matrices(self) -> DataFrame:
        """Return each classifier's confusion matrix as two rows, one per actual class."""
        return metrics.confusion_matrix(self._classified, ACTUAL, by=[MODEL])

    def classification_reports(self, digits: int | None = 2) -> DataFrame:
        """Return five rows per classifier: both classes, accuracy and the two averages."""
        return metrics.classification_report(
            self._classified, ACTUAL, digits, by=[MODEL]
        )

    def samples(self, n: int = 10) -> DataFrame:
        """Return the first ``n`` predictions per classifier with categories and correctness."""
        audit = metrics.prediction_audit(
            self._classified, ACTUAL, CATEGORIES, [MODEL, *self.ids]
        )
        sort_keys = [*map(asc_nulls_last, self.ids), *CATEGORIES, "actual", "predicted"]
        return limit_rows(audit, n, sort_keys, by=[MODEL])

    @property
    def _classified(self) -> DataFrame:
        return self.predictions.filter(col(IS_CLASSIFIER))

    @property
    def _measured(self) -> DataFrame:
        return self.predictions.filter(~col(IS_CLASSIFIER))


def evaluate_models(
    pipeline: PipelineModel, test: DataFrame, ids: Sequence[str] = ()
) -> Evaluation:
    """Score the test set with all models in one pass and reuse the result for every report."""
    keep = [*ids, *CATEGORIES]
    return Evaluation(
        predictions_by_model(pipeline, score_held_out(pipeline, test, keep), keep), ids
    )
