"""Evaluate models from their logged predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from delaylab.operators import metrics, probabilities
from delaylab.operators.features import CATEGORIES, LABEL, ORIGIN, TARGET
from delaylab.operators.sampling import limit_distinct_rows
from delaylab.sources.tables import load_table

MODEL_NAME = "model_name"
CASE_ID = "case_id"


def prediction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged classification with its label, correctness flag and context columns."""
    predictions = _load_class_scores(spark, data_dir)
    return metrics.prediction_audit(
        predictions, LABEL, CATEGORIES, keep=[CASE_ID, MODEL_NAME]
    )


def result_sample(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return each classifier's first ``n`` valid predictions by case ID, for manual review."""
    valid_predictions = _load_class_scores(spark, data_dir).filter(
        metrics.is_valid_classification(LABEL)
    )
    audit = metrics.prediction_audit(
        valid_predictions, LABEL, CATEGORIES, keep=[MODEL_NAME, CASE_ID]
    )
    sample = limit_distinct_rows(audit, n, order_by=[CASE_ID], by=[MODEL_NAME])
    return sample.withColumn("predicted", col("predicted").cast("int"))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full 2x2 confusion matrix for each classifier."""
    return metrics.confusion_matrix(
        _load_class_scores(spark, data_dir), LABEL, by=[MODEL_NAME]
    )


def classification_report(
    spark: SparkSession, data_dir: str, digits: int | None = None
) -> DataFrame:
    """Compute precision, recall, F1 and support per classifier, rounded to ``digits`` if set."""
    predictions = _load_class_scores(spark, data_dir)
    return metrics.classification_report(predictions, LABEL, digits, by=[MODEL_NAME])


def model_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return classifier accuracy and regressor RMSE for all models in one table."""
    classifier_metrics = metrics.accuracy(
        _load_class_scores(spark, data_dir), LABEL, by=[MODEL_NAME]
    )
    regressor_metrics = metrics.rmse(
        _load_minute_scores(spark, data_dir), TARGET, by=[MODEL_NAME]
    )
    return classifier_metrics.unionByName(regressor_metrics)


def airport_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics per classifier and airport to locate false negatives and false positives."""
    return metrics.binary_metrics(
        _load_class_scores(spark, data_dir), LABEL, by=[MODEL_NAME, ORIGIN]
    )


def airport_regression_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report errors and the worst case per regressor and airport, as hubs skew overall metrics."""
    predictions = _load_minute_scores(spark, data_dir)
    return metrics.regression_errors(
        predictions, TARGET, CASE_ID, by=[MODEL_NAME, ORIGIN]
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's ROC AUC, a threshold-independent measure of ranking quality."""
    return probabilities.roc_auc(
        _load_class_scores(spark, data_dir), LABEL, by=[MODEL_NAME]
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's precision and recall across decision thresholds in 5% steps."""
    return probabilities.sweep_thresholds(
        _load_class_scores(spark, data_dir), LABEL, by=[MODEL_NAME]
    )


def best_decision_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact decision threshold that maximizes each classifier's accuracy."""
    return probabilities.find_best_threshold(
        _load_class_scores(spark, data_dir), LABEL, by=[MODEL_NAME]
    )


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each classifier's predicted delay probabilities with the observed delay rates."""
    return probabilities.compute_calibration(
        _load_class_scores(spark, data_dir), LABEL, by=[MODEL_NAME]
    )


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare classifiers pairwise on shared cases to help choose a replacement model."""
    return metrics.compute_model_agreement(
        _load_class_scores(spark, data_dir), LABEL, MODEL_NAME, CASE_ID
    )


def _load_class_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "class_scores")


def _load_minute_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "minute_scores")
