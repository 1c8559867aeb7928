"""Check evaluation metrics against hand-calculated values and MLlib's evaluators."""

import random

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator, RegressionEvaluator

from delaylab.operators import metrics, probabilities
from delaylab.sources.tables import create_local_table
from tests.comparing import assert_same_rows


def scored(spark, pairs, output_col="prediction"):
    return create_local_table(spark, pairs, f"label double, {output_col} double")


def test_confusion_matrix_and_rounded_classification_report(spark):
    df = scored(
        spark, [(0, 0)] * 5 + [(0, 1)] + [(1, 0)] * 2 + [(1, 1)] * 2 + [(None, 1)]
    )
    assert_same_rows(metrics.confusion_matrix(df, "label"), [(0, 5, 1), (1, 2, 2)])
    assert_same_rows(
        metrics.classification_report(df, "label"),
        [
            ("0", 0.71, 0.83, 0.77, 6),
            ("1", 0.67, 0.5, 0.57, 4),
            ("accuracy", 0.0, 0.0, 0.7, 10),
            ("macro avg", 0.69, 0.67, 0.67, 10),
            ("weighted avg", 0.7, 0.7, 0.69, 10),
        ],
    )


def test_missing_class_affects_only_macro_average(spark):
    per_class = metrics.class_metrics(scored(spark, [(0, 0)] * 4), "label")
    assert_same_rows(per_class, [("0", 1.0, 1.0, 1.0, 4), ("1", 0.0, 0.0, 0.0, 0)])
    assert_same_rows(
        metrics.macro_average(per_class), [("macro avg", 0.5, 0.5, 0.5, 4)]
    )
    assert_same_rows(
        metrics.weighted_average(per_class), [("weighted avg", 1.0, 1.0, 1.0, 4)]
    )


def test_multiclass_metrics_and_rmse_match_mllib(spark):
    rng = random.Random(5)
    df = scored(
        spark, [(rng.randrange(3), rng.choice([0, 1, 2, 2])) for _ in range(200)]
    )
    actual = metrics.weighted_average(
        metrics.class_metrics(df, "label", (0, 1, 2))
    ).first()
    mllib_names = {
        "precision": "weightedPrecision",
        "recall": "weightedRecall",
        "f1": "f1",
    }
    for metric, mllib_name in mllib_names.items():
        expected = MulticlassClassificationEvaluator(metricName=mllib_name).evaluate(df)
        assert actual[metric] == pytest.approx(expected)
    actual_rmse = metrics.rmse(df, "label").first().value
    assert actual_rmse == pytest.approx(RegressionEvaluator().evaluate(df))


def test_roc_auc_equals_fraction_of_concordant_pairs(spark, as_if_large):
    rng = random.Random(6)
    pairs = [
        (rng.randrange(2), rng.choice([0.5, rng.random() ** 9])) for _ in range(300)
    ]
    negatives, positives = (
        [p for label, p in pairs if label == class_id] for class_id in (0, 1)
    )
    concordance = [
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    ]
    assert_same_rows(
        probabilities.roc_auc(scored(spark, pairs, "probability"), "label"),
        [(len(positives), len(negatives), sum(concordance) / len(concordance))],
    )


def test_threshold_sweep_requires_step_that_divides_100(spark):
    with pytest.raises(ValueError, match="divide 100"):
        probabilities.sweep_thresholds(
            scored(spark, [], "probability"), "label", step_pct=7
        )
