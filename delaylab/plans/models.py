"""Train, inspect and apply the delay models."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel, Predictor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from delaylab.jobs.analysis import analyze
from delaylab.jobs.workflow import analyze_files, ingest_and_analyze
from delaylab.models import trees
from delaylab.models.evaluation import score_held_out
from delaylab.models.learners import (
    fit_pipeline,
    get_fitted_models,
    logistic_regression,
    get_learner_name,
    with_model_outputs,
    random_forest,
    regression_tree,
    score,
)
from delaylab.models.preparation import LEAK_FREE_INPUTS, MODEL_INPUTS
from delaylab.models.registry import ModelRegistry
from delaylab.models.weights import fit_logistic_weights
from delaylab.operators.features import (
    LABEL,
    NUMERIC_FEATURES,
    ORIGIN,
    TARGET,
    clean_features,
)
from delaylab.operators.sampling import get_train_test_sets, split_bucket
from delaylab.plans.inputs import (
    open_archived_topic,
    restore_delivered_files,
    load_delivered_records,
    history,
    resolve_output_dir,
    load_split_history,
)
from delaylab.schemas import CSV_SCHEMA, FLIGHTS, RECORD_ID
from delaylab.sources.stores import FolderStore, compute_fingerprint
from delaylab.sources.tables import load_table
from delaylab.sources.topics import FolderTopic
from delaylab.streaming.runner import run_incremental
from delaylab.streaming.scoring import classify_messages
from delaylab.workspace import materialize


def analyze_delays(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fallbacks: Sequence[str] = (),
) -> DataFrame:
    """Fit and evaluate the three models on the delivered files, and write the detailed reports."""
    analysis = analyze_files(
        spark, [restore_delivered_files(spark, data_dir), *fallbacks], CSV_SCHEMA
    )
    analysis.write_classifier_reports(resolve_output_dir(spark, output_dir))
    return analysis.summary()


def publish_ingest_analyze(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run end to end: publish the delivered files, ingest them, and analyze the stored records."""
    base_dir = resolve_output_dir(spark, output_dir)
    result = ingest_and_analyze(
        spark,
        source=restore_delivered_files(spark, data_dir),
        topic=FolderTopic(spark, f"{base_dir}/topic"),
        collection=FolderStore(spark, f"{base_dir}/collection"),
        checkpoint=f"{base_dir}/checkpoint",
        schema=CSV_SCHEMA,
    )
    return result.summary()


def evaluate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all three models on held-out historical data, split randomly rather than by ID."""
    return analyze(history(spark, data_dir).drop(RECORD_ID)).summary()


def logistic_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logistic regression predictions for the test set."""
    return _predict_test_set(spark, data_dir, logistic_regression())


def forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return random forest predictions for the test set."""
    return _predict_test_set(spark, data_dir, random_forest())


def tree_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regression tree's predicted delay minutes for the test set."""
    return _predict_test_set(spark, data_dir, regression_tree())


def leak_free_forest(
    spark: SparkSession, data_dir: str, inputs: Sequence[str] = LEAK_FREE_INPUTS
) -> DataFrame:
    """Return forest predictions without the label-defining feature, to avoid target leakage."""
    return _predict_test_set(spark, data_dir, random_forest(), inputs)


def saved_model_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delivery: str = "archive",
) -> DataFrame:
    """Train on the history once, save the models, and reload them to score the deliveries."""
    base_dir = resolve_output_dir(spark, output_dir)
    registry = ModelRegistry(spark, f"{base_dir}/models")
    if not registry.has("history"):
        registry.save(
            "history", _fit(spark, data_dir, random_forest(), regression_tree())
        )

    features = clean_features(load_delivered_records(spark, data_dir), [RECORD_ID])
    predictions = score(registry.load("history"), features).select(
        RECORD_ID,
        ORIGIN,
        LABEL,
        TARGET,
        col("forest_prediction").alias("predicted_delayed"),
        col("tree_prediction").alias("predicted_minutes"),
    )
    table = FolderStore(spark, f"{base_dir}/predictions")
    table.append(
        predictions,
        delivery,
        compute_fingerprint(load_table(spark, data_dir, "csv_lines")),
    )
    return table.read()


def stream_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify unread messages with a forest trained on the history, and return all predictions."""
    base_dir = resolve_output_dir(spark, output_dir)
    registry = ModelRegistry(spark, f"{base_dir}/models")
    pipeline = registry.load_or_fit(
        "history", lambda: _fit(spark, data_dir, random_forest())
    )
    table = FolderStore(spark, f"{base_dir}/predictions")
    messages = open_archived_topic(spark, data_dir).subscribe()
    run_incremental(
        classify_messages(messages, pipeline, "forest", table), f"{base_dir}/checkpoint"
    )
    return table.read()


def logistic_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit regularized logistic regression weights on reports with flights and delay minutes > 0."""
    train, _ = get_train_test_sets(load_split_history(spark, data_dir, keep=[FLIGHTS]))
    filtered_train = train.filter((col(FLIGHTS) > 0) & (col(TARGET) > 0))
    return fit_logistic_weights(filtered_train, LABEL, NUMERIC_FEATURES)


def tree_depth_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate tree depths on the training set; return per-fold errors and the best depth."""
    train, _ = get_train_test_sets(load_split_history(spark, data_dir))
    return trees.cross_validate_depth(train, split_bucket(RECORD_ID))


def tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fitted regression tree as a table of readable, portable decision rules."""
    train, _ = get_train_test_sets(load_split_history(spark, data_dir))
    return trees.extract_tree_rules(train)


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the seven features by their importance in the fitted random forest."""
    pipeline = _fit(spark, data_dir, random_forest())
    return trees.compute_feature_importance(
        spark, get_fitted_models(pipeline)["forest"]
    )


def _fit(spark: SparkSession, data_dir: str, *learners: Predictor) -> PipelineModel:
    train, _ = get_train_test_sets(load_split_history(spark, data_dir))
    return fit_pipeline(train, *learners)


def _predict_test_set(
    spark: SparkSession,
    data_dir: str,
    learner: Predictor,
    inputs: Sequence[str] = MODEL_INPUTS,
) -> DataFrame:
    # Materialize the cleaned, split features: fitting reads them twice and scoring once more.
    train, test = get_train_test_sets(
        materialize(load_split_history(spark, data_dir), "features")
    )
    scored = score_held_out(
        fit_pipeline(train, learner, inputs=inputs), test, [RECORD_ID]
    )
    return with_model_outputs(scored, get_learner_name(learner))
