"""Define, fit and apply the three learners on top of shared preprocessing stages.

Output columns are prefixed with the learner's name, e.g. ``forest_prediction`` and
``forest_probability``, so several models can share a pipeline and score a table in a single pass.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.ml import PipelineModel, PredictionModel, Predictor
from pyspark.ml.classification import (
    ClassificationModel,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.ml.util import HasTrainingSummary
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from delaylab.models.preparation import (
    MODEL_INPUTS,
    FEATURES_COLUMN,
    prepared_for_fitting,
    scaled,
)
from delaylab.operators.features import LABEL, TARGET
from delaylab.operators.sampling import SEED
from delaylab.parallel import run_concurrently
from delaylab.workspace import cached, scratch_space

_PREDICTION_SUFFIX = "_prediction"
# Declaring the classes saves the forest a pass over the data and keeps both even if one is absent.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


def logistic_regression(
    label: str = LABEL, max_iter: int = 10, name: str = "logistic"
) -> LogisticRegression:
    """Create an unregularised binary logistic regression with an intercept."""
    return LogisticRegression(
        maxIter=max_iter, **_classifier_column_params(label, name)
    )


def random_forest(
    label: str = LABEL, n_trees: int = 30, seed: int = SEED, name: str = "forest"
) -> RandomForestClassifier:
    """Create a binary random forest with MLlib defaults: depth 5, 32 bins, Gini, bootstrapping."""
    return RandomForestClassifier(
        numTrees=n_trees, seed=seed, **_classifier_column_params(label, name)
    )


def regression_tree(
    label: str = TARGET, max_depth: int = 8, seed: int = SEED, name: str = "tree"
) -> DecisionTreeRegressor:
    """Create a regression tree with 32 bins per feature. ``seed`` controls the binning sample."""
    return DecisionTreeRegressor(
        maxDepth=max_depth, seed=seed, **_column_params(label, name)
    )


def fit_pipeline(
    train: DataFrame,
    *learners: Predictor,
    inputs: Sequence[str] = MODEL_INPUTS,
    partitions: int | None = None,
) -> PipelineModel:
    """Fit the preprocessing stages once on clean training data, then all learners concurrently.

    For ``partitions``, see :func:`prepared_for_fitting`.
    """
    # Always keep both targets so a model does not depend on which other learners are fitted.
    labels = sorted({LABEL, TARGET, *(learner.getLabelCol() for learner in learners)})
    with prepared_for_fitting(train, labels, inputs, partitions) as (
        preprocessor,
        prepared,
    ):
        tasks = [partial(_fit, learner, prepared) for learner in learners]
        return PipelineModel(
            [*preprocessor.stages, *run_concurrently(train.sparkSession, tasks)]
        )


def get_learner_name(learner: Predictor | PredictionModel) -> str:
    """Return the name of a learner or fitted model, derived from its prediction column."""
    return learner.getPredictionCol().removesuffix(_PREDICTION_SUFFIX)


def get_fitted_models(pipeline: PipelineModel) -> dict[str, PredictionModel]:
    """Return the pipeline's prediction models, keyed by name."""
    return {
        get_learner_name(s): s
        for s in pipeline.stages
        if isinstance(s, PredictionModel)
    }


def score(pipeline: PipelineModel, features: DataFrame) -> DataFrame:
    """Add every model's outputs to clean feature rows, dropping rows with unseen categories.

    Classifiers output the probability of class 1 and predict 1 when it is strictly above 0.5.
    """
    scored = pipeline.transform(features).drop(
        FEATURES_COLUMN, *map(scaled, MODEL_INPUTS)
    )
    for model in get_fitted_models(pipeline).values():
        if isinstance(model, ClassificationModel):
            probability_col = model.getProbabilityCol()
            prediction_col = model.getPredictionCol()
            scored = scored.withColumn(
                probability_col, vector_to_array(col(probability_col))[1]
            )
            scored = scored.withColumn(
                prediction_col, (col(probability_col) > 0.5).cast("int")
            )
    return scored


@contextmanager
def scored_batch(pipeline: PipelineModel, features: DataFrame) -> Iterator[DataFrame]:
    """Yield a micro-batch scored with :func:`score`. Use the result only within the context.

    The batch is computed once. A large vocabulary is pruned to its values to avoid a shuffle.
    """
    indexer, *remaining_stages = pipeline.stages
    if indexer.is_broadcast:
        yield score(pipeline, features)
        return
    with cached(features), scratch_space(features.sparkSession, "batch") as path:
        batch_pipeline = PipelineModel(
            [indexer.narrowed_to(features, path), *remaining_stages]
        )
        yield score(batch_pipeline, features)


def with_model_outputs(scored: DataFrame, name: str) -> DataFrame:
    """Rename one model's output columns to ``prediction`` and ``probability``."""
    return scored.withColumnsRenamed(
        {f"{name}_{c}": c for c in ("prediction", "probability")}
    )


def _column_params(label: str, name: str) -> dict[str, str]:
    return {
        "featuresCol": FEATURES_COLUMN,
        "labelCol": label,
        "predictionCol": name + _PREDICTION_SUFFIX,
    }


def _classifier_column_params(label: str, name: str) -> dict[str, str]:
    return _column_params(label, name) | {
        "probabilityCol": f"{name}_probability",
        "rawPredictionCol": "",
    }


def _fit(learner: Predictor, prepared: DataFrame) -> PredictionModel:
    if isinstance(learner, RandomForestClassifier):
        prepared = prepared.withMetadata(learner.getLabelCol(), _BINARY_LABEL_METADATA)
    model = learner.fit(prepared)
    if isinstance(model, HasTrainingSummary):
        # Clear the summary, which would serialize the session into every scoring task. In Spark 4.1
        # that fails once anything in the session has used an Observation.
        model._java_obj.setSummary(prepared.sparkSession._jvm.scala.Option.empty())
    return model
