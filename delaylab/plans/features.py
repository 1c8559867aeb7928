"""Feature engineering stages from raw history to model inputs, each exposed as a DataFrame."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from delaylab.functions.columns import any_null
from delaylab.jobs.analysis import stage_report, write_features
from delaylab.models import indexing, preparation
from delaylab.operators import features, sampling
from delaylab.operators.features import CATEGORIES, LABEL, TARGET
from delaylab.operators.sampling import SPLIT_COLUMN, get_train_test_sets
from delaylab.plans.inputs import history, resolve_output_dir, load_split_history
from delaylab.schemas import RECORD_ID


def delay_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the label, target and ratio features for every report, before any cleaning."""
    return features.delay_features(history(spark, data_dir), [RECORD_ID])


def clean_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the feature table used for model training, dropping incomplete rows."""
    path = f"{resolve_output_dir(spark, output_dir)}/features"
    return write_features(history(spark, data_dir), path).rows


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clean report's hash bucket and assignment in the 70/30 train/test split by ID."""
    bucket = sampling.split_bucket(RECORD_ID).alias("bucket")
    return load_split_history(spark, data_dir).select(RECORD_ID, bucket, SPLIT_COLUMN)


def split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training, test and total row counts."""
    return sampling.split_counts(load_split_history(spark, data_dir))


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a seeded random 70/30 train/test split to the clean features; no ID is required."""
    return sampling.with_split(features.clean_features(history(spark, data_dir)))


def row_gates(spark: SparkSession, data_dir: str, enforce: bool = False) -> DataFrame:
    """Check each stage's row count against its minimum; raise on failure if ``enforce`` is set."""
    return stage_report(history(spark, data_dir), enforce=enforce)


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index airports and carrier lists by descending frequency in the training set."""
    train, _ = get_train_test_sets(load_split_history(spark, data_dir))
    return indexing.category_index().fit(train).vocabulary


def feature_scales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training-set standard deviation used to scale each feature."""
    train, _ = get_train_test_sets(load_split_history(spark, data_dir))
    return preparation.feature_scales(train)


def prepared_features(
    spark: SparkSession, data_dir: str, with_vector: bool = False
) -> DataFrame:
    """Return the seven scaled features for both splits, optionally with the ``features`` vector."""
    split_history = load_split_history(spark, data_dir)
    train, _ = get_train_test_sets(split_history)
    scaled_cols = [
        col(preparation.scaled(name)).alias(name) for name in preparation.MODEL_INPUTS
    ]
    vector_cols = [preparation.FEATURES_COLUMN] if with_vector else []
    prepared = preparation.fit_preparation(train).transform(split_history)
    return prepared.select(
        RECORD_ID, SPLIT_COLUMN, LABEL, TARGET, *scaled_cols, *vector_cols
    )


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test reports that scoring drops for an airport or carrier list unseen in training."""
    train, test = get_train_test_sets(load_split_history(spark, data_dir))
    indexer = indexing.category_index(invalid="keep").fit(train)
    return (
        indexer.transform(test)
        .filter(any_null(indexer.getOutputCols()))
        .select(
            RECORD_ID,
            *CATEGORIES,
            LABEL,
            isnull("origin_index").alias("new_airport"),
            isnull("carrier_index").alias("new_carrier_list"),
        )
    )
