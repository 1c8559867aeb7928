"""Check that feature preparation, which keeps no in-memory state, matches MLlib's indexer and scaler."""

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql.functions import col, count, lit

from delaylab.models.indexing import INDEX_COLUMNS, category_index
from delaylab.models.preparation import MODEL_INPUTS, FEATURES_COLUMN, fit_preparation
from delaylab.operators import moments
from delaylab.operators.features import clean_features
from delaylab.operators.sampling import get_train_test_sets
from delaylab.plans.features import prepared_features
from delaylab.plans.inputs import load_split_history
from delaylab.sources.tables import create_local_table
from tests.comparing import assert_same_rows
from tests.made_up import frame, report


def collect_vectors(df):
    return [
        (row.record_id, *row[FEATURES_COLUMN].toArray().tolist())
        for row in df.collect()
    ]


def test_feature_vectors_match_mllib(spark, odd_tables):
    split_df = load_split_history(spark, odd_tables)
    indexer_params = {
        "inputCols": list(INDEX_COLUMNS),
        "outputCols": list(INDEX_COLUMNS.values()),
    }
    stages = [
        StringIndexer(**indexer_params, handleInvalid="skip"),
        VectorAssembler(inputCols=list(MODEL_INPUTS), outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol=FEATURES_COLUMN),
    ]
    expected_df = (
        Pipeline(stages=stages)
        .fit(get_train_test_sets(split_df)[0])
        .transform(split_df)
    )
    actual_df = prepared_features(spark, odd_tables, with_vector=True)
    assert_same_rows(collect_vectors(actual_df), collect_vectors(expected_df))


@pytest.mark.parametrize(
    "invalid, wanted",
    [("skip", [("a", 3.0)]), ("keep", [("a", 3.0), ("q", None), (None, None)])],
)
def test_unseen_and_null_values_are_skipped_or_kept(spark, invalid, wanted):
    train = create_local_table(spark, [*"ccbbazzz", (None,)], "x string")
    model = category_index({"x": "number"}, invalid).fit(train)
    assert_same_rows(
        model.transform(create_local_table(spark, ["q", "a", (None,)], "x string")),
        wanted,
    )


@pytest.mark.parametrize("copies", [1, 3])
def test_features_with_zero_training_variance_scale_to_zero(spark, copies):
    train = clean_features(frame(spark, "delay_stats", [report(minutes=10)] * copies))
    test = clean_features(
        frame(spark, "delay_stats", [report(minutes=9000)]), ["record_id"]
    )
    assert collect_vectors(fit_preparation(train).transform(test)) == [(1, *[0.0] * 7)]


def test_unknown_input_columns_are_rejected(spark):
    with pytest.raises(ValueError, match="weather"):
        fit_preparation(clean_features(frame(spark, "delay_stats", [])), ["weather"])


def test_merged_stddev_is_numerically_stable_for_large_values(spark):
    rows = [(i * i % 17, 1e8 + i % 7) for i in range(500)]
    grouped = create_local_table(spark, rows, "part int, x double").groupBy("part")
    summary = moments.summary(lit("x"), col("x")).alias("summary")
    summaries = grouped.agg(count("*").alias("n_rows"), summary)
    expected_std = np.std([x for _, x in rows], ddof=1)
    assert moments.merge_summaries(summaries).first() == (
        "x",
        500,
        pytest.approx(expected_std),
        1e8,
        1e8 + 6,
    )
