"""Tests for train/test splits, sampling and row count checks."""

from collections import Counter
from math import sqrt

import pytest
from pyspark.sql.functions import col, desc

from delaylab.jobs.analysis import stage_report, write_features
from delaylab.operators import gates, sampling
from delaylab.plans import features
from tests.comparing import assert_same_rows
from tests.made_up import frame, report


def test_random_split_preserves_rows_and_is_deterministic(spark, odd_tables):
    split_df = features.random_split(spark, odd_tables)
    clean_df = features.clean_features(spark, odd_tables).drop("record_id")
    assert_same_rows(split_df.drop("side"), clean_df.collect())
    assert_same_rows(split_df, features.random_split(spark, odd_tables).collect())


def test_random_split_distributes_duplicate_rows_across_splits(spark):
    df = spark.range(0, 9000, numPartitions=3).select((col("id") % 3).alias("kind"))
    counts = Counter(map(tuple, sampling.with_split(df).collect()))
    assert all(
        abs(counts[kind, "train"] - 2100) <= 2.5 * sqrt(3000) for kind in range(3)
    )


def test_random_split_ignores_row_order_within_partitions(spark):
    df = spark.range(0, 300, numPartitions=3)
    reversed_df = df.sortWithinPartitions(desc("id")).rdd.toDF(df.schema)
    assert_same_rows(
        sampling.with_split(reversed_df), sampling.with_split(df).collect()
    )


@pytest.mark.parametrize("key", [None, "id"])
def test_splits_are_disjoint_complete_and_weighted(spark, key):
    train_df, test_df = sampling.train_test_split(
        spark.range(2000), weights=(1, 3), key=key
    )
    assert_same_rows(train_df.union(test_df), [(i,) for i in range(2000)])
    assert abs(train_df.count() - 500) <= 2.5 * sqrt(2000)


@pytest.mark.parametrize("weights", [(0, 0), (-1, 2)])
def test_invalid_weights_are_rejected(spark, weights):
    with pytest.raises(ValueError, match="Weights"):
        sampling.with_split(spark.range(1), weights)


def test_limit_rows_applies_limit_and_optional_ordering(spark):
    df = spark.range(100)
    assert sampling.limit_rows(df).count() == 10
    assert_same_rows(sampling.limit_rows(df, 2, [desc("id")]), [(99,), (98,)])


def test_minimum_row_count_is_inclusive(spark):
    assert gates.count_rows(gates.require_min_rows(spark.range(1000))).first().n == 1000
    with pytest.raises(gates.RowCountError, match="'raw' has 999 rows"):
        gates.require_min_rows(spark.range(999))
    with pytest.raises(gates.RowCountError, match="'train' has 0 rows"):
        gates.require_nonempty(spark.range(0))


def test_enforced_stage_report_raises_for_first_failing_stage(spark):
    same_airport_df = frame(spark, "delay_stats", [report(i) for i in range(20)])
    assert all(
        row.passed for row in stage_report(same_airport_df, 20, enforce=True).collect()
    )
    distinct_airports_df = frame(
        spark, "delay_stats", [report(i, airport=str(i)) for i in range(20)]
    )
    with pytest.raises(gates.RowCountError, match="'scored' has 0 rows"):
        stage_report(distinct_airports_df, 20, enforce=True)


def test_feature_table_reports_raw_and_clean_row_counts(spark, tmp_path):
    reports = frame(spark, "delay_stats", [report(1), report(2, flights=0)])
    table = write_features(reports, str(tmp_path / "features"))
    assert (table.raw_rows, table.clean_rows, table.rows.first().record_id) == (2, 1, 1)
