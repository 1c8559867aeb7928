"""Data quality checks and feature profiling for the historical reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, substring, when

from delaylab.functions.months import is_month_label, label_year
from delaylab.operators import feature_audit, quality, sketches, timelines
from delaylab.operators.features import LABEL, NUMERIC_FEATURES, TARGET, clean_features
from delaylab.plans.inputs import history
from delaylab.schemas import AIRPORT, CARRIERS, RECORD_ID, TIME_LABEL


def cleaning_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reports dropped during cleaning, by airport and reason."""
    return quality.cleaning_loss(history(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null, zero and distinct counts and the value range for each raw column."""
    reports = history(spark, data_dir).drop(RECORD_ID)
    return quality.column_profile(reports, reports.columns)


def implausible_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid, inconsistent or duplicate reports, which cleaning does not check for."""
    return quality.implausible_records(history(spark, data_dir))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the months missing from each airport's history so they can be backfilled."""
    return timelines.find_reporting_gaps(history(spark, data_dir))


def category_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find airport codes and carrier lists that differ only in case, whitespace or order."""
    return quality.find_spelling_variants(history(spark, data_dir))


def target_leak_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit target leakage: how well each feature alone predicts the label and delay minutes."""
    features = clean_features(history(spark, data_dir))
    audit = feature_audit.target_leak_audit(features, NUMERIC_FEATURES, LABEL, TARGET)
    return audit.withColumnRenamed("correlation", "minutes_correlation")


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's year-over-year distribution drift to help decide when to retrain."""
    time_label = col(TIME_LABEL)
    df = history(spark, data_dir).filter(is_month_label(time_label))
    features = clean_features(
        df.withColumn("report_year", label_year(time_label)), ["report_year"]
    )
    return feature_audit.compute_yearly_drift(features, NUMERIC_FEATURES, "report_year")


def feature_bin_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the edges of 32 equal-frequency bins for each numeric feature."""
    return sketches.compute_bin_edges(
        clean_features(history(spark, data_dir)), NUMERIC_FEATURES
    )


def category_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of airports, carrier lists and their pairs to size vocabularies."""
    time_label = col(TIME_LABEL)
    return sketches.estimate_distinct_counts(
        history(spark, data_dir).filter(isnotnull(AIRPORT) & isnotnull(CARRIERS)),
        period=when(is_month_label(time_label), substring(time_label, 1, 4)),
        counted={
            "airports": [AIRPORT],
            "carrier_lists": [CARRIERS],
            "pairs": [AIRPORT, CARRIERS],
        },
    )


def frequent_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the airports and carrier lists that appear in at least 1% of reports."""
    return sketches.find_frequent_values(history(spark, data_dir), [AIRPORT, CARRIERS])
