"""Streaming monitoring tables. Each call processes new data incrementally and returns the table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from delaylab.operators.delay_reports import AIRPORT_MONTH_KEYS
from delaylab.plans.inputs import open_archived_topic, resolve_output_dir
from delaylab.schemas import AIRPORT
from delaylab.sources.stores import KeyedStore
from delaylab.sources.tables import stream_table
from delaylab.streaming import aggregates
from delaylab.streaming.runner import run_incremental
from delaylab.streaming.sinks import upsert_sink


def stream_airport_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track flight and delay totals per airport and month, flagging over 15 minutes per flight."""
    totals = aggregates.airport_totals(open_archived_topic(spark, data_dir).subscribe())
    return _upsert_and_read(totals, AIRPORT_MONTH_KEYS, output_dir)


def stream_daily_volume(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track daily counts of messages, bytes, decoding failures and late reports."""
    volume = aggregates.daily_volume(open_archived_topic(spark, data_dir).subscribe())
    return _upsert_and_read(volume, ["publish_day"], output_dir)


def stream_latest_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track the latest report per airport; late reports for older months never overwrite it."""
    reports = aggregates.latest_reports(
        open_archived_topic(spark, data_dir).subscribe()
    )
    return _upsert_and_read(reports, [AIRPORT], output_dir)


def stream_accuracy_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each classifier's accuracy over sliding four-week windows to detect degradation."""
    windowed_accuracy = aggregates.compute_sliding_accuracy(
        stream_table(spark, data_dir, "class_scores")
    )
    return _upsert_and_read(
        windowed_accuracy, ["model_name", "window_start"], output_dir
    )


def _upsert_and_read(
    df: DataFrame, keys: Sequence[str], output_dir: str | None
) -> DataFrame:
    spark = df.sparkSession
    base_dir = resolve_output_dir(spark, output_dir)
    store = KeyedStore(spark, f"{base_dir}/table", keys)
    run_incremental(upsert_sink(df, store), f"{base_dir}/checkpoint")
    return store.read()
