"""Streaming aggregations, written to a table by :func:`delaylab.streaming.sinks.upsert_sink`.

Reports can arrive months late and must still be counted, so there is no watermark and state holds
one row per key. Partial aggregation before the shuffle keeps hot keys from causing skew.
Given a batch DataFrame, each function returns the equivalent stream's final result.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, window

from delaylab.functions import months
from delaylab.functions.columns import all_null
from delaylab.operators.delay_reports import (
    AIRPORT_MONTH_KEYS,
    TRAFFIC_COLUMNS,
    has_traffic,
    traffic_aggs,
    with_delay_metrics,
)
from delaylab.operators.features import LABEL
from delaylab.operators.latest import get_latest_per_key
from delaylab.operators.messages import decode_documents, payload_bytes
from delaylab.operators.metrics import PREDICTION, is_valid_classification
from delaylab.schemas import AIRPORT, DOCUMENT_COLUMNS, TIME_LABEL

# A report is late if published at least this many calendar months after its reporting month.
LATE_AFTER_MONTHS = 2


def airport_totals(messages: DataFrame) -> DataFrame:
    """Aggregate traffic, delay metrics and the latest publish time per airport and time label."""
    totals = (
        decode_documents(messages, keep=["published_at"])
        .filter(has_traffic() & col(TIME_LABEL).isNotNull())
        .groupBy(*AIRPORT_MONTH_KEYS)
        .agg(*traffic_aggs(), F.max("published_at").alias("last_published_at"))
    )
    return with_delay_metrics(totals).select(
        *AIRPORT_MONTH_KEYS,
        *TRAFFIC_COLUMNS,
        "avg_delay",
        "is_delayed",
        "last_published_at"
    )


def daily_volume(messages: DataFrame) -> DataFrame:
    """Count messages, bytes, all-null decoded documents and late reports per UTC publish date."""
    enriched_messages = messages.withColumns(
        {"publish_day": months.utc_date(col("published_at")), "size": payload_bytes()}
    )
    lag_months = months.months_since(col(TIME_LABEL), col("publish_day"))
    return (
        decode_documents(enriched_messages, keep=["publish_day", "size"])
        .groupBy("publish_day")
        .agg(
            count("*").alias("messages"),
            F.sum("size").alias("payload_bytes"),
            count_if(all_null(DOCUMENT_COLUMNS)).alias("blank_docs"),
            count_if(lag_months >= LATE_AFTER_MONTHS).alias("late_reports"),
        )
    )


def latest_reports(messages: DataFrame) -> DataFrame:
    """Return the full report for each airport's latest month, preferring the last published."""
    metadata_columns = ["message_id", "published_at"]
    valid_reports = (
        decode_documents(messages, keep=metadata_columns)
        .filter(col(AIRPORT).isNotNull() & months.is_month_label(col(TIME_LABEL)))
        .select(*DOCUMENT_COLUMNS, *metadata_columns)
    )
    return get_latest_per_key(
        valid_reports, [AIRPORT], [TIME_LABEL, "published_at", "message_id"]
    )


def compute_sliding_accuracy(
    scores: DataFrame, duration: str = "28 days", slide: str = "7 days"
) -> DataFrame:
    """Compute accuracy and false negatives per classifier over sliding windows of ``scored_at``.

    Windows are aligned to the Unix epoch, so weekly ones start on Thursdays at midnight UTC.
    """
    actual = col(LABEL)
    predicted = col(PREDICTION)
    return (
        scores.filter(is_valid_classification(LABEL))
        .groupBy(
            "model_name",
            window("scored_at", duration, slide)["start"].alias("window_start"),
        )
        .agg(
            count("*").alias("n_rows"),
            count_if(actual == predicted).alias("correct_rows"),
            count_if(actual > predicted).alias("missed_delays"),
        )
        .withColumn("accuracy", col("correct_rows") / col("n_rows"))
    )
