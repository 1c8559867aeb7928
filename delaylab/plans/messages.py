"""Ingest and profile topic messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from delaylab.jobs.workflow import ingest
from delaylab.operators.messages import (
    PAYLOAD,
    compute_publication_lag,
    profile_message_keys,
    recover_reports,
)
from delaylab.plans.inputs import open_archived_topic, resolve_output_dir
from delaylab.schemas import (
    DOCUMENT_MESSAGE_SCHEMA,
    RECORD_ID,
    REPORT_MESSAGE_SCHEMA,
    column_name,
)
from delaylab.sources.stores import FolderStore
from delaylab.streaming.ingest import (
    append_deduplicated,
    extract_message_features,
    append_validated,
)
from delaylab.streaming.runner import run_incremental
from delaylab.streaming.sinks import document_sink
from delaylab.workspace import write_table


def ingest_topic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append a six-field document for every unread message, and return the collection."""
    base_dir = resolve_output_dir(spark, output_dir)
    collection = FolderStore(spark, f"{base_dir}/collection")
    ingest(open_archived_topic(spark, data_dir), collection, f"{base_dir}/checkpoint")
    return collection.read()


def stream_dead_letters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest with validation, and return the messages quarantined to prevent data loss."""
    base_dir = resolve_output_dir(spark, output_dir)
    collection = FolderStore(spark, f"{base_dir}/collection")
    quarantine = FolderStore(spark, f"{base_dir}/quarantine")
    messages = open_archived_topic(spark, data_dir).subscribe()
    writer = append_validated(messages, DOCUMENT_MESSAGE_SCHEMA, collection, quarantine)
    run_incremental(writer, f"{base_dir}/checkpoint")
    return quarantine.read().drop(PAYLOAD)


def stream_drop_republished(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest messages, deduplicating by payload, and return the collection."""
    base_dir = resolve_output_dir(spark, output_dir)
    collection = FolderStore(spark, f"{base_dir}/collection")
    messages = open_archived_topic(spark, data_dir).subscribe()
    run_incremental(
        append_deduplicated(messages, DOCUMENT_MESSAGE_SCHEMA, collection),
        f"{base_dir}/checkpoint",
    )
    return collection.read()


def stream_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the clean features of every unread message, and return the feature table."""
    base_dir = resolve_output_dir(spark, output_dir)
    table = FolderStore(spark, f"{base_dir}/features")
    features = extract_message_features(
        open_archived_topic(spark, data_dir).subscribe()
    )
    run_incremental(document_sink(features, table), f"{base_dir}/checkpoint")
    return table.read()


def topic_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill a new table with all report fields from the full topic, matching keys leniently."""
    schema = StructType(
        [f for f in REPORT_MESSAGE_SCHEMA if column_name(f.name) != RECORD_ID]
    )
    path = f"{resolve_output_dir(spark, output_dir)}/reports"
    messages = open_archived_topic(spark, data_dir).read()
    return write_table(recover_reports(messages, schema, keep=["message_id"]), path)


def message_key_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile published JSON keys and value types to detect drift from the consumer's schema."""
    return profile_message_keys(open_archived_topic(spark, data_dir).read())


def publication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute publication lag per reporting month to show when its totals are final."""
    return compute_publication_lag(open_archived_topic(spark, data_dir).read())
