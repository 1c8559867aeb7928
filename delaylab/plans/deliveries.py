"""Read, validate and publish the delivered CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from delaylab.functions.json_codec import json_encode
from delaylab.jobs.upkeep import load_delivery
from delaylab.jobs.workflow import publish_and_ingest, publish_files
from delaylab.operators.deliveries import infer_column_types
from delaylab.operators.gates import count_rows
from delaylab.plans.inputs import restore_delivered_files, history, resolve_output_dir
from delaylab.schemas import CSV_SCHEMA
from delaylab.sources import csv_files
from delaylab.sources.addresses import open_store, open_topic
from delaylab.sources.stores import FolderStore
from delaylab.sources.tables import load_table, stream_table
from delaylab.sources.topics import FolderTopic, publish_to_topic
from delaylab.streaming.ingest import publish_csv_lines
from delaylab.streaming.runner import run_incremental


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all delivered records as typed rows with normalized column names."""
    return csv_files.csv_scan(
        spark, restore_delivered_files(spark, data_dir), CSV_SCHEMA
    )


def csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types per file to find numeric columns that would be inferred as strings."""
    return infer_column_types(load_table(spark, data_dir, "csv_lines"), CSV_SCHEMA)


def csv_validated_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delivery: str = "archive",
) -> DataFrame:
    """Load valid records, quarantine invalid lines, and return per-file line counts by status."""
    base_dir = resolve_output_dir(spark, output_dir)
    table, quarantine = (
        FolderStore(spark, f"{base_dir}/{n}") for n in ("reports", "quarantine")
    )
    return load_delivery(
        load_table(spark, data_dir, "csv_lines"), table, quarantine, delivery
    )


def publish_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish every delivered record as one JSON message, and return the topic's messages."""
    topic = FolderTopic(spark, f"{resolve_output_dir(spark, output_dir)}/topic")
    publish_files(spark, restore_delivered_files(spark, data_dir), topic, CSV_SCHEMA)
    return _read_message_values(topic)


def replay_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the full history for a new consumer, and return the topic's messages."""
    topic = FolderTopic(spark, f"{resolve_output_dir(spark, output_dir)}/topic")
    publish_to_topic(json_encode(history(spark, data_dir)), topic)
    return _read_message_values(topic)


def stream_file_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the CSV lines that arrived since the last run, each with its ``line_id``."""
    base_dir = resolve_output_dir(spark, output_dir)
    topic = FolderTopic(spark, f"{base_dir}/topic")
    lines = stream_table(spark, data_dir, "csv_lines")
    run_incremental(
        publish_csv_lines(lines, topic, keep=["line_id"]), f"{base_dir}/checkpoint"
    )
    return _read_message_values(topic, "line_id")


def live_broker_to_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topic: str | None = None,
    collection: str | None = None,
) -> DataFrame:
    """Publish deliveries to the broker at ``topic`` and ingest into the database at ``collection``.

    An omitted address falls back to a directory. Returns a single row with the formats actually
    used and the counts of messages ``published`` and documents ``stored``.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    target_topic = open_topic(spark, topic or f"{base_dir}/topic")
    store = open_store(spark, collection or f"{base_dir}/collection")
    csv_dir = restore_delivered_files(spark, data_dir)
    published_count = publish_and_ingest(
        spark, csv_dir, target_topic, store, f"{base_dir}/checkpoint", CSV_SCHEMA
    )
    return count_rows(store.read()).select(
        lit(target_topic.format).alias("topic_format"),
        lit(store.format).alias("collection_format"),
        lit(published_count).cast("long").alias("published"),
        col("n").alias("stored"),
    )


def _read_message_values(topic: FolderTopic, *keep: str) -> DataFrame:
    return topic.read().select(*keep, col("payload").cast("string").alias("value"))
