"""Topics of keyless JSON messages, backed by Kafka or by a directory when no broker is available.

Both backends use the same envelope schema, so downstream code works with either.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    shiftleft,
    spark_partition_id,
    struct,
)

from delaylab.sources.filesystem import Folder
from delaylab.sources.stores import FolderStore
from delaylab.sources.tables import create_file_stream_reader
from delaylab.workspace import collect_aggregates

log = logging.getLogger(__name__)

# Schema of the messages that subscribers receive. message_id is unique within a topic.
ENVELOPE_SCHEMA = (
    "message_id bigint, topic_partition int, published_at timestamp, payload binary"
)

# Maximum number of Kafka messages per core in one micro-batch.
BATCH_MESSAGES_PER_CORE = 2_000_000

_PARTITION_BITS = 16


class Topic(Protocol):
    """An append-only log of messages."""

    format: str
    """The Spark data source format."""

    def send(self, messages: DataFrame, batch_name: str | None = None) -> DataFrame:
        """Append each ``value``, with other columns as metadata. Return one row per message."""

    def subscribe(self, starting_offsets: str = "earliest") -> DataFrame:
        """Return a stream of envelopes. ``starting_offsets`` only applies to a new checkpoint."""


class FolderTopic:
    """A topic backed by a directory of Parquet files, read with Spark's file stream source.

    A named batch is appended exactly once, with IDs greater than all earlier ones. If two writes
    run concurrently, one fails. Micro-batches are limited by size, or by ``max_files_per_batch``
    if it is set.
    """

    format = FolderStore.format

    def __init__(
        self, spark: SparkSession, path: str, max_files_per_batch: int | None = None
    ):
        self._log = FolderStore(spark, path)
        self._max_files_per_batch = max_files_per_batch
        # Contains a single marker whose name is the next available message ID.
        self._mark = Folder(spark, f"{self._log.path}/_next_id")

    def send(self, messages: DataFrame, batch_name: str | None = None) -> DataFrame:
        """Append each ``value``, with other columns as metadata. Return the stored envelopes."""
        batch_name = batch_name or uuid4().hex
        first_id = self._next_id()
        envelopes = messages.select(
            (monotonically_increasing_id() + first_id).alias("message_id"),
            spark_partition_id().alias("topic_partition"),
            current_timestamp().alias("published_at"),
            col("value").cast("binary").alias("payload"),
            *_get_metadata_columns(messages),
        )

        def reserve_ids(batch_path: str) -> None:
            self._mark.rename(
                str(first_id), str(max(first_id + 1, self._id_after(batch_path)))
            )

        self._log.append_then(envelopes, batch_name, reserve_ids)
        return self._log.read(batch_name)

    def subscribe(self, starting_offsets: str = "earliest") -> DataFrame:
        """Return a stream of envelopes, starting from the earliest message."""
        if starting_offsets != "earliest":
            raise ValueError(
                f"A folder topic can only be read from 'earliest', not {starting_offsets!r}"
            )
        reader = create_file_stream_reader(
            self._log.spark, self._max_files_per_batch
        ).schema(ENVELOPE_SCHEMA)
        return reader.parquet(self._log.path, recursiveFileLookup=True)

    def read(self) -> DataFrame:
        """Read all stored envelopes and their metadata columns as a batch DataFrame."""
        return self._log.read()

    def _next_id(self) -> int:
        if not self._mark.children():
            self._mark.create(
                str(0 if self._log.is_empty() else self._id_after(self._log.path))
            )
        return max(map(int, self._mark.children()))

    def _id_after(self, path: str) -> int:
        envelopes = self._log.spark.read.schema(ENVELOPE_SCHEMA).parquet(
            path, recursiveFileLookup=True
        )
        return collect_aggregates(
            envelopes, free=coalesce(F.max("message_id") + 1, lit(0))
        ).free


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath.

    Delivery to the broker is at least once. ``options`` are passed through to the connector,
    e.g. security settings or ``maxOffsetsPerTrigger``.
    """

    format = "kafka"

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def send(self, messages: DataFrame, batch_name: str | None = None) -> DataFrame:
        """Append each ``value``, with other columns as record headers. Return ``messages``."""
        writer = to_kafka_records(messages).write.format(self.format).mode("append")
        writer.options(**self._connection(), topic=self.name).save()
        return messages

    def subscribe(self, starting_offsets: str = "earliest") -> DataFrame:
        """Return a stream of envelopes. ``starting_offsets`` only applies to a new checkpoint."""
        max_offsets = (
            self.spark.sparkContext.defaultParallelism * BATCH_MESSAGES_PER_CORE
        )
        reader = self.spark.readStream.format(self.format).option(
            "maxOffsetsPerTrigger", max_offsets
        )
        options = {
            **self._connection(),
            "subscribe": self.name,
            "startingOffsets": starting_offsets,
        }
        return from_kafka_records(reader.options(**options).load())

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to the schema that Spark's Kafka writer expects."""
    headers = [
        struct(
            lit(name).alias("key"),
            col(name).cast("string").cast("binary").alias("value"),
        )
        for name in _get_metadata_columns(messages)
    ]
    if not headers:
        return messages.select("value")
    return messages.select("value", array(*headers).alias("headers"))


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to envelopes. IDs are unique per topic and increase per partition."""
    return records.select(
        (shiftleft("offset", _PARTITION_BITS) + col("partition")).alias("message_id"),
        col("partition").alias("topic_partition"),
        col("timestamp").alias("published_at"),
        col("value").alias("payload"),
    )


def publish_to_topic(
    messages: DataFrame, topic: Topic, batch_name: str | None = None
) -> int:
    """Publish one message per row and return the message count.

    Publishing is idempotent only for a folder topic given the same ``batch_name``. Folder topics
    get the count from Parquet footers; Kafka topics need an extra pass over the input.
    """
    message_count = topic.send(messages, batch_name).count()
    log.info("Published %d messages", message_count)
    return message_count


def subscribe_to_topic(topic: Topic, starting_offsets: str = "earliest") -> DataFrame:
    """Read the topic as a streaming DataFrame with ``ENVELOPE_SCHEMA``."""
    return topic.subscribe(starting_offsets)


def _get_metadata_columns(messages: DataFrame) -> list[str]:
    return [name for name in messages.columns if name != "value"]
