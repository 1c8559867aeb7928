"""Streaming ingestion: publish CSV lines to a topic and decode messages to documents or features."""

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower, sha2, unhex, when
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from delaylab.functions.csv_codec import csv_decode
from delaylab.operators.deliveries import encode_records
from delaylab.operators.features import clean_features
from delaylab.operators.messages import (
    PAYLOAD,
    REASON,
    get_valid_documents,
    get_dead_letters,
    decode_documents,
    validate_messages,
)
from delaylab.schemas import CSV_SCHEMA, REPORT_MESSAGE_SCHEMA
from delaylab.sources.stores import Store
from delaylab.sources.topics import Topic
from delaylab.streaming.sinks import (
    document_sink,
    foreach_named_batch,
    topic_sink,
    with_store_id,
)
from delaylab.workspace import cached

DIGEST = "payload_sha256"


def publish_csv_lines(
    lines: DataFrame,
    topic: Topic,
    schema: StructType = CSV_SCHEMA,
    keep: Sequence[str] = (),
) -> DataStreamWriter:
    """Publish each incoming CSV record, with the ``keep`` columns as metadata."""
    return topic_sink(encode_records(csv_decode(lines, schema, keep), keep), topic)


def append_documents(
    messages: DataFrame, schema: StructType, store: Store
) -> DataStreamWriter:
    """Append one document per message, without filtering or deduplication."""
    keyed_messages, id_columns = with_store_id(messages, store)
    return document_sink(decode_documents(keyed_messages, schema, id_columns), store)


def append_validated(
    messages: DataFrame, schema: StructType, store: Store, quarantine: Store
) -> DataStreamWriter:
    """Append valid messages as documents and quarantine the rest with a reason and raw payload."""

    def route_batch(batch_df: DataFrame, batch_name: str) -> None:
        with cached(batch_df):
            store.append(
                get_valid_documents(*with_store_id(batch_df, store)), batch_name
            )
            quarantine.append(
                get_dead_letters(*with_store_id(batch_df, quarantine)), batch_name
            )

    rejected_payload = when(col(REASON).isNotNull(), col(PAYLOAD))
    validated_df = validate_messages(messages, schema).withColumn(
        PAYLOAD, rejected_payload
    )
    return foreach_named_batch(validated_df, route_batch)


def append_deduplicated(
    messages: DataFrame, schema: StructType, store: Store
) -> DataStreamWriter:
    """Append each distinct payload once with its ``payload_sha256``, however late duplicates arrive."""
    documents = deduplicate_messages(messages, schema)
    if store.id_column:
        documents = documents.withColumn(store.id_column, col(DIGEST))
    return document_sink(documents, store)


def deduplicate_messages(messages: DataFrame, schema: StructType) -> DataFrame:
    """Return one document per distinct non-null payload, with its ``payload_sha256`` digest.

    State holds only the 32-byte digests. It never expires, since duplicates can arrive at any time.
    """
    payloads = _deduplicate_within_batches(messages.select(PAYLOAD).dropna())
    hashed_payloads = payloads.withColumn(DIGEST, unhex(sha2(PAYLOAD, 256)))
    documents = decode_documents(hashed_payloads, schema, keep=[DIGEST]).dropDuplicates(
        [DIGEST]
    )
    return documents.withColumn(DIGEST, lower(F.hex(DIGEST)))


def extract_message_features(
    messages: DataFrame, keep: Sequence[str] = ("message_id",)
) -> DataFrame:
    """Decode a stream or batch of report messages and return their cleaned features."""
    return clean_features(decode_documents(messages, REPORT_MESSAGE_SCHEMA, keep), keep)


def _deduplicate_within_batches(payloads: DataFrame) -> DataFrame:
    """Drop duplicates within each Arrow batch, before any shuffle.

    Streaming deduplication has no map-side step, so all duplicates of a hot payload would
    otherwise be shuffled to a single task.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column(0).unique()], schema=batch.schema)

    return payloads.mapInArrow(deduplicate_batches, payloads.schema)
