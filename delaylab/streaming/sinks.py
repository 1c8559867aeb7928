"""Sinks that stay correct when Spark replays a micro-batch after a failure.

Each batch is named after the checkpoint's query ID and the batch ID, and store writes are
idempotent per name. Unlike Spark's file sink, these sinks can append to a table with existing
data, and a new checkpoint does not skip batch IDs used by a previous one.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, unix_micros
from pyspark.sql.streaming import DataStreamWriter

from delaylab.sources.stores import KeyedStore, Store
from delaylab.sources.topics import Topic

BatchHandler = Callable[[DataFrame, str], object]


def foreach_named_batch(
    stream_df: DataFrame, handler: BatchHandler, mode: str = "append"
) -> DataStreamWriter:
    """Call ``handler(batch_df, batch_name)`` per micro-batch. Names are stable across replays."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if query_id is None:
            raise RuntimeError(
                "The stream's id is not visible; is PYSPARK_PIN_THREAD turned off?"
            )
        handler(batch_df, f"{query_id}-{batch_id:010d}")

    return stream_df.writeStream.outputMode(mode).foreachBatch(process_batch)


def document_sink(stream_df: DataFrame, store: Store) -> DataStreamWriter:
    """Append every row of the stream to a table or collection."""
    return foreach_named_batch(stream_df, _force_batch_evaluation(store.append))


def topic_sink(messages: DataFrame, topic: Topic) -> DataStreamWriter:
    """Publish every ``value`` of a stateless stream."""
    return foreach_named_batch(messages, topic.send)


def upsert_sink(aggregated_df: DataFrame, store: KeyedStore) -> DataStreamWriter:
    """Keep a table in sync with a streaming aggregation by upserting each batch's updated rows."""
    return foreach_named_batch(
        aggregated_df, _force_batch_evaluation(store.upsert), mode="update"
    )


def with_store_id(messages: DataFrame, store: Store) -> tuple[DataFrame, list[str]]:
    """Add the store's ID column, if it has one. Return the DataFrame and the added column names."""
    if store.id_column is None:
        return messages, []
    record_id = concat_ws("-", unix_micros("published_at"), "message_id")
    return messages.withColumn(store.id_column, record_id), [store.id_column]


def _force_batch_evaluation(write_fn: Callable[[DataFrame, str], bool]) -> BatchHandler:
    """Wrap ``write_fn`` to evaluate already stored batches, so streaming state still advances."""

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        if not write_fn(batch_df, batch_name):
            batch_df.write.format("noop").mode("append").save()

    return write_batch
