"""Streaming inference with a fixed model."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from delaylab.models.learners import with_model_outputs, scored_batch
from delaylab.operators.features import LABEL, ORIGIN
from delaylab.sources.stores import Store
from delaylab.streaming.ingest import extract_message_features
from delaylab.streaming.sinks import foreach_named_batch, with_store_id


def classify_messages(
    messages: DataFrame, pipeline: PipelineModel, classifier_name: str, store: Store
) -> DataStreamWriter:
    """Append the named classifier's prediction for every message that it can score.

    Each micro-batch goes through batch scoring, so it uses the same size-checked, skew-safe
    vocabulary join and produces the same outputs.
    """
    keyed_messages, id_columns = with_store_id(messages, store)
    key_columns = [*id_columns, "message_id"]

    def classify_batch(features: DataFrame, batch_name: str) -> None:
        with scored_batch(pipeline, features) as scored_df:
            predictions = with_model_outputs(scored_df, classifier_name)
            store.append(
                predictions.select(
                    *key_columns, ORIGIN, LABEL, "probability", "prediction"
                ),
                batch_name,
            )

    return foreach_named_batch(
        extract_message_features(keyed_messages, key_columns), classify_batch
    )
