"""Maintenance and reporting queries for the document collection."""

from pyspark.sql import DataFrame, SparkSession

from delaylab.jobs.upkeep import upsert_messages, merge_report, seed_current_documents
from delaylab.operators import collection
from delaylab.operators.delay_reports import AIRPORT_MONTH_KEYS
from delaylab.plans.inputs import open_archived_topic, history, resolve_output_dir
from delaylab.sources.stores import KeyedStore
from delaylab.sources.tables import load_table
from delaylab.workspace import write_table


def collection_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delivery: str = "archive",
) -> DataFrame:
    """Upsert the topic's messages into a table with one current document per airport and month."""
    store = KeyedStore(
        spark, f"{resolve_output_dir(spark, output_dir)}/documents", AIRPORT_MONTH_KEYS
    )
    seed_current_documents(_load_documents(spark, data_dir), store)
    upsert_messages(open_archived_topic(spark, data_dir).read(), store, delivery)
    return merge_report(store, delivery)


def collection_compact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rewrite the collection without duplicate or empty documents."""
    path = f"{resolve_output_dir(spark, output_dir)}/collection"
    return write_table(collection.compact(_load_documents(spark, data_dir)), path)


def collection_migrate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rewrite the collection, backfilling the four fields the models need from the history."""
    migrated = collection.migrate(
        _load_documents(spark, data_dir), history(spark, data_dir)
    )
    return write_table(migrated, f"{resolve_output_dir(spark, output_dir)}/collection")


def collection_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count source reports that are missing, duplicated or modified in the collection, by month."""
    return collection.reconcile(
        history(spark, data_dir), _load_documents(spark, data_dir)
    )


def collection_delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delay per flight and delayed report counts per airport from stored documents only."""
    return collection.delay_summary(_load_documents(spark, data_dir))


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "history_docs")
