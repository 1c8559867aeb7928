"""Jobs that load and incrementally update stored tables.

Jobs are idempotent per batch name. Reusing a name with different input in a file-based store
raises :class:`~delaylab.sources.stores.WriteConflictError`. A table is seeded only once.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from delaylab.operators import deliveries
from delaylab.operators.collection import DOC_ID
from delaylab.operators.delay_reports import (
    AIRPORT_MONTH_KEYS,
    TRAFFIC_COLUMNS,
    aggregate_monthly_totals,
)
from delaylab.operators.latest import get_latest_per_key
from delaylab.operators.merges import OUTCOME, merge_increments, compute_upserts
from delaylab.operators.messages import decode_documents
from delaylab.schemas import CSV_SCHEMA, DOCUMENT_COLUMNS
from delaylab.sources.stores import REVISION, KeyedStore, Store, compute_fingerprint
from delaylab.workspace import materialize, scratch_space, write_table

_INITIAL_LOAD = "initial-load"


def load_delivery(
    lines: DataFrame,
    table: Store,
    quarantine: Store,
    batch_name: str,
    schema: StructType = CSV_SCHEMA,
) -> DataFrame:
    """Load a delivery's valid records, quarantine the rest and return line counts per file.

    Lines are parsed once and staged in a shared temporary table partitioned by validation result.
    """
    spark = lines.sparkSession
    parsed_df = deliveries.validate_lines(lines, schema)
    with scratch_space(spark, "delivery") as staging_dir:
        parsed_df.write.partitionBy(deliveries.VERDICT).parquet(f"{staging_dir}/lines")
        validated_df = spark.read.schema(parsed_df.schema).parquet(
            f"{staging_dir}/lines"
        )
        fingerprint = compute_fingerprint(validated_df.select(deliveries.LINE_HASH))
        table.append(deliveries.loaded_records(validated_df), batch_name, fingerprint)
        quarantine.append(
            deliveries.rejected_lines(validated_df), batch_name, fingerprint
        )
        return materialize(deliveries.line_accounts(validated_df), "accounts")


def seed_current_documents(documents: DataFrame, store: KeyedStore) -> None:
    """Seed a table with the latest document per key from an append-only collection."""
    latest_df = get_latest_per_key(
        documents.dropna(subset=store.keys), store.keys, [DOC_ID]
    )
    _write_initial_snapshot(latest_df.select(*DOCUMENT_COLUMNS), store)


def upsert_messages(messages: DataFrame, store: KeyedStore, batch_name: str) -> None:
    """Upsert the latest published message per key, replacing the entire stored document."""
    order_cols = ["published_at", "message_id"]
    documents = decode_documents(messages, keep=order_cols).dropna(subset=store.keys)
    latest_df = get_latest_per_key(documents, store.keys, order_cols).select(
        *DOCUMENT_COLUMNS
    )
    store.upsert(
        compute_upserts(store.read(), latest_df, store.keys),
        batch_name,
        compute_fingerprint(messages),
    )


def seed_monthly_totals(history: DataFrame, store: KeyedStore) -> None:
    """Seed a table with traffic totals per airport and month from all historical reports."""
    _write_initial_snapshot(_monthly_traffic(history), store)


def add_to_monthly_totals(
    delivery: DataFrame, store: KeyedStore, batch_name: str
) -> None:
    """Add a delivery's reports, including late-arriving ones, to the stored monthly totals."""
    with scratch_space(delivery.sparkSession, "traffic") as staging_dir:
        traffic_df = write_table(_monthly_traffic(delivery), f"{staging_dir}/months")
        store.upsert(
            merge_increments(store.read(), traffic_df, store.keys),
            batch_name,
            compute_fingerprint(traffic_df),
        )


def merge_report(store: KeyedStore, batch_name: str) -> DataFrame:
    """Return the table with each row's ``outcome`` from its latest merge, ``batch_name``.

    Rows not written by that merge are marked ``kept``.
    """
    outcome = when(
        col(REVISION) == store.revision_of(batch_name), col(OUTCOME)
    ).otherwise("kept")
    return store.read(with_revision=True).withColumn(OUTCOME, outcome).drop(REVISION)


def _monthly_traffic(reports: DataFrame) -> DataFrame:
    return aggregate_monthly_totals(reports).select(
        *AIRPORT_MONTH_KEYS, *TRAFFIC_COLUMNS
    )


def _write_initial_snapshot(df: DataFrame, store: KeyedStore) -> None:
    store.snapshot(df.withColumn(OUTCOME, lit("inserted")), _INITIAL_LOAD)
