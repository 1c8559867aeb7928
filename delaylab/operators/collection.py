"""Maintenance and analysis of the append-only document collection."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    least,
    lit,
    max_by,
    sha2,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from delaylab.functions.columns import all_null
from delaylab.operators.delay_reports import (
    avg_delay,
    delayed_reports,
    has_traffic,
    traffic_aggs,
)
from delaylab.operators.features import delay_features, is_complete
from delaylab.operators.lookup import (
    ENTRY_OVERHEAD_BYTES,
    lookup_bytes,
    plan_lookup_joins,
)
from delaylab.schemas import (
    AIRPORT,
    AIRPORT_NAME,
    CSV_SCHEMA,
    DOCUMENT_COLUMNS,
    RECORD_ID,
    TIME_LABEL,
    column_name,
)
from delaylab.workspace import materialize, collect_aggregates

DOC_ID = "doc_id"

_REPORT_FIELDS = [
    name for name in map(column_name, CSV_SCHEMA.names) if name != RECORD_ID
]


def compact(documents: DataFrame) -> DataFrame:
    """Deduplicate documents, keeping the lowest id and the number of ``copies`` of each.

    All-null documents, which come from unparseable messages, are dropped.
    """
    return (
        documents.filter(~all_null(DOCUMENT_COLUMNS))
        .groupBy(*DOCUMENT_COLUMNS)
        .agg(F.min(DOC_ID).alias(DOC_ID), count("*").alias("copies"))
        .select(DOC_ID, *DOCUMENT_COLUMNS, "copies")
    )


def reconcile(reports: DataFrame, documents: DataFrame) -> DataFrame:
    """Count matched, missing and surplus documents against the source reports per time label.

    Both sides are unioned and counted in one aggregation, since a join would fan out on duplicates.
    """
    masked_reports = _mask_missing_months(reports, documents)
    combined = masked_reports.withColumn("is_stored", lit(False)).unionByName(
        documents.select(*DOCUMENT_COLUMNS, lit(True).alias("is_stored"))
    )
    value_counts = combined.groupBy(*DOCUMENT_COLUMNS).agg(
        count_if(~col("is_stored")).alias("in_source"),
        count_if("is_stored").alias("in_store"),
    )
    matched = F.sum(least("in_source", "in_store"))
    return value_counts.groupBy(TIME_LABEL).agg(
        F.sum("in_source").alias("source_rows"),
        F.sum("in_store").alias("stored_docs"),
        matched.alias("matched"),
        (F.sum("in_source") - matched).alias("missing"),
        (F.sum("in_store") - matched).alias("surplus"),
    )


def migrate(documents: DataFrame, reports: DataFrame) -> DataFrame:
    """Backfill the four fields needed for analysis from each document's source reports.

    Reports are matched on all six stored fields with null-safe equality. The ``outcome`` is
    ``blank`` for an all-null document, ``unmatched`` if no report matches, ``ambiguous`` if the
    matches conflict, and ``completed`` otherwise. Only ``completed`` documents are backfilled.
    ``usable`` indicates whether cleaning would keep the document for training.

    Reports are aggregated to one row per digest of the six fields, which prevents join fan-out on
    duplicates and avoids shuffling long strings.
    """
    backfill_columns = [name for name in _REPORT_FIELDS if name not in DOCUMENT_COLUMNS]
    digest = unhex(sha2(to_json(struct(*DOCUMENT_COLUMNS)), 256)).alias("digest")
    is_blank = all_null(DOCUMENT_COLUMNS)
    consistency_checks = [
        F.min(name).eqNullSafe(F.max(name)) & count(name).isin(lit(0), count("*"))
        for name in backfill_columns
    ]
    candidate_reports = _join_stored_label_counts(
        reports.filter(~is_blank), documents, "left_semi"
    )
    source_lookup = materialize(
        candidate_reports.groupBy(digest).agg(
            reduce(and_, consistency_checks).alias("agreed"),
            *[F.min(name).alias(name) for name in backfill_columns],
        ),
        "sources",
    )

    hashed_docs = documents.select(DOC_ID, *DOCUMENT_COLUMNS, digest)
    size_bytes = collect_aggregates(source_lookup, bytes=lookup_bytes("digest")).bytes
    (join,) = plan_lookup_joins(hashed_docs, {("digest",): size_bytes})
    is_consistent = col("agreed")
    outcome = (
        when(is_blank, "blank")
        .when(is_consistent.isNull(), "unmatched")
        .when(is_consistent, "completed")
        .otherwise("ambiguous")
    )
    backfilled = join(hashed_docs, source_lookup, "left").withColumns(
        {n: when(is_consistent, col(n)) for n in backfill_columns}
    )
    nested = backfilled.withColumn(
        "doc", struct(DOC_ID, *_REPORT_FIELDS, outcome.alias("outcome"))
    )
    return delay_features(nested, ["doc"]).select(
        "doc.*", is_complete().alias("usable")
    )


def delay_summary(documents: DataFrame) -> DataFrame:
    """Return each airport's latest stored name, delayed report count and delay per flight."""
    id_if_named = when(col(AIRPORT_NAME).isNotNull(), col(DOC_ID))
    return (
        documents.filter(has_traffic())
        .groupBy(AIRPORT)
        .agg(
            max_by(AIRPORT_NAME, id_if_named).alias(AIRPORT_NAME),
            delayed_reports(),
            *traffic_aggs(),
        )
        .select(
            AIRPORT, AIRPORT_NAME, "reports", "delayed_reports", "flights", "minutes"
        )
        .withColumn("avg_delay", avg_delay())
    )


def _mask_missing_months(reports: DataFrame, documents: DataFrame) -> DataFrame:
    """Select the reports' document columns, nulling all but the time label for unstored months.

    These reports are missing regardless of their values, so they can be counted without shuffling
    their contents.
    """
    value_columns = [name for name in DOCUMENT_COLUMNS if name != TIME_LABEL]
    return _join_stored_label_counts(
        reports.select(*DOCUMENT_COLUMNS), documents, "left"
    ).select(
        TIME_LABEL,
        *[when(isnotnull("count"), col(name)).alias(name) for name in value_columns],
    )


def _join_stored_label_counts(
    reports: DataFrame, documents: DataFrame, how: str
) -> DataFrame:
    """Join each report to the ``count`` of stored documents with the same time label."""
    label_hash = xxhash64(TIME_LABEL).alias("label_hash")
    label_counts = materialize(documents.groupBy(label_hash).count(), "labels")
    hashed_reports = reports.select("*", label_hash)
    (join,) = plan_lookup_joins(
        hashed_reports, {("label_hash",): label_counts.count() * ENTRY_OVERHEAD_BYTES}
    )
    return join(hashed_reports, label_counts, how)
