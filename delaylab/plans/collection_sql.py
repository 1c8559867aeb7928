"""DuckDB reference queries for :mod:`delaylab.plans.collection`."""

from delaylab.plans.inputs_sql import (
    DECODED_MESSAGES_CTE,
    DOCUMENT_COLUMNS_SQL,
    HAS_TRAFFIC,
    IS_BLANK,
    build_feature_ctes,
)
from delaylab.schemas import DOCUMENT_COLUMNS

_DOCUMENT_JOIN_CONDITION = " AND ".join(
    f"d.{c} IS NOT DISTINCT FROM s.{c}" for c in DOCUMENT_COLUMNS
)

COLLECTION_UPSERT = f"""
WITH {DECODED_MESSAGES_CTE},
versions AS (
    (SELECT {DOCUMENT_COLUMNS_SQL}, false AS is_incoming FROM history_docs
     QUALIFY row_number() OVER (PARTITION BY airport_code, time_label ORDER BY doc_id DESC) = 1)
    UNION ALL
    (SELECT {DOCUMENT_COLUMNS_SQL}, true FROM decoded
     QUALIFY row_number() OVER (
         PARTITION BY airport_code, time_label ORDER BY published_at DESC, message_id DESC) = 1)
)
SELECT {DOCUMENT_COLUMNS_SQL},
    CASE WHEN count(*) OVER same_key = 1 THEN if(is_incoming, 'inserted', 'kept')
         WHEN count(*) OVER (PARTITION BY {DOCUMENT_COLUMNS_SQL}) = 2 THEN 'unchanged'
         ELSE 'updated' END AS outcome
FROM versions WHERE airport_code IS NOT NULL AND time_label IS NOT NULL
WINDOW same_key AS (PARTITION BY airport_code, time_label)
QUALIFY is_incoming = max(is_incoming) OVER same_key
"""

COLLECTION_COMPACT = f"""
SELECT min(doc_id) AS doc_id, {DOCUMENT_COLUMNS_SQL}, count(*) AS copies
FROM history_docs WHERE NOT ({IS_BLANK}) GROUP BY {DOCUMENT_COLUMNS_SQL}
"""

COLLECTION_MIGRATE = f"""
WITH sources AS (
    SELECT {DOCUMENT_COLUMNS_SQL}, list(DISTINCT [time_month, statistics_flights_cancelled,
        statistics_minutes_delayed_national_aviation_system,
        statistics_minutes_delayed_carrier]) AS variants
    FROM delay_stats GROUP BY ALL
),
judged AS (
    SELECT *,
        CASE WHEN {IS_BLANK} THEN 'blank' WHEN variants IS NULL THEN 'unmatched'
             WHEN len(variants) > 1 THEN 'ambiguous' ELSE 'completed' END AS outcome,
        if(outcome = 'completed', variants[1], NULL) AS added
    FROM (SELECT d.*, variants FROM history_docs d LEFT JOIN sources s ON {_DOCUMENT_JOIN_CONDITION})
),
migrated AS (
    SELECT doc_id, airport_code, airport_name, time_label, added[1] AS time_month,
        statistics_carriers_names, statistics_flights_total,
        added[2] AS statistics_flights_cancelled, statistics_minutes_delayed_total,
        added[3] AS statistics_minutes_delayed_national_aviation_system,
        added[4] AS statistics_minutes_delayed_carrier, outcome
    FROM judged
),{build_feature_ctes("migrated")}
SELECT *, doc_id IN (SELECT doc_id FROM clean) AS usable FROM migrated
"""

COLLECTION_RECONCILE = f"""
WITH source AS (SELECT {DOCUMENT_COLUMNS_SQL} FROM delay_stats),
store AS (SELECT {DOCUMENT_COLUMNS_SQL} FROM history_docs),
findings AS (
    SELECT time_label, 'source' AS finding FROM source
    UNION ALL SELECT time_label, 'store' FROM store
    UNION ALL SELECT time_label, 'matched' FROM (FROM source INTERSECT ALL FROM store)
    UNION ALL SELECT time_label, 'missing' FROM (FROM source EXCEPT ALL FROM store)
    UNION ALL SELECT time_label, 'surplus' FROM (FROM store EXCEPT ALL FROM source)
)
SELECT time_label,
    count(*) FILTER (finding = 'source') AS source_rows,
    count(*) FILTER (finding = 'store') AS stored_docs,
    count(*) FILTER (finding = 'matched') AS matched,
    count(*) FILTER (finding = 'missing') AS missing,
    count(*) FILTER (finding = 'surplus') AS surplus
FROM findings GROUP BY time_label
"""

COLLECTION_DELAY_SUMMARY = f"""
SELECT airport_code,
    arg_max(airport_name, doc_id) FILTER (airport_name IS NOT NULL) AS airport_name,
    count(*) AS reports,
    count(*) FILTER (statistics_minutes_delayed_total > 15 * statistics_flights_total::BIGINT)
        AS delayed_reports,
    sum(statistics_flights_total)::BIGINT AS flights,
    sum(statistics_minutes_delayed_total)::BIGINT AS minutes,
    minutes / flights AS avg_delay
FROM history_docs WHERE {HAS_TRAFFIC} GROUP BY airport_code
"""
