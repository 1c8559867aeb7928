"""DuckDB SQL equivalents of the queries in :mod:`delaylab.plans.messages`."""

from pyspark.sql.types import StringType, StructField

from delaylab.plans.inputs_sql import (
    DECODED_MESSAGES_CTE,
    DOCUMENT_COLUMNS_SQL,
    DOCUMENT_KEYS,
    FEATURE_COLUMNS_SQL,
    IS_MONTH_LABEL,
    MESSAGE_ENTRIES_CTE,
    build_feature_ctes,
    cast_text_sql,
)
from delaylab.schemas import RECORD_ID, REPORT_MESSAGE_SCHEMA, column_name


def _lenient_field_sql(field: StructField) -> str:
    name = column_name(field.name)
    text_expr = f"arg_max_null(text, place) FILTER (translate(lower(json_key), '. ', '__') = '{name}')"
    return f"{cast_text_sql(text_expr, 'string' if field.dataType == StringType() else 'bigint')} AS {name}"


_LENIENT_COLUMNS = ",\n    ".join(
    _lenient_field_sql(field)
    for field in REPORT_MESSAGE_SCHEMA
    if column_name(field.name) != RECORD_ID
)

INGEST_TOPIC = f"WITH {DECODED_MESSAGES_CTE} SELECT {DOCUMENT_COLUMNS_SQL} FROM decoded"

STREAM_DEAD_LETTERS = f"""
WITH {MESSAGE_ENTRIES_CTE},
known AS (SELECT * FROM entries WHERE json_key IN ({DOCUMENT_KEYS})),
bad_numbers AS (
    SELECT * FROM known
    WHERE json_key IN ('Statistics_Flights_Total', 'Statistics_Minutes_Delayed_Total')
        AND kind <> 'NULL' AND (kind NOT IN ('BIGINT', 'UBIGINT') OR try_cast(text AS INT) IS NULL)
),
judged AS (
    SELECT *, coalesce(octet_length(payload), 0) AS payload_bytes,
        CASE WHEN payload_bytes = 0 THEN 'empty'
             WHEN message_id NOT IN (SELECT message_id FROM readable) THEN 'not_object'
             WHEN message_id NOT IN (SELECT message_id FROM known) THEN 'no_known_key'
             WHEN message_id IN (SELECT message_id FROM bad_numbers) THEN 'bad_number'
        END AS reason
    FROM topic_messages
)
SELECT message_id, published_at, reason, payload_bytes FROM judged WHERE reason IS NOT NULL
"""

STREAM_DROP_REPUBLISHED = f"""
WITH {DECODED_MESSAGES_CTE}
SELECT DISTINCT sha256(payload) AS payload_sha256, {DOCUMENT_COLUMNS_SQL} FROM decoded WHERE payload IS NOT NULL
"""

STREAM_FEATURES = f"""
WITH {DECODED_MESSAGES_CTE}, {build_feature_ctes("decoded")}
SELECT message_id, {FEATURE_COLUMNS_SQL} FROM clean
"""

TOPIC_BACKFILL = f"""
WITH {MESSAGE_ENTRIES_CTE}
SELECT message_id,
    {_LENIENT_COLUMNS}
FROM readable LEFT JOIN entries USING (message_id) GROUP BY message_id
"""

MESSAGE_KEY_CENSUS = f"""
WITH {MESSAGE_ENTRIES_CTE}
SELECT json_key,
    CASE WHEN kind = 'VARCHAR' THEN 'string'
         WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
         ELSE lower(kind) END AS json_type,
    count(*) AS messages, min(published_at) AS first_seen, max(published_at) AS last_seen,
    json_key IN ({DOCUMENT_KEYS}) AS declared
FROM entries JOIN topic_messages USING (message_id) GROUP BY ALL
"""

PUBLICATION_LAG = f"""
WITH {DECODED_MESSAGES_CTE},
lags AS (
    SELECT time_label, date_diff(
        'month', try_strptime(time_label, '%Y/%m'), make_timestamp(epoch_us(published_at))
    )::INT AS lag_months
    FROM decoded WHERE {IS_MONTH_LABEL}
)
SELECT DISTINCT *, count(*) OVER (PARTITION BY time_label, lag_months) AS messages,
    cume_dist() OVER (PARTITION BY time_label ORDER BY lag_months) AS share_arrived
FROM lags
"""
