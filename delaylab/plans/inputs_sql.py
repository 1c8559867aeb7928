"""DuckDB common table expressions for the decoded and derived inputs of the queries.

Each table in the data directory must be registered as a view with the same name.
"""

from delaylab.schemas import (
    CSV_SCHEMA,
    DOCUMENT_COLUMNS,
    DOCUMENT_MESSAGE_SCHEMA,
    REPORT_MESSAGE_SCHEMA,
    column_name,
)

DOCUMENT_COLUMNS_SQL = ", ".join(DOCUMENT_COLUMNS)
REPORT_COLUMNS_SQL = ", ".join(map(column_name, CSV_SCHEMA.names))
DOCUMENT_KEYS = ", ".join(f"'{key}'" for key in DOCUMENT_MESSAGE_SCHEMA.names)
IS_BLANK = " AND ".join(f"{name} IS NULL" for name in DOCUMENT_COLUMNS)
IS_MONTH_LABEL = "regexp_full_match(time_label, '[0-9]{4}/(0[1-9]|1[0-2])')"
HAS_TRAFFIC = """airport_code IS NOT NULL AND statistics_flights_total > 0
    AND statistics_minutes_delayed_total IS NOT NULL"""
TRAFFIC_AGGS = """count(*) AS reports, sum(statistics_flights_total)::BIGINT AS flights,
    sum(statistics_minutes_delayed_total)::BIGINT AS minutes"""


def cast_text_sql(text_expr: str, sql_type: str) -> str:
    """Build a cast that accepts only optionally signed digits; pass string types through as is."""
    if sql_type == "string":
        return text_expr
    return f"if(regexp_full_match({text_expr}, '[+-]?[0-9]+'), try_cast({text_expr} AS {sql_type}), NULL)"


def _message_field_sql(key: str, sql_type: str) -> str:
    type_filter = "true" if sql_type == "string" else "kind IN ('BIGINT', 'UBIGINT')"
    return f"any_value(try_cast(text AS {sql_type})) FILTER (json_key = '{key}' AND {type_filter})"


_CSV_COLUMNS = ",\n        ".join(
    f"{cast_text_sql(f'fields[{i}]', field.dataType.simpleString())} AS {column_name(field.name)}"
    for i, field in enumerate(CSV_SCHEMA, start=1)
)
_MESSAGE_COLUMNS = ",\n        ".join(
    f"{_message_field_sql(field.name, field.dataType.simpleString())} AS {column_name(field.name)}"
    for field in REPORT_MESSAGE_SCHEMA
)

CSV_RECORDS_CTE = f"""
split_lines AS (
    SELECT *,
        line_text = '{",".join(CSV_SCHEMA.names)}' OR trim(line_text, ' ') = '' AS is_skipped,
        [nullif(if(starts_with(piece, '"'),
                   replace(regexp_extract(piece, '^"((?:[^"]|"")*)', 1), '""', '"'), piece), '')
         FOR piece IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"?|[^,]*)', 1)] AS fields
    FROM csv_lines
),
csv_records AS (
    SELECT line_id,
        {_CSV_COLUMNS}
    FROM split_lines WHERE NOT is_skipped
)"""

MESSAGE_ENTRIES_CTE = """
readable AS MATERIALIZED (
    SELECT * FROM (SELECT message_id, try(decode(payload)) AS body FROM topic_messages)
    WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END
),
entries AS (
    SELECT message_id, e.id AS place, e.key AS json_key, e.type AS kind, e.value ->> '$' AS text
    FROM readable, json_each(body) e
    QUALIFY e.id = max(e.id) OVER (PARTITION BY message_id, e.key)
)"""

DECODED_MESSAGES_CTE = f"""{MESSAGE_ENTRIES_CTE},
decoded AS (
    SELECT message_id, published_at, payload,
        {_MESSAGE_COLUMNS}
    FROM topic_messages LEFT JOIN entries USING (message_id)
    GROUP BY message_id, published_at, payload
)"""

FEATURE_COLUMNS_SQL = """origin_airport, carrier_flight_id, is_delayed, delay_minutes_target,
    avg_delay_per_flight, cancellation_ratio, nas_delay_ratio, carrier_delay_ratio, month_feature"""


def build_feature_ctes(source_table: str) -> str:
    """Build feature CTEs on ``source_table``: ``derived`` (all rows), ``clean`` (complete rows)."""
    return f"""
derived AS (
    SELECT *,
        airport_code AS origin_airport,
        statistics_carriers_names AS carrier_flight_id,
        statistics_minutes_delayed_total::DOUBLE AS delay_minutes_target,
        nullif(coalesce(statistics_flights_total, 1), 0) AS flight_divisor,
        if(delay_minutes_target > 0, delay_minutes_target, 1) AS minute_divisor,
        delay_minutes_target / flight_divisor AS avg_delay_per_flight,
        statistics_flights_cancelled / flight_divisor AS cancellation_ratio,
        statistics_minutes_delayed_national_aviation_system / minute_divisor AS nas_delay_ratio,
        statistics_minutes_delayed_carrier / minute_divisor AS carrier_delay_ratio,
        time_month::DOUBLE AS month_feature,
        if(avg_delay_per_flight > 15, 1, 0) AS is_delayed
    FROM {source_table}
),
clean AS (
    SELECT * FROM derived
    WHERE origin_airport IS NOT NULL AND carrier_flight_id IS NOT NULL
        AND avg_delay_per_flight + cancellation_ratio + nas_delay_ratio + carrier_delay_ratio
            + month_feature IS NOT NULL
)"""


SPLIT_HISTORY_CTE = f"""{build_feature_ctes("delay_stats")},
split AS (
    SELECT *,
        (('0x' || md5('42:' || record_id)[:8])::BIGINT % 100)::INT AS bucket,
        if(bucket < 70, 'train', 'test') AS side
    FROM clean
)"""
