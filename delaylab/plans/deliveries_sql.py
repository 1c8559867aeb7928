"""DuckDB SQL equivalents of the queries in :mod:`delaylab.plans.deliveries`."""

from collections.abc import Callable

from delaylab.plans.inputs_sql import CSV_RECORDS_CTE, REPORT_COLUMNS_SQL, cast_text_sql
from delaylab.schemas import CSV_SCHEMA, column_name, message_key


def _json_message_sql(key_fn: Callable[[str], str]) -> str:
    members = [
        f"""'"{key_fn(h)}":' || to_json({column_name(h)})""" for h in CSV_SCHEMA.names
    ]
    return f"'{{' || concat_ws(',', {', '.join(members)}) || '}}'"


_DECIMAL_PATTERN = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
_HAS_INVALID_NUMBER = " OR ".join(
    f"(fields[{position}] IS NOT NULL AND {column_name(header)} IS NULL)"
    for position, header in enumerate(CSV_SCHEMA.names, start=1)
)

CSV_SCAN = f"WITH {CSV_RECORDS_CTE} SELECT {REPORT_COLUMNS_SQL} FROM csv_records"

CSV_INFER_TYPES = f"""
WITH {CSV_RECORDS_CTE},
cells AS (
    SELECT file_name, unnest({CSV_SCHEMA.names}) AS header,
        unnest(if(is_skipped, [], fields[:{len(CSV_SCHEMA)}])) AS text
    FROM split_lines
)
SELECT file_name, header, count(text) AS n_values,
    CASE count(text)
        WHEN 0 THEN 'string'
        WHEN count({cast_text_sql("text", "int")}) THEN 'int'
        WHEN count({cast_text_sql("text", "bigint")}) THEN 'bigint'
        WHEN count_if(regexp_full_match(text, '{_DECIMAL_PATTERN}')) THEN 'double'
        ELSE 'string'
    END AS inferred_type
FROM cells GROUP BY file_name, header
"""

CSV_VALIDATED_LOAD = f"""
WITH {CSV_RECORDS_CTE},
judged AS (
    SELECT *,
        CASE WHEN is_skipped THEN 'skipped'
             WHEN len(fields) <> {len(CSV_SCHEMA)} THEN 'wrong_width'
             WHEN {_HAS_INVALID_NUMBER} THEN 'bad_number'
             ELSE 'loaded' END AS verdict
    FROM split_lines LEFT JOIN csv_records USING (line_id)
)
SELECT file_name, count(*) AS n_lines,
    count(*) FILTER (verdict = 'skipped') AS skipped,
    count(*) FILTER (verdict = 'wrong_width') AS wrong_width,
    count(*) FILTER (verdict = 'bad_number') AS bad_number,
    count(*) FILTER (verdict = 'loaded') AS loaded,
    coalesce(sum(statistics_minutes_delayed_total) FILTER (verdict = 'loaded'), 0)::BIGINT
        AS loaded_minutes
FROM judged GROUP BY file_name
"""

PUBLISH_FEED = f"WITH {CSV_RECORDS_CTE} SELECT {_json_message_sql(message_key)} AS value FROM csv_records"

REPLAY_HISTORY = f"SELECT {_json_message_sql(column_name)} AS value FROM delay_stats"

STREAM_FILE_FEED = f"""
WITH {CSV_RECORDS_CTE} SELECT line_id, {_json_message_sql(message_key)} AS value FROM csv_records
"""
