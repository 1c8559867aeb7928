"""DuckDB SQL equivalents of the queries in :mod:`delaylab.plans.monitors`."""

from delaylab.plans.inputs_sql import (
    DECODED_MESSAGES_CTE,
    DOCUMENT_COLUMNS_SQL,
    HAS_TRAFFIC,
    IS_BLANK,
    IS_MONTH_LABEL,
    TRAFFIC_AGGS,
)

STREAM_AIRPORT_TOTALS = f"""
WITH {DECODED_MESSAGES_CTE}
SELECT airport_code, time_label, {TRAFFIC_AGGS}, minutes / flights AS avg_delay,
    (avg_delay > 15)::INT AS is_delayed, max(published_at) AS last_published_at
FROM decoded WHERE {HAS_TRAFFIC} AND time_label IS NOT NULL GROUP BY airport_code, time_label
"""

STREAM_DAILY_VOLUME = f"""
WITH {DECODED_MESSAGES_CTE},
dated AS (SELECT *, make_timestamp(epoch_us(published_at))::DATE AS publish_day FROM decoded)
SELECT publish_day, count(*) AS messages,
    coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes,
    count(*) FILTER ({IS_BLANK}) AS blank_docs,
    count(*) FILTER (
        {IS_MONTH_LABEL} AND time_label <= strftime(publish_day - INTERVAL 2 MONTH, '%Y/%m')
    ) AS late_reports
FROM dated GROUP BY publish_day
"""

STREAM_LATEST_REPORT = f"""
WITH {DECODED_MESSAGES_CTE}
SELECT {DOCUMENT_COLUMNS_SQL}, message_id, published_at
FROM decoded WHERE airport_code IS NOT NULL AND {IS_MONTH_LABEL}
QUALIFY row_number() OVER (
    PARTITION BY airport_code ORDER BY time_label DESC, published_at DESC, message_id DESC) = 1
"""

STREAM_ACCURACY_MONITOR = """
WITH windowed AS (
    SELECT *, unnest([0, 1, 2, 3]) AS weeks_back FROM class_scores
    WHERE is_delayed IN (0, 1) AND prediction IN (0, 1)
)
SELECT model_name,
    to_timestamp((floor(epoch(scored_at) / 604800) - weeks_back) * 604800) AS window_start,
    count(*) AS n_rows, count(*) FILTER (is_delayed = prediction) AS correct_rows,
    count(*) FILTER (is_delayed = 1 AND prediction = 0) AS missed_delays,
    correct_rows / n_rows AS accuracy
FROM windowed GROUP BY model_name, window_start
"""
