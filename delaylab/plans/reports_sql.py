"""DuckDB SQL equivalents of the exact queries in :mod:`delaylab.plans.reports`."""

from delaylab.plans.inputs_sql import (
    CSV_RECORDS_CTE,
    HAS_TRAFFIC,
    IS_MONTH_LABEL,
    REPORT_COLUMNS_SQL,
    TRAFFIC_AGGS,
)

_DATED_CTE = f"""dated AS (
    SELECT *, time_label[:4]::INT AS report_year FROM delay_stats
    WHERE {HAS_TRAFFIC} AND {IS_MONTH_LABEL}
)"""
_CAUSE_AGGS = """
    coalesce(sum(statistics_minutes_delayed_national_aviation_system), 0)::BIGINT AS nas_minutes,
    coalesce(sum(statistics_minutes_delayed_carrier), 0)::BIGINT AS carrier_minutes"""
_CAUSE_RATIOS = """
    nas_minutes / greatest(minutes, 1) AS nas_delay_ratio,
    carrier_minutes / greatest(minutes, 1) AS carrier_delay_ratio"""
_MONTHLY_CTE = f"""{_DATED_CTE},
monthly AS (
    SELECT airport_code, time_label, time_label[:4]::INT * 12 + time_label[6:]::INT - 1 AS month,
        {TRAFFIC_AGGS}, {_CAUSE_AGGS}, coalesce(sum(statistics_flights_cancelled), 0) AS cancelled,
        minutes / flights AS avg_delay
    FROM dated GROUP BY airport_code, time_label
)"""

AIRPORT_MONTH_DELAYS = f"""
WITH {_MONTHLY_CTE}
SELECT airport_code, time_label, reports, flights, minutes, avg_delay,
    (avg_delay > 15)::INT AS is_delayed, cancelled / flights AS cancellation_ratio, {_CAUSE_RATIOS}
FROM monthly
"""

MONTHLY_TOTALS_REFRESH = f"""
WITH {CSV_RECORDS_CTE},
both_sides AS (
    SELECT {REPORT_COLUMNS_SQL}, false AS is_new FROM delay_stats
    UNION ALL SELECT {REPORT_COLUMNS_SQL}, true FROM csv_records
)
SELECT airport_code, time_label, {TRAFFIC_AGGS}, (minutes > 15 * flights)::INT AS is_delayed,
    CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'kept' END
        AS outcome
FROM both_sides WHERE {HAS_TRAFFIC} AND {IS_MONTH_LABEL} GROUP BY airport_code, time_label
"""

CAUSE_SHARE_ROLLUP = f"""
WITH {_DATED_CTE},
sums AS (
    SELECT ['airport_year', 'airport', 'year', 'all'][grouping(airport_code, report_year) + 1]
            AS level,
        airport_code, report_year, {TRAFFIC_AGGS}, {_CAUSE_AGGS}
    FROM dated GROUP BY CUBE (airport_code, report_year)
)
SELECT *, minutes - nas_minutes - carrier_minutes AS other_minutes, {_CAUSE_RATIOS}
FROM sums WHERE reports > 0
"""

WORST_AIRPORTS = f"""
WITH {_MONTHLY_CTE}
SELECT time_label,
    row_number() OVER (
        PARTITION BY time_label ORDER BY avg_delay DESC, flights DESC, airport_code
    )::INT AS delay_rank,
    airport_code, flights, minutes, avg_delay
FROM monthly QUALIFY delay_rank <= 10
"""

CARRIER_EXPOSURE = f"""
WITH {_DATED_CTE},
named AS (
    SELECT DISTINCT *, trim(unnest(string_split(statistics_carriers_names, ',')), ' ') AS carrier
    FROM dated
),
sums AS (
    SELECT carrier, report_year, {TRAFFIC_AGGS}, count(DISTINCT airport_code) AS airports,
        count(*) FILTER (statistics_minutes_delayed_total > 15 * statistics_flights_total::BIGINT)
            AS delayed_reports
    FROM named WHERE carrier <> '' GROUP BY carrier, report_year
)
SELECT carrier, report_year, reports, delayed_reports, airports, flights, minutes,
    minutes / flights AS avg_delay
FROM sums
"""

CARRIER_CHANGES = f"""
WITH served AS (
    SELECT airport_code, time_label[:4]::INT AS report_year,
        list_distinct([nullif(trim(piece, ' '), '')
            FOR piece IN string_split(string_agg(statistics_carriers_names, ','), ',')]) AS carriers
    FROM delay_stats
    WHERE airport_code IS NOT NULL AND statistics_carriers_names IS NOT NULL AND {IS_MONTH_LABEL}
    GROUP BY airport_code, report_year
),
steps AS (
    SELECT *, lag(carriers) OVER (PARTITION BY airport_code ORDER BY report_year) AS earlier
    FROM served WHERE carriers <> [] QUALIFY earlier IS NOT NULL
)
SELECT airport_code, report_year, carrier, if(carrier IN carriers, 'entered', 'left') AS change
FROM (SELECT *, unnest(list_distinct(carriers || earlier)) AS carrier FROM steps)
WHERE (carrier IN carriers) <> (carrier IN earlier)
"""

AIRPORT_NAME_HISTORY = f"""
WITH named AS (
    SELECT DISTINCT ON (airport_code, time_label) airport_code, time_label, airport_name
    FROM delay_stats
    WHERE airport_code IS NOT NULL AND airport_name IS NOT NULL AND {IS_MONTH_LABEL}
    GROUP BY airport_code, time_label, airport_name ORDER BY count(*) DESC, airport_name
),
spells AS (
    SELECT *,
        row_number() OVER (PARTITION BY airport_code ORDER BY time_label)
        - row_number() OVER (PARTITION BY airport_code, airport_name ORDER BY time_label) AS spell
    FROM named
)
SELECT airport_code, airport_name, min(time_label) AS first_month, max(time_label) AS last_month,
    count(*) AS n_months
FROM spells GROUP BY airport_code, airport_name, spell
"""

DELAY_ANOMALIES = f"""
WITH {_MONTHLY_CTE}
SELECT m.airport_code, m.time_label, m.avg_delay, count(*) AS months_compared,
    avg(p.avg_delay) AS usual_delay, stddev_samp(p.avg_delay) AS deviation,
    (m.avg_delay - usual_delay) / nullif(deviation, 0) AS z_score
FROM monthly m JOIN monthly p
    ON p.airport_code = m.airport_code AND m.month - p.month BETWEEN 1 AND 24
GROUP BY m.airport_code, m.time_label, m.avg_delay HAVING months_compared >= 12 AND z_score > 3
"""

TRAILING_YEAR_DELAY = f"""
WITH {_MONTHLY_CTE},
pasts AS (
    SELECT m.airport_code, m.time_label, m.avg_delay, m.month - p.month AS age,
        p.flights, p.minutes, p.avg_delay AS past_delay,
        count(*) FILTER (p.avg_delay > 15) OVER (
            PARTITION BY m.airport_code, m.month ORDER BY p.month DESC) AS delayed_since
    FROM monthly m JOIN monthly p ON p.airport_code = m.airport_code AND p.month <= m.month
)
SELECT airport_code, time_label, avg_delay,
    sum(minutes) FILTER (age < 12) / sum(flights) FILTER (age < 12) AS trailing_avg_delay,
    (count(*) FILTER (age < 12))::INT AS months_present,
    max(past_delay) FILTER (age = 12) AS year_ago_avg_delay,
    (count(*) FILTER (delayed_since = age + 1))::INT AS delayed_streak
FROM pasts GROUP BY airport_code, time_label, avg_delay
"""

AIRPORT_TREND_MODELS = f"""
WITH {_MONTHLY_CTE}
SELECT airport_code, count(*) AS n_months, regr_slope(avg_delay, month / 12) AS slope_per_year,
    avg(avg_delay) AS mean_delay,
    mean_delay + slope_per_year * (max(month) - avg(month)) / 12 AS fitted_latest
FROM monthly GROUP BY airport_code HAVING count(*) >= 2
"""
