"""DuckDB SQL equivalents of the exact queries in :mod:`delaylab.plans.quality`."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql.types import StringType, StructField

from delaylab.operators.features import NUMERIC_FEATURES
from delaylab.plans.inputs_sql import IS_MONTH_LABEL, build_feature_ctes
from delaylab.schemas import CSV_SCHEMA, RECORD_ID, column_name


def _column_profile_sql(field: StructField) -> str:
    name = column_name(field.name)
    metric_expr = (
        f"length({name})" if field.dataType == StringType() else f"{name}::BIGINT"
    )
    return f"""SELECT '{name}' AS column_name, count(*) AS n_rows,
    count(*) - count({name}) AS n_null, count(*) FILTER ({metric_expr} = 0) AS n_zero_or_empty,
    count(DISTINCT {name}) AS n_distinct, min({metric_expr}) AS low, max({metric_expr}) AS high
FROM delay_stats"""


_VALUE_FIELDS = [field for field in CSV_SCHEMA if column_name(field.name) != RECORD_ID]
_VALUE_COLUMNS = ", ".join(column_name(field.name) for field in _VALUE_FIELDS)

_FEATURE_VALUES_CTE = f"""{build_feature_ctes("delay_stats")},
feature_values AS (
    SELECT is_delayed, delay_minutes_target, time_label,
        unnest({list(NUMERIC_FEATURES)}) AS feature, unnest([{", ".join(NUMERIC_FEATURES)}]) AS x
    FROM clean
)"""

CLEANING_LOSS = """
WITH fates AS (
    SELECT *,
        CASE WHEN airport_code IS NULL OR statistics_carriers_names IS NULL THEN 'no_category'
             WHEN time_month IS NULL THEN 'no_month'
             WHEN statistics_flights_total = 0 THEN 'zero_flights'
             WHEN statistics_flights_cancelled IS NULL OR statistics_minutes_delayed_total IS NULL
                 OR statistics_minutes_delayed_national_aviation_system IS NULL
                 OR statistics_minutes_delayed_carrier IS NULL THEN 'no_measure'
             ELSE 'kept' END AS fate
    FROM delay_stats
)
SELECT airport_code, count(*) AS raw_rows,
    count(*) FILTER (fate = 'no_category') AS no_category,
    count(*) FILTER (fate = 'no_month') AS no_month,
    count(*) FILTER (fate = 'zero_flights') AS zero_flights,
    count(*) FILTER (fate = 'no_measure') AS no_measure,
    count(*) FILTER (fate = 'kept') AS kept,
    count(*) FILTER (fate = 'kept' AND statistics_flights_total IS NULL) AS kept_null_flights
FROM fates GROUP BY airport_code
"""

COLUMN_PROFILE = "\nUNION ALL ".join(map(_column_profile_sql, _VALUE_FIELDS))

IMPLAUSIBLE_RECORDS = f"""
SELECT record_id, 'negative' AS rule FROM delay_stats
WHERE statistics_flights_total < 0 OR statistics_flights_cancelled < 0
    OR statistics_minutes_delayed_total < 0 OR statistics_minutes_delayed_carrier < 0
    OR statistics_minutes_delayed_national_aviation_system < 0
UNION ALL SELECT record_id, 'cancelled_over_total' FROM delay_stats
WHERE statistics_flights_cancelled > statistics_flights_total
UNION ALL SELECT record_id, 'causes_over_total' FROM delay_stats
WHERE statistics_minutes_delayed_national_aviation_system::BIGINT
    + statistics_minutes_delayed_carrier > statistics_minutes_delayed_total
UNION ALL SELECT record_id, 'bad_label' FROM delay_stats WHERE NOT {IS_MONTH_LABEL}
UNION ALL SELECT record_id, 'month_mismatch' FROM delay_stats
WHERE {IS_MONTH_LABEL} AND try_cast(time_label[6:] AS INT) <> time_month
UNION ALL SELECT record_id, 'repeated' FROM delay_stats
QUALIFY record_id > min(record_id) OVER (PARTITION BY {_VALUE_COLUMNS})
"""

REPORTING_GAPS = f"""
WITH reported AS (
    SELECT DISTINCT airport_code, try_strptime(time_label, '%Y/%m') AS month
    FROM delay_stats WHERE airport_code IS NOT NULL AND {IS_MONTH_LABEL}
),
steps AS (
    SELECT *, lead(month) OVER (PARTITION BY airport_code ORDER BY month) AS next FROM reported
)
SELECT airport_code, strftime(month + INTERVAL 1 MONTH, '%Y/%m') AS first_missing,
    strftime(next - INTERVAL 1 MONTH, '%Y/%m') AS last_missing,
    (date_diff('month', month, next) - 1)::INT AS n_months
FROM steps WHERE n_months > 0
"""

CATEGORY_VARIANTS = f"""
WITH spelled AS (
    SELECT 'airport_code' AS category, airport_code AS spelling,
        translate(trim(spelling, ' '), '{ascii_lowercase}', '{ascii_uppercase}') AS standard_value
    FROM delay_stats
    UNION ALL
    SELECT 'statistics_carriers_names', statistics_carriers_names AS spelling,
        coalesce(array_to_string(list_sort(list_distinct(
            [nullif(trim(piece, ' '), '') FOR piece IN string_split(spelling, ',')])), ','), '')
    FROM delay_stats
),
counted AS (SELECT *, count(*) AS n FROM spelled WHERE spelling IS NOT NULL GROUP BY ALL)
SELECT category, standard_value, count(*) AS spellings, sum(n)::BIGINT AS n_rows,
    first(spelling ORDER BY n DESC, spelling) AS usual_spelling, n_rows - max(n) AS stray_rows
FROM counted GROUP BY category, standard_value HAVING spellings > 1
"""

TARGET_LEAK_AUDIT = f"""
WITH {_FEATURE_VALUES_CTE},
rules AS (
    SELECT feature, x AS threshold,
        (sum(1 - 2 * is_delayed) OVER (whole ORDER BY x) + sum(is_delayed) OVER whole)::BIGINT
            AS correct_rows,
        count(*) OVER whole AS n_rows, corr(x, delay_minutes_target) OVER whole AS correlation
    FROM feature_values WINDOW whole AS (PARTITION BY feature)
)
SELECT feature, threshold, correct_rows, correct_rows / n_rows AS accuracy,
    if(isfinite(correlation), correlation, NULL) AS minutes_correlation
FROM rules
QUALIFY row_number() OVER (PARTITION BY feature ORDER BY correct_rows DESC, threshold) = 1
"""

FEATURE_DRIFT = f"""
WITH {_FEATURE_VALUES_CTE},
dated AS (
    SELECT feature, x, time_label[:4]::INT AS year FROM feature_values WHERE {IS_MONTH_LABEL}
),
compared AS (
    SELECT feature, x, year AS report_year, 1 AS is_current FROM dated
    UNION ALL SELECT feature, x, year + 1, 0 FROM dated
),
shares AS (
    SELECT feature, report_year,
        (sum(is_current) OVER whole)::BIGINT AS n_rows,
        (sum(1 - is_current) OVER whole)::BIGINT AS previous_rows,
        sum(is_current) OVER (whole ORDER BY x) AS current_below,
        sum(1 - is_current) OVER (whole ORDER BY x) AS previous_below
    FROM compared WINDOW whole AS (PARTITION BY feature, report_year)
)
SELECT feature, report_year, n_rows, previous_rows,
    max(abs(current_below / n_rows - previous_below / previous_rows)) AS distance
FROM shares WHERE n_rows > 0 AND previous_rows > 0 GROUP BY ALL
"""
