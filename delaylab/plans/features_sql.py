"""DuckDB SQL equivalents of the queries in :mod:`delaylab.plans.features`."""

from delaylab.models.preparation import MODEL_INPUTS
from delaylab.plans.inputs_sql import FEATURE_COLUMNS_SQL, SPLIT_HISTORY_CTE

_INDEXED_CTE = f"""{SPLIT_HISTORY_CTE},
vocabulary AS (
    SELECT category, category_value, count(*) AS n_rows,
        row_number() OVER (PARTITION BY category ORDER BY count(*) DESC, category_value) - 1
            AS category_index
    FROM (SELECT unnest(['origin_airport', 'carrier_flight_id']) AS category,
              unnest([origin_airport, carrier_flight_id]) AS category_value
          FROM split WHERE side = 'train')
    GROUP BY category, category_value
),
indexed AS (
    SELECT split.*, a.category_index::DOUBLE AS origin_index,
        c.category_index::DOUBLE AS carrier_index
    FROM split
    LEFT JOIN vocabulary a ON a.category = 'origin_airport' AND a.category_value = origin_airport
    LEFT JOIN vocabulary c
        ON c.category = 'carrier_flight_id' AND c.category_value = carrier_flight_id
)"""

_FEATURE_STATS_SQL = "\nUNION ALL ".join(
    f"""SELECT {slot} AS slot, '{name}' AS feature, count(*) AS n_rows,
    coalesce(stddev_samp({name}), 0) AS std_dev, min({name}) AS min_value, max({name}) AS max_value
FROM indexed WHERE side = 'train'""" for slot, name in enumerate(MODEL_INPUTS)
)
_SCALED_INPUTS = ",\n    ".join(
    f"coalesce({x} / nullif(stddev_samp({x}) FILTER (side = 'train') OVER (), 0), 0) AS {x}"
    for x in MODEL_INPUTS
)

DELAY_FEATURES = (
    f"WITH {SPLIT_HISTORY_CTE} SELECT record_id, {FEATURE_COLUMNS_SQL} FROM derived"
)

CLEAN_FEATURES = (
    f"WITH {SPLIT_HISTORY_CTE} SELECT record_id, {FEATURE_COLUMNS_SQL} FROM clean"
)

TRAIN_TEST_SPLIT = f"WITH {SPLIT_HISTORY_CTE} SELECT record_id, bucket, side FROM split"

SPLIT_COUNTS = f"""
WITH {SPLIT_HISTORY_CTE}
SELECT count(*) FILTER (side = 'train') AS train_rows, count(*) FILTER (side = 'test') AS test_rows,
    count(*) AS total_rows
FROM split
"""

ROW_GATES = f"""
WITH {_INDEXED_CTE},
reached AS (
    SELECT 'raw' AS stage, is_delayed FROM derived
    UNION ALL SELECT 'clean', is_delayed FROM clean
    UNION ALL SELECT side, is_delayed FROM split
    UNION ALL SELECT 'scored', is_delayed FROM indexed
        WHERE side = 'test' AND origin_index + carrier_index IS NOT NULL
)
SELECT stage, count(is_delayed) AS n_rows, count(*) FILTER (is_delayed = 1) AS delayed_rows,
    if(stage = 'raw', 1000, 1)::BIGINT AS minimum, n_rows >= minimum AS passed
FROM (SELECT unnest(['raw', 'clean', 'train', 'test', 'scored']) AS stage)
LEFT JOIN reached USING (stage) GROUP BY stage
"""

CATEGORY_INDEX = f"WITH {_INDEXED_CTE} SELECT * FROM vocabulary"

FEATURE_SCALES = f"WITH {_INDEXED_CTE} {_FEATURE_STATS_SQL}"

PREPARED_FEATURES = f"""
WITH {_INDEXED_CTE}
SELECT record_id, side, is_delayed, delay_minutes_target,
    {_SCALED_INPUTS}
FROM indexed WHERE origin_index + carrier_index IS NOT NULL
"""

UNSEEN_CATEGORIES = f"""
WITH {_INDEXED_CTE}
SELECT record_id, origin_airport, carrier_flight_id, is_delayed,
    origin_index IS NULL AS new_airport, carrier_index IS NULL AS new_carrier_list
FROM indexed WHERE side = 'test' AND (new_airport OR new_carrier_list)
"""
