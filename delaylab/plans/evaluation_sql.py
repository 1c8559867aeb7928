"""DuckDB SQL equivalents of the queries in :mod:`delaylab.plans.evaluation`."""

_IS_VALID_CLASSIFICATION = "is_delayed IN (0, 1) AND prediction IN (0, 1)"
_IS_VALID_REGRESSION = "isfinite(delay_minutes_target) AND isfinite(prediction)"
_CLASSIFIED_CTE = (
    f"classified AS (SELECT * FROM class_scores WHERE {_IS_VALID_CLASSIFICATION})"
)
# Filter NaN explicitly: DuckDB skips range checks satisfied by Parquet statistics, which omit NaN.
_RANKED_CTE = """ranked AS (
    SELECT * FROM class_scores
    WHERE is_delayed IN (0, 1) AND probability BETWEEN 0 AND 1 AND NOT isnan(probability)
)"""
_CONFUSION_COUNTS = """
    count(*) FILTER (is_delayed = 0 AND prediction = 0) AS tn,
    count(*) FILTER (is_delayed = 0 AND prediction = 1) AS fp,
    count(*) FILTER (is_delayed = 1 AND prediction = 0) AS fn,
    count(*) FILTER (is_delayed = 1 AND prediction = 1) AS tp"""
_SCORES = """
    coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1"""

PREDICTION_AUDIT = """
SELECT case_id, model_name, is_delayed AS actual,
    if(isnan(prediction), NULL, prediction) AS predicted, actual = predicted AS correct,
    origin_airport, carrier_flight_id
FROM class_scores
"""

RESULT_SAMPLE = f"""
WITH {_CLASSIFIED_CTE}
SELECT DISTINCT model_name, case_id, is_delayed AS actual, prediction::INT AS predicted,
    is_delayed = prediction AS correct, origin_airport, carrier_flight_id
FROM classified QUALIFY dense_rank() OVER (PARTITION BY model_name ORDER BY case_id) <= 10
"""

CONFUSION_MATRIX = f"""
WITH {_CLASSIFIED_CTE},
cells AS (SELECT model_name, {_CONFUSION_COUNTS} FROM classified GROUP BY model_name)
SELECT model_name, 0 AS actual, tn AS predicted_0, fp AS predicted_1 FROM cells
UNION ALL SELECT model_name, 1, fn, tp FROM cells
"""

CLASSIFICATION_REPORT = f"""
WITH {_CLASSIFIED_CTE},
cells AS (SELECT model_name, {_CONFUSION_COUNTS} FROM classified GROUP BY model_name),
classes AS (
    SELECT model_name, row_name, {_SCORES}, tp + fn AS support
    FROM (SELECT model_name, '1' AS row_name, tp, fp, fn FROM cells
          UNION ALL SELECT model_name, '0', tn, fn, fp FROM cells)
)
SELECT * FROM classes
UNION ALL SELECT model_name, 'accuracy', 0, 0, (tn + tp) / (tn + fp + fn + tp), tn + fp + fn + tp
FROM cells
UNION ALL SELECT model_name, 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT
FROM classes GROUP BY model_name
UNION ALL SELECT model_name, 'weighted avg', weighted_avg(precision, support),
    weighted_avg(recall, support), weighted_avg(f1, support), sum(support)::BIGINT
FROM classes GROUP BY model_name
"""

MODEL_SCOREBOARD = f"""
SELECT model_name, 'accuracy' AS metric, count(*) AS logged_rows,
    count(*) FILTER ({_IS_VALID_CLASSIFICATION}) AS scored_rows,
    avg((is_delayed = prediction)::INT) FILTER ({_IS_VALID_CLASSIFICATION}) AS value
FROM class_scores GROUP BY model_name
UNION ALL
SELECT model_name, 'rmse', count(*), count(*) FILTER ({_IS_VALID_REGRESSION}),
    sqrt(avg((prediction - delay_minutes_target) ** 2) FILTER ({_IS_VALID_REGRESSION}))
FROM minute_scores GROUP BY model_name
"""

AIRPORT_CLASS_METRICS = f"""
WITH {_CLASSIFIED_CTE},
cells AS (SELECT model_name, origin_airport, {_CONFUSION_COUNTS} FROM classified GROUP BY ALL)
SELECT *, (tn + tp) / (tn + fp + fn + tp) AS accuracy, {_SCORES} FROM cells
"""

AIRPORT_REGRESSION_ERRORS = f"""
WITH errors AS (
    SELECT *, abs(prediction - delay_minutes_target) AS miss FROM minute_scores WHERE {_IS_VALID_REGRESSION}
)
SELECT model_name, origin_airport, count(*) AS n_rows, avg(delay_minutes_target) AS mean_actual,
    avg(prediction) AS mean_predicted, sqrt(avg(miss * miss)) AS rmse, avg(miss) AS mae,
    first(case_id ORDER BY miss DESC, case_id) AS worst_case_id
FROM errors GROUP BY model_name, origin_airport
"""

ROC_AUC = f"""
WITH {_RANKED_CTE},
midranks AS (
    SELECT model_name, is_delayed, (rank() OVER by_chance + count(*) OVER by_chance) / 2 AS midrank
    FROM ranked WINDOW by_chance AS (PARTITION BY model_name ORDER BY probability)
)
SELECT model_name,
    count(*) FILTER (is_delayed = 1) AS positives, count(*) FILTER (is_delayed = 0) AS negatives,
    (sum(midrank * is_delayed) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0)
        AS auc
FROM midranks GROUP BY model_name
"""

THRESHOLD_SWEEP = f"""
WITH {_RANKED_CTE},
swept AS (
    SELECT model_name, is_delayed, step::INT AS threshold_pct,
        (probability > step / 100)::INT AS prediction
    FROM (SELECT *, unnest(range(0, 101, 5)) AS step FROM ranked)
),
cells AS (SELECT model_name, threshold_pct, {_CONFUSION_COUNTS} FROM swept GROUP BY ALL)
SELECT *, {_SCORES} FROM cells
"""

BEST_DECISION_THRESHOLDS = f"""
WITH {_RANKED_CTE},
rules AS (
    SELECT model_name, probability AS threshold,
        (sum(1 - 2 * is_delayed) OVER (whole ORDER BY probability)
            + sum(is_delayed) OVER whole)::BIGINT AS correct_rows,
        correct_rows / count(*) OVER whole AS accuracy
    FROM ranked WINDOW whole AS (PARTITION BY model_name)
)
SELECT DISTINCT ON (model_name) * FROM rules ORDER BY correct_rows DESC, threshold
"""

PROBABILITY_CALIBRATION = f"""
WITH {_RANKED_CTE}
SELECT model_name, least(floor(probability * 10), 9)::INT AS bin, count(*) AS n_rows,
    avg(probability) AS mean_probability, avg(is_delayed) AS delayed_share,
    avg((probability - is_delayed) ** 2) AS brier
FROM ranked GROUP BY ALL
"""

MODEL_AGREEMENT = f"""
WITH {_CLASSIFIED_CTE},
verdicts AS (
    SELECT DISTINCT case_id, model_name, prediction, prediction = is_delayed AS hit FROM classified
)
SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS shared_cases,
    count(*) FILTER (a.prediction = b.prediction) AS same_prediction,
    count(*) FILTER (a.hit AND b.hit) AS both_right,
    count(*) FILTER (a.hit AND NOT b.hit) AS only_a_right,
    count(*) FILTER (NOT a.hit AND b.hit) AS only_b_right,
    count(*) FILTER (NOT a.hit AND NOT b.hit) AS both_wrong
FROM verdicts a JOIN verdicts b ON a.case_id = b.case_id AND a.model_name < b.model_name
GROUP BY ALL
"""
