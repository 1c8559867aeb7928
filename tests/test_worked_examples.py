"""Query tests on small synthetic inputs with hand-computed expected results."""

from datetime import datetime, timezone

import pytest

from delaylab.schemas import DOCUMENT_COLUMNS
from tests import made_up
from tests.comparing import QUERIES, assert_same_rows
from tests.made_up import make_message, payload, report


@pytest.fixture
def query(spark, tmp_path):
    return lambda name, **tables: QUERIES[name](
        spark, made_up.write_tables(tmp_path, **tables)
    )


def test_split_counts_exclude_rows_dropped_by_cleaning(query):
    # MD5 maps IDs 1-8 to buckets 68, 95, 26, 47, 48, 33, 7 and 48; buckets below 70 go to train.
    rows = [report(record_id) for record_id in range(1, 9)] + [report(9, flights=0)]
    assert_same_rows(query("split_counts", delay_stats=rows), [(7, 1, 8)])


def test_best_threshold_is_lowest_with_maximum_accuracy(query):
    # Predicting 1 above thresholds 0.1, 0.3, 0.4, 0.6 and 0.9 gets 3, 4, 3, 4 and 3 of 5 correct.
    cases = [(0.1, 0), (0.3, 0), (0.4, 1), (0.6, 0), (0.9, 1), (0.2, None), (None, 1)]
    scores = [
        {
            "case_id": n,
            "model_name": "m",
            "probability": probability,
            "is_delayed": label,
        }
        for n, (probability, label) in enumerate(cases)
    ]
    assert_same_rows(
        query("best_decision_thresholds", class_scores=scores), [("m", 0.3, 4, 0.8)]
    )


def test_category_variants_are_counted_against_most_frequent_spelling(query):
    spellings = [
        ("AAA", "X,Y"),
        ("AAA", "Y, X"),
        ("aaa", "Y, X"),
        (" AAA", "Z"),
        ("BBB", None),
    ]
    rows = [
        report(airport=airport, carriers=carriers) for airport, carriers in spellings
    ]
    assert_same_rows(
        query("category_variants", delay_stats=rows),
        [
            ("airport_code", "AAA", 3, 4, "AAA", 2),
            ("statistics_carriers_names", "X,Y", 2, 3, "Y, X", 1),
        ],
    )


def test_carrier_changes_skip_years_without_carriers(query):
    carriers_by_month = {
        "2015/01": "X",
        "2015/07": "Y",
        "2016/01": "",
        "2017/01": " , ",
        "2018/01": None,
    }
    carriers_by_month |= {"2019/01": "Y,Z", "2020/01": "Z, X,Y", "2021-01": "W"}
    rows = [
        report(label=label, carriers=carriers)
        for label, carriers in carriers_by_month.items()
    ]
    assert_same_rows(
        query("carrier_changes", delay_stats=rows),
        [
            ("AAA", 2019, "X", "left"),
            ("AAA", 2019, "Z", "entered"),
            ("AAA", 2020, "X", "entered"),
        ],
    )


def test_reverted_airport_name_starts_new_validity_period(query):
    names = [(1, "Old"), (3, "Old"), (3, "Old"), (3, "New"), (4, "Old"), (4, "New")]
    names += [(5, None), (6, "New"), (7, "Old")]
    rows = [report(label=f"2020/{month:02d}", name=name) for month, name in names]
    assert_same_rows(
        query("airport_name_history", delay_stats=rows),
        [
            ("AAA", "Old", "2020/01", "2020/03", 2),
            ("AAA", "New", "2020/04", "2020/06", 2),
            ("AAA", "Old", "2020/07", "2020/07", 1),
        ],
    )


def test_anomaly_requires_one_year_of_history_and_z_score_above_three(query):
    # The 12 delays have mean 10 and squared deviations summing to 44, so the sample stddev is 2.
    baseline = [7, 13, 7, 13, 8, 12, 10, 10, 10, 10, 10, 10]
    series = {
        "FAR": [*baseline, 17],
        "NEAR": [*baseline, 15],
        "YOUNG": [*baseline[1:], 99],
    }
    rows = [
        report(
            airport=code,
            label=f"{2019 + n // 12}/{n % 12 + 1:02d}",
            minutes=100 * delay,
        )
        for code, delays in series.items()
        for n, delay in enumerate(delays)
    ]
    anomaly = ("FAR", "2020/01", 17.0, 12, 10.0, 2.0, 3.5)
    assert_same_rows(query("delay_anomalies", delay_stats=rows), [anomaly])


def test_publication_lag_counts_calendar_months(query):
    days = [(2020, 1, 31), (2020, 2, 1), (2020, 2, 29), (2021, 3, 1)]
    timestamps = [datetime(*day, tzinfo=timezone.utc) for day in days]
    messages = [
        make_message(n, payload(), timestamp) for n, timestamp in enumerate(timestamps)
    ]
    messages += [make_message(8, payload(label="2020/13")), make_message(9, None)]
    assert_same_rows(
        query("publication_lag", topic_messages=messages),
        [("2020/01", 0, 1, 0.25), ("2020/01", 1, 2, 0.75), ("2020/01", 14, 1, 1.0)],
    )


def test_models_score_perfectly_on_separable_data(query):
    reports = (
        [report(minutes=500)] * 800
        + [report(minutes=3000)] * 400
        + [report(flights=0)] * 50
    )
    forest, logistic, tree = (
        query("evaluate_models", delay_stats=reports).orderBy("model").collect()
    )
    for row in (forest, logistic, tree):
        assert (row.raw_rows, row.clean_rows, row.train_rows + row.test_rows) == (
            1250,
            1200,
            1200,
        )
        # All reports share one ID, so only a random split can hold out about 360 of them.
        assert 300 < row.test_rows == row.scored_rows < 420
    for row in (forest, logistic):
        assert (row.fp, row.fn, row.accuracy, row.rmse) == (0, 0, 1.0, None)
        assert (
            row.tn + row.tp == row.scored_rows
            and 0.25 < row.tp / row.scored_rows < 0.42
        )
    assert (tree.rmse, tree.accuracy) == (0.0, None)


def test_migration_backfills_only_unambiguous_matches(query):
    source_rows = [
        report(airport="ONE"),
        report(airport="ONE"),
        report(airport="GAP", month=None),
    ]
    source_rows += [
        report(airport="TWO"),
        report(airport="TWO", nas=None),
        {"time_month": 5},
    ]
    stored_rows = [report(airport=code) for code in ("ONE", "GAP", "TWO", "one")]
    stored_rows.append(dict.fromkeys(DOCUMENT_COLUMNS))
    documents = [row | {"doc_id": str(n)} for n, row in enumerate(stored_rows)]
    migrated_df = query(
        "collection_migrate", delay_stats=source_rows, history_docs=documents
    )
    assert_same_rows(
        migrated_df[
            "doc_id", "time_month", "statistics_flights_cancelled", "outcome", "usable"
        ],
        [
            ("0", 1, 2, "completed", True),
            ("1", None, 2, "completed", False),
            ("2", None, None, "ambiguous", False),
            ("3", None, None, "unmatched", False),
            ("4", None, None, "blank", False),
        ],
    )
