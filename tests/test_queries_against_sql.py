"""Check every query that has a SQL equivalent against the DuckDB result."""

import pytest

from tests.comparing import QUERIES, SQL_STATEMENTS, assert_matches_sql


@pytest.mark.parametrize("name", SQL_STATEMENTS)
@pytest.mark.parametrize("tables", ["small_tables", "odd_tables", "empty_tables"])
def test_query_matches_reference_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(QUERIES[name](spark, data_dir), SQL_STATEMENTS[name], data_dir)


@pytest.mark.parametrize(
    "name",
    [
        "best_decision_thresholds",
        "category_index",
        "collection_migrate",
        "collection_reconcile",
        "feature_drift",
        "feature_scales",
        "implausible_records",
        "prepared_features",
        "roc_auc",
        "row_gates",
        "target_leak_audit",
        "unseen_categories",
    ],
)
def test_large_data_code_paths_match_reference_sql(
    spark, as_if_large, odd_tables, name
):
    assert_matches_sql(
        QUERIES[name](spark, odd_tables), SQL_STATEMENTS[name], odd_tables
    )


@pytest.mark.parametrize(
    "name",
    [
        "csv_scan",
        "delay_features",
        "ingest_topic",
        "stream_accuracy_monitor",
        "stream_daily_volume",
        "topic_backfill",
    ],
)
def test_results_do_not_depend_on_time_zone_or_ansi_mode(
    spark, set_conf, odd_tables, name
):
    set_conf("spark.sql.session.timeZone", "Pacific/Auckland")
    set_conf("spark.sql.ansi.enabled", "false")
    assert_matches_sql(
        QUERIES[name](spark, odd_tables), SQL_STATEMENTS[name], odd_tables
    )
