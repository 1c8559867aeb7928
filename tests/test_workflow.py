"""End-to-end tests from input files to model evaluation, using the library API and the CLI."""

import csv

import pytest

from delaylab import cli
from delaylab.operators.delay_reports import AIRPORT_MONTH_KEYS
from delaylab.operators.gates import RowCountError
from delaylab.plans import deliveries, models
from delaylab.plans.features_sql import ROW_GATES
from delaylab.schemas import CSV_SCHEMA, DOCUMENT_COLUMNS, MINUTES
from delaylab.session import build_session
from delaylab.sources.stores import FolderStore, KeyedStore
from delaylab.sources.topics import FolderTopic
from tests import made_up
from tests.comparing import assert_same_rows, run_sql

# Empty strings do not round-trip through CSV: they are read back as null.
DELIVERED_REPORTS = [
    {name: None if value == "" else value for name, value in report.items()}
    for report in made_up.make_training_reports(seed=4)
]


@pytest.fixture(scope="module")
def stages(tmp_path_factory) -> dict[str, dict]:
    """Return the expected per-stage row counts for the delivered reports, computed with DuckDB."""
    data_dir = made_up.write_tables(
        tmp_path_factory.mktemp("stages"), delay_stats=DELIVERED_REPORTS
    )
    return {row["stage"]: row for row in run_sql(ROW_GATES, data_dir).to_pylist()}


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``@`` to the test's temporary directory."""
    return lambda command: cli.main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


def test_analyze_delays_from_files(spark, learnable_tables, stages, tmp_path):
    summary = models.analyze_delays(spark, learnable_tables, str(tmp_path))
    forest, logistic, tree = summary.orderBy("model").collect()
    for row in (forest, logistic, tree):
        assert all(
            row[f"{name}_rows"] == stage["n_rows"] for name, stage in stages.items()
        )
    for row in (forest, logistic):
        assert row.tn + row.fp + row.fn + row.tp == row.scored_rows
        assert row.fn + row.tp == stages["scored"]["delayed_rows"]
        assert row.accuracy == (row.tn + row.tp) / row.scored_rows and row.rmse is None
    assert forest.accuracy >= 0.95
    assert tree.rmse > 0 and tree.accuracy is None and tree.tp is None

    for name, n_rows in {
        "confusion_matrices": 2,
        "classification_reports": 5,
        "samples": 10,
    }.items():
        counts_df = spark.read.parquet(f"{tmp_path}/{name}").groupBy("model").count()
        assert_same_rows(counts_df, [("forest", n_rows), ("logistic", n_rows)])


def test_publish_ingest_analyze_pipeline(spark, learnable_tables, stages):
    rows = (
        models.publish_ingest_analyze(spark, learnable_tables)
        .orderBy("model")
        .collect()
    )
    minutes = sum(report[MINUTES] or 0 for report in DELIVERED_REPORTS)
    counts = [stages[name]["n_rows"] for name in ("clean", "train", "test", "scored")]
    assert {row[1:8] for row in rows} == {
        (len(DELIVERED_REPORTS), len(DELIVERED_REPORTS), minutes, *counts)
    }
    assert [row.metric for row in rows] == ["accuracy", "accuracy", "rmse"]
    assert rows[0].value >= 0.95


def test_records_reach_configured_destinations_unchanged(
    spark, learnable_tables, tmp_path
):
    destinations = {"topic": f"{tmp_path}/topic", "collection": f"{tmp_path}/store"}
    result = deliveries.live_broker_to_store(spark, learnable_tables, **destinations)
    assert_same_rows(
        result, [("parquet", "parquet", len(DELIVERED_REPORTS), len(DELIVERED_REPORTS))]
    )
    stored_df = FolderStore(spark, destinations["collection"]).read()
    assert_same_rows(stored_df, deliveries.csv_scan(spark, learnable_tables).collect())


def test_cli_trains_and_scores_csv_with_reordered_and_extra_columns(
    spark, run, tmp_path, capsys
):
    headers = [*reversed(CSV_SCHEMA.names[1:]), "Statistics.# of Delays.Weather"]
    with open(tmp_path / "wide.csv", "w", newline="", encoding="utf-8") as file:
        rows = (
            [*reversed(list(report.values())[1:]), 1.5] for report in DELIVERED_REPORTS
        )
        csv.writer(file).writerows([headers, *rows])

    stream_args = "--topic @topic --collection @store --checkpoint @checkpoint"
    assert (
        run(f"run --csv @wide.csv --infer-schema {stream_args} --output @analysis") == 0
    )
    assert "weighted avg" in capsys.readouterr().out
    stored_df = FolderStore(spark, f"{tmp_path}/store").read()
    assert stored_df.filter("statistics_of_delays_weather = 1.5").count() == len(
        DELIVERED_REPORTS
    )

    assert (
        run(
            "score --csv @wide.csv --infer-schema --analysis @analysis --output @scores"
        )
        == 0
    )
    scores = spark.read.parquet(f"{tmp_path}/scores")
    assert scores.filter("forest_prediction = is_delayed").count() >= 0.95 * len(
        DELIVERED_REPORTS
    )

    stream_args = "--topic @topic --collection @live --checkpoint @classified"
    assert run(f"classify {stream_args} --analysis @analysis") == 0
    probabilities = FolderStore(spark, f"{tmp_path}/live").read().select("probability")
    assert_same_rows(probabilities, scores.select("forest_probability").collect())


def test_cli_publish_and_ingest_commands(spark, run, tmp_path):
    def read_store(name):
        return FolderStore(spark, f"{tmp_path}/{name}").read()

    made_up.write_csv(
        tmp_path / "csv", [made_up.report(1), made_up.report(2, flights="n/a")]
    )
    for command in [
        "publish --csv @csv --topic @topic",
        "feed --csv @csv --topic @topic --checkpoint @fed",
        "ingest --topic @topic --collection @plain --checkpoint @1",
        "ingest --topic @topic --collection @once --checkpoint @2 --drop-republished",
        "ingest --topic @topic --collection @wide --checkpoint @3 --all-fields --quarantine @bad",
        "monitor airport-totals --topic @topic --table @totals --checkpoint @monitored",
        "relay --csv @csv --topic @topic --collection @relayed --checkpoint @4",
        "load --csv @csv --collection @loaded --quarantine @rejected --delivery first",
    ]:
        assert run(command) == 0
    expected_counts = {
        "plain": 4,
        "once": 2,
        "wide": 4,
        "bad": 0,
        "relayed": 6,
        "loaded": 1,
        "rejected": 1,
    }
    assert {
        name: read_store(name).count() for name in expected_counts
    } == expected_counts
    totals = KeyedStore(spark, f"{tmp_path}/totals", AIRPORT_MONTH_KEYS).read()
    assert_same_rows(
        totals.select("airport_code", "reports", "flights"), [("AAA", 2, 200)]
    )
    assert read_store("plain").columns == list(DOCUMENT_COLUMNS)
    assert (
        read_store("wide").columns
        == read_store("loaded").columns
        == list(made_up.report())
    )


def test_feed_command_processes_backdated_file_exactly_once(spark, run, tmp_path):
    command = "feed --csv @csv --topic @topic --checkpoint @fed"
    made_up.write_csv(tmp_path / "csv", [made_up.report()] * 5)
    assert run(command) == 0
    made_up.backdate_latest_file(
        made_up.write_csv(tmp_path / "csv", [made_up.report()] * 3), days=365
    )
    assert run(command) == run(command) == 0
    assert FolderTopic(spark, f"{tmp_path}/topic").read().count() == 8


def test_csv_without_ids_is_read_by_column_name_or_rejected(
    spark, run, tmp_path, caplog
):
    (tmp_path / "csv").mkdir()
    with open(
        tmp_path / "csv" / "no_ids.csv", "w", newline="", encoding="utf-8"
    ) as file:
        rows = ([*list(report.values())[1:], "Town"] for report in DELIVERED_REPORTS)
        csv.writer(file).writerows([[*CSV_SCHEMA.names[1:], "Airport.City"], *rows])

    for command in [
        "feed --csv @csv --topic @fed --checkpoint @progress",
        "load --csv @csv --collection @loaded --quarantine @rejected --delivery first",
    ]:
        caplog.clear()
        assert run(command) == 1
        assert "no_ids.csv: Airport.Code," in caplog.text

    for _ in range(2):
        assert (
            run(
                "distribute --csv @csv --collection @table --topic @topic --delivery first"
            )
            == 0
        )
    expected = [
        [None, *list(report.values())[1:], "Town"] for report in DELIVERED_REPORTS
    ]
    assert_same_rows(FolderStore(spark, f"{tmp_path}/table").read(), expected)
    messages = FolderTopic(spark, f"{tmp_path}/topic").read().collect()
    assert [b'"Airport_City":"Town"' in row.payload for row in messages] == [
        True
    ] * len(DELIVERED_REPORTS)

    assert run("analyze --csv @csv --output @analysis") == 0
    forest = (
        spark.read.parquet(f"{tmp_path}/analysis/summary")
        .filter("model = 'forest'")
        .first()
    )
    assert forest.raw_rows == len(DELIVERED_REPORTS) and forest.accuracy >= 0.95


def test_query_command_prints_or_writes_results(spark, run, tmp_path, capsys):
    made_up.append_rows(tmp_path / "data", "delay_stats", [made_up.report()])
    assert run("query worst_airports --data @data") == 0
    assert "AAA" in capsys.readouterr().out
    assert run("query clean_features --data @data --state @state --output @result") == 0
    assert (
        spark.read.parquet(f"{tmp_path}/result", f"{tmp_path}/state/features").count()
        == 2
    )


def test_query_command_forwards_only_supported_options(run, odd_tables, caplog):
    assert run(f"query row_gates --data {odd_tables} --enforce") == 1
    assert "Stage 'raw'" in caplog.text
    assert run(f"query worst_airports --data {odd_tables} --delivery first") == 1
    assert "does not take --delivery" in caplog.text


def test_cli_fails_on_missing_or_insufficient_input(run, tmp_path, caplog):
    assert run("analyze-stored --collection @nothing") == 1
    assert "Path does not exist" in caplog.text
    assert run("analyze --csv @first --fallback @second") == 1
    assert "No location could be read" in caplog.text
    made_up.write_csv(tmp_path / "second", DELIVERED_REPORTS[:5])
    assert run("analyze --csv @first --fallback @second") == 1
    assert "'raw' has 5 rows" in caplog.text


def test_session_defaults_do_not_override_existing_config(spark, set_conf):
    assert "RocksDB" in spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    set_conf("spark.sql.session.timeZone", "Asia/Tokyo")
    assert build_session("again").conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"
