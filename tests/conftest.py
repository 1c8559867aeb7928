"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from delaylab.session import build_session
from tests import made_up


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        # The same plans run on several datasets, so cache their generated code.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("delaylab tests", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def set_conf(spark) -> Iterator[Callable[[str, str], None]]:
    """Override Spark configuration values for the duration of one test."""
    original_conf = {}

    def override_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(monkeypatch, set_conf) -> None:
    """Force the large-input code paths: no broadcasts, hot key handling, many range partitions."""
    monkeypatch.setattr("delaylab.operators.lookup.BROADCAST_BYTES", -1)
    monkeypatch.setattr("delaylab.operators.lookup.HOT_KEY_ROWS", 5)
    monkeypatch.setattr("delaylab.operators.running_totals.SINGLE_TASK_ROWS", -1)
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def shared_folder(tmp_path_factory, monkeypatch) -> Path:
    """Redirect one test's intermediate tables to an empty temporary directory."""
    shared_dir = tmp_path_factory.mktemp("shared")
    monkeypatch.setattr(
        "delaylab.workspace._shared_root", lambda _: shared_dir.as_uri()
    )
    return shared_dir


@pytest.fixture(scope="session")
def small_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), **made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def learnable_tables(tmp_path_factory) -> str:
    new_reports = made_up.make_training_reports(seed=4)
    lines = [made_up.CSV_HEADER, *map(made_up.as_csv, new_reports)]
    payloads = [*map(made_up.as_json, new_reports), None, "{"]
    return made_up.write_tables(
        tmp_path_factory.mktemp("learnable"),
        delay_stats=made_up.make_training_reports(),
        csv_lines=[
            {"line_id": i, "file_name": "a", "line_text": line}
            for i, line in enumerate(lines)
        ],
        topic_messages=[
            made_up.make_message(i, payload) for i, payload in enumerate(payloads)
        ],
    )
