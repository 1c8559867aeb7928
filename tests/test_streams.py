"""Tests that streaming output is unaffected by batch boundaries, restarts and failures."""

import time

import pytest
from pyspark.errors import StreamingQueryException

from delaylab.plans import messages
from delaylab.sources import stores
from delaylab.sources.stores import FolderStore
from delaylab.sources.tables import stream_table
from delaylab.streaming.ingest import publish_csv_lines
from delaylab.streaming.runner import run_incremental
from delaylab.streaming.sinks import foreach_named_batch
from tests import made_up
from tests.comparing import (
    QUERIES,
    SQL_STATEMENTS,
    assert_matches_sql,
    assert_same_rows,
)

INPUT_TABLE_BY_STREAM = {
    "ingest_topic": "topic_messages",
    "stream_accuracy_monitor": "class_scores",
    "stream_airport_totals": "topic_messages",
    "stream_daily_volume": "topic_messages",
    "stream_dead_letters": "topic_messages",
    "stream_drop_republished": "topic_messages",
    "stream_features": "topic_messages",
    "stream_file_feed": "csv_lines",
    "stream_latest_report": "topic_messages",
}


@pytest.mark.parametrize("name, table", INPUT_TABLE_BY_STREAM.items())
def test_stream_recovers_from_crash_between_write_and_checkpoint_commit(
    spark, tmp_path, monkeypatch, name, table
):
    rows = made_up.make_edge_case_tables()[table]
    original_write = stores._write_atomically
    data_dir = str(tmp_path / "data")
    output_dir = str(tmp_path / "output")

    def write_then_crash(*args):
        original_write(*args)
        raise OSError("made-up crash")

    made_up.append_rows(data_dir, table, rows[0::3])
    QUERIES[name](spark, data_dir, output_dir)
    made_up.append_rows(data_dir, table, rows[1::3])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patch.setattr(stores, "_write_atomically", write_then_crash)
        QUERIES[name](spark, data_dir, output_dir)
    assert not spark.streams.active
    made_up.append_rows(data_dir, table, rows[2::3])
    assert_matches_sql(
        QUERIES[name](spark, data_dir, output_dir), SQL_STATEMENTS[name], data_dir
    )


@pytest.mark.parametrize(
    "name", ["ingest_topic", "stream_accuracy_monitor", "stream_file_feed"]
)
def test_backdated_file_is_processed_exactly_once(spark, tmp_path, name):
    table = INPUT_TABLE_BY_STREAM[name]
    rows = made_up.make_edge_case_tables()[table]
    data_dir = str(tmp_path / "data")
    output_dir = str(tmp_path / "output")
    made_up.append_rows(data_dir, table, rows[0::2])
    QUERIES[name](spark, data_dir, output_dir)
    made_up.append_rows(data_dir, table, rows[1::2])
    made_up.backdate_latest_file(f"{data_dir}/{table}.parquet", days=365)
    for _ in range(2):
        assert_matches_sql(
            QUERIES[name](spark, data_dir, output_dir), SQL_STATEMENTS[name], data_dir
        )


def test_each_message_is_stored_or_quarantined_with_raw_payload(spark, tmp_path):
    # The last three payloads are deliberately corrupted.
    payloads = [made_up.payload(), b"\xff\xfe", None, made_up.payload(flights="7")]
    rows = [made_up.make_message(i, payload) for i, payload in enumerate(payloads)]
    made_up.append_rows(tmp_path, "topic_messages", rows)
    for _ in range(2):
        messages.stream_dead_letters(spark, str(tmp_path), str(tmp_path))
    assert_same_rows(
        FolderStore(spark, f"{tmp_path}/collection").read(),
        [("AAA", "Town, ST: Field", "2020/01", 100, 2000, "Air A,Air B")],
    )
    assert_same_rows(
        FolderStore(spark, f"{tmp_path}/quarantine").read().select("reason", "payload"),
        zip(["not_object", "empty", "bad_number"], payloads[1:]),
    )


def test_stream_is_stopped_on_timeout(spark, odd_tables, tmp_path):
    slow_writer = foreach_named_batch(
        stream_table(spark, odd_tables, "csv_lines"), lambda *_: time.sleep(2)
    )
    with pytest.raises(TimeoutError):
        run_incremental(slow_writer, str(tmp_path), timeout=0.5)
    assert not spark.streams.active
