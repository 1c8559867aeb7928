"""Tests for stores, topics and their URIs. All hostnames are fake and never contacted."""

import shutil
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import assert_true, col, lit
from pyspark.sql.streaming import DataStreamReader

from delaylab.jobs import upkeep
from delaylab.operators.delay_reports import AIRPORT_MONTH_KEYS
from delaylab.plans.collection import collection_upsert
from delaylab.plans.inputs import open_archived_topic
from delaylab.sources.addresses import open_store, open_topic
from delaylab.sources.stores import (
    FolderStore,
    KeyedStore,
    WriteConflictError,
    compute_fingerprint,
)
from delaylab.sources.tables import create_local_table
from delaylab.sources.topics import FolderTopic, publish_to_topic, subscribe_to_topic
from delaylab.workspace import materialize, scratch_space
from tests import made_up
from tests.comparing import QUERIES, assert_same_rows
from tests.made_up import BASE_TIMESTAMP, frame, payload, report


def values(spark, *texts):
    return create_local_table(spark, [(text,) for text in texts], "value string")


def create_keyed_df(spark, **numbers_by_key):
    return create_local_table(spark, numbers_by_key.items(), "key string, number int")


def test_folder_store_named_appends_are_idempotent(spark, tmp_path):
    store = FolderStore(spark, str(tmp_path))
    write_names = ["2020/01", "2020/01", "a=b*[c]", "_hidden", None, None]
    written = [
        store.append(values(spark, str(i)), name) for i, name in enumerate(write_names)
    ]
    assert written == [True, False, True, True, True, True]
    assert_same_rows(store.read(), "02345")
    assert_same_rows(store.read("a=b*[c]"), "2")


def test_failed_write_commits_nothing_and_can_be_retried(spark, tmp_path):
    store = FolderStore(spark, str(tmp_path))
    df = spark.range(0, 8, numPartitions=4)
    with pytest.raises(PySparkException):
        store.append(df.filter(assert_true(col("id") < 7).isNull()), "delivery")
    assert store.is_empty()
    assert store.append(df, "delivery")
    assert store.read().count() == 8


def test_keyed_store_returns_latest_row_per_key(spark, tmp_path):
    store = KeyedStore(spark, str(tmp_path), ["key"])
    with pytest.raises(FileNotFoundError):
        store.read()
    store.upsert(create_keyed_df(spark, a=1, b=2), "first")
    store.upsert(create_keyed_df(spark, b=None, c=3), "second")
    assert not store.upsert(create_keyed_df(spark, a=9), "first")
    assert_same_rows(store.read(), [("a", 1), ("b", None), ("c", 3)])
    store.snapshot(create_keyed_df(spark, d=4).replace("d", None), "anew")
    store.upsert(create_keyed_df(spark, d=5).replace("d", None), "null key")
    assert_same_rows(store.read(), [(None, 5)])


def test_upsert_ignores_stale_revision_in_input_rows(spark, tmp_path):
    store = KeyedStore(spark, str(tmp_path), ["key"])
    store.upsert(create_keyed_df(spark, a=1), "first")
    original_df = store.read(with_revision=True)
    store.upsert(create_keyed_df(spark, a=2), "mistake")
    store.upsert(original_df, "undo")
    assert_same_rows(store.read(), [("a", 1)])


def test_revision_compaction_preserves_table_contents(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("delaylab.sources.stores.MOST_LIVE_REVISIONS", 3)
    store = KeyedStore(spark, str(tmp_path), ["key"])
    for number, key in enumerate("aba"):
        store.upsert(create_keyed_df(spark, **{key: number}), f"write {number}")
    assert not store.upsert(create_keyed_df(spark, a=9), "write 0")
    assert_same_rows(store.read(with_revision=True), [("a", 2, 2), ("b", 1, 1)])
    assert len({Path(file).parent for file in store.read().inputFiles()}) == 1


def test_monthly_totals_update_is_idempotent_per_delivery(spark, tmp_path):
    store = KeyedStore(spark, str(tmp_path), AIRPORT_MONTH_KEYS)
    upkeep.seed_monthly_totals(
        frame(spark, "delay_stats", [report(), report(airport="B")]), store
    )
    for name, airports in [("one", "BC"), ("two", "CD"), ("one", "BC"), ("two", "CD")]:
        delivery_df = frame(
            spark, "delay_stats", [report(airport=code) for code in airports]
        )
        upkeep.add_to_monthly_totals(delivery_df, store, name)
    assert_same_rows(
        upkeep.merge_report(store, "two").select("airport_code", "flights", "outcome"),
        [
            ("AAA", 100, "kept"),
            ("B", 200, "kept"),
            ("C", 200, "updated"),
            ("D", 100, "inserted"),
        ],
    )


def test_collection_upsert_is_idempotent(spark, odd_tables, tmp_path):
    first_rows = (
        collection_upsert(spark, odd_tables, str(tmp_path), "first")
        .drop("outcome")
        .collect()
    )
    rerun_df = collection_upsert(spark, odd_tables, str(tmp_path), "again")
    assert_same_rows(rerun_df.drop("outcome"), first_rows)
    assert_same_rows(rerun_df.select("outcome").distinct(), [("kept",), ("unchanged",)])


def test_fingerprint_depends_on_values_and_duplicates_but_not_row_order(spark):
    tables = [
        [("a", None), ("b", "c")],
        [("b", "c"), ("a", None)],
        [(None, "a"), ("b", "c")],
    ]
    tables += [[("b", "c")] * 2, [("a", None)] * 2, []]
    fingerprints = [
        compute_fingerprint(create_local_table(spark, rows, "x string, y string"))
        for rows in tables
    ]
    assert fingerprints[0] == fingerprints[1] and len(set(fingerprints)) == 5


@pytest.mark.parametrize(
    "name",
    [
        "collection_upsert",
        "csv_validated_load",
        "monthly_totals_refresh",
        "saved_model_scoring",
    ],
)
def test_reused_write_name_accepts_same_input_and_rejects_changed_input(
    spark, learnable_tables, tmp_path, name
):
    data_dir = shutil.copytree(learnable_tables, f"{tmp_path}/data")
    output_dir = f"{tmp_path}/output"
    first_rows = QUERIES[name](spark, data_dir, output_dir).collect()
    original_paths = set(Path(output_dir).rglob("*"))
    assert_same_rows(QUERIES[name](spark, data_dir, output_dir), first_rows)

    line = {
        "line_id": -1,
        "file_name": "b",
        "line_text": made_up.as_csv(report(airport="NEW")),
    }
    made_up.append_rows(data_dir, "csv_lines", [line])
    made_up.append_rows(
        data_dir, "topic_messages", [made_up.make_message(-1, payload(airport="NEW"))]
    )
    with pytest.raises(WriteConflictError, match="archive"):
        QUERIES[name](spark, data_dir, output_dir)
    assert set(Path(output_dir).rglob("*")) == original_paths


def test_scratch_space_is_cleaned_up_and_does_not_set_checkpoint_dir(
    spark, monkeypatch
):
    monkeypatch.setattr(spark.conf, "get", {}.get)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "setCheckpointDir", pytest.fail)
    with scratch_space(spark, "test") as scratch_dir:
        spark.range(3).write.parquet(f"{scratch_dir}/numbers")
        assert Path(scratch_dir.removeprefix("file://"), "numbers").exists()
    assert not Path(scratch_dir.removeprefix("file://")).exists()


def test_intermediate_tables_are_written_to_checkpoint_dir(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(spark.conf, "get", {"spark.checkpoint.dir": str(tmp_path)}.get)
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(str(tmp_path) in file for file in files)


def test_publish_appends_and_returns_new_message_count(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path))
    assert publish_to_topic(values(spark, "a", "a", "b"), topic) == 3
    assert publish_to_topic(values(spark, "a"), topic) == 1
    assert topic.read().select("message_id").distinct().count() == 4
    with pytest.raises(ValueError, match="earliest"):
        subscribe_to_topic(topic, "latest")


@pytest.mark.parametrize("name", ["stream_features", "stream_scoring"])
def test_message_ids_are_unique_across_publish_calls(spark, tmp_path, name):
    reports = made_up.make_training_reports()
    body = made_up.as_json(reports[0])
    made_up.append_rows(tmp_path, "delay_stats", reports)
    made_up.append_rows(
        tmp_path, "topic_messages", [made_up.make_message(i, body) for i in (0, 1)]
    )
    for count in (2, 0, 3):
        publish_to_topic(
            values(spark, *[body] * count), open_archived_topic(spark, str(tmp_path))
        )
    ids = [row.message_id for row in QUERIES[name](spark, str(tmp_path)).collect()]
    assert len(ids) == len(set(ids)) == 7


def test_uri_scheme_selects_backend(spark, tmp_path):
    assert isinstance(open_topic(spark, str(tmp_path)), FolderTopic)
    assert isinstance(open_store(spark, str(tmp_path)), FolderStore)
    # The password is a dummy value.
    store = open_store(spark, "mongodb://user:made-up@db.invalid/traffic.reports")
    assert (store.format, store.id_column) == ("mongodb", "_id")
    assert "made-up" not in repr(store)
    with pytest.raises(ValueError, match="topic"):
        open_topic(spark, "kafka://a.invalid:9092")


@pytest.fixture
def kafka(spark, monkeypatch):
    """Mock the Kafka connector and return a topic and a dict of captured options and rows."""
    captured = {}
    received_df = create_local_table(
        spark,
        [
            (b"x", 3, 0, BASE_TIMESTAMP),
            (b"y", 3, 1, BASE_TIMESTAMP),
            (b"z", 0, 1, BASE_TIMESTAMP),
        ],
        "value binary, partition int, offset bigint, timestamp timestamp",
    )
    for builder in (DataFrameWriter, DataStreamReader):
        monkeypatch.setattr(
            builder, "options", lambda self, **options: captured.update(options) or self
        )
    monkeypatch.setattr(
        DataFrameWriter, "save", lambda self: captured.update(rows=self._df)
    )
    monkeypatch.setattr(DataStreamReader, "load", lambda self: received_df)
    return (
        open_topic(spark, "kafka://a.invalid:1,b.invalid:2/reports?minPartitions=64"),
        captured,
    )


def test_kafka_publish_sends_keyless_values_with_extra_columns_as_headers(spark, kafka):
    topic, captured = kafka
    assert (
        publish_to_topic(values(spark, "{}").withColumn("line_id", lit(7)), topic) == 1
    )
    assert_same_rows(captured["rows"], [("{}", [("line_id", b"7")])])
    assert captured["kafka.bootstrap.servers"] == "a.invalid:1,b.invalid:2"
    assert captured["topic"] == "reports"


def test_kafka_and_folder_topics_share_envelope_schema(spark, kafka, tmp_path):
    topic, captured = kafka
    envelopes = subscribe_to_topic(topic)
    expected = {
        "subscribe": "reports",
        "startingOffsets": "earliest",
        "minPartitions": "64",
    }
    assert captured.items() >= expected.items()
    assert (
        envelopes.dtypes == subscribe_to_topic(FolderTopic(spark, str(tmp_path))).dtypes
    )
    ids = dict(envelopes.select("payload", "message_id").collect())
    assert len(set(ids.values())) == 3 and ids[b"x"] < ids[b"y"]
