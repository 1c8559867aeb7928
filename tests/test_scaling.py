"""Scalability tests for query plan efficiency and data skew handling."""

import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from delaylab.jobs.upkeep import load_delivery
from delaylab.models import effects
from delaylab.models.indexing import category_index
from delaylab.models.learners import fit_pipeline, regression_tree, score, scored_batch
from delaylab.models.preparation import prepared_for_fitting
from delaylab.operators.feature_audit import compute_yearly_drift
from delaylab.operators.features import clean_features
from delaylab.operators.lookup import BROADCAST_BYTES, plan_lookup_joins
from delaylab.operators.running_totals import running_totals
from delaylab.plans.inputs import open_archived_topic, load_delivered_records
from delaylab.schemas import DOCUMENT_MESSAGE_SCHEMA
from delaylab.sources.stores import FolderStore
from delaylab.sources.tables import load_table, create_local_table
from delaylab.streaming.ingest import deduplicate_messages, extract_message_features
from delaylab.workspace import write_table
from tests import made_up
from tests.comparing import QUERIES, assert_same_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name, shuffles",
    {
        "delay_features": 0,
        "train_test_split": 0,
        "random_split": 0,
        "prediction_audit": 0,
        "airport_month_delays": 1,
        "airport_regression_errors": 1,
        "cleaning_loss": 1,
        "csv_infer_types": 1,
        "seasonal_delay_percentiles": 1,
        "column_profile": 2,
        "trailing_year_delay": 2,
        "worst_airports": 2,
    }.items(),
)
def test_query_plans_have_no_unnecessary_shuffles(
    spark, odd_tables, plan_of, name, shuffles
):
    plan = plan_of(QUERIES[name](spark, odd_tables))
    assert plan.count("Exchange ") == shuffles
    assert not any(node in plan for node in ("Join", "Python", "SinglePartition"))


def test_reconciliation_joins_only_stored_labels(spark, odd_tables, plan_of):
    plan = plan_of(QUERIES["collection_reconcile"](spark, odd_tables))
    assert plan.count(" Exchange ") == 2
    assert plan.count("Join") == plan.count("BroadcastHashJoin [label_hash") == 1
    assert not any(node in plan for node in ("Python", "SinglePartition"))


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, odd_tables, plan_of):
    plan = plan_of(QUERIES["worst_airports"](spark, odd_tables), "formatted")
    assert "GreaterThan(statistics_flights_total,0)" in plan
    assert "statistics_carriers_names" not in plan
    assert "WindowGroupLimit" in plan


def test_filtering_on_decoded_fields_does_not_repeat_parsing(
    spark, odd_tables, plan_of
):
    assert (
        plan_of(load_delivered_records(spark, odd_tables).dropna()).count("from_csv")
        == 1
    )
    # The second from_json call is only used for payloads with a type mismatch.
    features = extract_message_features(open_archived_topic(spark, odd_tables).read())
    assert plan_of(features).count("from_json") == 2


def test_decoding_codegen_stays_below_jit_method_size_limit(spark, odd_tables, plan_of):
    message_features = extract_message_features(
        open_archived_topic(spark, odd_tables).read()
    )
    for features in (
        message_features,
        clean_features(load_delivered_records(spark, odd_tables)),
    ):
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", plan_of(features, "codegen")
        )
        assert max(map(int, method_sizes)) < 8000


def test_lookup_table_is_broadcast_only_within_size_threshold(spark, plan_of):
    df, lookup_df = spark.range(10), spark.range(5)
    for size, expect_broadcast in [
        (BROADCAST_BYTES, True),
        (BROADCAST_BYTES + 1, False),
    ]:
        (join,) = plan_lookup_joins(df, {("id",): size})
        assert ("Broadcast" in plan_of(join(df, lookup_df))) == expect_broadcast


def test_shuffle_lookup_join_distributes_hot_key_across_tasks(spark, as_if_large):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    skewed_df = spark.range(0, 9600, numPartitions=32).select(key)
    lookup_df = spark.range(0, 9600, 2).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    (join,) = plan_lookup_joins(skewed_df, {("key",): 1})
    joined_df = join(skewed_df, lookup_df, "left")
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", "left").collect())
    hot_key_pdf = (
        joined_df.withColumn("task", spark_partition_id()).toPandas().query("key == 0")
    )
    assert hot_key_pdf.task.value_counts(normalize=True).max() <= 0.4


def with_row_counter(df):
    """Return a pass-through DataFrame and an accumulator that counts its computed rows."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


@pytest.mark.parametrize("n_rows", [500, 50_000])
def test_training_data_preserves_partitioning_and_order_at_any_size(spark, n_rows):
    df = made_up.frame(
        spark, "delay_stats", [made_up.report(minutes=n) for n in range(n_rows)]
    )
    train_df = clean_features(df).coalesce(1)
    with prepared_for_fitting(train_df, ["delay_minutes_target"]) as (_, prepared_df):
        assert prepared_df.rdd.getNumPartitions() == 1
        assert prepared_df[["delay_minutes_target"]].toArrow()[0].to_pylist() == list(
            range(n_rows)
        )
    with prepared_for_fitting(train_df, [], partitions=3) as (_, prepared_df):
        assert prepared_df.rdd.getNumPartitions() == 3


def test_estimators_read_cached_feature_vectors(spark, plan_of):
    train_df = clean_features(
        made_up.frame(spark, "delay_stats", made_up.make_training_reports())
    )
    with prepared_for_fitting(train_df, ["delay_minutes_target"]) as (
        preprocessor,
        prepared_df,
    ):
        uncached_plan, _ = plan_of(prepared_df).split("InMemoryTableScan", 1)
        assert "UDF" not in uncached_plan
        assert (
            prepared_df.collect()
            == preprocessor.transform(train_df)[prepared_df.columns].collect()
        )


def test_fitting_and_scoring_read_history_once(spark, learnable_tables, monkeypatch):
    history = load_table(spark, learnable_tables, "delay_stats")
    reports, rows_read = with_row_counter(history)
    monkeypatch.setattr("delaylab.plans.inputs.history", lambda *_: reports)
    assert QUERIES["tree_predictions"](spark, learnable_tables).collect()
    assert rows_read.value == history.count()


def test_large_vocabulary_indexing_handles_skew_without_extra_scan(
    spark, as_if_large, set_conf
):
    def create_skewed_df(hot_value):
        value = when(col("id") % 3 == 0, hot_value).otherwise(col("id").cast("string"))
        return spark.range(0, 9600, numPartitions=32).select("id", value.alias("value"))

    indexer = category_index({"value": "number"}, invalid="keep").fit(
        create_skewed_df("seen")
    )
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    for hot_value in ("seen", "unseen"):
        df, rows_read = with_row_counter(create_skewed_df(hot_value))
        pdf = indexer.transform(df).withColumn("task", spark_partition_id()).toPandas()
        assert rows_read.value == len(pdf) == 9600
        assert (
            pdf.task[pdf.value == hot_value].value_counts(normalize=True).max() <= 0.5
        )


@pytest.mark.parametrize("limit", [-1, 500])
def test_micro_batch_is_computed_once_and_joined_to_pruned_vocabulary(
    spark, as_if_large, monkeypatch, plan_of, limit
):
    monkeypatch.setattr("delaylab.operators.lookup.BROADCAST_BYTES", limit)
    reports = made_up.make_training_reports()
    history = clean_features(made_up.frame(spark, "delay_stats", reports))
    pipeline = fit_pipeline(history, regression_tree())
    incoming_df = clean_features(
        made_up.frame(spark, "delay_stats", [*reports[:30], made_up.report()])
    )
    batch_df, rows_read = with_row_counter(incoming_df)
    with scored_batch(pipeline, batch_df) as scored_df:
        assert ("SortMergeJoin" in plan_of(scored_df)) == (limit < 0)
        assert_same_rows(scored_df, score(pipeline, incoming_df).collect())
    assert rows_read.value == 31


def test_two_way_effects_iteration_does_not_shuffle_cached_cells(
    spark, as_if_large, monkeypatch
):
    cache_consumers = []

    def visit(node, ancestors):
        if node.nodeName() == "InMemoryTableScan":
            cache_consumers.append(
                next(name for name in ancestors if re.search("Join|Exchange", name))
            )
        for i in range(node.children().size()):
            visit(node.children().apply(i), [node.nodeName(), *ancestors])

    def write_and_inspect(df, path):
        if "/step-" in path:
            visit(df._jdf.queryExecution().executedPlan().initialPlan(), [])
        return write_table(df, path)

    monkeypatch.setattr(effects, "write_table", write_and_inspect)
    rows = [
        ("hub" if n % 2 else f"a{n % 7}", f"b{n % 11}", float(n % 5))
        for n in range(200)
    ]
    df = create_local_table(spark, rows, "first string, second string, y double")
    effects.two_way_effects(df, "first", "second", col("y"))
    assert set(cache_consumers) == {"SortMergeJoin"}


def test_delivery_is_read_once_without_caching(
    spark, odd_tables, tmp_path, monkeypatch
):
    source_df = load_table(spark, odd_tables, "csv_lines")
    lines, rows_read = with_row_counter(source_df)
    monkeypatch.setattr(
        type(lines), "persist", lambda *_: pytest.fail("The delivery is cached")
    )
    stores = (FolderStore(spark, str(tmp_path / name)) for name in ("table", "rejects"))
    load_delivery(lines, *stores, "first").collect()
    assert rows_read.value == source_df.count()


def test_hot_payload_is_deduplicated_before_stateful_operator(spark, tmp_path):
    duplicates = [made_up.make_message(i, made_up.payload()) for i in range(30_000)]
    made_up.append_rows(tmp_path, "topic_messages", duplicates)
    messages = open_archived_topic(spark, str(tmp_path)).subscribe()
    writer = deduplicate_messages(
        messages, DOCUMENT_MESSAGE_SCHEMA
    ).writeStream.trigger(availableNow=True)
    query = writer.start(format="noop", checkpointLocation=str(tmp_path / "checkpoint"))
    assert query.awaitTermination(120)
    (state,) = query.lastProgress.stateOperators
    assert (
        state.numRowsTotal == 1 and state.customMetrics["numDroppedDuplicateRows"] < 10
    )


def test_range_partitioned_running_totals_match_naive_sums(spark, as_if_large):
    rng = random.Random(9)
    rows = [
        (rng.choice("aaab"), rng.randrange(60), rng.randrange(-3, 9))
        for _ in range(400)
    ]
    expected = [
        (*row, sum(n for g, x, n in rows if g == row[0] and x <= row[1]))
        for row in rows
    ]
    df = create_local_table(spark, rows, "g string, x int, n int")
    assert_same_rows(running_totals(df, ["g"], ["x"], ["n"]), expected)


def test_drift_is_exact_for_extreme_values_and_values_in_one_bucket(spark):
    rng = np.random.default_rng(10)
    extremes = [0.0, -0.0, 5e-324, -5e-324, 1.7e308, -1.7e308]
    samples = {
        2001: 1 + rng.normal(0, 1e-9, 300),
        2002: 1 + rng.normal(1e-10, 1e-9, 200),
        2003: np.append(rng.normal(0, 1, 500), extremes),
        2004: np.append(rng.normal(0, 1, 500), extremes * 9),
    }

    def ks_distance(a, b):
        return float(
            max(abs(np.mean(a <= v) - np.mean(b <= v)) for v in np.append(a, b))
        )

    rows = [(year, float(x)) for year, values in samples.items() for x in values]
    drift = compute_yearly_drift(
        create_local_table(spark, rows, "year int, x double"), ["x"], "year"
    )
    expected = [
        (year, ks_distance(samples[year - 1], samples[year]))
        for year in (2002, 2003, 2004)
    ]
    assert_same_rows(drift.select("year", "distance"), expected)
