"""Test the holdout performance of fitted models and verify their defining equations with NumPy."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from delaylab.models import trees
from delaylab.models.effects import two_way_effects
from delaylab.models.evaluation import evaluate_models, losses_over_all_rows
from delaylab.models.forecast import backtest
from delaylab.models.learners import (
    fit_pipeline,
    logistic_regression,
    random_forest,
    regression_tree,
    score,
)
from delaylab.models.preparation import MODEL_INPUTS, prepared_for_fitting
from delaylab.models.registry import ModelRegistry
from delaylab.operators.features import LABEL, NUMERIC_FEATURES, TARGET, clean_features
from delaylab.operators.gates import RowCountError
from delaylab.operators.sampling import get_train_test_sets, split_bucket
from delaylab.plans import features, models, reports
from delaylab.plans.inputs import open_archived_topic, load_split_history
from delaylab.schemas import AIRPORT, CARRIERS, FLIGHTS, MINUTES, TIME_LABEL
from delaylab.sources.tables import create_local_table
from delaylab.streaming.ingest import extract_message_features
from delaylab.workspace import write_table
from tests import made_up
from tests.comparing import assert_same_rows
from tests.made_up import frame, report


@pytest.fixture(scope="module")
def prepared(spark, learnable_tables) -> dict[str, pd.DataFrame]:
    features_df = by_id(features.prepared_features(spark, learnable_tables))
    return dict(list(features_df.groupby("side")))


def by_id(df) -> pd.DataFrame:
    return df.toPandas().set_index("record_id").sort_index()


def rmse(actual, predicted) -> float:
    return float(np.sqrt(np.mean((np.asarray(actual) - np.asarray(predicted)) ** 2)))


def get_holdout_predictions(query, spark, data_dir, prepared) -> pd.DataFrame:
    predictions = by_id(query(spark, data_dir))
    assert predictions[LABEL].equals(prepared["test"][LABEL])
    assert predictions.probability.between(0, 1).all()
    assert (predictions.prediction == (predictions.probability > 0.5)).all()
    return predictions


def clean(spark, rows):
    return clean_features(frame(spark, "delay_stats", rows))


def test_logistic_log_odds_are_affine_and_beat_constant_baseline(
    spark, learnable_tables, prepared
):
    predictions = get_holdout_predictions(
        models.logistic_predictions, spark, learnable_tables, prepared
    )
    x = {
        split: df[list(MODEL_INPUTS)].assign(one=1.0) for split, df in prepared.items()
    }
    probs = predictions.probability[predictions.probability.between(1e-6, 1 - 1e-6)]
    log_odds = np.log(probs / (1 - probs))
    weights = np.linalg.lstsq(x["test"].loc[probs.index], log_odds)[0]
    assert np.allclose(x["test"].loc[probs.index] @ weights, log_odds, atol=1e-6)

    y = prepared["train"][LABEL]
    margin = x["train"] @ weights
    baseline_loss = -sum(prior * np.log(prior) for prior in (y.mean(), 1 - y.mean()))
    assert np.mean(np.logaddexp(0, margin) - y * margin) < baseline_loss


def test_forest_learns_delay_threshold(spark, learnable_tables, prepared):
    predictions = get_holdout_predictions(
        models.forest_predictions, spark, learnable_tables, prepared
    )
    assert (predictions.prediction == predictions[LABEL]).mean() >= 0.95


def test_leak_free_forest_auc_is_in_expected_range(spark, learnable_tables, prepared):
    predictions = get_holdout_predictions(
        models.leak_free_forest, spark, learnable_tables, prepared
    )
    on_time, delayed = (
        predictions.probability[predictions[LABEL] == c].to_numpy() for c in (0, 1)
    )
    assert 0.75 <= (delayed[:, None] > on_time).mean() < 0.999


def test_label_defining_feature_has_highest_importance(spark, learnable_tables):
    importances = models.forest_feature_importance(spark, learnable_tables).toPandas()
    assert list(importances.sort_values("slot").feature) == list(MODEL_INPUTS)
    ranked = importances.sort_values("importance_rank")
    assert (
        ranked.importance.is_monotonic_decreasing
        and ranked.importance.sum() == pytest.approx(1)
    )
    assert (
        ranked.feature.iloc[0] == "avg_delay_per_flight"
        and ranked.importance.iloc[0] >= 0.5
    )


def test_exported_rules_match_tree_predictions(spark, learnable_tables, prepared):
    nodes = {
        row.node_id: row for row in models.tree_rules(spark, learnable_tables).collect()
    }

    def traverse(df: pd.DataFrame, node_id: int = 1):
        node = nodes[node_id]
        yield node, df
        if node.feature:
            yield from traverse(df[df[node.feature] <= node.threshold], 2 * node_id)
            yield from traverse(df[df[node.feature] > node.threshold], 2 * node_id + 1)

    assert max(nodes) < 512
    for node, df in traverse(prepared["train"]):
        assert (node.n_rows, node.mean_minutes) == (
            len(df),
            pytest.approx(df[TARGET].mean()),
        )

    predictions = by_id(models.tree_predictions(spark, learnable_tables))
    assert predictions[TARGET].equals(prepared["test"][TARGET])
    assert (
        rmse(predictions[TARGET], predictions.prediction)
        <= 0.7 * predictions[TARGET].std()
    )
    for node, df in traverse(prepared["test"]):
        assert node.feature or np.allclose(
            predictions.prediction[df.index], node.mean_minutes
        )


def test_exported_thresholds_never_equal_unsampled_feature_values(spark):
    n_airports = 30_000
    rows = [
        report(airport=f"{i:05d}", flights=i + 1, minutes=i + 1)
        for i in range(n_airports)
    ]
    rules = (
        trees.extract_tree_rules(clean(spark, rows), ["origin_index"])
        .toPandas()
        .dropna()
    )
    unscaled_thresholds = rules.threshold * np.std(range(n_airports), ddof=1)
    assert len(rules) >= 31 and np.allclose(unscaled_thresholds % 1, 0.5)


def test_tree_without_splits_exports_single_rule(spark):
    assert_same_rows(
        trees.extract_tree_rules(clean(spark, [report()] * 3)),
        [(1, None, None, 3, 2000.0)],
    )


def test_depth_search_matches_independently_fitted_trees(spark, learnable_tables):
    results = models.tree_depth_search(spark, learnable_tables).toPandas()
    assert len(results) == 15
    assert set(results.max_depth[results.chosen]) == {
        results.groupby("max_depth").rmse.mean().idxmin()
    }

    train, _ = get_train_test_sets(load_split_history(spark, learnable_tables))
    folds_df = train.withColumn("fold", split_bucket("record_id") % 3)
    with prepared_for_fitting(folds_df, [TARGET, "fold"]) as (_, df):
        for depth, fold in [(2, 0), (4, 1), (4, 2)]:
            fold_train, fold_val = df.where(col("fold") != fold), df.where(
                col("fold") == fold
            )
            predictions = (
                regression_tree(max_depth=depth)
                .fit(fold_train)
                .transform(fold_val)
                .toPandas()
            )
            (row,) = results[
                (results.max_depth == depth) & (results.fold == fold)
            ].itertuples()
            assert (row.fit_rows, row.check_rows) == (
                fold_train.count(),
                len(predictions),
            )
            assert row.rmse == pytest.approx(
                rmse(predictions[TARGET], predictions.tree_prediction)
            )


def test_fold_with_empty_train_or_validation_set_has_null_rmse(spark):
    results = trees.cross_validate_depth(
        clean(spark, [report()] * 4), lit(0), folds=2, depths=[3, 1]
    )
    assert_same_rows(
        results,
        [
            (d, fold, 4 * fold, 4 - 4 * fold, None, d == 1)
            for d in (1, 3)
            for fold in (0, 1)
        ],
    )


@pytest.mark.parametrize("tables", ["learnable_tables", "odd_tables"])
def test_converged_weights_match_newtons_method(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    train = get_train_test_sets(load_split_history(spark, data_dir, [FLIGHTS]))[
        0
    ].toPandas()
    valid_df = train[(train[FLIGHTS] > 0) & (train[TARGET] > 0)]
    inputs = valid_df[list(NUMERIC_FEATURES)]
    x = (inputs / inputs.std()).assign(intercept=1.0)
    y = valid_df[LABEL]
    ridge = np.diag([0.01] * 5 + [0])
    weights = np.zeros(6)
    for _ in range(50):
        probs = 1 / (1 + np.exp(-(x @ weights)))
        gradient = x.T @ (probs - y) / len(y) + ridge @ weights
        weights -= np.linalg.solve(
            (x.T * probs * (1 - probs)) @ x / len(y) + ridge, gradient
        )
    fitted_weights = dict(models.logistic_converged(spark, data_dir).collect())
    assert fitted_weights == pytest.approx(
        dict(zip(x.columns, weights)), rel=1e-8, abs=1e-9
    )


@pytest.mark.parametrize("count", [0, 9])
def test_logistic_returns_no_weights_without_both_classes(spark, tmp_path, count):
    made_up.append_rows(tmp_path, "delay_stats", [report(i) for i in range(count)])
    assert models.logistic_converged(spark, str(tmp_path)).isEmpty()


def test_single_class_models_incur_loss_only_for_unscored_rows(spark):
    on_time = [report(minutes=30)] * 3
    estimators = (logistic_regression(), random_forest(), regression_tree())
    pipeline = fit_pipeline(clean(spark, on_time), *estimators)
    unseen = report(airport="NEW", minutes=40)
    losses = losses_over_all_rows(pipeline, clean(spark, [*on_time, unseen]))
    assert losses == {"logistic": 0.25, "forest": 0.25, "tree": 20.0}
    with pytest.raises(RowCountError, match="scored"):
        evaluate_models(pipeline, clean(spark, [unseen]))


def test_classifiers_work_in_session_with_prior_observation(spark):
    session = spark.newSession()
    session.range(1).observe(Observation(), F.count("*")).collect()
    df = clean(session, [report(minutes=30), report()] * 3)
    pipeline = fit_pipeline(df, logistic_regression(), random_forest())
    assert len(score(pipeline, df).collect()) == 6


def test_training_raises_on_empty_input(spark, empty_tables):
    with pytest.raises(RowCountError, match="train"):
        models.forest_predictions(spark, empty_tables)


def test_pipeline_save_and_load_preserves_predictions(
    spark, as_if_large, odd_tables, tmp_path
):
    train, test = get_train_test_sets(load_split_history(spark, odd_tables))
    pipeline = fit_pipeline(
        train, logistic_regression(), random_forest(), regression_tree()
    )
    registry = ModelRegistry(spark, str(tmp_path))
    registry.save("first", pipeline)
    assert_same_rows(
        score(registry.load("first"), test), score(pipeline, test).collect()
    )
    with pytest.raises(FileExistsError):
        registry.save("first", pipeline)
    with pytest.raises(FileNotFoundError):
        registry.load("second")


def test_batch_scoring_reuses_saved_models_without_refitting(
    spark, learnable_tables, tmp_path, monkeypatch
):
    first_batch = models.saved_model_scoring(
        spark, learnable_tables, str(tmp_path), "first"
    ).collect()
    predictions = pd.DataFrame([row.asDict() for row in first_batch])
    assert (predictions.predicted_delayed == predictions[LABEL]).mean() >= 0.95
    assert (
        rmse(predictions[TARGET], predictions.predicted_minutes)
        <= 0.7 * predictions[TARGET].std()
    )

    monkeypatch.delattr(models, "fit_pipeline")
    both_batches = models.saved_model_scoring(
        spark, learnable_tables, str(tmp_path), "second"
    )
    assert_same_rows(both_batches, first_batch * 2)


def test_stream_scoring_matches_batch_scoring_after_restart(spark, tmp_path):
    data_dir = str(tmp_path / "data")
    output_dir = str(tmp_path / "output")
    bodies = [*map(made_up.as_json, made_up.make_training_reports(seed=4)), None, "{"]
    messages = [made_up.make_message(i, body) for i, body in enumerate(bodies)]
    for run_idx in (0, 1):
        made_up.append_rows(
            data_dir, "delay_stats", made_up.make_training_reports(seed=run_idx)
        )
        made_up.append_rows(data_dir, "topic_messages", messages[run_idx::2])
        stream_df = models.stream_scoring(spark, data_dir, output_dir)

    pipeline = ModelRegistry(spark, f"{output_dir}/models").load("history")
    batch_df = score(
        pipeline, extract_message_features(open_archived_topic(spark, data_dir).read())
    )
    assert_same_rows(
        stream_df.select("message_id", "probability", "prediction"),
        batch_df.select(
            "message_id", "forest_probability", "forest_prediction"
        ).collect(),
    )
    assert stream_df.where(col(LABEL) == col("prediction")).count() >= 0.95 * len(
        messages
    )


def assert_effects_balance(
    effects, df: pd.DataFrame, first_col: str, second_col: str
) -> None:
    actual = {(row.category, row.category_value): row for row in effects.collect()}
    assert len(actual) == df[first_col].nunique() + df[second_col].nunique()
    for group_col, other_col in [(first_col, second_col), (second_col, first_col)]:
        residuals = (
            df.y
            - df.y.mean()
            - [actual[other_col, value].effect for value in df[other_col]]
        )
        for value, group in residuals.groupby(df[group_col]):
            assert actual[group_col, value].n_rows == len(group)
            assert (
                abs(actual[group_col, value].effect - group.sum() / (len(group) + 10))
                <= 0.01
            )


@pytest.mark.parametrize("tables", ["learnable_tables", "odd_tables", "empty_tables"])
def test_effects_equal_regularized_mean_of_partial_residuals(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    history = pd.read_parquet(f"{data_dir}/delay_stats.parquet")
    valid_df = history[history[FLIGHTS] > 0].dropna(subset=[AIRPORT, CARRIERS, MINUTES])
    delays_df = valid_df.assign(y=valid_df[MINUTES] / valid_df[FLIGHTS])
    assert_effects_balance(
        reports.category_effects(spark, data_dir), delays_df, AIRPORT, CARRIERS
    )


def test_effects_converge_quickly_for_nearly_collinear_categories(spark, as_if_large):
    rows = (
        [("a", "x", 30.0)] * 9000
        + [("b", "y", 5.0)] * 5000
        + [("a", "y", 9.0), ("c", "x", 1.0)]
    )
    df = create_local_table(spark, rows, "first string, second string, y double")
    effects = two_way_effects(df, "first", "second", col("y"), max_steps=5)
    assert_effects_balance(effects, df.toPandas(), "first", "second")


@pytest.mark.parametrize("second_values", [7, 6001])
def test_high_cardinality_effects_are_not_broadcast_per_iteration(
    spark, monkeypatch, capsys, second_values
):
    def write_and_explain(df, path):
        if "/step-" in path:
            df.explain()
        return write_table(df, path)

    monkeypatch.setattr("delaylab.models.effects.write_table", write_and_explain)
    rows = [
        (f"a{n % 6000}", f"b{n % second_values}", float(n % 23)) for n in range(12_000)
    ]
    df = create_local_table(spark, rows, "first string, second string, y double")
    effects = two_way_effects(df, "first", "second", col("y"))
    plans = capsys.readouterr().out
    assert (
        "SortMergeJoin [first_id" in plans
        and "BroadcastHashJoin [first_id" not in plans
    )
    assert ("BroadcastHashJoin [second_id" in plans) == (second_values == 7)
    assert_effects_balance(effects, df.toPandas(), "first", "second")


def test_forecasts_beat_naive_baseline_without_target_leakage(spark):
    def run_backtest(rows) -> pd.DataFrame:
        result = backtest(frame(spark, "delay_stats", rows)).toPandas()
        return result.sort_values([AIRPORT, TIME_LABEL], ignore_index=True)

    rows = made_up.make_training_reports()
    original = run_backtest(rows)
    assert set(original[TIME_LABEL].str[:4]) == {"2018", "2019", "2020"}
    assert rmse(original.actual, original.prediction) < rmse(
        original.actual, original.previous
    )

    perturbed = run_backtest(
        [r | {MINUTES: 10**6} if r[TIME_LABEL] == "2019/06" else r for r in rows]
    )
    up_to_cutoff = original[TIME_LABEL] <= "2019/06"
    assert np.allclose(
        perturbed.prediction[up_to_cutoff], original.prediction[up_to_cutoff]
    )
    assert not np.allclose(
        perturbed.prediction[~up_to_cutoff], original.prediction[~up_to_cutoff]
    )


def test_forecasts_require_previous_month_and_fall_back_to_it_without_prior_years(
    spark,
):
    minutes = {
        "2019/10": 100,
        "2019/11": 200,
        "2020/01": 300,
        "2020/02": 400,
        "2020/13": 5,
    }
    rows = [report(label=label, minutes=value) for label, value in minutes.items()]
    first, second = sorted(backtest(frame(spark, "delay_stats", rows)).collect())
    assert first == ("AAA", "2019/11", 2.0, 1.0, 1.0)
    assert second[:4] == ("AAA", "2020/02", 4.0, 3.0) and np.isfinite(second.prediction)
    assert backtest(frame(spark, "delay_stats", [])).isEmpty()
