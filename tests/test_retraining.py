"""Tests for streaming scoring that retrains its models as reports accumulate."""

import pytest

from delaylab.models.learners import regression_tree
from delaylab.operators.features import clean_features
from delaylab.plans.inputs import open_archived_topic
from delaylab.streaming.retraining import Decision, Retrainer
from delaylab.streaming.runner import run_incremental
from tests import made_up
from tests.comparing import assert_same_rows


def test_candidate_is_promoted_only_if_loss_is_strictly_lower():
    trial = Decision(
        refit=3, model="tree", scored_by_version=1, train_rows=10, waiting_rows=4
    )
    next_decisions = [
        trial.after_trial(5.0, loss).for_next_refit(12, 1) for loss in (4.0, 5.0, 6.0)
    ]
    assert [decision.scored_by_version for decision in next_decisions] == [3, 1, 1]
    assert next_decisions[0] == Decision(
        4, "tree", 3, train_rows=12, held_out_rows=1, waiting_rows=2
    )


def test_unseen_airports_are_scored_after_model_promotion(
    spark, tmp_path, monkeypatch, shared_folder
):
    history = clean_features(
        made_up.frame(spark, "delay_stats", made_up.make_training_reports())
    )
    known = made_up.make_training_reports()[0]
    unseen = made_up.make_training_reports(prefix="NEW")[:400]

    def publish_reports(first_id, reports):
        rows = [
            made_up.make_message(i, made_up.as_json(r))
            for i, r in enumerate(reports, first_id)
        ]
        made_up.append_rows(tmp_path, "topic_messages", rows)

    def create_retrainer():
        return Retrainer(history, [regression_tree()], str(tmp_path / "state"))

    def run_stream(retrainer):
        messages = open_archived_topic(spark, str(tmp_path)).subscribe()
        run_incremental(retrainer.writer(messages), str(tmp_path / "checkpoint"))

    def crash(*_):
        raise OSError("made-up crash")

    publish_reports(0, [known, *unseen])
    failing_retrainer = create_retrainer()
    run_stream(failing_retrainer)
    assert failing_retrainer.predictions.read().count() == 1
    assert [path.name for path in (tmp_path / "state" / "models").iterdir()] == [
        "version-0"
    ]
    intermediate_tables = set(shared_folder.iterdir())
    monkeypatch.setattr(failing_retrainer.decisions, "append", crash)
    with pytest.raises(OSError, match="made-up"):
        failing_retrainer.refit()
    create_retrainer().refit()
    assert set(shared_folder.iterdir()) == intermediate_tables

    publish_reports(1000, [known, unseen[0], made_up.report(flights=0)])
    run_stream(failing_retrainer)
    retrainer = create_retrainer()
    for _ in range(2):
        retrainer.refit()

    first, second = sorted(
        Decision(*row) for row in retrainer.decisions.read().collect()
    )
    assert first.scored_by_version == 0 and first.promoted
    assert first.candidate_loss < 0.5 * first.live_loss
    assert second.scored_by_version == 1 and second.candidate_loss is None
    assert second.train_rows + second.held_out_rows == history.count() + 403
    assert_same_rows(
        retrainer.predictions.read().select("message_id", "version"),
        [(0, 0), (1000, 1), (1001, 1)],
    )
