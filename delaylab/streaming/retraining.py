"""Streaming inference that retrains as reports accumulate and promotes models with lower loss."""

from collections.abc import Callable, Collection, Sequence
from contextlib import ExitStack
from functools import partial, reduce
from typing import NamedTuple

from pyspark.ml import PipelineModel, Predictor
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.streaming import DataStreamWriter

from delaylab.models.evaluation import (
    IS_CLASSIFIER,
    MODEL,
    predictions_by_model,
    losses_over_all_rows,
)
from delaylab.models.learners import fit_pipeline, get_learner_name, scored_batch
from delaylab.models.registry import ModelRegistry
from delaylab.operators.features import FEATURE_COLUMNS
from delaylab.operators.messages import PAYLOAD
from delaylab.operators.sampling import (
    SPLIT_COLUMN,
    get_train_test_sets,
    split_counts,
    with_split,
)
from delaylab.parallel import Result, run_concurrently
from delaylab.sources.stores import FolderStore
from delaylab.sources.tables import create_local_table
from delaylab.streaming.ingest import extract_message_features
from delaylab.streaming.sinks import foreach_named_batch
from delaylab.workspace import scratch_scope

# Minimum fractional growth of the training set required to retrain the models.
MIN_GROWTH = 0.05


class Decision(NamedTuple):
    """The promotion decision for one model in a refit. A version's number is that of its refit.

    ``train_rows`` includes the historical data, and ``waiting_rows`` counts the training rows not
    yet used by any candidate. The losses are null if there were too few to fit a candidate.
    """

    refit: int
    model: str
    scored_by_version: int
    train_rows: int
    held_out_rows: int = 0
    waiting_rows: int = 0
    live_loss: float | None = None
    candidate_loss: float | None = None
    promoted: bool = False

    @property
    def live_version(self) -> int:
        """The model version used for scoring after this decision."""
        return self.refit if self.promoted else self.scored_by_version

    def for_next_refit(self, train_rows: int, held_out_rows: int) -> "Decision":
        """Initialize the next refit's decision from total row counts, before any evaluation."""
        return Decision(
            refit=self.refit + 1,
            model=self.model,
            scored_by_version=self.live_version,
            train_rows=train_rows,
            held_out_rows=held_out_rows,
            waiting_rows=self.waiting_rows + train_rows - self.train_rows,
        )

    def after_trial(self, live_loss: float, candidate_loss: float) -> "Decision":
        """Return a copy with both losses recorded, promoting the candidate if its loss is lower."""
        return self._replace(
            waiting_rows=0,
            live_loss=live_loss,
            candidate_loss=candidate_loss,
            promoted=candidate_loss < live_loss,
        )


_DECISION_SCHEMA = (
    "refit int, model string, scored_by_version int, train_rows bigint, held_out_rows bigint, "
    "waiting_rows bigint, live_loss double, candidate_loss double, promoted boolean"
)


class Retrainer:
    """A streaming job that scores with the live models, and a batch job that retrains them.

    Version 0 is fitted on ``history``. The train/test split is keyed on the payload, so duplicate
    reports cannot leak across it. A candidate is fitted on the full training set once it has grown
    by the fraction ``min_growth``, which keeps the total training cost linear in the data size.
    Each candidate model is promoted if its held-out loss is lower than the live model's.

    The jobs share only the data under ``root``, so they can run as separate applications, and
    retraining never blocks scoring. A refit writes its decisions last, so a retry after a partial
    failure reuses the same candidate.
    """

    def __init__(
        self,
        history: DataFrame,
        learners: Sequence[Predictor],
        root: str,
        min_growth: float = MIN_GROWTH,
    ):
        self._spark = history.sparkSession
        self._history = history.select(*FEATURE_COLUMNS)
        self._learners = learners
        self._names = [get_learner_name(learner) for learner in learners]
        self._min_growth = min_growth
        self._registry = ModelRegistry(self._spark, f"{root}/models")
        self._pipelines: dict[int, PipelineModel] = {}
        self.features = FolderStore(self._spark, f"{root}/features")
        self.predictions = FolderStore(self._spark, f"{root}/predictions")
        self.decisions = FolderStore(self._spark, f"{root}/decisions")

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Build the streaming writer that stores features and predictions for a topic's messages."""
        split_df = with_split(messages, key=PAYLOAD)
        return foreach_named_batch(
            extract_message_features(split_df, ["message_id", SPLIT_COLUMN]),
            self._score,
        )

    def refit(self) -> None:
        """Retrain if due and record a decision per model. Do nothing if there are no new reports."""
        if self.features.is_empty():
            return
        ingested_df = self.features.read()
        counts = split_counts(ingested_df).first()
        history_rows = self._history.count()
        totals = (history_rows + counts.train_rows, counts.test_rows)
        previous_decisions = self._latest() or [
            Decision(0, name, 0, history_rows) for name in self._names
        ]
        if totals == (
            previous_decisions[0].train_rows,
            previous_decisions[0].held_out_rows,
        ):
            return
        decisions = [
            decision.for_next_refit(*totals) for decision in previous_decisions
        ]
        if self._is_due(decisions[0]):
            decisions = self._try_candidate(
                decisions, *get_train_test_sets(ingested_df)
            )
        decisions_df = create_local_table(self._spark, decisions, _DECISION_SCHEMA)
        self.decisions.append(decisions_df, f"refit-{decisions[0].refit}")

    def _score(self, batch_df: DataFrame, batch_name: str) -> None:
        if self.predictions.has(batch_name):
            return
        self.features.append(batch_df, batch_name)
        live_versions = dict.fromkeys(self._names, 0) | {
            d.model: d.live_version for d in self._latest()
        }
        self._pipelines = self._per_version(set(live_versions.values()), self._load)
        with ExitStack() as stack:
            prediction_dfs = []
            for version, pipeline in self._pipelines.items():
                scored_df = stack.enter_context(
                    scored_batch(pipeline, self.features.read(batch_name))
                )
                is_live = col(MODEL).isin(
                    [
                        model
                        for model in live_versions
                        if live_versions[model] == version
                    ]
                )
                predictions = predictions_by_model(
                    pipeline, scored_df, ["message_id"]
                ).filter(is_live)
                prediction_dfs.append(
                    predictions.drop(IS_CLASSIFIER).withColumn("version", lit(version))
                )
            self.predictions.append(
                reduce(DataFrame.unionByName, prediction_dfs), batch_name
            )

    def _latest(self) -> list[Decision]:
        """Return the latest decision for each model, or an empty list if there are none."""
        if self.decisions.is_empty():
            return []
        sorted_decisions = self.decisions.read().orderBy(desc("refit"))
        return [Decision(*row) for row in sorted_decisions.take(len(self._learners))]

    def _is_due(self, decision: Decision) -> bool:
        min_new_rows = max(
            self._min_growth * (decision.train_rows - decision.waiting_rows), 1
        )
        return decision.waiting_rows >= min_new_rows and decision.held_out_rows > 0

    def _load(self, version: int) -> PipelineModel:
        """Load a deployed pipeline version. Version 0 is fitted lazily on first use."""
        if version in self._pipelines:
            return self._pipelines[version]
        return (
            self._registry.load(f"version-{version}")
            if version
            else self._fit(0, self._history)
        )

    def _fit(self, version: int, train_df: DataFrame) -> PipelineModel:
        fit_fn = partial(fit_pipeline, train_df, *self._learners)
        return self._registry.load_or_fit(f"version-{version}", fit_fn)

    def _try_candidate(
        self,
        decisions: Sequence[Decision],
        ingested_df: DataFrame,
        held_out_df: DataFrame,
    ) -> list[Decision]:
        candidate_version = decisions[0].refit
        train_df = self._history.unionByName(ingested_df.select(*FEATURE_COLUMNS))

        @scratch_scope()
        def compute_losses(version: int) -> dict[str, float]:
            pipeline = (
                self._fit(candidate_version, train_df)
                if version == candidate_version
                else self._load(version)
            )
            return losses_over_all_rows(pipeline, held_out_df)

        losses = self._per_version(
            {candidate_version, *(d.scored_by_version for d in decisions)},
            compute_losses,
        )
        return [
            d.after_trial(
                losses[d.scored_by_version][d.model], losses[candidate_version][d.model]
            )
            for d in decisions
        ]

    def _per_version(
        self, versions: Collection[int], action: Callable[[int], Result]
    ) -> dict[int, Result]:
        results = run_concurrently(
            self._spark, [partial(action, version) for version in versions]
        )
        return dict(zip(versions, results, strict=True))
