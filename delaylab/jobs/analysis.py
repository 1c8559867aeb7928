"""Build a feature table from raw reports, then train and evaluate three models."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, when

from delaylab.functions.columns import any_null, sum_or_zero
from delaylab.models.evaluation import MODEL, Evaluation, evaluate_models
from delaylab.models.indexing import category_index
from delaylab.models.learners import (
    fit_pipeline,
    logistic_regression,
    random_forest,
    regression_tree,
)
from delaylab.models.preparation import MODEL_INPUTS
from delaylab.operators.features import (
    CATEGORIES,
    LABEL,
    TARGET,
    clean_features,
    delay_features,
    get_id_columns,
    is_complete,
)
from delaylab.operators.gates import (
    MIN_RAW_ROWS,
    build_row_count_report,
    check_row_count,
    count_rows,
)
from delaylab.operators.sampling import (
    SPLIT_COLUMN,
    TEST,
    TRAIN,
    split_count_aggs,
    get_train_test_sets,
    with_split,
)
from delaylab.parallel import run_concurrently
from delaylab.schemas import RECORD_ID
from delaylab.workspace import materialize, collect_aggregates, write_table

log = logging.getLogger(__name__)


class FeatureTable(NamedTuple):
    """The persisted clean features, with row counts before and after cleaning."""

    rows: DataFrame
    raw_rows: int
    clean_rows: int


class RowCounts(NamedTuple):
    """Row counts at each stage before scoring."""

    raw_rows: int
    clean_rows: int
    train_rows: int
    test_rows: int

    def as_columns(self) -> dict[str, Column]:
        """Return the counts as literal columns, keyed by name."""
        return {name: lit(count).cast("long") for name, count in self._asdict().items()}


@dataclass(frozen=True)
class Analysis:
    """The fitted models and their evaluation, with the input's row counts and control total."""

    counts: RowCounts
    raw_minutes: int
    pipeline: PipelineModel
    evaluation: Evaluation

    def summary(self) -> DataFrame:
        """Return one row per model: row counts, then confusion counts and accuracy, or RMSE."""
        metrics_df = self.evaluation.summary()
        return metrics_df.withColumns(self.counts.as_columns()).select(
            MODEL, *RowCounts._fields, *metrics_df.drop(MODEL).columns
        )

    def classifier_reports(self) -> dict[str, DataFrame]:
        """Return the detailed classifier evaluation tables, keyed by name."""
        return {
            "confusion_matrices": self.evaluation.confusion_matrices(),
            "classification_reports": self.evaluation.classification_reports(),
            "samples": self.evaluation.samples(),
        }

    def write_classifier_reports(self, output_dir: str) -> None:
        """Write each of :meth:`classifier_reports` as a new Parquet table in ``output_dir``."""
        write_tasks = [
            partial(report.write.parquet, f"{output_dir}/{name}")
            for name, report in self.classifier_reports().items()
        ]
        run_concurrently(self.evaluation.predictions.sparkSession, write_tasks)


def write_features(reports: DataFrame, path: str) -> FeatureTable:
    """Write the clean features as a new Parquet table, including ``record_id`` if present."""
    features = write_table(clean_features(reports, get_id_columns(reports)), path)
    table = FeatureTable(
        features, raw_rows=reports.count(), clean_rows=features.count()
    )
    log.info("Cleaning kept %d of %d reports", table.clean_rows, table.raw_rows)
    return table


def stage_report(
    reports: DataFrame, min_rows: int = MIN_RAW_ROWS, enforce: bool = False
) -> DataFrame:
    """Report the row count each :func:`analyze` stage would have and whether it meets the minimum.

    Reports are scanned once and counted by airport and carrier list; later steps reuse the counts.
    """
    counts_df = materialize(
        count_rows(_features_with_split(reports), [*CATEGORIES, LABEL, SPLIT_COLUMN]),
        "stages",
    )
    is_train, is_test = (col(SPLIT_COLUMN) == split for split in (TRAIN, TEST))
    indexer = category_index(invalid="keep").fit(counts_df.filter(is_train))
    stage_filters = {
        "raw": lit(True),
        "clean": is_train | is_test,
        "train": is_train,
        "test": is_test,
        "scored": is_test & ~any_null(indexer.getOutputCols()),
    }
    return build_row_count_report(
        indexer.transform(counts_df), stage_filters, {"raw": min_rows}, enforce
    )


def analyze(
    reports: DataFrame,
    input_cols: Sequence[str] = MODEL_INPUTS,
    min_rows: int = MIN_RAW_ROWS,
) -> Analysis:
    """Clean and split the reports, then fit and evaluate two classifiers and a regressor.

    Reports are split by ``record_id`` if any has one, and otherwise at random. Features and split
    assignments are materialized once, so later steps do not rescan the input.

    Raises :class:`RowCountError` if there are fewer than ``min_rows`` reports, or if no rows remain
    for training or scoring.
    """
    if get_id_columns(reports) and reports.filter(isnotnull(RECORD_ID)).isEmpty():
        reports = reports.drop(RECORD_ID)
    features = materialize(_features_with_split(reports), "features")
    count_aggs = {
        "raw_rows": F.count("*"),
        "clean_rows": F.count(SPLIT_COLUMN),
        **split_count_aggs(),
    }
    control_total = sum_or_zero(col(TARGET).try_cast("long"))
    raw_minutes, *stage_counts = collect_aggregates(
        features, minutes=control_total, **count_aggs
    )
    counts = RowCounts(*stage_counts)
    log.info("Analysing %s", counts)
    check_row_count("raw", counts.raw_rows, min_rows)

    train_df, test_df = get_train_test_sets(features)
    learners = (logistic_regression(), random_forest(), regression_tree())
    pipeline = fit_pipeline(train_df, *learners, inputs=input_cols)
    return Analysis(
        counts,
        raw_minutes,
        pipeline,
        evaluate_models(pipeline, test_df, get_id_columns(reports)),
    )


def _features_with_split(reports: DataFrame) -> DataFrame:
    """Compute each report's features and train/test split (null for rows that cleaning drops)."""
    id_cols = get_id_columns(reports)
    split_df = with_split(
        delay_features(reports, id_cols), key=RECORD_ID if id_cols else None
    )
    return split_df.withColumn(SPLIT_COLUMN, when(is_complete(), col(SPLIT_COLUMN)))
