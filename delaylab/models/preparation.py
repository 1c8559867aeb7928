"""Index, scale and assemble clean features into the feature vector.

All stages are fitted in one pass, on training data only. Category indices are scaled like any
other feature and treated as ordinal, so trees can split on categories of any cardinality.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit, when

from delaylab.models.indexing import INDEX_COLUMNS, CategoryIndexModel, category_index
from delaylab.operators import moments
from delaylab.operators.features import NUMERIC_FEATURES, ORIGIN
from delaylab.operators.gates import check_row_count
from delaylab.sources.tables import create_local_table
from delaylab.workspace import cached

# Model input columns, in feature vector order.
MODEL_INPUTS = (*INDEX_COLUMNS.values(), *NUMERIC_FEATURES)
# Excludes the feature that is thresholded to derive the label, to avoid target leakage.
LEAK_FREE_INPUTS = tuple(
    name for name in MODEL_INPUTS if name != "avg_delay_per_flight"
)

FEATURES_COLUMN = "features"


def scaled(name: str) -> str:
    """Return the name of a feature's scaled column."""
    return f"scaled_{name}"


def scale_features(std_devs: Mapping[str, float]) -> SQLTransformer:
    """Create a stage that adds each feature divided by its standard deviation, without centring.

    Features with a standard deviation of 0 are scaled to 0.
    """
    scaled_exprs = [
        f"coalesce(try_divide(`{name}`, double('{std_dev!r}')), 0) AS `{scaled(name)}`"
        for name, std_dev in std_devs.items()
    ]
    return SQLTransformer(
        statement=f"SELECT *, {', '.join(scaled_exprs)} FROM __THIS__"
    )


def assemble_features(columns: Sequence[str]) -> VectorAssembler:
    """Create a stage that assembles numeric columns into the ``features`` vector."""
    return VectorAssembler(inputCols=list(columns), outputCol=FEATURES_COLUMN)


def fit_preparation(
    train: DataFrame, inputs: Sequence[str] = MODEL_INPUTS
) -> PipelineModel:
    """Fit the preprocessing stages, which drop rows with unseen categories and scale ``inputs``.

    They add one :func:`scaled` column per input and a ``features`` vector in the given order.
    """
    if not inputs or not set(inputs) <= set(MODEL_INPUTS):
        raise ValueError(
            f"The inputs must be some of {MODEL_INPUTS}, but are {tuple(inputs)}"
        )
    indexer = _fit_indexer(train)
    std_devs = dict(
        _compute_feature_spreads(indexer).select("feature", "std_dev").collect()
    )
    scaler = scale_features({name: std_devs.get(name, 0.0) for name in inputs})
    return PipelineModel(
        [indexer, scaler, assemble_features([scaled(name) for name in inputs])]
    )


@contextmanager
def prepared_for_fitting(
    train: DataFrame,
    keep: Sequence[str],
    inputs: Sequence[str] = MODEL_INPUTS,
    partitions: int | None = None,
) -> Iterator[tuple[PipelineModel, DataFrame]]:
    """Yield the fitted preprocessor and the training data's ``keep`` and ``features`` columns.

    Learners make many passes over their input, so the data is cached within the context, with the
    vectors already assembled. ``keep`` may also include :func:`scaled` columns. Raises
    :class:`RowCountError` if there are no training rows.

    The input partitioning is preserved at any data size, unless ``partitions`` is set to request a
    repartition. Trees sample per partition, so the partition count affects the fitted model.
    """
    preprocessor = fit_preparation(train, inputs)
    indexer, scaler, assembler = preprocessor.stages
    check_row_count("train", indexer.fitted_rows)
    columns = dict.fromkeys([*assembler.getInputCols(), *keep])
    scaled_df = scaler.transform(indexer.transform(train)).select(*columns)
    if partitions is not None:
        # Row order after a shuffle is nondeterministic, so sort to make sampling reproducible.
        scaled_df = scaled_df.repartition(partitions).sortWithinPartitions(
            *scaled_df.columns
        )
    with cached(
        assembler.transform(scaled_df).select(*keep, FEATURES_COLUMN)
    ) as prepared:
        yield preprocessor, prepared


def feature_scales(train: DataFrame) -> DataFrame:
    """Return the standard deviation used for scaling and the unscaled range for each ``slot``."""
    slots = create_local_table(
        train.sparkSession, enumerate(MODEL_INPUTS), "slot int, feature string"
    )
    feature_stats = _compute_feature_spreads(_fit_indexer(train))
    return (
        slots.join(feature_stats, "feature", "left")
        .fillna(0, ["n_rows", "std_dev"])
        .select("slot", *feature_stats.columns)
    )


def _fit_indexer(train: DataFrame) -> CategoryIndexModel:
    """Fit the indexer, storing per-airport numeric feature ``summaries`` in its vocabulary."""
    is_airport = col("category") == ORIGIN
    summaries = [
        moments.summary(lit(x), when(is_airport, col(x))) for x in NUMERIC_FEATURES
    ]
    return category_index(per_value=[array(*summaries).alias("summaries")]).fit(train)


def _compute_feature_spreads(indexer: CategoryIndexModel) -> DataFrame:
    """Compute each feature's dispersion from the vocabulary, without joining the training data.

    This works because the index is constant per category value and each row has one airport.
    """
    vocabulary = indexer.vocabulary
    index_summaries = vocabulary.replace(INDEX_COLUMNS, subset=["category"]).select(
        "n_rows",
        moments.constant_summary(col("category"), col("category_index")).alias(
            "summary"
        ),
    )
    numeric_summaries = vocabulary.filter(col("category") == ORIGIN).select(
        "n_rows", explode("summaries").alias("summary")
    )
    return moments.merge_summaries(index_summaries.unionByName(numeric_summaries))
