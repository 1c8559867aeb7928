"""Index categorical columns by descending frequency, storing the vocabulary as a DataFrame.

The indices match MLlib's ``StringIndexer``, which collects its vocabulary into a single process.
That does not scale here, as the cardinality of airports and carrier lists grows with the data.
"""

from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.param.shared import HasHandleInvalid, HasInputCols, HasOutputCols
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    isnotnull,
    lit,
    when,
    xxhash64,
)

from delaylab.functions.columns import sum_or_zero
from delaylab.operators.features import CARRIER_LIST, ORIGIN
from delaylab.operators.lookup import (
    ENTRY_OVERHEAD_BYTES,
    LookupJoin,
    fits_broadcast,
    select_hot_key_hashes,
    lookup_bytes,
)
from delaylab.operators.running_totals import running_totals
from delaylab.workspace import cached, materialize, collect_aggregates, write_table

# Maps each categorical column to its output index column.
INDEX_COLUMNS = {ORIGIN: "origin_index", CARRIER_LIST: "carrier_index"}

_JOIN_FOR_INVALID = {"skip": "inner", "keep": "left"}


class _IndexParams(HasInputCols, HasOutputCols, HasHandleInvalid):
    """Params shared by the estimator and its model."""


class CategoryIndexModel(Model, _IndexParams, MLReadable, MLWritable):
    """Fitted indexer that adds an index column for each categorical column.

    ``vocabulary`` has columns ``category``, ``category_value``, ``n_rows`` and ``category_index``.
    ``vocabulary_bytes`` is its measured size per category, which determines the join strategy.
    ``fitted_rows`` counts the training rows with a non-null value in the first categorical column.

    ``hot_keys`` are hashes of the values that were frequent in training. They are salted in shuffle
    joins, and storing them avoids an extra pass to detect skew during scoring. Keys that are skewed
    only in the scoring data are left to Spark's adaptive skew join handling.
    """

    def __init__(
        self,
        vocabulary: DataFrame,
        vocabulary_bytes: Mapping[str, int],
        fitted_rows: int,
        hot_keys: Sequence[int] = (),
    ):
        super().__init__()
        self.vocabulary = vocabulary
        self.vocabulary_bytes = dict(vocabulary_bytes)
        self.fitted_rows = fitted_rows
        self.hot_keys = tuple(hot_keys)

    @property
    def is_broadcast(self) -> bool:
        """Whether every vocabulary lookup uses a broadcast join, avoiding a shuffle."""
        return all(map(fits_broadcast, self.vocabulary_bytes.values()))

    def narrowed_to(self, df: DataFrame, path: str) -> "CategoryIndexModel":
        """Return a model with the same indices and a vocabulary pruned to the values in ``df``.

        The pruned vocabulary is written under ``path``. For a micro-batch it is usually small
        enough to broadcast, regardless of the size of the full vocabulary.
        """
        columns = self.getInputCols()
        join_key = xxhash64("category", "category_value").alias("value_hash")
        counts = (
            _non_null_category_values(df.select(columns), columns)
            .groupBy(join_key)
            .count()
        )
        batch_keys = write_table(counts, f"{path}/values")
        size_bytes = batch_keys.count() * ENTRY_OVERHEAD_BYTES
        join = LookupJoin(("value_hash",), None if fits_broadcast(size_bytes) else ())
        indices = self.vocabulary.select(
            "category", "category_value", "category_index", join_key
        )
        matched = join(indices, batch_keys).withColumnRenamed("count", "n_rows")
        vocabulary = write_table(matched, f"{path}/vocabulary")
        sizes = collect_aggregates(vocabulary, bytes=_bytes_per_category(columns)).bytes
        return self._copyValues(
            _build_index_model(vocabulary, columns, sizes, self.fitted_rows)
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        indexed = dataset
        for input_col, output_col in zip(
            self.getInputCols(), self.getOutputCols(), strict=True
        ):
            indices = self.vocabulary.filter(col("category") == input_col).select(
                col("category_value").alias(input_col),
                col("category_index").cast("double").alias(output_col),
            )
            hot_keys = (
                None
                if fits_broadcast(self.vocabulary_bytes[input_col])
                else self.hot_keys
            )
            join = LookupJoin((input_col,), hot_keys)
            indexed = join(indexed, indices, _JOIN_FOR_INVALID[self.getHandleInvalid()])
        return indexed.select(*dataset.columns, *self.getOutputCols())

    def write(self) -> MLWriter:
        """Return a writer that saves the vocabulary as Parquet alongside the params."""
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        """Return a reader for models saved with :meth:`write`."""
        return _ModelReader()


class CategoryIndexer(Estimator, _IndexParams):
    """Estimator that indexes strings from 0 by descending frequency, then by code point."""

    def __init__(
        self, columns: Mapping[str, str], invalid: str, per_value: Sequence[Column]
    ):
        super().__init__()
        if invalid not in _JOIN_FOR_INVALID:
            raise ValueError(f"invalid must be 'skip' or 'keep', not {invalid!r}")
        self._set(
            inputCols=list(columns),
            outputCols=list(columns.values()),
            handleInvalid=invalid,
        )
        self._per_value = per_value

    def _fit(self, dataset: DataFrame) -> CategoryIndexModel:
        columns = self.getInputCols()
        frequencies = (
            _non_null_category_values(dataset, columns)
            .groupBy("category", "category_value")
            .agg(count("*").alias("n_rows"), *self._per_value)
        )
        sizes = _bytes_per_category(columns)
        n_rows = sum_or_zero(when(col("category") == columns[0], col("n_rows")))
        with cached(frequencies):
            stats = collect_aggregates(
                frequencies, n_values=count("*"), bytes=sizes, rows=n_rows
            )
            vocabulary = materialize(
                _assign_category_indices(frequencies, stats.n_values), "vocabulary"
            )
        return self._copyValues(
            _build_index_model(vocabulary, columns, stats.bytes, stats.rows)
        )


def category_index(
    columns: Mapping[str, str] = INDEX_COLUMNS,
    invalid: str = "skip",
    per_value: Sequence[Column] = (),
) -> CategoryIndexer:
    """Create an indexer for ``columns``, a mapping of categorical columns to index columns.

    Rows with a null or unseen value are dropped (``skip``) or get a null index (``keep``). The
    ``per_value`` aggregates are computed in the same pass and added as vocabulary columns.
    """
    return CategoryIndexer(columns, invalid, per_value)


def _non_null_category_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    unpivoted = df.unpivot(
        df.drop(*columns).columns, columns, "category", "category_value"
    )
    return unpivoted.filter(isnotnull("category_value"))


def _bytes_per_category(columns: Sequence[str]) -> Column:
    values = (
        when(col("category") == column, col("category_value")) for column in columns
    )
    return array(*map(lookup_bytes, values))


def _build_index_model(
    vocabulary: DataFrame,
    columns: Sequence[str],
    sizes: Sequence[int],
    fitted_rows: int,
) -> CategoryIndexModel:
    model = CategoryIndexModel(
        vocabulary, dict(zip(columns, sizes, strict=True)), fitted_rows
    )
    if not model.is_broadcast:
        model.hot_keys = select_hot_key_hashes(
            vocabulary.select(xxhash64("category_value"), "n_rows")
        )
    return model


def _assign_category_indices(frequencies: DataFrame, n_values: int) -> DataFrame:
    ranked = running_totals(
        frequencies.withColumn("values", lit(1)),
        group_by=["category"],
        order_by=[desc("n_rows"), "category_value"],
        measures=["values"],
        largest_group=n_values,
    )
    return ranked.select(
        *frequencies.columns, (col("values_so_far") - 1).alias("category_index")
    )


class _ModelWriter(MLWriter):
    def __init__(self, model: CategoryIndexModel):
        super().__init__()
        self._model = model

    def saveImpl(self, path: str) -> None:
        model = self._model
        extra_metadata = {
            "vocabularyBytes": model.vocabulary_bytes,
            "fittedRows": model.fitted_rows,
            "hotKeys": model.hot_keys,
        }
        DefaultParamsWriter.saveMetadata(model, path, self.sparkSession, extra_metadata)
        model.vocabulary.write.parquet(f"{path}/data")


class _ModelReader(MLReader):
    def load(self, path: str) -> CategoryIndexModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        vocabulary = self.sparkSession.read.parquet(f"{path}/data")
        sizes = metadata["vocabularyBytes"]
        hot_keys = metadata.get("hotKeys", ())
        model = CategoryIndexModel(vocabulary, sizes, metadata["fittedRows"], hot_keys)
        DefaultParamsReader.getAndSetParams(model._resetUid(metadata["uid"]), metadata)
        return model
