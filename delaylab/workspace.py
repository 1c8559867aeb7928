"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

A table written there outlives any executor, cuts the lineage of iterative jobs and can be read
column by column. Each gets a new subfolder, which goes away with the application at the latest.
"""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import Column, DataFrame, Row, SparkSession

from delaylab.sources.filesystem import TemporaryFolder

_scope: ContextVar[ExitStack | None] = ContextVar("scratch scope", default=None)


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create an empty directory accessible to all executors and return its path.

    It is deleted when the enclosing :func:`scratch_scope` exits, or otherwise on application exit.
    """
    temp_dir = TemporaryFolder(spark, _shared_root(spark), f"delaylab-{label}")
    if (scope := _scope.get()) is not None:
        scope.callback(temp_dir.remove)
    return temp_dir.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch directories that this thread created within the block.

    Intended for one step of a long-running job. The step must save its result elsewhere first.
    """
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


@contextmanager
def scratch_space(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a new, empty directory accessible to all executors, and delete it on exit."""
    temp_dir = TemporaryFolder(spark, _shared_root(spark), f"delaylab-{label}")
    try:
        yield temp_dir.path
    finally:
        temp_dir.remove()


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Compute ``df`` once by writing it to a scratch directory and reading it back."""
    return write_table(df, f"{create_scratch_dir(df.sparkSession, label)}/rows")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet table, and return that table."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def collect_aggregates(df: DataFrame, **aggregates: Column) -> Row:
    """Collect the named global aggregates. Intended for a materialized or cached DataFrame.

    An ``Observation`` could compute them during the write, but in Spark 4.1 that would break any
    MLlib classifiers that the caller fits in the same session.
    """
    return df.agg(*[expr.alias(name) for name, expr in aggregates.items()]).first()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of the ``with`` block. Lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()
