"""Checkpoint intermediate results as Parquet tables in shared storage.

Downstream passes read the staged table, so losing an executor recomputes at most one pass. A pass's
shuffle files are cleaned up as soon as its table is written, so they do not accumulate on executor
disks across passes.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from delaylab.workspace import create_scratch_dir, scratch_space

Stage = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def keep(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` as a table that is retained until its scratch scope or the job ends."""
    return _write(df, f"{create_scratch_dir(df.sparkSession, label)}/rows")


@contextmanager
def staging(spark: SparkSession, label: str) -> Iterator[Stage]:
    """Yield a function like :func:`keep` whose tables are deleted when the context exits."""
    table_ids = count()
    with scratch_space(spark, label) as scratch_dir:
        yield lambda df: _write(df, f"{scratch_dir}/{next(table_ids)}")


def _write(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)
