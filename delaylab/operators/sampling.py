"""Train/test splitting and row sampling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    count_if,
    dense_rank,
    lit,
    md5,
    rand,
    spark_partition_id,
    substring,
    when,
    xxhash64,
)

from delaylab.functions.columns import null_default, struct_pack

# Default train/test split weights and random seed.
SPLIT_WEIGHTS = (0.7, 0.3)
SEED = 42

SPLIT_COLUMN = "side"
TRAIN = "train"
TEST = "test"

_NUM_BUCKETS = 100


def split_bucket(key: str, seed: int = SEED) -> Column:
    """Hash the key and seed to a deterministic bucket from 0 to 99. A null key is treated as ''.

    Uses MD5 instead of a Spark-specific hash so that other tools can reproduce the buckets.
    """
    hash_input = concat(lit(f"{seed}:"), null_default(col(key).cast("string"), ""))
    return (
        conv(substring(md5(hash_input), 1, 8), 16, 10).cast("long") % _NUM_BUCKETS
    ).cast("int")


def with_split(
    df: DataFrame,
    weights: Sequence[float] = SPLIT_WEIGHTS,
    seed: int = SEED,
    key: str | None = None,
) -> DataFrame:
    """Add a ``side`` column assigning rows to ``train`` or ``test`` in proportion to ``weights``.

    With a ``key``, the split depends only on that column and is the same on every cluster.
    Without one, it is a seeded random split, reproducible only with the same input partitioning.
    """
    train_weight, test_weight = weights
    if min(weights) < 0 or train_weight + test_weight <= 0:
        raise ValueError(f"Weights must not be negative or both zero: {weights}")
    train_fraction = train_weight / (train_weight + test_weight)
    if key is None:
        # rand() depends on row order, which must be the same when a lost partition is recomputed.
        df = df.sortWithinPartitions(xxhash64(struct_pack(df)))
        is_train = rand(seed) < train_fraction
    else:
        is_train = split_bucket(key, seed) < round(train_fraction * _NUM_BUCKETS)
    return df.withColumn(SPLIT_COLUMN, when(is_train, TRAIN).otherwise(TEST))


def get_train_test_sets(split_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the training and test sets of a DataFrame with a ``side`` column."""
    train, test = (
        split_df.filter(col(SPLIT_COLUMN) == split).drop(SPLIT_COLUMN)
        for split in (TRAIN, TEST)
    )
    return train, test


def train_test_split(
    df: DataFrame,
    weights: Sequence[float] = SPLIT_WEIGHTS,
    seed: int = SEED,
    key: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split all rows into disjoint, unstratified training and test sets; see :func:`with_split`."""
    return get_train_test_sets(with_split(df, weights, seed, key))


def split_counts(split_df: DataFrame) -> DataFrame:
    """Return one row of ``train_rows``, ``test_rows`` and ``total_rows``, based on ``side``."""
    counts = split_count_aggs() | {"total_rows": F.count(SPLIT_COLUMN)}
    return split_df.agg(*[count.alias(name) for name, count in counts.items()])


def split_count_aggs() -> dict[str, Column]:
    """Build the ``train_rows`` and ``test_rows`` aggregate expressions over the ``side`` column."""
    return {
        f"{split}_rows": count_if(col(SPLIT_COLUMN) == split) for split in (TRAIN, TEST)
    }


def limit_rows(
    df: DataFrame, n: int = 10, order_by: Sequence[str] = (), by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``n`` rows (arbitrary without ``order_by``), per group if ``by`` is given.

    Spark applies the limit in each task before the shuffle, so large groups are cheap.
    """
    if not by:
        return (df.orderBy(*order_by) if order_by else df).limit(n)
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*(order_by or by)))
    return df.withColumn("_place", row_number).filter(col("_place") <= n).drop("_place")


def limit_distinct_rows(
    df: DataFrame, n: int, order_by: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``n`` distinct rows; see :func:`limit_rows`.

    Each input partition is first filtered to its own top ``n`` values, so only those candidates are
    shuffled and deduplicated, and a row's duplicates are never all sent to a single task.
    """
    partition_window = Window.partitionBy("_partition", *by).orderBy(*order_by)
    candidates = (
        df.withColumn("_partition", spark_partition_id())
        .withColumn("_place", dense_rank().over(partition_window))
        .filter(col("_place") <= n)
    )
    return limit_rows(candidates.select(*df.columns).distinct(), n, order_by, by)
