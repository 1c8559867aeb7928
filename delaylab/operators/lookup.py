"""Skew-aware joins to lookup tables that have one row per key and may be too large to broadcast."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from delaylab.functions.columns import sum_or_zero
from delaylab.workspace import cached

# Tables up to this estimated size are broadcast; larger ones use a shuffle join.
BROADCAST_BYTES = 64 * 1024 * 1024
# Per-entry overhead in a broadcast hash table, excluding the key string.
ENTRY_OVERHEAD_BYTES = 64
# In a shuffle join, the most frequent keys with at least this many rows are salted.
HOT_KEY_ROWS = 100_000
MAX_HOT_KEYS = 1_000

_SALT = "_salt"


def lookup_bytes(key: Column | str) -> Column:
    """Return an aggregate that estimates a lookup table's size in bytes from its string ``key``."""
    return sum_or_zero(octet_length(key).cast("long") + ENTRY_OVERHEAD_BYTES)


@dataclass(frozen=True)
class LookupJoin:
    """A join strategy for ``keys``, planned once and reusable across iterations.

    ``hot_keys`` is None when the table is small enough to broadcast. Otherwise it holds the hashes
    of the keys to salt across all shuffle partitions, with their lookup row replicated per salt.
    All other keys are joined normally, so the strategy never changes the result.
    """

    keys: tuple[str, ...]
    hot_keys: tuple[int, ...] | None

    def __call__(
        self, rows: DataFrame, table: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join ``rows`` to ``table`` using an ``inner``, ``left`` or ``left_semi`` join."""
        join_keys = list(self.keys)
        if self.hot_keys is None:
            return rows.join(broadcast(table), join_keys, how)
        # Force a sort-merge join, or Spark might broadcast the table based on its compressed size.
        if not self.hot_keys:
            return rows.hint("merge").join(table, join_keys, how)
        max_salt = when(self._is_hot, _get_shuffle_partitions(rows) - 1).otherwise(0)
        replicated = table.withColumn(_SALT, explode(sequence(lit(0), max_salt)))
        return (
            self._salted(rows)
            .hint("merge")
            .join(replicated, [*join_keys, _SALT], how)
            .drop(_SALT)
        )

    @contextmanager
    def arranged(self, rows: DataFrame) -> Iterator[DataFrame]:
        """Partition, sort and cache ``rows`` so joins in the block shuffle only the lookup tables.

        For a broadcast join, ``rows`` is yielded unchanged.
        """
        if self.hot_keys is None:
            yield rows
            return
        partition_keys = [*self.keys, _SALT] if self.hot_keys else self.keys
        partitioned = self._salted(rows).repartition(
            _get_shuffle_partitions(rows), *partition_keys
        )
        with cached(partitioned.sortWithinPartitions(*partition_keys)) as cached_df:
            # Spark only knows a cached table's partitioning and ordering once it is materialized.
            cached_df.count()
            yield cached_df

    @property
    def _is_hot(self) -> Column:
        return xxhash64(*self.keys).isin(*self.hot_keys)

    def _salted(self, rows: DataFrame) -> DataFrame:
        if not self.hot_keys or _SALT in rows.columns:
            return rows
        # Salt by input partition id: it spreads exact duplicates and is stable across task retries.
        salt = spark_partition_id() % _get_shuffle_partitions(rows)
        return rows.withColumn(_SALT, when(self._is_hot, salt).otherwise(0))


def fits_broadcast(table_bytes: int) -> bool:
    """Return whether a table of this estimated size is small enough to broadcast."""
    return table_bytes <= BROADCAST_BYTES


def plan_lookup_joins(
    rows: DataFrame, table_bytes: Mapping[tuple[str, ...], int]
) -> list[LookupJoin]:
    """Choose a join strategy for each lookup table, given its join keys and estimated size.

    Broadcast joins need no scan to plan. All larger tables share one hot key scan of ``rows``.
    """
    large_table_keys = [
        keys for keys, size in table_bytes.items() if not fits_broadcast(size)
    ]
    hot_keys = _detect_hot_keys(rows, large_table_keys) if large_table_keys else ()
    return [
        LookupJoin(keys, hot_keys if keys in large_table_keys else None)
        for keys in table_bytes
    ]


def select_hot_key_hashes(key_counts: DataFrame) -> tuple[int, ...]:
    """Return the hot key hashes from a table of each key's ``xxhash64`` and row count."""
    hot_key_counts = key_counts.toDF("key_hash", "n").filter(col("n") >= HOT_KEY_ROWS)
    return tuple(
        row.key_hash for row in hot_key_counts.orderBy(desc("n")).take(MAX_HOT_KEYS)
    )


def _detect_hot_keys(
    rows: DataFrame, key_sets: Sequence[tuple[str, ...]]
) -> tuple[int, ...]:
    hashes = explode(array(*[xxhash64(*keys) for keys in key_sets])).alias("key_hash")
    return select_hot_key_hashes(rows.select(hashes).groupBy("key_hash").count())


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
