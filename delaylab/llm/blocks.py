"""Skew-tolerant block join that pairs each key's probe rows with all of its member rows."""

from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from delaylab.llm.staging import Stage


@dataclass(frozen=True)
class Parts:
    """``rows`` salted with a ``part`` per ``key``. ``oversized`` has skewed keys' ``n_parts``."""

    rows: DataFrame
    key: str
    oversized: DataFrame

    @classmethod
    def cut(
        cls, df: DataFrame, key: str, weight: Column, salt_col: str, stage: Stage
    ) -> "Parts":
        """Salt each key by hashing ``salt_col``. ``weight`` is a row's fraction of a full part."""
        n_parts = ceil(F.sum(weight)).alias("n_parts")
        oversized = stage(df.groupBy(key).agg(n_parts).where(col("n_parts") > 1))
        salt = pmod(xxhash64(salt_col), _n_parts())
        salted = df.join(oversized, key, "left").withColumn("part", salt)
        return cls(salted.drop("n_parts"), key, oversized)

    def copy_to_each(self, df: DataFrame, part_col: str) -> DataFrame:
        """Replicate each row once per part of its key, with the part index in ``part_col``."""
        part_index = explode(sequence(lit(0), _n_parts() - 1))
        replicated = df.join(self.oversized, self.key, "left").withColumn(
            part_col, part_index
        )
        return replicated.drop("n_parts")


def block_join(
    members: Parts,
    probes: Parts,
    join_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``join_fn`` to every pair of a member part and a probe part with the same key."""
    output_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    empty_table = to_arrow_schema(output_schema).empty_table()

    def join_block(left: pa.Table, right: pa.Table) -> pa.Table:
        return join_fn(left, right) if len(left) and len(right) else empty_table

    def group_by_block(df: DataFrame):
        # Re-alias the columns to avoid ambiguous references in a self-join.
        aliased = df.select(*[col(name).alias(name) for name in df.columns])
        return aliased.groupBy(members.key, "part", "block")

    left = probes.copy_to_each(members.rows, "block")
    right = members.copy_to_each(probes.rows.withColumnRenamed("part", "block"), "part")
    return (
        group_by_block(left)
        .cogroup(group_by_block(right))
        .applyInArrow(join_block, output_schema)
    )


def _n_parts() -> Column:
    return coalesce("n_parts", lit(1))
