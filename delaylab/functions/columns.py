"""Helpers for selecting, renaming and casting columns and packing them into structs."""

from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id, struct, when
from pyspark.sql.types import DataType


def quoted_column(name: str) -> Column:
    """Return a backtick-quoted column reference, so dots are not parsed as a struct path."""
    return col("`" + name.replace("`", "``") + "`")


def select_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename columns using an old-to-new name ``mapping``, in mapping order."""
    return df.select(*[quoted_column(old).alias(new) for old, new in mapping.items()])


def rename_all(df: DataFrame, rename_fn: Callable[[str], str]) -> DataFrame:
    """Rename every column with ``rename_fn``, raising ``ValueError`` on a name collision."""
    mapping = {name: rename_fn(name) for name in df.columns}
    if len(set(mapping.values())) < len(df.columns):
        raise ValueError(
            f"Renaming would give several columns the same name: {mapping}"
        )
    return select_rename(df, mapping)


def cast_columns(df: DataFrame, types: Mapping[str, DataType | str]) -> DataFrame:
    """Cast columns to the given types. Failed casts return null, even in ANSI mode."""
    return df.withColumns(
        {
            name: quoted_column(name).try_cast(data_type)
            for name, data_type in types.items()
        }
    )


def null_default(value: Column, default: int | float | str) -> Column:
    """Replace nulls in ``value`` with ``default``."""
    return coalesce(value, lit(default))


def sum_or_zero(value: Column | str) -> Column:
    """Return the sum of the non-null values, or 0 if there are none."""
    return null_default(F.sum(value), 0)


def all_null(columns: Iterable[str]) -> Column:
    """Check whether all of the given columns are null."""
    return reduce(and_, [col(name).isNull() for name in columns])


def any_null(columns: Iterable[str]) -> Column:
    """Check whether any of the given columns is null."""
    return reduce(or_, [col(name).isNull() for name in columns])


def struct_pack(df: DataFrame, exclude: Iterable[str] = ()) -> Column:
    """Pack all columns of ``df`` except those in ``exclude`` into a struct."""
    excluded = set(exclude)
    return struct(*[quoted_column(name) for name in df.columns if name not in excluded])


def struct_flatten(df: DataFrame, column: str, keep: Iterable[str] = ()) -> DataFrame:
    """Select the ``keep`` columns followed by the fields of the struct ``column``."""
    return df.select(*keep, f"{column}.*")


def with_computed_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column whose expensive expression is evaluated only once per row.

    Catalyst's predicate pushdown inlines projected expressions into filters, which would reparse
    a record for each field that is filtered on. Partition-dependent expressions are never inlined,
    so the expression is wrapped in an always-true condition on the partition ID.
    """
    return df.withColumn(name, when(spark_partition_id() >= 0, expr))
