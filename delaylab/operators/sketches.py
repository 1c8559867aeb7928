"""Single-pass estimates of quantiles, distinct counts and frequent values.

Small sketches are shuffled instead of rows. Their total size grows with the number of tasks, so
they are merged in two stages and no single task receives all of them.
"""

from collections.abc import Mapping, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
    xxhash64,
)

from delaylab.functions.columns import null_default, sum_or_zero
from delaylab.sources.tables import create_local_table

_MERGE_BUCKETS = 256
# 2^15 registers give a standard error of about 0.6%.
_HLL_LOG_REGISTERS = 15


def compute_bin_edges(
    df: DataFrame,
    features: Sequence[str],
    num_bins: int = 32,
    relative_error: float = 0.0005,
) -> DataFrame:
    """Estimate each feature's bin edges at quantiles ``k / num_bins``. Empty input gives no rows."""
    edge_indices = range(1, num_bins)
    quantiles = df.approxQuantile(
        list(features), [k / num_bins for k in edge_indices], relative_error
    )
    rows = [
        (feature, k, edge)
        for feature, edges in zip(features, quantiles, strict=True)
        for k, edge in enumerate(edges, start=1)
    ]
    return create_local_table(
        df.sparkSession, rows, "feature string, k int, edge double"
    )


def estimate_distinct_counts(
    df: DataFrame, period: Column, counted: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compute exact row counts and approximate distinct counts per ``period`` and for ``all``.

    ``counted`` maps each output column to the columns whose distinct combinations it counts. Rows
    with a null period are included only in ``all``.
    """
    sketches = [
        hll_sketch_agg(xxhash64(*columns), _HLL_LOG_REGISTERS).alias(name)
        for name, columns in counted.items()
    ]
    merge_aggs = [sum_or_zero("n_rows").alias("n_rows")]
    merge_aggs += [hll_union_agg(name).alias(name) for name in counted]
    period_sketches = (
        _with_merge_bucket(df)
        .groupBy(period.alias("period"), "lane")
        .agg(count("*").alias("n_rows"), *sketches)
        .groupBy("period")
        .agg(*merge_aggs)
    )
    total_placeholder = create_local_table(
        df.sparkSession, [(None, 0)], "period string, n_rows bigint"
    )
    estimates = [
        null_default(hll_sketch_estimate(name), 0).alias(name) for name in counted
    ]
    return (
        period_sketches.unionByName(total_placeholder, allowMissingColumns=True)
        .withColumn("period", explode(array_compact(array("period", lit("all")))))
        .groupBy("period")
        .agg(*merge_aggs)
        .select("period", "n_rows", *estimates)
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.01
) -> DataFrame:
    """Find values that occur in at least ``min_support`` of a string column's non-null rows.

    There are no false negatives, and no value below ``min_support / 2`` is returned. The error in
    ``est_rows`` is less than ``min_support / 4`` of the row count.
    """
    # A frequent-items sketch that tracks k values has an error of at most 2.7 / k of its row count.
    max_items_tracked = lit(ceil(15 / min_support))
    top_k = lit(ceil(2 / min_support))
    values = df.unpivot([], list(columns), "category", "category_value").dropna()
    accumulate = call_function(
        "approx_top_k_accumulate", col("category_value"), max_items_tracked
    )
    combine = call_function("approx_top_k_combine", col("sketch"), max_items_tracked)
    top_items = call_function("approx_top_k_estimate", col("sketch"), top_k)
    return (
        _with_merge_bucket(values)
        .groupBy("category", "lane")
        .agg(count("*").alias("n"), accumulate.alias("sketch"))
        .groupBy("category")
        .agg(F.sum("n").alias("n"), combine.alias("sketch"))
        .select("category", "n", inline(top_items).alias("category_value", "est_rows"))
        .filter(col("est_rows") >= 0.75 * min_support * col("n"))
        .drop("n")
    )


def _with_merge_bucket(df: DataFrame) -> DataFrame:
    return df.withColumn("lane", spark_partition_id() % _MERGE_BUCKETS)
