"""Packing of document pieces into training sequences using hierarchical best-fit bin packing."""

from collections import defaultdict
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    transform,
    xxhash64,
)

from delaylab.llm.arrays import KeyGroups
from delaylab.llm.staging import keep

_ITEM_COLUMNS = ("row", "length", "sequence_id", "offset")
_BIN_SCHEMA = "row long, length long, sequence_id long, offset long, free long"


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, slack: int = 8, group_pieces: int = 20_000
) -> DataFrame:
    """Bin-pack pieces by ``length``, adding a ``sequence_id`` and an ``offset`` in that sequence.

    Groups of about ``group_pieces`` pieces are packed with best-fit decreasing. Bins with at most
    ``slack`` unused capacity are finalized as sequences. The rest become items at the next level,
    which has at most half as many groups, until one group remains. If they would overfill that
    level, only bins that are at least half empty carry over; each group leaves at most one. Pieces
    are never split, and are laid out contiguously from offset 0.

    All input columns are preserved, except that existing ``sequence_id`` and ``offset`` columns are
    replaced. Duplicate rows are separate pieces, equal lengths keep input order, and null lengths
    count as zero. A piece longer than ``capacity`` raises an error, and empty input returns an
    empty result.
    """
    row_id = monotonically_increasing_id().alias("row")
    nested = pieces.drop("sequence_id", "offset").select(
        row_id, struct("*").alias("piece")
    )
    indexed = keep(nested, "pieces")
    length = coalesce(col("piece.length").cast("long"), lit(0))
    items = indexed.select("row", length, "row", lit(0)).toDF(*_ITEM_COLUMNS)

    closed_bins = []
    n_groups = max(1, ceil(indexed.count() / group_pieces))
    while n_groups > 1:
        bins = _pack_level(items, n_groups, capacity)
        is_open = col("free") > slack
        if (n_open := bins.filter(is_open).count()) > n_groups // 2 * group_pieces:
            is_open &= 2 * col("free") >= capacity
            n_open = bins.filter(is_open).count()
        closed_bins.append(bins.filter(~is_open))
        items = bins.filter(is_open)
        n_groups = max(1, min(n_groups // 2, ceil(n_open / group_pieces)))
    assignments = reduce(
        DataFrame.unionByName, closed_bins, _pack_level(items, 1, capacity)
    )
    return indexed.join(assignments, "row").select("piece.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its total ``length``, concatenated ``ids`` and ``pieces``."""
    parts = collect_list(struct("offset", "doc_id", "piece", "length", "ids"))
    sequences = packed.groupBy("sequence_id").agg(array_sort(parts).alias("parts"))
    return sequences.select(
        "sequence_id",
        aggregate("parts.length", lit(0).cast("long"), lambda acc, x: acc + x).alias(
            "length"
        ),
        aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x)).alias("ids"),
        transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
    )


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each item, largest first, to the fullest bin with enough remaining capacity.

    Returns each item's bin id (the index of the bin's first item) and its offset in that bin.
    """
    if len(sizes) and not 0 <= sizes.min() <= sizes.max() <= capacity:
        raise ValueError(
            f"Every length must lie between 0 and the capacity of {capacity}"
        )
    bin_ids = np.arange(len(sizes))
    offsets = np.zeros(len(sizes), np.int64)
    bins_by_free_space = defaultdict(list)
    # Bit n is set while some bin has a remaining capacity of exactly n.
    free_space_mask = 0
    for item in np.argsort(-sizes, kind="stable").tolist():
        size, free_space = int(sizes[item]), capacity
        if fit_mask := free_space_mask >> size:
            free_space = size + (fit_mask & -fit_mask).bit_length() - 1
            bin_ids[item], offsets[item] = (
                bins_by_free_space[free_space].pop(),
                capacity - free_space,
            )
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        bins_by_free_space[free_space - size].append(bin_ids[item])
        free_space_mask |= 1 << (free_space - size)
    return bin_ids, offsets


def _pack_level(items: DataFrame, n_groups: int, capacity: int) -> DataFrame:
    group = pmod(xxhash64("sequence_id"), lit(n_groups))
    grouped = items.withColumn("group", group).groupBy("group")
    return keep(
        grouped.applyInArrow(lambda rows: _pack_group(rows, capacity), _BIN_SCHEMA),
        "bins",
    )


def _pack_group(rows: pa.Table, capacity: int) -> pa.Table:
    """Pack the previous level's bins as items, keeping each bin's pieces together."""
    item_ids = rows["sequence_id"].to_numpy()
    lengths = rows["length"].to_numpy()
    items = KeyGroups(item_ids)
    sizes = items.reduce(np.add, lengths)
    bin_ids, offsets = best_fit_decreasing(sizes, capacity)
    bin_loads = np.bincount(bin_ids, sizes).astype(np.int64)
    return pa.table(
        {
            "row": rows["row"],
            "length": lengths,
            "sequence_id": items.spread(item_ids[items.examples][bin_ids]),
            "offset": rows["offset"].to_numpy() + items.spread(offsets),
            "free": items.spread(capacity - bin_loads[bin_ids]),
        }
    )
