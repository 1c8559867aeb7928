"""Weighted source mixing, interleaved to maintain the target proportions throughout.

Each source's documents are shuffled once per epoch and split into blocks of equal word count.
Output slots are assigned to sources using the van der Corput sequence: slot ``i`` maps to the point
given by reversing the bits of ``i``, and goes to the source whose cumulative weight range contains
that point. A source's n-th slot gets its n-th block. Every prefix of the mix is therefore within a
few blocks of the target weights, and the full mix matches them exactly.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    get,
    getbit,
    greatest,
    least,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    sequence,
    shiftleft,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from delaylab.functions.columns import sum_or_zero
from delaylab.llm.staging import keep
from delaylab.llm.words import word_count
from delaylab.operators.running_totals import running_totals
from delaylab.workspace import collect_aggregates

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing.

    ``weights`` is either a mapping by source, where missing sources get zero weight, or a sequence
    cycled over the sources in name order, nulls last. The total word budget is ``budget`` times the
    corpus word count. Each source is capped at ``max_epochs`` times its own word count, and any
    shortfall is redistributed among the other sources by weight.
    """

    weights: Weights
    budget: float = 1.0
    max_epochs: float = 1.0
    block_words: int = 2048
    seed: int = 0

    def __post_init__(self):
        values = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not values
            or min(*values, self.budget, self.max_epochs, self.block_words - 1) < 0
        ):
            raise ValueError(
                "A recipe needs weights, no negative numbers, and words in a block"
            )


@dataclass(frozen=True)
class Mix:
    """Document metadata and the sampling schedule for a mix.

    ``documents`` has one row per input row: a unique ``row`` id, ``doc_id``, ``source``, ``size``
    in words, and the source's ``source_size`` and ``target``. ``schedule`` defines the mix when
    ordered by ``slot`` and ``offset``. Each entry selects ``length`` words of a ``row`` beginning
    at ``start``, and includes ``doc_id``, ``source`` and ``epoch``. Slots are not contiguous.
    """

    documents: DataFrame
    schedule: DataFrame

    def usage(self) -> DataFrame:
        """Return ``documents`` with ``taken``, the number of words sampled, including repeats."""
        sampled_words = self.schedule.groupBy("row").agg(F.sum("length").alias("taken"))
        return self.documents.join(sampled_words, "row", "left").fillna(0, "taken")


def mix_sources(docs: DataFrame, config: MixConfig) -> Mix:
    """Build a mix of ``docs`` in which each ``source`` contributes its exact target word count.

    The result is deterministic for the same documents and seed, regardless of partitioning. Null is
    treated as a separate source. Null and empty texts have no words and get no slot, and long texts
    span multiple blocks. Ids may be null or duplicated; every row is a separate document. Other
    columns are ignored, and empty input returns an empty mix.
    """
    return _build_mix(docs, monotonically_increasing_id(), config)


def resample_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Repeat each document as often as the mix samples it, with all columns, in unspecified order.

    Texts are never split, so the document at which a source reaches its target is included if at
    least half of it is sampled. Documents without words are dropped.
    """
    row_id = monotonically_increasing_id().alias("row")
    indexed = keep(docs.select(row_id, struct("*").alias("doc")), "numbered-documents")
    mix_input = indexed.select("row", "doc.doc_id", "doc.source", "doc.text")
    usage = _build_mix(mix_input, col("row"), config).usage()
    n_copies = F.round(try_divide("taken", "size")).cast("int").alias("times")
    sampled = indexed.join(
        usage.select("row", n_copies).filter(col("times") > 0), "row"
    )
    return sampled.select("doc", explode(sequence(lit(1), "times"))).select("doc.*")


def _build_mix(docs: DataFrame, row_id: Column, config: MixConfig) -> Mix:
    doc_id = col("doc_id").cast("long")
    source = col("source").cast("string")
    size = word_count("text").alias("size")
    doc_sizes = keep(
        docs.select(row_id.alias("row"), doc_id, source, size), "document-sizes"
    )
    sources = _source_targets(doc_sizes, config).withColumnRenamed("source", "name")
    with_targets = doc_sizes.join(sources, col("source").eqNullSafe(col("name")))
    schedule = _split_into_blocks(with_targets, config).join(
        _ranked_slots(sources), ["source_rank", "block"]
    )
    return Mix(
        with_targets.select(*doc_sizes.columns, "source_size", "target"),
        schedule.select(
            "slot", "offset", "source", "row", "doc_id", "epoch", "start", "length"
        ),
    )


def _source_targets(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's rank, target, integer word ``quota`` and point range."""
    sources = keep(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "sources"
    )
    totals = collect_aggregates(
        sources, n_sources=count("*"), n_words=sum_or_zero("source_size")
    )

    def add_running_totals(
        df: DataFrame, order_by: Sequence[Column | str], *measures: str
    ) -> DataFrame:
        return running_totals(
            df, [], order_by, measures, largest_group=totals.n_sources
        )

    ranked = add_running_totals(
        sources.withColumn("one", lit(1)), [asc_nulls_last("source")], "one"
    )
    weighted = ranked.select(
        *sources.columns,
        col("one_so_far").alias("source_rank"),
        _source_weight(config.weights, col("one_so_far") - 1).alias("weight"),
        (col("source_size") * float(config.max_epochs)).alias("most"),
    )

    # Water-filling: sources hit their caps in order of cap / weight. Assuming any number of them
    # are capped gives a lower bound on the true words per unit weight, so take the maximum.
    active = weighted.filter(col("weight") > 0)
    saturation_order = [col("most") / col("weight"), col("source_rank")]
    with_prefix_sums = add_running_totals(active, saturation_order, "most")
    with_suffix_sums = add_running_totals(
        with_prefix_sums, [key.desc() for key in saturation_order], "weight"
    )
    remaining_budget = config.budget * totals.n_words - (
        col("most_so_far") - col("most")
    )
    words_per_weight = (
        collect_aggregates(
            with_suffix_sums, level=F.max(remaining_budget / col("weight_so_far"))
        ).level
        or 0.0
    )

    target = least(col("most"), col("weight") * words_per_weight)
    quota = least(F.round(target), floor("most")).cast("long")
    targets = weighted.withColumns(
        {"target": target, "quota": quota, "points": ceil(quota / config.block_words)}
    )
    return keep(add_running_totals(targets, ["source_rank"], "points"), "targets")


def _source_weight(weights: Weights, source_idx: Column) -> Column:
    if not isinstance(weights, Mapping):
        return get(
            lit(list(map(float, weights))), (source_idx % len(weights)).cast("int")
        )
    names = [name for name in weights if name is not None]
    weight_map = map_from_arrays(
        lit(names).cast("array<string>"),
        lit([float(weights[name]) for name in names]).cast("array<double>"),
    )
    fallback = when(col("source").isNull(), float(weights.get(None, 0))).otherwise(0.0)
    return coalesce(try_element_at(weight_map, "source"), fallback)


def _ranked_slots(sources: DataFrame) -> DataFrame:
    """Assign slots to sources and number each source's slots in order as ``block``.

    The slot count is a power of two, so every point occurs exactly once. Slots whose points fall
    beyond the last source's range stay empty. Points are matched to ranges with a binned range
    join, using the average range size as the bin width.
    """
    totals = collect_aggregates(
        sources, n_sources=count("*"), n_points=sum_or_zero("points")
    )
    n_bits = totals.n_points.bit_length()
    digits = (getbit("slot", lit(bit)).cast("long") for bit in reversed(range(n_bits)))
    point = sum((shiftleft(digit, shift) for shift, digit in enumerate(digits)), lit(0))
    slots = (
        sources.sparkSession.range(1 << n_bits).toDF("slot").withColumn("point", point)
    )

    bin_width = max(1, totals.n_points // max(1, totals.n_sources))
    first = col("points_so_far") - col("points")
    last = col("points_so_far") - 1
    bin_id = explode(sequence(_int_div(first, bin_width), _int_div(last, bin_width)))
    ranges = sources.filter(col("points") > 0).withColumn("stretch", bin_id)
    in_range = (
        _int_div(slots.point, bin_width) == col("stretch")
    ) & slots.point.between(first, last)
    assigned = slots.join(ranges, in_range).select(
        "source_rank", "slot", lit(1).alias("one")
    )
    ranked = running_totals(assigned, ["source_rank"], ["slot"], ["one"])
    return ranked.select("source_rank", "slot", (col("one_so_far") - 1).alias("block"))


def _split_into_blocks(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Shuffle each source's documents, truncate at its quota and split at ``block`` boundaries."""
    last_epoch = ceil(col("quota") / col("source_size")).cast("int") - 1
    doc_epochs = docs.filter((col("size") > 0) & (col("quota") > 0)).select(
        *["source_rank", "source", "quota", "row", "doc_id", "size"],
        explode(sequence(lit(0), last_epoch)).alias("epoch"),
    )
    shuffle_order = [
        "epoch",
        xxhash64(lit(config.seed), "epoch", "doc_id", "size"),
        "row",
    ]
    cumulative = running_totals(doc_epochs, ["source_rank"], shuffle_order, ["size"])

    block_size = config.block_words
    start = col("size_so_far") - col("size")
    end = least("size_so_far", "quota")
    block = explode(
        sequence(_int_div(start, block_size), _int_div(end - 1, block_size))
    )
    block_start = col("block") * block_size
    span_start = greatest(start, block_start)
    span_end = least(end, block_start + block_size)
    span_columns = {
        "offset": span_start - block_start,
        "start": span_start - start,
        "length": span_end - span_start,
    }
    return (
        cumulative.filter(start < end)
        .withColumn("block", block)
        .withColumns(span_columns)
    )


def _int_div(value: Column, divisor: int) -> Column:
    return call_function("div", value, lit(divisor))
