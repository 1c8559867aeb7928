"""Near-duplicate line removal using an exact set-similarity join.

1. Compute corpus-wide token frequencies and deduplicate identical lines, keeping the first.
2. Build an inverted index on each line's prefix (its rarest tokens). Within each posting list, the
   length, positional and bitmap filters select candidates and assign a group id (``family``).
3. Shuffle only the candidates with their text, by group. Each is verified against the earlier
   lines in its group until the first match, so candidate pairs are never materialized.

The posting list of a high-frequency token becomes a group without filtering. A group too large for
one task is split into blocks, and lines unmatched in their own block are checked against the others.
"""

from dataclasses import dataclass, replace
from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, octet_length, pmod, struct, when, xxhash64
from pyspark.sql.types import StructType

from delaylab.functions.columns import sum_or_zero
from delaylab.llm.arrays import (
    KeyGroups,
    to_list_array,
    segment_positions,
    lengths_to_offsets,
)
from delaylab.llm.blocks import Parts, block_join
from delaylab.llm.set_join import BITMAP_WORDS, JaccardThreshold, TokenSets
from delaylab.llm.shards import (
    ROW_OVERHEAD_BYTES,
    SHARD_BYTES,
    Shard,
    ShardedCorpus,
    KeyedAggregate,
    RequestType,
    pack_responses,
    build_records,
)
from delaylab.llm.staging import Stage, keep, staging
from delaylab.llm.words import WORD_PATTERN, byte_strings, hash128
from delaylab.workspace import collect_aggregates

COMMON_TOKEN_MIN_COUNT = 100_000

# Token order does not affect the result, so counts within 20% of each other can share a bucket.
_FREQUENCY_THRESHOLDS = tuple(
    sorted({ceil(1.2**exponent) for exponent in range(1, 200)})
)
_TOKEN_COUNTS = KeyedAggregate("tokens", thresholds=_FREQUENCY_THRESHOLDS)
_FIRST_DOCUMENTS = KeyedAggregate("lines", np.minimum, wide_keys=True)
_REMOVALS = "removals"

_POSTING = np.dtype(
    [
        ("key", np.uint64),
        ("line", np.int32),
        ("size", np.int32),
        ("position", np.int32),
        ("bitmap", np.uint64, (BITMAP_WORDS,)),
        ("family", np.int64),
    ]
)
_MEMBERSHIP = np.dtype([("family", np.int64), ("line", np.int32)])
_NO_GROUP = 0
_CANDIDATE_SCHEMA = "family long, seniority long, shard int, line long, text string"
_MATCH_SCHEMA = "shard int, line long"


def remove_similar_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    common_from: int = COMMON_TOKEN_MIN_COUNT,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove lines whose word-set Jaccard similarity to an earlier line is at least ``threshold``.

    Text is split on line feeds. Lines are ordered by ``doc_id`` and position, and compared against
    the original input. Returns one row per input row: ``doc_id``, ``n_lines``, ``n_removed`` and
    the remaining ``text``. Tokens in roughly ``common_from`` or more lines are treated as
    high-frequency; this setting never affects the result.

    Lines without words are always kept. Null text stays null, null and empty texts have no lines,
    and long texts are not truncated. Rows with the same id are ordered by text, so only one of a
    set of duplicate rows keeps its lines. Null ids sort last, in unspecified order. Other columns
    are ignored, and empty input returns an empty result.
    """
    join = _LineSimilarityJoin.of(threshold, common_from, shard_bytes)
    return join.run(docs.select("doc_id", "text")).drop("rest")


def with_deduplicated_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Deduplicate lines as in :func:`remove_similar_lines`, preserving all input columns.

    Documents that lose all their words are dropped.
    """
    deduped = _LineSimilarityJoin.of(threshold).run(docs)
    retained = deduped.filter((col("n_removed") == 0) | col("text").rlike(WORD_PATTERN))
    return retained.select(
        col("rest").withField("text", col("text")).alias("doc")
    ).select("doc.*")


class _Lines:
    """The lines of a shard, indexed in order."""

    def __init__(self, shard: Shard):
        doc_lines = pc.split_pattern(
            pc.if_else(pc.equal(shard.texts, ""), None, shard.texts), "\n"
        )
        self.texts = doc_lines.flatten()
        self.counts = doc_lines.value_lengths().fill_null(0).to_numpy().astype(np.int64)
        self.seniority = np.repeat(shard.seniority, self.counts)


class _DistinctLines(_Lines):
    """Shard lines, plus the indices of non-blank lines and their first occurrences in the shard."""

    def __init__(self, shard: Shard):
        super().__init__(shard)
        self._shard = shard
        is_blank = pc.or_(pc.equal(self.texts, ""), pc.ascii_is_space(self.texts))
        self.with_words = np.flatnonzero(~is_blank.to_numpy(zero_copy_only=False))
        hashes = hash128(byte_strings(self.texts)[self.with_words])
        hash_groups = KeyGroups(hashes)
        self.distinct = hash_groups.reduce(np.minimum, self.with_words)
        self.hashes = hashes[hash_groups.examples]

    def token_sets(self) -> TokenSets:
        return TokenSets(self.texts.take(self.distinct))

    def is_original(self) -> np.ndarray:
        """Return a mask of the distinct lines that do not appear in any earlier document."""
        return (
            _FIRST_DOCUMENTS.totals(self._shard, self.hashes)
            == self.seniority[self.distinct]
        )


@dataclass(frozen=True)
class _LineSimilarityJoin:
    jaccard: JaccardThreshold
    common_from: int
    task_bytes: int

    @classmethod
    def of(
        cls,
        threshold: float,
        common_from: int = COMMON_TOKEN_MIN_COUNT,
        task_bytes: int = SHARD_BYTES,
    ):
        if not 0 < threshold <= 1:
            raise ValueError("The threshold lies above 0 and up to 1")
        return cls(
            JaccardThreshold(Fraction(threshold).limit_denominator()),
            common_from,
            task_bytes,
        )

    @property
    def postings(self) -> RequestType:
        return RequestType("postings", _POSTING, _MEMBERSHIP, self._name_families)

    def run(self, docs: DataFrame) -> DataFrame:
        """Deduplicate lines. Input columns go in ``rest``, where ``text`` is only a null flag."""
        passthrough = struct("*").withField("text", col("text").isNull()).alias("rest")
        corpus = ShardedCorpus(docs, self.task_bytes, [passthrough])
        with staging(docs.sparkSession, "line-join") as stage:
            stats = stage(
                corpus.ask(
                    [_TOKEN_COUNTS.topic, _FIRST_DOCUMENTS.topic], _compute_shard_stats
                )
            )
            groups = corpus.ask([self.postings], self._post_prefixes, [stats])
            first_docs = stats.filter(col("topic") == _FIRST_DOCUMENTS.name)
            candidates = stage(
                corpus.apply(self._suspects, _CANDIDATE_SCHEMA, [first_docs, groups])
            )
            is_exact = col("family") == _NO_GROUP
            exact_duplicates = candidates.filter(is_exact).select("shard", "line")
            matched = exact_duplicates.unionByName(
                self._verified(candidates.filter(~is_exact), stage)
            )
            removals = keep(pack_responses(matched, _REMOVALS), "removed-lines")
        schema = StructType.fromDDL(
            "doc_id long, n_lines long, n_removed long, text string"
        )
        deduped = corpus.apply(
            _apply_line_removals, schema.add(corpus.rows.schema["rest"]), [removals]
        )
        return deduped.withColumn("text", when(~col("rest.text"), col("text")))

    def _post_prefixes(self, shard: Shard) -> list[np.ndarray]:
        lines = _DistinctLines(shard)
        token_sets = lines.token_sets()
        frequencies = _TOKEN_COUNTS.totals(shard, token_sets.token_hashes)
        lengths = self.jaccard.prefix_length(token_sets.sizes) * lines.is_original()
        line_idx = np.repeat(np.arange(len(lengths)), lengths)
        positions = segment_positions(lengths)
        tokens = token_sets.rarest_first(frequencies)[
            token_sets.bounds[line_idx] + positions
        ]
        hashes = token_sets.token_hashes[tokens]
        is_common = frequencies[tokens] >= self.common_from
        # High-frequency tokens already have a group id, so salt their keys into singleton lists.
        postings = build_records(
            _POSTING,
            key=np.where(is_common, hashes ^ lines.hashes[line_idx, 0], hashes),
            line=lines.distinct[line_idx],
            size=token_sets.sizes[line_idx],
            position=positions,
            bitmap=token_sets.bitmaps()[line_idx],
            family=np.where(is_common, hashes.view(np.int64) | 1, _NO_GROUP),
        )
        shared_idx = np.flatnonzero(frequencies[tokens] > 1)
        return [postings.take(shared_idx[np.argsort(postings["key"][shared_idx])])]

    def _name_families(self, postings: np.ndarray) -> np.ndarray:
        sizes = postings["size"].astype(np.int64)
        group_ids = postings["family"].copy()
        is_candidate = self.jaccard.have_partner(
            postings["key"],
            sizes,
            sizes - postings["position"],
            postings["bitmap"],
            seekers=group_ids == _NO_GROUP,
        )
        # Use each posting list's minimum bitmap hash as its group id. Near-duplicates share many
        # lists and usually get the same id in all of them, so they are shuffled only once.
        bitmaps = np.ascontiguousarray(postings["bitmap"][is_candidate])
        hashes = hash128(bitmaps.view(f"V{8 * BITMAP_WORDS}").ravel().tolist())[
            :, 0
        ].view(np.int64)
        posting_lists = KeyGroups(postings["key"][is_candidate])
        group_ids[is_candidate] = posting_lists.spread(
            posting_lists.reduce(np.minimum, hashes | 1)
        )
        line_idx = np.where(group_ids == _NO_GROUP, 0, postings["line"])
        return build_records(_MEMBERSHIP, family=group_ids, line=line_idx)

    def _suspects(self, shard: Shard) -> pa.Table:
        """Return one row per candidate and group, plus exact duplicates with no group or text."""
        lines = _DistinctLines(shard)
        responses = shard.received(self.postings.name, _MEMBERSHIP)
        members = np.unique(responses[responses["family"] != _NO_GROUP])
        exact_duplicates = np.setdiff1d(
            lines.with_words, lines.distinct[lines.is_original()]
        )
        line_idx = np.concatenate((members["line"], exact_duplicates))
        group_ids = np.concatenate(
            (members["family"], np.full(len(exact_duplicates), _NO_GROUP))
        )
        return pa.table(
            {
                "family": group_ids,
                "seniority": lines.seniority[line_idx],
                "shard": np.full(len(line_idx), shard.number, np.int32),
                "line": line_idx,
                "text": lines.texts.take(
                    pa.array(line_idx, mask=group_ids == _NO_GROUP)
                ),
            }
        )

    def _verified(self, candidates: DataFrame, stage: Stage) -> DataFrame:
        """Return the candidates that match an earlier line in their group."""
        task_fraction = (octet_length("text") + ROW_OVERHEAD_BYTES) / self.task_bytes
        groups = Parts.cut(candidates, "family", task_fraction, "text", stage)
        n_tasks = max(
            1,
            ceil(
                collect_aggregates(candidates, total=sum_or_zero(task_fraction)).total
            ),
        )
        task = pmod(xxhash64("family", "part"), lit(n_tasks)).alias("task")
        by_task = groups.rows.select("*", task).groupBy("task")
        matched = by_task.applyInArrow(
            lambda rows: self._matched(rows, 0), _MATCH_SCHEMA
        )
        if groups.oversized.isEmpty():
            return matched

        matched = stage(matched)
        build_side = replace(
            groups, rows=groups.rows.join(groups.oversized, "family", "semi")
        )
        unmatched = stage(
            build_side.rows.drop("part").join(matched, ["shard", "line"], "left_anti")
        )
        probe_side = Parts.cut(unmatched, "family", task_fraction, "text", stage)
        columns = candidates.columns

        def match_blocks(build_rows: pa.Table, probe_rows: pa.Table) -> pa.Table:
            combined = pa.concat_tables(
                [side.select(columns) for side in (build_rows, probe_rows)]
            )
            return self._matched(combined, len(build_rows))

        return matched.unionByName(
            block_join(build_side, probe_side, match_blocks, _MATCH_SCHEMA).distinct()
        )

    def _matched(self, rows: pa.Table, probe_start: int) -> pa.Table:
        """Return rows at or after ``probe_start`` that match an earlier line in their group."""
        token_sets = TokenSets(rows["text"].combine_chunks().cast(pa.string()))
        count_overlaps = token_sets.overlap_counter()
        sort_keys = KeyGroups(
            np.column_stack([rows[name] for name in ("seniority", "shard", "line")])
        )
        rank = sort_keys.numbers()

        def verify_pairs(
            probe: np.ndarray, other: np.ndarray, min_overlap: np.ndarray
        ) -> np.ndarray:
            is_match = rank[other] < rank[probe]
            is_match[is_match] = (
                count_overlaps(probe[is_match], other[is_match])
                >= min_overlap[is_match]
            )
            return is_match

        is_probe = np.arange(len(rows)) >= probe_start
        has_match = self.jaccard.have_partner(
            rows["family"].to_numpy(),
            token_sets.sizes,
            token_sets.sizes,
            token_sets.bitmaps(),
            is_probe,
            verify_pairs,
        )
        return rows.select(["shard", "line"]).filter(has_match)


def _compute_shard_stats(shard: Shard) -> list[np.ndarray]:
    lines = _DistinctLines(shard)
    token_sets = lines.token_sets()
    return [
        _TOKEN_COUNTS.records(token_sets.token_hashes, np.bincount(token_sets.codes)),
        _FIRST_DOCUMENTS.records(lines.hashes, lines.seniority[lines.distinct]),
    ]


def _apply_line_removals(shard: Shard) -> pa.Table:
    lines = _Lines(shard)
    keep_mask = np.ones(len(lines.texts), bool)
    keep_mask[shard.received(_REMOVALS, np.dtype(np.int64))] = False
    offsets = lengths_to_offsets(keep_mask)[lengths_to_offsets(lines.counts)]
    return pa.table(
        {
            "doc_id": shard.rows["doc_id"],
            "n_lines": lines.counts,
            "n_removed": lines.counts - np.diff(offsets),
            "text": pc.binary_join(
                to_list_array(lines.texts.filter(keep_mask), offsets), "\n"
            ),
            "rest": shard.rows["rest"],
        }
    )
