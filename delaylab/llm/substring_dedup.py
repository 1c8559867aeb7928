"""Deduplicate passages across documents using difference-cover anchors.

A difference cover is a set of residues such that any two positions can be shifted into the set by a
common offset smaller than the period. Two occurrences of a window therefore always contain an
anchor of ``window - period + 1`` words at the same offset, even though anchors are sampled only at
positions in the cover. Anchors that occur at least twice are extended to their surrounding windows,
and only those candidate windows are compared.
"""

from dataclasses import dataclass
from itertools import combinations
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from delaylab.llm.arrays import mask_to_spans, dilate_mask
from delaylab.llm.shards import SHARD_BYTES, Shard, ShardedCorpus, KeyedAggregate
from delaylab.llm.words import Words, byte_strings, hash128, sequence_hashes

_SHARED_ANCHORS = KeyedAggregate("anchors", thresholds=(2,))
_FIRST_DOCUMENTS = KeyedAggregate("windows", np.minimum, wide_keys=True)
_MAX_EXHAUSTIVE_PERIOD = 24
_RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed long, "
    "removed_spans array<struct<start: long, end: long>>, text string"
)


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, period: int = 7, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every run of ``window`` words that also occurs in a document with a smaller id.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``, ``removed_spans`` (word
    offsets), and ``text`` (the remaining words joined by single spaces). Windows are taken from the
    original input and compared by 128-bit hash. A longer ``period`` samples fewer but shorter
    anchors and does not affect the result.

    Null and empty texts have no words, and texts are never truncated. Rows with the same id are not
    deduplicated against each other, and null ids sort last. Other columns are ignored, and empty
    input produces empty output.
    """
    if not 1 <= period <= window:
        raise ValueError("The period must lie between 1 and the window's length")
    search = _AnchoredSearch(window, period, difference_cover(period))
    corpus = ShardedCorpus(docs, shard_bytes)
    shared_anchors = corpus.ask([_SHARED_ANCHORS.topic], search.ask_for_anchors)
    first_documents = corpus.ask(
        [_FIRST_DOCUMENTS.topic], search.ask_for_windows, [shared_anchors]
    )
    return corpus.apply(search.cut, _RESULT_SCHEMA, [shared_anchors, first_documents])


def difference_cover(period: int) -> tuple[int, ...]:
    """Return residues whose pairwise differences cover every residue modulo ``period``.

    The cover is minimal for short periods, and otherwise has about ``2 * sqrt(period)`` elements.
    """
    if period > _MAX_EXHAUSTIVE_PERIOD:
        step = isqrt(period)
        multiples = (position % period for position in range(step, period + step, step))
        return tuple(sorted({*range(step), *multiples}))
    return next(
        cover
        for size in range(1, period + 1)
        for cover in combinations(range(period), size)
        if len({(a - b) % period for a in cover for b in cover}) == period
    )


@dataclass(frozen=True)
class _AnchoredSearch:
    window: int
    period: int
    cover: tuple[int, ...]

    def ask_for_anchors(self, shard: Shard) -> list[np.ndarray]:
        words = Words(shard.texts)
        _, keys = self._anchors(words, hash128(byte_strings(words.vocabulary)))
        return [_SHARED_ANCHORS.records(keys)]

    def ask_for_windows(self, shard: Shard) -> list[np.ndarray]:
        words = Words(shard.texts)
        starts, keys = self._extended_anchors(shard, words)
        return [_FIRST_DOCUMENTS.records(keys, words.per_word(shard.seniority)[starts])]

    def cut(self, shard: Shard) -> pa.Table:
        words = Words(shard.texts)
        starts, keys = self._extended_anchors(shard, words)
        is_duplicate = np.zeros(len(words.codes), bool)
        doc_ranks = words.per_word(shard.seniority)[starts]
        is_duplicate[starts] = _FIRST_DOCUMENTS.totals(shard, keys) < doc_ranks
        is_removed = dilate_mask(is_duplicate, after=self.window - 1)
        spans, n_removed = mask_to_spans(is_removed, words.bounds)
        return pa.table(
            {
                "doc_id": shard.rows["doc_id"],
                "n_words": words.counts,
                "n_removed": n_removed,
                "removed_spans": spans,
                "text": words.joined(~is_removed),
            }
        )

    def _anchors(
        self, words: Words, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        anchor_length = self.window - self.period + 1
        in_cover = np.isin(np.arange(self.period), self.cover)[
            words.places() % self.period
        ]
        starts = np.flatnonzero(in_cover & words.begins_sequence(anchor_length))
        # 64 bits of the hash are enough here, since a collision only adds a few candidate windows.
        return starts, sequence_hashes(hashes[words.codes, 0], starts, anchor_length)

    def _extended_anchors(
        self, shard: Shard, words: Words
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and hashes of the windows that contain a shared anchor."""
        hashes = hash128(byte_strings(words.vocabulary))
        anchor_starts, keys = self._anchors(words, hashes)
        is_shared = np.zeros(len(words.codes), bool)
        is_shared[anchor_starts] = _SHARED_ANCHORS.totals(shard, keys) > 1
        is_candidate = dilate_mask(is_shared, before=self.period - 1)
        starts = np.flatnonzero(is_candidate & words.begins_sequence(self.window))
        return starts, sequence_hashes(hashes[words.codes], starts, self.window)
