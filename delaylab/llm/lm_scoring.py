"""Document scoring with a Stupid Backoff n-gram language model trained on the corpus.

Each n-gram order has a count table partitioned by n-gram hash. Document n-grams are joined to it,
and word scores are summed per document. Counts are not pruned. As in Brants et al.,
"Large language models in machine translation" (2007), n-gram lookups are batched, here into one row
per document shard and count table partition.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, try_divide, when

from delaylab.llm.arrays import KeyGroups
from delaylab.llm.shards import SHARD_BYTES, Shard, ShardedCorpus, KeyedAggregate
from delaylab.llm.staging import keep
from delaylab.llm.words import Words, byte_strings, hash64, sequence_hashes

_SCORE_SUMS_SCHEMA = (
    "doc_id long, n_words long, n_unknown long, n_backoffs long, log10_score double"
)


def score_documents(
    docs: DataFrame,
    order: int = 3,
    backoff: float = 0.4,
    shard_bytes: int = SHARD_BYTES,
    counted: Column | None = None,
) -> DataFrame:
    """Score each document using n-gram counts from all others, optionally filtered by ``counted``.

    A word's score is its n-gram count divided by the count of that n-gram's context. Each time an
    n-gram is unseen, its first word is dropped and the score is multiplied by ``backoff``.
    Out-of-vocabulary words back off to a count of one. A document's own counts are excluded
    (leave-one-out), since otherwise all of its n-grams would count as seen.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_unknown``, ``n_backoffs``, the
    summed ``log10_score`` and ``perplexity``, which is lower for more typical text.

    Null and empty texts score 0 with a null perplexity, and long texts are not truncated. Ids do
    not affect scoring and may be null; duplicate rows count as separate documents. Other columns
    are ignored, and empty input returns an empty result.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError(
            "The order is at least 1, and the backoff lies above 0 and up to 1"
        )
    weight = lit(1) if counted is None else when(counted, 1).otherwise(0)
    corpus = ShardedCorpus(docs, shard_bytes, [weight.cast("long").alias("weight")])
    # The 0-gram gives the total word count. Orders above 1 run in separate passes so that only one
    # shuffle is held at a time.
    passes = [(0, 1), *[(length,) for length in range(2, order + 1)]]
    counts = [
        keep(_join_ngram_counts(corpus, lengths), "ngram-counts") for lengths in passes
    ]
    scores = corpus.apply(
        partial(_sum_scores, order, backoff), _SCORE_SUMS_SCHEMA, counts
    )
    return scores.withColumn(
        "perplexity", F.pow(10.0, -try_divide("log10_score", "n_words"))
    )


def _ngram_count_table(length: int) -> KeyedAggregate:
    return KeyedAggregate(f"{length}-grams")


def _join_ngram_counts(corpus: ShardedCorpus, lengths: tuple[int, ...]) -> DataFrame:
    def compute_partial_counts(shard: Shard) -> list[np.ndarray]:
        ngrams = _Ngrams(shard)
        return [ngrams.counts_here(length) for length in lengths]

    return corpus.ask(
        [_ngram_count_table(n).topic for n in lengths], compute_partial_counts
    )


class _Ngrams:
    def __init__(self, shard: Shard):
        self._shard = shard
        self.words = Words(shard.texts)
        self.places = self.words.places()
        self.owners = self.words.per_word(np.arange(len(shard.texts)))
        self._weights = self.words.per_word(shard.rows["weight"].to_numpy())
        self._hashes = hash64(byte_strings(self.words.vocabulary))[self.words.codes]

    def exploded(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the last-word index and hash of each n-gram of the given length."""
        end_idx = np.flatnonzero(self.places >= length - 1)
        return end_idx, sequence_hashes(self._hashes, end_idx - length + 1, length)

    def counts_here(self, length: int) -> np.ndarray:
        """Return this shard's partial counts for n-grams of the given length."""
        end_idx, keys = self.exploded(length)
        return _ngram_count_table(length).records(keys, self._weights[end_idx])

    def counts_elsewhere(self, length: int) -> np.ndarray:
        """Return the count of the n-gram ending at each word, excluding its own document."""
        end_idx, keys = self.exploded(length)
        doc_ngrams = KeyGroups(keys + self.owners[end_idx].astype(np.uint64))
        in_doc_counts = doc_ngrams.spread(doc_ngrams.sizes) * self._weights[end_idx]
        counts = np.zeros(len(self.places), np.int64)
        counts[end_idx] = (
            _ngram_count_table(length).totals(self._shard, keys) - in_doc_counts
        )
        return counts


def _sum_scores(order: int, backoff: float, shard: Shard) -> pa.Table:
    ngrams = _Ngrams(shard)
    context_counts = np.maximum(ngrams.counts_elsewhere(0), 1)
    ratios = 1 / context_counts
    matched_order = np.zeros(len(ratios), np.int64)
    for length in range(1, order + 1):
        counts = ngrams.counts_elsewhere(length)
        seen = (counts > 0) & (context_counts > 0)
        ratios[seen], matched_order[seen] = counts[seen] / context_counts[seen], length
        context_counts = np.roll(counts, 1)
    backoffs = np.minimum(ngrams.places + 1, order) - matched_order

    def sum_by_document(values: np.ndarray) -> np.ndarray:
        return np.bincount(ngrams.owners, values, len(shard.texts)).astype(float)

    return pa.table(
        {
            "doc_id": shard.rows["doc_id"],
            "n_words": ngrams.words.counts,
            "n_unknown": sum_by_document(matched_order == 0).astype(np.int64),
            "n_backoffs": sum_by_document(backoffs).astype(np.int64),
            "log10_score": sum_by_document(
                np.log10(ratios) + backoffs * np.log10(backoff)
            ),
        }
    )
