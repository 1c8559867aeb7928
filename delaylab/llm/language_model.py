"""A naive Bayes language classifier over hashed UTF-8 byte trigrams."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    desc,
    get,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from delaylab.llm.arrays import (
    change_mask,
    batch_slices,
    lengths_to_offsets,
    unpack_binary_rows,
)

FEATURE_BITS = 16

_N_FEATURES = 1 << FEATURE_BITS
# Probability mass distributed uniformly, so unseen trigrams have a non-zero probability.
_SMOOTHING_WEIGHT = 0.01
# Each letter appears in three trigrams, which naive Bayes would treat as independent evidence.
_TRIGRAM_OVERLAP = 3
# 2**32 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_BYTES_PER_BATCH = 128 * 1024
_SPACE = ord(" ")
# Lowercase ASCII letters, map other ASCII characters to spaces, and keep non-ASCII bytes unchanged.
_CASE_FOLD_TABLE = np.array(
    [
        (
            byte
            if byte > 127
            else ord(chr(byte).lower()) if chr(byte).isalpha() else _SPACE
        )
        for byte in range(256)
    ],
    np.uint32,
)


@dataclass(frozen=True)
class LanguageModel:
    """Trigram log probabilities for each language in ``languages``."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a text-by-language log-likelihood matrix and the trigram count of each text.

        An extra final column represents unknown languages, using a uniform trigram distribution.
        """
        scores = np.zeros((len(texts), len(self.languages) + 1))
        n_trigrams = np.zeros(len(texts), np.int64)
        for text_idx, features in _iter_trigrams(texts):
            starts = np.flatnonzero(change_mask(text_idx))
            n_trigrams[text_idx[starts]] += np.diff(starts, append=len(text_idx))
            for col, log_probs in enumerate(self.log_probabilities):
                scores[text_idx[starts], col] += np.add.reduceat(
                    log_probs.take(features), starts
                )
        scores[:, -1] = -np.log(_N_FEATURES) * n_trigrams
        return scores / _TRIGRAM_OVERLAP, n_trigrams


def fit_language_model(
    docs: DataFrame, samples_per_language: int = 2000, max_languages: int = 200
) -> LanguageModel:
    """Fit a model on ``text`` for the ``max_languages`` most frequent values of ``lang``.

    Each language is trained on at most ``samples_per_language`` full texts, sampled by hash. Rows
    with a null language are ignored. If no rows remain, the model has no languages.
    """
    labelled = docs.filter(F.col("lang").isNotNull())
    ranked_languages = labelled.groupBy("lang").count().orderBy(desc("count"), "lang")
    doc_counts = dict(sorted(ranked_languages.take(max_languages)))
    counts = np.zeros((len(doc_counts), _N_FEATURES))
    if doc_counts:
        sample = _sample_by_language(labelled, doc_counts, samples_per_language)
        partial_counts = sample.mapInArrow(_count_trigrams, "cell long, n long")
        cell_counts = (
            partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
        )
        counts.flat[cell_counts["cell"].to_numpy()] = cell_counts["n"].to_numpy()
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    smoothed = (1 - _SMOOTHING_WEIGHT) * frequencies + _SMOOTHING_WEIGHT / _N_FEATURES
    return LanguageModel(tuple(doc_counts), np.log(smoothed))


def _sample_by_language(
    docs: DataFrame, doc_counts: Mapping[str, int], size: int
) -> DataFrame:
    """Sample one text and its language index from each of a language's first ``size`` buckets.

    Rows are hashed into buckets of about two, which keeps the shuffle small and avoids skew.
    """
    lang_idx = (array_position(lit(list(doc_counts)), F.col("lang")) - 1).cast("int")
    n_buckets = get(lit([max(size, n // 2) for n in doc_counts.values()]), lang_idx)
    bucket = pmod(xxhash64("doc_id", "text"), n_buckets).alias("lot")
    sampled = docs.select(lang_idx.alias("language"), bucket, "text").filter(
        F.col("lot") < size
    )
    rank = row_number().over(
        Window.partitionBy("language", "lot").orderBy(xxhash64("text"))
    )
    return (
        sampled.withColumn("place", rank)
        .filter(F.col("place") == 1)
        .select("language", "text")
    )


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang_idx in pc.unique(batch["language"]).to_pylist():
            counts = np.zeros(_N_FEATURES, np.int64)
            texts = batch["text"].filter(pc.equal(batch["language"], lang_idx))
            for _, features in _iter_trigrams(texts):
                counts += np.bincount(features, minlength=_N_FEATURES)
            seen = np.flatnonzero(counts)
            yield pa.record_batch(
                {"cell": lang_idx * _N_FEATURES + seen, "n": counts[seen]}
            )


def _iter_trigrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of text indices and hashed features for trigrams centred on letter bytes."""
    for chunk in batch_slices(
        pc.binary_length(texts).fill_null(0).to_numpy(), 8 * _BYTES_PER_BATCH
    ):
        for text_idx, features in _iter_batch_trigrams(
            texts[chunk].fill_null("").cast(pa.string())
        ):
            yield text_idx + chunk.start, features


def _iter_batch_trigrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    padded = pc.binary_join_element_wise(" ", texts, " ", "")
    data = unpack_binary_rows(padded, np.dtype(np.uint8))
    offsets = lengths_to_offsets(pc.binary_length(padded).to_numpy())
    for start in range(0, len(data) - 2, _BYTES_PER_BATCH):
        normalized = _CASE_FOLD_TABLE.take(data[start : start + _BYTES_PER_BATCH + 2])
        middle_bytes = normalized[1:-1]
        trigram_codes = normalized[:-2] << 16 | middle_bytes << 8 | normalized[2:]
        lengths = np.diff(np.clip(offsets - (start + 1), 0, len(middle_bytes)))
        text_idx = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
        is_letter = middle_bytes != _SPACE
        features = (trigram_codes[is_letter] * _HASH_MULTIPLIER) >> (32 - FEATURE_BITS)
        yield text_idx[is_letter], features.astype(np.intp)
