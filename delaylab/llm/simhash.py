"""Near-duplicate documents by SimHash, searched with multi-index hashing.

Fingerprints are cut into segments, each of which keys a table. Two fingerprints within a few bits
of each other are closer still in one of their segments, so it is enough to look up a small Hamming
ball around each segment and to check the full distance of what is found. See Norouzi, Punjani and
Fleet, "Fast search in Hamming space with multi-index hashing" (2012).
"""

from collections.abc import Iterator, Sequence
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    coalesce,
    col,
    explode,
    get,
    inline,
    lit,
    struct,
)

from delaylab.llm.arrays import segment_positions, batch_slices
from delaylab.llm.components import connected_components, shared_id_edges
from delaylab.llm.staging import keep, staging
from delaylab.llm.words import Words, byte_strings

SEED = 42
FINGERPRINT_BITS = 64

_TEXT_BYTES_PER_BATCH = 1024 * 1024
_SHINGLES_PER_BATCH = 200_000


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    segments: int = 2,
    bucket_limit: int = 10_000,
) -> DataFrame:
    """Group documents by chains of fingerprints that differ in at most ``max_distance`` bits.

    Returns a row per input row: ``doc_id``, its ``fingerprint`` and the smallest id in its group as
    ``component_id``. Equal fingerprints are merged first, so copies are never paired. ``segments``
    and ``bucket_limit`` only shape the search; see :func:`hamming_links`.

    Null and empty texts have the fingerprint 0, and texts of any length are read whole. Rows with
    the same id are one document. A row with a null id links nothing: it joins the documents of its
    fingerprint, and without any its component is null. Other columns are ignored, and an empty
    table gives an empty result.
    """
    doc_id = col("doc_id").cast("long").alias("doc_id")
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    prints = keep(docs.select(doc_id, fingerprint), "fingerprints")
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).dropna()
    with staging(docs.sparkSession, "simhash") as stage:
        distinct = stage(firsts)
        close = find_hamming_pairs(distinct, max_distance, segments, bucket_limit)
        links = close.union(shared_id_edges(prints, distinct, stage))
        joined = distinct.join(connected_components(links), "node", "left")
        component = coalesce("component_id", "node").alias("component_id")
        groups = keep(joined.select("fingerprint", component), "simhash-groups")
    return prints.join(groups, "fingerprint", "left").select("doc_id", *groups.columns)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the document with the smallest id of each group, with all of its columns.

    Rows with the same id stay or go together, and rows with a null id stay.
    """
    groups = simhash_groups(docs, shingle_words, max_distance)
    # As a table its size is known, so the texts are shuffled only if it is too large to broadcast.
    later = keep(
        groups.filter(col("doc_id") != col("component_id")).select("doc_id"), "copies"
    )
    return docs.join(later, docs["doc_id"] == later["doc_id"], "left_anti")


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """A text's fingerprint, as a signed long.

    A bit is set if over half the XXH64 hashes of the text's shingles have it, repeats included.
    Shingles are consecutive words with A to Z in lower case, and a shorter text is one shingle.
    """
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word")

    @arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        filled = texts.fill_null("")
        result = np.zeros(len(filled), np.int64)
        for part in batch_slices(
            pc.binary_length(filled).to_numpy(), _TEXT_BYTES_PER_BATCH
        ):
            lowered = pc.ascii_lower(filled[part].cast(pa.string()))
            result[part] = _compute_fingerprints(Words(lowered), shingle_words)
        return pa.array(result)

    return fingerprints(text)


def find_hamming_pairs(
    prints: DataFrame, max_distance: int, segments: int = 2, bucket_limit: int = 10_000
) -> DataFrame:
    """Pairs of ``node`` whose distinct ``fingerprint`` differs in at most ``max_distance`` bits.

    A probe is compared with at most ``bucket_limit`` entries. In a fuller bucket it enumerates the
    changes that are left for the other segments, and looks up whole fingerprints. A pair can be
    found through several segments.
    """
    if not (max_distance >= 0 and 1 <= segments <= FINGERPRINT_BITS):
        raise ValueError(
            f"The distance cannot be negative, and there are 1 to {FINGERPRINT_BITS} segments"
        )
    index = _MultiIndex(max_distance, segments)
    key = ["segment", "bucket"]
    others = prints.select(
        col("fingerprint").alias("other"), col("node").alias("partner")
    )
    entries = others.select("*", inline(index.buckets(col("other"))))
    # Of two fingerprints, only the one with the larger segment needs to look for the other.
    probes = prints.select("*", inline(index.probes(col("fingerprint")))).filter(
        col("bucket") <= col("bucket").bitwiseXOR(col("flips"))
    )
    full = entries.groupBy(key).count().filter(col("count") > bucket_limit).select(key)

    def verified(candidates: DataFrame) -> DataFrame:
        distance = bit_count(col("fingerprint").bitwiseXOR(col("other")))
        once = (col("flips") != 0) | (col("other") < col("fingerprint"))
        return candidates.filter(once & (distance <= max_distance)).select(
            "node", "partner"
        )

    if full.isEmpty():
        return verified(probes.join(entries, key))
    fetched = probes.join(full, key, "left_anti").join(
        entries.join(full, key, "left_anti"), key
    )
    guesses = probes.join(full, key, "left_semi").withColumn(
        "rest", explode(index.other_flips())
    )
    whole = col("fingerprint").bitwiseXOR(col("flips")).bitwiseXOR(col("rest"))
    enumerated = guesses.withColumn("other", whole).join(others, "other")
    return verified(fetched).unionByName(verified(enumerated))


class _MultiIndex:
    """The segments that have to be searched, each with its bits and the radius of its ball.

    If every segment differed by more than its radius, the total would exceed the distance.
    """

    def __init__(self, max_distance: int, segments: int):
        radius, wider = divmod(max_distance, segments)
        self._max_distance = max_distance
        self._segments = [
            (
                range(
                    n * FINGERPRINT_BITS // segments,
                    (n + 1) * FINGERPRINT_BITS // segments,
                ),
                radius - (n > wider),
            )
            for n in range(min(segments, max_distance + 1))
        ]

    def buckets(self, fingerprint: Column) -> Column:
        return array(
            *[struct(*self._key(fingerprint, n, 0)) for n in range(len(self._segments))]
        )

    def probes(self, fingerprint: Column) -> Column:
        return array(
            *[
                struct(
                    *self._key(fingerprint, n, flips),
                    _long_literal(flips).alias("flips"),
                )
                for n, (bits, radius) in enumerate(self._segments)
                for flips in _hamming_ball_masks(bits, radius)
            ]
        )

    def other_flips(self) -> Column:
        """For a probe, every change outside its segment that stays within the distance."""
        balls = [
            _hamming_ball_masks(
                [bit for bit in range(FINGERPRINT_BITS) if bit not in bits],
                self._max_distance,
            )
            for bits, _ in self._segments
        ]
        arrays = [lit(np.fromiter(ball, np.uint64).view(np.int64)) for ball in balls]
        left = self._max_distance - bit_count("flips")
        return F.filter(
            get(array(*arrays), "segment"), lambda rest: bit_count(rest) <= left
        )

    def _key(
        self, fingerprint: Column, segment: int, flips: int
    ) -> tuple[Column, Column]:
        mask = sum(1 << bit for bit in self._segments[segment][0])
        bucket = fingerprint.bitwiseAND(_long_literal(mask)).bitwiseXOR(
            _long_literal(flips)
        )
        return lit(segment).alias("segment"), bucket.alias("bucket")


def _hamming_ball_masks(bits: Sequence[int], radius: int) -> Iterator[int]:
    """The masks that flip at most ``radius`` of these bits."""
    for n_flips in range(radius + 1):
        for chosen in combinations(bits, n_flips):
            yield sum(1 << bit for bit in chosen)


def _long_literal(bits: int) -> Column:
    return lit(int(np.uint64(bits).view(np.int64))).cast("long")


def _compute_fingerprints(words: Words, shingle_words: int) -> np.ndarray:
    n_texts = len(words.counts)
    n_shingles = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    owners = np.repeat(np.arange(n_texts), n_shingles)
    starts = words.bounds[owners] + segment_positions(n_shingles)
    votes = np.zeros((n_texts, FINGERPRINT_BITS))
    for first in range(0, len(starts), _SHINGLES_PER_BATCH):
        part = slice(first, first + _SHINGLES_PER_BATCH)
        shingles = _build_shingles(
            words, starts[part], words.bounds[owners[part] + 1], shingle_words
        )
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
        votes += _count_set_bits(hashes, owners[part], n_texts)
    majority = 2 * votes > n_shingles[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


def _build_shingles(
    words: Words, starts: np.ndarray, limits: np.ndarray, length: int
) -> np.ndarray:
    columns = [
        words.vocabulary.take(
            pa.array(words.codes.take(at, mode="clip"), mask=at >= limits)
        )
        for at in (starts + place for place in range(length))
    ]
    return byte_strings(
        pc.binary_join_element_wise(*columns, " ", null_handling="skip")
    )


def _count_set_bits(hashes: np.ndarray, owners: np.ndarray, n_texts: int) -> np.ndarray:
    """How many of each text's hashes have each bit set, from a histogram of each of their bytes."""
    bits_of_byte = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
    histograms = (
        np.bincount(owners * 256 + column, minlength=n_texts * 256).reshape(
            n_texts, 256
        )
        for column in hashes.view(np.uint8).reshape(-1, 8).T
    )
    return np.hstack([histogram @ bits_of_byte for histogram in histograms])
