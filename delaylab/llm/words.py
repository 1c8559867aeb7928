"""Utilities for splitting text into words on ASCII whitespace and hashing them."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count

from delaylab.llm.arrays import to_list_array, segment_positions, lengths_to_offsets

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str) -> Column:
    """Return the number of words in a text, or 0 if it is null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def byte_strings(texts: pa.Array) -> np.ndarray:
    """Return the UTF-8 bytes of each text."""
    return texts.cast(pa.binary()).to_numpy(zero_copy_only=False)


def hash64(values: Iterable[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each value, for use in filters and statistics."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64)


def hash128(values: Iterable[bytes]) -> np.ndarray:
    """Return 128-bit hashes as two uint64 columns. Collisions are negligible at any corpus size."""
    digests = np.fromiter(map(xxhash.xxh3_128_digest, values), "S16")
    return digests.view(np.uint64).reshape(-1, 2)


def sequence_hashes(hashes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hash the n-gram of ``length`` words at each start position, keeping the input hash width."""
    multipliers = hash64(
        b"place %d" % position for position in range(length)
    ) | np.uint64(1)
    ngram_hashes = np.zeros((len(starts), *hashes.shape[1:]), np.uint64)
    for position, multiplier in enumerate(multipliers):
        ngram_hashes += hashes[position:].take(starts, axis=0) * multiplier
    return ngram_hashes


class Words:
    """The flattened, dictionary-encoded words of a batch of texts.

    ``codes`` index the distinct words in ``vocabulary``. The codes of text ``i`` are
    ``codes[bounds[i]:bounds[i + 1]]``.
    """

    def __init__(self, texts: pa.Array):
        trimmed = pc.ascii_trim_whitespace(texts)
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = word_lists.flatten().dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.codes = encoded.indices.to_numpy()
        self.counts = (
            word_lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)
        )
        self.bounds = lengths_to_offsets(self.counts)

    def per_word(self, values: np.ndarray) -> np.ndarray:
        """Repeat each text's value for all of its words."""
        return np.repeat(values, self.counts)

    def places(self) -> np.ndarray:
        """Return each word's zero-based position within its text."""
        return segment_positions(self.counts)

    def begins_sequence(self, length: int) -> np.ndarray:
        """Return a mask of the positions that start ``length`` words within a single text."""
        return self.places() + length <= self.per_word(self.counts)

    def joined(self, mask: np.ndarray) -> pa.Array:
        """Join the words selected by ``mask`` with single spaces, giving one string per text."""
        words = self.vocabulary.take(self.codes[mask])
        return pc.binary_join(
            to_list_array(words, lengths_to_offsets(mask)[self.bounds]), " "
        )
