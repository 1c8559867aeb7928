"""Candidate filters for an exact Jaccard similarity join on the token sets of one task's lines.

See Xiao et al., "Efficient similarity joins for near duplicate detection" (2008), and for the
bitmaps Sandes et al., "Bitmap filter: speeding up exact set similarity joins" (2020).
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import lru_cache

import numpy as np
import pyarrow as pa

from delaylab.llm.arrays import (
    change_mask,
    segment_positions,
    batch_slices,
    lengths_to_offsets,
)
from delaylab.llm.words import Words, byte_strings, hash64

BITMAP_WORDS = 2

_PAIRS_PER_BATCH = 100_000
_SETS_PER_BATCH = 2048
# A prime larger than any candidate range, so its multiples cover the range in a scattered order.
_STRIDE = 2**31 - 1
_LOW_32_MASK = 2**32 - 1


class TokenSets:
    """The distinct tokens of each line, as a flat ``codes`` array with offsets in ``bounds``."""

    def __init__(self, lines: pa.Array):
        words = Words(lines)
        pairs = np.sort(words.per_word(np.arange(len(lines)) << 32) | words.codes)
        pairs = pairs[change_mask(pairs)]
        self.owners = pairs >> 32
        self.codes = pairs & _LOW_32_MASK
        self.sizes = np.bincount(self.owners, minlength=len(lines))
        self.bounds = lengths_to_offsets(self.sizes)
        self.token_hashes = hash64(byte_strings(words.vocabulary))

    def bitmaps(self) -> np.ndarray:
        """Return an XOR bitmap signature for each set.

        Each token flips one bit, so two sets differ in at least as many tokens as bits.
        """
        n_bits = 64 * BITMAP_WORDS
        bits = (self.token_hashes % np.uint64(n_bits)).astype(np.int64)[self.codes]
        flip_counts = np.bincount(
            self.owners * n_bits + bits, minlength=len(self.sizes) * n_bits
        )
        return (
            np.packbits(flip_counts.astype(np.uint8) & 1)
            .view(np.uint64)
            .reshape(-1, BITMAP_WORDS)
        )

    def rarest_first(self, frequencies: np.ndarray) -> np.ndarray:
        """Return ``codes`` with each line's tokens in global order: by frequency, then by hash."""
        order = np.lexsort((self.token_hashes, frequencies))
        ranks = np.empty_like(order)
        ranks[order] = np.arange(len(ranks))
        return order[np.sort(self.owners << 32 | ranks[self.codes]) & _LOW_32_MASK]

    def overlap_counter(self) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """Return a function that counts the tokens shared by each pair of lines."""

        @lru_cache(_SETS_PER_BATCH)
        def get_tokens(line: int) -> frozenset[int]:
            return frozenset(
                self.codes[self.bounds[line] : self.bounds[line + 1]].tolist()
            )

        def count_overlaps(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            pairs = zip(left.tolist(), right.tolist(), strict=True)
            return np.fromiter(
                (len(get_tokens(a) & get_tokens(b)) for a, b in pairs), np.int64
            )

        return count_overlaps


@dataclass(frozen=True)
class JaccardThreshold:
    """Filter bounds for a Jaccard similarity of at least ``threshold``, in integer arithmetic."""

    threshold: Fraction

    def smallest_partner(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum size of a matching set (the length filter)."""
        return -(-sizes * self.threshold.numerator // self.threshold.denominator)

    def largest_partner(self, sizes: np.ndarray, max_overlap: np.ndarray) -> np.ndarray:
        """Return the maximum size of a matching set that shares at most ``max_overlap`` tokens."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return max_overlap * (numerator + denominator) // numerator - sizes

    def prefix_length(self, sizes: np.ndarray) -> np.ndarray:
        """Return the prefix length in which matching sets must share a token (the prefix filter)."""
        return sizes - self.smallest_partner(sizes) + 1

    def needed_overlap(self, summed_sizes: np.ndarray) -> np.ndarray:
        """Return the minimum number of tokens that two sets must share to match."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return -(-summed_sizes * numerator // (numerator + denominator))

    def have_partner(
        self,
        posting_keys: np.ndarray,
        sizes: np.ndarray,
        max_overlap: np.ndarray,
        bitmaps: np.ndarray,
        seekers: np.ndarray,
        verify: (
            Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray] | None
        ) = None,
    ) -> np.ndarray:
        """Return a mask of the probes for which another entry in their posting list passes all filters.

        ``seekers`` marks the entries to use as probes. Each entry represents a set with
        ``max_overlap`` tokens remaining from its position onward. If given, ``verify`` receives the
        candidate pairs and their minimum overlap and makes the final match decision. A probe stops
        at its first match, which avoids all-pairs comparison within a cluster of near-duplicates.
        """
        sort_keys = np.unique(posting_keys, return_inverse=True)[1] << 32 | sizes
        order = np.argsort(sort_keys)
        sort_keys, sizes, max_overlap = (
            sort_keys[order],
            sizes[order],
            max_overlap[order],
        )
        bitmap_words = [np.ascontiguousarray(word) for word in bitmaps[order].T]
        max_sizes = np.minimum(self.largest_partner(sizes, max_overlap), _LOW_32_MASK)
        starts = np.searchsorted(
            sort_keys, sort_keys - sizes + self.smallest_partner(sizes)
        )
        n_candidates = (
            np.searchsorted(sort_keys, sort_keys - sizes + max_sizes, side="right")
            - starts
        )

        def find_matched_probes(
            probes: np.ndarray, candidates: np.ndarray
        ) -> np.ndarray:
            summed_sizes = sizes[probes] + sizes[candidates]
            min_overlap = self.needed_overlap(summed_sizes)
            distances = sum(
                np.bitwise_count(word[probes] ^ word[candidates])
                for word in bitmap_words
            )
            is_eligible = (probes != candidates) & (
                max_overlap[candidates] >= min_overlap
            )
            is_eligible &= distances <= summed_sizes - 2 * min_overlap
            probes, candidates, min_overlap = (
                probes[is_eligible],
                candidates[is_eligible],
                min_overlap[is_eligible],
            )
            return (
                probes
                if verify is None
                else probes[verify(order[probes], order[candidates], min_overlap)]
            )

        has_match = np.zeros(len(order), bool)
        active = np.flatnonzero(seekers[order] & (n_candidates > 0))
        n_checked = 0
        step = 1
        while len(active):
            n_pairs = np.minimum(n_candidates[active] - n_checked, step)
            for batch in batch_slices(n_pairs, _PAIRS_PER_BATCH):
                probes = np.repeat(active[batch], n_pairs[batch])
                attempt = n_checked + segment_positions(n_pairs[batch])
                has_match[
                    find_matched_probes(
                        probes,
                        starts[probes] + attempt * _STRIDE % n_candidates[probes],
                    )
                ] = True
            n_checked, step = n_checked + step, 2 * step
            active = active[~has_match[active] & (n_candidates[active] > n_checked)]
        result = np.empty_like(has_match)
        result[order] = has_match
        return result
