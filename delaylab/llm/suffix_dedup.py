"""Remove long duplicate byte strings using suffix arrays.

A single task cannot sort the suffixes of a whole corpus, so the text is first partitioned to
co-locate all occurrences of a string. The partition keys are minimizers (also called landmarks
here): the smallest hashes among neighbouring n-grams. They depend only on content, so identical
windows have identical minimizers.

1. Count minimizers across the corpus. A window with a unique minimizer cannot be a duplicate.
2. Partition the other windows by their smallest minimizer, merging adjacent windows into segments.
3. Build suffix arrays over each partition's distinct segments, so identical windows are adjacent.

Windows that contain only high-frequency minimizers would cause partition skew. They are counted
individually by 128-bit hash instead, so no duplicates are missed.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from delaylab.llm.arrays import (
    change_mask,
    mask_to_spans,
    pack_binary_rows,
    segment_positions,
    batch_slices,
    rolling_reduce,
    lengths_to_offsets,
    unpack_binary_rows,
    dilate_mask,
)
from delaylab.llm.shards import (
    SHARD_BYTES,
    Shard,
    ShardedCorpus,
    KeyedAggregate,
    RequestType,
    build_records,
)
from delaylab.llm.suffix_array import suffix_array
from delaylab.llm.words import hash128

_LANDMARK_COUNTS = KeyedAggregate("landmarks")
_WINDOW_COUNTS = KeyedAggregate("common windows", wide_keys=True)

# Replaces any high-frequency minimizer and sorts after all other minimizers.
_COMMON_SENTINEL = np.uint64(2**64 - 1)
# The multipliers of the SplitMix64 bit mixer.
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
# Sized so that the working set fits in the CPU cache.
_BLOCK_BYTES = 32 * 1024

_RESULT_SCHEMA = (
    "doc_id long, n_bytes long, n_removed long, "
    "removed_spans array<struct<start: long, end: long>>, kept binary"
)


def remove_repeated_strings(
    docs: DataFrame,
    min_bytes: int = 200,
    common_from: int = 2000,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove all occurrences of every duplicate substring of ``min_bytes`` UTF-8 bytes.

    Occurrences may overlap or be in the same document, but never span documents. Returns one row
    per input row: ``doc_id``, ``n_bytes``, ``n_removed``, ``removed_spans`` (byte offsets), and
    ``kept`` (the remaining bytes, which may be invalid UTF-8 if a span splits a character).
    Minimizers that occur at least ``common_from`` times bypass the suffix arrays, which bounds the
    array size and does not affect the result.

    Null and empty texts have no bytes, and texts are never truncated. Ids are not used for matching
    and may be null, and duplicate rows match each other. Other columns are ignored, and empty input
    produces empty output.
    """
    if min_bytes < 1:
        raise ValueError("A repeated string has at least one byte")
    search = _RepeatSearch(min_bytes, common_from)
    corpus = ShardedCorpus(docs, shard_bytes)
    counts = corpus.ask([_LANDMARK_COUNTS.topic], search.ask_for_landmarks)
    duplicates = corpus.ask(
        [search.segments, _WINDOW_COUNTS.topic], search.ask_for_repeats, [counts]
    )
    return corpus.apply(search.cut, _RESULT_SCHEMA, [counts, duplicates])


class _TextBuffer:
    """A shard's texts concatenated into one byte array. Text ``i`` ends at ``bounds[i + 1]``."""

    def __init__(self, shard: Shard):
        self.bytes = unpack_binary_rows(shard.texts, np.dtype(np.uint8))
        self.bounds = lengths_to_offsets(pc.binary_length(shard.texts).to_numpy())

    def begins_string(self, length: int) -> np.ndarray:
        """Return a mask of the positions that start ``length`` bytes within a single text."""
        sizes = np.diff(self.bounds)
        tail_sizes = np.minimum(sizes, length - 1)
        run_lengths = np.column_stack((sizes - tail_sizes, tail_sizes)).ravel()
        return np.repeat(np.tile([True, False], len(sizes)), run_lengths)


class _CandidateWindows(NamedTuple):
    """A shard's duplicate candidates: segments, and windows with only high-frequency minimizers."""

    segment_starts: np.ndarray
    segment_numbers: np.ndarray
    distinct_segments: np.ndarray
    common_starts: np.ndarray
    common_hashes: np.ndarray


@dataclass(frozen=True)
class _RepeatSearch:
    window: int
    common_from: int

    @property
    def gram(self) -> int:
        """The n-gram length, which is also the number of n-grams each minimizer is chosen from."""
        return 1 << (max(1, self.window // 6).bit_length() - 1)

    @property
    def segments(self) -> RequestType:
        """The request type for segments of up to ``window`` consecutive windows.

        The reply flags which of those windows are duplicates.
        """
        text_field = ("text", np.uint8, (2 * self.window - 1,))
        record_dtype = np.dtype(
            [("key", np.uint64), ("n_windows", np.int32), text_field, ("copied", bool)]
        )
        reply_dtype = np.dtype((bool, (self.window,)))
        return RequestType(
            "segments",
            record_dtype,
            reply_dtype,
            self._find_repeats,
            _deduplicate_segments,
        )

    def ask_for_landmarks(self, shard: Shard) -> list[np.ndarray]:
        bounds, minimizers = self._landmarks(_TextBuffer(shard))
        # An n-gram is the minimizer for at most `gram` positions, so a longer run counts as
        # multiple occurrences.
        return [_LANDMARK_COUNTS.records(minimizers, -(-np.diff(bounds) // self.gram))]

    def ask_for_repeats(self, shard: Shard) -> list[np.ndarray]:
        candidates = self._suspects(shard, _TextBuffer(shard))
        return [
            candidates.distinct_segments,
            _WINDOW_COUNTS.records(candidates.common_hashes),
        ]

    def cut(self, shard: Shard) -> pa.Table:
        text = _TextBuffer(shard)
        candidates = self._suspects(shard, text)
        is_duplicate = np.zeros(len(text.bytes), bool)
        duplicate_masks = shard.received(self.segments.name, self.segments.reply)
        segment_indices, offsets = np.nonzero(
            duplicate_masks[candidates.segment_numbers]
        )
        is_duplicate[candidates.segment_starts[segment_indices] + offsets] = True
        is_duplicate[candidates.common_starts] = (
            _WINDOW_COUNTS.totals(shard, candidates.common_hashes) > 1
        )

        is_removed = dilate_mask(is_duplicate, after=self.window - 1)
        spans, n_removed = mask_to_spans(is_removed, text.bounds)
        n_bytes = np.diff(text.bounds)
        return pa.table(
            {
                "doc_id": shard.rows["doc_id"],
                "n_bytes": n_bytes,
                "n_removed": n_removed,
                "removed_spans": spans,
                "kept": pack_binary_rows(
                    text.bytes[~is_removed], lengths_to_offsets(n_bytes - n_removed)
                ),
            }
        )

    def _landmarks(self, text: _TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        """Return run-length encoded minimizers: the run boundaries and each run's minimizer."""
        overlap = 2 * self.gram - 2
        n_positions = max(0, len(text.bytes) - overlap)
        starts, minimizers = [], [np.empty(0, np.uint64)]
        for block_start in range(0, n_positions, _BLOCK_BYTES):
            hashes = _ngram_hashes(
                text.bytes[block_start : block_start + _BLOCK_BYTES + overlap],
                self.gram,
            )
            min_hashes = rolling_reduce(np.minimum, hashes, self.gram)
            is_run_start = change_mask(min_hashes)
            starts.append(block_start + np.flatnonzero(is_run_start))
            minimizers.append(min_hashes[is_run_start])
        merged = np.concatenate(minimizers)
        is_run_start = change_mask(merged)
        bounds = np.concatenate((*starts, [n_positions]))[np.append(is_run_start, True)]
        # Minima are biased towards small values, so rehash them to spread evenly across partitions.
        return bounds, _mix_bits(merged[is_run_start]) | np.uint64(1)

    def _routes(self, shard: Shard, text: _TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        """Return each candidate window's start and partition key (smallest uncommon minimizer)."""
        bounds, minimizers = self._landmarks(text)
        counts = _LANDMARK_COUNTS.totals(shard, minimizers)
        run_keys = np.where(counts >= self.common_from, _COMMON_SENTINEL, minimizers)
        width = self.window - 2 * self.gram + 2
        all_shared = rolling_reduce(
            np.logical_and, np.repeat(counts > 1, np.diff(bounds)), width
        )
        is_candidate = all_shared & text.begins_string(self.window)[: len(all_shared)]
        starts = np.flatnonzero(is_candidate)
        positions = np.flatnonzero(
            dilate_mask(np.pad(is_candidate, (0, width - 1)), after=width - 1)
        )
        run_indices = np.searchsorted(bounds, positions, side="right") - 1
        return (
            starts,
            rolling_reduce(np.minimum, run_keys[run_indices], width)[
                np.searchsorted(positions, starts)
            ],
        )

    def _suspects(self, shard: Shard, text: _TextBuffer) -> _CandidateWindows:
        starts, partition_keys = self._routes(shard, text)
        is_common = partition_keys == _COMMON_SENTINEL
        common_starts = starts[is_common]
        starts = starts[~is_common]
        partition_keys = partition_keys[~is_common]
        view = memoryview(text.bytes)
        common_hashes = hash128(
            view[start : start + self.window] for start in common_starts
        )

        run_starts = np.flatnonzero(
            change_mask(partition_keys) | change_mask(starts - np.arange(len(starts)))
        )
        run_positions = segment_positions(np.diff(run_starts, append=len(starts)))
        first_windows = np.flatnonzero(run_positions % self.window == 0)
        n_windows = np.diff(first_windows, append=len(starts))
        max_length = 2 * self.window - 1
        texts = sliding_window_view(np.pad(text.bytes, (0, max_length)), max_length)[
            starts[first_windows]
        ]
        segments = build_records(
            self.segments.record,
            key=partition_keys[first_windows],
            n_windows=n_windows,
            text=texts * self._is_filled(n_windows),
            copied=np.zeros(len(first_windows), bool),
        )
        distinct, inverse_indices = _deduplicate_segments(segments)
        return _CandidateWindows(
            starts[first_windows],
            inverse_indices,
            distinct,
            common_starts,
            common_hashes,
        )

    def _is_filled(self, n_windows: np.ndarray) -> np.ndarray:
        """Return a mask of the non-padding bytes in each segment's text field."""
        return np.arange(2 * self.window - 1) < n_windows[:, None] + self.window - 1

    def _find_repeats(self, records: np.ndarray) -> np.ndarray:
        segments, inverse_indices = _deduplicate_segments(records)
        is_window = np.arange(self.window) < segments["n_windows"][:, None]
        is_duplicate = is_window & segments["copied"][:, None]

        # Only segments with the same minimizer can share a window. Skip a segment if it is the only
        # one for its key and is already marked as a duplicate.
        is_group_start = change_mask(segments["key"])
        is_singleton = is_group_start & np.append(is_group_start[1:], True)
        unresolved = np.flatnonzero(~(is_singleton & segments["copied"]))
        bounds = np.append(np.flatnonzero(is_group_start[unresolved]), len(unresolved))
        for group_slice in batch_slices(np.diff(bounds) * self.window, _BLOCK_BYTES):
            batch_indices = unresolved[
                bounds[group_slice.start] : bounds[group_slice.stop]
            ]
            is_duplicate[batch_indices] |= self._adjacent_in_suffix_array(
                segments[batch_indices]
            )
        return is_duplicate[inverse_indices]

    def _adjacent_in_suffix_array(self, segments: np.ndarray) -> np.ndarray:
        """Flag the windows of each segment that equal an adjacent window in suffix array order."""
        is_filled = self._is_filled(segments["n_windows"])
        text = segments["text"][is_filled]
        segment_indices, offsets = np.nonzero(is_filled)
        order = suffix_array(text)
        order = order[(offsets < segments["n_windows"][segment_indices])[order]]
        windows = sliding_window_view(text, self.window)
        is_duplicate = np.zeros((len(segments), self.window), bool)
        for block_start in range(0, len(order), _BLOCK_BYTES):
            starts = order[block_start : block_start + _BLOCK_BYTES + 1]
            is_equal = (windows[starts[:-1]] == windows[starts[1:]]).all(axis=1)
            for duplicate_starts in (starts[:-1][is_equal], starts[1:][is_equal]):
                is_duplicate[
                    segment_indices[duplicate_starts], offsets[duplicate_starts]
                ] = True
        return is_duplicate


def _deduplicate_segments(segments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct segments sorted by key, and each input segment's index into them.

    Segments that occur more than once are marked as ``copied``.
    """
    sort_dtype = np.dtype(
        [("key", ">u8"), ("n_windows", np.int32), ("text", segments.dtype["text"])]
    )
    sort_keys = build_records(
        sort_dtype, **{name: segments[name] for name in sort_dtype.names}
    )
    unique_result = np.unique_all(sort_keys.view(f"V{sort_dtype.itemsize}"))
    distinct = segments[unique_result.indices]
    distinct["copied"] |= unique_result.counts > 1
    return distinct, unique_result.inverse_indices


def _ngram_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash the n-gram of ``length`` bytes at each position. ``length`` must be a power of two."""
    hashed_length = min(length, 8)
    ngrams = np.ndarray(
        len(data) - hashed_length + 1, f"<u{hashed_length}", data, strides=1
    )
    hashes = _mix_bits(ngrams.astype(np.uint64))
    while hashed_length < length:
        hashes = _mix_bits(hashes[:-hashed_length]) + hashes[hashed_length:]
        hashed_length *= 2
    return hashes


def _mix_bits(values: np.ndarray) -> np.ndarray:
    mixed = values * _HASH_MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(32)
    mixed *= _HASH_MULTIPLIERS[1]
    return mixed
