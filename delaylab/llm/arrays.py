"""NumPy and Arrow utilities shared by several operators."""

from collections.abc import Iterator
from itertools import pairwise
from math import prod

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Return the concatenation of ``range(length)`` for each segment length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def change_mask(values: np.ndarray) -> np.ndarray:
    """Flag each value that differs from the previous one. The first value is always flagged."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of the maximal runs of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def rolling_reduce(ufunc: np.ufunc, values: np.ndarray, window_size: int) -> np.ndarray:
    """Reduce each sliding window with an idempotent ``ufunc``, such as minimum or maximum."""
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = ufunc(values[:-step], values[step:])
        covered += step
    return values


def dilate_mask(mask: np.ndarray, before: int = 0, after: int = 0) -> np.ndarray:
    """Extend each true value ``before`` positions backward and ``after`` positions forward."""
    return rolling_reduce(
        np.logical_or, np.pad(mask, (after, before)), before + after + 1
    )


def batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive batches whose size exceeds ``limit`` by at most one item."""
    starts = np.flatnonzero(
        change_mask(lengths_to_offsets(sizes)[:-1] // limit)
    ).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))


def to_list_array(values: pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array whose row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row."""
    return to_list_array(
        pa.array(matrix.ravel()), np.arange(len(matrix) + 1) * matrix.shape[1]
    )


def pack_binary_rows(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack the bytes of each ``values[offsets[i]:offsets[i + 1]]`` into a binary row."""
    item_bytes = values.itemsize * prod(values.shape[1:])
    byte_offsets = pa.array(offsets * item_bytes, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values).reshape(-1).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


def unpack_binary_rows(rows: pa.Array, dtype: np.dtype) -> np.ndarray:
    """Concatenate binary rows and interpret the bytes as a flat array of ``dtype``."""
    joined = pc.binary_join(
        to_list_array(rows.cast(pa.binary()), np.array([0, len(rows)])), b""
    )
    return np.frombuffer(joined[0].as_buffer(), dtype)


def mask_to_spans(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[pa.ListArray, np.ndarray]:
    """Return each segment's true runs as ``start``/``end`` spans, and their total length."""
    boundaries = np.unique(np.concatenate((*find_true_runs(mask), offsets)))
    is_marked = mask[boundaries[:-1]]
    starts = boundaries[:-1][is_marked]
    ends = boundaries[1:][is_marked]
    span_offsets = np.searchsorted(starts, offsets)
    origins = np.repeat(offsets[:-1], np.diff(span_offsets))
    spans = pa.StructArray.from_arrays(
        [starts - origins, ends - origins], ["start", "end"]
    )
    return to_list_array(spans, span_offsets), np.diff(
        lengths_to_offsets(ends - starts)[span_offsets]
    )


class KeyGroups:
    """Sort-based grouping by key, in ascending order. A key is a scalar or a row of values."""

    def __init__(self, keys: np.ndarray):
        columns = np.atleast_2d(keys.T)
        self._order = np.argsort(columns[0])
        change_masks = [change_mask(column[self._order]) for column in columns]
        # Keys are mostly hashes, so sorting by the first column is almost always sufficient.
        if any((mask & ~change_masks[0]).any() for mask in change_masks[1:]):
            self._order = np.lexsort(columns[::-1])
            change_masks = [change_mask(column[self._order]) for column in columns]
        self._starts = np.flatnonzero(np.logical_or.reduce(change_masks))
        self.sizes = np.diff(self._starts, append=len(keys))

    @property
    def examples(self) -> np.ndarray:
        """The index of one representative row per group."""
        return self._order[self._starts]

    def numbers(self) -> np.ndarray:
        """Return the group index of each row."""
        return self.spread(np.arange(len(self.sizes)))

    def reduce(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Aggregate per-row values into one value per group."""
        return ufunc.reduceat(values[self._order], self._starts)

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Broadcast each group's value back to its rows."""
        result = np.empty((len(self._order), *values.shape[1:]), values.dtype)
        result[self._order] = np.repeat(values, self.sizes, axis=0)
        return result
