"""Ragged arrays backed by one flat NumPy array, for vectorized processing of batches of texts."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


class Ragged:
    """A ragged array whose sequence ``i`` is ``values[offsets[i]:offsets[i + 1]]``.

    The sequences cover all of ``values``.
    """

    def __init__(self, values: np.ndarray, offsets: np.ndarray):
        self.values = values
        self.offsets = offsets

    @classmethod
    def of_bytes(cls, strings: pa.Array) -> Ragged:
        """Return the bytes of an Arrow string or binary array, which must not contain nulls."""
        strings = strings.cast(pa.large_binary())
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    @classmethod
    def unpack(cls, packed: pa.Array, dtype: type) -> Ragged:
        """Deserialize numeric sequences that were serialized by :meth:`pack`."""
        data = cls.of_bytes(packed)
        return cls(data.values.view(dtype), data.offsets // np.dtype(dtype).itemsize)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the sequence that each value belongs to."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def sums(self, addends: np.ndarray, dtype: type = np.int64) -> np.ndarray:
        """Sum ``addends`` per sequence. It must have one element or row for each value."""
        totals = np.zeros((len(self), *addends.shape[1:]), dtype)
        non_empty = np.flatnonzero(self.lengths)
        totals[non_empty] = np.add.reduceat(
            addends, self.offsets[non_empty], dtype=dtype
        )
        return totals

    def keep(self, mask: np.ndarray) -> Ragged:
        """Filter each sequence to the values where ``mask`` is true."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def take(self, rows: np.ndarray) -> Ragged:
        """Return the sequences at the given row indices."""
        indices = ragged_arange(self.offsets[rows], self.lengths[rows])
        return Ragged(self.values[indices.values], indices.offsets)

    def sorted(self) -> Ragged:
        """Return a copy with each sequence sorted in ascending order."""
        result = Ragged(self.values.copy(), self.offsets)
        for sequence in result:
            sequence.sort()
        return result

    def run_starts(self) -> np.ndarray:
        """Return a mask marking the start of each run of equal values within a sequence."""
        is_run_start = np.ones(len(self.values) + 1, bool)
        np.not_equal(self.values[1:], self.values[:-1], out=is_run_start[1:-1])
        is_run_start[self.offsets] = True
        return is_run_start[:-1]

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.offsets, self.values)

    def to_binary(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def pack(self) -> pa.Array:
        """Serialize each sequence to bytes, which Spark copies in bulk rather than per element."""
        return Ragged(
            self.values.view(np.uint8), self.offsets * self.values.itemsize
        ).to_binary()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading 0."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def ragged_arange(
    starts: np.ndarray | int, lengths: np.ndarray, step: int = 1
) -> Ragged:
    """Return one range per start, with the corresponding length and the given ``step``."""
    offsets = lengths_to_offsets(lengths)
    shifts = np.repeat(starts - step * offsets[:-1], lengths)
    return Ragged(shifts + np.arange(0, step * offsets[-1], step), offsets)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most ``limit``; an oversized entry gets its own."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, end)
        start = end


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]
