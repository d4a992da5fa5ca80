"""Vectorized NumPy helpers for processing batches of text within a task.

Variable-length sequences are stored as a flat ``values`` array and an ``offsets`` array of their start positions,
followed by the total length. This matches Arrow's layout, so conversion to and from columns is zero-copy.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike


class Ragged(NamedTuple):
    """A ragged array of variable-length sequences."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_binary(cls, column: pa.Array, dtype: DTypeLike = np.uint8) -> "Ragged":
        """View a string or binary column as sequences of ``dtype``. The column must not contain nulls."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[column.offset :][: len(column) + 1]
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def from_lists(cls, column: pa.Array) -> "Ragged":
        """Build a ragged array from a column of numeric lists."""
        offsets = column.offsets.to_numpy().astype(np.int64)
        return cls(column.flatten().to_numpy(), offsets - offsets[0])

    @property
    def sizes(self) -> np.ndarray:
        """The length of each sequence."""
        return self.offsets[1:] - self.offsets[:-1]

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow array with one binary value per sequence."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow array with one list per sequence."""
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = 2**20
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``target_bytes`` of ``column``, to keep intermediate arrays small."""
    for batch in batches:
        byte_offsets = sizes_to_offsets(pc.binary_length(batch[column]).to_numpy())[:-1]
        starts = np.flatnonzero(is_run_start(byte_offsets // target_bytes))
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)
