"""Helpers for running NumPy over a text column in size-bounded slices of Arrow batches."""

import sys
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__package__])

SLICE_BYTES = 2**18


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield contiguous slices of whole rows, each about ``slice_bytes`` bytes or list elements."""
    length_func = (
        pc.list_value_length if pa.types.is_nested(texts.type) else pc.binary_length
    )
    sizes = length_func(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // slice_bytes, prepend=-1)
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def sliced_udf(
    func: Callable[[pa.Array], pa.Array | list],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from ``func``, which maps a slice of rows to one value per row.

    Working memory scales with the slice size and the longest row, not with the batch size.
    """
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_slices(batch, slice_bytes):
                yield pa.array(func(batch[row_slice]), arrow_type)

    return arrow_udf(map_slices, data_type)


def text_udf(
    func: Callable[[pa.Array], pa.Array | list],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Create a ``sliced_udf`` for text, first replacing invalid UTF-8 bytes with U+FFFD."""
    udf = sliced_udf(func, return_type, slice_bytes)
    return lambda text: udf(make_valid_utf8(text))


class Ragged(NamedTuple):
    """A ragged numeric array in which row ``i`` is ``values[offsets[i] : offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths())

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def take(self, indices: np.ndarray) -> "Ragged":
        """Return the rows at the given indices."""
        starts = self.offsets[indices]
        lengths = self.offsets[1:][indices] - starts
        return self._make(
            (self.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths))
        )

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by a boolean mask, preserving the number of rows."""
        return self._make((self.values[mask], lengths_to_offsets(mask)[self.offsets]))

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


def ragged_from_arrow(lists: pa.Array | pa.ChunkedArray) -> Ragged:
    """Convert an Arrow list column to a ``Ragged`` array, treating null lists as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return Ragged(np.asarray(pc.list_flatten(lists)), lengths_to_offsets(lengths))


def group_by_key(values: np.ndarray, keys: np.ndarray, num_groups: int) -> Ragged:
    """Group values by key, preserving order within groups. Keys must be below ``num_groups``."""
    order = np.sort(keys.astype(np.int64) << 32 | np.arange(len(keys))) & 0xFFFFFFFF
    return Ragged(
        values[order], lengths_to_offsets(np.bincount(keys, minlength=num_groups))
    )


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for every start and length pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
