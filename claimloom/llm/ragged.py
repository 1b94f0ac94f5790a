"""Variable-length lists backed by two NumPy arrays, for vectorized processing of text batches."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True)
class Ragged:
    """A ragged array in Arrow list layout: list `i` is `values[offsets[i] : offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> "Ragged":
        """Split `values` into lists of the given sizes."""
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def from_ranges(cls, starts: np.ndarray, sizes: np.ndarray) -> "Ragged":
        """Build lists of consecutive integers with the given starts and sizes."""
        shifts = starts - (np.cumsum(sizes) - sizes)
        return cls.from_sizes(np.arange(sizes.sum()) + np.repeat(shifts, sizes), sizes)

    @classmethod
    def from_strings(cls, strings: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Convert string or binary values to byte lists, treating nulls as empty."""
        if isinstance(strings, pa.ChunkedArray):
            strings = strings.combine_chunks()
        strings = strings.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    @classmethod
    def from_lists(cls, lists: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Convert a numeric Arrow list array, treating null lists as empty."""
        sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
        return cls.from_sizes(pc.list_flatten(lists).to_numpy(), sizes)

    @classmethod
    def concat(cls, parts: Iterable["Ragged"]) -> "Ragged":
        """Concatenate one or more ragged arrays in order."""
        values, sizes = zip(*((part.values, part.sizes) for part in parts))
        return cls.from_sizes(np.concatenate(values), np.concatenate(sizes))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def sizes(self) -> np.ndarray:
        """The length of each list."""
        return np.diff(self.offsets)

    def spread(self, per_list: np.ndarray) -> np.ndarray:
        """Repeat each entry of `per_list` once per value in the corresponding list."""
        return np.repeat(per_list, self.sizes)

    def owners(self) -> np.ndarray:
        """Return the parent list index of each value."""
        return self.spread(np.arange(len(self), dtype=np.int32))

    def cells(self) -> np.ndarray:
        """Return composite sort keys: the list index in the high 32 bits, the value in the low 32.

        Values must fit in 32 bits.
        """
        return self.owners().astype(np.int64) << 32 | self.values

    def positions(self) -> np.ndarray:
        """Return the index of each value within its list."""
        return np.arange(len(self.values)) - self.spread(self.offsets[:-1])

    def sums(self, per_value: np.ndarray) -> np.ndarray:
        """Sum `per_value` within each list; for boolean input, count the true entries."""
        totals = np.zeros(
            len(self), np.int64 if per_value.dtype == bool else per_value.dtype
        )
        non_empty = self.sizes > 0
        totals[non_empty] = np.add.reduceat(
            per_value, self.offsets[:-1][non_empty], dtype=totals.dtype
        )
        return totals

    def with_values(self, values: np.ndarray) -> "Ragged":
        """Return a ragged array with the same offsets and the given values."""
        return Ragged(values, self.offsets)

    def select(self, mask: np.ndarray) -> "Ragged":
        """Filter the values in each list by a boolean mask."""
        return Ragged.from_sizes(self.values[mask], self.sums(mask))

    def take(self, rows: np.ndarray) -> "Ragged":
        """Return the lists at the given row indices."""
        starts = self.offsets[rows]
        indices = Ragged.from_ranges(starts, self.offsets[rows + 1] - starts)
        return indices.with_values(self.values[indices.values])

    def to_binary(self) -> pa.Array:
        """Return a zero-copy view of byte lists as an Arrow binary array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)


def flag_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Flag the rows that differ from the previous row in any column."""
    starts = np.zeros(len(columns[0]), bool)
    starts[:1] = True
    for column in columns:
        starts[1:] |= column[1:] != column[:-1]
    return starts


def flag_run_ends(starts: np.ndarray) -> np.ndarray:
    """Flag the last row of each run, given the mask from `flag_run_starts`."""
    return np.roll(starts, -1)
