"""Ragged arrays: variable-length rows in one flat array, for vectorised NumPy batch operations."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, chain
from typing import Self

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first position and each position where any column changes value."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


@dataclass(frozen=True)
class Ragged:
    """A ragged array where row `i` is `values[offsets[i]:offsets[i + 1]]` and `offsets[0]` is 0."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lists(cls, rows: Sequence[Sequence[int]], dtype: type = np.int32) -> Self:
        offsets = lengths_to_offsets(np.fromiter(map(len, rows), np.int64, len(rows)))
        return cls(np.fromiter(chain.from_iterable(rows), dtype, offsets[-1]), offsets)

    @classmethod
    def from_matrix(cls, matrix: np.ndarray) -> Self:
        return cls(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])

    @classmethod
    def from_arrow(cls, list_array: pa.Array | pa.ChunkedArray) -> Self:
        """Build from an Arrow column of numeric lists. Null lists become empty rows."""
        if isinstance(list_array, pa.ChunkedArray):
            list_array = list_array.combine_chunks()
        lengths = list_array.value_lengths().fill_null(0).to_numpy()
        return cls(
            list_array.flatten().to_numpy(zero_copy_only=False),
            lengths_to_offsets(lengths),
        )

    @classmethod
    def concat(cls, parts: Sequence[Self]) -> Self:
        starts = accumulate(len(part.values) for part in parts[:-1])
        shifted_offsets = (
            part.offsets[1:] + start
            for part, start in zip(parts[1:], starts, strict=True)
        )
        values = np.concatenate([part.values for part in parts])
        return cls(values, np.concatenate([parts[0].offsets, *shifted_offsets]))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row_numbers(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def places(self) -> np.ndarray:
        """Return the position of each value within its row."""
        return concat_ranges(np.zeros(len(self), np.int64), self.lengths)

    def with_values(self, values: np.ndarray) -> "Ragged":
        return Ragged(values, self.offsets)

    def take(self, indices: np.ndarray) -> "Ragged":
        """Select rows by index. Indices may repeat."""
        lengths = self.offsets[indices + 1] - self.offsets[indices]
        return Ragged(
            self.values[concat_ranges(self.offsets[indices], lengths)],
            lengths_to_offsets(lengths),
        )

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean mask, preserving all rows."""
        positions = np.flatnonzero(mask)
        return Ragged(self.values[positions], np.searchsorted(positions, self.offsets))

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the values selected by `mask` in each row."""
        return self.with_values(mask).reduce(np.add, np.int64)

    def expand(self, table: "Ragged") -> "Ragged":
        """Replace each value `v` with the values in row `v` of the lookup table."""
        expanded = table.take(self.values)
        return Ragged(expanded.values, expanded.offsets[self.offsets])

    def reduce(self, ufunc: np.ufunc, dtype: type | None = None) -> np.ndarray:
        """Reduce each row with a ufunc such as `np.add` or `np.minimum`. Empty rows yield 0."""
        non_empty = self.lengths > 0
        reduced = np.zeros(len(self), dtype or self.values.dtype)
        reduced[non_empty] = ufunc.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=dtype
        )
        return reduced

    def sorted(self) -> "Ragged":
        """Return a copy with each row sorted in ascending order."""
        sorted_rows = self.with_values(self.values.copy())
        for row in range(len(self)):
            sorted_rows[row].sort()
        return sorted_rows

    def distinct(self) -> "Ragged":
        """Return the distinct values of each row in ascending order."""
        sorted_rows = self.sorted()
        is_run_start = run_start_mask(sorted_rows.values)
        is_run_start[self.offsets[:-1][self.lengths > 0]] = True
        return sorted_rows.where(is_run_start)

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array. Spark has no unsigned types, so uint64 is viewed as int64."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), values)
