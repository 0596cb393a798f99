"""Ragged arrays: variable-length rows stored as flat NumPy arrays for vectorised operations on batches of texts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def group_offsets(keys: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal keys."""
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_boundary)


def build_struct_lists(
    offsets: np.ndarray, **fields: np.ndarray | pa.Array
) -> pa.Array:
    """Build an Arrow array with one list of structs per row."""
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(list(fields.values()), list(fields))
    )


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, column: pa.Array) -> Ragged:
        """Create a ragged byte array from a binary Arrow column, which must not contain nulls."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, column.offset + len(column) + 1)[
            column.offset :
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_code_points(cls, texts: Sequence[str]) -> Ragged:
        """Create a ragged array of Unicode code points with one row per text."""
        values = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        return cls(values, lengths_to_offsets([len(text) for text in texts]))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Return the row-wise sums of ``terms``, an array aligned with ``values``."""
        sums = np.zeros(len(self), np.result_type(terms.dtype, np.int64))
        non_empty = self.lengths > 0
        sums[non_empty] = np.add.reduceat(
            terms, self.offsets[:-1][non_empty], dtype=sums.dtype
        )
        return sums

    def where(self, mask: np.ndarray) -> Ragged:
        """Filter the values by a boolean mask, preserving the number of rows."""
        return Ragged(self.values[mask], lengths_to_offsets(self.sums(mask)))

    def cut(self, starts: np.ndarray, stops: np.ndarray) -> Ragged:
        """Copy each ``values[start:stop]`` slice into a row of a new ragged array."""
        return Ragged(
            self.values[concat_ranges(starts, stops - starts)],
            lengths_to_offsets(stops - starts),
        )

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs where ``mask`` is true, split at row boundaries."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.offsets] = False
        return self.spans(
            np.flatnonzero(mask & ~continues_run[:-1]),
            np.flatnonzero(mask & ~continues_run[1:]) + 1,
        )

    def spans(self, starts: np.ndarray, stops: np.ndarray) -> Spans:
        """Build spans from ranges sorted in ascending order, assigning each to the row it starts in."""
        return Spans(starts, stops, np.searchsorted(starts, self.offsets))

    def windows(self, width: int) -> Spans:
        """Return all sliding windows of ``width`` values within each row."""
        counts = np.maximum(self.lengths - width + 1, 0)
        starts = concat_ranges(self.offsets[:-1], counts)
        return Spans(starts, starts + width, lengths_to_offsets(counts))

    def covered(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the values covered by any of the ranges, which may overlap."""
        deltas = np.zeros(len(self.values) + 1, np.int32)
        np.add.at(deltas, starts, np.int32(1))
        np.add.at(deltas, stops, np.int32(-1))
        return np.cumsum(deltas[:-1], dtype=np.int32) > 0

    def read_spans(self, column: pa.Array) -> Spans:
        """Convert Arrow struct lists with row-relative ``start`` and ``stop`` to spans, treating null lists as empty."""
        counts = pc.list_value_length(column).fill_null(0).to_numpy()
        row_starts = np.repeat(self.offsets[:-1], counts)
        structs = column.flatten()
        starts, stops = (
            row_starts + structs.field(name).to_numpy() for name in ("start", "stop")
        )
        return Spans(starts, stops, lengths_to_offsets(counts))

    def write_spans(
        self, spans: Spans, **extra_fields: np.ndarray | pa.Array
    ) -> pa.Array:
        """Convert spans to Arrow struct lists with optional extra fields (the inverse of ``read_spans``)."""
        row_starts = self.offsets[spans.rows]
        return build_struct_lists(
            spans.offsets,
            start=spans.starts - row_starts,
            stop=spans.stops - row_starts,
            **extra_fields,
        )

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow array with one list per row."""
        return pa.ListArray.from_arrays(self.offsets, self.values)

    def to_binary(self) -> pa.Array:
        """Convert to a binary Arrow array (the inverse of ``of_bytes``)."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)


@dataclass(frozen=True)
class Spans:
    """Half-open index ranges into a ``Ragged``'s values. The spans of row ``i`` are at ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of spans in each row."""
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each span."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)
