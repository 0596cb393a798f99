"""Count hashed n-grams for a batch of texts, producing a sparse matrix with one row per text."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from railtide.llm.ragged import Ragged, group_offsets

# 32-bit golden ratio constant for multiplicative hashing.
_HASH_MULTIPLIER = 0x9E3779B1

# Very long texts are processed in chunks of this many symbols.
_CHUNK_SIZE = 1 << 20


@dataclass(frozen=True)
class SparseRows:
    """A compressed sparse row (CSR) matrix: each row's nonzero ``columns``, ascending, and their ``values``."""

    columns: Ragged
    values: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with a dense vector."""
        return self.columns.sums(weights[self.columns.values] * self.values)


def count_ngrams(
    symbols: Ragged, orders: Sequence[int], bits: int, chunk_size: int = _CHUNK_SIZE
) -> SparseRows:
    """Count each row's n-grams of the given orders in ``2 ** bits`` buckets. Symbols are characters or word hashes."""
    row_keys = (
        np.arange(
            len(symbols) + 1,
            dtype=np.uint32 if len(symbols) < 1 << (32 - bits) else np.uint64,
        )
        << bits
    )
    cell_keys = row_keys[:0]
    counts = np.zeros(0, np.int64)
    for start in range(0, len(symbols.values), chunk_size):
        stop = start + chunk_size + max(orders) - 1
        rows = np.repeat(row_keys[:-1], np.diff(symbols.offsets.clip(start, stop)))
        keys = _sorted_keys(
            symbols.values[start:stop].astype(np.uint32), rows, orders, bits, chunk_size
        )
        offsets = group_offsets(keys)
        cell_keys = np.concatenate((cell_keys, keys[offsets[:-1]]))
        counts = np.concatenate((counts, np.diff(offsets)))
        if start:
            cell_keys, inverse_indices = np.unique(cell_keys, return_inverse=True)
            counts = np.bincount(inverse_indices, counts).astype(np.int64)
    return SparseRows(
        Ragged(
            (cell_keys & ((1 << bits) - 1)).astype(np.int64),
            np.searchsorted(cell_keys, row_keys),
        ),
        counts,
    )


def _sorted_keys(
    values: np.ndarray, rows: np.ndarray, orders: Sequence[int], bits: int, limit: int
) -> np.ndarray:
    """Return sorted, bit-packed (row, bucket) keys for the n-grams that start in the first ``limit`` values."""
    hashes = np.ones(len(values), np.uint32)
    keys = [rows[:0]]
    for offset in range(min(max(orders), len(values))):
        count = min(len(values) - offset, limit)
        hashes = (hashes[:count] + values[offset : offset + count]) * _HASH_MULTIPLIER
        hashes = (hashes ^ (hashes >> 15)) * _HASH_MULTIPLIER
        if offset + 1 in orders:
            keys.append(
                (rows[:count] | (hashes >> (32 - bits)))[
                    rows[:count] == rows[offset : offset + count]
                ]
            )
    return np.sort(np.concatenate(keys))
