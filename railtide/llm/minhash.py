"""MinHash signatures over word shingles, with locality-sensitive hashing (LSH) banding to find similar sets."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from railtide.llm.hashing import (
    to_sorted_sets,
    hash_lowercase_words,
    mix64,
    hash_shingles,
)
from railtide.llm.ragged import Ragged, lengths_to_offsets

# Maximum false negative rate when filtering candidate pairs by their full signatures.
_SIGNATURE_MISS_RATE = 1e-9


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH with ``bands * rows`` hashes, for finding shingle sets with Jaccard similarity >= ``threshold``."""

    threshold: float
    bands: int
    rows: int
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.bands, self.rows, self.shingle_words) < 1
        ):
            raise ValueError(
                "the threshold must be in (0, 1], and bands, rows and shingle_words positive"
            )

    @classmethod
    def tuned(
        cls, threshold: float, max_hashes: int, miss_rate: float, shingle_words: int = 5
    ) -> MinHash:
        """Return the most selective banding whose false negative rate at the threshold is at most ``miss_rate``."""
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                candidate = cls(threshold, bands, rows, shingle_words)
                if candidate.miss_rate(threshold) <= miss_rate:
                    return candidate
        raise ValueError(f"{max_hashes} hashes cannot reach a miss rate of {miss_rate}")

    def miss_rate(self, similarity: float) -> float:
        """Return the probability that two sets with the given similarity do not collide in any band."""
        return (1 - similarity**self.rows) ** self.bands

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so boundary cases can be compared with exact integer arithmetic."""
        return Fraction(self.threshold).limit_denominator(1_000_000)

    @property
    def least_agreement(self) -> int:
        """A high-probability binomial lower bound on the number of matching signature values for similar sets."""
        num_hashes = self.bands * self.rows
        cdf = Fraction(0)
        for matches in range(num_hashes):
            cdf += (
                math.comb(num_hashes, matches)
                * self.ratio**matches
                * (1 - self.ratio) ** (num_hashes - matches)
            )
            if cdf > _SIGNATURE_MISS_RATE:
                return matches
        return num_hashes

    def shingle_sets(self, texts: pa.Array) -> Ragged:
        """Return the distinct shingle hashes of each text in ascending order."""
        return to_sorted_sets(
            hash_shingles(
                hash_lowercase_words(Ragged.of_bytes(texts)), self.shingle_words
            )
        )

    def signatures(self, sets: Ragged) -> np.ndarray:
        """Return one signature per set, using universal multiply-shift hashes ``(a * x + b) mod 2**32``, ``a`` odd."""
        num_hashes = self.bands * self.rows
        coeffs = (
            mix64(mix64(np.arange(1, 2 * num_hashes + 1, dtype=np.uint64)))
            .astype(np.uint32)
            .reshape(num_hashes, 2)
            | 1
        )
        non_empty = sets.lengths > 0
        keys = sets.values.astype(np.uint32)
        starts = sets.offsets[:-1][non_empty]
        hashes = np.empty_like(keys)
        min_hashes = np.empty((num_hashes, len(starts)), np.uint32)
        for (a, b), min_hash_row in zip(coeffs, min_hashes):
            np.add(np.multiply(keys, a, out=hashes), b, out=hashes)
            np.minimum.reduceat(hashes, starts, out=min_hash_row)
        signatures = np.zeros((len(sets), num_hashes), np.uint32)
        signatures[non_empty] = min_hashes.T
        return signatures

    def buckets(self, sets: Ragged) -> Ragged:
        """Return one LSH bucket key per band for each set. Empty sets get no keys."""
        non_empty = sets.lengths > 0
        banded = self.signatures(sets)[non_empty].reshape(-1, self.bands, self.rows)
        keys = mix64(np.arange(1, self.bands + 1, dtype=np.uint64))
        for row in range(self.rows):
            keys = mix64(keys + banded[:, :, row])
        return Ragged(
            keys.ravel().view(np.int64), lengths_to_offsets(non_empty * self.bands)
        )
