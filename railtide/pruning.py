"""Prune a large table by join key before it is shuffled, using predicate pushdown or a Bloom filter."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtide.functions import Sql
from railtide.functions.logic import all_of, is_in
from railtide.relational import aggregate, evaluate_once, select

# 2^27 bits (16 MiB). With ten million keys, the false positive rate is about 1%.
BLOOM_FILTER_WORDS = 1 << 21

# Maximum number of keys to push down to the scan as predicates for data skipping.
MAX_PUSHDOWN_KEYS = 1000

_HASH_COLUMN = "_filter_hash"

# The high bits of the hash select four bit positions within a word. The low bits select the word.
_MASK = f"({' | '.join(f'shiftleft(1L, int(shiftright({_HASH_COLUMN}, {shift})))' for shift in (40, 46, 52, 58))})"


class KeyBloomFilter:
    """A Bloom filter over a DataFrame's keys, built and applied entirely in Spark SQL.

    The filter holds at most ``words`` 64-bit words regardless of the key count, so it is always safe to broadcast.
    More keys only cause more false positives, which an exact join must then drop. Key types must match on both sides.
    """

    def __init__(
        self, rows: DataFrame, key: Sequence[Sql], words: int = BLOOM_FILTER_WORDS
    ) -> None:
        if words < 1 or words & (words - 1):
            raise ValueError(f"the size of a key filter is a power of two, not {words}")
        self._key = key
        self._word = f"{_HASH_COLUMN} & {words - 1:d}"
        bitmasks = select(
            select(rows, **_hash_key(key)), _filter_word=self._word, mask=_MASK
        )
        self._bits = aggregate(bitmasks, ["_filter_word"], _filter_bits="bit_or(mask)")

    def admit(self, rows: DataFrame, key: Sequence[Sql] | None = None) -> DataFrame:
        """Return all matching rows, plus some false positives. Pass ``key`` if ``rows`` uses other key expressions."""
        return self._probe(rows, key, "left_semi")

    def reject(self, rows: DataFrame, key: Sequence[Sql] | None = None) -> DataFrame:
        """Return the exact complement of ``admit``: rows guaranteed not to match any key."""
        return self._probe(rows, key, "left_anti")

    def _probe(
        self, rows: DataFrame, key: Sequence[Sql] | None, join_type: str
    ) -> DataFrame:
        might_contain = F.expr(
            f"({self._word}) = _filter_word AND (~_filter_bits & {_MASK}) = 0"
        )
        return (
            evaluate_once(rows, **_hash_key(key or self._key))
            .join(F.broadcast(self._bits), might_contain, join_type)
            .drop(_HASH_COLUMN)
        )


class KeySet:
    """A set of lookup keys from string or integer columns. Keys that contain a null are ignored.

    A small set becomes predicates that Parquet checks against row group statistics, dictionaries and Bloom filters.
    A larger set would hit most row groups anyway, so it uses a ``KeyBloomFilter``. Pass a known lower bound on the
    key count as ``at_least``; if it exceeds ``MAX_PUSHDOWN_KEYS``, the job that collects the keys is skipped.
    """

    def __init__(
        self, keys_df: DataFrame, key: Sequence[str], at_least: int = 0
    ) -> None:
        self._key = tuple(key)
        self._keys = keys_df.select(*key).dropna()
        self._listed = None
        if at_least <= MAX_PUSHDOWN_KEYS:
            key_rows = self._keys.distinct().limit(MAX_PUSHDOWN_KEYS + 1).collect()
            self._listed = (
                [tuple(map(str, row)) for row in key_rows]
                if len(key_rows) <= MAX_PUSHDOWN_KEYS
                else None
            )

    def prefixes(self, column: str, length: int) -> list[str]:
        """Collect the sorted, distinct prefixes of a key column. Only for low-cardinality prefixes, such as dates."""
        if self._listed is None:
            return sorted(
                prefix
                for (prefix,) in self._keys.selectExpr(f"left({column}, {length:d})")
                .distinct()
                .collect()
            )
        return sorted({row[self._key.index(column)][:length] for row in self._listed})

    def narrow(self, rows: DataFrame) -> DataFrame:
        """Filter ``rows`` to the matching keys without shuffling them. A few false positives may remain."""
        if self._listed is None:
            return KeyBloomFilter(self._keys, self._key).admit(rows)
        column_predicates = [
            is_in(name, sorted({row[index] for row in self._listed}))
            for index, name in enumerate(self._key)
        ]
        composite_key_predicate = is_in(
            f"concat_ws('/', {', '.join(self._key)})", map("/".join, self._listed)
        )
        return rows.where(
            all_of(column_predicates + [composite_key_predicate] * (len(self._key) > 1))
        )


def _hash_key(key: Sequence[Sql]) -> dict[str, Sql]:
    return {_HASH_COLUMN: f"xxhash64({', '.join(key)})"}
