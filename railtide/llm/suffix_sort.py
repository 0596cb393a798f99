"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), vectorized across buckets of suffixes.

Multikey quicksort orders the suffixes that differ in their first few bytes. Groups still tied at the shallow depth
limit are sorted with blind tries, which read each suffix in full only once, regardless of common prefix length. A group
too large for a trie stays in quicksort until it is small enough. Each step processes all groups at once.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from railtide.llm.hashing import pack_uint64_windows
from railtide.llm.ragged import lengths_to_offsets, concat_ranges

KEY_BYTES = 8
_SHALLOW_DEPTH = 16
_TRIE_SUFFIXES = 32


def sort_suffixes(
    data: np.ndarray, suffixes: np.ndarray, bucket_offsets: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes in each bucket by their first ``depth`` bytes. Every suffix must be at least that long.

    ``suffixes`` holds positions in ``data``, and ``bucket_offsets`` holds offsets into ``suffixes``. Returns the suffix
    array and a mask of the entries that share their first ``depth`` bytes with the previous entry.
    """
    suffix_array = suffixes.copy()
    matches_prev = np.zeros(len(suffixes), bool)
    starts, sizes = _multikey_quicksort(
        data, suffix_array, matches_prev, bucket_offsets, depth
    )
    if len(starts):
        trie_indices = concat_ranges(starts, sizes)
        ranks = _BlindTries(data, suffix_array[trie_indices], sizes, depth).ranks()
        rank_order = np.argsort(ranks, kind="stable")
        suffix_array[trie_indices] = suffix_array[trie_indices[rank_order]]
        matches_prev[trie_indices[1:]] = np.diff(ranks[rank_order]) == 0
    return suffix_array, matches_prev


def _multikey_quicksort(
    data: np.ndarray,
    suffix_array: np.ndarray,
    matches_prev: np.ndarray,
    bucket_offsets: np.ndarray,
    depth: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Partition ``suffix_array`` in place on 8-byte keys and return the starts and sizes of groups that need a trie."""
    packed_keys = pack_uint64_windows(data).astype(np.uint64)
    rng = np.random.default_rng(0)
    starts = bucket_offsets[:-1]
    sizes = np.diff(bucket_offsets)
    prefix_lengths = np.zeros(len(bucket_offsets) - 1, np.int64)
    trie_starts = [starts[:0]]
    trie_sizes = [sizes[:0]]
    while len(starts):
        indices = concat_ranges(starts, sizes)
        group_ids = np.repeat(np.arange(len(starts)), sizes)
        suffixes = suffix_array[indices]
        keys = packed_keys[
            suffixes + np.minimum(prefix_lengths, depth - KEY_BYTES)[group_ids]
        ]
        pivots = keys[lengths_to_offsets(sizes)[:-1] + rng.integers(sizes)][group_ids]
        partitions = (keys >= pivots).view(np.int8) + (keys > pivots).view(np.int8)

        sizes = np.bincount(
            3 * group_ids + partitions, minlength=3 * len(starts)
        ).reshape(-1, 3)
        starts = starts[:, None] + np.cumsum(sizes, axis=1) - sizes
        prefix_lengths = prefix_lengths[:, None] + (0, KEY_BYTES, 0)
        for partition in range(3):
            suffix_array[concat_ranges(starts[:, partition], sizes[:, partition])] = (
                suffixes[partitions == partition]
            )

        all_equal = (sizes > 1) & (prefix_lengths >= depth)
        use_trie = (
            (sizes > 1)
            & ~all_equal
            & (prefix_lengths >= _SHALLOW_DEPTH)
            & (sizes <= _TRIE_SUFFIXES)
        )
        matches_prev[concat_ranges(starts[all_equal] + 1, sizes[all_equal] - 1)] = True
        trie_starts.append(starts[use_trie])
        trie_sizes.append(sizes[use_trie])
        is_unsorted = (sizes > 1) & ~all_equal & ~use_trie
        starts = starts[is_unsorted]
        sizes = sizes[is_unsorted]
        prefix_lengths = prefix_lengths[is_unsorted]
    return np.concatenate(trie_starts), np.concatenate(trie_sizes)


class _BlindTries:
    """One binary trie per group of suffixes, where each node stores only the position of its branching bit.

    Inserting suffix ``i`` creates node ``i``, with children ``links[2 * i]`` and ``links[2 * i + 1]``; a link to the
    leaf of suffix ``i`` is encoded as ``~i``. A group's first suffix creates no node, so its left link stores the root.
    """

    def __init__(
        self,
        data: np.ndarray,
        suffixes: np.ndarray,
        group_sizes: np.ndarray,
        depth: int,
    ) -> None:
        self._data = data
        self._suffixes = suffixes
        self._heads = lengths_to_offsets(group_sizes)[:-1]
        self._prefixes = sliding_window_view(data, depth)
        self._links = np.repeat(~np.arange(len(suffixes)), 2)
        self._bits = np.zeros(len(suffixes), np.int64)
        self._leaves_below = np.zeros(len(suffixes), np.int64)
        self._leaf_of = np.arange(len(suffixes))
        for offset in range(1, group_sizes.max()):
            group_starts = self._heads[group_sizes > offset]
            self._insert(group_starts + offset, 2 * group_starts)

    def ranks(self) -> np.ndarray:
        """Rank the suffixes by group, then by left-to-right leaf order. Equal suffixes share a leaf and a rank."""
        ranks = np.zeros(len(self._suffixes), np.int64)
        links = self._links[2 * self._heads]
        base_ranks = self._heads
        while len(links):
            is_internal = links >= 0
            ranks[~links[~is_internal]] = base_ranks[~is_internal]
            left = self._links[2 * links[is_internal]]
            right = self._links[2 * links[is_internal] + 1]
            base_ranks = base_ranks[is_internal]
            links = np.concatenate((left, right))
            base_ranks = np.concatenate((base_ranks, base_ranks + self._leaves(left)))
        return ranks[self._leaf_of]

    def _insert(self, suffix_ids: np.ndarray, roots: np.ndarray) -> None:
        """Insert each suffix: follow branching bits to a leaf, compare with it, and split at the first mismatch."""
        no_limit = np.full(len(suffix_ids), np.iinfo(np.int64).max)
        leaf_ids = ~self._links[
            self._descend(suffix_ids, roots, no_limit, added_leaves=0)
        ]
        prefix_xor = (
            self._prefixes[self._suffixes[suffix_ids]]
            ^ self._prefixes[self._suffixes[leaf_ids]]
        )
        mismatch_offsets = (prefix_xor != 0).argmax(axis=1)
        mismatch_xor = prefix_xor[np.arange(len(suffix_ids)), mismatch_offsets]
        has_mismatch = mismatch_xor != 0
        self._leaf_of[suffix_ids[~has_mismatch]] = leaf_ids[~has_mismatch]

        suffix_ids = suffix_ids[has_mismatch]
        bit_positions = (
            8 * mismatch_offsets[has_mismatch]
            + 8
            - np.frexp(mismatch_xor[has_mismatch])[1]
        )
        link_indices = self._descend(
            suffix_ids, roots[has_mismatch], bit_positions, added_leaves=1
        )
        branches = self._bit(suffix_ids, bit_positions)
        self._bits[suffix_ids], self._leaves_below[suffix_ids] = (
            bit_positions,
            self._leaves(self._links[link_indices]) + 1,
        )
        self._links[2 * suffix_ids + 1 - branches] = self._links[link_indices]
        self._links[link_indices] = suffix_ids

    def _descend(
        self,
        suffix_ids: np.ndarray,
        roots: np.ndarray,
        bit_limits: np.ndarray,
        added_leaves: int,
    ) -> np.ndarray:
        """Return the link index where each suffix reaches a leaf or a node that branches at or after its bit limit."""
        link_indices = roots.copy()
        active = np.arange(len(suffix_ids))
        while len(active):
            nodes = self._links[link_indices[active]]
            can_descend = (nodes >= 0) & (self._bits[nodes] < bit_limits[active])
            active = active[can_descend]
            nodes = nodes[can_descend]
            self._leaves_below[nodes] += added_leaves
            link_indices[active] = 2 * nodes + self._bit(
                suffix_ids[active], self._bits[nodes]
            )
        return link_indices

    def _bit(self, suffix_ids: np.ndarray, bit_positions: np.ndarray) -> np.ndarray:
        return (
            self._data[self._suffixes[suffix_ids] + (bit_positions >> 3)]
            >> (7 - (bit_positions & 7))
        ) & 1

    def _leaves(self, links: np.ndarray) -> np.ndarray:
        return np.where(links < 0, 1, self._leaves_below[links])
