"""Test the NumPy primitives against pure-Python references on generated input, without Spark."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from railtide.llm.anchors import find_anchor_spans
from railtide.llm.batches import slice_by_bytes
from railtide.llm.hashing import to_sorted_sets, hash_lowercase_words, hash_shingles
from railtide.llm.minhash import MinHash
from railtide.llm.ngrams import count_ngrams
from railtide.llm.ragged import Ragged
from railtide.llm.suffix_sort import sort_suffixes
from tests.llm import brute_force
from tests.llm.samples import replace_words, prose

hypothesis_settings = settings(
    deadline=None, derandomize=True, database=None, max_examples=150
)
texts_strategy = st.lists(st.text("aAbé \n\t\x00", max_size=60), max_size=6)


def make_sliced_binary_array(texts):
    return pa.array([b"skipped", *(text.encode() for text in texts)], pa.binary())[1:]


@hypothesis_settings
@given(texts_strategy)
def test_shingle_hashes_map_one_to_one_to_shingles(texts):
    hashed = to_sorted_sets(
        hash_shingles(
            hash_lowercase_words(Ragged.of_bytes(make_sliced_binary_array(texts))), 5
        )
    )
    expected = [brute_force.shingle_set(text) for text in texts]
    assert hashed.lengths.tolist() == [len(shingles) for shingles in expected]
    assert len(set(hashed.values.tolist())) == len(set().union(*expected))


@hypothesis_settings
@given(texts_strategy, st.integers(1, 12))
def test_identical_windows_have_same_anchor_and_offset(texts, width):
    anchors = {}
    for text, spans in zip(
        texts,
        find_anchor_spans(
            Ragged.of_bytes(make_sliced_binary_array(texts)), width
        ).to_pylist(),
    ):
        windows = brute_force.windows(text.encode(), width)
        starts = [
            (pos, span) for span in spans for pos in range(span["start"], span["stop"])
        ]
        assert [pos for pos, _ in starts] == list(range(len(windows)))
        for pos, span in starts:
            anchor = span["anchor"], span["start"] + span["lead"] - pos
            assert anchors.setdefault(windows[pos], anchor) == anchor


@hypothesis_settings
@given(
    st.lists(
        st.sampled_from(
            [b"a" * 23, b"ab" * 11, b"\xff", b"\x00", b"b", b"a quick brown fox"]
        ),
        max_size=40,
    ),
    st.sampled_from([8, 13, 16, 41, 64]),
    st.integers(1, 3),
)
def test_suffix_sort_matches_python_sort(parts, depth, n_buckets):
    data = b"".join(parts) + b"z" * (depth + 2)
    suffixes = np.arange(len(data) - depth + 1)
    buckets = np.linspace(0, len(suffixes), n_buckets + 1).astype(np.int64)
    order, tied = sort_suffixes(np.frombuffer(data, np.uint8), suffixes, buckets, depth)
    for start, stop in pairwise(buckets):
        prefixes = [data[pos : pos + depth] for pos in order[start:stop]]
        assert sorted(order[start:stop]) == list(range(start, stop))
        assert prefixes == sorted(prefixes)
        assert tied[start:stop].tolist() == [
            False,
            *(prev == curr for prev, curr in pairwise(prefixes)),
        ]


@hypothesis_settings
@given(texts_strategy)
def test_ngrams_do_not_cross_text_boundaries(texts):
    batched = count_ngrams(Ragged.of_code_points(texts), (1, 3), 12)
    assert batched.columns.sums(batched.values).tolist() == [
        len(text) + max(len(text) - 2, 0) for text in texts
    ]
    for row, text in enumerate(texts):
        single = count_ngrams(Ragged.of_code_points([text]), (1, 3), 12)
        assert batched.columns[row].tolist() == single.columns[0].tolist()


@hypothesis_settings
@given(texts_strategy, st.integers(1, 12), st.integers(3, 40))
def test_chunk_size_does_not_affect_results(texts, width, chunk_size):
    rows = Ragged.of_bytes(make_sliced_binary_array(texts))
    assert find_anchor_spans(rows, width, chunk_size) == find_anchor_spans(rows, width)
    default = count_ngrams(rows, (1, width), 12)
    chunked = count_ngrams(rows, (1, width), 12, chunk_size)
    assert (chunked.columns.to_lists(), chunked.values.tolist()) == (
        default.columns.to_lists(),
        default.values.tolist(),
    )


def test_slices_cover_each_item_once_and_only_last_item_exceeds_limit():
    sizes = np.array([10, 5000, 0, 0, 700, 700, 700, 3])
    batches = list(slice_by_bytes(sizes, 1000))
    assert (
        np.concatenate([sizes[batch] for batch in batches]).tolist() == sizes.tolist()
    )
    assert all(sizes[batch][:-1].sum() < 1000 for batch in batches)
    assert list(slice_by_bytes(sizes[:0])) == []


def test_minhash_estimates_jaccard_similarity():
    minhash = MinHash(0.75, bands=51, rows=5)
    errors = []
    for seed in range(60):
        pair = [prose(200, seed), replace_words(prose(200, seed), 6, seed)]
        left, right = map(brute_force.shingle_set, pair)
        signatures = minhash.signatures(
            minhash.shingle_sets(make_sliced_binary_array(pair))
        )
        errors.append(
            (signatures[0] == signatures[1]).mean()
            - len(left & right) / len(left | right)
        )
    assert abs(np.mean(errors)) < 0.01
    assert np.std(errors) < 0.035


def test_tuning_maximizes_rows_per_band_at_target_recall():
    assert MinHash.tuned(0.75, max_hashes=260, miss_rate=1e-6) == MinHash(
        0.75, bands=51, rows=5
    )
    assert MinHash.tuned(0.75, max_hashes=129, miss_rate=1e-3) == MinHash(
        0.75, bands=19, rows=4
    )
    with pytest.raises(ValueError):
        MinHash.tuned(0.1, max_hashes=4, miss_rate=1e-6)
