import random
from collections import Counter, defaultdict

import pytest

from railtide.llm.packing import (
    SEQUENCE_COSTS,
    pack_best_fit,
    fill_sequences,
    pack_sequences,
)

TOKEN_COUNTS_SCHEMA = "doc_id long, n_tokens long"


def brute_force_best_fit(sizes, costs):
    """Compute the reference best-fit packing by scanning every open sequence for each chunk."""
    capacities, loads, assignments = [], [], []
    for size in sizes:
        free_space = [
            (capacity - load, idx)
            for idx, (capacity, load) in enumerate(zip(capacities, loads))
        ]
        _, best_idx = min(
            (entry for entry in free_space if entry[0] >= size),
            default=(None, len(loads)),
        )
        if best_idx == len(loads):
            capacities.append(
                min(
                    (costs[length] / length, length)
                    for length in costs
                    if length >= size
                )[1]
            )
            loads.append(0)
        loads[best_idx] += size
        assignments.append(best_idx)
    lengths = [
        min((costs[length], length) for length in costs if length >= load)[1]
        for load in loads
    ]
    return assignments, [lengths[sequence_id] for sequence_id in assignments]


def test_opens_cheapest_length_per_token_then_shrinks_to_fit():
    # Length 8 has the lowest cost per token. Size 10 needs length 16, which size 6 then fills.
    # Sizes 7 and 3 each open a sequence of length 8, and the latter shrinks to length 4.
    assert pack_best_fit([10, 7, 6, 3, 1], {4: 6, 8: 9, 16: 20}) == (
        [0, 1, 0, 2, 1],
        [16, 8, 16, 4, 8],
        [0, 0, 10, 0, 7],
    )


def test_best_fit_matches_brute_force():
    for seed in range(30):
        rng = random.Random(seed)
        costs = {length: length + rng.randint(0, 30) for length in (16, 24, 50, 64)}
        sizes = sorted((rng.randint(1, 64) for _ in range(120)), reverse=True)
        assert pack_best_fit(sizes, costs)[:2] == brute_force_best_fit(sizes, costs)


def test_packs_each_token_once_with_low_padding(spark):
    rng = random.Random(3)
    rows = [(doc_id, int(rng.lognormvariate(6, 1.1))) for doc_id in range(3000)]
    rows += [
        (5000, 0),
        (5001, None),
        (5002, -4),
        (5003, 8192),
        (5004, 100_000),
        (None, 77),
        *[(5005, 300)] * 1500,
    ]
    docs_df = spark.createDataFrame(rows, TOKEN_COUNTS_SCHEMA).selectExpr(
        "*", "'mine' AS block", "'mine' AS doc_offset", "1 AS row_no"
    )
    plan = pack_sequences(docs_df, block_pieces=1000).collect()
    assert Counter(plan) == Counter(
        pack_sequences(docs_df.repartition(5), block_pieces=1000).collect()
    )

    expected = [
        (doc_id, offset, min(8192, n - offset))
        for doc_id, n in rows
        for offset in range(0, n or 0, 8192)
    ]
    assert Counter(
        chunk[:3] for chunk in plan if chunk.sequence_id is not None
    ) == Counter(expected)
    assert {chunk[:3] for chunk in plan if chunk.sequence_id is None} == {
        (5000, 0, 0),
        (5001, 0, 0),
        (5002, 0, 0),
    }

    loads = defaultdict(int)
    for chunk in sorted(
        (chunk for chunk in plan if chunk.n_tokens),
        key=lambda chunk: chunk.sequence_offset,
    ):
        assert chunk.sequence_offset == loads[chunk.sequence_id, chunk.sequence_length]
        loads[chunk.sequence_id, chunk.sequence_length] += chunk.n_tokens
    assert all(
        length == min(size for size in SEQUENCE_COSTS if size >= load)
        for (_, length), load in loads.items()
    )
    assert sum(loads.values()) > 0.98 * sum(length for _, length in loads)


def test_fill_sequences_follows_packing_plan(spark):
    docs_df = spark.createDataFrame(
        [(1, [1, 2, 3, 4, 5, 6]), (2, [7]), (3, [])],
        "doc_id long, token_ids array<int>",
    )
    plan_df = pack_sequences(
        docs_df.selectExpr("doc_id", "size(token_ids) AS n_tokens"), {4: 4}
    )
    assert sorted(
        row[1:] for row in fill_sequences(plan_df, docs_df, pad_id=0).collect()
    ) == [
        ([1, 2, 3, 4], [1], [4]),
        ([5, 6, 7, 0], [1, 2], [2, 1]),
    ]


@pytest.mark.parametrize("ids", [(1, 1), (1, None)])
def test_fill_sequences_rejects_null_or_duplicate_ids(spark, ids):
    docs_df = spark.createDataFrame(
        [(doc_id, [7]) for doc_id in ids], "doc_id long, token_ids array<int>"
    )
    with pytest.raises(ValueError, match="null or repeated"):
        fill_sequences(
            pack_sequences(docs_df.selectExpr("doc_id", "1 AS n_tokens")),
            docs_df,
            pad_id=0,
        )


def test_single_block_matches_best_fit_and_multiple_blocks_add_little_padding(spark):
    rng = random.Random(5)
    sizes = [min(1 + int(rng.lognormvariate(6, 1.1)), 8192) for _ in range(65_536)]

    def get_sequence_lengths(n_docs):
        plan_df = pack_sequences(
            spark.createDataFrame(list(enumerate(sizes[:n_docs])), TOKEN_COUNTS_SCHEMA)
        )
        return sorted(
            length
            for _, length in plan_df.select("sequence_id", "sequence_length")
            .distinct()
            .collect()
        )

    brute_force_lengths = dict(
        zip(*brute_force_best_fit(sorted(sizes[:900], reverse=True), SEQUENCE_COSTS))
    )
    assert get_sequence_lengths(900) == sorted(brute_force_lengths.values())
    single_block_lengths = dict(
        zip(*pack_best_fit(sorted(sizes, reverse=True), SEQUENCE_COSTS)[:2])
    )
    assert sum(get_sequence_lengths(len(sizes))) < 1.0005 * sum(
        single_block_lengths.values()
    )
