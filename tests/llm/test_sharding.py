import hashlib
from bisect import bisect_left
from collections import Counter, deque

import pyarrow.parquet as pq
import pytest

from railtide.llm import sharding
from railtide.llm.sharding import assign_shards, write_shards
from tests.llm.samples import (
    make_edge_case_rows,
    collect_and_validate_rows,
    make_documents_df,
)


def get_shard_assignments(spark, n_rows, n_shards, partitions=4, **options):
    keys_df = spark.range(0, n_rows, 1, partitions).toDF("doc_id")
    return dict(
        assign_shards(keys_df, n_shards, **options).select("doc_id", "shard").collect()
    )


def test_shards_are_balanced_and_slots_are_contiguous(spark):
    rows = [
        *((doc_id, "a copy") for doc_id in range(300)),
        *[(7, "one key")] * 150,
        *make_edge_case_rows(),
    ]
    actual = collect_and_validate_rows(
        assign_shards(make_documents_df(spark, rows, clashing=True), 40),
        rows,
        ["shard", "slot"],
    )
    shard_sizes = Counter(row["shard"] for row in actual)
    assert (
        set(shard_sizes) == set(range(40))
        and max(shard_sizes.values()) - min(shard_sizes.values()) == 1
    )
    assert sorted((row["shard"], row["slot"]) for row in actual) == [
        (s, n) for s in range(40) for n in range(shard_sizes[s])
    ]


def test_assignments_match_sequential_consistent_hashing(spark):
    keys_df = spark.range(1003).toDF("doc_id")
    n_shards = 7
    vnodes = [(s, n) for s in range(7) for n in range(4)]
    digests = (
        (hashlib.blake2b(b"%d/%d" % vnode, digest_size=8).digest(), vnode[0])
        for vnode in vnodes
    )
    ring = sorted(
        (int.from_bytes(digest, "little", signed=True), shard)
        for digest, shard in digests
    )
    hashed_keys = keys_df.selectExpr("xxhash64(string(doc_id))", "doc_id").collect()
    pending = deque(
        sorted(
            (bisect_left(ring, (key_hash,)) % len(ring), key_hash, key)
            for key_hash, key in hashed_keys
        )
    )
    shards = [[] for _ in range(n_shards)]
    while pending:
        node, key_hash, key = pending.popleft()
        shard = ring[node][1]
        if len(shards[shard]) < 1003 // n_shards + (shard < 1003 % n_shards):
            shards[shard].append(key)
        else:
            pending.append(((node + 1) % len(ring), key_hash, key))
    expected = [
        (key, shard, slot)
        for shard, shard_keys in enumerate(shards)
        for slot, key in enumerate(shard_keys)
    ]
    assert sorted(
        map(tuple, assign_shards(keys_df, n_shards, virtual_nodes=4).collect())
    ) == sorted(expected)


def test_adding_a_shard_or_rows_reassigns_few_keys(spark):
    before = get_shard_assignments(spark, 40_000, 20)
    assert get_shard_assignments(spark, 40_000, 20, partitions=7) == before
    for after, max_moved_fraction in (
        (get_shard_assignments(spark, 40_000, 21), 0.12),
        (get_shard_assignments(spark, 41_000, 20), 0.04),
    ):
        assert sum(
            after[key] != shard for key, shard in before.items()
        ) < max_moved_fraction * len(before)


def test_rows_overflow_only_when_primary_shard_is_full(spark):
    unbounded = get_shard_assignments(spark, 1000, 10, virtual_nodes=3, slack=10)
    bounded = get_shard_assignments(spark, 1000, 10, virtual_nodes=3, slack=0.25)
    shard_sizes = Counter(bounded.values())
    assert max(shard_sizes.values()) == 125 < max(Counter(unbounded.values()).values())
    assert all(
        shard_sizes[primary_shard] == 125
        for key, primary_shard in unbounded.items()
        if bounded[key] != primary_shard
    )


def test_skewed_key_assignments_match_single_task_numbering(spark, monkeypatch):
    keys_df = spark.range(0, 9000, 1, 4).selectExpr(
        "if(id % 3 = 0, NULL, id) AS doc_id"
    )
    range_partitioned_df = assign_shards(keys_df, 7, virtual_nodes=32)
    assert len(range_partitioned_df.inputFiles()) > 0
    monkeypatch.setattr(sharding, "_CROWDING", 9000)
    assert Counter(range_partitioned_df.collect()) == Counter(
        assign_shards(keys_df, 7, virtual_nodes=32).collect()
    )


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(90).toDF("doc_id"), 3), str(tmp_path / "shards")
    )
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(30))


def test_rejects_zero_shards(spark):
    with pytest.raises(ValueError):
        assign_shards(make_documents_df(spark, []), 0)
