"""Assign documents to shards using consistent hashing with bounded loads (Mirrokni et al., 2018).

Each shard owns many virtual nodes, and a key is assigned to the first node clockwise whose shard has spare capacity.
All keys on the arc (hash range) before a node probe the same sequence of nodes, so allocation needs only a row count
per arc. The result is a routing table that maps row ranges within each arc to shards, and its size depends only on
the ring.
"""

import hashlib
import math
from collections import deque
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railtide.llm.distinct import unused_column_name
from railtide.relational import with_row_number, create_small_df
from railtide.storage.scratch import materialize

MAX_RING_NODES = 1 << 21

# Skew threshold, as a multiple of the mean rows per arc. Only arcs with duplicate keys reach it.
_CROWDING = 32


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    *,
    key: str = "doc_id",
    virtual_nodes: int = 256,
    slack: float = 0.0,
) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's contiguous zero-based index within its shard.

    Without ``slack``, shard row counts differ by at most one. With it, a shard may exceed the mean by that fraction,
    and fewer rows move when shards or rows are added. Assignment depends only on the keys, not on row order or
    partitioning.

    Text is ignored: duplicate texts are not co-located, since a duplicate group may exceed any shard's capacity. Null
    is treated as an ordinary key. Rows with the same key each get a slot, in unspecified order, and hot keys are
    distributed across tasks. Empty input produces empty output.
    """
    if (
        min(n_shards, virtual_nodes) < 1
        or n_shards * virtual_nodes > MAX_RING_NODES
        or slack < 0
    ):
        raise ValueError(
            f"a ring needs 1 to {MAX_RING_NODES} nodes, and slack must not be negative"
        )
    positions, node_shards = _build_hash_ring(n_shards, virtual_nodes)

    @F.arrow_udf("int")
    def find_next_node(hashes: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(positions, hashes.to_numpy()) % len(positions), pa.int32()
        )

    key_str = F.col(key).cast("string")
    arc_col, position_col, route_col = (
        unused_column_name(docs, prefix) for prefix in ("arc", "place", "leg")
    )
    hashed_df = docs.withColumn(arc_col, find_next_node(F.xxhash64(key_str)))
    arc_counts = dict(hashed_df.groupBy(arc_col).count().collect())
    routes = _allocate_arcs_to_shards(arc_counts, node_shards, n_shards, slack)
    routes = create_small_df(
        docs.sparkSession,
        routes,
        "arc int, start long, stop long, shard int, first_slot long",
    )
    routes = routes.groupBy(F.col("arc").alias(arc_col)).agg(
        F.collect_list(F.struct("*")).alias(route_col)
    )

    max_rows = _CROWDING * math.ceil(sum(arc_counts.values()) / len(node_shards))
    numbered_df = _with_arc_positions(
        hashed_df,
        key_str,
        arc_col,
        position_col,
        [arc for arc, count in arc_counts.items() if count > max_rows],
    )
    matching_route = F.filter(
        route_col,
        lambda route: (route["start"] <= F.col(position_col))
        & (F.col(position_col) < route["stop"]),
    )[0]
    routed_df = numbered_df.join(F.broadcast(routes), arc_col, "left").withColumn(
        route_col, matching_route
    )
    slot = (
        F.col(route_col)["first_slot"] + F.col(position_col) - F.col(route_col)["start"]
    )
    return routed_df.withColumns(
        {"shard": F.col(route_col)["shard"], "slot": slot}
    ).drop(arc_col, position_col, route_col)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned as ``shard=<n>/``, with each shard's file names sorting in slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _with_arc_positions(
    df: DataFrame, name: Column, arc: str, place: str, crowded: list[int]
) -> DataFrame:
    """Number the rows of each arc from 0 in hash order.

    The skewed arcs listed in ``crowded`` are range-partitioned, splitting even rows that share a key.
    """
    row_index = (
        F.row_number().over(Window.partitionBy(arc).orderBy(F.xxhash64(name), name)) - 1
    )
    if not crowded:
        return df.withColumn(place, row_index)
    is_skewed = F.col(arc).isin(crowded)
    sort_keys = {
        "position": F.xxhash64(name),
        "name": name,
        "copy": F.monotonically_increasing_id(),
    }
    columns = {"arc": F.col(arc), "fields": F.struct("*"), **sort_keys}
    skewed_df = df.where(is_skewed).select(
        *(column.alias(alias) for alias, column in columns.items())
    )
    # Materialize first so that a retried task sends each duplicate to the same range partition.
    numbered_df = with_row_number(
        materialize(skewed_df, "crowded-arcs"), list(sort_keys), within=["arc"]
    )
    numbered_df = numbered_df.select("fields.*", (F.col("row_no") - 1).alias(place))
    return df.where(~is_skewed).withColumn(place, row_index).union(numbered_df)


def _build_hash_ring(n_shards: int, virtual_nodes: int) -> tuple[np.ndarray, list[int]]:
    """Return the sorted virtual node positions and their shards. Each position is independent of the other nodes."""
    node_keys = (
        f"{shard}/{node}".encode()
        for shard in range(n_shards)
        for node in range(virtual_nodes)
    )
    positions = np.frombuffer(
        b"".join(hashlib.blake2b(key, digest_size=8).digest() for key in node_keys),
        "<i8",
    )
    order = np.argsort(positions)
    return positions[order], (order // virtual_nodes).tolist()


def _allocate_arcs_to_shards(
    arc_counts: Mapping[int, int], node_shards: list[int], n_shards: int, slack: float
) -> list[dict]:
    """Allocate each arc's keys to shards, overflowing clockwise when a shard is full.

    Every arc tries its own node before any arc tries the next one, so few keys are displaced.
    """
    total_rows = sum(arc_counts.values())
    if slack:
        capacities = [math.ceil((1 + slack) * total_rows / n_shards)] * n_shards
    else:
        capacities = [
            total_rows // n_shards + (shard < total_rows % n_shards)
            for shard in range(n_shards)
        ]

    loads, routes = [0] * n_shards, []
    queue = deque((arc, arc, 0) for arc in sorted(arc_counts))
    while queue:
        arc, node, start = queue.popleft()
        shard = node_shards[node]
        stop = min(arc_counts[arc], start + capacities[shard] - loads[shard])
        if stop > start:
            routes.append(
                {
                    "arc": arc,
                    "start": start,
                    "stop": stop,
                    "shard": shard,
                    "first_slot": loads[shard],
                }
            )
            loads[shard] += stop - start
        if stop < arc_counts[arc]:
            queue.append((arc, (node + 1) % len(node_shards), stop))
    return routes
