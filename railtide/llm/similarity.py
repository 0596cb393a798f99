"""Cluster near-duplicate texts from MinHash collisions without enumerating the pairs in each bucket.

Overlapping buckets are merged into candidate *pools*, so each text is shuffled roughly once instead of once per band.
A task takes one *tile* of a pool, compares signatures, verifies candidates against the full shingle sets, skips pairs
that are already connected and emits only a spanning forest. Almost every pool fits in one tile. Oversized pools are
handled in three steps, without missing any edge:

1. Hash-partition the pool into tiles twice, independently. This connects any large near-duplicate cluster in linear
   time.
2. Apply prefix filtering (Bayardo et al., 2007): two similar sets must share one of their rarest shingles. Rare
   shingles that span components define smaller pools, which separates any number of texts that share only boilerplate.
3. In each refined pool, select members that cover an endpoint of every missing edge and compare them with all other
   members, tile by tile.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from railtide.llm.batches import Columns, map_groups, make_text_udf, with_struct_fields
from railtide.llm.components import connected_components
from railtide.llm.minhash import MinHash
from railtide.llm.ragged import Ragged
from railtide.llm.workspace import (
    Workspace,
    coalesce_aggregate,
    coalesce_like_source,
    join_aggregate,
)
from railtide.relational import aggregate, with_columns, select

TILE_BYTES = 1 << 22

# Fixed overhead added to each member's text size, to bound the number of members and comparisons per tile.
_MEMBER_BYTES = 1 << 13

_MEMBER_COLUMNS = ("node", "component", "weight")
_SHINGLE_KEY = ("pool", "shingle")
_HAS_MULTIPLE_COMPONENTS = "min(component) != max(component)"


def build_candidate_pools(df: DataFrame, workspace: Workspace) -> DataFrame:
    """Map (``node``, ``buckets``) rows to (``pool``, ``node``) rows. Any two nodes that share a bucket share a pool."""
    entries = select(df, "node", bucket="explode(buckets)")
    shared_buckets = (
        aggregate(entries, ["bucket"], leader="min(node)", size="count(*)")
        .where("size > 1")
        .drop("size")
    )
    collisions = (
        join_aggregate(entries, shared_buckets, ["bucket"])
        .select("leader", "node")
        .distinct()
    )
    collisions = workspace.save(coalesce_aggregate(collisions), "collisions")
    return workspace.save(
        coalesce_aggregate(_with_pools(collisions).select("pool", "node").distinct()),
        "pools",
    )


def find_similar_groups(
    pools: DataFrame,
    contents: DataFrame,
    minhash: MinHash,
    workspace: Workspace,
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Return ``node``, ``rank`` and ``first``, the minimum rank reachable from the node through verified edges.

    ``contents`` must be a materialized table with ``node``, a unique ``rank`` and binary ``text`` for all pooled nodes.
    """
    members = pools.join(
        select(contents, "node", weight=f"length(text) + {_MEMBER_BYTES}L"), "node"
    )
    pool_sizes = aggregate(
        members, ["pool"], tiles=f"ceil(sum(weight) / {tile_bytes:d})"
    )
    oversized_pools = workspace.save(
        coalesce_aggregate(pool_sizes.where("tiles > 1")), "crowded-pools"
    )

    replicated = select(
        pools.join(oversized_pools, "pool", "left"),
        "*",
        deal="explode(if(tiles IS NULL, array(0), array(0, 1)))",
    )
    tile_expr = "xxhash64(pool, deal, pmod(xxhash64(deal, node), tiles))"
    tiles = select(replicated, "node", tile=tile_expr, component="node", seeks="true")
    components = connected_components(
        _confirmed_links(tiles, contents, minhash), workspace
    )

    if not oversized_pools.isEmpty():
        oversized_pool_members = _with_components(
            pools.join(oversized_pools, "pool", "left_semi"), components
        )
        shingle_sets = workspace.save(
            _with_shingles(oversized_pool_members, contents, minhash), "shingle-sets"
        )
        rare_shingles = workspace.save(
            coalesce_like_source(
                _select_rare_shingles(shingle_sets, minhash), shingle_sets
            ),
            "rare-shingles",
        )
        if not rare_shingles.where("leads").isEmpty():
            edges = _confirmed_links(
                _build_grid_tiles(_refine_pools(rare_shingles, workspace), tile_bytes),
                contents,
                minhash,
            )
            components = connected_components(components.union(edges), workspace)

    ranked_nodes = _with_components(contents.select("node", "rank"), components)
    min_ranks = coalesce_aggregate(
        aggregate(ranked_nodes, ["component"], first="min(rank)")
    )
    return join_aggregate(ranked_nodes, min_ranks, ["component"]).drop("component")


def _with_pools(collisions: DataFrame) -> DataFrame:
    """Add ``pool`` to (``leader``, ``node``) rows: the minimum leader over the buckets containing the row's leader."""
    pools = coalesce_aggregate(
        aggregate(collisions, ["node"], pool="min(leader)")
    ).withColumnRenamed("node", "leader")
    return join_aggregate(collisions, pools, ["leader"])


def _with_components(nodes: DataFrame, components: DataFrame) -> DataFrame:
    return with_columns(
        nodes.join(components, "node", "left"), component="coalesce(component, node)"
    )


def _with_shingles(
    members: DataFrame, contents: DataFrame, minhash: MinHash
) -> DataFrame:
    """Add each member's ``weight``, ``shingles`` and shingle count (``size``)."""

    def compute_shingles(texts: pa.Array) -> Columns:
        shingle_sets = minhash.shingle_sets(texts)
        return {
            "size": shingle_sets.lengths,
            "shingles": Ragged(
                shingle_sets.values.view(np.int64), shingle_sets.offsets
            ).to_lists(),
        }

    shingle_struct = make_text_udf(compute_shingles, "size long, shingles array<long>")(
        "text"
    )
    texts = coalesce_like_source(
        members.join(contents.select("node", "text"), "node"), contents
    )
    return with_struct_fields(
        with_columns(texts, weight=f"length(text) + {_MEMBER_BYTES}L"), shingle_struct
    ).drop("text")


def _select_rare_shingles(shingle_sets: DataFrame, minhash: MinHash) -> DataFrame:
    """Select each member's shingles that could be the rarest one shared with a similar member of another component.

    The pair's overlap is then limited to that shingle and the more frequent ones. At threshold ``t``, the overlap must
    cover ``t`` of each set and ``2t / (1 + t)`` of the smaller one; ``leads`` flags shingles that meet the latter bound.
    """
    postings = select(
        shingle_sets, "pool", *_MEMBER_COLUMNS, "size", shingle="explode(shingles)"
    )
    shared_shingles = (
        aggregate(
            postings, _SHINGLE_KEY, holders="count(*)", crosses=_HAS_MULTIPLE_COMPONENTS
        )
        .where("crosses")
        .drop("crosses")
    )
    frequency_rank = (
        "row_number() OVER (PARTITION BY pool, node ORDER BY holders DESC, shingle)"
    )
    ranked = with_columns(
        join_aggregate(postings, shared_shingles, _SHINGLE_KEY),
        most_shared=f"bigint({frequency_rank})",
    )
    numerator, denominator = minhash.ratio.as_integer_ratio()
    rare_shingles = ranked.where(f"most_shared * {denominator} >= size * {numerator}")
    return select(
        rare_shingles,
        *_SHINGLE_KEY,
        *_MEMBER_COLUMNS,
        leads=f"most_shared * {numerator + denominator} >= size * {2 * numerator}",
    )


def _refine_pools(rare_shingles: DataFrame, workspace: Workspace) -> DataFrame:
    """Regroup members into pools by the rare shingles that have ``leads`` set for at least one member.

    Every missing edge falls within a pool where one of its endpoints has ``leads`` set.
    """
    shingle_leaders = aggregate(
        rare_shingles,
        _SHINGLE_KEY,
        leader="min(node) FILTER (WHERE leads)",
        crosses=_HAS_MULTIPLE_COMPONENTS,
    )
    candidates = join_aggregate(
        rare_shingles,
        shingle_leaders.where("crosses AND leader IS NOT NULL"),
        _SHINGLE_KEY,
    )
    collisions = workspace.save(
        coalesce_aggregate(
            aggregate(candidates, ["leader", *_MEMBER_COLUMNS], leads="any(leads)")
        ),
        "rare-collisions",
    )
    members = aggregate(
        _with_pools(collisions), ["pool", *_MEMBER_COLUMNS], leads="any(leads)"
    )
    return workspace.save(coalesce_aggregate(members), "finer-pools")


def _build_grid_tiles(members: DataFrame, tile_bytes: int) -> DataFrame:
    """Build a tile grid per pool, partitioning the probe members across rows and all members across columns.

    Every missing edge has an endpoint with ``leads`` set and an endpoint outside the largest component. Whichever of
    these two sets has the lower total weight is used as the probe side.
    """
    weights = aggregate(
        members,
        ["pool", "component"],
        weight="sum(weight)",
        led="sum(if(leads, weight, 0))",
    )
    weight_outside_largest = "sum(weight) - max(weight)"
    grids = aggregate(
        coalesce_aggregate(weights),
        ["pool"],
        largest="max(struct(weight, component)).component",
        leaders_seek=f"sum(led) < {weight_outside_largest}",
        height=f"ceil(2 * least(sum(led), {weight_outside_largest}) / {tile_bytes:d})",
        width=f"ceil(2 * sum(weight) / {tile_bytes:d})",
    )
    grid_members = join_aggregate(
        members, coalesce_aggregate(grids.where("height > 0")), ["pool"]
    )
    grid_members = with_columns(
        grid_members, y="pmod(xxhash64(node), height)", x="pmod(xxhash64(node), width)"
    )
    row_tiles = (
        "explode(transform(sequence(0L, width - 1), each -> xxhash64(pool, y, each)))"
    )
    column_tiles = (
        "explode(transform(sequence(0L, height - 1), each -> xxhash64(pool, each, x)))"
    )
    probes = grid_members.where("if(leaders_seek, leads, component != largest)")
    probes = select(probes, "node", "component", tile=row_tiles, seeks="true")
    return probes.unionByName(
        select(grid_members, "node", "component", tile=column_tiles, seeks="false")
    )


def _confirmed_links(
    tiles: DataFrame, contents: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return verified edges between components by comparing each tile's probes (``seeks``) with its other members."""
    kernel = partial(_link_tiles, minhash, minhash.least_agreement)
    tile_texts = tiles.join(contents.select("node", "text"), "node").drop("node")
    return map_groups(tile_texts, "tile", "text", kernel, "node long, component long")


def _link_tiles(
    minhash: MinHash, least_agreement: int, batch: pa.RecordBatch, offsets: np.ndarray
) -> Columns:
    shingle_sets = minhash.shingle_sets(batch["text"])
    # Comparing one byte per MinHash value is enough: collisions only send a few extra pairs to the exact check.
    signatures = minhash.signatures(shingle_sets).astype(np.uint8)
    is_probe = batch["seeks"].to_numpy(zero_copy_only=False)
    old_labels = batch["component"].to_numpy()
    new_labels, (numerator, denominator) = (
        old_labels.copy(),
        minhash.ratio.as_integer_ratio(),
    )
    distinct_shingles, shingle_ids = np.unique(shingle_sets.values, return_inverse=True)
    in_probe_set = np.zeros(len(distinct_shingles), bool)
    set_sizes = shingle_sets.lengths

    def count_shared_shingles(probe: int, start: int, stop: int) -> np.ndarray:
        """Count the shingles that each tile member shares with the probe."""
        probe_shingles = shingle_ids[
            shingle_sets.offsets[probe] : shingle_sets.offsets[probe + 1]
        ]
        bounds = shingle_sets.offsets[start : stop + 1]
        in_probe_set[probe_shingles] = True
        overlaps = np.add.reduceat(
            in_probe_set[shingle_ids[bounds[0] : bounds[-1]]],
            bounds[:-1] - bounds[0],
            dtype=np.int64,
        )
        in_probe_set[probe_shingles] = False
        return overlaps

    for start, stop in pairwise(offsets.tolist()):
        components = new_labels[start:stop]
        unvisited = np.ones(stop - start, bool)
        for probe in np.flatnonzero(is_probe[start:stop]).tolist():
            unvisited[probe] = False
            candidates = np.flatnonzero(unvisited & (components != components[probe]))
            if len(candidates):
                candidates = candidates[
                    (signatures[start + candidates] == signatures[start + probe]).sum(1)
                    >= least_agreement
                ]
            if len(candidates):
                overlaps = count_shared_shingles(start + probe, start, stop)[candidates]
                union_sizes = (
                    set_sizes[start + probe] + set_sizes[start + candidates] - overlaps
                )
                matched_labels = components[
                    np.append(
                        candidates[overlaps * denominator >= union_sizes * numerator],
                        probe,
                    )
                ]
                components[(components == matched_labels[:, None]).any(axis=0)] = (
                    matched_labels.min()
                )
    return {
        "node": old_labels[old_labels != new_labels],
        "component": new_labels[old_labels != new_labels],
    }
