"""Build a Merkle manifest for a dataset: a root hash over all rows and an inclusion proof for each row.

Each source has its own Merkle tree, and a top-level tree combines the source roots. The leaves of each tree are
partitioned into *superblocks*, which are subtrees of bounded size. Only superblock roots are reduced across the
cluster. The upper-level proof nodes are then propagated back down and cogrouped with each superblock's leaves, so a
single task can build their proofs and recompute the root from each one.

Digests are lowercase hex SHA-256. A parent node is the digest of its children's concatenated hex strings.
"""

from collections.abc import Mapping, Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import DataFrame

from railtide.functions import Sql
from railtide.llm.workspace import Workspace, coalesce_aggregate, join_aggregate
from railtide.relational import (
    aggregate,
    with_columns,
    with_row_number,
    select,
    union_all,
)
from railtide.storage.scratch import materialize

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_DIGEST_CHARS = 64
_SUPERBLOCK_KEY = ("tree", "block")
_EMPTY_PROOF_PATH = (
    "CAST(array() AS ARRAY<STRUCT<run: STRING, place: INT, in_source: BOOLEAN>>)"
)
_MANIFEST_SCHEMA = """
    doc_id long, has_id boolean, leaf string, subroot string, root string, siblings array<string>, places array<int>,
    folded_root string
"""


def leaf_digest(fields: Sequence[str] = LEAF_FIELDS) -> Sql:
    """Return SQL for a row's leaf hash, encoding each field as ``<byte length>:<text>``, or ``-`` if null."""
    string_exprs = (f"string(`{name}`)" for name in fields)
    encoded_exprs = (
        f"coalesce(concat(octet_length({expr}), ':', {expr}), '-')"
        for expr in string_exprs
    )
    return f"sha2(concat({', '.join(encoded_exprs)}), 256)"


def build_manifest(
    docs: DataFrame,
    *,
    fields: Sequence[str] = LEAF_FIELDS,
    received: Mapping[str, str] | None = None,
    arity: int = 16,
    superblock_levels: int = 3,
) -> DataFrame:
    """Return each row's ``doc_id``, ``leaf``, source ``subroot``, ``root``, proof, ``folded_root`` and ``verified``.

    Leaves are sorted by ID within each source, and subroots by source in byte order. At each level, every *run* of
    ``arity`` consecutive nodes is hashed into a parent until one node remains; the last run may be shorter. A proof
    has one entry per level up to the root: ``siblings`` holds the run's other digests, concatenated, and ``places``
    holds the node's zero-based index in the run.

    To audit a copy of the dataset, pass ``received`` as a mapping from fields to the columns with the copy's values.
    ``folded_root`` is the root recomputed from the received row and its proof, and ``verified`` is true if it equals
    ``root``. Each task holds ``arity ** superblock_levels`` leaves at a time; this batching does not affect the result.

    - Null sources and IDs sort first. Null and the empty string hash differently, and long texts are not truncated.
    - Rows with the same ID are ordered by leaf hash. Duplicate rows get separate, adjacent leaves.
    - A source's only leaf is also its subroot. Single-row input has an empty proof, and empty input an empty manifest.
    - Other columns are ignored.
    """
    if arity < 2 or superblock_levels < 1:
        raise ValueError("arity must be at least 2, and superblock_levels positive")
    if unknown_fields := set(received or ()) - set(fields):
        raise ValueError(f"{sorted(unknown_fields)} are not among the fields")

    def reduce_block(block: pd.DataFrame) -> pd.DataFrame:
        return _reduce_superblock(block, arity, superblock_levels)

    def build_proofs(
        block: pd.DataFrame, block_upper_nodes: pd.DataFrame
    ) -> pd.DataFrame:
        return _build_superblock_proofs(
            block, block_upper_nodes, arity, superblock_levels
        )

    received_leaf = (
        leaf_digest([received.get(name, name) for name in fields])
        if received
        else "string(NULL)"
    )
    leaves = select(
        docs,
        tree="coalesce(concat('+', source), '')",
        has_id="doc_id IS NOT NULL",
        doc_id="bigint(coalesce(doc_id, 0))",
        leaf=leaf_digest(fields),
        received=received_leaf,
        copy="monotonically_increasing_id()",
    )
    with Workspace(docs.sparkSession) as workspace:
        leaves = with_row_number(
            workspace.save(leaves, "leaves"),
            ["has_id", "doc_id", "leaf", "copy"],
            within=["tree"],
        )
        leaves = with_columns(
            leaves.drop("copy"), block=f"(row_no - 1) div {arity**superblock_levels}"
        )
        superblocks = materialize(leaves, "ordered-leaves").groupBy(*_SUPERBLOCK_KEY)
        block_roots = workspace.save(
            superblocks.applyInPandas(
                reduce_block, "tree string, block long, top string, sole string"
            ),
            "tops",
        )
        upper_nodes = materialize(
            _build_upper_proof_nodes(block_roots, arity, workspace), "outer-nodes"
        )
    proofs = superblocks.cogroup(upper_nodes.groupBy(*_SUPERBLOCK_KEY)).applyInPandas(
        build_proofs, _MANIFEST_SCHEMA
    )
    return with_columns(
        proofs, doc_id="if(has_id, doc_id, NULL)", verified="folded_root = root"
    ).drop("has_id")


def verify_rows(df: DataFrame, fields: Sequence[str] = LEAF_FIELDS) -> DataFrame:
    """Add ``folded_root`` and ``verified`` to a DataFrame with ``siblings``, ``places`` and a trusted ``root``.

    Rows are checked independently, so this works on any subset of a dataset. Rows without a proof fail verification.
    """
    offset_expr = f"{_DIGEST_CHARS} * step.places"
    parent_expr = f"sha2(concat(left(step.siblings, {offset_expr}), node, substr(step.siblings, {offset_expr} + 1)), 256)"
    root_expr = f"aggregate(arrays_zip(siblings, places), {leaf_digest(fields)}, (node, step) -> {parent_expr})"
    recomputed = with_columns(
        df,
        folded_root=f"if(array_size(siblings) = array_size(places), {root_expr}, NULL)",
    )
    return with_columns(recomputed, verified="(folded_root = root) IS TRUE")


def _build_upper_proof_nodes(
    block_roots: DataFrame, arity: int, workspace: Workspace
) -> DataFrame:
    """For each superblock and ``level`` above it, return its ancestor's ``run`` and index (``place``) in that run."""
    with_width = join_aggregate(
        block_roots, aggregate(block_roots, ["tree"], width="count(*)"), ["tree"]
    )
    nodes = select(
        with_width, "tree", "width", position="block", node="if(width = 1, sole, top)"
    )
    source_levels, subroots = _reduce_trees(
        workspace.save(nodes, "nodes"), arity, workspace
    )

    sources = with_row_number(workspace.save(subroots, "subroots"), ["tree"])
    sources = workspace.save(
        select(sources, "node", source="tree", position="row_no - 1"), "sources"
    )
    nodes = select(sources, "position", "node", tree="''", width=f"{sources.count()}L")
    top_levels, root = _reduce_trees(nodes, arity, workspace)

    paths = _descend(
        top_levels,
        select(root, "tree", "height", path=_EMPTY_PROOF_PATH),
        arity,
        in_source=False,
    )
    paths = select(paths.join(sources, "position"), "path", tree="source").join(
        subroots.drop("node"), "tree"
    )
    paths = _descend(
        source_levels, workspace.save(paths, "source-paths"), arity, in_source=True
    )
    steps = paths.selectExpr(
        "tree", "position AS block", "posexplode(path) AS (level, step)"
    )
    return steps.select(*_SUPERBLOCK_KEY, "level", "step.*")


def _reduce_trees(
    nodes: DataFrame, arity: int, workspace: Workspace
) -> tuple[list[DataFrame], DataFrame]:
    """Reduce the trees bottom-up, returning each level's runs and each tree's root ``node`` and ``height``.

    ``nodes`` must contain the ``tree``, the zero-based ``position`` and the ``width`` (node count) of the level.
    """
    max_width = nodes.selectExpr("coalesce(max(width), 1)").first()[0]
    levels = [nodes]
    while arity ** (len(levels) - 1) < max_width:
        children = with_columns(
            levels[-1].where("width > 1"), parent=f"position div {arity}"
        )
        run_expr = (
            "array_join(sort_array(collect_list(struct(position, node))).node, '')"
        )
        runs = coalesce_aggregate(
            aggregate(children, ["tree", "width", "parent"], run=run_expr)
        )
        parent_exprs = {
            "position": "parent",
            "node": "sha2(run, 256)",
            "width": f"(width + {arity - 1}) div {arity}",
        }
        levels.append(
            workspace.save(select(runs, "tree", "run", **parent_exprs), "runs")
        )
    roots = (
        select(level.where("width = 1"), "tree", "node", height=str(i))
        for i, level in enumerate(levels)
    )
    return levels[1:], union_all(roots)


def _descend(
    levels: Sequence[DataFrame], roots: DataFrame, arity: int, in_source: bool
) -> DataFrame:
    """Compute the proof ``path`` of every bottom-level node by extending its root's path downward.

    Paths propagate from parent to child, which avoids skew: no join key, even the root, has more than ``arity`` rows.
    """
    roots = with_columns(roots, position="0L")
    paths = roots.where(f"height = {len(levels)}").drop("height")
    for height, runs in reversed(list(enumerate(levels))):
        index_expr = f"explode(sequence(0, int(length(run) div {_DIGEST_CHARS}) - 1))"
        children = select(
            runs.join(paths, ["tree", "position"]),
            "tree",
            "position",
            "run",
            "path",
            place=index_expr,
        )
        path_expr = f"array_prepend(path, struct(run, place, {in_source} AS in_source))"
        children = select(
            children, "tree", position=f"position * {arity} + place", path=path_expr
        )
        paths = children.unionByName(roots.where(f"height = {height}").drop("height"))
    return paths


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _build_local_levels(
    leaves: list[str], arity: int, min_levels: int
) -> tuple[list[list[str]], str]:
    """Build an in-memory tree with at least ``min_levels`` levels, and return each level's runs and the root."""
    levels, nodes = [], leaves
    while len(nodes) > 1 or len(levels) < min_levels:
        levels.append(
            [
                "".join(nodes[start : start + arity])
                for start in range(0, len(nodes), arity)
            ]
        )
        nodes = [_digest(run) for run in levels[-1]]
    return levels, nodes[0]


def _reduce_superblock(leaves: pd.DataFrame, arity: int, height: int) -> pd.DataFrame:
    """Return the superblock's full-height root (``top``) and the root for a single-superblock tree (``sole``)."""
    levels, unpadded_root = _build_local_levels(
        leaves.sort_values("row_no").leaf.tolist(), arity, 0
    )
    _, padded_root = _build_local_levels([unpadded_root], arity, height - len(levels))
    return leaves[list(_SUPERBLOCK_KEY)][:1].assign(top=padded_root, sole=unpadded_root)


def _build_superblock_proofs(
    leaves: pd.DataFrame, upper_nodes: pd.DataFrame, arity: int, height: int
) -> pd.DataFrame:
    leaves, upper_nodes = leaves.sort_values("row_no"), upper_nodes.sort_values("level")
    source_runs = upper_nodes.run[upper_nodes.in_source].tolist()
    levels, block_root = _build_local_levels(
        leaves.leaf.tolist(), arity, height if source_runs else 0
    )
    upper_steps = [
        _make_proof_step(run, index)
        for run, index in zip(upper_nodes.run, upper_nodes.place.tolist())
    ]
    proof_siblings = []
    proof_indices = []
    computed_roots = []
    for leaf_index, node in enumerate(
        leaves.received.where(leaves.received.notna(), leaves.leaf)
    ):
        ancestors = (
            divmod(leaf_index // arity**level, arity) for level in range(len(levels))
        )
        steps = [
            _make_proof_step(runs[parent], index)
            for runs, (parent, index) in zip(levels, ancestors)
        ] + upper_steps
        for siblings, index in steps:
            node = _digest(
                siblings[: index * _DIGEST_CHARS]
                + node
                + siblings[index * _DIGEST_CHARS :]
            )
        proof_siblings.append([siblings for siblings, _ in steps])
        proof_indices.append([index for _, index in steps])
        computed_roots.append(node)
    return leaves[["doc_id", "has_id", "leaf"]].assign(
        subroot=_digest(source_runs[-1]) if source_runs else block_root,
        root=_digest(upper_nodes.run.iloc[-1]) if len(upper_nodes) else block_root,
        siblings=proof_siblings,
        places=proof_indices,
        folded_root=computed_roots,
    )


def _make_proof_step(run: str, index: int) -> tuple[str, int]:
    return run[: index * _DIGEST_CHARS] + run[(index + 1) * _DIGEST_CHARS :], index
