"""Group exact and near-duplicate documents using MinHash LSH."""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtide.llm.batches import Columns, make_text_udf, encode_utf8
from railtide.llm.distinct import TEXT_ORDER, DistinctTexts
from railtide.llm.minhash import MinHash
from railtide.llm.similarity import (
    TILE_BYTES,
    build_candidate_pools,
    find_similar_groups,
)
from railtide.llm.workspace import Workspace
from railtide.relational import select
from railtide.storage.scratch import materialize

# 51 bands of 5 hashes: the false negative rate at the threshold is below one in a million.
DOCUMENT_MINHASH = MinHash.tuned(threshold=0.75, max_hashes=260, miss_rate=1e-6)


def group_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = DOCUMENT_MINHASH,
    *,
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the smallest ID in the document's group) and ``kept``.

    Two documents match if the Jaccard similarity of their word shingles, after ASCII lowercasing, meets the threshold.
    Candidate pairs come from LSH banding, are filtered by signature and are then verified against the full sets. Each
    group is a connected component of the matches. ``tile_bytes`` limits the text held in memory per comparison step
    and does not affect the result.

    - Exactly one row per group is marked ``kept``: the one with the smallest ID, even if that row has duplicates.
    - A text shorter than the shingle size counts as one shingle. Long texts are not truncated.
    - Null, empty and blank texts are always kept and never match anything, including their exact duplicates.
    - Null IDs sort last. Empty input returns an empty DataFrame.
    """
    lsh_udf = make_text_udf(
        partial(_compute_lsh_buckets, minhash), "n_shingles long, buckets array<long>"
    )
    with Workspace(docs.sparkSession) as workspace:
        texts = DistinctTexts(docs, lsh_udf(encode_utf8()), workspace)
        pools = build_candidate_pools(
            select(texts.table, node="text_id", buckets="summary.buckets"), workspace
        )
        candidates = texts.fetch(select(pools, text_id="node").distinct())
        candidate_texts = workspace.save(
            select(candidates, "text", node="text_id", rank=f"struct({TEXT_ORDER})"),
            "pooled-texts",
        )
        groups = find_similar_groups(
            pools, candidate_texts, minhash, workspace, tile_bytes
        )
        results = select(
            texts.addressed(select(groups, "first", text_id="node")),
            *("digest", "salts", "doc_id", "summary.n_shingles"),
            component_id="coalesce(first.doc_id, doc_id)",
            leads="coalesce(first.text_id = text_id, true)",
        )
        annotated_docs, result_col_name = texts.attach(
            materialize(results, "near-duplicates")
        )

    result = F.col(result_col_name)
    is_blank = result["n_shingles"] == 0
    output_columns = {
        "n_shingles": result["n_shingles"],
        "component_id": F.when(is_blank, F.col("doc_id")).otherwise(
            result["component_id"]
        ),
        "kept": is_blank | (result["leads"] & result["is_first"]),
    }
    return annotated_docs.withColumns(output_columns).drop(result_col_name)


def _compute_lsh_buckets(minhash: MinHash, texts: pa.Array) -> Columns:
    shingle_sets = minhash.shingle_sets(texts)
    return {
        "n_shingles": shingle_sets.lengths,
        "buckets": minhash.buckets(shingle_sets).to_lists(),
    }
