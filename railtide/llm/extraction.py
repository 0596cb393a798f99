"""Extract the main text of web pages by classifying blocks with gradient-boosted trees.

The model predicts the log-odds that each node contains main text. Decoding then selects the most likely set of nodes
that includes the parent of every selected node. As a result, dropping a comment section also drops its paragraphs,
and a low-scoring wrapper is retained if it contains the article. Each page is parsed, scored and decoded in a single
task, with no shuffle.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtide.llm.batches import (
    Columns,
    arrow_schema,
    decode_utf8,
    make_text_udf,
    to_batch,
    encode_utf8,
    with_struct_fields,
)
from railtide.llm.boosted_trees import BoostedTrees
from railtide.llm.dom import Blocks
from railtide.llm.dom_features import is_marked_boilerplate, compute_node_features
from railtide.llm.page_layouts import compose_page
from railtide.llm.ragged import Ragged, lengths_to_offsets, build_struct_lists
from railtide.llm.workspace import Workspace
from railtide.relational import with_columns, select

_LABELLED_PAGE_SCHEMA = "html string, main_text string"

# Larger pages are excluded from training to bound the number of nodes in a sample. Extraction has no size limit.
_MAX_EXAMPLE_BYTES = 1 << 18
_FITTING_TASKS = 4


def fit_block_model(
    pages: DataFrame,
    *,
    max_pages: int = 300,
    n_layouts: int = 2000,
    n_trees: int = 20,
    depth: int = 7,
) -> BoostedTrees:
    """Fit on a hash-based sample of up to ``max_pages`` distinct pages (max 256 kB) plus ``n_layouts`` synthetic pages.

    If a page has a ``main_text``, its blocks are labelled by matching them against its lines. Otherwise labels are
    inferred from the markup where it is unambiguous, i.e. the page has exactly one innermost ``article`` or ``main``
    element containing an ``h1``. Synthetic pages cover the layouts such pages lack, so ``pages`` may be empty.
    """
    if min(max_pages, n_layouts) < 0 or min(n_trees, depth) < 1:
        raise ValueError(
            "max_pages and n_layouts must not be negative, and n_trees and depth positive"
        )
    spark = pages.sparkSession
    candidates = select(
        pages,
        "html",
        main_text="main_text" if "main_text" in pages.columns else "string(NULL)",
    )
    candidates = with_columns(
        candidates.where(f"octet_length(html) <= {_MAX_EXAMPLE_BYTES}"),
        lot="xxhash64(html, main_text)",
    )
    sampled_hashes = candidates.select("lot").distinct().orderBy("lot").limit(max_pages)
    sample = (
        candidates.join(F.broadcast(sampled_hashes), "lot")
        .dropDuplicates(["lot"])
        .drop("lot")
    )

    label_nodes_udf = make_text_udf(
        _label_nodes, "nodes array<struct<label: double, features: array<float>>>"
    )
    training_pages = (
        sample.union(generate_synthetic_pages(spark, n_layouts))
        .repartition(_FITTING_TASKS)
        .sortWithinPartitions("html")
    )
    nodes = training_pages.select(
        F.inline_outer(label_nodes_udf(encode_utf8("html"), "main_text")["nodes"])
    )
    with Workspace(spark) as workspace:
        examples = (
            workspace.save(nodes, "labelled-nodes").dropna().coalesce(_FITTING_TASKS)
        )
        if examples.isEmpty():
            raise ValueError(
                "no page is labelled; give some a main_text, or let layouts be composed"
            )
        classifier = GBTClassifier(
            maxIter=n_trees,
            maxDepth=depth,
            stepSize=0.5,
            minInstancesPerNode=10,
            featureSubsetStrategy="0.5",
            seed=0,
        )
        return BoostedTrees.of(
            classifier.fit(
                examples.withColumn("features", array_to_vector("features"))
            ),
            spark,
        )


def extract_main_text(pages: DataFrame, model: BoostedTrees) -> DataFrame:
    """Add ``text``, the main text extracted from ``html``, along with ``n_blocks`` and ``n_kept_blocks``.

    Character references are decoded, whitespace within a block is collapsed to single spaces, and the trimmed blocks
    are joined with newlines in document order. A ``br`` ends a block, and the headline is included in the text.

    - A null page or one without main text yields an empty string. Long and deeply nested pages are parsed in full.
    - Unclosed and unmatched tags are repaired much as in browsers. Scripts, styles and hidden elements are excluded.
    - Ties are resolved by dropping the block. Duplicate rows get identical text, and empty input gives empty output.
    """
    extract_udf = make_text_udf(
        partial(_extract_main_text_batch, model),
        "text string, n_blocks long, n_kept_blocks long",
    )
    return with_struct_fields(pages, extract_udf(encode_utf8("html")))


def generate_synthetic_pages(
    spark: SparkSession, n_pages: int, first_seed: int = 0
) -> DataFrame:
    """Generate ``html`` and ``main_text`` for pages with random layouts. Each page is deterministic given its seed."""
    schema = arrow_schema(_LABELLED_PAGE_SCHEMA)

    def generate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            markup, main_texts = zip(*map(compose_page, batch["id"].to_pylist()))
            yield to_batch(
                {"html": list(markup), "main_text": list(main_texts)}, schema
            )

    return spark.range(
        first_seed, first_seed + n_pages, numPartitions=_FITTING_TASKS
    ).mapInArrow(generate_partition, _LABELLED_PAGE_SCHEMA)


def decode(parents: np.ndarray, log_odds: np.ndarray) -> list[bool]:
    """Return a mask of the nodes that maximize total ``log_odds``, such that every selected node's parent is selected.

    Parents must precede their children in the input.
    """
    edges = list(enumerate(parents.tolist()))
    gains = log_odds.tolist()
    for node, parent in reversed(edges):
        if parent != node and gains[node] > 0:
            gains[parent] += gains[node]
    selected = [True] * len(edges)
    for node, parent in edges:
        selected[node] = selected[parent] and gains[node] > 0
    return selected


def _extract_main_text_batch(model: BoostedTrees, pages: pa.Array) -> Columns:
    blocks = Blocks.parse(decode_utf8(pages))
    selected = decode(blocks.parent, model.log_odds(compute_node_features(blocks)))
    selected_texts = [[] for _ in range(len(pages))]
    n_blocks = [0] * len(pages)
    for page_id, text, is_selected in zip(blocks.page.tolist(), blocks.texts, selected):
        n_blocks[page_id] += bool(text)
        if text and is_selected:
            selected_texts[page_id].append(text)
    return {
        "text": ["\n".join(texts) for texts in selected_texts],
        "n_blocks": n_blocks,
        "n_kept_blocks": list(map(len, selected_texts)),
    }


def _label_nodes(pages: pa.Array, main_texts: pa.Array) -> Columns:
    """Return training examples for nodes with a known label, which is 1 if the node's subtree contains main text."""
    blocks = Blocks.parse(decode_utf8(pages))
    lines = [set((text or "").split("\n")) - {""} for text in main_texts.to_pylist()]
    in_main_text = np.array(
        [
            text in lines[page_id]
            for page_id, text in zip(blocks.page.tolist(), blocks.texts)
        ]
    )
    has_ground_truth = main_texts.is_valid().to_numpy(zero_copy_only=False)[blocks.page]
    is_definite_main, is_possible_main = (
        blocks.below(np.where(has_ground_truth, in_main_text, inferred)) > 0
        for inferred in _infer_main_text_from_markup(blocks)
    )
    has_label = is_definite_main == is_possible_main
    matrix = compute_node_features(blocks).T[has_label]
    features = Ragged(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    ).to_lists()
    offsets = lengths_to_offsets(
        np.bincount(blocks.page[has_label], minlength=len(pages))
    )
    return {
        "nodes": build_struct_lists(
            offsets, label=is_definite_main[has_label].astype(float), features=features
        )
    }


def _infer_main_text_from_markup(blocks: Blocks) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the blocks that are definitely main text and possibly main text, based on markup alone."""
    is_article = blocks.of_kind("landmark") & (
        blocks.below(blocks.of_kind("headline")) > 0
    )
    is_article &= blocks.below(is_article) == 1
    has_single_article = (np.bincount(blocks.page, is_article) == 1)[blocks.page]
    is_ambiguous = is_marked_boilerplate(blocks) | blocks.of_kind(
        "box", "landmark", "list"
    )
    is_leaf = blocks.end == np.arange(len(blocks.end)) + 1
    is_definite_main = (
        has_single_article
        & is_leaf
        & is_article[blocks.nearest(is_ambiguous)]
        & (blocks.link_chars == 0)
    )
    return is_definite_main, ~has_single_article | (blocks.above(is_article) > 0)
