"""Language-independent model features for each block of a page."""

import numpy as np

from railtide.llm.dom import HINT_KEYWORDS, TAGS_BY_KIND, Blocks

_BOILERPLATE_HINTS = tuple(name for name in HINT_KEYWORDS if name != "content")


def is_marked_boilerplate(blocks: Blocks) -> np.ndarray:
    """Return a mask of the nodes whose markup indicates boilerplate. Page-level wrappers are often false positives."""
    return blocks.of_kind("header", "form", "margin") | blocks.hinted(
        *_BOILERPLATE_HINTS
    )


def compute_node_features(blocks: Blocks) -> np.ndarray:
    """Return an ``(n_features, n_nodes)`` matrix of markup, subtree, sibling, position and ancestor features."""
    node_ids = np.arange(len(blocks.texts))
    parent = blocks.parent
    root = blocks.nearest(parent == node_ids)
    own_chars = np.array([len(text) for text in blocks.texts])
    is_boilerplate = is_marked_boilerplate(blocks)
    is_landmark = blocks.of_kind("landmark")
    is_headline = blocks.of_kind("headline")
    is_content = blocks.hinted("content") & ~is_boilerplate

    chars = blocks.below(own_chars)
    leaves = blocks.below(own_chars > 0)
    tags = blocks.below(blocks.tags)
    non_link_chars = chars - blocks.below(blocks.link_chars)
    link_density = 1 - _safe_ratio(non_link_chars, chars)
    page_share = _safe_ratio(non_link_chars, non_link_chars[root])
    headlines = blocks.below(is_headline & (link_density < 1))
    titles = blocks.below(blocks.is_title)
    landmarks = blocks.below(is_landmark)
    content_nodes = blocks.below(is_content)
    subtree = [
        page_share,
        link_density,
        leaves,
        headlines,
        titles,
        landmarks,
        content_nodes,
        blocks.below(blocks.controls),
    ]
    density = [
        chars,
        own_chars > 0,
        _safe_ratio(chars, tags),
        _safe_ratio(chars, leaves),
        _safe_ratio(non_link_chars, non_link_chars[parent]),
    ]

    depth = blocks.above(parent != node_ids)
    prefix_sums = [
        np.cumsum(values) - values
        for values in (own_chars, is_headline, blocks.is_title)
    ]
    prefix_sums = [totals - totals[root] for totals in prefix_sums]
    position = [
        depth,
        _safe_ratio(prefix_sums[0], chars[root]),
        *prefix_sums[1:],
        landmarks[root],
        content_nodes[root],
        headlines[root],
    ]

    markup = [blocks.of_kind(name) for name in TAGS_BY_KIND] + [
        blocks.above(blocks.hinted(name)) for name in HINT_KEYWORDS
    ]
    # An element marked as boilerplate with no article signals in its subtree is unlikely to be a page wrapper.
    is_pure_boilerplate = is_boilerplate & (titles + landmarks + content_nodes == 0)
    markup += [
        is_boilerplate,
        is_content,
        *map(
            blocks.above,
            (
                is_boilerplate,
                is_pure_boilerplate,
                is_boilerplate & (titles + headlines == 0),
                is_landmark,
            ),
        ),
    ]

    ancestor_features = []
    nearest_ancestors = map(
        blocks.nearest,
        (is_boilerplate, is_landmark | is_content, titles + headlines > 0),
    )
    for ancestor in (parent, parent[parent], *nearest_ancestors):
        ancestor_features += [values[ancestor] for values in subtree[:5]] + [
            depth - depth[ancestor]
        ]
    for has_headline in (titles > 0, headlines > 0):
        ancestor_features += _headline_branch_features(
            blocks, has_headline, [non_link_chars, leaves, page_share]
        )
    siblings = _sibling_features(
        blocks, [chars, link_density, titles + headlines], leaves
    )
    return np.array(
        [*markup, *subtree, *density, *siblings, *position, *ancestor_features],
        np.float32,
    )


def _headline_branch_features(
    blocks: Blocks, has_headline: np.ndarray, metrics: list[np.ndarray]
) -> list[np.ndarray]:
    """Return the ``metrics`` of the headline's branch under its lowest common ancestor with each node.

    For nodes in the article body, that branch is little more than the headline. For nodes outside the article, it is
    the whole article.
    """
    children = np.flatnonzero(
        has_headline & (blocks.parent != np.arange(len(has_headline)))
    )
    common_ancestor = blocks.nearest(has_headline)
    max_child_metrics = np.zeros((len(metrics), len(has_headline)))
    for row, values in zip(max_child_metrics, metrics):
        np.maximum.at(row, blocks.parent[children], values[children])
    return list(np.where(has_headline, 0, max_child_metrics[:, common_ancestor]))


def _sibling_features(
    blocks: Blocks, metrics: list[np.ndarray], leaves: np.ndarray
) -> list[np.ndarray]:
    """Return each node's sibling count, structural similarity to its siblings, and adjacent siblings' ``metrics``."""
    node_ids = np.arange(len(leaves))
    parent = blocks.parent
    next_sibling = blocks.end.clip(max=len(leaves) - 1)
    next_sibling = np.where(
        (blocks.end < blocks.end[parent]) & (parent != node_ids), next_sibling, -1
    )
    prev_sibling = np.full(len(leaves), -1)
    prev_sibling[next_sibling[next_sibling >= 0]] = node_ids[next_sibling >= 0]
    neighbour_metrics = [
        np.where(sibling >= 0, values[sibling], -1)
        for sibling in (prev_sibling, next_sibling)
        for values in metrics
    ]

    n_siblings = np.bincount(parent, parent != node_ids, len(leaves))[parent]
    group_key = (parent * len(TAGS_BY_KIND) + blocks.kind) * 2 + (leaves > 1)
    _, group_ids, group_sizes = np.unique(
        group_key, return_inverse=True, return_counts=True
    )
    # Comments and teasers appear as repeated similar containers, whereas an article is a sequence of leaves.
    n_repeated = np.where(leaves > 1, group_sizes[group_ids], 0)
    mean_chars = _safe_ratio(metrics[0][parent], n_siblings)
    return [
        *neighbour_metrics,
        n_siblings,
        mean_chars,
        _safe_ratio(group_sizes[group_ids], n_siblings),
        n_repeated,
        n_repeated[parent],
    ]


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
