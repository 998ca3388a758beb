"""Language-independent features for classifying DOM nodes."""

from __future__ import annotations

from dataclasses import replace

import numpy as np

from tieweave.llm.arrays import find_run_starts
from tieweave.llm.html import markup
from tieweave.llm.html.dom import Forest

_ABSENT = -1
_WRAPPER_SHARE = 0.7

# When locating the article, this factor upweights text under content hints and downweights it under boilerplate hints.
_HINT_FACTOR = 8.0


def compute_node_features(forest: Forest) -> np.ndarray:
    """Return a feature matrix with one row per feature and one column per node."""
    chars = forest.subtree_sum(forest.chars)
    non_link_chars = chars - forest.subtree_sum(forest.link_chars)
    text_fraction = (
        non_link_chars / np.maximum(non_link_chars[forest.levels[0]], 1)[forest.page]
    )
    forest = _drop_wrapper_hints(forest, text_fraction)
    link_density = (chars - non_link_chars) / np.maximum(chars, 1)
    run_counts = forest.subtree_sum(forest.kind == markup.TEXT)
    paragraph_chars = _count_paragraph_chars(forest)
    hint_weights = _compute_hint_weights(forest)
    weighted_chars = forest.subtree_sum(
        (forest.chars - forest.link_chars) * hint_weights
    )
    features = [
        *_density_features(forest, chars, run_counts, text_fraction, link_density),
        paragraph_chars / np.maximum(non_link_chars, 1),
        weighted_chars / np.maximum(weighted_chars[forest.levels[0]], 1)[forest.page],
        *_position_features(forest, chars),
        *_sibling_features(forest, chars, run_counts, link_density),
        *_attribute_features(forest, text_fraction),
        *_landmark_path_features(forest, forest.kind == markup.TITLE, hint_weights),
        *_landmark_path_features(forest, paragraph_chars, hint_weights),
    ]
    return np.array(features, np.float32)


def _drop_wrapper_hints(forest: Forest, text_fraction: np.ndarray) -> Forest:
    """Clear boilerplate hints such as "nav-open" from wrappers.

    A wrapper contains most of the page's text, either together with the title or within a single article.
    """
    is_large = text_fraction >= _WRAPPER_SHARE
    is_article = is_large & np.isin(
        forest.kind, [markup.BLOCK_KINDS["article"], markup.BLOCK_KINDS["main"]]
    )
    contains_article = (
        forest.subtree_sum(is_article | (forest.kind == markup.TITLE)) > 0
    )
    title_counts = forest.subtree_sum(forest.kind == markup.TITLE)
    lacks_title = (title_counts == 0) & (
        title_counts[forest.levels[0]][forest.page] > 0
    )
    is_wrapper = is_large & contains_article & ~lacks_title
    return replace(
        forest,
        hints=np.where(is_wrapper, forest.hints & markup.CONTENT_MASK, forest.hints),
    )


def _density_features(
    forest: Forest,
    chars: np.ndarray,
    run_counts: np.ndarray,
    text_fraction: np.ndarray,
    link_density: np.ndarray,
) -> list:
    """Compute text length and density features for each node's subtree and its parent and grandparent subtrees."""
    parent = forest.parent
    grandparent = forest.parent[forest.parent]
    subtree_size = forest.end - np.arange(len(chars))
    features = [
        chars,
        run_counts,
        text_fraction,
        link_density,
        chars / subtree_size,
        chars / np.maximum(run_counts, 1),
    ]
    punct_density = forest.subtree_sum(forest.stops) / np.maximum(chars, 1)
    return [
        *features,
        punct_density,
        text_fraction[parent],
        link_density[parent],
        text_fraction[grandparent],
        link_density[grandparent],
    ]


def _position_features(forest: Forest, chars: np.ndarray) -> list:
    """Compute depth, node kinds, and the fraction of the page's text before and after each node."""
    root = forest.levels[0][forest.page]
    parent = forest.parent
    char_offsets = np.cumsum(forest.chars) - forest.chars
    chars_before = char_offsets - char_offsets[root]
    page_chars = np.maximum(chars[root], 1)
    kinds = [forest.kind, forest.kind[parent], forest.kind[parent[parent]]]
    return [
        forest.depth,
        *kinds,
        chars_before / page_chars,
        1 - (chars_before + chars) / page_chars,
    ]


def _sibling_features(
    forest: Forest, chars: np.ndarray, run_counts: np.ndarray, link_density: np.ndarray
) -> list:
    """Compute features for sibling position, the content of adjacent siblings, and repeated elements."""
    nodes = np.arange(len(chars))
    parent = forest.parent
    sibling_group = np.where(forest.depth > 0, parent, len(nodes) + nodes)
    order = np.argsort(sibling_group, kind="stable")
    group_starts = find_run_starts(sibling_group[order])
    group_sizes = np.diff(group_starts, append=len(nodes))
    rank, count, prev_sibling, next_sibling = (np.empty_like(nodes) for _ in range(4))
    rank[order], count[order] = nodes - np.repeat(group_starts, group_sizes), np.repeat(
        group_sizes, group_sizes
    )
    prev_sibling[order], next_sibling[order] = np.roll(order, 1), np.roll(order, -1)
    adjacent_features = [
        np.where(exists, values[sibling], _ABSENT)
        for exists, sibling in (
            (rank > 0, prev_sibling),
            (rank < count - 1, next_sibling),
        )
        for values in (
            chars,
            link_density,
            forest.kind,
            forest.hints & markup.BOILERPLATE_MASK > 0,
        )
    ]

    _, style_ids, style_counts = np.unique(
        sibling_group << 32 | forest.style, return_inverse=True, return_counts=True
    )
    # Comments and teasers appear as repeated siblings with the same tag and class, each with multiple text runs.
    item = _find_nearest_marked_ancestor(
        forest, (style_counts[style_ids] > 1) & (run_counts > 1)
    )
    item_features = [
        np.where(item >= 0, values[item], _ABSENT)
        for values in (style_counts[style_ids], forest.kind, link_density)
    ]
    return [
        rank,
        count - rank,
        count,
        style_counts[style_ids],
        chars / np.maximum(chars[parent], 1),
        *adjacent_features,
        *item_features,
    ]


def _attribute_features(forest: Forest, text_fraction: np.ndarray) -> list:
    """Compute hint features, including the fraction of page text under the nearest element with each hint.

    The fraction helps identify page wrappers, whose hints are uninformative.
    """
    hint_masks = np.array(
        [*markup.HINT_FLAGS.values(), markup.CONTENT_MASK, markup.BOILERPLATE_MASK]
    )
    nearest = _find_nearest_marked_ancestor(
        forest, (forest.hints[:, None] & hint_masks) > 0
    ).T
    article, (content, boilerplate) = (
        nearest[list(markup.HINT_FLAGS).index("article")],
        nearest[-2:],
    )
    title_counts = forest.subtree_sum(forest.kind == markup.TITLE)
    root = forest.levels[0][forest.page]
    page_has_hint = (
        forest.subtree_sum(ancestor >= 0)[root] > 0
        for ancestor in (article, content, boilerplate)
    )
    return [
        *np.where(nearest >= 0, text_fraction[nearest], _ABSENT),
        *(
            np.where(ancestor >= 0, forest.depth - forest.depth[ancestor], _ABSENT)
            for ancestor in (article, content, boilerplate)
        ),
        *(
            np.where(ancestor >= 0, title_counts[ancestor], _ABSENT)
            for ancestor in (article, boilerplate)
        ),
        np.sign(content - boilerplate),
        _find_nearest_marked_ancestor(
            forest, forest.kind == markup.BLOCK_KINDS["aside"]
        )
        >= 0,
        *page_has_hint,
    ]


def _compute_hint_weights(forest: Forest) -> np.ndarray:
    """Weight each node's text by its own and inherited hints, ignoring boilerplate hints that enclose the title."""
    is_boilerplate = (forest.hints & markup.BOILERPLATE_MASK > 0) & (
        forest.subtree_sum(forest.kind == markup.TITLE) == 0
    )
    in_content = (
        _find_nearest_marked_ancestor(forest, forest.hints & markup.CONTENT_MASK > 0)
        >= 0
    )
    return _HINT_FACTOR ** np.where(
        _find_nearest_marked_ancestor(forest, is_boilerplate) >= 0, -1, in_content
    )


def _landmark_path_features(
    forest: Forest, scores: np.ndarray, hint_weights: np.ndarray
) -> list:
    """Compute features of the tree path from the page's landmark to each node.

    The landmark is the node with the highest hint-weighted score. Ties go to the last node in document order.
    """
    nodes = np.arange(len(scores))
    landmark = np.lexsort((scores * hint_weights, forest.page))[
        forest.end[forest.levels[0]] - 1
    ][forest.page]
    lca_depth = forest.depth[
        _find_nearest_marked_ancestor(
            forest, (nodes <= landmark) & (landmark < forest.end)
        )
    ]
    features = (
        forest.depth[landmark] - lca_depth,
        forest.depth - lca_depth,
        nodes > landmark,
        hint_weights / hint_weights[landmark],
    )
    return [np.where(scores[landmark] > 0, values, _ABSENT) for values in features]


def _count_paragraph_chars(forest: Forest) -> np.ndarray:
    """Count the non-link characters directly in each node or in its child paragraphs."""
    container = np.where(
        forest.kind[forest.parent] == markup.PARAGRAPH,
        forest.parent[forest.parent],
        forest.parent,
    )
    return np.bincount(container, forest.chars - forest.link_chars, len(container))


def _find_nearest_marked_ancestor(forest: Forest, mask: np.ndarray) -> np.ndarray:
    """Return the nearest marked ancestor, including the node itself, for each node and mask column."""
    nearest = np.where(mask.T, np.arange(len(mask)), _ABSENT).T
    for level in forest.levels[1:]:
        nearest[level] = np.maximum(nearest[level], nearest[forest.parent[level]])
    return nearest
