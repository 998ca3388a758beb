"""Extract the main text from web pages.

Boosted trees predict the log-odds that each node's subtree contains main text. Classifying nodes independently could
keep a paragraph inside a dropped container, so decoding finds the most likely labeling in which every kept node has a
kept parent. A strongly negative container overrides a low-confidence paragraph, while several strongly positive
paragraphs can outweigh their wrapper's negative score.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tieweave.llm.html.boosting import BoostedTrees
from tieweave.llm.html.dom import Forest
from tieweave.llm.html.features import compute_node_features
from tieweave.llm.html.layouts import generate_annotated_pages
from tieweave.llm.samples import draw_sample
from tieweave.llm.workers import map_texts, sanitize_text

_LAYOUT_PAGES = 3000
_BLOCK_BYTES = 2**20


def train_extractor(
    annotated: DataFrame,
    html: str = "html",
    max_pages: int = 2000,
    max_bytes: int = 32 * 2**20,
) -> BoostedTrees:
    """Train on a sample capped at ``max_pages`` pages and ``max_bytes``, plus the built-in synthetic layouts.

    Annotate content elements with ``data-extract="keep"`` and boilerplate nested in them with ``data-extract="drop"``.
    """
    pages_df = annotated.select(
        sanitize_text(html).alias("text"), lit(1).alias("label")
    )
    pages, _ = draw_sample(pages_df, max_pages, max_bytes)
    return fit_extractor([*pages.to_pylist(), *generate_annotated_pages(_LAYOUT_PAGES)])


@cache
def default_extractor() -> BoostedTrees:
    """Return a model trained only on the built-in layouts. Training takes a few seconds and runs once per process."""
    return fit_extractor(generate_annotated_pages(_LAYOUT_PAGES))


def extract_text(
    pages: DataFrame, model: BoostedTrees | None = None, html: str = "html"
) -> DataFrame:
    """Add or replace the ``text`` column with the article's blocks in document order, separated by blank lines.

    HTML entities are decoded and whitespace within a block is collapsed. Pages are parsed in full regardless of length
    or depth, and malformed markup is repaired where possible. Null pages and pages without an article produce an empty
    string. All rows, including duplicates, and all other columns are preserved. No shuffle is required.
    """
    model = model or default_extractor()
    text = map_texts(
        lambda batch: pa.array(extract_main_texts(batch.to_pylist(), model)),
        html,
        "string",
        _BLOCK_BYTES,
    )
    return pages.withColumn("text", text)


def fit_extractor(pages: Sequence[str]) -> BoostedTrees:
    forest = Forest.parse(pages)
    has_text, has_main_text = (
        forest.subtree_sum(chars) > 0
        for chars in (forest.chars, forest.chars * forest.label)
    )
    return BoostedTrees.fit(
        np.ascontiguousarray(compute_node_features(forest)[:, has_text]),
        has_main_text[has_text],
    )


def extract_main_texts(pages: Sequence[str], model: BoostedTrees) -> list[str]:
    forest = Forest.parse(pages)
    keep_mask = decode(forest, model.logits(compute_node_features(forest))).tolist()
    node_to_page = forest.page.tolist()
    blocks: list[list[str]] = [[] for _ in pages]
    runs = (
        (node_to_page[node], block, text)
        for node, block, text in forest.runs
        if keep_mask[node]
    )
    for (page, _), block_runs in groupby(runs, key=lambda run: run[:2]):
        if words := "".join(text for _, _, text in block_runs).split():
            blocks[page].append(" ".join(words))
    return ["\n\n".join(texts) for texts in blocks]


def decode(forest: Forest, logits: np.ndarray) -> np.ndarray:
    """Return the node mask that maximizes total log-odds, subject to every kept node having a kept parent."""
    subtree_scores = logits.astype(float)
    for level in reversed(forest.levels[1:]):
        np.add.at(
            subtree_scores, forest.parent[level], np.maximum(subtree_scores[level], 0)
        )
    keep_mask = subtree_scores > 0
    for level in forest.levels[1:]:
        keep_mask[level] &= keep_mask[forest.parent[level]]
    return keep_mask
