"""Parse web pages, including malformed HTML, into flat arrays of nodes."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tieweave.llm.html import markup

# Matches a comment, a declaration, a non-text element, or a tag. An unterminated token consumes the rest of the input.
_TOKEN = re.compile(
    r"<(?:!--(?:-?>|.*?(?:-->|\Z))|[!?][^>]*>?"
    rf"|({'|'.join(markup.OPAQUE_TAGS)})(?=[\s>])[^>]*(?:\Z|(?<!/)>.*?(?:</\1\s*>|\Z))"
    r"""|(/?[a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?)""",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_BLANK_LINE = re.compile(r"<br ?/?>\s*<br ?/?>", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#\d{20,};?")
_COLUMNS = (
    "parent",
    "depth",
    "kind",
    "hints",
    "style",
    "label",
    "chars",
    "link_chars",
    "stops",
)


@dataclass(frozen=True)
class Forest:
    """The DOM nodes of a batch of pages in document order, stored as one array per property.

    A node is a page root, an element that can be classified independently as content or boilerplate, or a text run.
    ``style`` is equal for elements with the same tag and class, and ``label`` is the node's effective annotation.
    """

    parent: np.ndarray
    depth: np.ndarray
    kind: np.ndarray
    hints: np.ndarray
    style: np.ndarray
    label: np.ndarray
    chars: np.ndarray
    link_chars: np.ndarray
    stops: np.ndarray
    # One (node index, block ID, text) tuple per text run. Runs in the same block share a block ID.
    runs: list[tuple[int, int, str]]

    @classmethod
    def parse(cls, pages: Iterable[str]) -> Forest:
        nodes, runs = [], []
        for page in pages:
            _PageParser(nodes, runs).read(page)
        return cls(*np.array(nodes, np.int64).reshape(-1, len(_COLUMNS)).T.copy(), runs)

    @cached_property
    def levels(self) -> list[np.ndarray]:
        """Node indices grouped by depth, starting with the roots."""
        return np.split(
            np.argsort(self.depth, kind="stable"),
            np.cumsum(np.bincount(self.depth))[:-1],
        )

    @cached_property
    def page(self) -> np.ndarray:
        return np.cumsum(self.depth == 0) - 1

    @cached_property
    def end(self) -> np.ndarray:
        """The exclusive end index of each node's subtree."""
        end = np.arange(1, len(self.parent) + 1)
        for level in reversed(self.levels):
            np.maximum.at(end, self.parent[level], end[level])
        return end

    def subtree_sum(self, values: np.ndarray) -> np.ndarray:
        prefix_sums = np.concatenate([[0], np.cumsum(values)])
        return prefix_sums[self.end] - prefix_sums[:-1]


class _PageParser:
    """Parses one page into nodes, inferring omitted optional end tags and ignoring unmatched ones."""

    def __init__(self, nodes: list[tuple], runs: list[tuple[int, int, str]]) -> None:
        self._nodes, self._runs = nodes, runs
        # Stack of open elements: tag; parent node, depth and label for its content; stack index of the nearest block.
        self._open = [("", len(nodes), 1, 0, 0)]
        self._places: dict[str, list[int]] = defaultdict(list)
        self._pending: list[str] = []
        self._link_chars = self._block = 0
        nodes.append((len(nodes), 0, markup.ROOT, 0, 0, 0, 0, 0, 0))

    def read(self, page: str) -> None:
        leading_text, *tokens = _TOKEN.split(
            _BLANK_LINE.sub("<hr>", page.removeprefix("\N{BYTE ORDER MARK}"))
        )
        self._pending.append(leading_text)
        for tag, attributes, text in zip(tokens[1::4], tokens[2::4], tokens[3::4]):
            if tag and tag[0] == "/":
                self._end(tag[1:].lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._pending.append(text)
                if self._places["a"]:
                    self._link_chars += len(text.strip())
        self._flush()

    def _start(self, tag: str, attributes: str) -> None:
        if tag in markup.VOID_TAGS:
            self._void(tag)
            return
        is_block = tag in markup.BLOCK_KINDS
        if is_block:
            self._break()
            while self._open[stack_index := self._open[-1][-1]][
                0
            ] in markup.CLOSED_BY.get(tag, markup.CLOSED_BY_BLOCKS):
                self._close(stack_index)
        elif attributes.endswith(('"/', "'/", " /")) or attributes == "/":
            return
        hints, style, annotation = markup.describe(tag, attributes)
        _, node, depth, label, block_index = self._open[-1]
        if is_block or hints & markup.INLINE_BOILERPLATE_MASK:
            self._flush()
            label = label if annotation is None else annotation
            self._nodes.append(
                (
                    node,
                    depth,
                    markup.BLOCK_KINDS.get(tag, markup.INLINE),
                    hints,
                    style,
                    label,
                    0,
                    0,
                    0,
                )
            )
            node, depth = len(self._nodes) - 1, depth + 1
        self._places[tag].append(len(self._open))
        self._open.append(
            (tag, node, depth, label, len(self._open) if is_block else block_index)
        )

    def _void(self, tag: str) -> None:
        if tag == "hr":
            self._break()
        elif tag == "br":
            self._pending.append(" ")

    def _end(self, tag: str) -> None:
        stack_indices = self._places.get(tag)
        if tag in markup.BLOCK_KINDS:
            self._break()
            if stack_indices:
                self._close(stack_indices[-1])
        elif stack_indices and stack_indices[-1] > self._open[-1][-1]:
            if self._open[stack_indices[-1] - 1][1] != self._open[-1][1]:
                self._flush()
            self._close(stack_indices[-1])

    def _close(self, stack_index: int) -> None:
        while len(self._open) > stack_index:
            self._places[self._open.pop()[0]].pop()

    def _break(self) -> None:
        self._flush()
        self._block += 1

    def _flush(self) -> None:
        """Flush buffered text into a new node. Blank text creates no node and only separates adjacent runs."""
        if not self._pending:
            return
        text = "".join(
            [_decode_entities(part) if "&" in part else part for part in self._pending]
        )
        _, node, depth, label, _ = self._open[-1]
        if chars := len(text.strip()):
            punct_count = sum(map(text.count, markup.PUNCTUATION))
            self._nodes.append(
                (
                    node,
                    depth,
                    markup.TEXT,
                    0,
                    0,
                    label,
                    chars,
                    min(self._link_chars, chars),
                    punct_count,
                )
            )
            node = len(self._nodes) - 1
        self._runs.append((node, self._block, text))
        self._pending, self._link_chars = [], 0


def _decode_entities(text: str) -> str:
    return html.unescape(_OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text))
