"""Per-node features of a page outline: text, links, markup and sibling similarity.

This module does not classify content. Tags, class names and heading words are emitted as raw
features, and their weights are learned in training.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa

from plantspark.llm.arrays import lengths_to_offsets, segment_sums
from plantspark.llm.dom import Node
from plantspark.llm.words import make_byte_mask_table, to_utf8_buffer

_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_WORD = re.compile(r"\w+")
_NUMBER = re.compile(r"\d+")
_HEADING_LEVELS = {f"h{level}": level for level in range(1, 7)}
_PUNCTUATION = make_byte_mask_table(b".,;:!?")
_DIGITS = make_byte_mask_table(b"0123456789")
_FULL_STOPS = (".", "!", "?", "。")

# Longer headings are not treated as potential boilerplate.
_MAX_BOILERPLATE_HEADING_CHARS = 24


@dataclass(slots=True)
class OutlineNode:
    """An element with text, merged with any wrappers that contain only it. A leaf is one block of `text`.

    `tags` and `names` cover all merged elements. `previous` is the previous sibling's index, or -1.
    """

    parent: int
    depth: int
    previous: int
    tags: set[str] = field(default_factory=set)
    names: set[str] = field(default_factory=set)
    text: str = ""
    linked: int = 0
    level: int = 0
    size: int = 1


def build_outline(nodes: list[Node]) -> list[OutlineNode]:
    """Return a parsed page's outline nodes in preorder, each followed by its `size` - 1 descendants."""
    child_counts = [0] * len(nodes)
    for index in range(len(nodes) - 1, 0, -1):
        child_counts[nodes[index].parent] += bool(
            child_counts[index] or nodes[index].text
        )
    parts = [OutlineNode(-1, 0, -1)]
    dom_to_outline = {0: 0}
    last_children = {}
    for index, node in enumerate(nodes):
        if index and (child_counts[index] or node.text):
            parent = dom_to_outline[index] = dom_to_outline[node.parent]
            if child_counts[node.parent] > 1:
                parts.append(
                    OutlineNode(
                        parent, parts[parent].depth + 1, last_children.get(parent, -1)
                    )
                )
                dom_to_outline[index] = last_children[parent] = len(parts) - 1
            part = parts[dom_to_outline[index]]
            part.tags.add(node.tag)
            part.names.update(node.names.split())
            part.text, part.linked, part.level = (
                node.text,
                node.linked,
                _HEADING_LEVELS.get(node.tag, part.level),
            )
    for part in parts[:0:-1]:
        parts[part.parent].size += part.size
    return parts


@lru_cache(maxsize=4096)
def _name_tokens(name: str) -> tuple[str, ...]:
    words = [word.lower() for word in _NAME_TOKEN_PATTERN.findall(name)]
    return (
        *(f"name {word[:6]}" for word in words),
        *(f"ending {word[:6]}" for word in words[-1:]),
    )


def _heading_tokens(text: str) -> list[str]:
    words = (
        _WORD.findall(_NUMBER.sub("0", text.lower()))
        if len(text) <= _MAX_BOILERPLATE_HEADING_CHARS
        else ()
    )
    return [f"heading {word}" for word in words]


def tokens(parts: list[OutlineNode]) -> Iterator[set[str]]:
    """Yield each node's tokens: own, parent and previous-sibling tags, name and heading words, and leading symbol."""
    headings: list[list[str]] = []
    for index, part in enumerate(parts):
        previous_heading = headings[part.previous] if part.previous >= 0 else []
        headings.append(
            _heading_tokens(part.text)
            if part.level > 1
            else [] if part.level else previous_heading
        )
        node_tokens = {*headings[-1], *(f"tag {tag}" for tag in part.tags)}
        node_tokens.update(*map(_name_tokens, part.names))
        if part.size > 1 and parts[index + 1].level > 1:
            node_tokens.update(_heading_tokens(parts[index + 1].text))
        for relation, neighbour in (
            ("parent", part.parent),
            ("previous", part.previous),
        ):
            node_tokens.update(
                f"{relation} {tag}" for tag in parts[neighbour].tags if neighbour >= 0
            )
        if part.text and not part.text[0].isalnum():
            node_tokens.add(f"sign {part.text[0]}")
        yield node_tokens


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _log_scale(counts: np.ndarray, max_count: int) -> np.ndarray:
    return np.log1p(np.minimum(counts, max_count)) / np.log1p(max_count)


class _TreeBatch:
    """Concatenated page outlines with parent and sibling index arrays. A missing link points to the node itself."""

    def __init__(self, pages: Sequence[list[OutlineNode]]) -> None:
        self.parts = [part for page in pages for part in page]
        sizes = np.array(list(map(len, pages)))
        self.own = np.arange(len(self.parts))
        self.root = np.repeat(lengths_to_offsets(sizes)[:-1], sizes)
        parent, previous, self.size = self.values(
            lambda part: (part.parent, part.previous, part.size)
        )
        self.is_child, self.parent = parent >= 0, self.root + parent.clip(0)
        self.previous, self.following = (
            np.where(previous >= 0, self.root + previous, self.own),
            self.own.copy(),
        )
        self.following[self.previous[previous >= 0]] = self.own[previous >= 0]
        leaves = np.flatnonzero(self.size == 1)
        self.first_block, self.last_block = (
            leaves[np.searchsorted(leaves, self.own)],
            self.own + self.size - 1,
        )

    def values(self, getter: Callable[[OutlineNode], object]) -> np.ndarray:
        return np.array(list(map(getter, self.parts))).T

    def inside(self, values: np.ndarray) -> np.ndarray:
        return self.around(values, self.own)[1]

    def around(self, values: np.ndarray, scope: np.ndarray) -> np.ndarray:
        """Sum `values` before, inside and after each node's subtree, within `scope` (its parent or page root)."""
        boundaries = [scope, self.own, self.own + self.size, scope + self.size[scope]]
        return np.diff(lengths_to_offsets(values.astype(np.int64))[boundaries], axis=0)

    def of_children(self, values: np.ndarray | int) -> np.ndarray:
        return np.bincount(self.parent, values * self.is_child, len(self.parts))

    def likeness(self) -> np.ndarray:
        """Return a group id per node, shared by siblings with the same tags and names."""
        kind_ids: dict[tuple, int] = {}
        kinds = self.values(
            lambda part: kind_ids.setdefault(
                (*sorted(part.tags), *sorted(part.names)), len(kind_ids)
            )
        )
        return np.unique(self.parent * len(kind_ids) + kinds, return_inverse=True)[1]


def measures(pages: Sequence[list[OutlineNode]]) -> tuple[np.ndarray, np.ndarray]:
    """Return the features of all pages' nodes, scaled to roughly [0, 1], and each node's share of its page's text."""
    trees = _TreeBatch(pages)
    subtree_sum = trees.inside
    context_sums = trees.around
    parent = trees.parent
    root = trees.root
    chars, link_chars, level, n_names = trees.values(
        lambda part: (len(part.text), part.linked, part.level, len(part.names))
    )
    is_article, is_main = trees.values(
        lambda part: ("article" in part.tags, "main" in part.tags)
    )
    is_sentence = trees.values(lambda part: part.text.endswith(_FULL_STOPS))
    data, offsets = to_utf8_buffer(
        pa.array([part.text for part in trees.parts], pa.string())
    )
    n_punct, n_digits = (
        segment_sums(np.frombuffer(data.translate(t), bool), offsets)
        for t in (_PUNCTUATION, _DIGITS)
    )

    prose_chars = chars - link_chars
    text_len = subtree_sum(chars)
    n_blocks = subtree_sum(chars > 0)
    n_children = trees.of_children(1)
    prose_len = subtree_sum(prose_chars)
    link_density = _safe_divide(subtree_sum(link_chars), text_len)
    child_prose_len = trees.of_children(prose_chars)
    is_heading = (level > 0) & (link_density < 0.5)
    group_id = trees.likeness()
    group_size = np.bincount(group_id)[group_id]
    max_child_prose_len = np.zeros(len(child_prose_len))
    np.maximum.at(max_child_prose_len, root, child_prose_len)

    node_features = [
        _log_scale(prose_len, 5000),
        link_density,
        _log_scale(n_blocks, 100),
        _log_scale(
            _safe_divide(subtree_sum(prose_chars.clip(max=10_000) ** 2), prose_len),
            1000,
        ),
        _safe_divide(10 * subtree_sum(n_punct), text_len).clip(max=1),
        _safe_divide(subtree_sum(n_digits), text_len),
        *(
            _safe_divide(subtree_sum(flags), n_blocks)
            for flags in (is_sentence, 2 * link_chars > chars, is_heading)
        ),
        _log_scale(subtree_sum(is_heading), 4),
        _safe_divide(child_prose_len, prose_len),
        _safe_divide(
            trees.of_children(
                (group_size > 1) & (trees.size > 1) & ~is_heading[trees.first_block]
            ),
            n_children,
        ),
        _log_scale(n_children, 50),
        _log_scale(n_names, 4),
    ]
    siblings = (trees.previous, trees.following)
    neighbours = (trees.first_block, trees.last_block, *siblings, parent)
    neighbour_features = [
        _log_scale(group_size - 1, 20),
        _safe_divide(
            np.bincount(group_id, prose_len * trees.is_child)[group_id],
            prose_len[parent],
        ),
        _log_scale(prose_len[root], 5000),
        trees.is_child,
        is_heading[trees.first_block],
        *(
            values[neighbour]
            for values in (_log_scale(prose_len, 1000), link_density)
            for neighbour in neighbours
        ),
        *(
            (sibling != trees.own) * flag
            for sibling in siblings
            for flag in (1, group_id[sibling] == group_id)
        ),
    ]
    landmarks = (
        is_heading,
        is_article,
        is_main,
        child_prose_len == max_child_prose_len[root],
    )
    position_features = [
        *(
            _safe_divide(sums, prose_len[scope])
            for scope in (parent, root)
            for sums in context_sums(prose_chars, scope)
        ),
        *(
            counts > 0
            for scope in (parent, root)
            for counts in context_sums(is_heading & (level == 1), scope)
        ),
        *(counts > 0 for flags in landmarks for counts in context_sums(flags, root)),
    ]
    return np.column_stack(
        node_features + neighbour_features + position_features
    ).astype(np.float32), _safe_divide(text_len, text_len[root])
