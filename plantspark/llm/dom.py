"""Parse possibly malformed HTML into a tree of block elements whose leaves are blocks of visible text."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

TEXT_TAG = "#text"

# HTML element categories: block (starts a new block), void (no end tag) and non-content (no visible prose).
_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre search section summary "
    "table td th tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title "
    "video".split()
)
_TRANSPARENT_TAGS = frozenset("html head body thead tbody tfoot".split())

# Open blocks that a start tag implicitly closes, in addition to paragraphs and headings.
_HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
_FRAGMENT_LINK_PATTERN = re.compile(r"#.")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True)
class Node:
    """An element, with its class, id and role values in `names`, or a block of `text` tagged `TEXT_TAG`.

    `linked` is the number of text characters inside links.
    """

    parent: int
    depth: int
    tag: str
    names: str = ""
    text: str = ""
    linked: int = 0


class _OpenElement(NamedTuple):
    tag: str
    block: int
    hidden: bool


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node(-1, 0, "body")]
        self._stack = [_OpenElement("body", 0, False)]
        self._open_tags = Counter()
        self._parts: list[str] = []
        self._linked = 0
        self._in_link = False
        self._after_break = False

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            block_index = self._stack[-1].block
            self.nodes.append(
                Node(
                    block_index,
                    self.nodes[block_index].depth + 1,
                    TEXT_TAG,
                    "",
                    text,
                    min(self._linked, len(text)),
                )
            )
        self._parts, self._linked = [], 0

    def _close(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            closed_tag = self._stack.pop().tag
            self._open_tags[closed_tag] -= 1
            self._in_link &= closed_tag != "a"

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "hr" or (tag == "br" and self._after_break):
            self.end_block()
        elif tag == "br":
            self._parts.append(" ")
            self._after_break = True
        if tag in _VOID_TAGS or tag in _TRANSPARENT_TAGS:
            return
        if tag in _BLOCK_TAGS:
            self.end_block()
            tags_to_close = ("p", *_HEADING_TAGS, *_IMPLIED_END_TAGS.get(tag, ()))
            while (
                self._stack[-1].tag not in _NON_CONTENT_TAGS
                and (current_tag := self.nodes[self._stack[-1].block].tag)
                in tags_to_close
            ):
                self._close(current_tag)
        attr_values, (_, block_index, hidden) = dict(attrs), self._stack[-1]
        hidden |= (
            tag in _NON_CONTENT_TAGS
            or "hidden" in attr_values
            or bool(_HIDDEN_STYLE_PATTERN.search(attr_values.get("style") or ""))
        )
        if tag in _BLOCK_TAGS:
            # Skip a heading's id: it is an anchor derived from the heading text and does not indicate its role.
            name_attrs = (
                ("class", "role", "itemprop")
                if tag in _HEADING_TAGS
                else ("class", "id", "role", "itemprop")
            )
            names = " ".join(filter(None, map(attr_values.get, name_attrs)))
            self.nodes.append(
                Node(block_index, self.nodes[block_index].depth + 1, tag, names)
            )
            block_index = len(self.nodes) - 1
        if tag == "a" and "href" in attr_values:
            is_heading_anchor = self.nodes[
                block_index
            ].tag in _HEADING_TAGS and _FRAGMENT_LINK_PATTERN.match(
                attr_values["href"] or ""
            )
            self._in_link |= not is_heading_anchor
        self._stack.append(_OpenElement(tag, block_index, hidden))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if tag in _BLOCK_TAGS:
            self.end_block()
        if not self._open_tags[tag]:
            return
        # The end tag of a visible inline element does not close the blocks nested in it.
        if tag in _BLOCK_TAGS or self._stack[-1].hidden or self._stack[-1].tag == tag:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].hidden:
            self._parts.append(data)
            self._linked += self._in_link * len(data.strip())
            self._after_break &= data.isspace()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat `<![...` as a comment rather than an error, as browsers do."""
        return self.parse_bogus_comment(i, report)


def parse(html: str | None) -> list[Node]:
    """Parse `html` and return its nodes in document order, starting with the root.

    Character references are decoded and whitespace is collapsed. One `<br>` becomes a space, and two
    in a row end a block. Hidden elements, scripts, styles and form controls produce no text.
    """
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    builder.end_block()
    return builder.nodes
