"""Parses a page's HTML into a tree of layout nodes and their text blocks.

Nodes are keyed by their path from the root, so the same part of a site's template has the same key
on every page. Plain paragraphs, list items and similar elements are content of the enclosing node.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

from xxhash import xxh3_64_intdigest

# HTML tags grouped by how they affect the text in and around them.
CONTAINER_TAGS = set(
    "article aside center div footer form header main nav section table td".split()
)
GROUP_TAGS = set("details dialog dl fieldset figure h1 menu ol ul".split())
PARAGRAPH_TAGS = set(
    "address blockquote caption dd dt figcaption h2 h3 h4 h5 h6 li p pre summary th tr".split()
)
IGNORED_TAGS = set(
    "button iframe noscript object script select style svg template textarea title".split()
)
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Open elements that a start tag implicitly closes when their end tag is omitted.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "tr": {"tr", "td", "th"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLIED_END_TAGS |= {"dd": {"dd", "dt"}, "dt": {"dd", "dt"}}

# Tags and class, id or role keywords that mark an element as boilerplate.
BOILERPLATE_TAGS = set("aside dialog footer form menu nav".split())
BOILERPLATE_KEYWORDS = set("""
    ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar
    navigation newsletter notice pager pagination popup promo related replies reply share sharing
    sidebar social sponsor sponsored subscribe toolbar widget
    """.split())

_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_NUMBER_PATTERN = re.compile(r"[0-9]+")
_MARKUP_PATTERN = re.compile(r"<[A-Za-z/!?]")
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass
class Node:
    parent: int
    tag: str
    # The tag, class, id and role without digits, and the index among siblings with that label.
    label: str = ""
    ordinal: int = 0
    furniture: bool = False
    key: int = 0
    # Presentation style: the child labels in order, with consecutive duplicates removed.
    style: list[str] = field(default_factory=list)
    # Whether it has consecutive containers with the same label, as in a comment or teaser list.
    records: bool = False


@dataclass
class TextBlock:
    node: int
    text: str
    # Number of characters outside links.
    plain: int


@dataclass
class _Element:
    tag: str
    node: int
    unread: bool = False
    # Child ordinals, keyed by label and then by class/id/role string or position.
    children: dict[str, dict[str | int, int]] = field(default_factory=dict)


class PageOutline(HTMLParser):
    """Parses a page into `nodes` (parents first) and `blocks` (page order). Accepts any text."""

    def __init__(self, host: str, html: str):
        super().__init__()
        self.nodes = [Node(-1, "body", key=fingerprint(host))]
        self.blocks: list[TextBlock] = []
        self._places: dict[tuple[int, str, int], int] = {}
        self._stack = [_Element("", 0)]
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._in_link, self._linked = False, 0
        self.feed(_OVERSIZED_CHARREF_PATTERN.sub("\ufffd", html))
        # Drop a tag or comment truncated by the end of the page, as browsers do.
        if not _MARKUP_PATTERN.match(self.rawdata):
            self.close()
        self._end_block()
        # Include the sibling count in the key so that column 2 of 3 differs from column 2 of 2.
        sibling_counts = Counter((node.parent, node.label) for node in self.nodes)
        for node in self.nodes[1:]:
            position = f"{node.ordinal} of {sibling_counts[node.parent, node.label]}"
            node.key = fingerprint(
                f"{self.nodes[node.parent].key}/{node.label} {position}"
            )

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attr_map = {name: value or "" for name, value in attrs}
        ignored = (
            tag in IGNORED_TAGS
            or "hidden" in attr_map
            or _HIDDEN_STYLE_PATTERN.search(attr_map.get("style", ""))
        )
        if tag in CONTAINER_TAGS or tag in GROUP_TAGS or tag in PARAGRAPH_TAGS:
            self._end_block()
            while self._stack[-1].tag == "p" or self._stack[
                -1
            ].tag in IMPLIED_END_TAGS.get(tag, ()):
                self._pop()
            self._push(tag, self._node_for(tag, attr_map), bool(ignored))
        elif tag == "br":
            self.handle_data(" ")
        elif tag == "hr":
            self._end_block()
        elif (
            (ignored or self._open[tag])
            and tag not in VOID_TAGS
            and tag not in ("html", "body")
        ):
            self._push(tag, self._stack[-1].node, True)
        elif tag == "a":
            self._in_link = "href" in attr_map

    def handle_endtag(self, tag: str) -> None:
        if self._open[tag]:
            while self._pop() != tag:
                pass
        elif tag == "a":
            self._in_link = False
        elif tag == "p":
            self._end_block()

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].unread:
            self._pieces.append(data)
            if self._in_link and not self._open["h1"]:
                self._linked += len(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as browsers do. The base class would raise an error."""
        return self.parse_bogus_comment(i, report)

    def _push(self, tag: str, node_index: int, ignored: bool) -> None:
        self._stack.append(_Element(tag, node_index, ignored or self._stack[-1].unread))
        self._open[tag] += 1

    def _pop(self) -> str:
        self._end_block()
        element = self._stack.pop()
        self._open[element.tag] -= 1
        self._in_link &= element.unread
        return element.tag

    def _end_block(self) -> None:
        if self._pieces and not self._stack[-1].unread:
            if text := " ".join("".join(self._pieces).split()):
                non_link_chars = max(len(text) - self._linked, 0)
                self.blocks.append(
                    TextBlock(self._stack[-1].node, text, non_link_chars)
                )
            self._pieces, self._linked = [], 0

    def _node_for(self, tag: str, attr_map: dict[str, str]) -> int:
        """Get or create the node that holds a new element's text, and return its index."""
        parent_element = self._stack[-1]
        parent = self.nodes[parent_element.node]
        names = " ".join(
            attr_map[name] for name in ("class", "id", "role") if name in attr_map
        )
        label = f"{tag} {normalize_numbers(names)}"
        if parent.style[-1:] != [label]:
            parent.style.append(label)
        elif tag in ("article", "div"):
            parent.records = True
        if not names and tag in PARAGRAPH_TAGS:
            return parent_element.node
        # Siblings with the same names share a node. An unnamed div or td is keyed by position.
        ordinals = parent_element.children.setdefault(label, {})
        sibling_key = len(ordinals) if not names and tag in ("div", "td") else names
        ordinal = ordinals.setdefault(sibling_key, len(ordinals))
        node_index = self._places.setdefault(
            (parent_element.node, label, ordinal), len(self.nodes)
        )
        if node_index == len(self.nodes):
            is_boilerplate = self._is_furniture(tag, names)
            self.nodes.append(
                Node(parent_element.node, tag, label, ordinal, is_boilerplate)
            )
        return node_index

    def _is_furniture(self, tag: str, names: str) -> bool:
        words = {tag, *map(str.lower, _NAME_PART_PATTERN.findall(names))}
        is_site_header = "header" in words and not (
            self._open["article"]
            or self._open["main"]
            or words & {"article", "entry", "post"}
        )
        return (
            tag in BOILERPLATE_TAGS
            or is_site_header
            or not words.isdisjoint(BOILERPLATE_KEYWORDS)
        )


def fingerprint(text: str) -> int:
    return xxh3_64_intdigest(text.encode()) - 2**63


def normalize_numbers(text: str) -> str:
    """Strip digits so template text matches across pages despite dates, counters and ids."""
    return _NUMBER_PATTERN.sub("", text)
