"""Parse the block structure of a batch of HTML pages into flat arrays. Malformed markup is always accepted."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Block-level tags, grouped by the kind of node they create. Bare text between blocks has kind "text".
TAGS_BY_KIND = {
    "text": "",
    "paragraph": "p",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "list": "dl ol ul",
    "item": "dd dt li",
    "table": "caption table tbody td tfoot th thead tr",
    "inset": "blockquote figcaption figure pre",
    "box": "address center details div hgroup section summary",
    "landmark": "article main",
    "header": "header",
    "form": "fieldset form legend",
    "margin": "aside dialog footer menu nav",
}

# Keywords found in class, id and role attributes, grouped by the page section they usually indicate.
HINT_KEYWORDS = {
    "content": "article body content entry main post prose story text",
    "header": "banner brand head header logo masthead top topbar",
    "navigation": "breadcrumb crumbs links menu nav navbar navigation pager pagination skip tabs toc toolbar topnav",
    "footer": "bottom colophon contentinfo copyright foot footer legal",
    "side": "aside complementary more popular rail recommend related side sidebar teaser trending widget",
    "advert": "ad adbox ads adsbygoogle adslot adv advert partner promo sponsor",
    "notice": "alert consent cookie dialog disclaimer gdpr login modal newsletter notice popup search signup subscri",
    "comment": "comment discussion disqus feedback replies reply respond responses thread",
    "social": "follow print share sharing social tags",
    "credit": "author byline date meta",
}

_KIND_BY_TAG = {
    tag: kind_id
    for kind_id, tags in enumerate(TAGS_BY_KIND.values())
    for tag in tags.split()
}
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}
_NON_TEXT_TAGS = set(
    "audio button canvas datalist object select svg template video".split()
)
_FORM_CONTROL_TAGS = {"button", "input", "select", "textarea"}
_VOID_OR_IGNORED_TAGS = set(
    "area base body col embed head html img input link meta param source track wbr".split()
)

# The open blocks that each start tag implicitly closes. Any other block tag closes only a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    **dict.fromkeys(("dd", "dt"), {"p", "dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"p", "td", "th"}),
    "tr": {"p", "td", "th", "tr"},
}

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<(?:[!?]|/(?![a-zA-Z]))[^>]*+>?"""
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

# Short keywords must match a whole token, while longer ones may match a substring.
_HINT_PATTERNS = [
    re.compile(
        "|".join(word if len(word) > 4 else rf"\b{word}\b" for word in words.split())
    )
    for words in HINT_KEYWORDS.values()
]


@dataclass(frozen=True)
class Blocks:
    """The text-bearing block elements of a batch of pages, in document order. Each page root is its own ``parent``.

    The subtree of node ``i`` is the index range ``[i, end[i])``, and only leaves have ``texts``. ``kind`` indexes
    ``TAGS_BY_KIND``, and ``hints`` is a bitmask over ``HINT_KEYWORDS``. The count fields exclude a node's children.
    """

    texts: list[str]
    page: np.ndarray
    parent: np.ndarray
    end: np.ndarray
    kind: np.ndarray
    hints: np.ndarray
    link_chars: np.ndarray
    tags: np.ndarray
    controls: np.ndarray
    is_title: np.ndarray

    @classmethod
    def parse(cls, pages: Iterable[str]) -> Blocks:
        """Parse whole pages, skipping scripts, styles, controls and hidden elements. A line break ends a block."""
        parser = _BlockParser()
        for page_id, markup in enumerate(pages):
            parser.read(page_id, markup)
        field_names = list(cls.__annotations__)[1:]
        columns = (
            np.array([getattr(node, name) for node in parser.nodes], np.int64)
            for name in field_names
        )
        return cls([node.text for node in parser.nodes], *columns)

    def of_kind(self, *names: str) -> np.ndarray:
        """Return a mask of the nodes matching any of the given kinds."""
        return np.isin(self.kind, [list(TAGS_BY_KIND).index(name) for name in names])

    def hinted(self, *names: str) -> np.ndarray:
        """Return a mask of the nodes with any of the given hints."""
        return (
            self.hints & sum(1 << list(HINT_KEYWORDS).index(name) for name in names) > 0
        )

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree."""
        prefix_sums = np.concatenate(([0], np.cumsum(values)))
        return prefix_sums[self.end] - prefix_sums[:-1]

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its ancestors."""
        return np.cumsum(values - np.bincount(self.end, values, len(values) + 1)[:-1])

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self selected by ``mask``, falling back to the root."""
        ancestors = np.where(mask, np.arange(len(mask)), self.parent)
        while (ancestors != ancestors[ancestors]).any():
            ancestors = ancestors[ancestors]
        return ancestors


@dataclass(slots=True)
class _Node:
    page: int
    parent: int
    kind: int = 0
    hints: int = 0
    text: str = ""
    link_chars: int = 0
    end: int = 0
    tags: int = 1
    controls: int = 0
    is_title: bool = False


class _OpenElement(NamedTuple):
    """An open element on the parser stack, with the state that applies to its direct text content."""

    tag: str
    block_tag: str
    node: int
    inline_hints: int
    in_link: bool
    hidden: bool


class _BlockParser:
    """Parses successive pages into nodes, using an explicit stack instead of recursion."""

    def __init__(self) -> None:
        self.nodes: list[_Node] = []
        self._stack: list[_OpenElement] = []
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[tuple[str, _OpenElement]] = []
        self._known_hints = {"": 0}

    def read(self, page_id: int, markup: str) -> None:
        """Parse a page and append its nodes."""
        root = len(self.nodes)
        title = ""
        position = int(markup.startswith("\ufeff"))
        self.nodes.append(_Node(page_id, root, _KIND_BY_TAG["div"]))
        self._push(_OpenElement("", "", root, 0, False, False))
        while match := _MARKUP.search(markup, position):
            self._add_text(markup[position : match.start()])
            position, (closing_slash, tag, attributes) = match.end(), match.groups("")
            tag = tag.lower()
            if closing_slash:
                self._end(tag)
            elif tag in _RAW_TEXT_END_PATTERNS and not attributes.endswith("/"):
                end_match = _RAW_TEXT_END_PATTERNS[tag].search(markup, position)
                if tag == "title" and not title:
                    title = " ".join(
                        _unescape(markup[position : end_match.start()]).split()
                    )
                position = end_match.end()
            elif tag:
                self._start(tag, attributes)
        self._add_text(markup[position:])
        self._close("")
        for node in self.nodes[root:]:
            node.is_title = bool(node.text) and title.startswith(node.text[:40])

    def _add_text(self, text: str) -> None:
        if text and not self._stack[-1].hidden:
            self._pieces.append((_unescape(text), self._stack[-1]))

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _KIND_BY_TAG or tag in ("br", "hr"):
            self._end_block()
        while tag in _KIND_BY_TAG and self._stack[
            -1
        ].block_tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
            self._close(self._stack[-1].block_tag)
        parent = self._stack[-1]
        parent_node = self.nodes[parent.node]
        parent_node.tags += tag not in _KIND_BY_TAG
        parent_node.controls += tag in _FORM_CONTROL_TAGS
        if (
            tag in _VOID_OR_IGNORED_TAGS
            or tag in ("br", "hr")
            or tag != "a"
            and attributes.endswith("/")
        ):
            return
        hints, is_link, hidden = (
            self._read_attributes(attributes) if attributes else (0, False, False)
        )
        in_link = is_link if tag == "a" else parent.in_link
        hidden = hidden or tag in _NON_TEXT_TAGS
        if tag in _KIND_BY_TAG:
            self._push(
                _OpenElement(
                    tag, tag, len(self.nodes), 0, in_link, parent.hidden or hidden
                )
            )
            self.nodes.append(
                _Node(
                    parent_node.page,
                    parent.node,
                    _KIND_BY_TAG[tag],
                    hints | parent.inline_hints,
                )
            )
        elif hints or is_link or hidden or self._open_tags[tag]:
            hints |= parent.inline_hints
            self._push(
                _OpenElement(
                    tag,
                    parent.block_tag,
                    parent.node,
                    hints,
                    in_link,
                    parent.hidden or hidden,
                )
            )

    def _read_attributes(self, attributes: str) -> tuple[int, bool, bool]:
        """Return the element's hint bitmask, whether it has an ``href``, and whether it is hidden."""
        values = {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)}
        hint_text = " ".join(
            values[name]
            for name in ("class", "id", "role", "itemprop")
            if name in values
        )
        if hint_text not in self._known_hints:
            tokens = " ".join(_TOKEN.findall(hint_text)).lower()
            self._known_hints[hint_text] = sum(
                1 << bit
                for bit, pattern in enumerate(_HINT_PATTERNS)
                if pattern.search(tokens)
            )
        hidden = (
            "hidden" in values
            or "style" in values
            and _HIDDEN_STYLE.search(values["style"]) is not None
        )
        return self._known_hints[hint_text], "href" in values, hidden

    def _end(self, tag: str) -> None:
        if self._open_tags[tag]:
            self._close(tag)
        elif tag in ("p", "br"):
            self._end_block()

    def _push(self, element: _OpenElement) -> None:
        self._stack.append(element)
        self._open_tags[element.tag] += 1

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with its unclosed descendants."""
        while True:
            element = self._stack[-1]
            if element.tag == element.block_tag:
                self._end_block()
                self._finish(element.node)
            self._open_tags[self._stack.pop().tag] -= 1
            if element.tag == tag:
                return

    def _end_block(self) -> None:
        fragments, self._pieces = self._pieces, []
        if fragments and (
            text := " ".join("".join(fragment for fragment, _ in fragments).split())
        ):
            hints = -1
            link_chars = 0
            parent = self._stack[-1].node
            for fragment, element in fragments:
                hints &= -1 if fragment.isspace() else element.inline_hints
                link_chars += len(fragment.strip()) if element.in_link else 0
            page_id = self.nodes[parent].page
            end = len(self.nodes) + 1
            self.nodes.append(
                _Node(page_id, parent, 0, hints, text, min(link_chars, len(text)), end)
            )

    def _finish(self, node_id: int) -> None:
        """Finalize a node: drop it if it has no text, or collapse it into a leaf if it has a single text run."""
        node, last = self.nodes[node_id], self.nodes[-1]
        if node.parent != node_id and last is node:
            self.nodes[node.parent].tags += node.tags
            self.nodes[node.parent].controls += self.nodes.pop().controls
        elif (
            node.parent != node_id and len(self.nodes) == node_id + 2 and not last.kind
        ):
            node.text, node.link_chars, node.hints = (
                last.text,
                last.link_chars,
                node.hints | self.nodes.pop().hints,
            )
        node.end = len(self.nodes)


def _unescape(text: str) -> str:
    """Decode HTML character references, truncating decimal ones to eight significant digits.

    Python rejects integer strings with thousands of digits. A truncated value is still outside the Unicode range.
    """
    return (
        html.unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", text)) if "&" in text else text
    )
