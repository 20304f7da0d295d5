"""Parse HTML pages, including malformed ones, into trees of block elements with text blocks as leaves.

Inline markup is merged into the enclosing block. Content that a browser does not render as text is dropped.
"""

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from html import unescape

_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre search section summary table td th
    tr ul""".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas datalist iframe noframes noscript object select svg template video".split()
)
_FORM_CONTROL_TAGS = frozenset("button input label select textarea".split())
_LINE_BREAK_TAGS = frozenset(("br", "hr"))
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# End tags may be omitted. Any block tag closes an open paragraph; these tags also close the elements they map to.
_IMPLIED_END_TAGS = {"li": {"li"}, "tr": {"tr", "td", "th"}} | {
    tag: set(group)
    for group in (("dd", "dt"), ("td", "th"), HEADING_TAGS)
    for tag in group
}

_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
    | (?P<raw>script|style|textarea|title)(?![^\s/>])[^>]*+(?<!/)>(?P<content>.*?)(?:</(?P=raw)(?![^\s/>])[^>]*+>?|\Z)
    | (?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
    | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_SEMANTIC_ATTRIBUTES = frozenset(("class", "id", "role", "itemprop"))
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_TOKEN = re.compile("[A-Z]?[a-z]++|[A-Z]+(?![a-z])")

# Python rejects integer strings with thousands of digits, and no code point needs more than seven.
_NUMERIC_CHAR_REFERENCE = re.compile("&#0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True)
class Node:
    """A DOM element, or a `text` block with an empty `tag`. A page's root is its own `parent`.

    Nodes are indexed in document order, so a subtree spans from its root's index to `end` (exclusive).
    `tokens` are the words in an element's semantic attributes; a text block takes the tokens of its
    leading inline elements. Counts cover the node itself and exclude its descendants.
    """

    parent: int
    depth: int
    tag: str
    tokens: tuple[str, ...] = ()
    end: int = 0
    text: str = ""
    link_chars: int = 0
    inline_tags: int = 0
    controls: int = 0
    in_title: bool = False


def _tokenize_attributes(attributes: str) -> tuple[str, ...]:
    tokens = []
    for name, value in _ATTRIBUTE.findall(attributes):
        if (name := name.lower()) in _SEMANTIC_ATTRIBUTES:
            tokens += map(str.lower, _TOKEN.findall(value))
        elif name == "hidden" or name == "style" and _HIDDEN_STYLE.search(value):
            tokens.append("hidden")
    return tuple(tokens)


def _decode_entities(text: str) -> str:
    return unescape(_NUMERIC_CHAR_REFERENCE.sub(r"&#\1", text)) if "&" in text else text


class _PageParser:
    """Parser that appends the nodes of one page to a list."""

    def __init__(self, nodes: list[Node]):
        self.nodes, self.title = nodes, ""
        # Stack of open elements as (tag, node index). The index is None if the content is not rendered.
        self.open: list[tuple[str, int | None]] = [("", len(nodes))]
        self.open_tags: Counter[str] = Counter()
        # Stack depth at the start of the current link; 0 outside links.
        self.link_depth = 0
        nodes.append(Node(len(nodes), 0, "html"))
        self._start_block()

    def _start_block(self) -> None:
        self.parts: list[str] = []
        self.leading_tokens: list[str] = []
        self.link_chars = self.inline_tags = 0

    def _end_block(self) -> None:
        if (parent := self.open[-1][1]) is None:
            return
        if self.parts:
            text = " ".join("".join(self.parts).split())
            node_index = len(self.nodes)
            node = Node(
                parent,
                len(self.open),
                "",
                tuple(self.leading_tokens),
                node_index + 1,
                text,
            )
            node.link_chars, node.inline_tags = (
                min(self.link_chars, len(text)),
                self.inline_tags,
            )
            node.in_title = 4 * len(text) > len(self.title) and text in self.title
            self.nodes.append(node)
        self._start_block()

    def _add_text(self, text: str) -> None:
        if (
            text
            and self.open[-1][1] is not None
            and ((text := _decode_entities(text)).strip() or self.parts)
        ):
            self.parts.append(text)
            self.link_chars += len(text) if self.link_depth else 0

    def _close_last(self) -> str:
        self._end_block()
        tag, node_index = self.open.pop()
        self.open_tags[tag] -= 1
        if len(self.open) < self.link_depth:
            self.link_depth = 0
        if node_index is not None:
            node = self.nodes[node_index]
            node.end = len(self.nodes)
            if self.open and node.end == node_index + 1:
                self.nodes[node.parent].controls += self.nodes.pop().controls
        return tag

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in _FORM_CONTROL_TAGS and (parent := self.open[-1][1]) is not None:
            self.nodes[parent].controls += 1
        if tag in _BLOCK_TAGS or "-" in tag:
            self._end_block()
            while self.open[-1][0] == "p" or self.open[-1][0] in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._close_last()
            if (parent := self.open[-1][1]) is not None:
                self.nodes.append(
                    Node(
                        parent,
                        len(self.open),
                        tag,
                        _tokenize_attributes(attributes) if attributes else (),
                    )
                )
            self.open.append((tag, None if parent is None else len(self.nodes) - 1))
            self.open_tags[tag] += 1
        elif tag in _HIDDEN_TAGS and not attributes.endswith("/"):
            self.open.append((tag, None))
            self.open_tags[tag] += 1
        elif tag in _LINE_BREAK_TAGS:
            self._end_block()
        else:
            self.inline_tags += 1
            if attributes and not self.parts:
                self.leading_tokens += _tokenize_attributes(attributes)
            if tag == "a" and "href" in attributes.lower():
                self.link_depth = len(self.open)

    def _end_tag(self, tag: str) -> None:
        if tag in HEADING_TAGS and self.open[-1][0] in HEADING_TAGS:
            self._close_last()
        elif self.open_tags[tag]:
            while self._close_last() != tag:
                pass
        elif tag == "a":
            self.link_depth = 0
        elif tag in ("p", "br"):
            self._end_block()
        elif not self.parts:
            self.leading_tokens.clear()

    def read(self, html: str) -> None:
        offset = 0
        for markup in _MARKUP.finditer(html):
            self._add_text(html[offset : markup.start()])
            offset, (raw_tag, content, closing, tag, attributes) = (
                markup.end(),
                markup.groups(),
            )
            if closing:
                self._end_tag(tag.lower())
            elif tag or raw_tag:
                self._start_tag((tag or raw_tag).lower(), attributes or "")
            if raw_tag and raw_tag.lower() == "title" and not self.title:
                self.title = " ".join(_decode_entities(content).split())
        self._add_text(html[offset:])
        while self.open:
            self._close_last()


def parse_pages(pages: Iterable[str | None]) -> list[Node]:
    """Parse pages into one flat list of nodes in page order, dropping elements that contain no text.

    Every page gets a root node, even a null page. Character references are decoded and whitespace is
    collapsed within each block. Time and memory are linear in page length, regardless of nesting depth.
    """
    nodes: list[Node] = []
    for html in pages:
        _PageParser(nodes).read((html or "").removeprefix("\N{BYTE ORDER MARK}"))
    return nodes
