"""A lenient HTML parser that builds a tree of block-level elements and text blocks."""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Tags grouped by browser behavior: void (no end tag), inline, or not rendered as text.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark "
    "nobr picture q rp rt ruby s samp small source span strike strong sub sup time tt u var "
    "wbr".split()
)
SKIPPED_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg "
    "template textarea title video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Maps a start tag to the open tags it implicitly closes and the tags that limit its scope.
IMPLIED_END_TAGS = {
    "a": (("a",), ()),
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}

_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False)
class Node:
    """A block-level element or, if `tag` is None, a text block including its inline elements."""

    tag: str | None
    parent: "Node | None"
    attributes: dict[str, str | None] = field(default_factory=dict)
    text: str = ""
    link_chars: int = 0
    links: int = 0


def parse(html: str) -> list[Node]:
    """Return the nodes in document order, starting with the body. Hidden content is omitted."""
    builder = _TreeBuilder()
    # Browsers treat an unknown marked section as a comment, whereas HTMLParser may raise an error.
    builder.feed(html.removeprefix("\ufeff").replace("<![", "<!-["))
    builder.close()
    builder.end_block()
    return builder.nodes


@dataclass
class _OpenElement:
    """An element that has not been closed yet, with the state that applies to its text."""

    tag: str
    node: Node
    hidden: bool = False


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.nodes = [Node("body", None)]
        self.open = [_OpenElement("body", self.nodes[0])]
        self.depths: dict[str, list[int]] = defaultdict(list)
        self.pieces: list[str] = []
        self.link_chars = self.links = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        tags_to_close, scope_tags = IMPLIED_END_TAGS.get(tag, ((), ()))
        if tags_to_close and self.depth_of(*tags_to_close) > self.depth_of(*scope_tags):
            self.close_from(self.depth_of(*tags_to_close))
        if tag in ("html", "head", "body"):
            return
        attributes = dict(attrs)
        hidden = self.open[-1].hidden or tag in SKIPPED_TAGS or _is_hidden(attributes)
        is_block = tag not in INLINE_TAGS and tag not in SKIPPED_TAGS
        if is_block and not (hidden and self.depth_of(*SKIPPED_TAGS)):
            self.close_from(self.depth_of("p"))
            self.end_block()
            hidden = self.open[-1].hidden or _is_hidden(attributes)
        if tag in VOID_TAGS:
            self.handle_data(" " if tag == "br" else "")
            return
        node = self.open[-1].node
        if is_block and not hidden:
            self.nodes.append(node := Node(tag, node, attributes))
        self.links += tag == "a" and not hidden
        self.depths[tag].append(len(self.open))
        self.open.append(_OpenElement(tag, node, hidden))

    def handle_endtag(self, tag: str) -> None:
        self.close_from(
            self.depth_of(*HEADING_TAGS) if tag in HEADING_TAGS else self.depth_of(tag)
        )

    def handle_data(self, data: str) -> None:
        if not self.open[-1].hidden:
            self.pieces.append(data)
            if self.depths["a"]:
                self.link_chars += len(data.strip())

    def depth_of(self, *tags: str) -> int:
        """Return the index in `open` of the innermost element matching `tags`, or 0 if none."""
        return max(
            (self.depths[tag][-1] for tag in tags if self.depths[tag]), default=0
        )

    def close_from(self, depth: int) -> None:
        if depth == 0:
            return
        if self.open[depth - 1].node is not self.open[-1].node:
            self.end_block()
        while len(self.open) > depth:
            self.depths[self.open.pop().tag].pop()

    def end_block(self) -> None:
        if text := " ".join("".join(self.pieces).split()):
            link_chars = min(self.link_chars, len(text))
            self.nodes.append(
                Node(None, self.open[-1].node, {}, text, link_chars, self.links)
            )
        self.pieces, self.link_chars, self.links = [], 0, 0


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    )
