"""A lenient HTML parser that builds an element tree of a page's readable content."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

# Tag names from the HTML standard, grouped by behaviour.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = set(
    "audio button canvas datalist iframe noscript object script select style svg template "
    "textarea title video".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = _HEADING_TAGS | set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section "
    "summary table tbody td tfoot th thead tr ul".split()
)
# Pseudo-tags that match any tag in a category. They cannot collide with real tag names.
_TAG_CATEGORIES = dict.fromkeys(BLOCK_TAGS, "#block") | dict.fromkeys(
    _NON_TEXT_TAGS, "#not text"
)
# Maps a start tag to (open tags it implicitly closes, scope boundary tags). Elements outside the
# nearest scope boundary stay open.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, {"#block"}),
}
_DOCUMENT_TAGS = {"html", "head", "body"}


class Element:
    """An HTML element whose ``content`` holds text nodes and child elements in document order."""

    def __init__(
        self, tag: str, attributes: dict[str, str | None], parent: Element | None
    ) -> None:
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.content: list[Element | str] = []

    def children(self) -> list[Element]:
        """Return the direct child elements."""
        return [node for node in self.content if not isinstance(node, str)]

    def descendants(self) -> list[Element]:
        """Return this element and all its descendants in breadth-first order."""
        elements = [self]
        for element in elements:
            elements += element.children()
        return elements

    def ancestors(self) -> Iterator[Element]:
        """Yield this element and its ancestors, up to the body."""
        element: Element | None = self
        while element:
            yield element
            element = element.parent

    def blocks(self) -> list[str]:
        """Return each block's text in document order, collapsing whitespace and line breaks."""
        blocks: list[list[str]] = [[]]
        stack: list[Element | str | None] = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                blocks[-1].append(node)
            elif node is None:
                blocks.append([])
            elif node.tag in BLOCK_TAGS:
                stack += [None, *reversed(node.content), None]
            else:
                stack += [" "] if node.tag == "br" else reversed(node.content)
        return [text for block in blocks if (text := " ".join("".join(block).split()))]


def parse_html(html: str) -> Element:
    """Parse a page and return its body, tolerating unclosed or stray tags and any nesting depth."""
    builder = _TreeBuilder()
    # Older versions of the parser reject unknown marked sections, which browsers skip.
    builder.feed(html.replace("<![", "<!-["))
    builder.close()
    return builder.body


class _TreeBuilder(HTMLParser):
    """Builds the tree, tracking open-element depths per tag so end tags need no stack scan."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.body = Element("body", {}, None)
        self._open = [self.body]
        self._depths: dict[str | None, list[int]] = defaultdict(lambda: [0])

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _DOCUMENT_TAGS:
            return
        if tag in BLOCK_TAGS:
            self._close({"p"}, {"#not text"})
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        element = Element(tag, dict(attrs), self._open[-1])
        if tag not in _NON_TEXT_TAGS:
            element.parent.content.append(element)
        if tag not in _VOID_TAGS:
            self._depths[tag].append(len(self._open))
            self._depths[_TAG_CATEGORIES.get(tag)].append(len(self._open))
            self._open.append(element)

    def handle_endtag(self, tag: str) -> None:
        scope_tags = () if tag in _TAG_CATEGORIES else {"#block"}
        self._close(_HEADING_TAGS if tag in _HEADING_TAGS else {tag}, scope_tags)

    def handle_data(self, data: str) -> None:
        self._open[-1].content.append(data)

    def _close(self, tags: Iterable[str], scope_tags: Iterable[str]) -> None:
        """Close the innermost element matching ``tags`` and its open descendants, if in scope."""
        depth = max([self._depths[tag][-1] for tag in tags])
        if depth and not any([self._depths[tag][-1] > depth for tag in scope_tags]):
            while len(self._open) > depth:
                tag = self._open.pop().tag
                self._depths[tag].pop()
                self._depths[_TAG_CATEGORIES.get(tag)].pop()
