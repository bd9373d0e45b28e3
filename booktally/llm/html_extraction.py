"""Extract the main text of web pages using composite text density.

The method follows Sun, Song and Liao, "DOM Based Content Extraction via Text Density" (2011).
Each element gets a text density: its characters per tag, penalised for links. The element with the
largest sum of child densities is the article's core element. The minimum density on its path to
the body is the threshold that the other parts of the article must reach.

Character and tag counts alone can't distinguish an article from a long comment or cookie notice,
so all text in a block that is marked up purely as boilerplate is counted as link text.
"""

from __future__ import annotations

import math
import re
from collections.abc import Set
from dataclasses import dataclass

from pyspark.sql import DataFrame

from booktally.llm.batches import sanitize_text, with_text_udf_columns
from booktally.llm.dom import BLOCK_TAGS, Element, parse_html

# Tags and class, id or role keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "menu", "nav"}
_BOILERPLATE_WORDS = set(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog footer gdpr "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup promo related "
    "replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar "
    "widget".split()
)
# Neutral words that only describe position or layout. Any other word in a name, as in
# "related-work" or "with-sidebar", means the name is not treated as a boilerplate marker.
_LAYOUT_WORDS = set(
    "area article articles bar block body bottom box buttons column container content entry form "
    "global inner item left links list main page panel post posts primary right secondary section "
    "site slot text thread top unit user wrap wrapper".split()
)
_ARTICLE_WORDS = {"article", "entry", "main", "post", "story"}
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Block tags that can contain a whole article; the rest only structure the text within one.
_CONTAINER_TAGS = {"article", "body", "center", "div", "form", "main", "section", "td"}
_TEXT_BLOCK_TAGS = BLOCK_TAGS - _CONTAINER_TAGS
# Headings and inline code are excluded: their class or id describes the topic, not the page role.
_NAMED_BLOCK_TAGS = _CONTAINER_TAGS | {
    "dl",
    "figure",
    "header",
    "li",
    "ol",
    "p",
    "table",
    "ul",
}
# Fraction of the core element's density sum that a distant dense element needs to be included.
_DISTANT_SHARE = 0.5


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add a ``text`` column with the article in each page's ``html``, blocks split by blank lines.

    Menus, page headers, footers, sidebars, notices, adverts, forms, scripts, styles, markup and
    reader comments are removed. Character references are decoded, and whitespace within a block is
    collapsed. Null or empty pages and pages without an article produce an empty string; plain text
    is treated as one block. Ties for the core element go to the outermost, then the first. All rows
    and columns are preserved, including duplicate rows, and no shuffle is needed.
    """
    return with_text_udf_columns(
        pages,
        lambda batch: {"text": [extract_article(html) for html in batch.to_pylist()]},
        "text string",
        source=sanitize_text("html"),
    )


def extract_article(html: str) -> str:
    """Extract the article text from a single HTML page."""
    body = parse_html(html)
    stats = _compute_element_stats(body)
    link_ratio = stats[body].link_characters / max(stats[body].characters, 1)
    densities = TextDensities(body, link_ratio, _furniture(body, stats))
    return "\n\n".join(
        block for part in densities.article_parts() for block in part.blocks()
    )


@dataclass(slots=True)
class _ElementStats:
    """Character, tag and link counts for an element and its subtree."""

    own_characters: int = 0
    characters: int = 0
    link_characters: int = 0
    tags: int = 0
    links: int = 0
    has_title: bool = False

    def plain_characters(self) -> int:
        return self.characters - self.link_characters

    def is_link_list(self) -> bool:
        return self.links > 1 and self.link_characters > 0.7 * self.characters


def _compute_element_stats(
    body: Element, boilerplate: Set[Element] = frozenset()
) -> dict[Element, _ElementStats]:
    """Compute stats for every element, ordered parents first.

    Boilerplate text counts as link text, and a boilerplate subtree adds only one tag to its parent.
    """
    stats = {element: _ElementStats() for element in body.descendants()}
    for element, elem_stats in reversed(stats.items()):
        for node in element.content:
            if isinstance(node, str):
                elem_stats.own_characters += len(node.strip())
        elem_stats.characters += elem_stats.own_characters
        elem_stats.has_title |= element.tag in ("h1", "main")
        if element.tag == "a" and "href" in element.attributes:
            elem_stats.link_characters, elem_stats.links = (
                elem_stats.characters,
                elem_stats.links + 1,
            )
        if element in boilerplate:
            elem_stats.link_characters, elem_stats.links = (
                elem_stats.characters,
                elem_stats.tags,
            )
        if element in boilerplate and element.parent not in boilerplate:
            stats[element.parent].tags += 1
        elif element.parent:
            parent_stats = stats[element.parent]
            parent_stats.characters += elem_stats.characters
            parent_stats.link_characters += elem_stats.link_characters
            parent_stats.tags += elem_stats.tags + 1
            parent_stats.links += elem_stats.links
            parent_stats.has_title |= elem_stats.has_title
    return stats


def _furniture(body: Element, stats: dict[Element, _ElementStats]) -> set[Element]:
    """Return all elements in hidden or boilerplate subtrees, exempting likely article wrappers."""
    boilerplate: set[Element] = set()
    stack = [(child, False, None) for child in body.children()]
    while stack:
        element, in_article, outer_article = stack.pop()
        elem_stats, names = stats[element], _names(element)
        is_header = element.tag == "header" or any(
            _matches_keywords(name, {"header"}) for name in names
        )
        # Per the HTML standard, a nested article is a comment on the enclosing one.
        is_comment = element.tag == "article" and outer_article is not None
        has_boilerplate_hint = (
            element.tag == "form"
            or any(_matches_keywords(name, _BOILERPLATE_WORDS) for name in names)
            or (is_header and not in_article)
            or (is_comment and elem_stats.characters < stats[outer_article].characters)
        )
        # Names are checked individually: "post sponsored" marks an article, "post-comments" doesn't.
        has_article_name = any(
            name & _ARTICLE_WORDS and not name & _BOILERPLATE_WORDS for name in names
        )
        wraps_article = (
            (
                elem_stats.has_title
                or (has_article_name and not is_comment and {"comment"} not in names)
            )
            and not is_header
            and 3 * elem_stats.plain_characters() > stats[body].plain_characters()
        )
        always_excluded = _is_hidden(element) or element.tag in _BOILERPLATE_TAGS
        if always_excluded or (has_boilerplate_hint and not wraps_article):
            boilerplate.update(element.descendants())
            continue
        in_article |= element.tag in ("article", "main") or (
            has_article_name and {"main"} not in names
        )
        outer_article = element if element.tag == "article" else outer_article
        stack += [(child, in_article, outer_article) for child in element.children()]
    return boilerplate


def _names(element: Element) -> list[set[str]]:
    """Tokenize each class, id and role of a block element into a set of lowercase words."""
    if not element.attributes or element.tag not in _NAMED_BLOCK_TAGS:
        return []
    names = " ".join(
        element.attributes.get(attr) or "" for attr in ("class", "id", "role")
    )
    return [
        set(map(str.lower, _NAME_TOKEN_PATTERN.findall(name))) for name in names.split()
    ]


def _matches_keywords(name: set[str], keywords: set[str]) -> bool:
    return bool(name & keywords) and name - keywords <= _LAYOUT_WORDS


def _is_hidden(element: Element) -> bool:
    attributes = element.attributes
    style_match = _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(style_match)
    )


class TextDensities:
    """The composite text ``density`` and ``density_sum`` of every element on a page.

    ``link_ratio`` is the fraction of the page's characters that are link text.
    """

    def __init__(
        self, body: Element, link_ratio: float, boilerplate: Set[Element] = frozenset()
    ) -> None:
        self._body = body
        self._link_share = link_ratio
        self._furniture = boilerplate
        self._counts = _compute_element_stats(body, boilerplate)
        self.density = {
            element: self._density(stats) for element, stats in self._counts.items()
        }
        # Text directly inside an element counts as an additional child.
        self.density_sum = {
            element: self._density(_ElementStats(characters=stats.own_characters))
            + sum(self.density[child] for child in element.children())
            for element, stats in self._counts.items()
        }

    def heart_and_threshold(self) -> tuple[Element, float]:
        """Return the core element (largest density sum) and the minimum density up to the body."""
        candidates = filter(self._holds_text, self._counts)
        core = max(candidates, key=self.density_sum.get, default=self._body)
        return core, min(self.density[element] for element in core.ancestors())

    def article_parts(self) -> list[Element]:
        """Return the subtrees that make up the article, in document order."""
        core, threshold = self.heart_and_threshold()
        article = self._widened(core, threshold)
        if not self.density_sum[core] or self._counts[article].is_link_list():
            return []
        ancestors = set(article.ancestors())
        parts, stack = [], [self._body]
        while stack:
            element = stack.pop()
            if element is article:
                parts.append(element)
            elif element in ancestors:
                stack += reversed(element.children())
            elif self._is_dense(element, threshold):
                if self._continues(article, core, element):
                    parts.append(element)
                else:
                    stack += reversed(element.children())
        for part in parts:
            self._empty_thin_parts(part, threshold)
        return parts

    def _density(self, stats: _ElementStats) -> float:
        if not stats.characters:
            return 0.0
        tags = max(stats.tags, 1)
        link_weight = (
            stats.characters / max(stats.plain_characters(), 1) * stats.link_characters
        )
        # Counting at least one link character keeps the log base above 1 on a page without links.
        base = math.log(
            max(link_weight + self._link_share * stats.characters, 1) + math.e
        )
        inverse_link_density = (
            stats.characters
            / max(stats.link_characters, 1)
            * tags
            / max(stats.links, 1)
        )
        return stats.characters / tags * math.log(max(inverse_link_density, 1), base)

    def _holds_text(self, element: Element) -> bool:
        """Check for a container whose density sum comes mostly from text, not layout regions."""
        if element.tag not in _CONTAINER_TAGS:
            return False
        region_density_sum = sum(
            self.density[child]
            for child in element.children()
            if child.tag in _CONTAINER_TAGS
            and any(grandchild.tag in BLOCK_TAGS for grandchild in child.children())
        )
        return 2 * region_density_sum < self.density_sum[element]

    def _is_dense(self, element: Element, threshold: float) -> bool:
        return self.density[element] >= threshold and self.density[element] > 0

    def _widened(self, core: Element, threshold: float) -> Element:
        """Expand the core element to include the adjacent title, sections and paragraphs.

        Inside an ``article`` tag the criteria are relaxed: a sibling only needs to be dense or free
        of links. One that is neither is cleared in place without stopping the expansion.
        """
        path = list(core.ancestors())
        article_depth = next(
            (depth for depth, ancestor in enumerate(path) if ancestor.tag == "article"),
            0,
        )
        article = core
        for depth, element in enumerate(path[:-1]):
            if element.tag == "main":
                break
            siblings = [
                sibling
                for sibling in element.parent.children()
                if sibling is not element and self._counts[sibling].characters
                if sibling not in self._furniture
            ]
            unrelated = [
                sibling
                for sibling in siblings
                if not self._reads_on(element, sibling, threshold)
            ]
            if unrelated and depth >= article_depth:
                break
            for sibling in unrelated:
                if self._counts[sibling].links and not self._is_dense(
                    sibling, threshold
                ):
                    sibling.content = []
            if siblings:
                article = element.parent
        return article

    def _reads_on(self, part: Element, sibling: Element, threshold: float) -> bool:
        """Check whether a sibling of an article part is its title or a continuation of its text."""
        sibling_stats = self._counts[sibling]
        if 2 * sibling_stats.link_characters > sibling_stats.characters:
            return False
        if part.tag == "article" or (
            part.parent.tag == "body" and self._counts[part].has_title
        ):
            return False
        is_title = sibling_stats.has_title and not self._counts[part].has_title
        is_similar = _style_key(sibling) == _style_key(part) and (
            sibling.tag == "section"
            or _style_key(part)[1]
            or self.density[sibling] >= threshold
        )
        is_text = sibling.tag in _TEXT_BLOCK_TAGS and sibling.tag != "tr"
        return bool(is_text or is_similar or (is_title and part.parent.tag != "body"))

    def _continues(self, article: Element, core: Element, element: Element) -> bool:
        """Check whether a dense element elsewhere on the page belongs to the same article."""
        if _style_key(element) not in (_style_key(article), _style_key(core)):
            return False
        has_same_name = _style_key(element)[1] and element.tag != "article"
        is_large = self.density_sum[element] >= _DISTANT_SHARE * self.density_sum[core]
        return bool(has_same_name or is_large)

    def _empty_thin_parts(self, part: Element, threshold: float) -> None:
        """Clear low-density link lists and boilerplate in place, keeping text that is just short."""
        for element in part.descendants()[1:]:
            is_list = element.tag in ("div", "ol", "section", "ul")
            is_link_list = is_list and self._counts[element].is_link_list()
            if (is_link_list or element in self._furniture) and not self._is_dense(
                element, threshold
            ):
                element.content = []


def _style_key(element: Element) -> tuple[str, str | None]:
    return element.tag, element.attributes.get("class") or element.attributes.get("id")
