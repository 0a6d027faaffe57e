"""Extract text lines from an HTML page, with structural features derived from the markup."""

from __future__ import annotations

import re
from collections import Counter
from typing import NamedTuple

from lakelayers.llm.markup import parse_attributes, decode_entities, tokenize_html

# Tags grouped by layout role. All other tags are treated as inline.
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_PROSE_TAGS = _HEADING_TAGS | set(
    "blockquote caption dd dt figcaption li p pre td th".split()
)
_CONTAINER_TAGS = set("article body center div form html main section td".split())
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_IGNORED_TAGS = set(
    "audio button canvas datalist object select svg template video".split()
)
_GROUPING_TAGS = set(
    "address details dl fieldset figure hgroup legend ol summary table tr ul".split()
)
_BLOCK_TAGS = _PROSE_TAGS | _CONTAINER_TAGS | _BOILERPLATE_TAGS | _GROUPING_TAGS
_BREAK_TAGS = {"br", "hr"}
_VOID_TAGS = _BREAK_TAGS | set(
    "area base col embed img input link meta param source track wbr".split()
)

# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in classes, ids and roles that commonly indicate boilerplate.
_BOILERPLATE_NAME = re.compile(
    r"""(?<![a-z])(?<!with[-_])(?<!has[-_])(?<!no[-_])(?<!tag-)(?<!category-)(?:
        ad | adsbygoogle | advert\w* | alert | alertdialog | aside | banner | breadcrumb | comment
      | complementary | consent | contentinfo | cookie | copyright | dialog | disclaimer | disqus
      | feedback | foot | footer | ftr | gdpr | hdr | header | login | masthead | menu | menubar
      | modal | nav | navbar | navigation | newsletter | notice | notification | overlay | pager
      | pagination | popup | promo | rail | recommended | related | replies | reply | search | share
      | sharing | side | sidebar | signup | social | sponsor\w* | subscribe | teaser | toolbar
      | topbar | trending | widget
    )s?(?![a-z])""",
    re.VERBOSE,
)
_ARTICLE_NAME = re.compile(
    r"(?<!\S)(?:article|entry|post|story)(?:[-_]*(?:body|content))?(?!\S)"
)
_RELEVANT_ATTRIBUTE = re.compile("class|id|role|itemprop|style", re.IGNORECASE)
_CAMEL_CASE_BOUNDARY = re.compile("(?<=[a-z])(?=[A-Z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

_MAX_LINK_DENSITY = 0.6


class Line(NamedTuple):
    """A run of text between two block boundaries.

    `is_furniture` flags boilerplate and `in_article` flags article content, based on the markup.
    `is_prose` flags paragraphs, headings and similar elements. `box` identifies the enclosing
    multi-line container, and `slot` identifies the line's DOM path of tags and classes.
    """

    text: str
    is_furniture: bool
    in_article: bool
    is_prose: bool
    is_headline: bool
    box: int
    slot: int


class _Element:
    """An HTML element spanning the lines from `first` (inclusive) to `end` (exclusive)."""

    is_unread = is_named_furniture = is_article = has_headline = False
    is_furniture = in_main = in_article = False
    names = ""
    characters = 0

    def __init__(
        self, tag: str, raw_attributes: str, parent: _Element | None, first_line: int
    ):
        self.tag = tag
        self.parent = parent
        self.first = first_line
        self.end = first_line
        if raw_attributes and _RELEVANT_ATTRIBUTE.search(raw_attributes):
            self._read(parse_attributes(raw_attributes))
        is_block = tag in _BLOCK_TAGS or self.is_named_furniture
        self.block = self if is_block else parent.block
        self.in_link = tag == "a" or parent is not None and parent.in_link
        self.is_unread |= (
            tag in _IGNORED_TAGS or parent is not None and parent.is_unread
        )
        self.is_article |= tag == "article"

    def _read(self, attrs: dict[str, str]) -> None:
        self.is_unread = "hidden" in attrs or bool(
            _HIDDEN_STYLE.search(attrs.get("style", ""))
        )
        if self.tag in _BLOCK_TAGS or self.parent.block.tag not in _PROSE_TAGS:
            # Heading ids are generated from the heading text, so they don't indicate a layout role.
            keys = (
                ("class",)
                if self.tag in _HEADING_TAGS
                else ("class", "id", "role", "itemprop")
            )
            names = _CAMEL_CASE_BOUNDARY.sub(
                "-", " ".join(attrs.get(key, "") for key in keys)
            ).lower()
            self.names = attrs.get("class", "")
            self.is_named_furniture = bool(_BOILERPLATE_NAME.search(names))
            self.is_article = bool(_ARTICLE_NAME.search(names))


class _ParsedPage:
    """A page's elements in document order and its lines as (text, innermost block, link chars)."""

    def __init__(self, html: str):
        self.elements = [_Element("html", "", None, 0)]
        self.lines: list[tuple[str, _Element, int]] = []
        self._current = self.elements[0]
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked = 0
        for text, tag, is_end_tag, raw_attributes in tokenize_html(html):
            if text and not self._current.is_unread:
                self._pieces.append(text := decode_entities(text))
                self._linked += len(text.strip()) if self._current.in_link else 0
            if tag in _BREAK_TAGS:
                self._end_line()
            elif is_end_tag:
                self._end(tag)
            elif tag and tag not in _VOID_TAGS:
                self._start(tag, raw_attributes)
        self._end_line()
        while self._current is not None:
            self._close()

    def _start(self, tag: str, raw_attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
            while (
                block_tag := self._current.block.tag
            ) == "p" or block_tag in tags_to_close:
                self._end(block_tag)
        elif raw_attributes.endswith(('"/', "'/", " /")) or raw_attributes == "/":
            return
        element = _Element(tag, raw_attributes, self._current, len(self.lines))
        if element.block is element:
            self._end_line()
            element.first = len(self.lines)
        self.elements.append(element)
        self._open[tag] += 1
        self._current = element

    def _end(self, tag: str) -> None:
        """Close the innermost open `tag` and its descendants. Inline tags cannot close a block."""
        while self._open[tag] and (
            tag in _BLOCK_TAGS or self._current.tag not in _BLOCK_TAGS
        ):
            if self._close() == tag:
                return
        if tag in _BLOCK_TAGS:
            self._end_line()

    def _close(self) -> str:
        element = self._current
        if element.block is element:
            self._end_line()
        element.end = len(self.lines)
        self._open[element.tag] -= 1
        self._current = parent = element.parent
        if parent is not None:
            parent.characters += element.characters
            parent.has_headline |= element.has_headline
        return element.tag

    def _end_line(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                block = self._current.block
                self.lines.append((text, block, self._linked))
                block.characters += max(len(text) - self._linked, 0)
                block.has_headline |= block.tag == "h1"
            self._pieces, self._linked = [], 0


def extract_lines(html: str) -> list[Line]:
    """Return a page's visible lines in order, with entities decoded and whitespace collapsed."""
    page = _ParsedPage(html)
    article = _mark_boilerplate_and_article(page)
    locations = _locate_elements(page.elements)
    lines = []
    for text, block, link_chars in page.lines:
        is_prose = block.tag in _PROSE_TAGS
        is_headline = block.tag == "h1"
        allow_links = (
            is_headline or block.in_article and block.tag in _HEADING_TAGS | {"p"}
        )
        is_menu = link_chars > _MAX_LINK_DENSITY * len(text) and not allow_links
        outside_article = article is not None and not block.in_article
        is_article_title = outside_article and is_headline and not article.has_headline
        is_boilerplate = (
            block.is_furniture or is_menu or outside_article and not is_article_title
        )
        flags = is_boilerplate, block.in_article, is_prose, is_headline
        lines.append(Line(text, *flags, *locations[block]))
    return lines


def _mark_boilerplate_and_article(page: _ParsedPage) -> _Element | None:
    """Flag boilerplate and article elements in place, and return the main article, if any."""
    root, *elements = page.elements
    for element in elements:
        # A form or a class such as "sidebar-layout" may wrap the whole page.
        is_wrapper = element.tag in ("html", "body", "main") or (
            element.has_headline
            and element.tag in _CONTAINER_TAGS
            and 2 * element.characters > root.characters
        )
        is_flagged = element.is_named_furniture or element.tag in _BOILERPLATE_TAGS
        element.in_main = element.tag == "main" or element.parent.in_main
        if not (element.in_main and element.tag == "h1"):
            element.is_furniture = (
                element.parent.is_furniture or is_flagged and not is_wrapper
            )

    cum_chars = [0]
    for text, block, link_chars in page.lines:
        cum_chars.append(
            cum_chars[-1]
            + (0 if block.is_furniture else max(len(text) - link_chars, 0))
        )

    def score_candidate(element: _Element) -> tuple[bool, int]:
        return element.has_headline, cum_chars[element.end] - cum_chars[element.first]

    candidates = (
        element
        for element in elements
        if element.is_article and not element.is_furniture
    )
    article = max(candidates, key=score_candidate, default=None)
    if article is None or score_candidate(article) <= (False, cum_chars[-1] / 2):
        return None
    for element in elements:
        element.in_article = element is article or element.parent.in_article
        if element.in_article and element.tag == "h1":
            element.is_furniture = False
    return article


def _locate_elements(elements: list[_Element]) -> dict[_Element, tuple[int, int]]:
    """Map each element to its container id (`Line.box`) and DOM path id (`Line.slot`)."""
    root, *descendants = elements
    locations, path_ids = {root: (0, 0)}, {}
    for index, element in enumerate(descendants, start=1):
        container_id, path_id = locations[element.parent]
        is_container = (
            element.tag in _CONTAINER_TAGS and element.end - element.first > 1
        )
        # Give each cell its own id: layout table cells can differ in role despite identical markup.
        path_key = (
            index if element.tag == "td" else (path_id, element.tag, element.names)
        )
        path_id = path_ids.setdefault(path_key, index)
        locations[element] = index if is_container else container_id, path_id
    return locations
