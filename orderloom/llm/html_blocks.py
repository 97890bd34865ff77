"""Parse possibly malformed HTML into text blocks and a tree of their tag paths."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from typing import NamedTuple

from orderloom.llm.html_tokens import tokens

# HTML element categories.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture q ruby s samp "
    "small span strike strong sub sup time tt u var".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_LANDMARK_TAGS = frozenset(("main", "article", "h1"))
_IMPLIED_TAGS = frozenset(("html", "head", "body"))
# Maps a start tag to the open elements it implicitly closes.
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICITLY_CLOSED_TAGS["tr"] = {"td", "th", "tr"}

# Tags and class, id or role keywords that mark the boilerplate around an article.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_COMMENT_WORDS = frozenset(
    "comentario comentarios comment commentaire commentaires commentlist comments discussion disqus kommentar "
    "kommentare replies reply respond responses".split()
)
_HEADER_WORDS = frozenset("banner header masthead".split())
_BOILERPLATE_WORDS = (
    _COMMENT_WORDS
    | _HEADER_WORDS
    | frozenset(
        "ad adbox ads adsbygoogle adslot advert advertisement advertising adverts alert anzeige breadcrumb breadcrumbs "
        "complementary consent contentinfo cookie cookies copyright dialog foot footer gdpr menu modal nav navbar "
        "navigation newsletter notice pager pagination popup promo publicidad publicite recommended related share "
        "sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar werbung widget".split()
    )
)
_ARTICLE_WORDS = frozenset("article entry post story".split())
# Matches the heading of a comments section.
_COMMENTS_HEADING = re.compile(
    r"(?:\d+ |readers?'? |user )?(?:comments?|comentarios?|commentaires?|kommentare?)(?: ?\(\d+\))?:?"
    r"|\d+ (?:reply|replies|responses?)|leave a (?:comment|reply)",
    re.IGNORECASE,
)
# Class and id do not indicate the role of these tags: heading ids repeat their text, and tables have their own headers.
_TAGS_WITH_IGNORED_NAMES = HEADINGS | {"th", "thead", "tr"}
# Classes with these prefixes describe an element's state or topic rather than its role.
_DESCRIPTIVE_CLASS = re.compile(r"(?<!\S)(?:has|with|no|is|tag|category)[-_]\S*")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# On pages without landmarks, an element above this fraction of the text can count as a wrapper despite a boilerplate name.
_WHOLE_PAGE_THRESHOLD = 0.9


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element spanning ``n_blocks`` text blocks, starting at index ``first_block``.

    ``landmarks`` holds the landmark tags in its subtree, ``path`` is its tag path id, and ``article`` is the
    nearest enclosing ``article`` or ``main`` element.
    """

    tag: str
    parent: Element | None = None
    classes: str = ""
    name_words: frozenset[str] = frozenset()
    first_block: int = 0
    n_blocks: int = 0
    n_chars: int = 0
    landmarks: set[str] = field(default_factory=set)
    path: int = 0
    is_furniture: bool = False
    in_story_header: bool = False
    article: Element | None = None


@dataclass(slots=True)
class Block:
    """The whitespace-normalized text between two block-level tags."""

    element: Element
    text: str
    link_chars: int


@dataclass
class Page:
    """Blocks and elements in document order, plus each tag path's last tag and parent path. Path 0 is the root."""

    blocks: list[Block]
    elements: list[Element]
    path_tags: list[str] = field(default_factory=lambda: [""])
    path_parents: list[int] = field(default_factory=lambda: [0])


class _OpenTag(NamedTuple):
    """A currently open tag and the element its text belongs to."""

    name: str
    element: Element
    is_shown: bool


def _name_words(attributes: dict[str, str]) -> frozenset[str]:
    """Extract lowercase words from an element's class, id and role, and from its ``aria-label`` if it is one word."""
    names = " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
    if (label := attributes.get("aria-label", "")).isalpha():
        names += f" {label}"
    return frozenset(
        map(str.lower, _NAME_WORD.findall(_DESCRIPTIVE_CLASS.sub("", names)))
    )


class _PageParser:
    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self.elements = [Element("")]
        self._open = [_OpenTag("", self.elements[0], is_shown=True)]
        self._n_open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0

    def read(self, html: str) -> None:
        for token in tokens(html):
            if isinstance(token, str):
                self._add_text(token)
            elif token.attributes is None:
                self._end_tag(token.name)
            else:
                self._start_tag(*token)
        self._end_block()

    def _start_tag(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in ("br", "hr"):
            self._add_text(" ")
        if tag in _VOID_TAGS or tag in _IMPLIED_TAGS:
            return
        is_highlighted_code = tag in _INLINE_TAGS and (
            self._n_open["pre"] or self._n_open["code"]
        )
        words = (
            frozenset()
            if tag in _TAGS_WITH_IGNORED_NAMES or is_highlighted_code
            else _name_words(attributes)
        )
        is_hidden = (
            tag in _NON_TEXT_TAGS
            or "hidden" in attributes
            or _INVISIBLE_STYLE.search(attributes.get("style", ""))
        )
        if tag in _INLINE_TAGS or tag in _NON_TEXT_TAGS or self._is_outside_text():
            element = self._open[-1].element
            is_hidden = is_hidden or not words.isdisjoint(_BOILERPLATE_WORDS)
        else:
            self._end_block()
            while self._open[-1].element.tag == "p" or self._open[
                -1
            ].element.tag in _IMPLICITLY_CLOSED_TAGS.get(tag, ()):
                self._end_tag(self._open[-1].element.tag)
            element = Element(
                tag,
                self._open[-1].element,
                attributes.get("class", ""),
                words,
                len(self.blocks),
            )
            element.landmarks = {tag} & _LANDMARK_TAGS
            self.elements.append(element)
        self._open.append(
            _OpenTag(tag, element, self._open[-1].is_shown and not is_hidden)
        )
        self._n_open[tag] += 1

    def _is_outside_text(self) -> bool:
        return not self._open[-1].is_shown and any(
            self._n_open[tag] for tag in _NON_TEXT_TAGS
        )

    def _end_tag(self, tag: str) -> None:
        while self._n_open[tag]:
            innermost_tag, element, _ = self._open[-1]
            if innermost_tag == element.tag:
                if tag in _INLINE_TAGS and tag != "a":
                    return
                self._end_block()
            self._open.pop()
            self._n_open[innermost_tag] -= 1
            if innermost_tag == tag:
                return

    def _add_text(self, text: str) -> None:
        if self._open[-1].is_shown:
            self._pieces.append(text)
            self._link_chars += len(text.strip()) if self._n_open["a"] else 0

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            element = self._open[-1].element
            is_leading_heading = (
                element.tag in HEADINGS
                and element.parent.first_block == len(self.blocks)
            )
            if (
                is_leading_heading
                and element.tag != "h1"
                and _COMMENTS_HEADING.fullmatch(text)
            ):
                element.parent.name_words |= {"comments"}
            element.n_blocks += 1
            element.n_chars += len(text)
            self.blocks.append(Block(element, text, min(self._link_chars, len(text))))
        self._pieces, self._link_chars = [], 0


def _is_boilerplate(element: Element, root: Element) -> bool:
    """Return whether an element is marked as boilerplate and is not a wrapper around the main content."""
    if element.tag not in _BOILERPLATE_TAGS and element.name_words.isdisjoint(
        _BOILERPLATE_WORDS
    ):
        return False
    is_aside_or_comments = element.tag == "aside" or not element.name_words.isdisjoint(
        _COMMENT_WORDS
    )
    if not root.landmarks:
        may_be_wrapper = (
            element.tag in ("div", "form")
            and not is_aside_or_comments
            and element.n_blocks > 2
        )
        return not (
            may_be_wrapper and element.n_chars > _WHOLE_PAGE_THRESHOLD * root.n_chars
        )
    landmarks = (
        element.landmarks - {"article"} if is_aside_or_comments else element.landmarks
    )
    return not ("main" in landmarks or landmarks and 2 * element.n_chars > root.n_chars)


def _is_article_header(element: Element) -> bool:
    """Return whether an element is an article header, whose headings count as content, rather than a site header."""
    parent = element.parent
    if parent.is_furniture or (
        element.tag != "header" and element.name_words.isdisjoint(_HEADER_WORDS)
    ):
        return False
    return parent.article is not None or not _ARTICLE_WORDS.isdisjoint(
        element.name_words | parent.name_words
    )


def _path_segment(element: Element) -> tuple:
    """Build a tag path segment from the tag and its names. Articles and unnamed elements with an ``h1`` are distinct."""
    has_headline = "h1" in element.landmarks and (
        element.tag == "article" or not element.name_words
    )
    return element.tag, element.classes, element.name_words, has_headline


def parse_page(html: str) -> Page:
    """Parse a page's visible text into blocks, decoding character references. Tag paths exclude inline tags."""
    parser = _PageParser()
    parser.read(html)
    root, *elements = parser.elements
    for element in reversed(elements):
        element.parent.n_blocks += element.n_blocks
        element.parent.n_chars += element.n_chars
        element.parent.landmarks |= element.landmarks

    page, path_ids = Page(parser.blocks, elements), {}
    for element in elements:
        parent = element.parent
        element.in_story_header = _is_article_header(element) or (
            parent.in_story_header and element.tag != "nav"
        )
        is_headline = element.tag in HEADINGS and element.in_story_header
        element.is_furniture = (
            parent.is_furniture or _is_boilerplate(element, root)
        ) and not is_headline
        element.article = (
            element
            if element.tag in ("article", "main") and not element.is_furniture
            else parent.article
        )
        element.path = path_ids.setdefault(
            (parent.path, _path_segment(element)), len(page.path_tags)
        )
        if element.path == len(page.path_tags):
            page.path_tags.append(element.tag)
            page.path_parents.append(parent.path)
    return page
