"""Parse a possibly malformed HTML page into text blocks and the elements that contain them."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass
from html.parser import HTMLParser

from feelift.llm.html_names import (
    BOILERPLATE_WORDS,
    ElementCategory,
    normalize_class_names,
    classify_name,
    words_of,
)

# HTML tags grouped by element type.
CONTAINER_TAGS = frozenset(
    "article aside center details div footer form header main nav section td".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = CONTAINER_TAGS.union(
    HEADING_TAGS,
    "address blockquote caption dd dialog dl dt fieldset figcaption figure hgroup hr legend li menu ol p pre "
    "summary table tbody tfoot th thead tr ul".split(),
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Maps a start tag to the open tags it implicitly closes, unless a tag from the second tuple was opened after them.
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    **dict.fromkeys(("dd", "dt"), (("dd", "dt"), ("dl",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))),
    "tr": (("tr",), ("table",)),
}

# Boilerplate tags and ARIA roles. A form is FURNITURE rather than EXCLUDED because some sites wrap each page in one.
EXCLUDED_TAGS = frozenset("aside dialog footer header menu nav".split())
EXCLUDED_ROLES = frozenset(
    "alert banner comment complementary contentinfo dialog menu navigation search".split()
)

_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")


@dataclass(slots=True)
class Block:
    text: str
    link_chars: int
    holder: Element

    @property
    def is_heading(self) -> bool:
        return self.holder.tag in HEADING_TAGS


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element spanning the blocks in the range ``[first, end)``.

    ``outer`` is the enclosing block-level element and ``parent`` is the nearest container. ``step`` is its path
    segment: the tag with its normalized class names, or with its normalized id if it has none. ``words`` holds the
    words from those of its names that are not classified as boilerplate.
    """

    tag: str
    step: str
    outer: Element | None = None
    parent: Element | None = None
    depth: int = 0
    first: int = 0
    end: int = 0
    words: frozenset[str] = frozenset()
    purpose: ElementCategory = ElementCategory.UNKNOWN
    is_header: bool = False
    in_article: bool = False
    silent: bool = False


def parse_outline(html: str) -> tuple[list[Block], list[Element]]:
    """Return a page's non-empty text blocks and its block-level elements in document order, starting with ``body``."""
    parser = _OutlineParser()
    parser.feed(_OVERLONG_CHARREF_PATTERN.sub("\ufffd", html.removeprefix("\ufeff")))
    parser.close()
    return parser.blocks, parser.elements


def _classify_by_attributes(element: Element, attrs: dict[str, str | None]) -> None:
    tag = element.tag
    classes = normalize_class_names(attrs.get("class"))
    # Ignore heading and anchor ids: they repeat the title and say nothing about the element's purpose.
    ids = (
        normalize_class_names(attrs.get("id"))
        if tag in BLOCK_TAGS and tag not in HEADING_TAGS
        else ()
    )
    categories = {
        name: classify_name(name, may_be_title=tag == "section") for name in ids
    }
    categories |= {
        name: classify_name(name) for name in (*classes, attrs.get("role") or "")
    }
    element.step = ".".join((tag, *classes)) if classes else "#".join((tag, *ids))
    non_boilerplate_names = (
        name
        for name, category in categories.items()
        if category < ElementCategory.FURNITURE
    )
    element.words = frozenset(
        word for name in non_boilerplate_names for word in words_of(name)
    )
    element.is_header |= any(
        BOILERPLATE_WORDS.intersection(words_of(name)) == {"header"}
        for name in categories
    )
    if not (tag in HEADING_TAGS and element.is_header):
        element.purpose = max(element.purpose, *categories.values())


class _OutlineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self.elements = [Element("body", "body")]
        self._open = self.elements[:]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._block_depths = [0]
        self._parts: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
        elif tag == "a":
            self.handle_endtag("a")
        elif tag in BLOCK_TAGS:
            self._end_block()
            self._close_innermost(
                ("p",), NON_TEXT_TAGS if self._open[-1].silent else ()
            )
            self._close_innermost(*_IMPLIED_END_TAGS.get(tag, ((), ())))
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            return
        element = self._element(tag, dict(attrs))
        self._depths[tag].append(len(self._open))
        if tag in BLOCK_TAGS:
            self._block_depths.append(len(self._open))
            self.elements.append(element)
        self._open.append(element)

    def handle_endtag(self, tag: str) -> None:
        depth = self._innermost(HEADING_TAGS if tag in HEADING_TAGS else (tag,))
        if tag in BLOCK_TAGS:
            self._end_block()
        if depth and (
            tag in BLOCK_TAGS or tag in NON_TEXT_TAGS or depth > self._block_depths[-1]
        ):
            self._close_from(depth)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].silent:
            self._parts.append(data)
            self._link_chars += len(data.strip()) if self._depths["a"] else 0

    def close(self) -> None:
        super().close()
        self._end_block()
        self._close_from(1)
        self.elements[0].end = len(self.blocks)

    def _element(self, tag: str, attrs: dict[str, str | None]) -> Element:
        outer = self._open[self._block_depths[-1]]
        parent = (
            outer
            if outer.tag in CONTAINER_TAGS or outer.parent is None
            else outer.parent
        )
        element = Element(
            tag,
            tag,
            outer,
            parent,
            len(self._open),
            len(self.blocks),
            is_header=tag == "header",
        )
        element.in_article = bool(self._depths["article"])
        element.silent = self._open[-1].silent or tag in NON_TEXT_TAGS
        if tag in EXCLUDED_TAGS or attrs.get("role") in EXCLUDED_ROLES:
            element.purpose = ElementCategory.EXCLUDED
        elif tag == "form":
            element.purpose = ElementCategory.FURNITURE
        if attrs:
            _classify_by_attributes(element, attrs)
            is_hidden = "hidden" in attrs or attrs.get("aria-hidden") == "true"
            is_hidden = is_hidden or bool(
                _HIDDEN_STYLE_PATTERN.search(attrs.get("style") or "")
            )
            is_inline_prose = tag not in BLOCK_TAGS and not self._innermost(
                ("code", "pre")
            )
            element.silent |= is_hidden or (
                is_inline_prose and element.purpose >= ElementCategory.FURNITURE
            )
        return element

    def _end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.blocks.append(
                Block(
                    text,
                    min(self._link_chars, len(text)),
                    self._open[self._block_depths[-1]],
                )
            )
        self._parts, self._link_chars = [], 0

    def _innermost(self, tags: Collection[str]) -> int:
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths[tag]), default=0
        )

    def _close_innermost(
        self, tags: Collection[str], scope_tags: Collection[str]
    ) -> None:
        if (
            tags
            and (depth := self._innermost(tags))
            and depth > self._innermost(scope_tags)
        ):
            self._close_from(depth)

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            element = self._open.pop()
            element.end = len(self.blocks)
            self._depths[element.tag].pop()
            if element.tag in BLOCK_TAGS:
                self._block_depths.pop()
