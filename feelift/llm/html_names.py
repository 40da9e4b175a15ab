"""Classify HTML elements by their class names and ids.

A keyword such as "share" or "related" is weak evidence alone: "share-buttons" is boilerplate, but "share-price" and
"related-work" are content. A name therefore marks boilerplate only if it is unambiguous. One that merely contains
such a keyword makes the element a boilerplate candidate, to be resolved from its links and the host's other pages.
"""

from __future__ import annotations

import re
from enum import IntEnum
from functools import lru_cache


class ElementCategory(IntEnum):
    """Element categories, ordered by increasing confidence that the element is not part of the article."""

    UNKNOWN = 0
    SUSPECT = 1
    FURNITURE = 2  # boilerplate: dropped from its ancestors' text, but may itself wrap the article
    EXCLUDED = 3  # boilerplate that cannot contain the article either


COMMENT_WORDS = frozenset("comment comments disqus replies".split())
# Boilerplate keywords. The strong ones are conclusive as the last word of any name; the others may not be.
STRONG_BOILERPLATE_WORDS = COMMENT_WORDS.union(
    "ad ads adsbygoogle advert adverts advertisement advertising banner breadcrumb breadcrumbs footer masthead nav "
    "navbar newsletter pagination popup promo sidebar toolbar".split()
)
BOILERPLATE_WORDS = STRONG_BOILERPLATE_WORDS.union(
    "alert consent cookie cookies dialog header menu modal navigation notice related reply respond search share "
    "sharing social sponsor sponsored subscribe".split()
)
# Keywords for article content, for layout wrappers that may contain it, and for neutral qualifiers.
CONTENT_WORDS = frozenset("article body content entry main post story text".split())
WRAPPER_WORDS = CONTENT_WORDS.union("container layout page site wrap wrapper".split())
NEUTRAL_WORDS = WRAPPER_WORDS.union(
    "area articles author bar block bottom box btn button buttons col column count form global icon icons info inline "
    "inner item items js label left link links list media meta mobile outer panel posts primary reader right row "
    "secondary section side signup slot sticky stories sub thread tools top unit user widget widgets".split()
)

# Class names such as "has-sidebar" or "tag-social" describe a state or topic, not the element's purpose.
_STATE_PREFIX_PATTERN = re.compile(r"(has|with|without|no|is|tag|category)[-_]")
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Matches a number, or an entire hyphen- or underscore-delimited segment that has a digit before a letter.
_GENERATED_PART_PATTERN = re.compile(
    r"(?<![^-_])(?![A-Za-z]+\d+(?![^-_]))[A-Za-z]*\d[^-_]*|\d+"
)
_KNOWN_WORDS = BOILERPLATE_WORDS | NEUTRAL_WORDS
_COMPOUND_WORDS = {
    first + second: (first, second)
    for first in sorted(_KNOWN_WORDS)
    for second in sorted(_KNOWN_WORDS)
}


def normalize_class_names(names: str | None) -> tuple[str, ...]:
    """Normalize class names to be stable across a site: "post-17" and "css-1x9f" become "post-*" and "css-*"."""
    stable_names = (
        name
        for name in (names or "").split()
        if not _STATE_PREFIX_PATTERN.match(name) and not _is_author_name(name)
    )
    return tuple(
        sorted({_GENERATED_PART_PATTERN.sub("*", name) for name in stable_names})
    )


@lru_cache(maxsize=4096)
def words_of(name: str) -> tuple[str, ...]:
    """Tokenize a name into lowercase words, splitting compounds of two known words such as "commentlist"."""
    parts = map(str.lower, _NAME_PART_PATTERN.findall(name))
    return tuple(
        word
        for part in parts
        for word in (
            [part] if part in _KNOWN_WORDS else _COMPOUND_WORDS.get(part, [part])
        )
    )


def classify_name(name: str, may_be_title: bool = False) -> ElementCategory:
    """Classify one class name or id. With ``may_be_title``, as for section ids, the last word gets no extra weight."""
    keywords = [word for word in words_of(name) if word not in NEUTRAL_WORDS]
    if BOILERPLATE_WORDS.isdisjoint(keywords):
        return ElementCategory.UNKNOWN
    if (
        BOILERPLATE_WORDS.issuperset(keywords)
        or keywords[-1] in STRONG_BOILERPLATE_WORDS
        and not may_be_title
    ):
        return (
            ElementCategory.FURNITURE
            if COMMENT_WORDS.isdisjoint(keywords)
            else ElementCategory.EXCLUDED
        )
    return ElementCategory.SUSPECT


def _is_author_name(name: str) -> bool:
    return (
        name.startswith(("author-", "author_"))
        and classify_name(name) < ElementCategory.FURNITURE
    )
