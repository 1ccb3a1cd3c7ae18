"""Heuristics for classifying an HTML element's content by its tag, classes, id and role."""

from __future__ import annotations

import re
from enum import Enum, auto

# Standard HTML tags for boilerplate and for main content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_MAIN_TAGS = frozenset(["article", "main"])
# Keywords commonly used to name boilerplate, articles and article headers.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies disqus footer gdpr masthead menu modal nav
    navbar navigation newsletter notice pagination popup promo related replies reply share sharing
    sidebar social sponsor sponsored subscribe widget""".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())
_HEADER_WORDS = frozenset("head header heading title".split())
# Generic container and position words, ignored during classification.
_CONTAINER_WORDS = frozenset(
    """area articles bar block body bottom box buttons container content inner item items left links
    list outer panel posts right section slot text thread top unit wrap wrapper""".split()
)
# Prefixes that mark a name as a modifier, as in ``has-sidebar`` or ``tag-cookies``.
_MODIFIER_WORDS = frozenset(
    "author category has is layout no tag topic with without".split()
)
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class ElementHint(Enum):
    """Content type hints, from highest to lowest precedence. ``FURNITURE`` means boilerplate."""

    FURNITURE = auto()
    MAIN = auto()
    POST_HEAD = auto()
    HEADER = auto()
    POST = auto()
    NONE = auto()


def classify_element(tag: str, names: str) -> ElementHint:
    """Return the highest-precedence hint for an element.

    ``names`` holds its classes, id and role. A custom element's tag is treated as another name.
    """
    is_custom = "-" in tag
    if tag in ("html", "body") or not (names or is_custom):
        return _classify_tag(tag)
    hints = [
        _classify_tag(tag),
        *map(_classify_name, names.split() + [tag] * is_custom),
    ]
    return min(hints, key=lambda hint: hint.value)


def _classify_tag(tag: str) -> ElementHint:
    if tag in _BOILERPLATE_TAGS:
        return ElementHint.FURNITURE
    if tag in _MAIN_TAGS:
        return ElementHint.MAIN
    return ElementHint.HEADER if tag == "header" else ElementHint.NONE


def _classify_name(name: str) -> ElementHint:
    """Classify a class, id or role, primarily by its last non-container word.

    For example, ``user-comments`` is boilerplate but ``related-work`` is not.
    """
    words = [
        word
        for word in map(str.lower, _WORD_PATTERN.findall(name))
        if word not in _CONTAINER_WORDS
    ]
    if not words or words[0] in _MODIFIER_WORDS:
        return ElementHint.NONE
    if words[-1] in _BOILERPLATE_WORDS:
        return ElementHint.FURNITURE
    if words[-1] in _HEADER_WORDS and words[0] in _ARTICLE_WORDS:
        return ElementHint.POST_HEAD
    if words[-1] == "header":
        return ElementHint.HEADER
    if words == ["main"]:
        return ElementHint.MAIN
    return ElementHint.POST if _ARTICLE_WORDS.issuperset(words) else ElementHint.NONE
