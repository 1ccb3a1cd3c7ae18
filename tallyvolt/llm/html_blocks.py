"""Parse an HTML page into text blocks annotated with their tag paths."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

from tallyvolt.llm.element_names import ElementHint, classify_element

# Standard HTML tags, grouped by how they affect text extraction.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog dir div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre
    section summary table tbody td tfoot th thead tr ul""".split()
)
_INVISIBLE_TAGS = frozenset(
    """audio button canvas datalist iframe noembed noframes noscript object script select style svg
    template textarea title video""".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Maps each start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_DIGITS = re.compile(r"[0-9]{2,}")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False)
class TagPath:
    """A root-to-leaf path of elements and their names. Equal paths share one instance.

    Inline elements are included only if they have a content hint. ``elements`` is the number of
    elements on the page with this path.
    """

    tag: str
    parent: TagPath | None = None
    hint: ElementHint = ElementHint.NONE
    elements: int = 0
    children: dict[tuple[str, str], TagPath] = field(default_factory=dict)

    def enter(self, tag: str, names: str) -> TagPath:
        if (child := self.children.get((tag, names))) is None:
            child = self.children[tag, names] = TagPath(
                tag, self, classify_element(tag, names)
            )
        child.elements += 1
        return child


class TextFragment(NamedTuple):
    """A run of text within a block, unmodified except that character references are decoded."""

    path: TagPath
    text: str
    is_link: bool


class Page(NamedTuple):
    root: TagPath
    title: str
    blocks: list[list[TextFragment]]


def parse_page(html: str) -> Page:
    """Extract the page title and the visible text blocks in document order."""
    parser = _BlockParser()
    # HTMLParser rejects unknown marked sections, so treat them as comments, as browsers do.
    parser.feed(html.replace("<![", "<!-["))
    parser.close()
    parser.end_block()
    return Page(parser.root, " ".join(parser.title.split()), parser.blocks)


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = TagPath("", elements=1)
        self.title = ""
        self.blocks: list[list[TextFragment]] = []
        # Stack of open elements as (tag, path of its text, whether the text is invisible).
        self._open: list[tuple[str, TagPath, bool]] = [("", self.root, False)]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[TextFragment] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS:
            if tag in ("br", "hr"):
                self.end_block()
            return
        if tag in _BLOCK_TAGS:
            self.end_block()
            for implied_end_tag in ("p", *sorted(_IMPLIED_END_TAGS.get(tag, ()))):
                if self._open[-1][1].tag == implied_end_tag:
                    self.handle_endtag(implied_end_tag)
        _, path, is_parent_invisible = self._open[-1]
        names, is_hidden = _read_attributes(tag, attrs) if attrs else ("", False)
        if (
            tag in _BLOCK_TAGS
            or classify_element(tag, names) is not ElementHint.NONE
            and not self._in_source_code()
        ):
            path = path.enter(tag, names)
        self._open.append(
            (tag, path, is_parent_invisible or is_hidden or tag in _INVISIBLE_TAGS)
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self._open_tags[tag]:
            closed_tag = self._open[-1][0]
            if closed_tag in _BLOCK_TAGS:
                self.end_block()
            self._open.pop()
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    def handle_data(self, data: str) -> None:
        tag, path, is_invisible = self._open[-1]
        if not is_invisible:
            self._pieces.append(TextFragment(path, data, self._open_tags["a"] > 0))
        elif tag == "title" and not self.title:
            self.title = data

    def end_block(self) -> None:
        if any(not fragment.text.isspace() for fragment in self._pieces):
            self.blocks.append(self._pieces)
        self._pieces = []

    def _in_source_code(self) -> bool:
        """Return whether inside code, where classes like ``comment`` are syntax highlighting."""
        return self._open_tags["pre"] + self._open_tags["code"] > 0


def _read_attributes(tag: str, attrs: list[tuple[str, str | None]]) -> tuple[str, bool]:
    """Return an element's classes, role and id (minus serial numbers), and whether it is hidden."""
    names, is_hidden = [], False
    for name, value in attrs:
        # Skip heading ids: they are derived from the heading text and say nothing about layout.
        if name in ("class", "role") or name == "id" and tag not in HEADING_TAGS:
            names.append(_DIGITS.sub("", value or "") if name == "id" else value or "")
        elif (
            name == "hidden"
            or name == "style"
            and _HIDDEN_STYLE_PATTERN.search(value or "")
        ):
            is_hidden = True
    return " ".join(names), is_hidden
