"""Main text extraction from web pages using tag-path ratios.

The paragraphs of an article share a tag path with a lot of text and punctuation per node, while
menus and footers are on other paths with little of either. Text length and punctuation are combined
into one score per path. Scores are smoothed over the tree so that an article's headings and lists
inherit from its paragraphs, and paths above a threshold are kept as content. Based on Wu et al.,
"Web news extraction via path ratios" (CIKM 2013). Element name hints weight a score but never
exclude a path outright. Pages are processed independently, so no shuffle is needed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from math import log2, sqrt
from typing import NamedTuple

from pyspark.sql import DataFrame

from tallyvolt.llm.element_names import ElementHint
from tallyvolt.llm.html_blocks import (
    HEADING_TAGS,
    Page,
    TextFragment,
    TagPath,
    parse_page,
)
from tallyvolt.llm.texts import apply_text_udf

# Punctuation typical of prose, and separators typical of menus and legal notices.
_PUNCTUATION = ".,;:!?。，、"
_SEPARATORS = "©·|»›"
# A headline is worth a few paragraphs, so that even a one-line article outscores a footer.
_HEADLINE_SCORE = 1_000
_MAX_LINK_DENSITY = 0.8
# Weights for text in the page's main element and in boilerplate elements (menus, ads, etc.).
# Boilerplate also gets a fixed penalty, so a page with only a few such lines has no content.
_MAIN_WEIGHT = 10.0
_FURNITURE_WEIGHT = 0.02
_FURNITURE_DOUBT = 10.0
# Decay factor applied each time a score propagates to another container.
_OUTWARD_DECAY = 0.1
# Elements that only group or format the text of their enclosing container.
_GROUPING_TAGS = frozenset(
    """blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 header hgroup li ol p pre
    section tbody tfoot thead ul""".split()
)


def extract_main_text(pages: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Add a ``text`` column with the content blocks of ``html`` in document order, one per line.

    A path counts as content if its smoothed score is at least ``threshold`` times the page's
    highest score. Character references are decoded, whitespace within a block is collapsed to a
    single space, and a line break ends a block.

    Null or empty HTML and boilerplate-only pages produce an empty string. Malformed markup is
    parsed leniently, and pages are never truncated by length or depth. Each row is processed
    independently of its id and url. Empty input returns no rows, and an existing ``text`` column
    is overwritten.
    """
    extract = partial(main_text, threshold=threshold)
    return pages.withColumn("text", apply_text_udf(extract, "string", "html"))


def main_text(html: bytes, threshold: float = 0.3) -> str:
    page = parse_page(html.decode(errors="replace").removeprefix("\ufeff"))
    path_stats = _totals_by_path(page)
    contexts = _build_path_contexts(page.root)
    path_scores = {
        path: contexts[path].weighed(stats.score(path))
        for path, stats in path_stats.items()
    }
    smoothed = _smooth_scores(path_scores, contexts)
    min_score = threshold * max(smoothed.values(), default=0.0)
    candidates = (
        path for path, score in smoothed.items() if score >= min_score and score > 0
    )
    content_paths = {path for path in candidates if not path_stats[path].is_links(path)}
    lines = (
        _joined(fragment for fragment in block if fragment.path in content_paths)
        for block in page.blocks
    )
    return "\n".join(filter(None, lines))


def _joined(fragments: Iterable[TextFragment]) -> str:
    return " ".join("".join(fragment.text for fragment in fragments).split())


@dataclass
class _Total:
    nodes: int = 0
    chars: int = 0
    link_chars: int = 0
    punctuation: int = 0
    separators: int = 0
    is_headline: bool = False

    def score(self, path: TagPath) -> float:
        """Return text length normalized by node and parent element counts, boosted by punctuation.

        Link text is excluded from the length.
        """
        norm = sqrt(self.nodes * min(self.nodes, (path.parent or path).elements))
        prose_factor = log2(2 + self.punctuation / norm) / (
            1 + self.separators / (1 + self.punctuation)
        )
        return (
            self.chars - self.link_chars
        ) / norm * prose_factor + _HEADLINE_SCORE * self.is_headline

    def is_links(self, path: TagPath) -> bool:
        is_prose = path.tag == "p" or path.tag in HEADING_TAGS
        return not is_prose and self.link_chars > _MAX_LINK_DENSITY * self.chars


def _totals_by_path(page: Page) -> dict[TagPath, _Total]:
    path_stats: dict[TagPath, _Total] = defaultdict(_Total)
    for block in page.blocks:
        for path in {fragment.path for fragment in block}:
            path_stats[path].nodes += 1
        for path, text, is_link in block:
            stats = path_stats[path]
            length = len(text.strip())
            stats.chars += length
            stats.link_chars += length * is_link
            stats.punctuation += sum(map(text.count, _PUNCTUATION))
            stats.separators += sum(map(text.count, _SEPARATORS))
    # A headline is a heading that is a prefix of the page title and is directly followed by text.
    for block, next_block in pairwise(page.blocks):
        path = block[0].path
        if path.tag in HEADING_TAGS and path.parent is next_block[0].path.parent:
            path_stats[path].is_headline |= page.title.startswith(_joined(block))
    return path_stats


class _PathContext(NamedTuple):
    """The container a path's text belongs to, plus the weight and flags set by its elements."""

    container: TagPath
    weight: float = 1.0
    in_furniture: bool = False
    in_main: bool = False
    in_post: bool = False
    in_post_head: bool = False

    def weighed(self, score: float) -> float:
        return max(score * self.weight - _FURNITURE_DOUBT * self.in_furniture, 0.0)

    def inner(self, path: TagPath, is_page_wrapper: bool) -> _PathContext:
        is_site_header = path.hint is ElementHint.HEADER and not self.in_post
        if (
            path.hint is ElementHint.FURNITURE or is_site_header
        ) and not is_page_wrapper:
            weight = self.weight * _FURNITURE_WEIGHT
            return self._replace(container=path, weight=weight, in_furniture=True)
        if path.hint is ElementHint.MAIN and not (self.in_main or self.in_furniture):
            return _PathContext(
                path, self.weight * _MAIN_WEIGHT, in_main=True, in_post=True
            )
        if path.hint in (ElementHint.POST_HEAD, ElementHint.HEADER):
            return self._replace(in_post_head=True)
        container = (
            self.container
            if path.tag in _GROUPING_TAGS or _is_data_table(path)
            else path
        )
        return self._replace(
            container=container, in_post=self.in_post or path.hint is ElementHint.POST
        )


def _build_path_contexts(root: TagPath) -> dict[TagPath, _PathContext]:
    """Map each path to its context. Whole-page wrappers (often ``<form>``) are not boilerplate."""
    contexts = {root: _PathContext(root)}
    stack = [(root, True)]
    while stack:
        parent, wraps_page = stack.pop()
        for path in parent.children.values():
            is_only_child = wraps_page and len(parent.children) == path.elements == 1
            contexts[path] = contexts[parent].inner(
                path, is_only_child and _has_container_children(path)
            )
            stack.append((path, is_only_child))
    return contexts


def _has_container_children(path: TagPath) -> bool:
    return any(child.tag not in _GROUPING_TAGS for child in path.children.values())


def _is_data_table(path: TagPath) -> bool:
    """Check for data table markup. Cells with nested blocks are layout containers instead."""
    return path.tag in ("table", "tr") or path.tag in ("td", "th") and not path.children


def _smooth_scores(
    path_scores: dict[TagPath, float], contexts: dict[TagPath, _PathContext]
) -> dict[TagPath, float]:
    """Sum path scores by container, then propagate them up and down the tree with decay."""
    container_scores: dict[TagPath, float] = defaultdict(float)
    for path, score in path_scores.items():
        container_scores[contexts[path].container] += score

    def get_decay(parent_context: _PathContext) -> float:
        """Return the decay factor. Scores do not decay across wrappers within a main element."""
        return 1.0 if parent_context.in_main else _OUTWARD_DECAY

    upward_scores = defaultdict(float, container_scores)
    for container, score in container_scores.items():
        while container.parent and score > 1e-9:
            parent_context = contexts[container.parent]
            container = parent_context.container
            score = score * get_decay(parent_context)
            if upward_scores[container] >= score:
                break
            upward_scores[container] = score

    # Contexts are ordered top-down. Scores propagate more than one level only in a main element.
    downward_scores: dict[TagPath, float] = defaultdict(float)
    for path, context in contexts.items():
        if context.container is path and path.parent:
            parent_context = contexts[path.parent]
            inherited = max(
                upward_scores[parent_context.container],
                downward_scores[parent_context.container],
            )
            score = (
                inherited
                if parent_context.in_main
                else container_scores[parent_context.container]
            )
            weight = (
                _FURNITURE_WEIGHT if context.weight < parent_context.weight else 1.0
            )
            downward_scores[path] = score * get_decay(parent_context) * weight

    smoothed = {
        path: max(upward_scores[key := contexts[path].container], downward_scores[key])
        for path in path_scores
    }
    # Boost titles, which often sit just outside the container that holds the paragraphs.
    max_score = max(smoothed.values(), default=0.0)
    has_main = any(contexts[p].in_main for p in path_scores)
    for path in (
        path
        for path in path_scores
        if path.tag in HEADING_TAGS and not contexts[path].in_furniture
    ):
        if contexts[path].in_post_head or path.tag == "h1" and not has_main:
            smoothed[path] = min(smoothed[path] / _OUTWARD_DECAY, max_score)
    return smoothed
