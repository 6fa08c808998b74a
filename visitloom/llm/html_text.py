"""Extract the main text of web pages by composite text density (Sun, Song and Liao, SIGIR 2011).

An element's density is its characters per tag, penalized by its link ratio. The element with the highest sum of child
densities is the article's main container. The minimum density on its path to the body is the threshold for including
other parts of the article and excluding link lists inside it. Elements that the markup identifies as boilerplate, such
as menus, ads and reader comments, are excluded before densities are computed.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from visitloom.llm.batches import batched_text_udf
from visitloom.llm.documents import sanitize_text
from visitloom.llm.html_tree import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    Element,
    parse,
)

# Tags and class, id or role keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav select svg template video".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright disqus foot footer gdpr masthead menu modal nav navbar
    navigation newsletter notice pager pagination popup promo related replies reply share sharing side sidebar signup
    social sponsor sponsored subscribe toolbar topbar widget""".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())
_CONTENT_WORDS = _ARTICLE_WORDS | {"body", "content", "main"}

# Density sum multiplier for containers with the page title, since comments can be longer than the article itself.
_TITLE_WEIGHT = 4

_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+))""",
    re.IGNORECASE,
)
_MODIFIER_NAME_PATTERN = re.compile(
    r"(?:^|[-_])(?:has|no|with|without|tag|category)[-_]"
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_QUOTED_VALUE_PATTERN = re.compile(r""""[^"]*"|'[^']*'""")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


def with_main_text(pages: DataFrame) -> DataFrame:
    """Extract the article from the full `html` into `text`, in page order, decoding entities and collapsing whitespace.

    Null, empty and boilerplate-only pages yield an empty string. Ties for the main container go to the first one. All
    rows are preserved, including duplicates. All columns are preserved, except that an existing `text` is overwritten.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_main_text(page) for page in batch.to_pylist()], pa.string()
        )

    return pages.withColumn(
        "text", batched_text_udf(extract_batch, "string")(sanitize_text("html"))
    )


def extract_main_text(page: str) -> str:
    """Extract the article text from a single HTML page."""
    elements, text_nodes = parse(page.removeprefix("\ufeff"))
    own_chars = [0] * len(elements)
    for idx, text in text_nodes:
        own_chars[idx] += len(text.strip())
    content_mask = _build_content_mask(
        elements, _compute_subtree_stats(elements, own_chars, [True] * len(elements))
    )
    article_mask = _build_article_mask(
        elements, _compute_subtree_stats(elements, own_chars, content_mask)
    )
    fragments = (
        text
        for idx, text in text_nodes
        if content_mask[idx] and article_mask[idx] or text == " "
    )
    return " ".join("".join(fragments).split())


@dataclass
class _SubtreeStats:
    """Counts for an element and its descendants. `holds` is the set of content-indicating tags in the subtree."""

    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    links: int = 0
    own_chars: int = 0
    has_paragraphs: bool = False
    holds: frozenset[str] = frozenset()

    def density(self, link_ratio: float) -> float:
        """Compute the composite text density. `link_ratio` is the fraction of the page's characters inside links."""
        if not self.chars:
            return 0.0
        tags = max(self.tags, 1)
        non_link_chars = max(self.chars - self.link_chars, 1)
        base = math.log(
            self.chars / non_link_chars * self.link_chars
            + link_ratio * self.chars
            + math.e
        )
        ratio = self.chars / max(self.link_chars, 1) * tags / max(self.links, 1)
        return self.chars / tags * math.log(ratio, base)


def _compute_subtree_stats(
    elements: list[Element], own_chars: list[int], mask: list[bool]
) -> list[_SubtreeStats]:
    subtrees = [_SubtreeStats() for _ in elements]
    for element in reversed(elements):
        stats = subtrees[element.place]
        parent_stats = subtrees[element.parent]
        if mask[element.place]:
            stats.own_chars = own_chars[element.place]
            stats.chars += stats.own_chars
            stats.link_chars += stats.own_chars * element.in_link
        if stats.chars and element.tag in ("article", "h1", "main", "p"):
            stats.holds |= {element.tag}
        if element.place:
            parent_stats.chars += stats.chars
            parent_stats.link_chars += stats.link_chars
            parent_stats.tags += stats.tags + mask[element.place]
            parent_stats.links += stats.links + (
                mask[element.place] and element.tag == "a"
            )
            parent_stats.has_paragraphs |= (
                element.tag in PARAGRAPH_TAGS and stats.chars > 2 * stats.link_chars
            )
            parent_stats.holds |= stats.holds
    return subtrees


def _build_content_mask(
    elements: list[Element], subtrees: list[_SubtreeStats]
) -> list[bool]:
    """Flag the elements that may contain article text. Within an article's header, only headings qualify."""
    states, in_article = ["shown"], [False]
    for element, stats in zip(elements[1:], subtrees[1:]):
        state, words = states[element.parent], _tokenize_names(*_names(element))
        is_article = element.tag in ("article", "main") or bool(words & _ARTICLE_WORDS)
        in_article.append(in_article[element.parent] or is_article)
        wraps_article = "main" in stats.holds or {"article", "h1"} <= stats.holds
        wraps_page = "h1" in stats.holds and 2 * stats.chars > subtrees[0].chars
        if state == "furniture" or _is_hidden(element):
            state = "furniture"
        elif (element.tag in _BOILERPLATE_TAGS or words & _BOILERPLATE_WORDS) and not (
            wraps_article or wraps_page
        ):
            state = "furniture"
        elif element.tag in HEADING_TAGS:
            state = "shown"
        elif (element.tag == "header" or "header" in words) and not wraps_article:
            state = "header" if in_article[-1] else "furniture"
        states.append(state)
    return [state == "shown" for state in states]


def _names(element: Element) -> set[str]:
    """Return an element's classes, id and role. Headings are skipped because their names just repeat their text."""
    if not element.attributes or element.tag in HEADING_TAGS:
        return set()
    names = " ".join(
        "".join(groups)
        for groups in _NAME_ATTRIBUTE_PATTERN.findall(element.attributes)
    ).split()
    return {name for name in names if not _MODIFIER_NAME_PATTERN.search(name)}


def _tokenize_names(*names: str) -> set[str]:
    return {word.lower() for name in names for word in _NAME_WORD_PATTERN.findall(name)}


def _is_hidden(element: Element) -> bool:
    if not element.attributes:
        return False
    attribute_names = (
        _QUOTED_VALUE_PATTERN.sub("", element.attributes)
        .replace("=", " =")
        .lower()
        .split()
    )
    return "hidden" in attribute_names or bool(
        _HIDDEN_STYLE_PATTERN.search(element.attributes)
    )


def _build_article_mask(
    elements: list[Element], subtrees: list[_SubtreeStats]
) -> list[bool]:
    """Flag the elements that belong to the article."""
    link_ratio = max(subtrees[0].link_chars / max(subtrees[0].chars, 1), 0.01)
    densities = [stats.density(link_ratio) for stats in subtrees]
    # Treat an element's direct text as an additional child.
    density_sums = [
        _SubtreeStats(stats.own_chars).density(link_ratio) for stats in subtrees
    ]
    for element in elements[1:]:
        density_sums[element.parent] += densities[element.place]

    path = [elements[_find_densest_container(elements, subtrees, density_sums)]]
    while path[-1].place:
        path.append(elements[path[-1].parent])
    threshold = min(densities[element.place] for element in path)
    path = path[
        next((i for i, element in enumerate(path) if element.tag == "article"), 0) :
    ]
    path_node_by_parent = {element.parent: element for element in path if element.place}
    has_title = "h1" in subtrees[path[0].place].holds

    def should_include_sibling(
        element: Element, stats: _SubtreeStats, path_node: Element
    ) -> bool:
        """Check whether a sibling of `path_node` is the article's title or a continuation of its content."""
        is_title = (
            "h1" in stats.holds and not has_title and element.place < path_node.place
        )
        if is_title and (element.parent or element.tag == "h1"):
            return True
        is_similar = (element.tag, _names(element)) == (
            path_node.tag,
            _names(path_node),
        )
        is_similar &= bool(_names(path_node)) or (
            stats.has_paragraphs and subtrees[path_node.place].has_paragraphs
        )
        is_lead = (
            element.tag in PARAGRAPH_TAGS and element.parent == path[0].parent != 0
        )
        return (
            (is_similar or is_lead)
            and path[0].tag != "article"
            and densities[element.place] >= threshold
        )

    article_mask = [path[0].place == 0]
    for element, stats in zip(elements[1:], subtrees[1:]):
        path_node = path_node_by_parent.get(element.parent, element)
        is_list = element.tag in CONTAINER_TAGS - {"td"} or element.tag in (
            "ul",
            "ol",
            "table",
        )
        is_link_list = (
            is_list
            and 2 * stats.link_chars > stats.chars
            and densities[element.place] < threshold
        )
        is_article_root = element is path[0] or (
            path_node is not element
            and should_include_sibling(element, stats, path_node)
        )
        article_mask.append(
            is_article_root or (article_mask[element.parent] and not is_link_list)
        )
    return article_mask


def _find_densest_container(
    elements: list[Element], subtrees: list[_SubtreeStats], density_sums: list[float]
) -> int:
    """Return the index of the container with the highest density sum, preferring regions marked up as main content."""
    in_main_content = [False] * len(elements)
    for element, stats in zip(elements, subtrees):
        names = _names(element) | ({element.tag} & {"article", "main"})
        is_large = "h1" in stats.holds or 3 * stats.chars > subtrees[0].chars
        is_main = "main" in names or (
            is_large
            and any(set() < _tokenize_names(name) <= _CONTENT_WORDS for name in names)
        )
        in_main_content[element.place] = in_main_content[element.parent] or is_main

    def score_container(idx: int) -> tuple[bool, float]:
        return in_main_content[idx], density_sums[idx] * (
            _TITLE_WEIGHT if idx and "h1" in subtrees[idx].holds else 1
        )

    # Skip pure wrappers, which would outscore a short article by also counting the surrounding notices and footers.
    candidates = [
        element.place
        for element, stats in zip(elements, subtrees)
        if element.tag in CONTAINER_TAGS
        and stats.chars
        and (stats.has_paragraphs or stats.own_chars or not stats.holds)
    ]
    return max(candidates, key=score_container, default=0)
