"""Parse possibly malformed HTML into flat lists of elements and text nodes."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from dataclasses import dataclass

# HTML element categories.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset("p pre blockquote ul ol dl".split())
CONTAINER_TAGS = frozenset(
    "article aside body center details div footer form header main nav section td".split()
)
_OTHER_BLOCK_TAGS = "address caption dd dialog dt fieldset figcaption figure hgroup hr li menu summary table tbody tfoot th"
BLOCK_TAGS = (
    PARAGRAPH_TAGS | CONTAINER_TAGS | frozenset(f"{_OTHER_BLOCK_TAGS} thead tr".split())
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = frozenset("html head body".split())

# Open blocks that each start tag implicitly closes. Paragraphs are omitted because every block closes them.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_IMPLIED_END_TAGS["tr"] = ("td", "th", "tr")

# Matches a comment, a raw-text element (not page text), a tag or a declaration. Each may be truncated at end of input.
_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s>])(?![^<>]*/>).*?(?:</(?P=raw)\b[^>]*+>?|\Z)
      | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?
      | <[!?/][^>]*+>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)

# Python refuses to parse integers with thousands of digits, and no valid code point has more than seven.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class Element:
    """An HTML element at list index `place`. `parent` and `block` (nearest block, possibly itself) are also indices."""

    place: int
    tag: str
    attributes: str
    parent: int
    block: int
    in_link: bool


def parse(page: str) -> tuple[list[Element], list[tuple[int, str]]]:
    """Return the elements (body first, parents before children) and the text nodes as (element index, decoded text).

    A space is emitted at each block boundary and line break.
    """
    current = Element(0, "body", "", 0, 0, False)
    elements, text_nodes, position = [current], [], 0
    open_by_tag: dict[str, list[Element]] = defaultdict(list)

    def close_element(element: Element) -> None:
        nonlocal current
        while current.place >= element.place:
            open_by_tag[current.tag].pop()
            current = elements[current.parent]

    def add_text(text: str) -> None:
        if text:
            text_nodes.append(
                (
                    current.place,
                    (
                        html.unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
                        if "&" in text
                        else text
                    ),
                )
            )

    for match in _MARKUP_PATTERN.finditer(page):
        add_text(page[position : match.start()])
        position, tag = match.end(), (match["tag"] or "").lower()
        if tag in BLOCK_TAGS or tag == "br":
            add_text(" ")
        if not tag or tag in _DOCUMENT_TAGS:
            continue
        if match["end"]:
            if open_by_tag[tag] and (
                tag in BLOCK_TAGS
                or tag == "a"
                or open_by_tag[tag][-1].block == current.block
            ):
                close_element(open_by_tag[tag][-1])
            continue
        while tag in BLOCK_TAGS and elements[current.block].tag in (
            "p",
            *_IMPLIED_END_TAGS.get(tag, ()),
        ):
            close_element(elements[current.block])
        if (
            tag == "a"
            and open_by_tag[tag]
            and open_by_tag[tag][-1].block == current.block
        ):
            close_element(open_by_tag[tag][-1])
        if tag not in _VOID_TAGS and not (
            match[0].endswith("/>") and tag not in BLOCK_TAGS and tag != "a"
        ):
            idx = len(elements)
            block_idx = idx if tag in BLOCK_TAGS else current.block
            current = Element(
                idx,
                tag,
                match["attributes"],
                current.place,
                block_idx,
                current.in_link or tag == "a",
            )
            elements.append(current)
            open_by_tag[tag].append(current)
    add_text(page[position:])
    return elements, text_nodes
