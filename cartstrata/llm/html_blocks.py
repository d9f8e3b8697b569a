"""Split possibly malformed HTML into text blocks, each with its position in the document tree."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from itertools import accumulate

# Zones classify a block by its enclosing markup. An article inside FRAME is still content, since whole
# pages get wrapped in forms and similar elements; one inside APART, such as a comment, is not.
APART, FRAME, PLAIN, MAIN, ARTICLE = range(-2, 3)

# Minimum fraction of the page's non-link text an element needs to be inferred as the main content.
MIN_PROSE_RATIO = 0.4

_MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
    |(script|style|title|textarea|noscript|template|iframe|svg|select)(?![\w-])
        (?:[^<>]*/>|.*?(?:</\1\s*>|\Z))
    |(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
    |[!?/][^>]*>?)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre
    section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_CONTROL_TAGS = frozenset("audio button canvas object video".split())
_CLOSED_BY_SIBLING = frozenset("dd dt li td th tr".split())
_TAG_ZONES = {
    **dict.fromkeys(["aside", "dialog", "footer", "menu", "nav"], APART),
    **dict.fromkeys(["form", "header"], FRAME),
    "main": MAIN,
    "article": ARTICLE,
}

# Keywords commonly found in an element's class, id and role attributes.
_ADVERT_NAMES = frozenset(
    "ad ads advert adverts advertisement promo sponsor sponsored".split()
)
_NAME_ZONES = {
    **dict.fromkeys(_ADVERT_NAMES, APART),
    **dict.fromkeys(
        """comment comments complementary consent contentinfo cookie cookies navigation newsletter
        recommended related replies reply""".split(),
        APART,
    ),
    **dict.fromkeys(
        """alert banner breadcrumb breadcrumbs copyright dialog foot footer header login masthead
        menu modal nav navbar notice pager pagination popup search share sharing side sidebar signup
        social subscribe toolbar topbar widget""".split(),
        FRAME,
    ),
    **dict.fromkeys("article articlebody content entry main post story".split(), MAIN),
}
_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""(?<![\w-])(?i:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S+)"""
)
_NAME_BOUNDARY_PATTERN = re.compile("_|(?<=[a-z]{2})(?=[A-Z][a-z]{2})")
_NAME_TOKEN_PATTERN = re.compile(
    r"\b(?:has|no|with|tag|category)[-_][\w-]+|([a-z]+)\d{0,2}(?![^\W_])|\w+"
)
_HIDDEN_PATTERN = re.compile(
    r"""\shidden(?:=|\s*$|\s+[\w-]+=)|aria-hidden=["']?true|display:\s*none"""
)


@dataclass(eq=False)
class Element:
    """A block-level HTML element spanning the text blocks with indices in ``[first, end)``."""

    tag: str
    names: str
    parent: Element | None
    depth: int
    first: int
    end: int = 0
    is_hidden: bool = False
    zone: int = PLAIN

    def lineage(self) -> Iterator[Element]:
        element = self
        while element:
            yield element
            element = element.parent


@dataclass
class Block:
    text: str
    linked_share: float
    element: Element

    @property
    def prose(self) -> float:
        """The number of characters outside links."""
        return len(self.text) * (1 - self.linked_share)


def extract_text_blocks(html: str) -> list[Block]:
    """Return the visible blocks in document order, with entities decoded and whitespace collapsed."""
    blocks, elements = _parse_html(html)
    _assign_zones(elements, set())
    if all(block.element.zone <= PLAIN for block in blocks):
        _assign_zones(elements, _find_content_wrappers(blocks, elements))
    return blocks


def _parse_html(html: str) -> tuple[list[Block], list[Element]]:
    """Return the text blocks, and the non-root elements in start tag order."""
    blocks, elements = [], []
    element = Element("", "", None, 0, 0)
    open_tags = Counter()
    fragments = []
    link_chars = 0
    in_link = False
    skipped_tag = None
    parts = _MARKUP_PATTERN.split(html) + [None, "/", "html", ""]
    for text, closing, tag, attributes in zip(
        parts[::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if text and not skipped_tag:
            fragments.append(unescape(text))
            link_chars += in_link * len(fragments[-1])
        if not tag:
            continue
        tag = tag.lower()
        if tag not in _BLOCK_TAGS:
            if tag == "a":
                in_link = not closing and "href" in attributes.lower()
            if tag == "br":
                fragments.append(" ")
            elif closing:
                skipped_tag = None if tag == skipped_tag else skipped_tag
            elif tag not in _VOID_TAGS and _is_inline_boilerplate(tag, attributes):
                skipped_tag = skipped_tag or tag
            continue

        if fragments and (words := "".join(fragments).split()):
            text = " ".join(words)
            blocks.append(Block(text, min(1.0, link_chars / len(text)), element))
        fragments, link_chars, skipped_tag = [], 0, None
        if element.tag == "p" and not (closing and tag == "p"):
            element = _close_element(element, "p", open_tags, len(blocks))
        if closing or tag == element.tag and tag in _CLOSED_BY_SIBLING:
            element = _close_element(element, tag, open_tags, len(blocks))
            in_link = False
        if not closing and tag not in _VOID_TAGS:
            element = Element(
                tag,
                _extract_name_attributes(attributes),
                element,
                element.depth + 1,
                len(blocks),
            )
            element.is_hidden = bool(_HIDDEN_PATTERN.search(attributes.lower()))
            elements.append(element)
            open_tags[tag] += 1
    for unclosed in element.lineage():
        unclosed.end = len(blocks)
    return blocks, elements


def _close_element(element: Element, tag: str, open_tags: Counter, end: int) -> Element:
    """Close the innermost open ``tag`` and its open descendants. Unmatched end tags are ignored."""
    remaining = open_tags[tag] - 1
    while 0 <= remaining < open_tags[tag]:
        open_tags[element.tag] -= 1
        element.end = end
        element = element.parent
    return element


def _is_inline_boilerplate(tag: str, attributes: str) -> bool:
    if tag in _CONTROL_TAGS or _HIDDEN_PATTERN.search(attributes):
        return True
    return not _ADVERT_NAMES.isdisjoint(
        _tokenize_names(_extract_name_attributes(attributes))
    )


def _extract_name_attributes(attributes: str) -> str:
    return attributes and " ".join(_NAME_ATTRIBUTE_PATTERN.findall(attributes))


def _tokenize_names(names: str) -> list[str]:
    return (
        _NAME_TOKEN_PATTERN.findall(_NAME_BOUNDARY_PATTERN.sub("-", names).lower())
        if names
        else []
    )


def _get_zones_from_names(element: Element) -> list[int]:
    return [
        _NAME_ZONES[token]
        for token in _tokenize_names(element.names)
        if token in _NAME_ZONES
    ]


def _assign_zones(elements: list[Element], wrappers: set[Element]) -> None:
    for element in elements:
        element.zone = _resolve_zone(element, element in wrappers)


def _resolve_zone(element: Element, is_wrapper: bool) -> int:
    parent = element.parent
    tag_zone = _TAG_ZONES.get(element.tag, PLAIN)
    if element.tag in ("html", "body"):
        name_zone = PLAIN
    elif element.is_hidden:
        name_zone = APART
    elif is_wrapper:
        tag_zone = PLAIN if element.tag == "form" else tag_zone
        name_zone = max([PLAIN, *_get_zones_from_names(element)])
    else:
        name_zone = min(_get_zones_from_names(element), default=PLAIN)
    if tag_zone == MAIN:
        return max(tag_zone, parent.zone)
    if APART in (tag_zone, name_zone, parent.zone):
        return APART
    is_title = element.tag == "h1" and parent.parent and parent.parent.zone == ARTICLE
    if tag_zone == ARTICLE or is_title:
        return ARTICLE
    return (
        FRAME
        if FRAME in (tag_zone, name_zone, parent.zone)
        else max(name_zone, parent.zone)
    )


def _find_content_wrappers(
    blocks: list[Block], elements: list[Element]
) -> set[Element]:
    """Find the elements wrapping the content, whose names (e.g. ``sidebar-left``) describe the page.

    The content element must contain an ``h1`` and at least ``MIN_PROSE_RATIO`` of the non-link text,
    and either be marked as content or be inside a form that spans the whole page.
    """
    cumulative_prose = [0, *accumulate(block.prose for block in blocks)]
    cumulative_headings = [
        0,
        *accumulate(block.element.tag == "h1" for block in blocks),
    ]
    is_in_form = any(
        e.tag == "form" and e.end - e.first == len(blocks) for e in elements
    )
    for element in reversed(elements):
        first, end = element.first, element.end
        if (
            cumulative_headings[end] == cumulative_headings[first]
            or cumulative_prose[end] - cumulative_prose[first]
            < MIN_PROSE_RATIO * cumulative_prose[-1]
        ):
            continue
        has_content_marker = element.tag == "article" or MAIN in _get_zones_from_names(
            element
        )
        if end - first > 1 and (
            has_content_marker or is_in_form and end - first < len(blocks)
        ):
            return set(element.lineage())
    return set()
