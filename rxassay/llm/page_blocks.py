"""Split an HTML page into text blocks, each with the hashes of its enclosing subtrees. Runs on executors."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import accumulate

from xxhash import xxh3_64_intdigest

from rxassay.functions.markup import attributes, tokenize_html

BLOCKS_TYPE = "array<struct<text string, element bigint, box bigint, skeleton bigint, standing int, is_marked boolean>>"
# Values of ``standing``: outside the main content, in inferred main content, in a secondary container of declared
# main content, or in the body of declared main content.
OUTSIDE, GUESSED, INSET, DECLARED = range(4)

_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block elements that contain prose, and those that contain other blocks.
_PROSE_TAGS = _HEADING_TAGS | frozenset(
    "p pre address li dt dd td th caption figcaption summary legend".split()
)
_CONTAINER_TAGS = frozenset(
    """div section article main aside nav header footer form fieldset dialog details figure blockquote hgroup center
    ul ol menu dl table tr""".split()
)
# Elements whose text is not part of the visible page content.
_IGNORED_TAGS = frozenset(
    "noscript template svg canvas object video audio button select datalist".split()
)
_INLINE_CONTAINER_TAGS = frozenset("span a ins small b i em strong".split())
# For each tag, the open siblings it implicitly closes, and the parent tags that limit the scope of that rule.
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}
# Tags, and words in a class, id or role, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("nav aside footer form dialog menu".split())
_ADVERT_WORDS = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo".split()
)
_STRONG_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    """nav navbar breadcrumb breadcrumbs pagination masthead footer contentinfo sidebar widget newsletter subscribe
    popup comment comments""".split()
)
# These also occur in section titles, so in an article or section they count only if the label is all markup words.
_WEAK_BOILERPLATE_WORDS = frozenset(
    "navigation menu banner complementary related share social cookie cookies consent notice modal".split()
)
_MARKUP_WORDS = (
    _STRONG_BOILERPLATE_WORDS
    | _WEAK_BOILERPLATE_WORDS
    | frozenset(
        """area article articles bar block bottom box button buttons container content icons inline links list media page
    panel post posts section site slot stories this tools top unit wrap wrapper""".split()
    )
)
_LAYOUT_WORDS = frozenset(
    "nav navbar navigation menu banner header footer sidebar widget".split()
)
# A class such as has-sidebar describes an element's contents rather than the element itself.
_MODIFIERS = ("has", "with", "without", "no")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass
class _BlockElement:
    """A block element spanning the text blocks from ``first`` (inclusive) to ``end`` (exclusive)."""

    tag: str
    path: int
    digest: int
    first: int
    end: int = 0
    skeleton: int = 0
    is_marked: bool = False
    may_wrap_story: bool = False


@dataclass
class _OpenTag:
    """An open tag and the parser state that applies to text directly inside it."""

    tag: str
    element: _BlockElement
    box: _BlockElement
    is_silent: bool


def _tokenize_labels(attrs: dict[str, str]) -> list[set[str]]:
    """Split each class, id and role value into a set of words."""
    labels = (
        " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
        .lower()
        .split()
        if attrs
        else ()
    )
    tokenized = (re.findall("[a-z0-9]+", label) for label in labels)
    return [
        {word for word in words if not word.isdigit()}
        for words in tokenized
        if words and words[0] not in _MODIFIERS
    ]


def _find_boilerplate_words(
    tag: str, labels: list[set[str]], in_article: bool
) -> set[str]:
    matched = set()
    for words in () if tag in _HEADING_TAGS else ({tag}, *labels):
        matched |= words & _STRONG_BOILERPLATE_WORDS
        if words <= _MARKUP_WORDS or not (in_article or tag == "section"):
            matched |= words & _WEAK_BOILERPLATE_WORDS
        if not in_article:
            matched |= words & {"header"}
    return matched


class _PageParser:
    """Parse a page, hashing subtrees bottom-up. A ``digest`` covers a subtree's ancestor tags and all its content.

    A ``skeleton`` hashes only the tags and classes on the path to the subtree, so it is stable across pages even when
    the text differs.
    """

    def __init__(self, html: str):
        self.root = root = _BlockElement("", path=0, digest=0, first=0)
        self.blocks: list[tuple[str, _BlockElement, _BlockElement]] = []
        self.elements: list[_BlockElement] = []
        self._open = [_OpenTag("", root, root, False)]
        self._depths = defaultdict(list)
        self._run = []
        for token_type, tag, content in tokenize_html(html):
            if token_type == "text":
                self._run.append("" if self._open[-1].is_silent else content)
            elif tag in ("br", "hr"):
                self._end_block()
            elif token_type == "start":
                self._start(tag, attributes(content) if content else {})
            else:
                self._end(tag)
        self._close_from(1)
        self._end_block()

    def _depth(self, *tags: str) -> int:
        """Return the stack depth of the innermost open tag among ``tags``, or 0 if none is open."""
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths[tag]), default=0
        )

    def _end_block(self) -> None:
        text, self._run = " ".join("".join(self._run).split()), []
        if text:
            element = self._open[-1].element
            digest = xxh3_64_intdigest(text.encode())
            element.digest = hash((element.digest, digest))
            if element.tag not in _PROSE_TAGS:
                element = _BlockElement(
                    "", element.path, hash((element.path, digest, 0)), len(self.blocks)
                )
            self.blocks.append((text, element, self._open[-1].box))

    def _start(self, tag: str, attrs: dict[str, str]) -> None:
        is_block = tag in _PROSE_TAGS or tag in _CONTAINER_TAGS
        if is_block and self._open[-1].element.tag == "p":
            self._close_from(self._depth("p"))
        if tag in _IMPLIED_END_TAGS:
            siblings, parents = _IMPLIED_END_TAGS[tag]
            if self._depth(*siblings) > self._depth(*parents):
                self._close_from(self._depth(*siblings))
        parent = self._open[-1]
        element = parent.element
        labels = _tokenize_labels(attrs)
        if is_block:
            self._end_block()
            path = xxh3_64_intdigest(tag.encode(), seed=element.path)
            structure_hash = xxh3_64_intdigest(
                f"{tag} {attrs.get('class', '')}".encode(), seed=element.skeleton
            )
            boilerplate_words = _find_boilerplate_words(
                tag,
                labels,
                in_article=bool(self._depths["article"] or self._depths["main"]),
            )
            may_wrap_content = (
                tag in ("div", "section", "article", "main", "form")
                and boilerplate_words <= _LAYOUT_WORDS
            )
            is_boilerplate = bool(boilerplate_words) or tag in _BOILERPLATE_TAGS
            element = _BlockElement(
                tag,
                path,
                path,
                len(self.blocks),
                0,
                structure_hash,
                is_boilerplate,
                may_wrap_content,
            )
            self.elements.append(element)
        is_hidden = tag not in ("html", "body") and (
            "hidden" in attrs or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
        )
        is_advert = tag in _INLINE_CONTAINER_TAGS and any(
            words & _ADVERT_WORDS and words <= _MARKUP_WORDS for words in labels
        )
        is_ignored = (
            parent.is_silent or tag in _IGNORED_TAGS or bool(is_hidden) or is_advert
        )
        self._depths[tag].append(len(self._open))
        self._open.append(
            _OpenTag(
                tag,
                element,
                element if tag in _CONTAINER_TAGS else parent.box,
                is_ignored,
            )
        )

    def _end(self, tag: str) -> None:
        """Close a tag, ignoring unmatched end tags and those of inline elements that still contain an open block."""
        if depths := self._depths[tag]:
            element = self._open[depths[-1]].element
            if (
                element.tag == tag
                or element is self._open[-1].element
                or tag in _IGNORED_TAGS
            ):
                self._close_from(depths[-1])

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            tag = self._open[-1].tag
            element = self._open[-1].element
            if element.tag == tag:
                self._end_block()
                parent, element.end = self._open[-2].element, len(self.blocks)
                parent.digest = hash((parent.digest, element.digest))
            self._open.pop()
            self._depths[tag].pop()


def _coverage_mask(elements: list[_BlockElement], num_blocks: int) -> list[bool]:
    """Return a mask of the blocks contained in any of the given elements."""
    deltas = [0] * (num_blocks + 1)
    for element in elements:
        deltas[element.first] += 1
        deltas[element.end] -= 1
    return [depth > 0 for depth in accumulate(deltas[:num_blocks])]


def _find_largest_container(
    blocks: Iterable[tuple[str, _BlockElement, _BlockElement]],
) -> int | None:
    char_counts = Counter()
    for text, _, container in blocks:
        char_counts[container.digest] += len(text)
    return max(char_counts, key=char_counts.get, default=None)


def _infer_main_content(page: _PageParser) -> list[int]:
    """Infer the main content when none is declared: paragraphs, headings and the container with the most text."""
    largest_digest = _find_largest_container(page.blocks)
    tags = ("p", "pre", *_HEADING_TAGS)
    return [
        (
            GUESSED
            if container.digest == largest_digest or element.tag in tags
            else OUTSIDE
        )
        for _, element, container in page.blocks
    ]


def _classify_declared_content(
    page: _PageParser, content_mask: list[bool], boilerplate_mask: list[bool]
) -> list[int]:
    """Split declared main content into body text (``DECLARED``) and secondary containers (``INSET``).

    Body text is directly inside ``article`` or ``main``, or in the container with the most non-boilerplate text.
    """
    largest_digest = _find_largest_container(
        block
        for block, is_boilerplate in zip(page.blocks, boilerplate_mask)
        if not is_boilerplate
    )
    body_mask = (
        container.digest == largest_digest or container.tag in ("article", "main")
        for _, _, container in page.blocks
    )
    return [
        (DECLARED if is_body else INSET) if in_content else OUTSIDE
        for in_content, is_body in zip(content_mask, body_mask)
    ]


def _classify_blocks(page: _PageParser) -> tuple[list[int], list[bool]]:
    """Return each block's content category (``standing``) and whether the markup flags it as boilerplate.

    The main content is the ``article`` elements, or else the ``main`` elements, provided they contain a title or most
    of the non-boilerplate text. Boilerplate markers such as ``class="sidebar-left"`` are ignored on elements that wrap
    all the main content, and on forms or layout elements that contain nearly all the candidate paragraphs.
    """
    lengths = [len(text) for text, _, _ in page.blocks]
    cum_chars = [0, *accumulate(lengths)]
    cum_titles = [0, *accumulate(element.tag == "h1" for _, element, _ in page.blocks)]
    titled_elements = [
        element
        for element in page.elements
        if cum_titles[element.end] > cum_titles[element.first]
    ]
    candidates = [
        element for element in titled_elements if element.tag in ("article", "main")
    ]
    main_content = max(
        candidates,
        key=lambda element: cum_chars[element.end] - cum_chars[element.first],
        default=None,
    )

    excluded_mask = _coverage_mask(
        [
            element
            for element in page.elements
            if element.is_marked and not element.may_wrap_story
        ],
        len(lengths),
    )
    prose_mask = (
        element.tag in ("p", "pre") and not is_excluded
        for (_, element, _), is_excluded in zip(page.blocks, excluded_mask)
    )
    cum_prose = [
        0,
        *accumulate(length * is_prose for length, is_prose in zip(lengths, prose_mask)),
    ]

    def wraps_main_content(element: _BlockElement) -> bool:
        first, end = (
            (main_content.first, main_content.end)
            if main_content
            else (0, len(lengths))
        )
        has_most_prose = 5 * (cum_prose[element.end] - cum_prose[element.first]) > 4 * (
            cum_prose[end] - cum_prose[first]
        )
        has_most_text = (
            2 * (cum_chars[element.end] - cum_chars[element.first])
            > cum_chars[end] - cum_chars[first]
        )
        if (
            element.may_wrap_story
            and first <= element.first < end
            and has_most_prose
            and has_most_text
        ):
            return True
        if main_content:
            return (
                element.first <= main_content.first and main_content.end <= element.end
            )
        has_title = cum_titles[element.end] > cum_titles[element.first]
        return (
            has_title
            and element.tag != "header"
            and 2 * (cum_chars[element.end] - cum_chars[element.first]) > cum_chars[-1]
        )

    boilerplate_mask = _coverage_mask(
        [
            element
            for element in page.elements
            if element.is_marked and not wraps_main_content(element)
        ],
        len(lengths),
    )
    for tag in ("article", "main"):
        content_mask = _coverage_mask(
            [element for element in page.elements if element.tag == tag], len(lengths)
        )
        net_chars_inside = sum(
            length if in_content else -length
            for length, in_content, is_boilerplate in zip(
                lengths, content_mask, boilerplate_mask
            )
            if not is_boilerplate
        )
        if net_chars_inside > 0 or any(element.tag == tag for element in candidates):
            boilerplate_mask = [
                is_boilerplate or not in_content
                for in_content, is_boilerplate in zip(content_mask, boilerplate_mask)
            ]
            return (
                _classify_declared_content(page, content_mask, boilerplate_mask),
                boilerplate_mask,
            )
    return _infer_main_content(page), boilerplate_mask


def _outside_content_mask(page: _PageParser, categories: list[int]) -> list[bool]:
    """Return a mask of the blocks outside both the main content and, if it was inferred, its container."""
    largest_digest = (
        _find_largest_container(page.blocks) if GUESSED in categories else None
    )
    container_mask = _coverage_mask(
        [element for element in page.elements if element.digest == largest_digest],
        len(categories),
    )
    has_container = largest_digest != page.root.digest
    return [
        has_container and category == OUTSIDE and not is_inside
        for category, is_inside in zip(categories, container_mask)
    ]


def page_blocks(html: str) -> list[tuple[str, int, int, int | None, int, bool]]:
    """Return the page's non-empty text blocks in document order, matching the ``BLOCKS_TYPE`` schema.

    ``element`` is the hash of the enclosing paragraph, heading or cell, and ``box`` is the hash of the innermost
    container. ``skeleton`` is that container's structural hash, set only for blocks outside the main content. A line
    break ends a block. If main content candidates tie on length, the first is used.
    """
    page = _PageParser(html)
    categories, boilerplate_mask = _classify_blocks(page)
    return [
        (
            text,
            element.digest,
            container.digest,
            container.skeleton >> 1 if is_outside else None,
            category,
            is_boilerplate,
        )
        for (text, element, container), category, is_boilerplate, is_outside in zip(
            page.blocks,
            categories,
            boilerplate_mask,
            _outside_content_mask(page, categories),
        )
    ]
