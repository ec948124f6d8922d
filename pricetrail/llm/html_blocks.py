"""Split an HTML page into flat text blocks in a single pass, tolerating malformed markup."""

import html
import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

# HTML elements grouped by their effect on text flow.
_NON_RENDERED_TAGS = frozenset(
    "script style title textarea noscript template iframe noframes noembed svg".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre section summary table
    tbody td tfoot th thead tr ul""".split()
)
_CONTROL_TAGS = frozenset("audio button canvas datalist object select video".split())
_CLOSED_BY_SIBLING = {
    "li": "li",
    "dd": "dd dt",
    "dt": "dd dt",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}

# Tags and class, id and role keywords that indicate boilerplate or main content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies copyright disclaimer footer masthead menu modal nav navbar navigation
    newsletter notice pager pagination popup promo related replies reply share sharing sidebar signup social sponsor
    sponsored subscribe toolbar widget""".split()
)
_CONTENT_TAGS = {"article": 3, "main": 2}
_CONTENT_WORDS = {
    "article": 3,
    "entry": 3,
    "post": 3,
    "story": 3,
    "main": 2,
    "content": 1,
}
# A content marker is trusted if it covers the headline or more than this fraction of the page's non-link words,
# excluding boilerplate.
_MIN_CONTENT_SHARE = 0.25

# Matches a comment, a tag (capturing its slash, name and attributes) or a declaration, even if truncated at the end.
_MARKUP_PATTERN = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?"""
    r"|<[!?/][^>]*+>?",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Scripts that are written without spaces, where two characters count as a word.
_UNSPACED_SCRIPT_PATTERN = re.compile("[\u0e00-\u0eff\u3040-\u30ff\u3400-\u9fff]")


class Block(NamedTuple):
    """A text block and its features. ``placement`` is 1 inside marked content, -1 outside, and 0 if none is marked."""

    text: str
    words: int
    link_density: float
    heading: int
    furniture: int
    placement: int


@dataclass
class _Region:
    """A candidate boilerplate element. Unless ``certain``, it may be reclassified as a layout wrapper or article."""

    outer: "_Region | None"
    certain: bool
    is_article: bool
    words: int = 0
    holds_headline: bool = False
    is_furniture: bool = True


class _Element(NamedTuple):
    name: str = ""
    block: str = ""
    hidden: bool = False
    heading: int = 0
    content: int = 0
    region: _Region | None = None


def split_blocks(page: str) -> list[Block]:
    """Return the visible text between block-level tags, with HTML entities decoded and whitespace collapsed."""
    builder, offset = _BlockBuilder(), 0
    while tag := _MARKUP_PATTERN.search(page, offset):
        builder.add(page[offset : tag.start()])
        offset, name = tag.end(), (tag[2] or "").lower()
        if tag[1]:
            builder.close(name)
        elif name in _NON_RENDERED_TAGS:
            if not tag[3].endswith("/"):
                offset = (
                    re.compile(rf"</{name}\b[^>]*>|\Z", re.IGNORECASE)
                    .search(page, offset)
                    .end()
                )
        elif name:
            builder.open(name, tag[3])
    builder.add(page[offset:])
    return builder.finish()


class _BlockBuilder:
    """Track the open elements and buffer the text of the current block."""

    def __init__(self):
        self._stack = [_Element()]
        self._open = Counter()
        self._parts: list[str] = []
        self._linked = 0
        self._in_link = self._after_break = False
        self._regions: list[_Region] = []
        self._blocks: list[tuple[str, int, float, _Element]] = []

    def add(self, text: str) -> None:
        if text and not self._stack[-1].hidden:
            # Python rejects integers with thousands of digits, and such references are invalid code points anyway.
            self._parts.append(
                html.unescape(re.sub(r"&#\d{100,};?", "\ufffd", text))
                if "&" in text
                else text
            )
            self._after_break &= text.isspace()
            if self._in_link:
                self._linked += len("".join(self._parts[-1].split()))

    def open(self, name: str, attributes: str) -> None:
        if name in _BLOCK_TAGS or (name == "br" and self._after_break):
            self._end_block()
        if name == "br":
            self._parts.append(" ")
            self._after_break = True
        elif name == "a":
            self._in_link = "href" in attributes.lower()
        while name in _BLOCK_TAGS and self._stack[-1].block in (
            "p",
            *_CLOSED_BY_SIBLING.get(name, "").split(),
        ):
            self.close(self._stack[-1].block)
        if name not in _VOID_TAGS:
            self._stack.append(self._element(name, attributes))
            self._open[name] += 1

    def close(self, name: str) -> None:
        if name in _BLOCK_TAGS:
            self._end_block()
        # A misnested inline end tag doesn't close block elements opened after its start tag.
        while self._open[name] and (
            name in _BLOCK_TAGS or self._stack[-1].name not in _BLOCK_TAGS
        ):
            closed_tag = self._stack.pop().name
            self._open[closed_tag] -= 1
            self._in_link &= closed_tag != "a"
            if closed_tag == name:
                break
        self._in_link &= name != "a"

    def finish(self) -> list[Block]:
        self._end_block()
        self._tell_wrappers_from_furniture()
        candidate_blocks = [
            block for block in self._blocks if not _is_boilerplate(block[3])
        ]
        content_level = next(
            (
                level
                for level in (3, 2, 1)
                if _contains_main_content(candidate_blocks, level)
            ),
            0,
        )
        return [
            Block(
                *fields,
                element.heading,
                int(_is_boilerplate(element)),
                content_level and (1 if element.content >= content_level else -1),
            )
            for *fields, element in self._blocks
        ]

    def _element(self, name: str, attributes: str) -> _Element:
        parent = self._stack[-1]
        keywords, hidden = (
            _parse_attributes(attributes)
            if name not in ("html", "body")
            else (frozenset(), False)
        )
        hidden = hidden or parent.hidden or name in _CONTROL_TAGS
        if name not in _BLOCK_TAGS:
            return _Element(
                name,
                parent.block,
                hidden,
                parent.heading,
                parent.content,
                parent.region,
            )

        region = parent.region
        # Unlike a page header, an article header contains the headline.
        is_certain = name in _BOILERPLATE_TAGS and not (
            name == "header" and parent.content > 1
        )
        if (
            is_certain
            or name == "form"
            or keywords & _BOILERPLATE_WORDS
            or (keywords == {"header"} and not parent.content)
        ):
            self._regions.append(
                region := _Region(region, is_certain, name in _CONTENT_TAGS)
            )
        content_level = max(
            parent.content,
            _CONTENT_TAGS.get(name, 0),
            *(_CONTENT_WORDS.get(word, 0) for word in keywords),
        )
        heading_level = int(name[1]) if name[1:].isdigit() else 0
        return _Element(name, name, hidden, heading_level, content_level, region)

    def _end_block(self) -> None:
        if words := "".join(self._parts).replace("\ufeff", "").split():
            text = " ".join(words)
            n_words = len(words) + (
                0
                if text.isascii()
                else len(_UNSPACED_SCRIPT_PATTERN.findall(text)) // 2
            )
            self._blocks.append(
                (
                    text,
                    n_words,
                    min(self._linked / (len(text) - len(words) + 1), 1.0),
                    self._stack[-1],
                )
            )
        self._parts, self._linked = [], 0

    def _tell_wrappers_from_furniture(self) -> None:
        """Classify each candidate region as boilerplate or a layout wrapper.

        A form or "with-sidebar" container is a wrapper if it has the headline and most of the text, or nearly all text.
        """
        for _, n_words, _, element in self._blocks:
            if element.region:
                element.region.words += n_words
                element.region.holds_headline |= element.heading == 1
        for region in reversed(self._regions):
            if region.outer:
                region.outer.words += region.words
                region.outer.holds_headline |= region.holds_headline
        total_words = sum(n_words for _, n_words, _, _ in self._blocks)
        has_content_outside = any(
            (element.heading == 1 or element.content) and not element.region
            for *_, element in self._blocks
        )
        for region in self._regions:
            is_wrapper = region.words > total_words * (
                0.5 if region.holds_headline else 1.0 if has_content_outside else 0.9
            )
            is_wrapper |= region.is_article and region.holds_headline
            region.is_furniture = (
                region.certain
                or not is_wrapper
                or bool(region.outer and region.outer.is_furniture)
            )


@lru_cache(maxsize=256)
def _parse_attributes(attributes: str) -> tuple[frozenset[str], bool]:
    """Return the keywords in an element's class, id and role, and whether the element is hidden."""
    values = {
        name.lower(): value for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    identifiers = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    keywords = frozenset(
        map(str.lower, re.findall("[A-Z]?[a-z]+|[A-Z]+", identifiers))
    ) - {"page", "site"}
    return keywords, "hidden" in values or bool(
        _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
    )


def _is_boilerplate(element: _Element) -> bool:
    return bool(element.region and element.region.is_furniture)


def _contains_main_content(
    blocks: list[tuple[str, int, float, _Element]], level: int
) -> bool:
    marked_blocks = [block for block in blocks if block[3].content >= level]
    marked_words, total_words = (
        sum(n_words * (1 - link_density) for _, n_words, link_density, _ in group)
        for group in (marked_blocks, blocks)
    )
    has_headline = len(marked_blocks) > 1 and any(
        element.heading == 1 and link_density < 1
        for _, _, link_density, element in marked_blocks
    )
    return has_headline or marked_words > _MIN_CONTENT_SHARE * total_words
