"""A lenient HTML parser that builds a tree of block elements and their text blocks."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from typing import NamedTuple

MAX_DEPTH = 100

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "p li dt dd pre blockquote figcaption caption address".split()
)
BOILERPLATE_TAGS = frozenset("nav menu header footer aside form dialog search".split())
BLOCK_TAGS = (
    PARAGRAPH_TAGS
    | BOILERPLATE_TAGS
    | frozenset(
        "article main section div center hgroup figure details summary fieldset".split()
    )
    | frozenset("ul ol dl table thead tbody tfoot tr td th".split())
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
NON_CONTENT_TAGS = frozenset(
    "button select label svg template object video audio canvas".split()
)
# Maps a start tag to (open tags it implicitly closes, scope boundaries that stop the search).
IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
}
# Keywords in a class, id or role attribute that mark an element as boilerplate.
BOILERPLATE_KEYWORDS = frozenset(
    """nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar topbar
    header masthead banner footer contentinfo copyright sidebar side aside complementary widget
    related recommended trending share sharing social notice alert cookie cookies consent gdpr
    disclaimer popup modal dialog ad ads advert adverts advertisement advertising sponsor sponsored
    promo newsletter subscribe signup login search comment comments reply replies""".split()
)

_TAG_BODY = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+"""
_MARKUP = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z)
            | [!?][^>]*>?
            | (script|style|title|textarea|noscript|iframe)(?=[\s>]){_TAG_BODY}(?<!/)>
              .*?(?:</\1(?=[\s/>])[^>]*>?|\Z)
            | (/?)([a-z][^\s/>]*)({_TAG_BODY})>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{100,};?")


class TextBlock(NamedTuple):
    """A run of text between block boundaries. ``prose`` is its non-link character count."""

    place: int
    text: str
    prose: int


class Markup(NamedTuple):
    """Properties derived from an element's tag and attributes. ``names`` omits digits."""

    tag: str
    names: str = ""
    is_hidden: bool = False
    is_furniture: bool = False
    is_article: bool = False


@dataclass(slots=True, eq=False)
class Element:
    markup: Markup
    children: list[Element] = field(default_factory=list)
    blocks: list[TextBlock] = field(default_factory=list)

    def walk(self) -> Iterator[Element]:
        """Yield this element and its descendants in pre-order."""
        stack = [self]
        while stack:
            element = stack.pop()
            yield element
            stack += reversed(element.children)


@lru_cache(maxsize=4096)
def _parse_markup(tag: str, attribute_text: str, in_article: bool) -> Markup:
    attributes = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE.findall(attribute_text)
    }
    words = set()
    for name in " ".join(
        attributes.get(key, "") for key in ("class", "id", "role")
    ).split():
        parts = {part.lower() for part in _NAME_WORD.findall(name)}
        # A name such as "has-sidebar" or "tag-ads" describes the page, not the element.
        if parts.isdisjoint(("has", "with", "no", "tag", "category")):
            words |= parts
    boilerplate_hints = words & BOILERPLATE_KEYWORDS | {tag} & BOILERPLATE_TAGS
    is_hidden = (
        tag in NON_CONTENT_TAGS
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(attributes.get("style", "")) is not None
    )
    # A header inside an article contains the headline, so it is not boilerplate.
    is_boilerplate = bool(
        boilerplate_hints - {"header"} if in_article else boilerplate_hints
    )
    is_article = not {tag, attributes.get("role")}.isdisjoint(("article", "main"))
    return Markup(tag, " ".join(sorted(words)), is_hidden, is_boilerplate, is_article)


class _TreeBuilder:
    """Build the block element tree from start tags, end tags and text.

    Inline elements create no nodes but can hide text. Unclosed elements close with their parent.
    """

    def __init__(self) -> None:
        self.open = [Element(Markup("body"))]
        self.hidden: list[str] = []
        self.words: list[str] = []
        self.link_chars = self.blocks = 0
        self.in_link = False

    def add_text(self, text: str) -> None:
        if not self.hidden:
            self.words.append(unescape(text))
            self.link_chars += len(self.words[-1].strip()) if self.in_link else 0

    def end_block(self) -> None:
        if self.words:
            if text := " ".join("".join(self.words).split()):
                non_link_chars = max(len(text) - self.link_chars, 0)
                self.open[-1].blocks.append(
                    TextBlock(self.blocks, text, non_link_chars)
                )
                self.blocks += 1
            self.words, self.link_chars = [], 0

    def start(self, tag: str, attribute_text: str) -> None:
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            if tag in ("br", "hr") and not self.hidden:
                self.end_block()
            return
        is_block = tag in BLOCK_TAGS
        if not is_block and tag != "a" and attribute_text.endswith("/"):
            return
        if is_block and (
            self.hidden == ["p"] or tag in IMPLIED_END_TAGS and self.hidden == [tag]
        ):
            self.hidden.clear()
        if self.hidden:
            if len(self.hidden) < MAX_DEPTH:
                self.hidden.append(tag)
            return
        markup = _parse_markup(tag, attribute_text, False)
        if markup.is_furniture and any(
            element.markup.is_article for element in self.open
        ):
            markup = _parse_markup(tag, attribute_text, True)
        if is_block:
            self.end_block()
            self._imply_ends(tag)
        if (
            markup.is_hidden
            or not is_block
            and markup.is_furniture
            and not self._is_open("pre")
        ):
            self.hidden.append(tag)
        elif is_block:
            element = Element(markup)
            del self.open[MAX_DEPTH:]
            self.open[-1].children.append(element)
            self.open.append(element)
        elif tag == "a":
            self.in_link = "href" in attribute_text.lower()

    def end(self, tag: str) -> None:
        if tag in self.hidden:
            while self.hidden.pop() != tag:
                pass
        elif tag == "a":
            self.in_link = False
        elif tag in BLOCK_TAGS:
            self.end_block()
            if self._close(HEADING_TAGS if tag in HEADING_TAGS else (tag,), ()):
                self.hidden.clear()
                self.in_link = False

    def _is_open(self, tag: str) -> bool:
        return any(element.markup.tag == tag for element in self.open)

    def _imply_ends(self, tag: str) -> None:
        innermost_tag = self.open[-1].markup.tag
        if (
            innermost_tag == "p"
            or innermost_tag in HEADING_TAGS
            and tag in PARAGRAPH_TAGS
        ):
            self.open.pop()
        if tag in IMPLIED_END_TAGS:
            self._close(*IMPLIED_END_TAGS[tag])

    def _close(self, tags, boundary_tags) -> bool:
        """Close the innermost open element matching ``tags``, along with its open descendants."""
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.open[depth].markup.tag
            if tag in tags:
                del self.open[depth:]
                return True
            if tag in boundary_tags:
                break
        return False


def parse_html(html: str) -> Element:
    """Parse a page into its visible block structure. Accepts any string and never truncates text.

    Character references are decoded and whitespace is collapsed. A line break ends a block.
    Elements nested deeper than ``MAX_DEPTH`` become siblings, as they do in browsers.
    """
    builder = _TreeBuilder()
    parts = _MARKUP.split(
        _OVERSIZED_CHAR_REF.sub("\ufffd", html.removeprefix("\ufeff"))
    )
    builder.add_text(parts[0])
    for end_slash, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if end_slash:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
        if text:
            builder.add_text(text)
    builder.end_block()
    return builder.open[0]
