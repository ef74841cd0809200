"""A lenient HTML parser that produces block elements and text blocks.

Each node gets a token that identifies its role: a hash of the path from the root for an element,
and of the path and content for a text block. Equal tokens on different pages come from the same
position in a template.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

import xxhash

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
            | (script|style|title|textarea|noscript|iframe)(?=[\s/>]){_ATTRIBUTES}
              .*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)
            | (/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?
            | [!?/][^>]*+>? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# HTML tags grouped by their effect on text flow. All other tags are inline.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADINGS | frozenset(
    "address blockquote caption dd details dl dt figcaption figure hgroup li ol p pre summary table"
    " tbody tfoot th thead tr ul".split()
)
_BLOCK_TAGS = PROSE_TAGS | frozenset(
    "article aside center dialog div fieldset footer form header main menu nav section td".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# The open elements that each start tag implicitly closes. Any block tag also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, and keywords in classes, ids and ARIA roles, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer label menu nav object select svg template"
    " video".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment"
    " comments complementary consent contentinfo cookie cookies dialog disclaimer footer masthead"
    " menu modal nav navbar navigation newsletter notice pagination popup promo related replies"
    " reply share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)


@dataclass(eq=False)
class Element:
    """A block-level element.

    `mark` classifies it by its markup: "furniture" (boilerplate or hidden), "suspect" (likely
    boilerplate), "header" or None.
    """

    token: int
    tag: str
    parent: Element | None
    position: int
    mark: str | None


class TextBlock(NamedTuple):
    """The text between two block boundaries, with the number of characters inside links."""

    token: int
    wording: str
    parent: Element
    position: int
    link_chars: int


class _OpenTag(NamedTuple):
    tag: str
    element: Element
    linked: bool
    muted: bool


class Page:
    """A parsed page with its `elements` (root first) and `texts`, both in document order."""

    def __init__(self, markup: str) -> None:
        self.elements = [Element(0, "body", None, 0, None)]
        self.texts: list[TextBlock] = []
        self._stack = [_OpenTag("", self.elements[0], False, False)]
        self._open_tags: Counter[str] = Counter()
        self._pending: list[str] = []
        self._link_chars = 0

        parts = _MARKUP.split(markup)
        for text, slash, tag, attributes in zip(
            parts[::5], parts[2::5], parts[3::5], parts[4::5]
        ):
            if text:
                self._add_text(text)
            if slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        self._add_text(parts[-1])
        self._end_block()

    def _add_text(self, text: str) -> None:
        current_tag = self._stack[-1]
        if not current_tag.muted:
            self._pending.append(html.unescape(text))
            if current_tag.linked:
                self._link_chars += len(self._pending[-1].strip())

    def _start(self, tag: str, attributes: str) -> None:
        if tag in ("br", "hr"):
            self._pending.append(" ")
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        name, category = _classify_element(tag, attributes)
        if tag in _BLOCK_TAGS:
            self._end_block()
            while (
                open_tag := self._stack[-1].element.tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._end(open_tag)
            _, parent, in_link, skip_text = self._stack[-1]
            token = _hash_token(parent, f"<{tag} {name}")
            self.elements.append(
                Element(token, tag, parent, self._position(), category)
            )
            self._stack.append(_OpenTag(tag, self.elements[-1], in_link, skip_text))
        elif attributes.endswith("/") and tag != "a":
            return
        else:
            _, element, in_link, skip_text = self._stack[-1]
            skip_text |= category in ("furniture", "suspect")
            self._stack.append(_OpenTag(tag, element, in_link or tag == "a", skip_text))
        self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        while self._open_tags[tag]:
            if self._stack[-1].tag in _BLOCK_TAGS:
                self._end_block()
            closed_tag = self._stack.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    def _end_block(self) -> None:
        if self._pending:
            if text := " ".join("".join(self._pending).split()):
                parent = self._stack[-1].element
                link_chars = min(self._link_chars, len(text))
                token = _hash_token(parent, f">{text}")
                self.texts.append(
                    TextBlock(token, text, parent, self._position(), link_chars)
                )
            self._pending, self._link_chars = [], 0

    def _position(self) -> int:
        return len(self.elements) + len(self.texts)


def _hash_token(parent: Element, path_segment: str) -> int:
    return xxhash.xxh3_64_intdigest(path_segment.encode(), seed=parent.token) >> 1


def _classify_element(tag: str, attributes: str) -> tuple[str, str | None]:
    """Return an element's template name (its first class, id or role) and its `mark` category."""
    attrs = {
        key.lower(): value.strip("\"'") for key, value in _ATTRIBUTE.findall(attributes)
    }
    names = [
        name for key in ("class", "id", "role") for name in attrs.get(key, "").split()
    ]
    words = {word.lower() for name in names for word in _NAME_WORD.findall(name)}
    name = "-".join(_NAME_WORD.findall(names[0])) if names else ""
    if (
        tag in _BOILERPLATE_TAGS
        or "hidden" in attrs
        or _INVISIBLE.search(attrs.get("style", ""))
    ):
        return name, "furniture"
    if tag == "form" or not words.isdisjoint(_BOILERPLATE_WORDS):
        return name, "suspect"
    return name, "header" if tag == "header" or "header" in words else None
