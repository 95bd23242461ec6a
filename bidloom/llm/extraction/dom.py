"""Parse HTML into a list of elements in document order, tolerating the malformed markup that browsers accept."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# Block-level elements, void elements, and elements whose content is not part of the page text.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th
    thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)

# Open elements that each start tag implicitly closes. Every block tag also closes an open <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# A number this long is not a valid code point, and Python's int() raises on thousands of digits.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")
_REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}"


@dataclass(eq=False, repr=False)
class Element:
    """An HTML element. Its counts cover the whole subtree once the ``density`` module has aggregated them."""

    tag: str
    parent: Element | None
    names: str = ""
    kind: str = ""
    hidden: bool = False
    is_block: bool = False
    is_main: bool = False
    in_code: bool = False
    chars: int = 0
    tags: int = 0
    link_chars: int = 0
    links: int = 0
    mostly_links: bool = False
    holds_title: bool = False
    furniture: bool = False
    article: Element | None = None
    in_main: bool = False
    density: float = 0.0
    density_sum: float = 0.0


class Text(NamedTuple):
    block: int
    parent: Element
    value: str


class Page(HTMLParser):
    """A parsed HTML page.

    ``elements`` starts with the body and lists parents before children. ``texts`` holds the visible text nodes.
    """

    def __init__(self, html: str) -> None:
        super().__init__()
        body = Element("body", None, is_block=True)
        self.elements = [body]
        self.texts: list[Text] = []
        self._open = [body]
        self._open_blocks = [body]
        self._open_tags: Counter[str] = Counter()
        self._block = 0
        self._after_break = False
        self.feed(
            _OVERLONG_CHARREF_PATTERN.sub(
                _REPLACEMENT_CHARACTER, html.removeprefix("\N{BYTE ORDER MARK}")
            )
        )
        # Unparsed input is either trailing text or truncated markup. Only flush it if it is text.
        if not re.match("<[!/?a-zA-Z]", self.rawdata):
            self.close()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; the base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if self._breaks_text(tag):
            self._block += 1
            while self._open_blocks[-1].tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                self.handle_endtag(self._open_blocks[-1].tag)
        elif tag == "a":
            self.handle_endtag(tag)
        elif tag == "br":
            self._block += self._after_break
            self._after_break = True
            self.handle_data(" ")
        if tag not in _VOID_TAGS:
            self._open_element(tag, {name: value or "" for name, value in attrs})

    def _breaks_text(self, tag: str) -> bool:
        """Return whether ``tag`` is a text block boundary. Blocks in non-text elements, such as buttons, are not."""
        return tag in _BLOCK_TAGS and not (
            self._open[-1].hidden and any(map(self._open_tags.get, _NON_TEXT_TAGS))
        )

    def _open_element(self, tag: str, attributes: dict[str, str]) -> None:
        parent = self._open[-1]
        # A heading's id is an anchor slug of its text, so it says nothing about the element's role.
        name_attrs = ("class", "role") if tag in HEADINGS else ("id", "class", "role")
        names = " ".join(attributes[name] for name in name_attrs if name in attributes)
        kind = " ".join(
            attributes[name] for name in ("class", "role") if name in attributes
        )
        hidden = (
            tag in _NON_TEXT_TAGS
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
        )
        element = Element(
            tag, parent, names, kind, hidden or parent.hidden, tag in _BLOCK_TAGS
        )
        element.links = int(tag == "a" and "href" in attributes)
        element.is_main = tag == "main" or attributes.get("role") == "main"
        element.in_code = parent.in_code or parent.tag in ("pre", "code")
        if not element.hidden:
            self.elements.append(element)
        if element.is_block:
            self._open_blocks.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._block += self._breaks_text(tag)
        remaining = self._open_tags[tag] - 1
        while self._open_tags[tag] > remaining >= 0:
            closed = self._open.pop()
            self._open_tags[closed.tag] -= 1
            if closed.is_block:
                self._open_blocks.pop()

    def handle_data(self, data: str) -> None:
        parent = self._open[-1]
        if not parent.hidden:
            visible_chars = len(data.strip())
            parent.chars += visible_chars
            self._after_break &= not visible_chars
            self.texts.append(Text(self._block, parent, data))
