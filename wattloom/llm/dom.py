"""A lenient HTML parser that builds a tree of block elements and their lines of text."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

# Block-level tags, grouped into prose, tables and structural containers.
PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 blockquote pre ul ol li dl dt dd figure figcaption caption".split()
)
TABLE_TAGS = frozenset("table thead tbody tfoot tr td th".split())
_CONTAINER_TAGS = frozenset(
    "address article aside center details dialog div fieldset footer form header hgroup hr main"
    " menu nav section summary".split()
)
_BLOCK_TAGS = PROSE_TAGS | TABLE_TAGS | _CONTAINER_TAGS

# Text in these inline elements is skipped if the element has one of the ignored names.
_INLINE_TAGS = frozenset("a b em i ins small span strong".split())
_IGNORED_NAMES = frozenset("ad ads advert advertisement hidden sponsored".split())

# Open elements that each start tag implicitly closes. Any block closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "dt": ("p", "dt", "dd"),
    "dd": ("p", "dt", "dd"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}

# Matches a comment, a non-text element, a tag or a declaration, any of which may be truncated.
_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|title|textarea|noscript|template|iframe|svg|select|button)
        (?=[\s>])[^>]*+(?<!/).*?(?:</\1\s*>|\Z)
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
      | [!?][^>]*+(?:>|\Z)
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME = re.compile("[A-Z]?[a-z]+|[A-Z]+")


@dataclass(eq=False)
class Element:
    """A block element. ``names`` holds its class, id and role tokens; ``parent`` is an index."""

    tag: str
    names: tuple[str, ...]
    parent: int
    children: list[int] = field(default_factory=list)

    @property
    def label(self) -> str:
        return ".".join((self.tag, *self.names))


class Line(NamedTuple):
    """Text between two block boundaries. ``plain`` counts the characters outside links."""

    element: int
    text: str
    plain: int


class Page:
    """A parsed page with ``elements`` and ``lines`` in document order. Element 0 is the body."""

    def __init__(self, html: str):
        self.elements = [Element("body", (), -1)]
        self.lines: list[Line] = []
        self._open, self._open_tags = [0], Counter()
        self._pieces: list[str] = []
        self._linked, self._in_link = 0, False
        self._muting: list[str] = []

        parts = _MARKUP.split(html)
        self._add_text(parts[0].removeprefix("\N{BYTE ORDER MARK}"))
        for closing_slash, tag, attributes, text in zip(
            *(parts[n::5] for n in range(2, 6))
        ):
            if tag:
                self._add_tag(tag.lower(), attributes, bool(closing_slash))
            if text and not self._muting:
                self._add_text(text)
        self._end_line()

    def _add_text(self, text: str) -> None:
        self._pieces.append(_decode_entities(text))
        if self._in_link:
            self._linked += len(self._pieces[-1])

    def _add_tag(self, tag: str, attributes: str, is_end_tag: bool) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
            self._muting.clear()
            if is_end_tag:
                self._in_link = False
                while self._open_tags[tag] and self._close() != tag:
                    pass
            elif tag != "hr":
                self._start(tag, attributes)
        elif self._muting:
            if tag == self._muting[0]:
                self._muting = self._muting[1:] if is_end_tag else [*self._muting, tag]
        elif tag in _INLINE_TAGS and not _IGNORED_NAMES.isdisjoint(
            _extract_names(attributes)
        ):
            self._muting = [tag]
        elif tag == "a":
            self._in_link = not is_end_tag and "href" in attributes.lower()
        elif tag == "br":
            self._pieces.append(" ")

    def _start(self, tag: str, attributes: str) -> None:
        while self.elements[self._open[-1]].tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
            self._close()
        parent, index = self._open[-1], len(self.elements)
        self.elements.append(Element(tag, _extract_names(attributes), parent))
        self.elements[parent].children.append(index)
        self._open.append(index)
        self._open_tags[tag] += 1

    def _close(self) -> str:
        tag = self.elements[self._open.pop()].tag
        self._open_tags[tag] -= 1
        return tag

    def _end_line(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.lines.append(
                    Line(self._open[-1], text, max(len(text) - self._linked, 0))
                )
            self._pieces, self._linked = [], 0


def _decode_entities(text: str) -> str:
    """Decode HTML character references, replacing overlong numeric ones with U+FFFD."""
    return (
        unescape(re.sub(r"&#[0-9]{100,};?", "&#xFFFD;", text)) if "&" in text else text
    )


def _extract_names(attributes: str) -> tuple[str, ...]:
    """Extract name tokens, dropping digits since they often vary between pages of a template."""
    names = set()
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role"):
            names.update(token.lower() for token in _NAME.findall(value))
        elif (
            name == "hidden"
            or name == "style"
            and "display:none" in value.replace(" ", "")
        ):
            names.add("hidden")
    return tuple(sorted(names))
