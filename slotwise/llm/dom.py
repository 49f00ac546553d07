"""A lenient HTML parser that builds an element tree of visible content in linear time, without recursion."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# HTML tag categories.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture q rp rt ruby s "
    "samp small span strike strong sub sup time tt u var".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
_NON_RENDERED_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_DOCUMENT_TAGS = frozenset("html head body".split())

# Maps a start tag to the open elements it implicitly closes (their end tags are optional). Blocks also close a <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "option": {"option"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
}

# Matches a comment, tag or declaration. Unterminated markup matches to the end of input to avoid rescanning.
_MARKUP_PATTERN = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"""|<(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?"""
    r"|<[!?/][^>]*+>?",
    re.DOTALL,
)


class Element:
    """An HTML element. ``parent`` and the integers in ``content`` are indices into ``Document.elements``."""

    def __init__(self, tag: str, attributes: str, parent: int | None):
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.content: list[str | int] = []


class Document(NamedTuple):
    """A parsed page: its first ``<title>`` (empty if missing) and its elements in document order, body first."""

    title: str
    elements: list[Element]


def parse_html(html: str) -> Document:
    """Parse HTML and decode entities. A single ``<br>`` becomes a space; two in a row become a paragraph break."""
    builder = _TreeBuilder()
    title = ""
    position = 0
    tag = ""
    while markup := _MARKUP_PATTERN.search(html, position):
        builder.add_text(text := html[position : markup.start()])
        follows_break = tag == "br" and not text.strip()
        position = markup.end()
        tag = (markup[2] or "").lower()
        if tag == "br" and not follows_break:
            builder.add_text(" ")
        elif not tag or tag in _VOID_TAGS or tag in _DOCUMENT_TAGS:
            continue
        elif markup[1]:
            builder.end(tag)
        elif (
            tag in ("br", "hr")
            or markup[3] == "/"
            or markup[3].endswith((" /", '"/', "'/"))
        ):
            builder.start(tag, markup[3])
            builder.end(tag)
        elif tag in _NON_RENDERED_TAGS:
            position = (
                re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE)
                .search(html, position)
                .start()
            )
            if tag == "title" and not title:
                title = " ".join(
                    _decode_entities(html[markup.end() : position]).split()
                )
        else:
            builder.start(tag, markup[3])
    builder.add_text(html[position:])
    return Document(title, builder.elements)


def _decode_entities(text: str) -> str:
    """Decode HTML entities, replacing overlong numeric references with U+FFFD.

    Python rejects integer strings with thousands of digits, and no code point is that long.
    """
    return unescape(re.sub(r"&#[0-9]{99,};?", "\ufffd", text)) if "&" in text else text


class _TreeBuilder:
    def __init__(self):
        self.elements = [Element("body", "", None)]
        self._open = [0]
        self._open_blocks = ["body"]
        self._open_tags: Counter[str] = Counter()

    def add_text(self, text: str) -> None:
        if text:
            self.elements[self._open[-1]].content.append(_decode_entities(text))

    def start(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self.end("a")
        elif tag not in INLINE_TAGS:
            ends_paragraph = (
                tag not in ("button", "math", "select", "svg")
                and not self._open_tags["svg"]
            )
            while (last := self._open_blocks[-1]) in _IMPLIED_END_TAGS.get(tag, ()) or (
                last == "p" and ends_paragraph
            ):
                self.end(last)
            self._open_blocks.append(tag)
        self.elements[self._open[-1]].content.append(len(self.elements))
        self.elements.append(Element(tag, attributes, self._open[-1]))
        self._open.append(len(self.elements) - 1)
        self._open_tags[tag] += 1

    def end(self, tag: str) -> None:
        """Close the innermost matching element and any unclosed descendants. Unmatched end tags are ignored."""
        if tag in HEADING_TAGS and self._open_blocks[-1] in HEADING_TAGS:
            tag = self._open_blocks[-1]
        remaining = max(self._open_tags[tag] - 1, 0)
        while self._open_tags[tag] > remaining:
            closed_tag = self.elements[self._open.pop()].tag
            self._open_tags[closed_tag] -= 1
            if closed_tag not in INLINE_TAGS:
                self._open_blocks.pop()
