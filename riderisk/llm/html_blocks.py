"""Lenient HTML parser that extracts text blocks and a tree of block-level elements."""

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

# Element categories, based on the HTML standard.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q"
    " rp rt ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = (
    "iframe",
    "noembed",
    "noframes",
    "noscript",
    "script",
    "style",
    "textarea",
    "title",
)
_METADATA_TAGS = frozenset(["base", "link", "meta", "template", *_RAW_TEXT_TAGS])
HEADING_TAGS = frozenset(f"h{level}" for level in range(1, 7))
# Form controls and media elements that can appear mid-sentence.
_EMBEDDED_TAGS = frozenset(
    "audio button canvas input label object select svg template video".split()
)
_PARAGRAPH_CLOSING_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure"
    " footer form header hr li main menu nav ol p pre section table td th tr ul".split()
)
# Maps each start tag to the open elements it implicitly closes.
_AUTO_CLOSED_SIBLINGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
    "option": {"option"},
}

_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?"""
    r"""|(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_TITLE = re.compile(r"<title\b[^<>]*+>([^<]*+)", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_REFERENCE = re.compile(r"&#0*(\d{1,8})\d*")


class Element(NamedTuple):
    """A block-level element. ``names`` holds the words in its class, id and role attributes."""

    parent: int
    tag: str
    names: frozenset[str]


class Block(NamedTuple):
    """Contiguous text between block-level tags, with inline markup flattened."""

    element: int
    text: str
    link_chars: int

    @property
    def plain_chars(self) -> int:
        return len(self.text) - self.link_chars


class Page(NamedTuple):
    """A parsed page in document order, so parents precede children. Element 0 is the root."""

    title: str
    elements: list[Element]
    blocks: list[Block]


def parse_page(page: str) -> Page:
    """Parse any string as HTML, treating anything that is not markup as text."""
    parser = _BlockParser()
    for text, is_end_tag, tag, attributes in _tokenise_html(page):
        if text:
            parser.add_text(text)
        if is_end_tag:
            parser.close(tag)
        elif tag:
            parser.open(tag, attributes)
    parser.end_block()
    title = (
        _decode_entities(title_match[1]) if (title_match := _TITLE.search(page)) else ""
    )
    return Page(" ".join(title.split()), parser.elements, parser.blocks)


def _decode_entities(text: str) -> str:
    return (
        html.unescape(_OVERLONG_REFERENCE.sub(r"&#\1", text)) if "&" in text else text
    )


def _tokenise_html(page: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield each tag with its preceding text. Comments, scripts, etc. get an empty tag name."""
    position = 0
    while markup := _MARKUP.search(page, position):
        text = page[position : markup.start()]
        position = markup.end()
        end_slash, tag, attributes = markup.groups("")
        tag = tag.lower()
        if tag in _RAW_TEXT_END:
            if not end_slash and not attributes.endswith("/"):
                position = _RAW_TEXT_END[tag].search(page, position).end()
            tag = ""
        yield text, bool(end_slash), tag, attributes
    yield page[position:], False, "", ""


def _extract_attribute_words(attributes: str) -> frozenset[str]:
    names = set()
    for key, *values in _ATTRIBUTE.findall(attributes):
        key, value = key.lower(), "".join(values)
        if key in ("class", "id", "role"):
            names.update(map(str.lower, _NAME_WORD.findall(value)))
        elif key == "hidden" or (key == "style" and _INVISIBLE_STYLE.search(value)):
            names.add("invisible")
    return frozenset(names)


class _BlockParser:
    """Tracks the stack of open block-level elements and accumulates their text into blocks."""

    def __init__(self):
        self.elements = [Element(0, "", frozenset())]
        self.blocks: list[Block] = []
        self._stack = [("", 0)]
        self._open = Counter()
        self._embedded = 0
        self._texts: list[str] = []
        self._link_chars = 0
        self._in_link = False

    def add_text(self, text: str) -> None:
        if self._embedded:
            return
        if self._stack[-1][0] == "head" and not text.isspace():
            self._pop()
        text = _decode_entities(text)
        self._texts.append(text)
        if self._in_link:
            self._link_chars += len(text.strip())

    def open(self, tag: str, attributes: str) -> None:
        if tag in _INLINE_TAGS:
            self._in_link = (
                "href" in attributes.lower() if tag == "a" else self._in_link
            )
            return
        if tag not in _METADATA_TAGS and self._open["head"]:
            self.close("head")
        if tag not in _EMBEDDED_TAGS and not self._embedded:
            self.end_block()
        current_tag, _ = self._stack[-1]
        if tag in _PARAGRAPH_CLOSING_TAGS and (
            current_tag == "p" or current_tag in HEADING_TAGS
        ):
            self._pop()
        while self._stack[-1][0] in _AUTO_CLOSED_SIBLINGS.get(tag, ()):
            self._pop()
        if tag not in _VOID_TAGS and (
            tag in _PARAGRAPH_CLOSING_TAGS or not attributes.endswith("/")
        ):
            self.elements.append(
                Element(self._stack[-1][1], tag, _extract_attribute_words(attributes))
            )
            self._stack.append((tag, len(self.elements) - 1))
            self._open[tag] += 1
            self._embedded += tag in _EMBEDDED_TAGS

    def close(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif self._open[tag]:
            while self._pop() != tag:
                pass

    def end_block(self) -> None:
        if text := " ".join("".join(self._texts).split()):
            self.blocks.append(
                Block(self._stack[-1][1], text, min(self._link_chars, len(text)))
            )
        self._texts, self._link_chars = [], 0

    def _pop(self) -> str:
        if not self._embedded:
            self.end_block()
            self._in_link = False
        tag, _ = self._stack.pop()
        self._open[tag] -= 1
        self._embedded -= tag in _EMBEDDED_TAGS
        return tag
