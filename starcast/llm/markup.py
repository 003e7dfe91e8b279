"""Lenient HTML parser that produces an element tree and a sequence of tag and text tokens."""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

from starcast.llm.texts import BoundedCache

# Block-level, inline and void (no end tag) HTML elements.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav
    ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
INLINE_TAGS = frozenset(
    """a abbr b br cite code del em font i img ins kbd mark q s small span strong sub sup time
    u""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Block elements that contain prose, and elements implicitly closed by a sibling's start tag.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | {"blockquote", "p", "pre"}
IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li td th".split())

ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
MARKUP_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    rf"|(script|style|title|textarea|noscript|iframe)(?=[\s>]){ATTRIBUTES_PATTERN}.*?(?:</\1\s*>|\Z)"
    rf"|(/?[a-z][^\s/>]*+{ATTRIBUTES_PATTERN})>?"
    r"|[!?][^>]*+>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Auto-generated name segments, such as hashes, which could match real words by accident.
GENERATED_ID_PATTERN = re.compile(
    r"(?<![^\W_])(?:(?=[a-f]*+\d)[\da-f]{4,}+(?![^\W_])|[a-z]*+\d++[^\W_]++)"
)
# Class names with these prefixes describe the page rather than the element.
STATE_PREFIXES = ("has-", "no-", "with-", "tag-", "category-")
# Used to truncate numeric character references: Python rejects integers with thousands of digits,
# and eight significant digits already exceed the Unicode range.
LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
REMEMBERED_TAGS, REMEMBERED_CHARS = 10_000, 512

# The lowercase words of a single class name, role or id.
Label = tuple[str, ...]


class Tag(NamedTuple):
    """A parsed HTML tag. ``classes`` includes roles; ``has_heading`` is populated later."""

    name: str
    closing: bool = False
    empty: bool = False
    hidden: bool = False
    classes: tuple[Label, ...] = ()
    identity: Label = ()
    has_heading: bool = False


class Element(NamedTuple):
    """An HTML element, with the indices of its ``parent`` and nearest ``block`` (possibly itself)."""

    tag: Tag
    parent: int
    block: int
    linked: bool = False
    in_listing: bool = False


class Page(NamedTuple):
    """A parsed page. ``elements`` is in document order, starting with a synthetic root element.

    Each entry in ``pieces`` is a token of (element index, output line number, tag name, text),
    with either the tag name or the text set.
    """

    elements: list[Element]
    pieces: list[tuple[int, int, str, str]]


def split_name(name: str) -> Label:
    """Split an identifier into lowercase words, regardless of its naming convention."""
    return tuple(
        part.lower()
        for part in NAME_PART_PATTERN.findall(GENERATED_ID_PATTERN.sub("", name))
    )


class PageParser:
    """HTML page parser that discards scripts, styles and comments."""

    def __init__(self) -> None:
        self.tags = BoundedCache(_parse_tag, REMEMBERED_TAGS)

    def read(self, source: str) -> Page:
        """Parse HTML source into a ``Page``, decoding character references."""
        parts, state = (
            MARKUP_PATTERN.split(LONG_CHAR_REF_PATTERN.sub(r"&#\1", source)),
            _ParserState(),
        )
        state.write(parts[0])
        for tag, text in zip(parts[2::3], parts[3::3]):
            if tag:
                state.take(
                    self.tags[tag] if len(tag) < REMEMBERED_CHARS else _parse_tag(tag)
                )
            state.write(text)
        return Page(state.elements, state.pieces)


def _parse_tag(source: str) -> Tag:
    (name, _), *pairs = (
        (key.lower(), "".join(value))
        for key, *value in ATTRIBUTE_PATTERN.findall(source)
    )
    attributes = {} if name in ("html", "body", "main") else dict(pairs)
    labels = " ".join(
        attributes.get(key, "") for key in ("class", "role", "itemprop")
    ).split()
    style = attributes.get("style", "").replace(" ", "")
    return Tag(
        name,
        closing=source.startswith("/"),
        empty=name in VOID_TAGS or (source.endswith("/") and name != "a"),
        hidden="hidden" in attributes or "display:none" in style,
        classes=tuple(
            split_name(label)
            for label in labels
            if not label.startswith(STATE_PREFIXES)
        ),
        identity=split_name(attributes.get("id", "")),
    )


class _ParserState:
    """Parser state for one page: the stack of open elements and the output so far."""

    def __init__(self) -> None:
        self.elements = [Element(Tag("body"), 0, 0)]
        self.pieces = []
        self.stack = [0]
        self.n_open = Counter()
        self.line = 0

    def take(self, tag: Tag) -> None:
        """Handle a start or end tag."""
        index = self._close(tag.name) if tag.closing else self._open(tag)
        self.line += tag.name in BLOCK_TAGS
        self.pieces.append((index, self.line, tag.name, ""))

    def write(self, text: str) -> None:
        """Append the text between two tags."""
        if text:
            self.pieces.append((self.stack[-1], self.line, "", html.unescape(text)))

    def _open(self, tag: Tag) -> int:
        name = tag.name
        is_block = tag.name in BLOCK_TAGS
        index = len(self.elements)
        enclosing_name = self.elements[self.elements[self.stack[-1]].block].tag.name
        if is_block and (
            enclosing_name == "p" or {enclosing_name, name} <= IMPLICITLY_CLOSED_TAGS
        ):
            self._close(enclosing_name)
        parent = self.elements[self.stack[-1]]
        in_link = parent.linked or name == "a"
        in_code = parent.in_listing or name in ("pre", "code")
        block_index = index if is_block else parent.block
        self.elements.append(
            Element(tag, self.stack[-1], block_index, in_link, in_code)
        )
        if not tag.empty:
            self.stack.append(index)
            self.n_open[name] += 1
        return index

    def _close(self, name: str) -> int:
        """Close the innermost open element with this name, if any, and its open descendants."""
        while self.n_open[name]:
            index = self.stack.pop()
            closed_name = self.elements[index].tag.name
            self.n_open[closed_name] -= 1
            if closed_name == name:
                return index
        return self.stack[-1]
