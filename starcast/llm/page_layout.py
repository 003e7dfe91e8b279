"""Convert a parsed page into tokens and the layout features used to score them.

Only definite boilerplate is removed here. Weaker boilerplate signals are attached to tokens as
*hints*, leaving the decision to the weights and the scan.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Mapping
from typing import NamedTuple

from starcast.llm.markup import (
    BLOCK_TAGS,
    HEADING_TAGS,
    INLINE_TAGS,
    PROSE_TAGS,
    Page,
    Tag,
    split_name,
)
from starcast.llm.page_roles import ARTICLE_LEVEL, MAIN_LEVEL, POST_LEVEL, Role

SUSPECT = "suspect"
ONLY_LINKS = "only links"
COMMENTS = "comments"
LEGAL = "legal"

# Boilerplate elements with these tags may actually wrap the article, at any depth.
WRAPPER_TAGS = frozenset("article div form header section table td".split())
# Bit flags for the content an element contains.
PARAGRAPH, PROSE, TITLE, MARK = 1, 2, 4, 8
CONTENT_FLAGS_BY_TAG = {
    **dict.fromkeys(PROSE_TAGS, PROSE),
    "p": PROSE | PARAGRAPH,
    "h1": PROSE | TITLE,
}

# Definite and ambiguous comment section headings, and the start of a legal notice.
COMMENTS_HEADING_PATTERN = re.compile(
    r"(?:[0-9]+|reader|no) (?:comments?|replies)|(?:comments|replies) \([0-9]+\)"
    r"|leave a (?:comment|reply)"
)
AMBIGUOUS_HEADINGS = frozenset(
    "comentarios commentaires comments kommentare replies".split()
)
LEGAL_NOTICE_PATTERN = re.compile(
    r"\s*+(?:©|copyright (?:©|\(c\)|[0-9]{4}))", re.IGNORECASE
)
# Used to estimate word counts for scripts written without spaces.
BYTES_PER_WORD = 8


class Token(NamedTuple):
    """A tag, a text run, or a ``furniture`` placeholder for boilerplate such as a menu or advert.

    Attributes:
        name: the tag name, or for text the tag name of the enclosing block.
        element: the index of the element it belongs to.
        line: its output line number.
    """

    name: str
    element: int
    line: int
    text: str = ""
    n_words: int = 0
    linked: bool = False


class Layout:
    """A page's ``tokens`` and its per-element features, stored in lists by element index.

    Attributes:
        roles: the role inferred from the element's tag.
        levels: the highest content level of the element and its ancestors.
        articles: the index of the nearest enclosing ``article`` element, or 0.
        central: whether it contains the title or a post marker, so a suspect name is ignored.
    """

    def __init__(self, page: Page, roles: Mapping[Tag, Role]) -> None:
        self.elements, self._pieces = page
        self._headings = self._read_headings()
        self.roles = [roles[tag] for tag in self._without_anchors()]
        self._inherit()
        self.tokens = self._tokens(self._shown())
        self._mark_titled_part()
        self._hints, self._line_hints = self._element_hints(), self._hinted_lines()

    def hint(self, token: Token) -> str:
        """Return the boilerplate hint for a text token, or an empty string if it has none."""
        element_hint = self._hints[token.element]
        return (
            element_hint
            if element_hint == COMMENTS
            else self._line_hints.get(token.line, element_hint)
        )

    def _read_headings(self) -> dict[int, str]:
        parts = defaultdict(list)
        for index, _, _, text in self._pieces:
            if text and self._name(block := self.elements[index].block) in HEADING_TAGS:
                parts[block].append(text)
        return {
            i: " ".join("".join(texts).lower().split()).strip(":¶# ")
            for i, texts in parts.items()
        }

    def _without_anchors(self) -> list[Tag]:
        """Return the tags, dropping ids that only serve as link anchors for a heading."""
        tags = [
            (
                tag._replace(identity=())
                if tag.identity and block in self._headings
                else tag
            )
            for tag, _, block, *_ in self.elements
        ]
        for index, text in self._headings.items():
            parent = self.elements[index].parent
            if identity := tags[parent].identity:
                new_identity = () if identity == split_name(text) else identity
                tags[parent] = tags[parent]._replace(
                    identity=new_identity, has_heading=True
                )
        return tags

    def _inherit(self) -> None:
        """Propagate ``levels``, ``articles`` and ``_owners`` (nearest boilerplate element, or 0)."""
        self.levels, self.articles, self._owners = [0], [0], [0]
        for index, ((tag, parent, *_, in_listing), role) in enumerate(
            zip(self.elements[1:], self.roles[1:]), 1
        ):
            name, parent_level = tag.name, self.levels[parent]
            # A post's header contains its title, and an h1 in the main content is part of it.
            is_title = (name == "header" and parent_level >= POST_LEVEL) or (
                name == "h1" and parent_level > 0
            )
            # In code listings, classes such as "comment" are only syntax highlighting.
            is_boilerplate = role.furniture and not (
                is_title or (in_listing and name == "span")
            )
            self._owners.append(
                index
                if is_boilerplate
                else 0 if name == "main" else self._owners[parent]
            )
            self.levels.append(
                ARTICLE_LEVEL if is_title else max(role.level, parent_level)
            )
            self.articles.append(index if name == "article" else self.articles[parent])

    def _shown(self) -> set[int]:
        """Return the owners to keep: the root and any apparent boilerplate that wraps the article.

        A wrapper must contain paragraphs and more text than is kept without it. It must also
        contain the title or, if no prose is kept yet, a post marker. The size requirement is waived
        if it contains both a post marker and the only title.
        """
        n_chars = [0] * len(self.elements)
        subtree_flags = [0] * len(self.elements)
        owner_chars, owner_flags = Counter(), Counter()
        for index, _, _, text in self._pieces:
            if (size := len(text.strip())) and not self.elements[index].linked:
                flags = CONTENT_FLAGS_BY_TAG.get(
                    self._name(self.elements[index].block), 0
                )
                n_chars[index], subtree_flags[index] = (
                    n_chars[index] + size,
                    subtree_flags[index] | flags,
                )
                owner_chars[self._owners[index]] += size
                owner_flags[self._owners[index]] |= flags
        self._ends = list(range(1, len(self.elements) + 1))
        for index in range(len(self.elements) - 1, 0, -1):
            parent = self.elements[index].parent
            role = self.roles[index]
            subtree_flags[index] |= MARK * (
                role.level >= POST_LEVEL and not role.furniture
            )
            n_chars[parent] += n_chars[index]
            subtree_flags[parent] |= subtree_flags[index]
            self._ends[parent] = max(self._ends[parent], self._ends[index])
        self.central = [bool(flags & (TITLE | MARK)) for flags in subtree_flags]
        kept_owners = {0}
        kept_chars = owner_chars[0]
        kept_flags = owner_flags[0]
        for index in sorted(set(self._owners) - kept_owners):
            (tag, parent, *_), flags = self.elements[index], subtree_flags[index]
            may_wrap = tag.name in WRAPPER_TAGS and self._owners[parent] in kept_owners
            if n_chars[index] > kept_chars:
                wraps_article = flags & TITLE or (
                    flags & MARK and not kept_flags & PROSE
                )
            else:
                wraps_article = (
                    flags & TITLE and flags & MARK and not kept_flags & TITLE
                )
            if may_wrap and flags & PARAGRAPH and wraps_article:
                kept_owners.add(index)
                kept_chars = kept_chars + owner_chars[index]
                kept_flags = kept_flags | owner_flags[index]
        return kept_owners

    def _tokens(self, kept_owners: set[int]) -> list[Token]:
        tokens, last_boilerplate = [], 0
        for index, line, name, text in self._pieces:
            _, parent, block, linked, _ = self.elements[index]
            if self._owners[index] not in kept_owners:
                if index > last_boilerplate and self._owners[parent] in kept_owners:
                    tokens.append(Token("furniture", parent, line))
                    last_boilerplate = index
            elif name:
                token_name = (
                    name if name in BLOCK_TAGS or name in INLINE_TAGS else "other"
                )
                tokens.append(
                    Token(token_name, index, line, " " if name == "br" else "")
                )
            else:
                tokens.append(
                    Token(
                        self._name(block), index, line, text, _count_words(text), linked
                    )
                )
        return tokens

    def _mark_titled_part(self) -> None:
        """Mark the title's parent as main content if it has most words and nothing else is marked.

        Skipped if that element spans the whole page, since the mark would be uninformative.
        """
        title = next((token for token in self.tokens if token.name == "h1"), None)
        if title is None or any(self.levels[token.element] for token in self.tokens):
            return
        parent = self.elements[title.element].parent
        subtree = range(parent, self._ends[parent])
        sizes = Counter()
        for token in self.tokens:
            sizes[token.element in subtree] += (
                token.n_words or token.name == "furniture"
            )
        if 0 < sizes[False] < sizes[True]:
            self.levels[subtree.start : subtree.stop] = [MAIN_LEVEL] * len(subtree)

    def _element_hints(self) -> list[str]:
        hints = [""]
        comments_end = 0
        comment_headings = self._comment_headings()
        for index, (element, role) in enumerate(
            zip(self.elements[1:], self.roles[1:]), 1
        ):
            if index in comment_headings:
                comments_end = max(comments_end, self._ends[element.parent])
            is_suspect = not self.central[index] and (
                role.suspect or hints[element.parent]
            )
            hints.append(
                COMMENTS if index < comments_end else SUSPECT if is_suspect else ""
            )
        return hints

    def _comment_headings(self) -> set[int]:
        """Return the headings after which the rest of the parent is probably a comment section.

        A bare "Comments" is treated as an article section if a heading of the same rank follows it,
        or if one precedes it at the same depth and prose follows immediately.
        """

        def continues_article(previous: int, index: int) -> bool:
            parents = (
                self.elements[self.elements[i].parent] for i in (previous, index)
            )
            locations = {(parent.parent, parent.tag.name) for parent in parents}
            following = self.elements[self._ends[index] : self._ends[index] + 1]
            return len(locations) == 1 and any(
                element.tag.name in PROSE_TAGS for element in following
            )

        unlinked = (
            token for token in self.tokens if token.n_words and not token.linked
        )
        text_blocks = {self.elements[token.element].block for token in unlinked}
        headings = [index for index in self._headings if index in text_blocks]
        matches = {
            index
            for index in headings
            if COMMENTS_HEADING_PATTERN.fullmatch(self._headings[index])
        }
        peers = defaultdict(list)
        for index in (index for index in headings if index not in matches):
            peers[self._name(index), self.levels[index], self.articles[index]].append(
                index
            )
        for (name, *_), (*earlier, last) in peers.items():
            is_section = name == "h1" or (
                earlier and continues_article(earlier[-1], last)
            )
            if self._headings[last] in AMBIGUOUS_HEADINGS and not is_section:
                matches.add(last)
        return matches

    def _hinted_lines(self) -> dict[int, str]:
        """Return hints by line number for link-only lines outside prose and for legal notices."""
        text_tokens = [token for token in self.tokens if token.n_words]
        link_lines = {
            token.line
            for token in text_tokens
            if token.linked and token.name not in PROSE_TAGS
        }
        unlinked = (
            token
            for token in text_tokens
            if token.line in link_lines and not token.linked
        )
        link_lines -= {token.line for token in unlinked if re.search(r"\w", token.text)}
        legal_lines = (
            token.line
            for token in text_tokens
            if LEGAL_NOTICE_PATTERN.match(token.text)
        )
        return dict.fromkeys(link_lines, ONLY_LINKS) | dict.fromkeys(legal_lines, LEGAL)

    def _name(self, index: int) -> str:
        return self.elements[index].tag.name


def _count_words(text: str) -> int:
    words = text.split()
    if text.isascii():
        return len(words)
    return max(len(words), len("".join(words).encode()) // BYTES_PER_WORD)
