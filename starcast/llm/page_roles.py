"""Classify HTML elements as boilerplate, suspected boilerplate or main content from their tags."""

from __future__ import annotations

from typing import NamedTuple

from starcast.llm.markup import INLINE_TAGS, PROSE_TAGS, Label, Tag

# Elements that appear around or inside an article but are not part of its content.
BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer form header label menu nav object select svg template
    video""".split()
)
# Words that indicate boilerplate in any class, and in any id except on a section with a heading.
STRONG_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement adverts alertdialog anzeige breadcrumb breadcrumbs
    comentarios comment commentaires commenti commentlist comments complementary consent contentinfo
    cookie disqus footer gdpr kommentare masthead menubar modal nav navbar newsletter pagination
    popup promo publicidad publicite sharing sidebar signup sponsored subscribe toolbar topbar
    werbung""".split()
)
# Words that indicate boilerplate when the rest of the class or id has only structural words.
BOILERPLATE_WORDS = STRONG_BOILERPLATE_WORDS | frozenset(
    """adv advertising alert banner cookies copyright dialog disclaimer foot header menu navigation
    notice pager recommended related replies reply respond search share side skip social sponsor
    widget""".split()
)
LAYOUT_WORDS = frozenset(
    """area articles bar block blog body bottom box button buttons col column container form global
    icons inline inner item items left link links list media mobile news outer page panel posts
    primary right secondary section single site slot stories text tools top unit wrap
    wrapper""".split()
)
# Ambiguous words, used for article sections as often as for boilerplate.
WEAK_BOILERPLATE_WORDS = frozenset(
    "discussion feedback more popular reactions tags".split()
)

# Content levels for the words that mark a page's main content (1) and the post within it (2). An
# article element is the strongest signal (3).
MAIN_LEVEL, POST_LEVEL, ARTICLE_LEVEL = 1, 2, 3
MAIN_CONTENT_LEVELS = {
    "main": 1,
    "content": 1,
    "article": 2,
    "entry": 2,
    "post": 2,
    "story": 2,
}

STRUCTURAL_WORDS = BOILERPLATE_WORDS | LAYOUT_WORDS | MAIN_CONTENT_LEVELS.keys()


class Role(NamedTuple):
    """Whether an element is boilerplate (``furniture``) or ``suspect``, and its content level."""

    furniture: bool
    suspect: bool
    level: int
    words: frozenset[str]


def role_of(tag: Tag) -> Role:
    """Classify a tag. Labels with non-structural words, like ``related-work``, are only suspect."""
    labels = (*tag.classes, tag.identity)
    words = frozenset(word for label in labels for word in label)
    structural = [label for label in labels if STRUCTURAL_WORDS.issuperset(label)]
    level = (
        ARTICLE_LEVEL
        if tag.name == "article"
        else max(map(_get_content_level, [(tag.name,), *structural]))
    )
    matched_words = BOILERPLATE_WORDS.intersection(
        word for label in structural for word in label
    )
    # Post and table headers are content: they contain the title and the column names.
    matched_words -= (
        {"header"} if level or tag.name in PROSE_TAGS | {"th", "tr"} else set()
    )
    labels_to_check = tag.classes if tag.has_heading else labels
    is_boilerplate = (
        tag.hidden
        or tag.name in BOILERPLATE_TAGS
        or any(
            STRONG_BOILERPLATE_WORDS.intersection(label) for label in labels_to_check
        )
        or (bool(matched_words) and tag.name not in INLINE_TAGS - {"a"})
    )
    return Role(
        is_boilerplate,
        not words.isdisjoint(BOILERPLATE_WORDS | WEAK_BOILERPLATE_WORDS),
        level,
        words,
    )


def _get_content_level(label: Label) -> int:
    return max((MAIN_CONTENT_LEVELS.get(word, 0) for word in label), default=0)
