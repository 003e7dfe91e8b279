"""Extract a page's main text as its maximum-scoring token span (Pasternack and Roth, 2009).

Words are scored by the probability that their token kind is content, and tags by the log of that
probability. Words therefore add to the score and tags subtract from it, and one linear scan finds
the maximum subarray. Likely boilerplate words score zero: they are kept inside an article but do
not extend it.

Probabilities are estimated from labelled pages, i.e. those whose markup identifies the article. A
token's kind includes whether it is inside or outside that markup. Each labelled page is also
counted as if unmarked, which provides the weights for pages without such markup. Words in class and
id attributes are counted too, so boilerplate element names are learned in any language.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import batched, groupby
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.llm.markup import INLINE_TAGS, PROSE_TAGS, REMEMBERED_TAGS, PageParser
from starcast.llm.page_layout import COMMENTS, LEGAL, ONLY_LINKS, SUSPECT, Layout, Token
from starcast.llm.page_roles import ARTICLE_LEVEL, POST_LEVEL, role_of
from starcast.llm.texts import (
    BATCH_ROWS,
    BoundedCache,
    map_rows,
    map_texts,
    text_or_empty,
)
from starcast.storage import materialize_with_metrics

# A token's zone, tag name, type ("tag", "words" or "link") and hint.
TokenKind = tuple[str, str, str, str]

ARTICLE = "article"
MAIN = "main"
OUTSIDE = "outside"
UNMARKED = "unmarked"
# A marked region without a title must cover this fraction of the words, or it counts as a teaser.
MIN_MARKED_FRACTION = 0.2
# Prior probability that words with a given hint are content, by zone.
CONTENT_PRIORS_BY_HINT = {
    SUSPECT: {ARTICLE: 0.9, MAIN: 0.75, UNMARKED: 0.5},
    ONLY_LINKS: {ARTICLE: 0.9, MAIN: 0.1, UNMARKED: 0.05},
    LEGAL: {ARTICLE: 0.6, MAIN: 0.1, UNMARKED: 0.05},
    COMMENTS: {ARTICLE: 0.05, MAIN: 0.05, UNMARKED: 0.05},
}
# Pseudo-counts for the priors: tokens per kind, and pages per class/id word.
PRIOR_TOKENS, PRIOR_PAGES = 20, 2
MIN_PROBABILITY, MAX_PROBABILITY = 0.002, 0.97
# Words with a content probability at or below this score zero. It is well below 0.5 to favour
# recall: dropping part of an article is worse than keeping a line of boilerplate.
BOILERPLATE_THRESHOLD = 0.15
# Minimum relative frequency for a class/id word to get a weight. Bounds the vocabulary size.
MIN_NAME_FREQUENCY = 1e-5


class TokenCounts(NamedTuple):
    """Pairs of (content, total) counts: of tokens by kind, and of pages by class/id word."""

    kinds: Mapping[TokenKind, tuple[float, float]]
    names: Mapping[str, tuple[float, float]]

    def log_odds(self, kind: TokenKind) -> float:
        """Return the log-odds that a token of this kind is content."""
        n_content, n = self.kinds.get(kind, (0, 0))
        probability = (n_content + PRIOR_TOKENS * _get_content_prior(*kind)) / (
            n + PRIOR_TOKENS
        )
        probability = min(max(probability, MIN_PROBABILITY), MAX_PROBABILITY)
        return math.log(probability / (1 - probability))

    def doubt(self, words: Iterable[str]) -> float:
        """Return the log-odds penalty from an element's most boilerplate-like class/id word."""
        counts = (self.names[word] for word in words if word in self.names)
        prior = PRIOR_PAGES / 2
        odds = (
            (n - n_content + prior) / (n_content + prior) for n_content, n in counts
        )
        return math.log(max(1.0, max(odds, default=1.0)))


def count_tokens(pages: DataFrame) -> TokenCounts:
    """Count tokens and class/id words across all labelled pages. The number of kinds is fixed."""

    def count_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        layouts = _parse_layouts(page for (page,) in rows)
        for batch in batched(map(_count_page_tokens, layouts), BATCH_ROWS):
            content, totals = Counter(), Counter()
            for page_content, page_totals in batch:
                content.update(page_content)
                totals.update(page_totals)
            yield from ((list(key), content[key], n) for key, n in totals.items())

    schema = "key array<string>, n_content double, n double"
    counts_df, metrics = materialize_with_metrics(
        map_rows(pages.select(text_or_empty("html")), count_partition, schema)
        .groupBy("key")
        .agg(F.expr("sum(n_content) AS n_content"), F.expr("sum(n) AS n")),
        n_named="coalesce(sum(if(size(key) = 1, n, 0)), 0)",
    )
    count_rows = counts_df.filter(
        f"size(key) > 1 OR n >= {MIN_NAME_FREQUENCY * metrics['n_named']}D"
    ).collect()
    return TokenCounts(
        {tuple(key): tuple(counts) for key, *counts in count_rows if len(key) > 1},
        {key[0]: tuple(counts) for key, *counts in count_rows if len(key) == 1},
    )


def extract_main_text(
    pages: DataFrame,
    counts: TokenCounts,
    keep: Sequence[str | Column] = ("page_id", "url"),
) -> DataFrame:
    """Return the ``keep`` columns and the main ``text`` of each page's ``html``, one line per block.

    Blocks are never split, and obvious boilerplate is dropped even inside the best span. Null,
    empty or wordless pages produce empty text, and empty input produces no rows. Long pages are not
    truncated, and duplicate rows get identical output. Ties between spans go to the first. If
    ``counts`` is empty, only the built-in priors are used.
    """

    def extract_batch(htmls: list[str]) -> Iterator[tuple]:
        log_odds_cache = BoundedCache(counts.log_odds, 1 << 16)
        for layout in _parse_layouts(htmls):
            tokens, penalties = layout.tokens, _compute_boilerplate_scores(
                layout, counts
            )
            log_odds = map(log_odds_cache.__getitem__, _classify_tokens(layout))
            lines = _get_line_range(
                tokens,
                *find_max_subarray(
                    map(partial(_score_token, penalties), tokens, log_odds)
                ),
            )
            blocks = groupby(
                (token for token in tokens if token.line in lines), attrgetter("line")
            )
            texts = (
                " ".join("".join(token.text for token in block).split())
                for _, block in blocks
            )
            yield ("\n".join(filter(None, texts)),)

    return map_texts(pages, [text_or_empty("html")], extract_batch, "text string", keep)


def find_max_subarray(scores: Iterable[float]) -> tuple[int, int]:
    """Return the bounds of the first maximum-sum subarray, or an empty span if none is positive."""
    best, span, total, start = 0.0, (0, 0), 0.0, 0
    for end, score in enumerate(scores, 1):
        total += score
        if total <= 0:
            total, start = 0.0, end
        elif total > best:
            best, span = total, (start, end)
    return span


def _get_line_range(tokens: Sequence[Token], start: int, stop: int) -> range:
    """Return the lines a span overlaps, plus a preceding title if only tags separate the two."""
    if not stop:
        return range(0)
    prev_token = next(
        (token for token in reversed(tokens[:start]) if token.n_words), None
    )
    is_title = (
        prev_token
        and prev_token.name == "h1"
        and not prev_token.linked
        and tokens[start].name != "h1"
    )
    return range(
        (prev_token if is_title else tokens[start]).line, tokens[stop - 1].line + 1
    )


def _parse_layouts(htmls: Iterable[str]) -> Iterator[Layout]:
    parser = PageParser()
    role_cache = BoundedCache(role_of, REMEMBERED_TAGS)
    return (Layout(parser.read(page), role_cache) for page in htmls)


def _score_token(doubts: Sequence[float], token: Token, log_odds: float) -> float:
    if not token.text:
        return -math.log1p(math.exp(-log_odds))
    probability = 1 / (1 + math.exp(doubts[token.element] - log_odds))
    return token.n_words * max(
        0.0, (probability - BOILERPLATE_THRESHOLD) / (1 - BOILERPLATE_THRESHOLD)
    )


def _compute_boilerplate_scores(layout: Layout, counts: TokenCounts) -> list[float]:
    """Return each element's largest log-odds penalty from its own or an ancestor's class/id."""
    penalties = [0.0] * len(layout.elements)
    for idx, (element, role) in enumerate(zip(layout.elements, layout.roles)):
        if not layout.central[idx]:
            penalty = counts.doubt(role.words) if role.words else 0.0
            penalties[idx] = max(penalties[element.parent], penalty)
    return penalties


def _count_page_tokens(layout: Layout) -> tuple[Counter, Counter]:
    """Return one page's content and total counts, keyed by token kind and by class/id word."""
    content = Counter()
    totals = Counter()
    net_by_element = Counter()
    for token, kind in zip(layout.tokens, _classify_tokens(layout)):
        if kind[0] == UNMARKED:
            break
        n = token.n_words or int(not token.text)
        is_content = _get_content_prior(*kind) > 0.5
        for key in (kind, (UNMARKED, *kind[1:])):
            content[key] += n * is_content
            totals[key] += n
        net_by_element[token.element] += token.n_words if is_content else -token.n_words
    net_by_word = Counter()
    for idx in range(len(layout.elements) - 1, 0, -1):
        if net_by_element.get(idx):
            net_by_element[layout.elements[idx].parent] += net_by_element[idx]
            for word in layout.roles[idx].words:
                net_by_word[word] += net_by_element[idx]
    for word, net_content in net_by_word.items():
        content[word,], totals[word,] = int(net_content >= 0), 1
    return content, totals


def _classify_tokens(layout: Layout) -> list[TokenKind]:
    """Return each token's kind. If any article has a title, untitled ones are comments or teasers."""
    word_tokens = [
        (layout.articles[token.element], token)
        for token in layout.tokens
        if token.n_words
    ]
    with_body = {
        article for article, token in word_tokens if article and token.name != "h1"
    }
    titled = with_body & {
        article
        for article, token in word_tokens
        if token.name == "h1" and not token.linked
    }
    excluded = with_body - titled if titled else ()
    zone_by_level = (
        [OUTSIDE] * ARTICLE_LEVEL + [ARTICLE]
        if titled
        else _assign_zones_by_size(layout)
    )
    zones = [
        OUTSIDE if article in excluded else zone_by_level[level]
        for article, level in zip(layout.articles, layout.levels)
    ]
    return [
        (
            (
                zones[token.element],
                token.name,
                "link" if token.linked else "words",
                layout.hint(token),
            )
            if token.n_words
            else (zones[token.element], token.name, "tag", "")
        )
        for token in layout.tokens
    ]


def _assign_zones_by_size(layout: Layout) -> list[str]:
    """Assign a zone to each level, based on the most reliable markup that covers enough words."""
    levels = range(ARTICLE_LEVEL + 1)
    words_by_level = [0 for _ in levels]
    for token in layout.tokens:
        if token.n_words and token.name != "h1" and layout.hint(token) in ("", SUSPECT):
            words_by_level[layout.levels[token.element]] += token.n_words
    min_words = max(1, MIN_MARKED_FRACTION * sum(words_by_level))
    marked_level = max(
        (level for level in levels if sum(words_by_level[level:]) >= min_words),
        default=0,
    )
    content_zone = (
        ARTICLE if marked_level >= POST_LEVEL else MAIN if marked_level else UNMARKED
    )
    return [OUTSIDE if level < marked_level else content_zone for level in levels]


def _get_content_prior(zone: str, tag_name: str, token_type: str, hint: str) -> float:
    if zone == OUTSIDE:
        return MIN_PROBABILITY
    if hint:
        return CONTENT_PRIORS_BY_HINT[hint][zone]
    if zone != UNMARKED:
        return MAX_PROBABILITY
    if token_type != "tag":
        return (
            0.9 if tag_name in PROSE_TAGS else 0.65 if token_type == "words" else 0.35
        )
    if tag_name in PROSE_TAGS | INLINE_TAGS | {"li", "ol", "ul", "td", "th", "tr"}:
        return 0.85
    return 0.04
