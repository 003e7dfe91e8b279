"""Counting tokens once, and answering questions about limits and budgets from the stored counts.

``prefix_tables`` is the only step that looks at a vocabulary. Its result can be saved, and all else
here reads just that, with built-in functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.llm.prefix_counts import ByteVocabulary
from starcast.llm.texts import map_texts, text_or_empty

PREFIX_TOKENS_COLUMN = "prefix_tokens"


def compute_prefix_tables(
    docs: DataFrame,
    vocabulary: ByteVocabulary,
    keep: Sequence[str | Column] = ("doc_id",),
) -> DataFrame:
    """The columns ``keep`` and ``prefix_tokens``: the tokens in the first 0, 1, 2... code points.

    Each count is what encoding just that prefix gives, with no begin or end token; a special string
    within a text is one token. A null or empty text has the table ``[0]``. Long texts are counted
    whole, repeated rows are each counted, and an empty table gives no rows. Of merges with equal
    ranks the leftmost comes first. Columns outside ``keep`` are ignored, whatever their names.
    """

    def count(texts):
        return zip(vocabulary.counter.tables(texts))

    return map_texts(
        docs, [text_or_empty()], count, f"{PREFIX_TOKENS_COLUMN} array<int>", keep
    )


def total_tokens() -> Column:
    """The tokens of the whole text."""
    return F.element_at(PREFIX_TOKENS_COLUMN, -1).cast("long")


def tokens_in_prefix(n_chars: int | Column) -> Column:
    """The tokens of the first ``n_chars`` code points, or of all if there are fewer."""
    return F.get(
        PREFIX_TOKENS_COLUMN,
        F.least(F.lit(n_chars), F.size(PREFIX_TOKENS_COLUMN) - 1).cast("int"),
    ).cast("long")


def fitting_chars(limit: int | Column) -> Column:
    """The length of the longest prefix with at most ``limit`` tokens; null if that is negative."""
    limit, n_chars = F.lit(limit), F.size(PREFIX_TOKENS_COLUMN) - 1
    fits = F.transform(F.reverse(PREFIX_TOKENS_COLUMN), lambda count: count <= limit)
    shortened = n_chars + 1 - F.array_position(fits, True)
    return (
        F.when(total_tokens() <= limit, n_chars)
        .when(limit >= 0, shortened)
        .cast("long")
    )


def truncated(limit: int | Column, column: str = "text") -> Column:
    """The longest prefix of the text in ``column`` that encodes to at most ``limit`` tokens."""
    return F.left(text_or_empty(column), fitting_chars(limit).cast("int"))


def build_truncation_report(
    tables: DataFrame, limits: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """What truncating every text to each of the ``limits`` would leave, per group of ``by``.

    Rows have the ``token_limit``, ``n_documents`` and ``n_truncated``, and the tokens and code
    points before (``n_tokens``, ``n_chars``) and after (``kept_tokens``, ``kept_chars``).
    """
    if not limits or min(limits) < 0:
        raise ValueError("There must be at least one limit, and none may be negative")

    def cut(limit: int) -> Column:
        return F.struct(
            F.lit(limit).alias("token_limit"), fitting_chars(limit).alias("kept_chars")
        )

    cuts = F.transform(
        F.array(*map(cut, sorted(set(limits)))),
        lambda one: one.withField("kept_tokens", tokens_in_prefix(one.kept_chars)),
    )
    rows = tables.select(
        F.struct(*by).alias("group"),
        total_tokens().alias("n_tokens"),
        (F.size(PREFIX_TOKENS_COLUMN) - 1).alias("n_chars"),
        cuts.alias("cuts"),
    ).select("*", F.inline("cuts"))
    summed = ("n_tokens", "kept_tokens", "n_chars", "kept_chars")
    report = rows.groupBy("group", "token_limit").agg(
        F.expr("count(*) AS n_documents"),
        F.expr("count_if(kept_chars < n_chars) AS n_truncated"),
        *(F.sum(name).alias(name) for name in summed),
    )
    return report.select("group.*", *report.columns[1:])
