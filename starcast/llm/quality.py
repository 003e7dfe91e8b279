"""Filter documents by quality using weak supervision and only built-in Spark functions.

Each rule is a labelling function that checks one text metric and votes good or bad, or abstains. A
label model estimates the rules' accuracies from their agreement across the corpus. Filtering uses
its posterior probability, so one bad vote from an unreliable rule does not drop a document.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel, fit_label_model
from starcast.llm.texts import TEXT_COMPRESSION, WORD_PATTERN, row_struct, text_or_empty
from starcast.storage import materialize

WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Rule:
    """A labelling function that tests the SQL expression ``measure`` against two conditions.

    It abstains if neither condition holds or the measure is null.
    """

    name: str
    measure: str
    good: str
    bad: str

    def vote(self) -> Column:
        """Return the rule's vote as a column over the output of ``compute_text_metrics``."""
        is_good, is_bad = (
            F.expr(f"({self.measure}) {condition}")
            for condition in (self.good, self.bad)
        )
        return F.when(is_bad, BAD).when(is_good, GOOD).otherwise(ABSTAIN)


RULES = (
    Rule("length", "n_words", ">= 50", f"< {MIN_WORDS}"),
    Rule(
        "word_length",
        "try_divide(word_chars, n_words)",
        "BETWEEN 3 AND 10",
        "NOT BETWEEN 2 AND 15",
    ),
    Rule("symbols", "try_divide(n_symbols, n_words)", "<= 0.03", ">= 0.15"),
    Rule("letters", "try_divide(n_non_letters, word_chars)", "<= 0.1", ">= 0.35"),
    Rule(
        "capitals",
        "try_divide(n_capitals, word_chars - n_non_letters)",
        "<= 0.15",
        ">= 0.4",
    ),
    Rule("odd_words", "try_divide(n_odd_words, n_words)", "<= 0.1", ">= 0.3"),
    Rule("sign_runs", "try_divide(n_sign_runs, n_words)", "<= 0.03", ">= 0.15"),
    Rule(
        "repeated_pairs", "try_divide(n_repeated_pairs, n_words)", "<= 0.25", ">= 0.7"
    ),
    Rule("repeated_lines", "try_divide(n_dup_lines, n_lines)", "<= 0.1", "> 0.5"),
    Rule("repeated_words", "try_divide(n_repeat_words, n_words)", "<= 0.1", "> 0.5"),
)


def compute_text_metrics(
    docs: DataFrame, keep: Sequence[str | Column] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns in a ``carried`` struct, plus the counts that the rules use."""

    def count_matches(pattern: str) -> Column:
        return F.regexp_count("skeleton", F.lit(pattern))

    def combine_ngram_hashes(hashes_col: str, width: int) -> Column:
        """Combine the hashes of ``width``-word n-grams into hashes of n-grams twice as long."""
        n_ngrams = F.greatest(F.size(hashes_col) - width, F.lit(0))
        halves = (F.slice(hashes_col, start, n_ngrams) for start in (1, width + 1))
        return F.zip_with(
            *halves, lambda left, right: F.shiftleft(left, 4 * width).bitwiseXOR(right)
        )

    def count_duplicates(array_col: str) -> Column:
        return F.size(array_col) - F.size(F.array_distinct(array_col))

    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": count_matches("[#*$%&|<>]"),
        "n_dup_lines": count_duplicates("lines"),
        # Only build the window strings for texts in which two windows have the same hash.
        "n_repeat_words": F.when(
            count_duplicates("windows") > 0, _count_repeated_words(F.col("words"))
        ).otherwise(0),
        "n_lines": F.size("lines"),
        "n_non_letters": count_matches(r"[^\s\p{L}\p{M}]"),
        "n_capitals": count_matches(r"\p{Lu}"),
        # Words ending in a symbol that is not preceded by a letter or digit.
        "n_odd_words": count_matches(r"[!#-&*+/<-@\\^-`{-~](?<![\p{L}\p{N}].)(?!\S)"),
        "n_sign_runs": count_matches(r"[!#-&*+<-@^|~][!#-&*+<-@^|~]++"),
        "n_repeated_pairs": count_duplicates("pairs"),
    }
    return (
        docs.select(F.struct(*keep).alias("carried"), text_or_empty().alias("text"))
        .withColumn("words", F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0))
        .withColumn(
            "lines",
            F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)),
        )
        # Collapse runs of lowercase text to one letter so the regex counts have less to scan.
        .withColumn(
            "skeleton", F.regexp_replace("text", r"\p{Ll}[\p{Ll} ]*\p{Ll}", "a")
        )
        .withColumn(
            "hashes", F.transform("words", lambda word: F.crc32(word.cast("binary")))
        )
        .withColumn("pairs", combine_ngram_hashes("hashes", 1))
        .withColumn("fours", combine_ngram_hashes("pairs", 2))
        .withColumn("windows", combine_ngram_hashes("fours", 4))
        .select(
            "carried",
            *(count.cast("long").alias(name) for name, count in counts.items()),
        )
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate windows. Sorting makes equal windows adjacent."""

    def let(value: Column, func: Callable[[Column], Column]) -> Column:
        """Return ``func(value)``, evaluating ``value`` once however often it is referenced."""
        return F.transform(F.array(value), func)[0]

    def build_window(_: Column, position: Column) -> Column:
        window = F.array_join(F.slice(words, position + 1, WINDOW_WORDS), " ")
        return F.struct(window.alias("window"), position.alias("place"))

    def find_duplicate_positions(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry.window.isin(
                F.get(sorted_windows, i - 1).window, F.get(sorted_windows, i + 1).window
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate).place)

    def count_covered_words(positions: Column) -> Column:
        increments = F.transform(
            positions,
            lambda position, i: F.least(
                position - F.get(positions, i - 1), F.lit(WINDOW_WORDS)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    n_windows = F.greatest(F.size(words) - (WINDOW_WORDS - 1), F.lit(0))
    windows = F.transform(F.slice(words, 1, n_windows), build_window)
    return let(
        let(F.sort_array(windows), find_duplicate_positions), count_covered_words
    )


def fit_rules(votes_df: DataFrame, n_rules: int) -> LabelModel:
    """Estimate rule accuracies from ``votes``, collecting at most 3^n_rules rows to the driver."""
    pattern_counts = votes_df.groupBy("votes").count().collect()
    return fit_label_model(
        {tuple(votes): count for votes, count in pattern_counts}, n_rules
    )


def assess_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    min_probability: float = 0.5,
    keep: Sequence[str | Column] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns, ``COUNT_COLUMNS``, filter flags, ``probability`` and ``votes``.

    ``base_failed`` flags texts with fewer than 20 words, or with over 30% of their words in
    repeated 8-word windows. Any other text is ``kept`` if its probability is at least
    ``min_probability``. Null and empty texts have counts of 0 and fail. Long texts are not
    truncated, and duplicate rows are counted separately. Empty input returns no rows.
    """
    votes = F.array(*(rule.vote() for rule in rules)).alias("votes")
    metrics_df = compute_text_metrics(docs, keep)
    votes_df = materialize(
        metrics_df.select("carried", *COUNT_COLUMNS, votes), TEXT_COMPRESSION
    )
    probability = fit_rules(votes_df, len(rules)).probability(F.col("votes"))
    base_failed = F.expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    return votes_df.select(
        "carried.*",
        *COUNT_COLUMNS,
        base_failed.alias("base_failed"),
        (~base_failed & (probability >= min_probability)).alias("kept"),
        probability.alias("probability"),
        "votes",
    )


def drop_low_quality(docs: DataFrame, min_probability: float = 0.5) -> DataFrame:
    """Return the rows of ``docs`` that pass ``assess_quality``, with all their columns.

    Null and empty texts are dropped, long texts are not truncated, and duplicate rows get the same
    result. The ``min_probability`` threshold is inclusive. Empty input returns no rows.
    """
    assessed_df = assess_quality(
        docs, min_probability=min_probability, keep=[row_struct()]
    )
    return assessed_df.filter("kept").select("row.*")
