"""Score documents for toxicity and flag the sentences that drive the score."""

from __future__ import annotations

from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.llm.noisy_or import SentenceModel, fit_sentence_model
from starcast.llm.texts import map_texts, text_or_empty
from starcast.operators.joins import lookup_join
from starcast.session import create_small_df

MAX_TRAINING_DOCUMENTS = 20_000
MAX_TRAINING_BYTES = 24 << 20

RESULT_SCHEMA = (
    "score double, n_sentences bigint, "
    "sentences array<struct<start: bigint, end: bigint, score: double>>"
)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> SentenceModel:
    """Fit a sentence model to ``labels.toxic`` on a random sample of untruncated labelled texts.

    Only the sample, capped at ``max_documents`` distinct texts and ``max_bytes`` bytes, is
    collected to the driver. Null ids and labels are ignored, and a text with conflicting labels
    counts as toxic. Unless both classes are present, the model scores everything 0.
    """
    doc_labels = (
        labels.filter("toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.expr("max(int(toxic)) > 0 AS toxic"))
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).selectExpr(
        "*", "xxhash64(text) AS draw", "octet_length(text) AS size"
    )
    candidate_rows = (
        lookup_join(
            texts.drop("text").filter(f"size BETWEEN 1 AND {max_bytes}"),
            doc_labels,
            "doc_id",
            "inner",
        )
        .groupBy("draw", "size")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy("draw", "size")
        .take(max_documents)
    )
    cumulative_bytes = accumulate(row["size"] for row in candidate_rows)
    sampled_rows = (
        row
        for row, total in zip(candidate_rows, cumulative_bytes)
        if total <= max_bytes
    )
    sample_keys = create_small_df(
        docs.sparkSession, sampled_rows, "draw bigint, size int, toxic boolean"
    )
    sample = (
        texts.join(F.broadcast(sample_keys), ["draw", "size"])
        .select("text", "toxic")
        .distinct()
    )
    examples = sample.toArrow().sort_by("text")
    return fit_sentence_model(
        examples["text"].to_pylist(), examples["toxic"].to_pylist()
    )


def score_toxicity(
    docs: DataFrame, model: SentenceModel, min_sentence_score: float = 0.2
) -> DataFrame:
    """Return each ``doc_id`` with its ``score``, ``n_sentences`` and flagged ``sentences``.

    Sentences scoring at least ``min_sentence_score`` are returned as end-exclusive code point
    spans. Scores depend only on the text, so duplicate rows score the same. A null or empty text
    has no sentences and scores 0, and long texts are scored in full. Empty input returns no rows.
    """

    def score_text(text: str) -> tuple:
        score, starts, ends, scores = model.score(text)
        flagged_indices = np.flatnonzero(scores >= min_sentence_score)
        sentences = zip(
            *(values[flagged_indices].tolist() for values in (starts, ends, scores))
        )
        return score, len(starts), list(sentences)

    return map_texts(
        docs, [text_or_empty()], lambda texts: map(score_text, texts), RESULT_SCHEMA
    )
