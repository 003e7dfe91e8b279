"""Prebuilt corpus jobs. Each takes a SparkSession and a table directory and returns a DataFrame."""

from __future__ import annotations

import os
import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.llm import (
    filter_audit,
    fingerprints,
    main_text,
    mixing,
    near_duplicates,
    pieces,
    pseudonyms,
    quality,
    repeats,
    secret_scan,
    token_counts,
    toxicity,
)
from starcast.llm.prefix_counts import ByteVocabulary
from starcast.llm.texts import WORD_PATTERN, read_corpus, text_or_empty

PSEUDONYM_KEY_SETTING = "spark.starcast.pseudonym.secret"
TRIAL_KEY = "starcast trial key"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_VOCABULARY_FILE = "byte_bpe_50k.json"
TOXICITY_THRESHOLD = 0.7
TOKEN_LIMIT = 512


def get_pseudonym_key(spark: SparkSession, allow_trial: bool = False) -> bytes:
    """Return the session's pseudonym key, falling back to a public key only if ``allow_trial``."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    if not (key or allow_trial):
        raise ValueError(
            f"Set {PSEUDONYM_KEY_SETTING} to the secret key for pseudonyms"
        )
    if not key:
        warnings.warn(
            f"Anyone can undo these pseudonyms: set {PSEUDONYM_KEY_SETTING}",
            stacklevel=2,
        )
    return (key or TRIAL_KEY).encode()


def load_piece_model(tokenizers: str | None = None) -> pieces.PieceModel:
    """Load the subword model from the ``tokenizers`` directory (default: $TOKENIZER_DIR)."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return pieces.PieceModel.load(os.path.join(folder, PIECE_MODEL_FILE))


def load_byte_vocabulary(tokenizers: str | None = None) -> ByteVocabulary:
    """Load the byte-level vocabulary from the ``tokenizers`` directory (default: $TOKENIZER_DIR)."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return ByteVocabulary.load(os.path.join(folder, BYTE_VOCABULARY_FILE))


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's secret counts by kind and their spans, without exposing the values.

    A span covers the full pattern match, so for an assignment it includes the variable name.
    """

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    def count_findings(kind: str) -> Column:
        return F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")

    settings = secret_scan.ScanSettings(with_names=True)
    return secret_scan.scan_secrets(read_corpus(spark, folder), settings).select(
        "doc_id",
        *map(count_findings, secret_scan.PATTERN_KINDS),
        F.sha2(_format_spans(filter_findings(*secret_scan.PATTERN_KINDS)), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("findings")).alias("spans"),
        count_findings("novel"),
    )


def pseudonymise_documents(
    spark: SparkSession, folder: str, key: bytes | None = None
) -> DataFrame:
    """Replace PII in each document with pseudonyms, and return the new text and their spans."""
    return pseudonyms.pseudonymise(
        read_corpus(spark, folder), key or get_pseudonym_key(spark)
    ).select(
        "doc_id",
        "text",
        F.size("spans").cast("long").alias("n_replaced"),
        _format_spans(F.col("spans")).alias("spans"),
    )


def pseudonym_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Run ``pseudonymise_documents``, using the public trial key if no secret key is configured."""
    return pseudonymise_documents(
        spark, folder, get_pseudonym_key(spark, allow_trial=True)
    )


def close_copy_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents whose three-word shingles are at least 90% similar."""
    settings = near_duplicates.JoinSettings(n_words=3, percent=90)
    clusters_df = near_duplicates.cluster_near_duplicates(
        read_corpus(spark, folder), settings
    )
    return clusters_df.drop("text_id")


def repeat_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's bytes in repeated passages and a hash of the deduplicated text."""
    return repeats.remove_repeats(read_corpus(spark, folder)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity, excluding the ``held_out`` third of labels from training."""
    held_out = F.expr("(crc32(binary(string(doc_id))) % 3) <=> 1")
    docs = read_corpus(spark, folder)
    model = toxicity.train_toxicity(
        docs, read_corpus(spark, folder, "labels").filter(~held_out)
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.to_json("sentences").alias("offending_sentences"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each web page's main text, using weights learned from pages with article markup."""
    pages = read_corpus(spark, folder, "pages")
    texts = main_text.extract_main_text(pages, main_text.count_tokens(pages))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def piece_round_trip(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded text."""
    return pieces.encode_texts(
        read_corpus(spark, folder), load_piece_model(tokenizers)
    ).select(
        "doc_id",
        F.expr("octet_length(ids) div 4 AS n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def successive_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fingerprint and its similarity to the next document."""
    return fingerprints.compare_with_next(read_corpus(spark, folder))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's counts, rule votes and whether it passes the quality filter."""
    return quality.assess_quality(read_corpus(spark, folder))


def temperature_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Build the training data mixture: the documents sampled for each epoch of each source."""
    return mixing.mix_sources(read_corpus(spark, folder))


def token_count_report(
    spark: SparkSession,
    folder: str,
    limit: int = TOKEN_LIMIT,
    tokenizers: str | None = None,
) -> DataFrame:
    """Report each document's token count, whether it exceeds ``limit``, and how many chars fit."""
    keep = ["doc_id", F.octet_length(text_or_empty()).cast("long").alias("n_bytes")]
    docs = read_corpus(spark, folder)
    n_tokens = token_counts.total_tokens()
    return token_counts.compute_prefix_tables(
        docs, load_byte_vocabulary(tokenizers), keep
    ).select(
        "doc_id",
        "n_bytes",
        n_tokens.alias("n_tokens"),
        (n_tokens > limit).alias("over_limit"),
        token_counts.fitting_chars(limit).alias("fitting_chars"),
    )


def get_default_filters() -> filter_audit.Filters:
    """Return filters for short (A), repetitive (B), uppercase (C), markup (D), duplicate (E) text."""
    text = text_or_empty()
    words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    return {
        "A": F.size(words) < 200,
        "B": F.size(F.array_distinct(words)) < F.size(words) / 2,
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")).cast("long")
        > 3.0 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
        "E": filter_audit.EXACT_COPY,
    }


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Report, per language, what each default filter removes at each step of every filter order."""
    docs, labels = (
        read_corpus(spark, folder, name) for name in ("documents", "labels")
    )
    return filter_audit.audit_filters(
        docs, labels, get_default_filters(), F.col("lang")
    )


def _format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated list of ``kind:start:end``."""
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(formatted, ",")
