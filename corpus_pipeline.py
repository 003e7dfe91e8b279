"""Corpus pipeline from raw documents to token ids: filter, deduplicate, pseudonymise, mix, encode.

Each stage consumes the output of the previous one. All but the last return documents and preserve
any extra columns. No stage truncates long texts, and empty input produces empty output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starcast.llm import (
    jobs,
    mixing,
    near_duplicates,
    pieces,
    pseudonyms,
    quality,
    secret_scan,
)
from starcast.llm.texts import read_corpus
from starcast.storage import materialize_and_cleanup


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts.

    Duplicate rows get the same result. A document equally likely to be good or bad is kept.
    """
    return quality.drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate group (at least 80% similar on five-word shingles).

    The document with the lowest id is kept, with ties broken by a hash of the text. Duplicate rows
    are reduced to one. Null and empty texts never count as duplicates and are all kept.
    """
    return near_duplicates.drop_near_duplicates(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and pseudonymise personal data using the session's key.

    Warns and falls back to a public key if none is configured. No rows are dropped, null texts are
    unchanged, and duplicate rows are transformed identically.
    """
    key = jobs.get_pseudonym_key(spark, allow_trial=True)
    return pseudonyms.with_pseudonyms(secret_scan.mask_secrets(docs), key)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source meets its token budget.

    A null source is treated as its own source. Null and empty texts use no budget and are dropped.
    Rows with the same id and text are kept or dropped together.
    """
    return mixing.resample_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token ids, packed as little-endian 32-bit integers.

    A null or empty text yields only the BOS and EOS ids, and duplicate rows are each encoded. When
    merges tie, the leftmost is applied first.
    """
    encoded = pieces.encode_texts(docs, jobs.load_piece_model(), ("doc_id", "source"))
    return encoded.selectExpr(
        "doc_id",
        "source",
        "octet_length(ids) div 4 AS n_tokens",
        "ids",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("pseudonyms", hide_personal_data),
    ("source_mix", mix),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus in ``sf_dir``, materializing each result to shared storage."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_and_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs
