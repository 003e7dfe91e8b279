"""Test the report jobs on edge-case rows against plain Python reference implementations."""

import os
import struct
import zlib

import pytest
import sentencepiece

from starcast.llm import jobs
from tests.llm.corpora import (
    sort_rows,
    make_edge_case_rows,
    generate_text,
    sha256,
    write_corpus,
)
from tests.llm.test_quality import counts
from tests.llm.test_repeats import remove_repeated_substrings
from tests.llm.test_secret_scan import HIGH_ENTROPY_TOKEN, find_pattern_spans
from tests.support import session_settings

# The credentials and the email address are fake test data.
ROWS = make_edge_case_rows(
    [
        f"é token={'ab12' * 8} AKIA{'Q7' * 9}, Bearer {HIGH_ENTROPY_TOKEN}",
        f"{generate_text(1, 80)} {generate_text(2, 30)} jo@example.org",
        f"{generate_text(3, 30)} {generate_text(1, 80)} {generate_text(4, 30)}",
    ]
)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    return write_corpus(
        spark, tmp_path_factory.mktemp("corpus"), ROWS, [(1, 1, 0), (2, 0, 1)]
    )


def test_secret_report_matches_reference(spark, corpus):
    def build_expected_row(doc_id, text):
        spans = find_pattern_spans(text, with_names=True)
        base_spans = ",".join(":".join(map(str, span)) for span in spans)
        match_counts = (
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        novel_span = (
            f",novel:{text.index(HIGH_ENTROPY_TOKEN)}:{len(text)}"
            if doc_id == 0
            else ""
        )
        return (
            doc_id,
            *match_counts,
            sha256(base_spans),
            base_spans + novel_span,
            int(bool(novel_span)),
        )

    actual_df = jobs.secret_report(spark, corpus)
    assert actual_df.columns[:6] == [
        "doc_id",
        "n_assign",
        "n_access",
        "n_hex",
        "base_sha256",
        "spans",
    ]
    assert sort_rows(actual_df.collect()) == sort_rows(
        build_expected_row(*row[:2]) for row in ROWS
    )


def test_repeat_report_matches_reference(spark, corpus):
    expected = [
        (row[0], n_bytes, n_bytes - len(deduplicated), len(spans), sha256(deduplicated))
        for row, (n_bytes, spans, deduplicated) in zip(
            ROWS, remove_repeated_substrings([row[1] for row in ROWS], 200)
        )
    ]
    actual_df = jobs.repeat_report(spark, corpus)
    assert actual_df.columns == [
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
    ]
    assert sort_rows(actual_df.collect()) == sort_rows(expected)


def test_tokenizer_round_trip_matches_sentencepiece(spark, corpus):
    path = os.path.join(os.environ["TOKENIZER_DIR"], jobs.PIECE_MODEL_FILE)
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=path)

    def build_expected_row(doc_id, text):
        ids = tokenizer.encode(text or "", add_bos=True, add_eos=True)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        return doc_id, len(ids), sha256(packed), sha256(tokenizer.decode(ids))

    actual_df = jobs.piece_round_trip(spark, corpus)
    assert actual_df.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    assert sort_rows(actual_df.collect()) == sort_rows(
        build_expected_row(*row[:2]) for row in ROWS
    )


def test_quality_metrics_match_reference(spark, corpus):
    actual = (row[:7] for row in jobs.quality_verdicts(spark, corpus).collect())
    assert sort_rows(actual) == sort_rows((row[0], *counts(row[1])) for row in ROWS)


def test_toxicity_scores_apply_holdout_split_and_threshold(spark, corpus):
    actual = jobs.toxicity_scores(spark, corpus).collect()
    assert len(actual) == len(ROWS)
    for row in actual:
        bucket = zlib.crc32(str(row.doc_id).encode()) % 3
        assert row.held_out == (row.doc_id is not None and bucket == 1)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)


def test_pseudonymisation_requires_secret_key_except_in_preview(spark, corpus):
    with pytest.raises(ValueError, match=jobs.PSEUDONYM_KEY_SETTING):
        jobs.pseudonymise_documents(spark, corpus)
    with pytest.warns(UserWarning, match="Anyone can undo"):
        (without_key,) = (
            jobs.pseudonym_preview(spark, corpus).filter("n_replaced > 0").collect()
        )
    with session_settings(spark, {jobs.PSEUDONYM_KEY_SETTING: "made up"}):
        (with_key,) = (
            jobs.pseudonym_preview(spark, corpus).filter("n_replaced > 0").collect()
        )
    assert (
        without_key.spans
        == with_key.spans
        == f"email:{len(without_key.text) - 14}:{len(without_key.text)}"
    )
    assert len({without_key.text, with_key.text, ROWS[1][1]}) == 3
