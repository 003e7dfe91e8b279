"""Tests for window entropies, similarity fingerprints and similarity scores."""

import base64
import math
from collections import Counter
from itertools import batched

import numpy as np
import pytest
import xxhash

from starcast.llm import jobs
from starcast.llm.fingerprints import (
    EXCLUDED_RANK,
    compute_entropy_ranks,
    fingerprint_texts,
    likeness,
    compute_window_entropies,
)
from starcast.llm.succession import with_next_text
from starcast.session import create_small_df
from tests.llm.corpora import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    make_df_with_colliding_columns,
    write_corpus,
)


@pytest.fixture(scope="module")
def ranks(spark):
    return compute_entropy_ranks(
        make_df_with_colliding_columns(spark, make_edge_case_rows())
    )


def test_window_entropies_match_shannon_entropy():
    texts = [
        b"",
        b"a" * 63,
        b"a" * 70,
        bytes(range(256)),
        generate_text(1, 12_000).encode(),
    ]
    for text, entropies in zip(texts, compute_window_entropies(texts)):
        assert len(entropies) == max(0, len(text) - 63)
        for i in range(0, len(entropies), 37):
            bits = -sum(
                n / 64 * math.log2(n / 64) for n in Counter(text[i : i + 64]).values()
            )
            assert float(entropies[i]) == pytest.approx(1000 * bits / 6, abs=1.01)


def test_entropies_are_ranked_by_rarity_and_zero_entropy_is_excluded(spark):
    texts = [generate_text(seed, 300) for seed in range(20)]
    counts = np.bincount(
        np.concatenate(compute_window_entropies([text.encode() for text in texts])),
        None,
        1001,
    )
    ranks = compute_entropy_ranks(make_documents_df(spark, texts))
    assert (
        ranks[0] == EXCLUDED_RANK
        and (np.diff(counts[101:][ranks[101:].argsort()]) >= 0).all()
    )


@pytest.mark.parametrize("n_words", [400, 20_000])
def test_similarity_approximates_overlap_fraction(spark, ranks, n_words):
    text = generate_text(1, n_words)
    other = generate_text(2, n_words)
    overlaps = (1.0, 0.75, 0.4, 0.0)
    versions = [
        text[: int(overlap * len(text))] + other[int(overlap * len(other)) :]
        for overlap in overlaps
    ]
    rows = [
        (text, version) for version in (*versions, other[: len(other) // 30] + text)
    ]
    pairs_df = create_small_df(spark, rows, "text string, version string")
    actual = fingerprint_texts(pairs_df, ranks, ["version"], keep=()).collect()
    assert [row.near_version for row in actual] == pytest.approx(
        [*overlaps, 1.0], abs=0.17
    )
    assert actual[0].near_version == 1 and actual[3].near_version < 0.02
    assert all(
        likeness(row.version_fingerprint, row.fingerprint) == row.near_version
        for row in actual
    )


def test_only_equal_texts_have_equal_fingerprints(spark, ranks):
    rows = make_edge_case_rows(["a", "b", "a", "a" * 500, "b" * 500])
    actual = fingerprint_texts(
        make_df_with_colliding_columns(spark, rows).repartition(3), ranks, keep=["text"]
    ).collect()
    distinct = {(text or "", fingerprint) for text, fingerprint in actual}
    assert len(actual) == len(rows) and ("", "") in distinct
    assert (
        len(distinct)
        == len(dict(distinct))
        == len({fingerprint for _, fingerprint in distinct})
    )
    assert likeness("", "") == 1 and likeness("", dict(distinct)["a"]) == 0


def test_feature_selection_votes_for_leftmost_rarest_window(spark, ranks):
    # Coarsen the ranks so that ties are common.
    text = generate_text(3, 3000).encode()
    ranks = ranks // 40
    window_ranks = ranks[compute_window_entropies([text])[0]].tolist()
    neighbourhoods = (range(i, i + 64) for i in range(len(window_ranks) - 63))
    votes = Counter(
        min(offsets, key=window_ranks.__getitem__) for offsets in neighbourhoods
    )
    features = dict.fromkeys(text[i : i + 64] for i in sorted(votes) if votes[i] >= 16)

    def build_bloom_filter(windows):
        hashes = map(xxhash.xxh3_64_intdigest, windows)
        bits = {value >> shift & 2047 for value in hashes for shift in range(0, 55, 11)}
        return base64.b64encode(
            sum(1 << 2047 - bit for bit in bits).to_bytes(256)
        ).decode()

    (row,) = fingerprint_texts(
        make_documents_df(spark, [text.decode()]), ranks
    ).collect()
    assert len(features) > 20 and row.fingerprint == ":".join(
        map(build_bloom_filter, batched(features, 160))
    )


def test_short_texts_are_similar_only_to_their_edited_versions(spark, ranks):
    texts = [generate_text(n, 100)[:n] for n in range(4, 400, 3)]
    rows = [
        (text, text[: -(len(text) // 4)] + other[: len(text) // 4], other)
        for text, other in zip(texts, texts[1:])
    ]
    pairs_df = create_small_df(spark, rows, "text string, edited string, other string")
    actual = fingerprint_texts(pairs_df, ranks, ["edited", "other"], keep=()).toPandas()
    assert (
        actual.near_edited > actual.near_other
    ).all() and actual.near_other.mean() < 0.01
    assert 0.55 < actual.near_edited.mean() < 0.8


def test_compares_consecutive_texts_with_null_and_duplicate_ids(spark, tmp_path):
    def sort_key(row):
        digest = xxhash.xxh64_intdigest((row[1] or "").encode(), 42)
        return row[0] is not None, row[0], digest ^ 1 << 63

    rows = sorted(
        make_edge_case_rows(generate_text(n // 2, 50 + n) for n in range(40)),
        key=sort_key,
    )
    ids = [row[0] for row in rows]
    texts = [row[1] or "" for row in rows]
    paired = with_next_text(make_df_with_colliding_columns(spark, rows[::-1])).collect()
    assert sort_rows(paired) == sort_rows(zip(ids, texts, texts[1:] + texts[:1]))
    docs_df = make_documents_df(spark, texts)
    fingerprints = [
        row[1]
        for row in sorted(
            fingerprint_texts(docs_df, compute_entropy_ranks(docs_df)).collect()
        )
    ]
    actual_df = jobs.successive_likeness(spark, write_corpus(spark, tmp_path, rows))
    expected = zip(
        ids,
        fingerprints,
        map(likeness, fingerprints, fingerprints[1:] + fingerprints[:1]),
    )
    assert actual_df.columns == ["doc_id", "fingerprint", "near_next"]
    assert sort_rows(actual_df.collect()) == sort_rows(expected)
