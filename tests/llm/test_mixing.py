"""Tests for temperature sampling weights and per-source token budgets."""

import struct
from collections import Counter, defaultdict
from itertools import count

import numpy as np
import pytest
import xxhash

from starcast.llm import jobs
from starcast.llm.mixing import (
    MixSettings,
    choose_exponent,
    mix_sources,
    resample_sources,
)
from starcast.llm.texts import read_corpus
from tests.llm.corpora import (
    sort_rows,
    make_edge_case_rows,
    generate_text,
    make_df_with_colliding_columns,
    split_words,
)

SIZES = np.array([10.0, 100.0, 10_000.0])
N_SOURCES = np.array([3.0, 2.0, 1.0])


def compute_mixing_weights(exponent):
    raw_weights = np.repeat(SIZES, N_SOURCES.astype(int)) ** exponent
    return raw_weights / raw_weights.sum()


def test_bisection_meets_the_entropy_target():
    weights = compute_mixing_weights(
        choose_exponent(SIZES, N_SOURCES, MixSettings(0.8, max_epochs=1e6))
    )
    assert -(weights * np.log(weights)).sum() == pytest.approx(0.8 * np.log(6))


def test_max_epochs_overrides_entropy_target():
    exponent = choose_exponent(
        SIZES, N_SOURCES, MixSettings(1.0, max_epochs=3, budget_share=1)
    )
    assert (
        compute_mixing_weights(exponent) / compute_mixing_weights(1)
    ).max() == pytest.approx(3)


def test_exponent_is_one_when_entropy_target_is_already_met():
    assert choose_exponent(SIZES, N_SOURCES, MixSettings(target_entropy=0.01)) == 1


def test_each_source_fills_its_token_budget_from_shuffled_blocks(spark):
    sources = ["hot"] * 600 + ["middle"] * 60 + [None] * 25 + [""] * 15
    rows = [
        (n, generate_text(n, 5 + n % 20), "en", source, 0)
        for n, source in enumerate(sources)
    ]
    docs_df = make_df_with_colliding_columns(spark, rows)
    settings = MixSettings(0.8, 8, 1.0, block_tokens=100)
    actual = mix_sources(docs_df, settings).collect()
    token_counts = Counter()
    by_source = defaultdict(list)
    for _, text, _, source, _ in rows:
        token_counts[source] += len(split_words(text))
    for row in actual:
        by_source[row.source].append(row)
    raw_weights = {
        source: n ** actual[0].exponent for source, n in token_counts.items()
    }
    assert by_source.keys() == token_counts.keys()
    for source, sampled in by_source.items():
        budget, last_epoch = sampled[0].budget, max(row.epoch for row in sampled)
        assert budget == round(
            token_counts.total() * raw_weights[source] / sum(raw_weights.values())
        )
        assert 0 <= sum(row.n_tokens for row in sampled) - budget < 24
        assert len({(row.doc_id, row.epoch) for row in sampled}) == len(sampled)
        assert sum(
            row.epoch < last_epoch for row in sampled
        ) == last_epoch * sources.count(source)
    assert len(by_source["hot"]) < 600 and len(by_source[""]) > 30
    block_sizes = Counter((row.epoch, row.block) for row in by_source["middle"])
    assert sum(n != block_sizes[0, block] for (_, block), n in block_sizes.items()) <= 1
    assert sort_rows(
        mix_sources(docs_df.repartition(5), settings).collect()
    ) == sort_rows(actual)


def test_full_epochs_repeat_every_non_blank_row(spark):
    docs_df = make_df_with_colliding_columns(spark, make_edge_case_rows())
    actual = resample_sources(
        docs_df, MixSettings(target_entropy=0, budget_share=2)
    ).collect()
    assert sort_rows(actual) == sort_rows(
        [row for row in docs_df.collect() if split_words(row.text)] * 2
    )


def spark_xxhash64(*values: bytes) -> int:
    """Reproduce Spark's ``xxhash64(lit(42), *values)`` as a signed 64-bit integer."""
    digest = 42
    for value in (struct.pack("<i", 42), *values):
        digest = xxhash.xxh64_intdigest(value, digest)
    return digest - (digest >> 63 << 64)


def simulate_block_sampling(source, docs, budget, block_tokens):
    """Yield ``(doc_id, epoch)`` from a source's shuffled blocks until its token budget is met."""
    token_counts = {doc_id: len(split_words(text)) for doc_id, text in docs}
    doc_hashes = {
        doc_id: spark_xxhash64(struct.pack("<q", doc_id), text.encode())
        for doc_id, text in docs
    }
    n_blocks = -(-sum(token_counts.values()) // block_tokens)
    for epoch in count():
        keys = f"={source}".encode(), struct.pack("<i", epoch)
        block_hashes = [
            spark_xxhash64(*keys, struct.pack("<q", block)) for block in range(n_blocks)
        ]
        for doc_id in sorted(
            doc_hashes,
            key=lambda x: (block_hashes[doc_hashes[x] % n_blocks], doc_hashes[x]),
        ):
            if budget <= 0:
                return
            budget -= token_counts[doc_id]
            yield doc_id, epoch


@pytest.mark.parametrize("block_tokens", [MixSettings().block_tokens, 1500])
def test_sample_corpus_mix_matches_reference_block_sampling(
    spark, medium_tables, block_tokens
):
    def entropy(probabilities):
        return -(probabilities * np.log(probabilities)).sum()

    docs_df = read_corpus(spark, medium_tables)
    docs_by_source = defaultdict(list)
    for row in docs_df.collect():
        docs_by_source[row.source].append((row.doc_id, row.text))
    if block_tokens == MixSettings().block_tokens:
        actual = jobs.temperature_mix(spark, medium_tables).collect()
    else:
        actual = mix_sources(docs_df, MixSettings(block_tokens=block_tokens)).collect()
    sizes = np.array(
        [
            sum(len(split_words(text)) for _, text in docs)
            for docs in docs_by_source.values()
        ]
    )
    exponent = actual[0].exponent
    baseline_entropy = entropy(sizes / sizes.sum())
    weights = sizes**exponent / (sizes**exponent).sum()
    assert 0 < exponent < 1 and {row.epoch for row in actual} == {0, 1}
    assert (entropy(weights) - baseline_entropy) / (
        np.log(len(sizes)) - baseline_entropy
    ) == pytest.approx(0.75)
    expected = [
        sample
        for (source, docs), weight in zip(docs_by_source.items(), weights)
        for sample in simulate_block_sampling(
            source, docs, round(weight * sizes.sum()), block_tokens
        )
    ]
    assert sorted((row.doc_id, row.epoch) for row in actual) == sorted(expected)
