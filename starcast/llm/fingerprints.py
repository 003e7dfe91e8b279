"""Similarity digests built from statistically improbable features (Roussev, 2010).

Each 64-byte window is ranked by how rare its entropy is in the corpus. A window is selected as a
feature if it is the rarest in enough of its neighbourhoods. Selection depends only on nearby bytes,
so it is robust to edits elsewhere. Features are inserted into a chain of small Bloom filters, and
two chains are compared by their bit overlap in excess of chance.

A text with too few features gets a second, fine-grained chain built from 8-byte windows. Entropy is
uninformative at that size, so these windows are ranked by hash.
"""

from __future__ import annotations

import base64
import math
from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.llm.sliding import flag_run_starts, mix64, window_hashes, window_minima
from starcast.llm.succession import with_next_text
from starcast.llm.texts import (
    SLICE_BYTES,
    batch_by_weight,
    map_rows,
    map_texts,
    text_or_empty,
)

WINDOW_BYTES = 64
# Entropy is scaled to 0..MAX_ENTROPY. Windows at or below LOW_ENTROPY are byte runs, never features.
MAX_ENTROPY, LOW_ENTROPY = 1000, 100
EXCLUDED_RANK = MAX_ENTROPY + 1
NEIGHBOURHOOD, MIN_POPULARITY = 64, 16
ENOUGH_FEATURES = 8
FINE_BYTES = 8
FINE_NEIGHBOURHOOD = 3
FILTER_BITS = 2048
BITS_PER_FEATURE = 5
FEATURES_PER_FILTER = 160
# Only overlap beyond this many standard deviations above the chance expectation is counted.
CHANCE_STDDEVS = 3
# Number of windows per entropy computation, sized to fit in the CPU cache.
CHUNK_BYTES = 1 << 16

# Increase in a window's sum of n log2 n per additional occurrence of a byte, in exact fixed point.
FIXED_POINT_SCALE = 1 << 12
ENTROPY_DELTAS = np.diff(
    [round(FIXED_POINT_SCALE * n * math.log2(n or 1)) for n in range(WINDOW_BYTES + 1)]
).astype(np.int32)
BIT_FIELD_OFFSETS = np.arange(BITS_PER_FEATURE) * (FILTER_BITS.bit_length() - 1)


def compute_entropy_ranks(docs: DataFrame) -> np.ndarray:
    """Rank each entropy value by its frequency across all windows in the corpus, rarest first.

    Fingerprints are comparable only if they were computed with the same ranks.
    """

    def count_entropies(rows: Iterator[tuple]) -> Iterator[tuple]:
        totals = np.zeros(MAX_ENTROPY + 1, np.int64)
        for texts in batch_by_weight((text for (text,) in rows), len, SLICE_BYTES):
            totals += np.bincount(
                np.concatenate(compute_window_entropies(texts)), minlength=len(totals)
            )
        return ((entropy, n) for entropy, n in enumerate(totals.tolist()) if n)

    partial_counts = map_rows(
        docs.select(text_or_empty().cast("binary")),
        count_entropies,
        "entropy int, n bigint",
    )
    frequencies = np.zeros(MAX_ENTROPY + 1, np.int64)
    for entropy, n in partial_counts.groupBy("entropy").agg(F.sum("n")).collect():
        frequencies[entropy] = n
    ranks = frequencies.argsort(kind="stable").argsort()
    ranks[: LOW_ENTROPY + 1] = EXCLUDED_RANK
    return ranks


def fingerprint_texts(
    docs: DataFrame,
    ranks: np.ndarray,
    comparison_cols: Sequence[str] = (),
    keep: Sequence[str | Column] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns and the ``fingerprint`` of each text.

    Each text column in ``comparison_cols`` adds ``<name>_fingerprint`` and ``near_<name>``, its
    similarity to ``text``. Null or empty texts get an empty fingerprint. Long texts are not
    truncated. Identical texts, including duplicate rows, get identical fingerprints, and ties
    between equally rare windows go to the first. Empty input produces no rows.
    """

    def fingerprint_batch(*columns: list[bytes]) -> Iterator[list]:
        texts = list({text for column in columns for text in column})
        text_entropies = zip(texts, compute_window_entropies(texts))
        digests = {
            text: _compute_fingerprint(text, ranks.take(entropies))
            for text, entropies in text_entropies
        }
        for row in zip(*columns):
            base, *others = (digests[text] for text in row)
            yield [
                base,
                *(
                    value
                    for other in others
                    for value in (other, likeness(base, other))
                ),
            ]

    extra_schema = "".join(
        f", `{name}_fingerprint` string, `near_{name}` double"
        for name in comparison_cols
    )
    inputs = [text_or_empty(name).cast("binary") for name in ("text", *comparison_cols)]
    return map_texts(
        docs, inputs, fingerprint_batch, "fingerprint string" + extra_schema, keep
    )


def compare_with_next(
    docs: DataFrame,
    comparison_cols: Mapping[str, Column] | None = None,
    keep: Sequence[str | Column] = ("doc_id",),
) -> DataFrame:
    """Return each text's ``fingerprint`` and ``near_next``, its similarity to the next text by id.

    This detects successive captures of the same page. Ordering follows ``with_next_text``, whose
    output columns can be referenced in both ``comparison_cols`` and ``keep``.
    """
    comparison_cols = comparison_cols or {}
    paired_df = with_next_text(docs).select(
        "*", *(col.alias(name) for name, col in comparison_cols.items())
    )
    compared_df = fingerprint_texts(
        paired_df, compute_entropy_ranks(docs), [*comparison_cols, "next"], keep
    )
    return compared_df.drop("next_fingerprint")


def likeness(first: str, second: str) -> float:
    """Return the containment of the smaller fingerprint in the larger, from 0 to 1 (1 if equal)."""
    if first == second:
        return 1.0
    chain_pairs = [
        pair for pair in zip(first.split(";"), second.split(";")) if all(pair)
    ]
    if not chain_pairs:
        return 0.0
    chains = map(_decode_bloom_filters, chain_pairs[-1])
    smaller, larger = sorted(
        chains, key=lambda chain: (sum(n for _, n in chain), chain)
    )
    matched_bits = 0.0
    for bits, n_bits in smaller:
        overlaps = [
            _normalised_overlap((bits & other).bit_count(), n_bits, n_other)
            for other, n_other in larger
        ]
        # An insertion can split one filter's features across two adjacent filters.
        matched_bits += n_bits * min(
            1.0, max(map(sum, zip(overlaps, [*overlaps[1:], 0.0])))
        )
    return matched_bits / sum(n for _, n in smaller)


def compute_window_entropies(texts: Sequence[bytes]) -> list[np.ndarray]:
    """Return an array of sliding-window entropies for each text."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    entropies = np.empty(len(data), np.uint16)
    for start in range(0, len(data) - WINDOW_BYTES + 1, CHUNK_BYTES):
        chunk_entropies = _sliding_entropies(
            data[start : start + CHUNK_BYTES + WINDOW_BYTES - 1]
        )
        entropies[start : start + len(chunk_entropies)] = chunk_entropies
    offsets = accumulate(map(len, texts), initial=0)
    return [
        entropies[offset : offset + max(0, len(text) - WINDOW_BYTES + 1)]
        for text, offset in zip(texts, offsets)
    ]


def _sliding_entropies(data: np.ndarray) -> np.ndarray:
    """Compute rolling entropy from the in-window counts of each incoming and outgoing byte."""
    n_preceding, n_following = np.zeros((2, len(data)), np.uint8)
    for lag in range(1, WINDOW_BYTES):
        matches = (data[lag:] == data[:-lag]).view(np.uint8)
        n_preceding[lag:] += matches
        n_following[:-lag] += matches
    deltas = ENTROPY_DELTAS.take(n_preceding)
    deltas[WINDOW_BYTES:] -= ENTROPY_DELTAS.take(n_following[:-WINDOW_BYTES])
    window_sums = deltas.cumsum(dtype=np.int32)[WINDOW_BYTES - 1 :]
    max_sum = int(ENTROPY_DELTAS.sum())
    return (max_sum - window_sums) * MAX_ENTROPY // max_sum


def _compute_fingerprint(text: bytes, ranks: np.ndarray) -> str:
    if not text:
        return ""
    windows = (
        text[start : start + WINDOW_BYTES] for start in _select_feature_starts(ranks)
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, dict.fromkeys(windows)), np.uint64
    )
    if len(hashes) >= ENOUGH_FEATURES:
        return _encode_bloom_filters(hashes)
    return f"{_encode_bloom_filters(hashes)};{_encode_bloom_filters(_extract_fine_features(text))}"


def _extract_fine_features(text: bytes) -> np.ndarray:
    """Return fine-grained feature hashes, padding both ends so even a one-byte text has features."""
    padding = bytes(FINE_BYTES - 1)
    values = np.frombuffer(padding + text + padding, np.uint8).astype(np.uint64)
    min_hashes = window_minima(
        mix64(window_hashes(values, FINE_BYTES)), FINE_NEIGHBOURHOOD
    )
    return mix64(np.fromiter(dict.fromkeys(min_hashes.tolist()), np.uint64))


def _encode_bloom_filters(features: np.ndarray) -> str:
    if not len(features):
        return ""
    hashes = features.view(np.int64)
    filter_indices = np.arange(len(hashes))[:, None] // FEATURES_PER_FILTER
    filters = np.zeros((filter_indices[-1, 0] + 1, FILTER_BITS), bool)
    filters[filter_indices, hashes[:, None] >> BIT_FIELD_OFFSETS & FILTER_BITS - 1] = (
        True
    )
    return b":".join(map(base64.b64encode, np.packbits(filters, axis=1))).decode()


def _select_feature_starts(ranks: np.ndarray) -> list[int]:
    if not len(ranks):
        return []
    minima = window_minima(
        ranks << 32 | np.arange(len(ranks)), min(NEIGHBOURHOOD, len(ranks))
    )
    run_starts = np.flatnonzero(flag_run_starts(minima))
    popularity = np.concatenate((run_starts[1:], [len(minima)])) - run_starts
    selected = minima[run_starts[popularity >= min(MIN_POPULARITY, popularity.max())]]
    return (selected[selected < EXCLUDED_RANK << 32] & 0xFFFFFFFF).tolist()


def _decode_bloom_filters(fingerprint: str) -> list[tuple[int, int]]:
    """Return the bitmask and set-bit count of each Bloom filter."""
    filters = (
        int.from_bytes(base64.b64decode(part)) for part in fingerprint.split(":")
    )
    return [(bits, bits.bit_count()) for bits in filters]


def _normalised_overlap(n_shared: int, n_bits: int, n_other: int) -> float:
    """Return the fraction of a filter's set bits shared with another, scaled so chance scores 0."""
    expected = n_bits * n_other / FILTER_BITS
    variance = expected * (1 - n_bits / FILTER_BITS) * (1 - n_other / FILTER_BITS)
    cutoff = min(expected + CHANCE_STDDEVS * math.sqrt(variance) + 1, n_bits - 0.5)
    return max(0.0, (n_shared - cutoff) / (n_bits - cutoff))
