"""Test BWT merging and repeated substring removal against brute-force references."""

from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starcast.llm import bwt
from starcast.llm.repeats import REGION_BYTES, remove_repeats
from tests.llm.corpora import (
    replace_random_words,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    make_df_with_colliding_columns,
)

BYTE_STRINGS = st.lists(
    st.text("ab\0", max_size=40).map(str.encode), min_size=1, max_size=7
)


def sliding_windows(data, length):
    return [data[i : i + length] for i in range(len(data) - length + 1)]


def remove_repeated_substrings(texts, length):
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        window for data in encoded for window in sliding_windows(data, length)
    )
    for data in encoded:
        removed = np.zeros(len(data), bool)
        for i, window in enumerate(sliding_windows(data, length)):
            if counts[window] > 1:
                removed[i : i + length] = True
        spans = np.flatnonzero(np.diff(removed, prepend=False, append=False)).reshape(
            -1, 2
        )
        yield len(data), spans.tolist(), np.frombuffer(data, np.uint8)[
            ~removed
        ].tobytes()


@given(BYTE_STRINGS, st.integers(1, 30))
@settings(deadline=None)
def test_merged_transforms_match_sorted_suffix_order(strings, length):
    shards = [[*string, 256 + shard_id] for shard_id, string in enumerate(strings)]
    transforms, suffix_arrays = zip(
        *(bwt.burrows_wheeler(np.array(shard)) for shard in shards)
    )
    prefixes = [
        shard[i : i + length]
        for shard, suffix_array in zip(shards, suffix_arrays)
        for i in suffix_array
    ]
    interleave, lcp = bwt.merge_transforms(transforms, length)
    merged = [prefixes[row] for row in interleave]
    assert merged == sorted(prefixes)
    depths = [length >> shift for shift in range(length.bit_length() + 1)]
    exact_lcp = [0, *(len(commonprefix(pair)) for pair in zip(merged, merged[1:]))]
    assert lcp.tolist() == [
        max(depth for depth in depths if depth <= n) for n in exact_lcp
    ]


@given(BYTE_STRINGS, st.integers(1, 13))
@settings(deadline=None)
def test_repeat_starts_match_duplicate_windows(strings, length):
    copies = [1 + (i == 2) for i in range(len(strings))]
    counts = Counter(
        window
        for data, n in zip(strings, copies)
        for window in sliding_windows(data, length) * n
    )
    windows = [data[i : i + length] for data in strings for i in range(len(data) + 1)]
    assert bwt.find_repeat_starts(strings, copies, length).tolist() == [
        counts[window] > 1 for window in windows
    ]


@pytest.mark.parametrize("length, region_bytes", [(200, REGION_BYTES), (50, 400)])
def test_remove_repeats_matches_brute_force(spark, length, region_bytes):
    passage = generate_text(1, 70)
    ascii_text = generate_text(2, 200).encode("ascii", "ignore").decode()
    texts = [
        *(
            f"{generate_text(10 + n, 50)} {passage} {generate_text(30 + n, 20)}"
            for n in range(12)
        ),
        *(
            f"{generate_text(50 + n, 50)}{ascii_text[: length - 9]}{generate_text(70 + n, 50)}"
            for n in range(12)
        ),
        *(replace_random_words(generate_text(3, 300), n, n) for n in range(6)),
        *(
            f"{n}{ascii_text[300 : 300 + length]}{n}{ascii_text[600 : 599 + length]}{n}"
            for n in range(2)
        ),
        *(
            "a" * length,
            "b" * (length + 1),
            "xyz" * 500,
            "é" * 70_000,
            generate_text(4, 60) * 2,
        ),
    ]
    rows = make_edge_case_rows(texts)
    expected = remove_repeated_substrings([row[1] for row in rows], length)
    result_rows = remove_repeats(
        make_df_with_colliding_columns(spark, rows), length, region_bytes
    ).collect()
    actual = (
        (doc_id, n, list(map(list, spans)), bytes(retained))
        for doc_id, n, spans, retained in result_rows
    )
    assert sort_rows(actual) == sort_rows(
        (row[0], *values) for row, values in zip(rows, expected)
    )
