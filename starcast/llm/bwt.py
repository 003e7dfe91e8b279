"""Sharded Burrows-Wheeler transforms (BWTs), merged by iteratively refining their interleave.

The *interleave* is the order in which the shards' rows, one per suffix, appear in the BWT of all
strings (Holt and McMillan, 2014). It is computed by prefix doubling: after each pass, rows are
sorted up to some depth and tied rows share a bucket. The next pass sorts each bucket by the buckets
of the suffixes that many symbols ahead, doubling the depth. Each shard is already sorted, so a pass
is a merge of sorted runs. Bucket boundaries give the longest common prefix (LCP) lengths (Egidi and
Manzini, 2017).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from starcast.llm.sliding import flag_run_starts

N_SHARDS = 4
KEY_BITS = 63


def find_repeat_starts(
    strings: Sequence[bytes], counts: Sequence[int], length: int
) -> np.ndarray:
    """Flag each position that starts a ``length``-byte substring occurring at least twice.

    ``counts`` gives the number of copies of each string. Positions index the concatenated strings,
    with one extra position for the terminator after each.
    """
    sizes = np.array([len(string) + 1 for string in strings])
    ends = sizes.cumsum() - 1
    # Give each string a unique terminator so that no common prefix crosses a string boundary.
    symbols = np.frombuffer(b"\0".join(strings) + b"\0", np.uint8).astype(np.int64)
    symbols[ends] = 256 + np.arange(len(strings))
    shard_ids = np.repeat(np.arange(len(strings)) % N_SHARDS, sizes)
    transforms, positions = [], []
    for shard in range(min(N_SHARDS, len(strings))):
        shard_positions = np.flatnonzero(shard_ids == shard)
        transform, suffix_array = burrows_wheeler(symbols[shard_positions])
        transforms.append(transform)
        positions.append(shard_positions[suffix_array])
    interleave, lcp = merge_transforms(transforms, length)
    merged_positions = np.concatenate(positions)[interleave]
    interval_ids = np.cumsum(lcp < length)
    occurrences = np.bincount(
        interval_ids, np.repeat(np.minimum(counts, 2), sizes)[merged_positions]
    )
    is_repeat = np.empty(len(symbols), bool)
    is_repeat[merged_positions] = occurrences[interval_ids] > 1
    return is_repeat & (np.repeat(ends, sizes) - np.arange(len(symbols)) >= length)


def burrows_wheeler(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the BWT and suffix array of one shard. Its last symbol must be unique."""
    n = len(symbols)
    symbol_bits = int(symbols.max()).bit_length()
    depth = KEY_BITS // symbol_bits
    padded = np.pad(symbols, (0, depth))
    keys = np.zeros(n, np.int64)
    for offset in range(depth):
        keys <<= symbol_bits
        keys |= padded[offset : offset + n]
    buckets = _SuffixBuckets(n)
    tied = buckets.refine(np.arange(n), keys, keys.argsort())
    while len(tied):
        keys = buckets.of[tied] * n + buckets.of[tied + depth]
        tied = buckets.refine(tied, keys, keys.argsort())
        depth = 2 * depth
    return symbols[buckets.order - 1], buckets.order


def merge_transforms(
    transforms: Sequence[np.ndarray], length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the global indices of the shards' rows, sorted by their first ``length`` symbols.

    Also returns each row's LCP with the previous row, rounded down to the depth of a pass. The
    depths are the binary prefixes of ``length``, e.g. 1, 3, 6, 12, 25, 50, 100, 200 for 200.
    """
    last_col = np.concatenate(transforms)
    n = len(last_col)
    symbol_bits = int(last_col.max()).bit_length()
    offsets = np.cumsum([0, *map(len, transforms)])
    min_dtype = np.min_scalar_type(last_col.max())
    # Inverse LF mapping: the k-th row starting with a symbol maps to the k-th row preceded by it.
    successor = np.concatenate(
        [
            shard.astype(min_dtype).argsort(kind="stable") + offset
            for shard, offset in zip(transforms, offsets)
        ]
    )
    first_col = last_col[successor]
    buckets = _SuffixBuckets(n)
    lcp = np.zeros(n, np.int32)
    tied = np.arange(n)
    keys = first_col
    jump = successor.copy()
    for shift in reversed(range(length.bit_length())):
        depth = length >> shift
        if depth > 1:
            midpoints = jump[tied]
            keys = buckets.of[tied] * n + buckets.of[midpoints]
            targets = jump[midpoints]
            if depth % 2:
                keys = keys << symbol_bits | first_col[targets]
                targets = successor[targets]
            # Stale pointers on resolved rows are safe: any row pointing to one is also resolved.
            jump[tied] = targets
        still_tied = np.zeros(n, bool)
        still_tied[buckets.refine(tied, keys, keys.argsort(kind="stable"))] = True
        tied = np.flatnonzero(still_tied)
        lcp[buckets.continuing] = depth
    return buckets.order, lcp


class _SuffixBuckets:
    """A partially sorted ``order`` of rows. ``of`` maps each row to its bucket's start index."""

    def __init__(self, n: int):
        self.order = np.empty(n, np.int64)
        self.of = np.empty(n, np.int64)
        self.open = self.continuing = np.arange(n)

    def refine(
        self, rows: np.ndarray, keys: np.ndarray, sort_order: np.ndarray
    ) -> np.ndarray:
        """Sort all tied ``rows`` by the finer ``keys`` and return those that are still tied."""
        rows = rows[sort_order]
        is_start = flag_run_starts(keys[sort_order])
        self.order[self.open] = rows
        self.of[rows] = np.maximum.accumulate(self.open * is_start)
        tied = np.flatnonzero(~(is_start & np.roll(is_start, -1)))
        self.continuing, self.open = (
            self.open[np.flatnonzero(~is_start)],
            self.open[tied],
        )
        return rows[tied]
