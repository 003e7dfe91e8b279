"""Word shingling and prefix filtering for set similarity joins.

Under a global ordering of shingles, two sets with enough overlap share a shingle in their prefixes.
With the rarest ordered first, most prefixes hold only shingles unique to one text, which rules out
any match for it. Frequencies are counted over the whole corpus in packed arrays, pre-aggregated per
block of texts before the shuffle, so a shingle costs about five bytes however frequent it is.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.llm.sliding import HALF_WORD_BITS, flag_run_starts, window_hashes
from starcast.llm.texts import arrow_schema, to_batch

BLOCK_BYTES = 1 << 22
BLOCKS_PER_RANGE = 2
LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)

COUNTS_SCHEMA = "range bigint, block bigint, cells binary, counts binary"
GRADES_SCHEMA = "block bigint, range bigint, grades binary"
SETS_SCHEMA = "node bigint, size bigint, elements binary, rarest array<bigint>"


def hash_shingles(text: bytes, n_words: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of a text's word n-grams, ignoring ASCII case."""
    words = text.lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    shingles = np.sort(window_hashes(hashes, min(n_words, len(words))))
    return shingles[flag_run_starts(shingles)]


def build_shingle_sets(
    texts: DataFrame, n_bytes: int, n_words: int, percent: int
) -> DataFrame:
    """Return the shingle set ``size`` of each ``node``, given ``n_bytes`` of ``text`` in total.

    A set that could be ``percent`` similar to another also gets its packed ``elements``, excluding
    those unique to it, and its ``rarest`` shingles. Any two similar sets share one of the latter.
    """
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_blocks = max(n_partitions, math.ceil(n_bytes / BLOCK_BYTES))
    n_ranges = math.ceil(n_blocks / BLOCKS_PER_RANGE)
    counts_schema, grades_schema, sets_schema = map(
        arrow_schema, (COUNTS_SCHEMA, GRADES_SCHEMA, SETS_SCHEMA)
    )

    def shingle_block(block: pa.Table) -> tuple[list[np.ndarray], np.ndarray]:
        """Return the sets and each shingle's hash bucket. Collisions only overestimate frequencies."""
        sets = [hash_shingles(text, n_words) for text in block["text"].to_pylist()]
        shingles = np.concatenate(sets)
        range_ids = (shingles >> HALF_WORD_BITS) % np.uint64(n_ranges)
        return sets, range_ids << HALF_WORD_BITS | shingles & LOW_32_BITS_MASK

    def count_shingles(block: pa.Table) -> pa.Table:
        buckets, counts = np.unique(shingle_block(block)[1], return_counts=True)
        range_ids = buckets >> HALF_WORD_BITS
        block_id = block["block"][0].as_py()
        buckets, counts = buckets.astype(np.uint32), counts.clip(max=255).astype(
            np.uint8
        )
        boundaries = [
            *np.flatnonzero(flag_run_starts(range_ids)).tolist(),
            len(buckets),
        ]
        rows = (
            (
                int(range_ids[start]),
                block_id,
                buckets[start:end].tobytes(),
                counts[start:end].tobytes(),
            )
            for start, end in zip(boundaries, boundaries[1:])
        )
        return pa.table(to_batch(rows, counts_schema))

    def merge_counts(partial_counts: pa.Table) -> pa.Table:
        """Return the global log frequencies of each block's buckets; 0 means a single occurrence."""
        counts = partial_counts["counts"].to_pylist()
        range_id = partial_counts["range"][0].as_py()
        buckets = np.frombuffer(
            b"".join(partial_counts["cells"].to_pylist()), np.uint32
        )
        _, bucket_indices = np.unique(buckets, return_inverse=True)
        totals = np.bincount(bucket_indices, np.frombuffer(b"".join(counts), np.uint8))
        log_freqs = np.ceil(4 * np.log2(totals)).astype(np.uint8)[bucket_indices]
        block_freqs = np.split(log_freqs, np.cumsum(list(map(len, counts)))[:-1])
        rows = zip(
            partial_counts["block"].to_pylist(),
            [range_id] * len(block_freqs),
            map(bytes, block_freqs),
        )
        return pa.table(to_batch(rows, grades_schema))

    def select_prefixes(block: pa.Table, frequencies: pa.Table) -> pa.Table:
        sets, buckets = shingle_block(block)
        log_freqs = np.frombuffer(
            b"".join(frequencies.sort_by("range")["grades"].to_pylist()), np.uint8
        )
        log_freqs = log_freqs[np.unique(buckets, return_inverse=True)[1]]
        sets_with_freqs = zip(
            sets, np.split(log_freqs, np.cumsum(list(map(len, sets)))[:-1])
        )
        nodes = block["node"].to_pylist()
        rows = (
            (node, *_summarise_set(*pair, percent))
            for node, pair in zip(nodes, sets_with_freqs)
        )
        return pa.table(to_batch(rows, sets_schema))

    block_col = F.pmod(F.xxhash64("node"), F.lit(n_blocks)).alias("block")
    blocks = texts.select(block_col, "node", F.col("text").cast("binary")).groupBy(
        "block"
    )
    frequencies = (
        blocks.applyInArrow(count_shingles, COUNTS_SCHEMA)
        .groupBy("range")
        .applyInArrow(merge_counts, GRADES_SCHEMA)
    )
    return blocks.cogroup(frequencies.groupBy("block")).applyInArrow(
        select_prefixes, SETS_SCHEMA
    )


def _summarise_set(shingles: np.ndarray, log_freqs: np.ndarray, percent: int) -> tuple:
    n_shared = np.count_nonzero(log_freqs)
    prefix_length = n_shared - math.ceil(percent * len(shingles) / 100) + 1
    if not n_shared or prefix_length < 1:
        return len(shingles), None, None
    shared_indices = np.flatnonzero(log_freqs)
    prefix_indices = shared_indices[
        log_freqs[shared_indices].argsort(kind="stable")[:prefix_length]
    ]
    return (
        len(shingles),
        shingles[shared_indices].tobytes(),
        shingles[prefix_indices].view(np.int64),
    )
