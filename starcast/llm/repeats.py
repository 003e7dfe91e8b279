"""Exact substring deduplication: remove every long byte string that repeats in a corpus.

A Burrows-Wheeler transform (BWT) of the whole corpus would not fit in one task, so suffixes are
first partitioned into regions that cannot share a repeat. Each window of the repeat length has an
*anchor* (a minimizer), the minimum hash of its fixed-length substrings, so equal windows have equal
anchors. A run of windows with the same anchor is a *chunk*, and a *region* holds all distinct
chunks of an anchor that occurs more than once.

Each task splits its regions' chunks into shards, merges the shards' BWTs, and finds repeats from
the longest common prefix (LCP) intervals. A region too large for one task is repartitioned by
longer anchors, and ultimately by whole windows. No sampling or capping is applied. Chunks are
treated as duplicates if they have the same anchor and 64-bit digest.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.llm import bwt, sliding
from starcast.llm.texts import (
    BATCH_ROWS,
    repartition_by_key,
    batch_by_weight,
    map_rows,
    map_texts,
    text_key,
    to_rows,
    text_or_empty,
)
from starcast.operators.joins import lookup_join
from starcast.storage import (
    materialize_and_cleanup,
    materialize,
    materialize_with_metrics,
)

MIN_REPEAT_BYTES = 200
REGION_BYTES = 1 << 20
# Small regions are batched and merged together, up to a size that fits in the CPU cache.
MERGE_BYTES = 1 << 15
# Anchor lengths as fractions of the repeat length, one for each round of partitioning.
ANCHOR_FRACTIONS = (0.32, 0.88, 1.0)
# Texts are processed in segments of up to 2**POSITION_BITS windows.
POSITION_BITS = 16

RESULT_SCHEMA = (
    "n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"
)


def remove_repeats(
    docs: DataFrame,
    length: int = MIN_REPEAT_BYTES,
    region_bytes: int = REGION_BYTES,
    keep: Sequence[str | Column] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns, original ``n_bytes``, removed ``spans`` and ``kept`` bytes.

    A byte is removed if it lies in a window of ``length`` UTF-8 bytes that also occurs elsewhere,
    in the same text or another. All occurrences are removed, including the first. Spans are
    maximal, half-open byte ranges and may split a multi-byte character. Null and empty texts have
    zero bytes, long texts are not truncated, and duplicate rows count as repeats of each other.
    Empty input returns no rows.
    """
    if not 1 <= length <= 1 << POSITION_BITS or region_bytes > REGION_BYTES:
        raise ValueError(
            f"Use a length of 1 to {1 << POSITION_BITS} and regions up to {REGION_BYTES}"
        )
    data = text_or_empty().cast("binary")
    keyed_df = docs.select(
        F.struct(*keep).alias("carried"),
        text_key(data).alias("key"),
        data.alias("data"),
    )
    texts_df = keyed_df.select("key", "data", F.lit(1).cast("long").alias("copies"))
    anchor_lengths = sorted(
        {max(1, round(fraction * length)) for fraction in ANCHOR_FRACTIONS}
    )

    def group_spans_by_text() -> DataFrame:
        spans_df = _find_repeated_spans(texts_df, length, anchor_lengths, region_bytes)
        # Pack the length, not the end, or equal-length spans would collide and slow collect_set.
        packed_span = F.expr("(start << 32) + (end - start)")
        return spans_df.groupBy("key").agg(F.collect_set(packed_span).alias("spans"))

    joined_df = lookup_join(
        keyed_df, materialize_and_cleanup(docs.sparkSession, group_spans_by_text), "key"
    )
    input_cols = [F.col("data"), F.col("spans")]
    return map_texts(
        joined_df,
        input_cols,
        lambda *columns: map(_remove_spans, *columns),
        RESULT_SCHEMA,
        ["carried.*"],
    )


def _find_repeated_spans(
    texts_df: DataFrame, length: int, anchor_lengths: Sequence[int], region_bytes: int
) -> DataFrame:
    """Return the repeated spans of each key, which may overlap.

    ``texts_df`` must have the columns ``key``, ``data`` and ``copies``.
    """
    spark = texts_df.sparkSession
    chunks_df = materialize_and_cleanup(
        spark,
        lambda: _filter_shared_anchors(_pieces(texts_df, length, anchor_lengths[0])),
    )
    distinct_df = materialize_and_cleanup(
        spark, lambda: _deduplicate_chunks(chunks_df, texts_df)
    )
    regions_df = distinct_df.groupBy("anchor").agg(
        F.expr("count(*) AS n"), F.expr("sum(size) AS bytes")
    )
    skewed_anchors_df, metrics = materialize_with_metrics(
        regions_df.filter(f"n > 1 AND bytes > {region_bytes}").select("anchor"),
        n="count(*)",
    )
    if metrics["n"] and anchor_lengths[1:]:
        skewed_chunks_df = lookup_join(
            distinct_df, skewed_anchors_df, "anchor", "semi"
        ).select("key", "data", "copies")
        spans_df = _find_repeated_spans(
            materialize(skewed_chunks_df), length, anchor_lengths[1:], region_bytes
        )
        spans_df = spans_df.union(
            _find_chunk_repeats(
                lookup_join(distinct_df, skewed_anchors_df, "anchor", "anti"), length
            )
        )
    else:
        spans_df = _find_chunk_repeats(distinct_df, length)
    offsets_df = chunks_df.select(
        _chunk_key().alias("piece"), "key", F.col("start").alias("offset")
    )
    return offsets_df.join(
        spans_df.withColumnRenamed("key", "piece"), "piece"
    ).selectExpr("key", "offset + start AS start", "offset + end AS end")


def _chunk_key() -> Column:
    return F.unhex(
        F.concat(
            *(F.lpad(F.hex(col_name), 16, "0") for col_name in ("anchor", "digest"))
        )
    )


def _pieces(texts_df: DataFrame, length: int, anchor_bytes: int) -> DataFrame:
    """Return one row per chunk with its position, anchor, anchor count (``hits``) and digest."""

    def chunk_segments(rows):
        for key, data, copies in rows:
            for start in range(0, len(data) - length + 1, 1 << POSITION_BITS):
                segment = data[start : start + (1 << POSITION_BITS) + length - 1]
                starts, *chunk_fields = _split_into_chunks(
                    segment, length, anchor_bytes
                )
                yield key, copies, start + starts, *chunk_fields

    def process_partition(batches):
        for group in batch_by_weight(
            chunk_segments(to_rows(batches)),
            lambda segment: len(segment[2]),
            32 * BATCH_ROWS,
        ):
            keys, copies, *arrays = zip(*group)
            segment_ids = np.repeat(np.arange(len(group)), list(map(len, arrays[0])))
            columns = [
                pa.array(keys).take(segment_ids),
                np.array(copies)[segment_ids],
                *map(np.concatenate, arrays),
            ]
            yield pa.record_batch(columns, ["key", *col_names])

    col_names = ["copies", "start", "size", "hits", "anchor", "digest"]
    return texts_df.mapInArrow(
        process_partition,
        ", ".join(["key binary", *(f"{name} bigint" for name in col_names)]),
    )


def _split_into_chunks(
    data: bytes, length: int, anchor_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return the start, size, hits, anchor and digest of each chunk in one text segment."""
    word_size = 8 if anchor_bytes >= 8 else 1
    words = np.ndarray(
        len(data) - word_size + 1, f"<u{word_size}", data, strides=(1,)
    ).astype(np.uint64)
    hashes = sliding.mix64(sliding.window_hashes(words, anchor_bytes, word_size)).view(
        np.int64
    )
    position_mask = (2 << POSITION_BITS) - 1
    indexed_hashes = hashes & ~position_mask | np.arange(len(hashes))
    minima = sliding.window_minima(indexed_hashes, length - anchor_bytes + 1)
    run_starts = np.flatnonzero(sliding.flag_run_starts(minima))
    anchors = hashes[minima[run_starts] & position_mask]
    # Periodic text repeats the same anchor, so merge those runs into one chunk to emit one row.
    first_runs = np.flatnonzero(
        sliding.flag_run_starts(anchors) | (anchor_bytes == length)
    )
    starts = run_starts[first_runs]
    ends = np.concatenate((starts[1:], [len(minima)])) + (length - 1)
    hits = np.concatenate((first_runs[1:], [len(run_starts)])) - first_runs
    digests = [
        xxhash.xxh3_64_intdigest(data[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return (
        starts,
        ends - starts,
        hits,
        anchors[first_runs],
        np.array(digests, np.uint64).view(np.int64),
    )


def _filter_shared_anchors(chunks_df: DataFrame) -> DataFrame:
    """Drop chunks whose anchor occurs only once, since they cannot contain a repeat."""
    chunks_df = materialize(chunks_df)
    anchor_counts_df = chunks_df.groupBy("anchor").agg(
        F.expr("sum(hits * copies) AS n")
    )
    return lookup_join(
        chunks_df, anchor_counts_df.filter("n > 1").select("anchor"), "anchor", "semi"
    ).drop("hits")


def _deduplicate_chunks(chunks_df: DataFrame, texts_df: DataFrame) -> DataFrame:
    """Return each distinct chunk with its copy count and its bytes, read from one source text."""
    chunks_by_text_df = (
        chunks_df.groupBy("anchor", "digest")
        .agg(
            F.expr("sum(copies) AS copies"),
            F.expr("min(struct(key, start, size)) AS first"),
        )
        .selectExpr("anchor", "digest", "copies", "first.*")
        .groupBy("key")
        .agg(
            F.expr(
                "collect_list(struct(anchor, digest, copies, start, size)) AS pieces"
            )
        )
    )
    return (
        texts_df.select("key", "data")
        .dropDuplicates(["key"])
        .join(chunks_by_text_df, "key")
        .selectExpr(
            """inline(transform(pieces, piece -> struct(
                piece.anchor AS anchor, piece.digest AS digest, piece.copies AS copies,
                piece.size AS size, substring(data, piece.start + 1, piece.size) AS data)))"""
        )
        .select("anchor", _chunk_key().alias("key"), "data", "copies", "size")
    )


def _find_chunk_repeats(chunks_df: DataFrame, length: int) -> DataFrame:
    """Return the repeated spans of each chunk, using the merged BWTs of whole regions."""

    def search_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        regions = (list(region) for _, region in groupby(rows, itemgetter(0)))
        for batch in batch_by_weight(
            regions, lambda region: sum(len(row[2]) for row in region), MERGE_BYTES
        ):
            _, keys, chunks, copies = zip(*(row for region in batch for row in region))
            is_repeat_start = bwt.find_repeat_starts(chunks, copies, length)
            run_starts, run_stops = (
                np.flatnonzero(np.diff(is_repeat_start, prepend=False)).reshape(-1, 2).T
            )
            offsets = np.cumsum([0, *(len(chunk) + 1 for chunk in chunks)])
            chunk_ids = np.searchsorted(offsets, run_starts, "right") - 1
            starts = run_starts - offsets[chunk_ids]
            ends = run_stops - offsets[chunk_ids] + length - 1
            yield from zip(
                (keys[chunk_id] for chunk_id in chunk_ids.tolist()),
                starts.tolist(),
                ends.tolist(),
            )

    partitioned_df = repartition_by_key(
        chunks_df.select("anchor", "key", "data", "copies"), "anchor"
    )
    return map_rows(
        partitioned_df, search_partition, "key binary, start bigint, end bigint"
    )


def _remove_spans(
    data: bytes, packed_spans: list[int] | None
) -> tuple[int, list[tuple], bytes]:
    spans = []
    for packed_span in sorted(packed_spans or ()):
        start, size = divmod(packed_span, 1 << 32)
        end = start + size
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(end, spans[-1][1]))
        else:
            spans.append((start, end))
    bounds = [0, *(bound for span in spans for bound in span), len(data)]
    return (
        len(data),
        spans,
        b"".join(data[lo:hi] for lo, hi in zip(bounds[::2], bounds[1::2])),
    )
