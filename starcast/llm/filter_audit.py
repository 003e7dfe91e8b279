"""Audit what each of up to five filters removes in every order, with a single scan of the texts.

Five filters have 32 subsets, so a document's truth table fits in a 32-bit *survival mask* (the
``word`` column): bit ``s`` is set if it passes every filter in subset ``s``. A positional popcount
over the masks gives the survivor count of each subset. The number of documents a filter removes
after other filters have run is the difference between two such counts.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from itertools import permutations
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.llm.texts import arrow_schema, text_key, to_batch, text_or_empty
from starcast.operators.joins import lookup_join
from starcast.storage import materialize

MAX_FILTERS = 5
WORD_BITS = 1 << MAX_FILTERS
ALL_SUBSETS_MASK = (1 << WORD_BITS) - 1
# For each filter, a bitmask of the subsets that exclude it.
WITHOUT_FILTER_MASKS = tuple(
    sum(1 << subset for subset in range(WORD_BITS) if not subset >> index & 1)
    for index in range(MAX_FILTERS)
)

# Sentinel for the exact-duplicate filter: a row fails if a smaller ``doc_id`` has the same text.
EXACT_COPY = "exact copy"
Filters = Mapping[str, Column | str]

GROUP_KEYS = ("part", "good", "toxic")
PARTIAL_COUNTS_SCHEMA = "part string, good boolean, toxic boolean, counts array<bigint>"
STEPS_SCHEMA = "array<struct<filter_order: string, step: int, place: int, before: int, after: int>>"


def audit_filters(
    docs: DataFrame, labels: DataFrame, filters: Filters, group_col: Column
) -> DataFrame:
    """Return one row per ``part``, ``filter_order`` and ``step``; see ``build_order_report``.

    ``filters`` maps each filter name to its failure condition or to ``EXACT_COPY``. A null
    condition counts as a pass. ``group_col`` supplies the ``part`` column. Null parts and null
    texts are treated as empty strings. Long texts are not truncated, and every duplicate row is
    counted. Exact duplicates are detected across all parts; rows tied for the lowest id all pass,
    as do rows with a null id. A document is good or toxic if any ``labels`` row with its id marks
    it as such. Empty input produces empty output.
    """
    masks = compute_survival_masks(docs, labels, filters, group_col)
    return build_order_report(count_subset_survivors(masks), list(filters))


def compute_survival_masks(
    docs: DataFrame, labels: DataFrame, filters: Filters, group_col: Column
) -> DataFrame:
    """Return each document's ``doc_id``, ``part``, ``good``, ``toxic`` and mask (``word``)."""
    if not 1 <= len(filters) <= MAX_FILTERS:
        raise ValueError(f"An audit takes 1 to {MAX_FILTERS} filters")
    conditions = dict(enumerate(filters.values()))
    row_conditions = {
        index: cond for index, cond in conditions.items() if isinstance(cond, Column)
    }
    dedup_indices = [index for index in conditions if index not in row_conditions]
    if any(conditions[index] != EXACT_COPY for index in dedup_indices):
        raise ValueError("A filter must be a column or EXACT_COPY")
    masks = docs.select(
        "doc_id",
        F.coalesce(group_col.cast("string"), F.lit("")).alias("part"),
        _clear_failed_subsets(F.lit(ALL_SUBSETS_MASK), row_conditions).alias("word"),
        text_key(text_or_empty()).alias("key"),
    )
    if dedup_indices:
        masks = materialize(masks)
        min_ids = masks.groupBy("key").agg(
            F.min("doc_id").alias("doc_id"), F.lit(1).alias("first")
        )
        # Including doc_id in the join key avoids skew from large groups of duplicates.
        dedup_conditions = dict.fromkeys(
            dedup_indices, F.expr("first IS NULL AND doc_id IS NOT NULL")
        )
        masks = lookup_join(masks, min_ids, ["doc_id", "key"])
        masks = masks.withColumn(
            "word", _clear_failed_subsets(F.col("word"), dedup_conditions)
        )
    doc_labels = labels.groupBy("doc_id").agg(
        F.expr("any(int(quality) = 1) AS good"), F.expr("any(int(toxic) = 1) AS toxic")
    )
    return lookup_join(masks, doc_labels, "doc_id").selectExpr(
        "doc_id", "part", "good <=> true AS good", "toxic <=> true AS toxic", "word"
    )


def _clear_failed_subsets(
    mask: Column, fail_conditions: Mapping[int, Column]
) -> Column:
    """Clear the bits of ``mask`` for every subset that contains a failed filter."""
    filter_masks = (
        F.when(condition, WITHOUT_FILTER_MASKS[index]).otherwise(ALL_SUBSETS_MASK)
        for index, condition in fail_conditions.items()
    )
    return reduce(lambda left, right: left.bitwiseAND(right), filter_masks, mask)


def positional_popcount(words: np.ndarray) -> np.ndarray:
    """Count how many ``words`` have each of the 32 bit positions set.

    A carry-save adder reduces three words to a sum of the same weight and a carry of twice that
    weight, for all positions at once. At most two words per weight remain to be unpacked into bits.
    """
    counts, weight = np.zeros(WORD_BITS, np.int64), 1
    while len(words):
        carries = [words[:0]]
        while n_adders := len(words) // 3:
            a, b, c = words[: 3 * n_adders].reshape(3, -1)
            half_sum = a ^ b
            carries.append(a & b | half_sum & c)
            words = np.concatenate([half_sum ^ c, words[3 * n_adders :]])
        counts += weight * (words[:, None] >> np.arange(WORD_BITS) & 1).sum(axis=0)
        words = np.concatenate(carries)
        weight = 2 * weight
    return counts


def count_subset_survivors(words: DataFrame) -> DataFrame:
    """Count survivors per ``part`` and ``subset``: ``n`` in total, ``n_good`` and ``n_toxic``.

    Masks are pre-aggregated map-side, so a part of any size shuffles only a few rows per batch.
    """
    schema = arrow_schema(PARTIAL_COUNTS_SCHEMA)

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(GROUP_KEYS, use_threads=False)
            groups = grouped.aggregate([("word", "list")])
            mask_arrays = (
                masks.values.to_numpy().astype(np.uint32)
                for masks in groups["word_list"]
            )
            keys = (groups[name].to_pylist() for name in GROUP_KEYS)
            yield to_batch(zip(*keys, map(positional_popcount, mask_arrays)), schema)

    return (
        words.select(*GROUP_KEYS, "word")
        .mapInArrow(count_batches, PARTIAL_COUNTS_SCHEMA)
        .selectExpr(*GROUP_KEYS, "posexplode(counts) AS (subset, n)")
        .groupBy("part", "subset")
        .agg(
            F.expr("sum(n) AS n"),
            F.expr("sum(if(good, n, 0)) AS n_good"),
            F.expr("sum(if(toxic, n, 0)) AS n_toxic"),
        )
    )


def build_order_report(
    survivor_counts: DataFrame, filter_names: Sequence[str]
) -> DataFrame:
    """Compute document counts for each ``step`` of each filter order from the subset counts.

    ``kept`` counts the documents remaining after the step and ``removed`` those it drops, of which
    ``good_lost`` are labelled good and ``toxic_lost`` toxic. ``redundant`` counts documents that
    fail the step's filter but were dropped earlier, and ``unique_fails`` those that fail only this
    filter. ``shapley`` is the filter's removals summed over all orders; divide it by the number of
    orders to get the filter's Shapley value.
    """
    n_filters = len(filter_names)
    full_set = (1 << len(filter_names)) - 1

    def count_removed(
        before: int | Column, after: int | Column, field: str = "n"
    ) -> Column:
        return F.get("table", before)[field] - F.get("table", after)[field]

    def build_filter_stats(index: int) -> Column:
        filter_bit = 1 << index
        contributions = (
            count_removed(before, before | filter_bit)
            * math.factorial(before.bit_count())
            * math.factorial(n_filters - 1 - before.bit_count())
            for before in range(full_set)
            if not before & filter_bit
        )
        return F.struct(
            count_removed(0, filter_bit).alias("fails"),
            count_removed(full_set ^ filter_bit, full_set).alias("unique_fails"),
            reduce(add, contributions).alias("shapley"),
        )

    subset_counts = F.expr(
        "sort_array(collect_list(struct(subset, n, n_good, n_toxic))) AS table"
    )
    steps = F.from_json(
        F.lit(json.dumps(list(_iter_order_steps(filter_names)))), STEPS_SCHEMA
    )
    before = F.col("before")
    after = F.col("after")
    filter_stats = F.get("filters", F.col("place"))
    return (
        survivor_counts.groupBy("part")
        .agg(subset_counts)
        .withColumn("filters", F.array(*map(build_filter_stats, range(n_filters))))
        .select("*", F.inline(steps))
        .select(
            "part",
            "filter_order",
            "step",
            F.get("table", after)["n"].alias("kept"),
            count_removed(before, after).alias("removed"),
            (filter_stats["fails"] - count_removed(before, after)).alias("redundant"),
            filter_stats["unique_fails"].alias("unique_fails"),
            count_removed(before, after, "n_good").alias("good_lost"),
            count_removed(before, after, "n_toxic").alias("toxic_lost"),
            filter_stats["shapley"].alias("shapley"),
        )
    )


def _iter_order_steps(filter_names: Sequence[str]) -> Iterator[dict]:
    """Yield each order's steps, with the filter index (``place``) and subsets before and after."""
    separator = "" if all(len(name) == 1 for name in filter_names) else ","
    for order in permutations(range(len(filter_names))):
        order_label = separator.join(filter_names[index] for index in order)
        before = 0
        for step, index in enumerate(order, 1):
            after = before | 1 << index
            yield dict(
                filter_order=order_label,
                step=step,
                place=index,
                before=before,
                after=after,
            )
            before = after
