"""Distributed histogram-based gradient boosting with squared error loss.

Spark ML's booster scans the data once per tree level, which is 10,000 jobs for 1,000 trees of depth
10, and it supports neither leaf regularization nor missing values. This implementation pipelines
tree construction: each pass over the data starts up to ``rounds_per_pass`` trees, adds a level to
every unfinished tree, and fits the leaves of those that have reached full depth.

- Each split is optimal over all rows sampled for its round. It uses the residuals of the trees
  finished so far, so residuals are ``depth`` passes stale at the root and one at the last level.
- Leaf values are never stale. Row co-occurrence counts between the leaves of the trees in a pass
  give each tree its exact residuals after all earlier trees.

Rows are stored in *shards* of bounded size. Each feature group has *lanes*: replicas of the data in
which rows with identical bins for that group are colocated and aggregated together. With more cores
than shards, a group gets several lanes that process different trees; with fewer, a task
pre-aggregates several shards before the shuffle. This layout does not affect the model. Splits and
leaf values are computed on the executors, and only those results are collected. Tasks are stateless
and safe to retry, and with a journal, training can also resume after an application failure.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.models import histograms, trees
from starcast.models.forest import Blocks, Forest
from starcast.models.histograms import SHARD_SCHEMA, SPLIT, BinRuns, Shard, Splits
from starcast.models.journal import Arrays, Journal, NoOpJournal
from starcast.models.totals import summed
from starcast.models.trees import BoostingSettings, TreeArrays
from starcast.session import SharedResultCache
from starcast.sources.stored_table import compute_content_fingerprint

SHARD_ROWS = 1 << 20
MAX_SHARDS_PER_TASK = 8
# Rows with identical bins for a group share a shard, unless they would exceed this fraction of it.
MAX_KIND_FRACTION = 1 / 32
# Residuals change fastest early on, so trees per pass ramp up by one per this many started trees.
WIDENING_ROUNDS = 6
# Refresh the checkpointed residuals once this many additional trees have finished.
REFRESH_ROUNDS = 96
# Number of low-order bits dropped when bucketing feature values for quantile counts.
CELL_BITS = 12
# Approximate cost of fitting a tree's leaves, relative to finding a split.
LEAF_COST = 0.4
# Approximate cost of each additional tree in a cohort, relative to the first.
FOLLOWER_COST = 0.5
LEAVES = "leaves"


class TrainingProgress(NamedTuple):
    """Number of rounds finished after a pass, and how many were replayed from the journal."""

    n_finished: int
    n_kept: int


ProgressCallback = Callable[[TrainingProgress], object]


@dataclass(frozen=True)
class _ShardState:
    """Binned rows and their residuals after ``n_applied`` trees, as one row per shard and lane.

    Each lane has ``n_parts`` checkpointed partitions. Lanes are assigned to ``groups`` round-robin.
    """

    rows: DataFrame
    n_parts: int
    n_lanes: int
    groups: list[list[int]]
    n_applied: int = 0


def train_forest(
    blocks: Blocks,
    settings: BoostingSettings,
    usable: Sequence[int] | None = None,
    shard_rows: int = SHARD_ROWS,
    journal: str | None = None,
    watch: ProgressCallback | None = None,
    groups: Sequence[Sequence[int]] = (),
    shared: SharedResultCache | None = None,
    unrestricted: Forest | None = None,
) -> Forest:
    """Train a forest that splits only on the ``usable`` feature indices (all by default).

    If a ``journal`` directory is given, every pass is recorded there, and passes from an earlier
    run with the same rows and settings are replayed. ``watch`` is called after each pass.

    ``groups`` lists indices of features whose values tend to repeat together, such as user
    features. The ``shared`` cache lets runs on the same blocks reuse thresholds and binned rows.
    Both affect performance only.

    ``unrestricted`` is a forest trained on the same blocks and settings with all features. If the
    best overall split is on a usable feature, it is also the best usable split, so that forest's
    passes are reused up to the first one that split on an excluded feature.
    """
    rounds, depth = settings.rounds, settings.depth
    features, cuts = np.zeros((rounds, depth), np.int32), np.zeros(
        (rounds, depth), np.uint8
    )
    leaves = np.zeros((rounds, 1 << depth))
    if blocks.n_rows == 0:
        return Forest(blocks.mean_label, features, cuts.astype(np.float32), leaves)

    def get_or_compute(compute: Callable, *key: object):
        return (
            shared.get((settings.n_thresholds, *key), compute) if shared else compute()
        )

    run_journal = _open_journal(journal, blocks, settings, usable)
    quantile_fn = partial(quantile_thresholds, blocks, settings.n_thresholds)
    base, thresholds = run_journal.get(
        "start", lambda: (blocks.mean_label, get_or_compute(quantile_fn))
    )
    blocks, shards, n_replayed = replace(blocks, mean_label=float(base)), None, 0
    allowed = np.array(range(len(thresholds)) if usable is None else usable, np.int32)
    # Ties go to the first listed feature, so passes are reusable only if the feature order matches.
    if (np.diff(allowed) <= 0).any():
        unrestricted = None

    def run_pass(levels: dict[int, int], reusable: Arrays | None) -> Arrays:
        """Run or reuse one pass. ``levels`` maps each unfinished tree to its current depth."""
        nonlocal shards
        if reusable:
            return reusable
        max_lanes, n_finished = settings.rounds_per_pass, min(levels)
        bin_fn = partial(
            _binned, blocks, allowed, thresholds[allowed], groups, shard_rows, max_lanes
        )
        shards = shards or get_or_compute(bin_fn, blocks.mean_label, *allowed.tolist())

        def get_unapplied_trees() -> TreeArrays:
            return tuple(
                array[shards.n_applied : n_finished]
                for array in (features, cuts, leaves)
            )

        if n_finished - shards.n_applied >= REFRESH_ROUNDS:
            shards = _apply_finished_trees(shards, get_unapplied_trees())
        unfinished = {
            tree: (features[tree, :n], cuts[tree, :n]) for tree, n in levels.items()
        }
        return _one_pass(shards, get_unapplied_trees(), unfinished, settings)

    starts = schedule_tree_starts(settings)
    for step in range(starts[-1] + depth + 1):
        first, n_finished = bisect_left(starts, step - depth), bisect_right(
            starts, step - depth
        )
        levels = {
            tree: step - starts[tree]
            for tree in range(first, bisect_right(starts, step))
        }
        pass_name = f"pass-{step:06d}"
        reusable = unrestricted and _get_reusable_pass(
            unrestricted, levels, allowed.tolist(), thresholds
        )
        unrestricted = unrestricted if reusable else None
        splits, leaves[first:n_finished] = run_journal.get(
            pass_name, partial(run_pass, levels, reusable)
        )
        for tree, split in enumerate(splits, n_finished):
            features[tree, levels[tree]], cuts[tree, levels[tree]] = split
        n_replayed += (n_finished - first) * (pass_name in run_journal.replayed)
        if watch:
            watch(TrainingProgress(n_finished, n_replayed))
    return Forest(
        blocks.mean_label,
        allowed[features],
        thresholds[allowed[features], cuts],
        leaves,
    )


def schedule_tree_starts(settings: BoostingSettings) -> list[int]:
    """Return the pass in which each tree starts. Early passes start fewer trees."""
    starts, step = [], 0
    while len(starts) < settings.rounds:
        starts += [step] * min(
            settings.rounds_per_pass, 1 + len(starts) // WIDENING_ROUNDS
        )
        step += 1
    return starts[: settings.rounds]


def quantile_thresholds(blocks: Blocks, n_thresholds: int) -> np.ndarray:
    """Compute each feature's quantile thresholds over all rows, padded with infinity.

    The minimum value is always a threshold, so a tree can separate missing values from the rest.
    Thresholds are selected on the executors from counts per bucket (``cell``) of nearly equal
    values; a feature has at most 2^20 buckets.
    """

    def count_values(batches):
        for _, values, *_ in trees.unpack_blocks(batches):
            for feature, column in enumerate(values):
                distinct, n = np.unique(column + np.float32(0), return_counts=True)
                bucket = distinct.view(np.int32) >> CELL_BITS
                yield pa.record_batch(
                    {
                        "feature": np.full(len(n), feature),
                        "cell": bucket,
                        "value": distinct,
                        "n": n,
                    }
                )

    def select_thresholds(buckets: pa.Table) -> pa.Table:
        buckets = buckets.sort_by("value")
        counts = buckets["n"].to_numpy()
        indices = np.arange(len(buckets) - 1)
        if len(indices) > n_thresholds:
            ranks = np.arange(n_thresholds) * counts.sum() / n_thresholds
            indices = np.intersect1d(indices, counts.cumsum().searchsorted(ranks))
        selected = np.full(n_thresholds, np.inf, np.float32)
        selected[: len(indices)] = buckets["value"].to_numpy()[indices]
        return pa.table({"feature": buckets["feature"][:1], "thresholds": [selected]})

    thresholds_df = (
        blocks.packed.mapInArrow(
            count_values, "feature bigint, cell int, value float, n bigint"
        )
        .groupBy("feature", "cell")
        .agg(F.expr("max(value) AS value"), F.expr("sum(n) AS n"))
        .groupBy("feature")
        .applyInArrow(select_thresholds, "feature bigint, thresholds array<float>")
    )
    return np.array(
        [thresholds for _, thresholds in sorted(thresholds_df.collect())], np.float32
    )


def _open_journal(
    folder: str | None,
    blocks: Blocks,
    settings: BoostingSettings,
    usable: Sequence[int] | None,
) -> Journal | NoOpJournal:
    if folder is None:
        return NoOpJournal()
    run_key = (
        compute_content_fingerprint(blocks.packed),
        settings,
        usable is None or list(map(int, usable)),
    )
    return Journal(blocks.packed.sparkSession, folder, run_key)


def _get_reusable_pass(
    forest: Forest, levels: dict[int, int], allowed: list[int], thresholds: np.ndarray
) -> Arrays | None:
    """Return ``forest``'s result for this pass, or None if it used a feature not in ``allowed``."""
    full_depth_trees, splits = [], []
    for tree, level in levels.items():
        if level == forest.features.shape[1]:
            full_depth_trees.append(tree)
        elif (feature := forest.features[tree, level]) in allowed:
            cut = thresholds[feature].searchsorted(forest.thresholds[tree, level])
            splits.append((allowed.index(feature), cut))
        else:
            return None
    return np.array(splits, np.int32), forest.leaves[full_depth_trees]


def _group_feature_indices(
    allowed: np.ndarray, groups: Sequence[Sequence[int]]
) -> list[list[int]]:
    """Group indices into ``allowed``, smallest group first. Ungrouped features form one group."""
    group_ids = {feature: n for n, group in enumerate(groups) for feature in group}
    indices_by_group = {}
    for index, feature in enumerate(allowed.tolist()):
        indices_by_group.setdefault(group_ids.get(feature), []).append(index)
    return sorted(indices_by_group.values(), key=len)


def _binned(
    blocks: Blocks,
    allowed: np.ndarray,
    thresholds: np.ndarray,
    groups: Sequence[Sequence[int]],
    shard_rows: int,
    max_lanes: int,
) -> _ShardState:
    base, groups = blocks.mean_label, _group_feature_indices(allowed, groups)
    cores = max(
        1, blocks.packed.sparkSession.sparkContext.defaultParallelism // len(groups)
    )
    min_shards = min(blocks.n_blocks, math.ceil(blocks.n_rows / shard_rows))
    n_partitions = min(
        min_shards, cores * math.ceil(min_shards / (cores * MAX_SHARDS_PER_TASK))
    )
    n_shards = n_partitions * math.ceil(min_shards / n_partitions)
    n_lanes = len(groups) * max(1, min(max_lanes, cores // n_partitions))
    # Blocks are random samples, so a key's frequency in one block estimates its overall frequency.
    skew_threshold = 1 + MAX_KIND_FRACTION * shard_rows / blocks.n_blocks

    def split_into_shards(batches):
        for block, values, labels, draws in trees.unpack_blocks(batches):
            bins = np.stack(
                [np.searchsorted(*pair) for pair in zip(thresholds, values[allowed])]
            )
            arrays = (bins.astype(np.uint8), trees.quantize(labels - base), draws)
            for lane, group in enumerate(groups):
                block_rows = Shard(lane, *arrays)
                keys, _, key_indices, counts = np.unique_all(block_rows.kinds(group))
                shard_ids = (
                    np.where(counts > skew_threshold, block, keys)[key_indices]
                    % n_shards
                )
                order = shard_ids.argsort(kind="stable")
                for indices in np.split(
                    order, np.flatnonzero(np.diff(shard_ids[order])) + 1
                ):
                    yield block_rows.take(indices).packed().append_column(
                        "shard", shard_ids[indices[:1]]
                    )

    def merge_fragments(fragments: pa.Table) -> pa.Table:
        (task, *_), *arrays = zip(*histograms.read_shards(fragments.to_batches()))
        shard = Shard(task, *map(np.hstack, arrays))
        return pa.table(
            shard.take(shard.kinds(groups[task % len(groups)]).argsort()).packed()
        )

    first_task = f"int(shard % {n_partitions}) * {n_lanes}"
    tasks_expr = f"sequence({first_task} + int(task), {first_task} + {n_lanes - 1}, {len(groups)})"
    shards_df = (
        blocks.packed.mapInArrow(split_into_shards, f"{SHARD_SCHEMA}, shard bigint")
        .withColumn("task", F.explode(F.expr(tasks_expr)))
        .repartitionById(n_partitions * n_lanes, "task")
        .groupBy("task", "shard")
        .applyInArrow(merge_fragments, SHARD_SCHEMA)
    )
    return _ShardState(shards_df.checkpoint(), n_partitions, n_lanes, groups)


def _apply_finished_trees(shards: _ShardState, finished: TreeArrays) -> _ShardState:
    def update_residuals(batches):
        return (shard.packed() for shard in histograms.read_shards(batches, finished))

    updated_df = shards.rows.mapInArrow(update_residuals, SHARD_SCHEMA).checkpoint()
    return replace(
        shards, rows=updated_df, n_applied=shards.n_applied + len(finished[0])
    )


def _one_pass(
    shards: _ShardState,
    finished: TreeArrays,
    unfinished: Splits,
    settings: BoostingSettings,
) -> Arrays:
    """Return the next split of each growing tree and the leaf values of each full-depth tree."""
    full_depth = {
        tree: splits
        for tree, splits in unfinished.items()
        if len(splits[0]) == settings.depth
    }
    growing = {
        tree: splits for tree, splits in unfinished.items() if tree not in full_depth
    }
    # Lane 0 computes all leaf totals. Each cohort is assigned to every group's least loaded lane.
    lane_loads = [LEAF_COST * len(full_depth)] + [0.0] * (shards.n_lanes - 1)
    groups = shards.groups
    trees_by_lane = [{} for _ in lane_loads]
    for cohort, group in product(
        histograms.group_trees_into_cohorts(growing), range(len(groups))
    ):
        lane = min(
            range(group, len(lane_loads), len(groups)), key=lane_loads.__getitem__
        )
        trees_by_lane[lane] |= {tree: growing[tree] for tree in cohort}
        lane_loads[lane] += (1 + FOLLOWER_COST * (len(cohort) - 1)) / len(groups)

    def compute_totals(batches):
        for shard in histograms.read_shards(batches, finished):
            partition, lane = divmod(shard.task, len(lane_loads))
            group = lane % len(groups)
            runs = BinRuns(shard, groups[group])
            for family in histograms.group_trees_into_families(
                trees_by_lane[lane], groups[group]
            ):
                totals = histograms.compute_cohort_totals(
                    shard, family, growing, settings, runs
                )
                yield from (
                    (partition, (tree, SPLIT, group), totals[tree]) for tree in family
                )
            if lane == 0:
                yield from (
                    (partition, *entry)
                    for entry in histograms.compute_leaf_totals(
                        shard, full_depth, settings
                    )
                )

    def find_split(key, totals):
        return (
            histograms.find_best_split(totals, settings.penalty)
            if key[1] == SPLIT
            else None
        )

    def fit_leaves(leaf_totals):
        return {LEAVES: histograms.solve_leaves(full_depth, leaf_totals, settings)}

    results = summed(
        shards.rows, shards.n_parts, compute_totals, find_split, fit_leaves
    )

    def select_best_split(tree: int) -> tuple[int, int]:
        candidates = (
            (group, *results[tree, SPLIT, n]) for n, group in enumerate(groups)
        )
        return min(
            (-gain, group[index], cut) for group, gain, index, cut in candidates
        )[1:]

    next_splits = np.array([select_best_split(tree) for tree in growing], np.int32)
    return next_splits, results.get(LEAVES, np.empty((0, 1 << settings.depth)))
